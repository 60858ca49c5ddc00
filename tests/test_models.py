"""Tests for the models: agreement with the SQL specs, accuracy on held-out data and data leakage."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayflow.catalog import load_sql_spec
from bayflow.operators.readings import start_of_last_days
from bayflow.plans.models import clusters, full_risk, imputation, queries, week_ahead
from bayflow.plans.models.next_hour import NextHourModel, build_hour_pairs
from bayflow.schemas import ARCHIVE_SCHEMA, FREE, ID, MEAN
from bayflow.sources import dataset
from bayflow.sources.tables import StoredTable
from bayflow.streaming.queries import stream_next_hour_forecast
from tests.builders import utc_time, make_df, reading, naive_time
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

DATASET_NAMES = ["sample", "awkward"]
PROFILES_SCHEMA = f"{ID} string, profile array<double>"


def mean_absolute_error(rows: list[dict], actual_col: str, predicted_col: str) -> float:
    return fmean(abs(row[actual_col] - row[predicted_col]) for row in rows)


def collect_validated_rows(result_df, data_dir: str, spec_name: str) -> list[dict]:
    """Assert that the model-independent columns match the SQL spec, then return the result rows."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, load_sql_spec(spec_name))
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pylist()


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_week_ahead_forecast_beats_baseline_with_calibrated_interval(
    spark, data_dirs, data
):
    forecasts = queries.week_ahead_forecast(spark, data_dirs[data])
    rows = collect_validated_rows(forecasts, data_dirs[data], "week_ahead_actuals")
    assert all(
        0
        <= row["low_percent"]
        <= row["predicted_percent"]
        <= row["high_percent"]
        <= 100
        for row in rows
    )
    scores = {
        "error": mean_absolute_error(rows, "actual_percent", "predicted_percent"),
        "baseline_error": mean_absolute_error(
            rows, "actual_percent", "baseline_percent"
        ),
        "coverage": fmean(
            row["low_percent"] <= row["actual_percent"] <= row["high_percent"]
            for row in rows
        ),
    }
    assert week_ahead.scores(forecasts) == pytest.approx(scores)
    if data == "sample":
        assert (
            scores["error"] <= 0.7 * scores["baseline_error"]
            and 0.65 <= scores["coverage"] <= 0.95
        )


def test_week_ahead_forecast_has_no_leakage_from_test_week(spark, data_dirs):
    readings = dataset.archive_readings(spark, data_dirs["tiny"])
    perturbed_df = readings.withColumn(
        FREE,
        F.col(FREE)
        + 40 * (F.col("date") >= start_of_last_days(readings, 7)).cast("int"),
    )
    assert_same_rows(
        *(
            week_ahead.backtest(df).drop("actual_percent")
            for df in (perturbed_df, readings)
        )
    )


def test_forecasts_fall_back_to_defaults_without_history(spark):
    readings = make_df(spark, [reading(), reading(utc_time(60))], ARCHIVE_SCHEMA)
    assert collect_sorted_rows(week_ahead.backtest(readings)) == [
        ("007", naive_time(minute), 25.0, 50.0, 50.0, 10.0, 90.0) for minute in (0, 60)
    ]
    ((*example, probability),) = collect_sorted_rows(full_risk.backtest(readings))
    assert example == ["007", naive_time(), 50, False] and 0 < probability < 1


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_full_risk_ranks_positives_above_negatives(spark, data_dirs, data):
    risks = queries.full_risk_next_hour(spark, data_dirs[data])
    rows = collect_validated_rows(risks, data_dirs[data], "full_risk_outcomes")
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if data == "sample":
        positives, negatives = (
            np.array(
                [row["probability"] for row in rows if row["became_full"] is label]
            )
            for label in (True, False)
        )
        roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        brier_score = fmean(
            (row["probability"] - row["became_full"]) ** 2 for row in rows
        )
        assert full_risk.scores(risks) == pytest.approx(
            {"roc_area": roc_auc, "squared_error": brier_score}, rel=0.01
        )
        assert (
            roc_auc >= 0.8
            and brier_score < len(positives) * len(negatives) / len(rows) ** 2
        )


def test_full_risk_has_no_leakage_from_future_readings(spark, data_dirs):
    readings = dataset.archive_readings(spark, data_dirs["sample"])
    cutoff = start_of_last_days(readings, 1)
    perturbed_df = readings.withColumn(
        FREE, F.col(FREE) * (F.col("date") < cutoff).cast("int")
    )
    pre_cutoff_dfs = (
        full_risk.backtest(df).filter(F.col("hour_start") < cutoff)
        for df in (perturbed_df, readings)
    )
    perturbed_rows, original_rows = (
        collect_sorted_rows(risks.select(ID, "hour_start", "probability"))
        for risks in pre_cutoff_dfs
    )
    assert [row[2] for row in perturbed_rows] == pytest.approx(
        [row[2] for row in original_rows], abs=1e-6
    )


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_next_hour_forecast_beats_persistence_baseline(spark, data_dirs, data):
    rows = collect_validated_rows(
        stream_next_hour_forecast(spark, data_dirs[data]),
        data_dirs[data],
        "next_hour_actuals",
    )
    assert all(0 <= row["predicted_percent"] <= 100 for row in rows)
    if data == "sample":
        labelled_rows = [row for row in rows if row["next_percent"] is not None]
        assert mean_absolute_error(
            labelled_rows, "next_percent", "predicted_percent"
        ) <= 0.9 * mean_absolute_error(labelled_rows, "next_percent", "current_percent")


def test_reloaded_model_forecasts_from_current_hour_only(spark, tmp_path):
    def make_readings(*points):
        return make_df(
            spark,
            [
                reading(utc_time(minute), **{ID: facility, FREE: free})
                for facility, minute, free in points
            ],
            ARCHIVE_SCHEMA,
        )

    NextHourModel.train(
        make_readings(("known", -1440, 100), ("known", -1380, 64))
    ).save(str(tmp_path))
    model = NextHourModel.load(spark, str(tmp_path))
    for next_hour_free in (0, 200):
        pairs = build_hour_pairs(
            make_readings(
                ("known", 0, 180),
                ("known", 50, 120),
                ("known", 60, next_hour_free),
                ("new", 5, 30),
            )
        )
        forecasts = model.forecast(pairs).filter(F.col("hour_start") == utc_time())
        assert collect_sorted_rows(forecasts.select(ID, "predicted_percent")) == [
            ("known", 44.0),
            ("new", 15.0),
        ]


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_imputation_beats_facility_mean_baseline(spark, data_dirs, data):
    imputed_df = queries.impute_missing_hours(spark, data_dirs[data])
    rows = collect_validated_rows(imputed_df, data_dirs[data], "hourly_cells")
    assert all(math.isfinite(row["estimate"]) for row in rows)
    assert all(
        row["completed"]
        == (row["estimate"] if row["observed"] is None else row["observed"])
        for row in rows
    )
    train_rows = [
        row for row in rows if row["observed"] is not None and not row["held_out"]
    ]
    held_out_rows = [
        {
            **row,
            "baseline": fmean(
                [
                    train_row["observed"]
                    for train_row in train_rows
                    if train_row[ID] == row[ID]
                ]
                or [0]
            ),
        }
        for row in rows
        if row["held_out"]
    ]
    scores = {
        "error": mean_absolute_error(held_out_rows, "observed", "estimate"),
        "baseline_error": mean_absolute_error(held_out_rows, "observed", "baseline"),
    }
    assert imputation.scores(imputed_df) == pytest.approx(scores)
    assert data != "sample" or scores["error"] <= 0.6 * scores["baseline_error"]


def test_imputation_has_no_leakage_from_held_out_cells(spark, data_dirs, tmp_path):
    hourly_df = dataset.hourly_means(spark, data_dirs["tiny"])
    is_held_out = (F.col(ID) + F.col("jour") + F.col("heure")) % 10 == 0
    perturbed_df = hourly_df.withColumn(
        MEAN, F.col(MEAN) + 500 * is_held_out.cast("int")
    )
    imputed_dfs = (
        imputation.impute_hourly_table(df, str(tmp_path))
        for df in (perturbed_df, hourly_df)
    )
    assert_same_rows(
        *(df.select(ID, "jour", "heure", "estimate") for df in imputed_dfs)
    )


def test_clusters_explain_most_profile_variance(spark, data_dirs):
    rows = collect_validated_rows(
        queries.usage_profile_clusters(spark, data_dirs["sample"]),
        data_dirs["sample"],
        "day_shapes",
    )
    rows.sort(key=lambda row: row[ID])
    profiles = np.array([row["profile"] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles - [profiles[labels == label].mean(axis=0) for label in labels], axis=1
    )
    assert [row["distance"] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "levels, expected",
    [
        ([5, 5], [0, 0]),
        ([9, 1, 9, 5], [0, 1, 0, 2]),
        ([50, 50 + 1e-13, 50, 0, 100], [0, 1, 0, 2, 3]),
    ],
)
def test_few_distinct_profiles_each_get_their_own_cluster(
    spark, tmp_path, levels, expected
):
    profiles_df = make_df(
        spark,
        [
            {ID: str(index), "profile": [float(level)] * 24}
            for index, level in enumerate(levels)
        ],
        PROFILES_SCHEMA,
    )
    result_df = clusters.cluster_profiles(profiles_df, str(tmp_path))
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df.select(ID, "cluster", "distance"))
    ] == [(label, 0.0) for label in expected]
    cluster_sizes = (
        StoredTable.open(spark, str(tmp_path)).read().select("cluster", "n_facilities")
    )
    assert collect_sorted_rows(cluster_sizes) == [
        (label, expected.count(label)) for label in sorted(set(expected))
    ]
