"""Tests for the sketch-based approximate reports against exact results."""

import pytest
from pyspark.sql import functions as F

from bayflow.catalog import load_sql_spec
from bayflow.plans.feed.queries import approx_heavy_senders
from bayflow.plans.feed.topic import find_heavy_hitters
from bayflow.plans.quality.queries import approx_distinct_measurements
from bayflow.plans.usage.queries import approx_percent_quantiles
from bayflow.schemas import ID
from tests.builders import utc_time
from tests.compare import collect_sorted_rows, run_sql

DATASET_NAMES = ["sample", "awkward"]


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_quantile_rank_error_is_within_one_percent(spark, data_dirs, data):
    result = collect_sorted_rows(approx_percent_quantiles(spark, data_dirs[data]))
    bounds = collect_sorted_rows(
        run_sql(data_dirs[data], load_sql_spec("percent_quantile_bounds"))
    )
    assert [row[:3] for row in result] == [row[:3] for row in bounds]
    for row, (*_, lower_bounds, upper_bounds) in zip(result, bounds):
        assert all(
            low <= estimate <= high
            for low, estimate, high in zip(
                lower_bounds, row[3:], upper_bounds, strict=True
            )
        )


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_distinct_counts_are_within_five_percent(spark, data_dirs, data):
    result = collect_sorted_rows(approx_distinct_measurements(spark, data_dirs[data]))
    exact = collect_sorted_rows(
        run_sql(data_dirs[data], load_sql_spec("exact_distinct_measurements"))
    )
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    for estimates, counts in zip(result, exact):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05)


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_heavy_hitters_include_all_senders_above_frequency_threshold(
    spark, data_dirs, data
):
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run_sql(data_dirs[data], load_sql_spec("exact_sender_counts"))
        )
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_senders(spark, data_dirs[data]))
    }
    heavy_hitters = {
        key
        for key, (daily_total, count) in exact.items()
        if count >= 0.05 * daily_total
    }
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for key, (daily_total, estimate) in estimates.items():
        exact_daily_total, count = exact[key]
        assert daily_total == exact_daily_total
        assert count >= 0.04 * daily_total
        assert abs(estimate - count) <= 0.01 * daily_total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    facility = (
        F.when(bucket < 50, "five percent")
        .when(bucket < 89, "just under four")
        .otherwise(F.col("id").cast("string"))
    )
    messages = spark.range(100_000).select(
        F.lit(utc_time()).alias("timestamp"),
        F.to_json(F.struct(facility.alias(ID))).alias("value"),
    )
    ((_, facility_id, daily_total, estimate),) = collect_sorted_rows(
        find_heavy_hitters(messages)
    )
    assert (facility_id, daily_total) == ("five percent", 100_000) and abs(
        estimate - 5000
    ) <= 200
