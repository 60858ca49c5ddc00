"""Tests for the shared operators against plain Python reference implementations."""

import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bayflow.functions.clock import DAY, HOUR, MINUTE
from bayflow.operators import quantiles, relational, series
from bayflow.operators.components import with_connected_component
from bayflow.operators.ordered import with_preceding_max, with_global_row_number
from bayflow.operators.smoothing import exponential_smoothing
from bayflow.schemas import ID
from tests.builders import utc_time, make_df, naive_time
from tests.compare import get_physical_plan, collect_sorted_rows

POINTS_SCHEMA = f"{ID} string, date timestamp, value int"


def generate_series_with_runs(seed: int) -> list[tuple[int, int | None]]:
    """Generate (minute, value) points that span many blocks, with both short and long runs of equal values."""
    rng = random.Random(seed)
    minute = 0
    value = 0
    points = []
    for step in range(1500):
        minute += rng.choice([1, 60, 239, 240, 240, 241 if step % 50 == 0 else 5])
        if rng.random() < (0.5 if step // 250 % 2 else 0.004):
            value = rng.choice([0, 1, None])
        points.append((minute, value))
    return points


def test_latest_per_key_returns_entire_top_ranked_row(spark):
    rows = [
        ("a", 1.0, "low"),
        ("a", float("nan"), None),
        ("a", None, "null"),
        (None, None, "only"),
    ]
    records = [dict(zip(["key", "rank", "text"], row)) for row in rows]
    latest_df = relational.latest_per_key(
        make_df(spark, records, "key string, rank double, text string"),
        ["key"],
        ["rank"],
    )
    assert collect_sorted_rows(latest_df.drop("rank")) == [(None, "only"), ("a", None)]


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = [-1, 0, 1, 10_000, 10_001, 25_000]
    repeated_df = relational.repeat_rows(
        make_df(spark, [{"key": n, "n": n} for n in counts], "key int, n bigint"), "n"
    )
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == [
        (n, n) for n in counts if n > 0
    ]


def test_observed_metrics_are_available_when_output_is_empty(spark, tmp_path):
    df, get_metrics = relational.observe_metrics(spark.range(10), n=F.count("*"))
    df.filter(F.col("id") > 99).groupBy(F.col("id") % 2).count().write.parquet(
        str(tmp_path / "out")
    )
    assert get_metrics() == {"n": 10}


def test_broadcast_hint_is_added_only_within_row_limit(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(
        relational.broadcast_if_small(spark.range(5), row_limit=5)
    )
    assert not has_broadcast_hint(
        relational.broadcast_if_small(spark.range(6), row_limit=5)
    )


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_physical_plan(relational.spread(df, "id"))


@pytest.mark.parametrize(
    "max_gap, min_length", [(None, 0), (240, 0), (240, 600), (None, 300)]
)
def test_runs_are_merged_across_blocks(spark, max_gap, min_length):
    points = generate_series_with_runs(seed=3)
    reference_runs = []
    for minute, value in points:
        if (
            reference_runs
            and reference_runs[-1][0] == value
            and minute - reference_runs[-1][1][-1] <= (max_gap or math.inf)
        ):
            reference_runs[-1][1].append(minute)
        else:
            reference_runs.append((value, [minute]))
    expected = [
        (
            naive_time(times[0]),
            naive_time(times[-1]),
            value,
            len(times),
            sum(min(15, b - a) for a, b in zip(times, times[1:])),
        )
        for value, times in reference_runs
        if times[-1] - times[0] >= min_length
    ]
    df = make_df(
        spark,
        [
            {ID: "a", "date": utc_time(minute), "value": value}
            for minute, value in points
        ],
        POINTS_SCHEMA,
    )
    runs = series.runs(df, ["value"], max_gap and max_gap * MINUTE, min_length * MINUTE)
    assert (
        collect_sorted_rows(
            runs.select(
                "started_at", "last_seen", "value", "n_points", "covered_minutes"
            )
        )
        == expected
    )


def test_bounded_window_spans_block_boundaries(spark):
    minutes = [minute for minute, _ in generate_series_with_runs(seed=4)]
    df = make_df(
        spark,
        [{ID: "a", "date": utc_time(minute)} for minute in minutes],
        POINTS_SCHEMA,
    )
    result_df = series.with_bounded_window_columns(
        df,
        lambda window: {
            "n": F.count("*").over(series.time_range_frame(window, DAY, 4 * HOUR))
        },
        before=DAY,
        after=4 * HOUR,
    )
    expected = [
        (naive_time(minute), sum(-1440 <= other - minute <= 240 for other in minutes))
        for minute in minutes
    ]
    assert collect_sorted_rows(result_df.select("date", "n")) == expected


def test_preceding_max_propagates_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, rng.randrange(position + 9)]))
        for key in (1, 2)
        for position in sorted(rng.sample(range(900), 200))
    ]
    expected = [
        (
            *row,
            max(
                (
                    value
                    for key, position, value in rows
                    if key == row[0] and position < row[1] and value is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    df = make_df(
        spark,
        [dict(zip(["key", "place", "value"], row)) for row in rows],
        "key int, place int, value int",
    )
    assert (
        collect_sorted_rows(
            with_preceding_max(
                df, "key", ["place"], F.floor(F.col("place") / 10), top=F.col("value")
            )
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(300_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("filler"),
        (-F.col("id")).alias("key"),
    )
    numbered_df = with_global_row_number(df, ["key"])
    assert numbered_df.filter(F.col("position") != F.col("key") + 300_000).isEmpty()
    assert numbered_df.count() == 300_000
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(12) for _ in range(size)) for size in range(2, 45)
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    counts = quantiles.value_counts(
        make_df(spark, [*rows, {"key": 0}], "key int, value int"), ["key"], "value"
    )
    result_df = counts.groupBy("key").agg(
        quantiles.nearest_rank_percentile("value", 95),
        quantiles.interpolated_quantile("value", 0.25),
    )
    expected = [
        (
            size,
            values[math.ceil(95 * size / 100) - 1],
            statistics.quantiles(values, method="inclusive")[0],
        )
        for size, values in groups.items()
    ]
    assert collect_sorted_rows(result_df) == [(0, None, None), *expected]


@pytest.mark.parametrize("weight", [0.01, 0.3, 0.999, 1])
def test_exponential_smoothing_is_numerically_stable_on_long_series(spark, weight):
    rng, expected = random.Random(6), []
    values = [rng.uniform(0, 500) for _ in range(2500)]
    for value in values:
        expected.append(
            weight * value + (1 - weight) * expected[-1] if expected else value
        )
    df = make_df(
        spark,
        [{"key": 1, "day": day, "value": value} for day, value in enumerate(values)],
        "key int, day int, value double",
    )
    _, previous_levels, levels = zip(
        *collect_sorted_rows(
            exponential_smoothing(df, ["key"], "day", "value", weight).select(
                "day", "previous_level", "level"
            )
        )
    )
    assert list(levels) == pytest.approx(expected, rel=1e-12)
    assert previous_levels == (None, *levels[:-1])


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = range(300)
    star = range(300, 500)
    isolated_nodes = range(500, 503)
    edges = (
        [(a, a + 1) for a in chain[:-1]]
        + [(a, star[-1]) for a in star]
        + [(500, 500), (1, 0)]
    )
    components_df = with_connected_component(
        spark.range(503),
        "id",
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"),
    )
    by_component = groupby(
        collect_sorted_rows(components_df.select("component", "id")),
        key=lambda row: row[0],
    )
    components = sorted([node for _, node in members] for _, members in by_component)
    assert components == [list(chain), list(star), *([node] for node in isolated_nodes)]
