"""Tests for the named queries against their SQL specs, using sample data, edge cases and empty tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from bayflow.catalog import has_sql_spec, discover_queries, load_sql_spec
from bayflow.session import configured
from tests.compare import assert_same_rows, get_physical_plan, run_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_sql_spec(name)]
# connector_table_setup describes its two tables even when they are empty; see test_worked_examples.py.
INEXACT_QUERIES = [
    name
    for name in QUERIES
    if not has_sql_spec(name) and name != "connector_table_setup"
]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of written or checkpointed DataFrames, since the final plan omits their lineage."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df) -> None:
        def wrapper(self, *args, original=getattr(cls, method_name), **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "text"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    return plans


@pytest.mark.parametrize(
    "name", ["poll_health", "snapshot_changes", "day_profile_report"]
)
def test_query_matches_sql_spec_with_multiple_range_partitions(spark, data_dirs, name):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            QUERIES[name](spark, data_dirs["awkward"]),
            run_sql(data_dirs["awkward"], load_sql_spec(name)),
        )


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_query_without_sql_spec_returns_no_rows_for_empty_tables(
    spark, data_dirs, name
):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []


def test_unknown_sql_spec_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_spec("no_such_query")
