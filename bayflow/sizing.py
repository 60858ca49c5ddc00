"""Partition sizing that keeps task size bounded as the archive grows.

Spark sizes tasks by compressed bytes. A reading is about twenty times larger in memory than in Parquet, so by
default a task gets millions of rows, and its sorts and aggregations spill to disk.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.session import configured
from bayflow.workspace import checkpoint_dataframe

ROWS_PER_TASK = 500_000

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Shuffle size of the narrowest rows (time series points).
_SHUFFLED_BYTES_PER_ROW = 16
# Spark's 4 MB default would dwarf the archive's file sizes, giving each task the same number of files and putting the
# largest files all in one task.
_BYTES_PER_OPENED_FILE = 32 * 1024
# A run of rows gets its own file only if it is large enough that a task writes at most this many such files.
_FILES_PER_TASK = 20


def estimate_task_count(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` readings, with a minimum of one."""
    return max(1, ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def bounded_tasks(stored: DataFrame) -> Iterator[int]:
    """Temporarily scale scan and shuffle parallelism to the size of ``stored``, and yield the task count.

    This triggers a row count, which is cheap for Parquet. Higher partition counts set on the session are preserved.
    """
    spark = stored.sparkSession
    n_tasks = max(
        estimate_task_count(stored.count()), spark.sparkContext.defaultParallelism
    )
    parallelism_conf = {
        key: str(max(n_tasks, int(spark.conf.get(key) or 1)))
        for key in (_MIN_SCAN_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY)
    }
    size_conf = {
        _ADVISORY_PARTITION_SIZE_KEY: str(ROWS_PER_TASK * _SHUFFLED_BYTES_PER_ROW),
        _FILE_OPEN_COST_KEY: str(_BYTES_PER_OPENED_FILE),
    }
    with configured(spark, {**parallelism_conf, **size_conf}):
        yield n_tasks


def materialise_with_bounded_tasks(
    build_report: Callable[[DataFrame], DataFrame], stored: DataFrame
) -> DataFrame:
    """Eagerly checkpoint a report under ``bounded_tasks``. The report should be much smaller than its input."""
    with bounded_tasks(stored):
        return checkpoint_dataframe(build_report(stored))


def in_clustered_runs(stored: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a predicate for rows already clustered by ``key`` well enough to fill a file without a shuffle.

    The predicate uses each row's file path and row index, so it is never null and is deterministic across scans of
    ``stored``. Return None if no rows qualify or if ``stored`` isn't a plain Parquet scan.
    """
    run_id_sql = f"xxhash64(_metadata.file_path, _metadata.row_index div {ROWS_PER_TASK}, {', '.join(key)})"
    try:
        stored.metadataColumn("_metadata")
        run_counts_df = stored.selectExpr(f"{run_id_sql} as run").groupBy("run").count()
    except AnalysisException:
        return None
    run_ids = [
        f"{row.run:d}L"
        for row in run_counts_df.filter(
            F.col("count") >= ROWS_PER_TASK // _FILES_PER_TASK
        ).collect()
    ]
    return F.expr(f"{run_id_sql} in ({', '.join(run_ids)})") if run_ids else None
