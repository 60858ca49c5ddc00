"""Line-level deduplication to remove boilerplate shared by many documents. Uses only built-in Spark functions.

Line hashes are stored in sorted runs, each a bucketed Parquet table. A new batch is anti-joined against the existing
runs to find previously unseen lines, then written as its own run. This is a bucketed sort-merge join, so existing runs
are neither shuffled nor re-sorted. Once a level has ``fan_in`` runs, they are compacted into one run at the next level,
so the number of runs grows logarithmically with the number of batches.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.llm.rows import document_key, salted_join, get_shuffle_partitions
from bayflow.llm.text import WHITESPACE, lower_ascii, null_to_empty
from bayflow.operators.relational import union_by_name, with_columns_evaluated_once
from bayflow.session import configured
from bayflow.sources.files import HadoopFileSystem
from bayflow.workspace import checkpoint_dataframe, new_scratch_path

# 128 bits make a collision unlikely even among a trillion lines.
_HASH_BYTES = 16
_RUN_SCHEMA = "hash binary, n_docs bigint, owner bigint"
_TRUST_SORTED_BUCKETS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    """A sorted run of line hashes covering batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return "run-" + "-".join(map(str, self))


class LineIndex:
    """An index of each line's document count and owning document, persisted in a folder across batches and sessions.

    Lines are keyed by their text with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than ``min_length``
    code points aren't indexed. A key's owner is the largest id containing it in the batch where it first appears, and
    never changes. A document must not span batches. Runs are committed by rename, so a crash leaves no partial run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = 20, fan_in: int = 4
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._min_length = min_length
        self._fan_in = fan_in

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Any others in the folder have been compacted and can be deleted."""
        stored_runs = [
            IndexRun(*map(int, path.rsplit("-", 4)[1:]))
            for path in self._files.glob(f"{self._folder}/run-*")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def lines(self, docs: DataFrame) -> DataFrame:
        """Checkpoint and return ``document``, ``line_no`` and ``hash`` for each line that meets ``min_length``."""
        texts = docs.select(document_key(), "text")
        lines = texts.select(
            "document", F.posexplode(_split_lines("text")).alias("line_no", "line")
        )
        keys = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
            F.length("line") >= self._min_length
        )
        line_hash = F.substring(
            F.unhex(F.sha2(lower_ascii(F.col("line")), 256)), 1, _HASH_BYTES
        )
        return checkpoint_dataframe(
            keys.select("document", "line_no", line_hash.alias("hash"))
        )

    def add(self, lines: DataFrame, batch: int) -> None:
        """Index a batch of ``lines``. Batch numbers must increase; previously added batches are skipped."""
        runs = self.runs()
        with configured(self._spark, _TRUST_SORTED_BUCKETS):
            if not runs or batch > runs[-1].last:
                run = IndexRun(
                    batch,
                    batch,
                    0,
                    runs[0].buckets if runs else get_shuffle_partitions(self._spark),
                )
                self._write(run, self._entries(lines, runs, run.buckets))
                runs.append(run)
            self._compact(runs)

    def strip(
        self, docs: DataFrame, lines: DataFrame, min_documents: int = 3
    ) -> DataFrame:
        """Remove ``lines`` that occur in at least ``min_documents`` documents from all ``docs`` except their owner.

        Returns one row per input row with ``doc_id``, ``text``, ``n_lines`` (before removal) and ``n_dropped``.
        """
        line_stats = _merge_runs(
            [self._read(run) for run in self.runs()]
            or [self._spark.createDataFrame([], _RUN_SCHEMA)]
        )
        lines_to_drop = (
            salted_join(
                lines,
                line_stats.filter(F.col("n_docs") >= min_documents),
                "hash",
                spread_by="document",
                how="inner",
            )
            .filter(~F.col("document.doc_id").eqNullSafe(F.col("owner")))
            .groupBy("document")
            .agg(F.collect_set("line_no").alias("dropped"))
        )
        flagged_docs = docs.select(document_key(), "text").join(
            lines_to_drop, "document", "left"
        )
        split_docs = with_columns_evaluated_once(
            flagged_docs,
            {
                "lines": _split_lines("text"),
                "dropped": F.coalesce("dropped", F.array()),
            },
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        return split_docs.select(
            "document.doc_id",
            F.array_join(
                F.transform(retained_indices, lambda line_no: F.get("lines", line_no)),
                "\n",
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
        )

    def _entries(
        self, lines: DataFrame, runs: list[IndexRun], n_buckets: int
    ) -> DataFrame:
        """Count the batch's documents per key, assigning an owner only to keys absent from existing runs."""
        line_docs = lines.select(
            "hash", F.col("document.doc_id").cast("long").alias("doc_id")
        ).distinct()
        entries = line_docs.groupBy("hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        entries = entries.repartition(n_buckets, "hash")
        new_entries = entries
        for run in runs:
            new_entries = new_entries.join(
                self._read(run).hint("merge"), "hash", "left_anti"
            )
        return (
            entries.drop("owner").join(
                new_entries.drop("n_docs").hint("merge"), "hash", "left"
            )
            if runs
            else entries
        )

    def _compact(self, runs: list[IndexRun]) -> None:
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            runs, input_runs = runs[: -self._fan_in], runs[-self._fan_in :]
            merged = input_runs[0]._replace(
                last=input_runs[-1].last, level=input_runs[0].level + 1
            )
            self._write(
                merged,
                _merge_runs([self._read(run) for run in input_runs]).repartition(
                    merged.buckets, "hash"
                ),
            )
            runs.append(merged)

    def _write(self, run: IndexRun, entries: DataFrame) -> None:
        table = _table_name()
        staging_path = f"{self._folder}/_{table}"
        entries.write.bucketBy(run.buckets, "hash").sortBy("hash").saveAsTable(
            table, "parquet", path=staging_path
        )
        self._spark.sql(f"DROP TABLE {table}")
        self._files.move(staging_path, f"{self._folder}/{run.name}")

    def _read(self, run: IndexRun) -> DataFrame:
        """Read a run through a short-lived external table, as Spark only gets bucketing metadata from the catalog."""
        table = _table_name()
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=f"{self._folder}/{run.name}",
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return entries


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from all but the one with the largest id.

    The corpus is added to a new ``LineIndex`` in ``batches`` of descending ids. Lines are removed only after all
    batches are indexed, so the result (see ``LineIndex.strip``) doesn't depend on the batching.

    Null or empty text counts as one empty line. Rows with the same id count as one document but each get an output
    row, and null is the smallest id. A line's owner keeps every occurrence of it. Empty input returns no rows.
    """
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-index"), min_length
    )
    lines = index.lines(docs)
    doc_id = F.col("document.doc_id")
    upper_bounds = (
        lines.agg(
            F.percentile_approx(doc_id, [(i + 1) / batches for i in range(batches)])
        ).first()[0]
        or []
    )
    batch_no = sum(
        (
            F.coalesce(doc_id <= bound, F.lit(True)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )
    for batch in range(len(upper_bounds)):
        index.add(lines.filter(batch_no == batch), batch)
    return index.strip(docs, lines, min_documents)


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    """Merge runs into one entry per key. Only the earliest run containing a key records its owner."""
    entries = union_by_name(runs)
    return entries.groupBy("hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
    )


def _table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
