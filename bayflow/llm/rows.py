"""Helpers for joining results computed on hashes back to the source rows.

Ids may be null or duplicated, so documents are keyed by their id and a hash of their text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayflow.operators.relational import broadcast_if_small
from bayflow.workspace import checkpoint_dataframe

# One million rows of two or three numbers fit in a hash table of under 100 MB.
BROADCAST_KEYS = 1_000_000


def document_key() -> Column:
    """Build the non-null composite key ``document``, which is equal for rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id to distinguish duplicate rows. Checkpointing keeps it stable after executor loss."""
    return checkpoint_dataframe(df.withColumn("row", F.monotonically_increasing_id()))


def salted_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per ``key``, salting the join key to handle skew.

    A salt derived from ``spread_by`` distributes each key's rows across all tasks. Lookup rows are replicated only for
    the salts that occur, so rare keys add no overhead. ``df`` is read twice and should be materialised.
    """
    salted_df = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = salted_df.select(key, "salt").distinct().join(table, key)
    return salted_df.join(salted_lookup, [key, "salt"], how).drop("salt")


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join on ``keys_df.document``.

    ``keys_df`` should be materialised. Up to ``BROADCAST_KEYS`` keys are broadcast, which avoids shuffling the text.
    """
    keys = broadcast_if_small(keys_df.select("document"), BROADCAST_KEYS)
    return docs.join(keys, document_key() == keys["document"], how)


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has one row with ``document`` and ``kept`` per input row.

    If only some rows with the same id and text are flagged as kept, return the first, ordered by the other columns.
    """
    flags = keep_flags.groupBy("document").agg(
        F.bool_or("kept").alias("any_kept"), F.bool_and("kept").alias("all_kept")
    )
    affected_keys = checkpoint_dataframe(flags.filter(~F.col("all_kept")))
    unaffected_docs = filter_by_document_keys(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("any_kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = filter_by_document_keys(docs, duplicate_keys, "left_semi").select(
        document_key(), F.struct("*").alias("whole")
    )
    deduplicated = duplicates.groupBy("document").agg(
        F.min_by("whole", F.col("whole").cast("string")).alias("whole")
    )
    return unaffected_docs.union(deduplicated.select("whole.*"))
