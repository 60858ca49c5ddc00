"""Exact deduplication by tree-merging sorted runs of digests. Uses only built-in Spark functions.

Each input partition starts as one run. Each level of a binomial tree of radix ``fan_in`` merges that many adjacent
runs, keeping one entry per text with its preferred id and duplicate count so far. Runs are partitioned across all
tasks by digest, so even the root has no single-task bottleneck, and a heavily duplicated text contributes at most
``fan_in`` entries to any merge. The tree operates on hashes; only texts in duplicate groups are compared afterwards.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.llm.rows import (
    document_key,
    filter_by_keep_flags,
    salted_join,
    filter_by_document_keys,
    with_row_id,
)
from bayflow.llm.text import lower_ascii, null_to_empty
from bayflow.operators.relational import broadcast_if_small
from bayflow.workspace import checkpoint_dataframe

KeepStrategy = Literal["smallest", "largest"]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_copies(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    check: Callable[[Column], Column] = F.xxhash64,
    fan_in: int = 16,
    compare_texts: bool = True,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``document``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` for each input row.

    Among texts that are equal after ``normalise``, ``keep`` selects the smallest or largest id. Entries with the same
    digest are merged only if their text lengths and the independent ``check`` hash also match. With ``compare_texts``,
    each group is then compared byte by byte and split if its texts differ, so hash collisions cannot affect the
    result. Without it, texts are read once and never shuffled.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Repeated rows each count
    towards ``group_size``, and exactly one row per group is marked ``kept``. Empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = F.col("text")
    dedup_key = F.struct(
        digest(text).alias("digest"),
        F.octet_length(text).alias("size"),
        check(text).alias("check"),
    )

    def build_entries(df: DataFrame) -> DataFrame:
        return df.select(
            document_key(), normalise(null_to_empty(text)).alias("text")
        ).withColumn("entry", dedup_key)

    groups = _group_duplicates(build_entries(docs), keep, fan_in)
    if not compare_texts:
        return groups
    groups = checkpoint_dataframe(groups)
    collisions = _find_hash_collisions(
        build_entries(
            filter_by_document_keys(
                docs, groups.filter(F.col("group_size") > 1), "left_semi"
            )
        )
    )
    return (
        groups
        if collisions.isEmpty()
        else _group_duplicates(
            _resolve_hash_collisions(build_entries(docs), collisions), keep, fan_in
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", compare_texts: bool = True
) -> DataFrame:
    """Deduplicate ``docs`` using ``find_copies``, preserving all columns."""
    return filter_by_keep_flags(
        docs, find_copies(docs, keep, compare_texts=compare_texts)
    )


def _find_hash_collisions(entries: DataFrame) -> DataFrame:
    """Return the ``entry`` keys that map to multiple texts. Each task shuffles each distinct text only once."""
    text_counts = entries.select("entry", "text").distinct().groupBy("entry").count()
    return checkpoint_dataframe(
        text_counts.filter(F.col("count") > 1).select(
            "entry", F.lit(True).alias("collides")
        )
    )


def _resolve_hash_collisions(entries: DataFrame, collisions: DataFrame) -> DataFrame:
    """Disambiguate colliding ``entry`` keys by adding the full text to the key."""
    flagged = entries.join(broadcast_if_small(collisions), "entry", "left")
    return flagged.withColumn(
        "entry",
        F.col("entry").withField("text", F.when(F.col("collides"), F.col("text"))),
    )


def _group_duplicates(entries: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Build the ``find_copies`` output, treating rows with the same ``entry`` key as duplicates."""
    rows = with_row_id(
        entries.select("document", "entry", F.spark_partition_id().alias("run"))
    )
    doc_id = F.col("document.doc_id")
    agg_func, null_rank = (
        (F.min, doc_id.isNull()) if keep == "smallest" else (F.max, doc_id.isNotNull())
    )
    sort_key = F.struct(null_rank.alias("rank"), doc_id, "row")
    leaves = rows.select(
        "run", "entry", sort_key.alias("keeper"), F.lit(1).alias("group_size")
    )
    root = _merge_tree(leaves, agg_func, fan_in)

    canonical_row = F.coalesce("keeper", sort_key)
    return salted_join(
        rows, root.filter(F.col("group_size") > 1), "entry", spread_by="row"
    ).select(
        doc_id,
        "document",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_row["row"] == F.col("row")).alias("kept"),
        "entry.digest",
    )


def _merge_tree(
    runs: DataFrame, agg_func: Callable[[str], Column], fan_in: int
) -> DataFrame:
    """Merge runs in groups of ``fan_in`` until a single run remains.

    Aggregating a struct forces sort-based rather than hash aggregation: map tasks pre-aggregate their sorted run, and
    reduce tasks merge in digest order, spilling to disk if needed.
    """
    max_run_id = runs.agg(F.max("run")).first()[0] or 0
    while True:
        parent_run = F.floor(F.col("run") / fan_in).alias("run")
        runs = runs.groupBy(parent_run, "entry").agg(
            agg_func("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
        max_run_id //= fan_in
        if not max_run_id:
            return runs.drop("run")
