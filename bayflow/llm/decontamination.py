"""Finding benchmark items inside documents by MinHash containment search. Only built-in functions are used.

A short item and a long document have almost no Jaccard similarity, so only the items are sketched, and all shingles
of a document are screened against the sketches (Koslicki and Zabeti 2019). As in LSH Ensemble (Zhu et al. 2016),
items are partitioned by size and each partition is tuned to its upper bound: its bottom-k sketches are longer than
the number of shingles that a contained item may lack. So the screen misses nothing, and what passes it is verified
on the shingles themselves.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.llm.rows import (
    BROADCAST_KEYS,
    document_key,
    salted_join,
    filter_by_document_keys,
)
from bayflow.llm.text import words
from bayflow.operators.relational import broadcast_if_small, with_columns_evaluated_once
from bayflow.workspace import checkpoint_dataframe

# A candidate must hit at least this many hashes of a sketch, so one stock phrase doesn't make it one.
_MIN_HITS = 3
_ITEMS_VERIFIED_AT_ONCE = 256


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_words: int = 3,
) -> DataFrame:
    """Each document and benchmark item of whose distinct shingles the document holds a share of ``threshold`` or more.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``document``, ``item_id``, ``n_shingles``,
    ``n_shared`` and ``containment``. Words are runs of letters and digits, whatever their case and punctuation. An
    item that is shorter than a shingle must appear whole; one of fewer than ``min_words`` proves nothing.

    Null and empty texts match nothing, null ids are reported as such, and repeated rows on either side give one
    pair. Without documents or items there are no pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shingled = _shingle_items(items, shingle_words, threshold, max(1, min_words))
    widths = sorted(
        row.width for row in shingled.select("width").distinct().collect()
    ) or [shingle_words]
    candidates = checkpoint_dataframe(
        _find_candidates(docs, _build_sketches(shingled, threshold), widths)
    )
    return _verify_candidates(docs, shingled, candidates, widths)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no item, repeated ones too, with all their columns."""
    found = find_contamination(docs, items, shingle_words, threshold)
    return filter_by_document_keys(
        docs, checkpoint_dataframe(found.select("document").distinct()), "left_anti"
    )


def _build_shingles(width: int, combine: Callable[..., Column]) -> Column:
    """The distinct values of ``combine`` over each ``width`` consecutive ``words``, or over all if there are fewer.

    The words are fetched one by one, because ``slice`` would copy the whole text for every shingle.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return F.array_distinct(
        F.transform(
            starts, lambda at: combine(*[F.get("words", at + k) for k in range(width)])
        )
    )


def _join_words(*shingle: Column) -> Column:
    return F.concat_ws(" ", *shingle)


def _with_words(rows: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(rows, {"words": words("text")})


def _min_required_matches(size: Column, threshold: float) -> Column:
    """The fewest of ``size`` shingles that reach the threshold. Decimals keep 0.7 of 10 from rounding up to 8."""
    return F.ceil(size.cast("int") * F.lit(threshold).cast("decimal(13, 12)")).cast(
        "int"
    )


def _shingle_items(
    items: DataFrame, shingle_words: int, threshold: float, min_words: int
) -> DataFrame:
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    return checkpoint_dataframe(
        _with_words(items.select("item_id", "text").distinct())
        .filter(F.size("words") >= min_words)
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .select(
            item.alias("item"),
            "width",
            _build_shingles(shingle_words, _join_words).alias("shingles"),
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("needed", _min_required_matches(F.col("size"), threshold))
    )


def _build_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """One row per ``item`` and ``hash`` of its sketch, with the ``min_hits`` that a containing document must score.

    Partitions end at the powers of two. Hashes that other items share rank last, so that the wording common to a
    whole benchmark doesn't pair every item with every document that uses it.
    """
    upper_bound = F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("int")
    sketch_size = F.least(
        "size", upper_bound - _min_required_matches(upper_bound, threshold) + _MIN_HITS
    )
    shingles = items.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    hashes = shingles.withColumn("hash", F.xxhash64(F.split("shingle", " "))).drop(
        "shingle"
    )
    shared = (
        hashes.groupBy("hash")
        .agg(F.count("*").alias("n_items"))
        .filter(F.col("n_items") > 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("n_items"), "hash")
    )
    return checkpoint_dataframe(
        salted_join(hashes, shared, "hash", spread_by="item")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sketch_size)
        .select(
            "hash",
            "item",
            "needed",
            (sketch_size - F.col("size") + F.col("needed")).alias("min_hits"),
        )
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """The pairs of ``document`` and ``item`` that may reach the threshold. Only hits on a sketch are aggregated."""
    hashes = F.concat(*[_build_shingles(width, F.xxhash64) for width in widths])
    # The words are dropped first, or each exploded row would carry them all. A plain explode would hash them twice.
    return (
        _with_words(docs.select(document_key(), "text"))
        .select("document", F.size("words").alias("n_words"), hashes.alias("hashes"))
        .select("document", "n_words", F.explode_outer("hashes").alias("hash"))
        .join(broadcast_if_small(sketches, BROADCAST_KEYS), "hash")
        .filter(F.col("n_words") >= F.col("needed"))
        .groupBy("document", "item", "min_hits")
        .count()
        .filter(F.col("count") >= F.col("min_hits"))
        .select("document", "item")
    )


def _verify_candidates(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compare shingles as text. A document is shingled once for a whole block of its candidate items."""
    place = F.row_number().over(Window.partitionBy("document").orderBy("item"))
    blocks = (
        salted_join(candidates, items, "item", spread_by="document", how="inner")
        .withColumn("block", F.ceil(place / _ITEMS_VERIFIED_AT_ONCE))
        .groupBy("document", "block")
        .agg(
            F.collect_list(
                F.struct("item.item_id", "shingles", "size", "needed")
            ).alias("items")
        )
    )
    texts = (
        filter_by_document_keys(docs, candidates, "left_semi")
        .select(document_key(), "text")
        .dropDuplicates(["document"])
    )
    present = F.array_intersect(
        F.concat(*[_build_shingles(width, _join_words) for width in widths]),
        F.flatten("items.shingles"),
    )

    def overlaps(found: Column) -> Column:
        return F.transform(
            "items",
            lambda item: item.withField(
                "n_shared", F.size(F.array_intersect(found, item["shingles"]))
            ),
        )

    # As the argument of a lambda, the intersection is computed once per block rather than once per item.
    return (
        _with_words(texts.join(blocks, "document"))
        .select("document", F.inline(F.transform(F.array(present), overlaps)[0]))
        .filter(F.col("n_shared") >= F.col("needed"))
        .select(
            "document.doc_id",
            "document",
            "item_id",
            F.col("size").cast("long").alias("n_shingles"),
            F.col("n_shared").cast("long"),
            (F.col("n_shared") / F.col("size")).alias("containment"),
        )
    )
