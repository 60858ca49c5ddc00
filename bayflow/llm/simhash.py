"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Each fingerprint is split into ``3 * max_distance`` blocks. Similar fingerprints differ in at most ``max_distance``
blocks, so some combination of the other blocks gives them a common join key. A distance of 2 yields 15 keys of about
43 bits: unrelated texts rarely collide even among billions, and a bucket holds at most 2^22 distinct fingerprints.
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.llm.rows import (
    document_key,
    filter_by_keep_flags,
    salted_join,
    with_row_id,
)
from bayflow.llm.text import to_utf8_bytes
from bayflow.operators.components import with_connected_component
from bayflow.workspace import checkpoint_dataframe

_SEED = 42
_MAX_CELLS_PER_CHUNK = 1 << 20


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``document``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the smallest id in the
    row's connected component, and one row with that id is flagged as ``kept``. ``crowd`` is the bucket size threshold
    that selects the search strategy; it does not affect the result.

    Null or blank text has fingerprint zero and is linked like any other. ``component_id`` is null only if every id in
    the component is null. Identical rows count as duplicates. Empty input returns no rows.
    """
    rows = with_row_id(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    doc_id = F.col("document.doc_id")
    sort_key = F.struct(doc_id.isNull().alias("unnamed"), doc_id, "row")
    fingerprints = checkpoint_dataframe(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )

    edges = link_similar_fingerprints(
        fingerprints.select("fingerprint"), max_distance, crowd
    )
    members = checkpoint_dataframe(
        with_connected_component(fingerprints, "fingerprint", edges)
    )
    components = members.groupBy("component").agg(F.min("keeper").alias("keeper"))
    representatives = salted_join(
        members.drop("keeper"), components, "component", spread_by="fingerprint"
    )
    return salted_join(rows, representatives, "fingerprint", spread_by="row").select(
        doc_id,
        "document",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_copies`` component, preserving all columns."""
    return filter_by_keep_flags(
        docs, find_near_copies(docs, shingle_words, max_distance)
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lower-cased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(_shingle_hashes(value.as_py(), shingle_words))
                for value in texts
            ],
            pa.int64(),
        )

    return simhash(to_utf8_bytes(text))


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def _compute_simhash(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for chunk in _chunk_slices(len(hashes), cells_each=64):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _chunk_slices(length: int, cells_each: int) -> Iterator[slice]:
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // cells_each)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Buckets of up to ``crowd`` fingerprints are self-joined and the candidate pairs
    verified. In larger buckets, caused by large near-duplicate clusters, each member probes for its possible
    neighbours instead and emits at most one edge, which keeps the work linear.
    """
    exploded = fingerprints.select(
        "fingerprint", F.explode(F.lit(_block_masks(max_distance))).alias("mask")
    )
    bucket_keys = ["mask", "blocks"]
    candidates = checkpoint_dataframe(
        exploded.withColumn("blocks", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .withColumn("size", F.count("*").over(Window.partitionBy(*bucket_keys)))
        .filter(F.col("size") > 1)
    )

    small_buckets = candidates.filter(F.col("size") <= crowd)
    a, b = (
        small_buckets.select(*bucket_keys, F.col("fingerprint").alias(name))
        for name in "ab"
    )
    is_similar = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    small_bucket_edges = (
        a.join(b, bucket_keys)
        .filter((F.col("a") < F.col("b")) & is_similar)
        .select("a", "b")
    )

    def build_spanning_edges(bucket: pa.Table) -> pa.Table:
        values = np.sort(bucket["fingerprint"].to_numpy())
        roots = values[_find_roots_by_probing(values, max_distance)]
        return pa.table({"a": roots[roots != values], "b": values[roots != values]})

    large_bucket_edges = (
        candidates.filter(F.col("size") > crowd)
        .groupBy(*bucket_keys)
        .applyInArrow(build_spanning_edges, "a long, b long")
    )
    return small_bucket_edges.union(large_bucket_edges)


def _block_masks(max_distance: int) -> np.ndarray:
    """For each combination of ``max_distance`` blocks allowed to differ, return a bitmask of the remaining blocks."""
    n_blocks = max(1, 3 * max_distance)
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return ~np.array(
        [sum(excluded) for excluded in combinations(blocks, max_distance)], np.uint64
    ).view(np.int64)


def _find_roots_by_probing(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each of the sorted ``values``, return the index of the first value in its connected component."""
    varying_mask = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << position for position in range(64) if varying_mask >> position & 1]
    masks = [
        sum(subset)
        for distance in range(1, max_distance + 1)
        for subset in combinations(bits, distance)
    ]
    flip_masks = np.array(masks, np.uint64).view(np.int64)
    roots = np.arange(len(values))
    for chunk in _chunk_slices(len(values), cells_each=len(flip_masks)):
        neighbours = values[chunk, None] ^ flip_masks
        indices = np.searchsorted(values, neighbours) % len(values)
        is_match = values[indices] == neighbours
        roots = _union_roots(
            roots, chunk.start + is_match.nonzero()[0], indices[is_match]
        )
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each pair's larger root to the smaller, compress paths, and repeat."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
