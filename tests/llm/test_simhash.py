"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force, all-pairs reference."""

import random
import re

import pytest
import xxhash

from bayflow.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_copies,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    collect_doc_ids,
    generate_text,
    table,
    with_conflicting_columns,
)

HASH_SPACE_SIZE = 2**64


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_components_match_brute_force_reference(spark):
    base_text = generate_text(1, 900)
    long_text = generate_text(2, 40_000)
    texts = [
        None,
        "",
        " \t\v",
        "One",
        "one",
        "One\fTwo",
        "a b É c",
        "a b é c",
        "a b c d",
        long_text,
        long_text + " x",
    ]
    texts += [f"{base_text} {generate_text(n, n % 9)}" for n in range(60)] + [
        generate_text(n, 30) for n in range(100, 130)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    similar_pairs = [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= 2
    ]
    component_ids = reference_connected_components(range(len(texts)), similar_pairs)

    result = (
        find_near_copies(table(spark, enumerate(texts)), crowd=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.fingerprint % HASH_SPACE_SIZE, row.component_id, row.kept)
        for row in result
    ] == [
        (fingerprints[i], component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "max_distance, crowd", [(0, 4), (1, 4), (2, 1), (2, 8), (2, 10_000), (3, 8)]
)
def test_components_are_independent_of_bucket_search_strategy(
    spark, max_distance, crowd
):
    rng = random.Random(3)
    random_walk = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(150):
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(300)
    ]
    fingerprints = {
        value - HASH_SPACE_SIZE * (value >> 63) for value in random_walk + cluster
    }

    edges = link_similar_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"), max_distance, crowd
    )
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % HASH_SPACE_SIZE).bit_count() <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, collect_sorted_rows(edges)
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    dense_cluster = spark.range(1024).toDF("fingerprint")
    assert (
        link_similar_fingerprints(dense_cluster, max_distance=2, crowd=16).count()
        == 5 * 1023
    )


def test_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(4, 50)
    rows = [
        (None, text),
        (8, text),
        (8, text),
        (9, text.upper()),
        (3, None),
        (2, " "),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_doc_ids(deduplicated) == [None, 2, 8]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
