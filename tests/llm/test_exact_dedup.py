"""Tests for exact deduplication."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bayflow.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    PYTHON_OPERATOR_PATTERN,
    generate_text,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "keep, best, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_tree_aggregation_matches_reference_grouping(spark, keep, best, fan_in):
    rng = random.Random(1)
    texts = [rng.choice(["hot", f"text {rng.randrange(80)}"]) for _ in range(400)]
    groups = {
        text: [i for i, other in enumerate(texts) if other == text] for text in texts
    }
    docs = table(spark, enumerate(texts)).repartition(11)
    hash_result, text_result = (
        find_copies(docs, keep, fan_in=fan_in, compare_texts=compare)
        for compare in (False, True)
    )
    expected = [
        (i, best(groups[text]), len(groups[text]), i == best(groups[text]))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(hash_result.select(*RESULT_COLUMNS))
        == collect_sorted_rows(text_result.select(*RESULT_COLUMNS))
        == expected
    )
    plan = get_physical_plan(hash_result)
    assert plan.count("SortAggregate") == 2 * {2: 4, 3: 3}[fan_in]
    assert not PYTHON_OPERATOR_PATTERN.search(plan)


def test_case_folding_applies_only_to_ascii_letters(spark):
    result = find_copies(
        table(spark, enumerate(["Été OK", "Été ok", "été ok", "OK", "ok", "ok "]))
    )
    assert collect_sorted_rows(result.select("doc_id", "keep_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    assert (
        result.filter("doc_id = 0").first().digest
        == hashlib.sha256("Été ok".encode()).digest()
    )


def test_colliding_digests_do_not_merge_different_texts(spark):
    result = find_copies(
        table(spark, enumerate(["ab", "ac", "ab"])),
        digest=lambda text: F.substring(text, 1, 1),
    )
    assert collect_sorted_rows(result.select("doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_compares_bytes_when_length_and_both_hashes_collide(spark):
    def first_char(text):
        return F.substring(text, 1, 1)

    docs = table(
        spark, enumerate(["ab", "ac", "AB", "ac", "ad", "bb", "bb", "cc"])
    ).repartition(3)
    result = find_copies(docs, digest=first_char, check=first_char, fan_in=2)
    assert collect_sorted_rows(
        result.filter("kept").select("doc_id", "group_size")
    ) == [(0, 2), (1, 2), (4, 1), (5, 2), (7, 1)]
    assert [
        keep_id
        for _, keep_id in collect_sorted_rows(result.select("doc_id", "keep_id"))
    ] == [0, 1, 0, 1, 4, 5, 5, 7]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_prefers_non_null_ids_and_keeps_one_row_per_group(spark, keep):
    result = find_copies(
        table(spark, [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (None, "c")]), keep
    )
    assert collect_sorted_rows(result.select(*RESULT_COLUMNS)) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (5, 5, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]


def test_deduplication_preserves_columns_and_compares_full_text(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, long_text + "!"),
        (6, "x", "fr"),
        (6, "x", "de"),
        (None, "y"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id", "lang")) == [
        (None, None),
        (1, None),
        (3, None),
        (5, None),
        (6, "de"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_copies(table(spark, [])).collect()
        == drop_exact_duplicates(table(spark, [])).collect()
        == []
    )
