"""Tests for benchmark contamination detection against a brute-force, all-pairs reference."""

import random
import re
from fractions import Fraction

import pytest

from bayflow.llm import decontamination, rows
from bayflow.llm.decontamination import drop_contaminated, find_contamination
from bayflow.session import configured
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    PYTHON_OPERATOR_PATTERN,
    collect_doc_ids,
    generate_text,
    table,
    with_conflicting_columns,
)

OVERLAP_COLUMNS = ("doc_id", "item_id", "n_shingles", "n_shared")


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize(
    "threshold, broadcast_keys", [("0.8", 1_000_000), ("0.3", 0), ("1", 1_000_000)]
)
def test_prefilter_has_no_false_negatives_across_item_lengths(
    spark, monkeypatch, threshold, broadcast_keys
):
    rng = random.Random(5)
    items = [
        generate_text(length, length)
        for length in (5, 6, 9, 12, 13, 14, 20, 21, 36, 37, 69, 150)
    ]
    texts = []
    for n in range(150):
        passages = [
            words[: round(len(words) * rng.uniform(0.5, 1.1))]
            for words in map(str.split, rng.sample(items, 3))
        ]
        texts.append(
            " ".join(
                f"{generate_text(1000 + n, rng.randrange(200))} {' '.join(words)}"
                for words in passages
            )
        )
    overlaps = [
        (i, j, len(item_shingles), len(item_shingles & doc_shingles))
        for i, doc_shingles in enumerate(map(shingles, texts))
        for j, item_shingles in enumerate(map(shingles, items))
    ]

    monkeypatch.setattr(decontamination, "_ITEMS_VERIFIED_AT_ONCE", 2)
    for module in (decontamination, rows):
        monkeypatch.setattr(module, "BROADCAST_KEYS", broadcast_keys)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = table(spark, enumerate(texts))
        benchmark = table(spark, enumerate(items), BENCHMARK_SCHEMA)
        matches = find_contamination(docs, benchmark, threshold=float(threshold))
        assert collect_sorted_rows(matches.select(*OVERLAP_COLUMNS)) == [
            row for row in overlaps if row[3] >= Fraction(threshold) * row[2]
        ]
        assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(matches))


def test_short_items_require_full_match_ignoring_case_and_punctuation(spark):
    items = [
        (1, "What is zorp?"),
        (2, "is zorp"),
        (3, None),
        (4, ""),
        (None, "één twee drie vier"),
        (1, "What is zorp?"),
    ]
    long_text = f"{generate_text(1, 100_000)} WHAT -- is\nzorp"
    docs = [
        (1, long_text),
        (2, "what is a zorp"),
        (None, "Één, twee, drie, vier!"),
        (4, None),
        (5, ""),
        (1, long_text),
    ]
    matches = find_contamination(
        with_conflicting_columns(table(spark, docs)),
        with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
    )
    assert collect_sorted_rows(matches.select(*OVERLAP_COLUMNS)) == [
        (None, None, 1, 1),
        (1, 1, 1, 1),
    ]


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 14)
    at_threshold, below_threshold = (
        " ".join(item.split()[:length]) for length in (12, 11)
    )
    rows = [
        (1, at_threshold),
        (1, "clean"),
        (2, below_threshold),
        (2, below_threshold),
        (None, item),
        (None, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    clean_docs = drop_contaminated(docs, table(spark, [(0, item)], BENCHMARK_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    assert collect_doc_ids(clean_docs) == [None, 1, 2, 2]


def test_empty_corpus_or_benchmark_produces_no_matches(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(0, generate_text(1, 9))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert collect_doc_ids(
        drop_contaminated(
            table(spark, [(1, generate_text(1, 9))]), table(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [1]
