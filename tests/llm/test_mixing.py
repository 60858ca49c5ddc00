"""Tests for hierarchical token budget allocation and mixture sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bayflow.llm import mixing
from bayflow.llm.mixing import MixtureLevel, allocate_token_budget, sample_mixture
from bayflow.llm.rows import document_key
from bayflow.llm.text import count_words
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

AVAILABLE_BY_GROUP = {
    ("web", "en"): 1000,
    ("web", "fr"): 10,
    ("books", "en"): 100,
    ("books", "fr"): 50,
    ("spam", "en"): 500,
}
MIXTURE_LEVELS = [MixtureLevel("source", {"spam": 0}), MixtureLevel("lang")]


@pytest.mark.parametrize(
    "levels, budget, epochs, web, books",
    [
        (MIXTURE_LEVELS, 40, 1, (10, 10), (10, 10)),
        (MIXTURE_LEVELS, 200, 1, (90, 10), (50, 50)),
        (MIXTURE_LEVELS, 200, 3, (70, 30), (50, 50)),
        (MIXTURE_LEVELS, 600, 1, (440, 10), (100, 50)),
        (MIXTURE_LEVELS, 9999, 1, (1000, 10), (100, 50)),
        (MIXTURE_LEVELS, 7, 1, (2, 1), (2, 2)),
        (
            [MIXTURE_LEVELS[0], MixtureLevel("lang", {"en": 4, ("books", "en"): 0.25})],
            100,
            1,
            (40, 10),
            (10, 40),
        ),
    ],
    ids=[
        "by weight",
        "sibling first",
        "more epochs",
        "then ancestor",
        "too little",
        "odd tokens",
        "branch weight",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, levels, budget, epochs, web, books
):
    available_tokens = table(
        spark,
        [(list(leaf), n_tokens) for leaf, n_tokens in AVAILABLE_BY_GROUP.items()],
        "leaf array<string>, supply long",
    )
    assert dict(
        collect_sorted_rows(
            allocate_token_budget(available_tokens, levels, budget, epochs)
        )
    ) == dict(zip(AVAILABLE_BY_GROUP, web + books))


def test_each_leaf_samples_full_epochs_then_partial_epoch_in_seeded_order(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_RANGE_BITS", 2)
    docs = table(
        spark,
        [
            (n, generate_text(n, 1 + n % 13), None, "rare" if n % 10 == 0 else "hot")
            for n in range(300)
        ],
    )
    expected = []
    for source in ("hot", "rare"):
        remaining_budget = 500
        for epoch in range(3):
            sort_key = F.xxhash64(
                F.lit(7), F.lit(epoch).cast("long"), F.xxhash64(document_key())
            )
            for row in (
                docs.filter(F.col("source") == source).orderBy(sort_key).collect()
            ):
                if n_used := min(remaining_budget, 1 + row.doc_id % 13):
                    expected.append((row.doc_id, epoch, n_used))
                    remaining_budget -= n_used
    mixture = sample_mixture(
        docs.repartition(5),
        [MixtureLevel("source")],
        count_words("text"),
        budget=1000,
        max_epochs=3,
        seed=7,
    )
    assert collect_sorted_rows(mixture.select("doc_id", "epoch", "n_used")) == sorted(
        expected
    )


def test_mixture_groups_null_labels_drops_blank_texts_and_samples_duplicates_equally(
    spark,
):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (3, "w x y z", "en", "a"),
        (3, "w x y z", "en", "a"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (None, generate_text(1, 100_000))])
    )
    mixture = sample_mixture(docs, MIXTURE_LEVELS, count_words("text"), budget=12)
    assert Counter(mixture.columns) == Counter({*docs.columns, "n_used"})
    assert collect_sorted_rows(
        mixture.select("doc_id", "leaf", "epoch", "n_tokens", "n_used")
    ) == [
        (None, (None, None), 0, 100_000, 6),
        (3, ("a", "en"), 0, 4, 3),
        (3, ("a", "en"), 0, 4, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(table(spark, []), MIXTURE_LEVELS, count_words("text")).collect()
        == []
    )


def test_negative_weight_raises():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
