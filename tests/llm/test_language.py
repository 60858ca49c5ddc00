"""Tests for language span detection using three synthetic languages, two of which share a script."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayflow.llm import viterbi
from bayflow.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    WORDS,
    collect_doc_ids,
    make_lexicon,
    generate_text,
    table,
    with_conflicting_columns,
)

LEXICONS = {
    "aa": WORDS,
    "bb": make_lexicon("sch ü eit pf zw öl ich ber ung"),
    "cc": make_lexicon("да жи ло ще ру ны вя ко"),
}


def generate_language_text(lang: str, length: int, seed: int = -1) -> str:
    return generate_text(1000 - seed, length, LEXICONS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for n in range(40)
        for lang in LEXICONS
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
        (3, "unknown", "und"),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, rows + edge_case_rows * 2)),
        docs_per_language=30,
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_path_score_matches_reference_recurrence(monkeypatch, seed):
    monkeypatch.setattr(viterbi, "_BLOCK", 7)
    rng = np.random.default_rng(seed)
    scores = rng.integers(-5, 6, (1 + seed % 4, 1 + 5 * seed))
    penalty = seed % 7
    best_scores = scores[:, 0]
    for step_scores in scores.T[1:]:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + step_scores
    spans = viterbi.decode_spans(scores, penalty)
    assert (spans[0][0], spans[-1][1]) == (0, scores.shape[1]) and all(
        a[1] == b[0] for a, b in pairwise(spans)
    )
    assert (
        sum(scores[state, start:end].sum() - penalty for start, end, state in spans)
        + penalty
        == best_scores.max()
    )


def test_multilingual_text_is_split_at_language_boundaries(spark, model):
    segments = [
        ("bb", generate_language_text("bb", 30).upper()),
        ("aa", generate_language_text("aa", 3000)),
        ("cc", generate_language_text("cc", 1)),
        ("und", "ελληνικά λέξη"),
    ]
    text = "😀 " + " -- ".join(segment for _, segment in segments)
    row = identify_languages(table(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang == "aa" and row.score == pytest.approx(
        row.spans[1].n_letters / sum(map(str.isalpha, text))
    )


def test_switch_penalty_prevents_split_on_single_loanword(spark, model):
    row = identify_languages(
        table(
            spark,
            [
                (
                    1,
                    f"{generate_language_text('aa', 20)} ich {generate_language_text('aa', 20)}",
                )
            ],
        ),
        model,
    ).first()
    assert [span.lang for span in row.spans] == ["aa"]


def test_only_text_without_letters_is_undetermined(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [
        (None, generate_language_text("bb", 200_000)),
        (1, None),
        (2, ""),
        (3, "12 _ ²?"),
        (4, "語"),
        (4, "語"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(table(spark, rows)), model
    ).drop("spans")
    assert collect_sorted_rows(predictions) == [
        (None, "bb", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (4, "aa", 0),
    ]
    assert identify_languages(table(spark, []), model).collect() == []


def test_malformed_bytes_are_not_letters(spark, model):
    # Synthetic input that is deliberately invalid UTF-8.
    docs = table(spark, [(1, generate_language_text("bb", 9))]).withColumn(
        "text", F.concat(F.lit(b"\xff").cast("string"), "text")
    )
    assert identify_languages(docs, model).first().lang == "bb"


def test_filter_keeps_documents_with_half_their_letters_in_target_languages(
    spark, model
):
    mixed_text = f"{generate_language_text('aa', 20)} {generate_language_text('bb', 20)} {generate_language_text('cc', 20)}"
    rows = [
        (None, generate_language_text("aa", 9)),
        (1, mixed_text),
        (1, mixed_text),
        (2, "xqjx qqxj jxxq"),
        (3, "語語"),
        (4, None),
        (5, "42"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    assert filter_by_language(docs, model).dtypes == docs.dtypes
    assert collect_doc_ids(filter_by_language(docs, model)) == [None, 1, 1]
    assert collect_doc_ids(filter_by_language(docs, model, wanted=["aa"])) == [None]


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs = table(spark, [(1, "words"), (2, "42")])
    model = train_language_model(docs)
    assert (
        collect_sorted_rows(identify_languages(docs, model).select("lang"))
        == [("und",)] * 2
    )
    assert collect_doc_ids(filter_by_language(docs, model)) == [1]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            table(spark, [(1, "x", lang) for lang in "abc"]), max_languages=2
        )
