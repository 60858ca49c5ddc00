"""Tests for the toxicity and quality classifiers on held-out documents. The toxic terms are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayflow.llm.quality import (
    FactorizationMachine,
    margin,
    score_quality,
    train_quality,
)
from bayflow.llm.toxicity import Example, Ftrl, score_toxicity, train_toxicity
from bayflow.llm.training import SampleLimits, in_fold, sample_labelled_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    collect_doc_ids,
    generate_text,
    table,
    with_conflicting_columns,
)

MODELS = [(train_toxicity, score_toxicity), (train_quality, score_quality)]


def make_labelled_docs(spark, examples: list[tuple]):
    docs = table(spark, [(n, *example[1:]) for n, example in enumerate(examples)])
    return docs, table(
        spark, [(n, example[0]) for n, example in enumerate(examples)], LABELS_SCHEMA
    )


def test_toxicity_learns_sparse_weights_for_words_stems_and_skip_grams(spark):
    def make_example(n: int) -> tuple[int, str]:
        filler = generate_text(-n, 1 + n % 2)
        variant = n // 2 % 5
        phrase = [
            f"grumbl{filler}",
            f"yob {filler} zik",
            f"zik {filler} yob",
            "yob",
            "zik",
        ][variant]
        return (
            int(variant < 2),
            f"{generate_text(n, 20)} {phrase} {generate_text(n + 5000, 20)}",
        )

    model = train_toxicity(
        *make_labelled_docs(spark, [make_example(n) for n in range(1500)])
    )
    unseen_texts = [
        f"{generate_text(1, 50_000)} GRUMBLING!",
        "yob new word zik",
        "zik new word yob",
        generate_text(1, 50_000),
        "",
    ]
    scores = collect_sorted_rows(
        score_toxicity(table(spark, enumerate(unseen_texts)), model)
    )
    assert [score >= 0.7 for _, score in scores] == [True, True, False, False, False]
    assert len(model.indices) < 500


def test_only_statistically_significant_features_are_selected():
    bias = 0
    toxic_word = 2
    common_word = 4
    noise_word = 6
    rare_word = 8
    toxic_pair = 9
    labels = [1] * 10 + [0] * 90
    doc_features = [
        [bias, common_word, *[toxic_word, toxic_pair] * label] for label in labels
    ]
    doc_features[0] += [rare_word, rare_word, noise_word]
    doc_features[50] += [noise_word]
    doc_features[51] += [noise_word]
    scales = Ftrl(hash_bits=4).scales(
        [Example.counting(np.array(features)) for features in doc_features], labels
    )
    assert np.flatnonzero(scales).tolist() == [bias, toxic_word, toxic_pair]
    assert scales[toxic_word] == pytest.approx(
        np.log(21 * 181) - 2 * np.sqrt(1 / 10.5 + 2 + 2 + 1 / 90.5)
    )
    assert scales[toxic_pair] == scales[toxic_word] / 2


@pytest.mark.parametrize("label", [0, 1])
def test_toxicity_learns_bias_from_single_class_labels(spark, label):
    model = train_toxicity(
        *make_labelled_docs(spark, [(label, generate_text(n, 20)) for n in range(50)])
    )
    assert (
        round(score_toxicity(table(spark, [(1, "anything")]), model).first().score)
        == label
    )


def test_margin_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(7, 5))
    values = rng.normal(size=7)
    pairwise_sum = sum(
        parameters[i, 1:] @ parameters[j, 1:] * values[i] * values[j]
        for i, j in combinations(range(7), 2)
    )
    assert margin(parameters, values) == pytest.approx(
        parameters[:, 0] @ values + pairwise_sum
    )


def test_quality_learns_nonlinear_feature_interaction(spark):
    rng = random.Random(4)
    samples = [
        (rng.choice(["alpha", "gamma"]), rng.choice(["forum", None]))
        for _ in range(600)
    ]
    docs, labels = make_labelled_docs(
        spark,
        [
            (int((word == "alpha") == bool(source)), word, None, source)
            for word, source in samples
        ],
    )
    model = train_quality(
        docs,
        labels.filter("doc_id < 500"),
        [F.col("source")],
        FactorizationMachine(epochs=10),
    )
    scored_rows = (
        score_quality(docs.filter("doc_id >= 500"), model)
        .join(labels, "doc_id")
        .collect()
    )
    assert len(scored_rows) == 100 and all(
        (row.score >= 0.7) == row.label for row in scored_rows
    )


@pytest.mark.parametrize("train, score", MODELS)
def test_edge_case_rows_get_scores_that_depend_only_on_text(spark, train, score):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (4, generate_text(1, 200_000)),
        (5, "\n\n#"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    labels = table(
        spark,
        [(1, 0), (3, 1), (3, 0), (None, 1), (4, 0), (5, None), (99, 1)],
        LABELS_SCHEMA,
    )
    model = train(docs, labels)
    scored_rows = collect_sorted_rows(score(docs, model))
    assert [doc_id for doc_id, _ in scored_rows] == [None, 1, 2, 3, 3, 4, 5]
    scores = [value for _, value in scored_rows]
    assert (
        all(0 <= value <= 1 for value in scores)
        and scores[1] == scores[2]
        and scores[0] == scores[3] == scores[4]
    )
    assert (
        collect_sorted_rows(
            score(docs, train(docs.repartition(3), labels.repartition(2)))
        )
        == scored_rows
    )
    assert score(table(spark, []), model).collect() == []


@pytest.mark.parametrize("train, score", MODELS)
def test_empty_training_set_gives_neutral_score(spark, train, score):
    model = train(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score(table(spark, [(1, "anything")]), model)) == [
        (1, 0.5)
    ]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs, labels = make_labelled_docs(
        spark, [(int(n < 20), "x" * 100) for n in range(1000)]
    )
    sample = sample_labelled_documents(docs, labels, SampleLimits(rows_per_label=50))
    assert collect_sorted_rows(sample.groupBy("label").count()) == [(0, 50), (1, 20)]
    assert sample_labelled_documents(
        docs, labels, SampleLimits(text_bytes=30_000)
    ).count() == pytest.approx(300, rel=0.2)


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    docs = table(spark, zip([None, *range(-5, 30)]))
    assert collect_doc_ids(docs.filter(~in_fold(3, 1))) == [
        None,
        *[n for n in range(-5, 30) if zlib.crc32(b"%d" % n) % 3 != 1],
    ]
