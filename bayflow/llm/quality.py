"""Document quality scoring with a factorisation machine (Rendle 2010).

Hashed words, binned structural statistics and metadata each have a weight and a latent vector, and each pair of
features interacts through the dot product of their vectors. For example, a symbol ratio that indicates low quality in
prose can be acceptable alongside source code tokens. All pairwise interactions are computed in linear time as
0.5 * ((sum of vectors)^2 - sum of vectors^2).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.llm.text import WORD, hash_tokens, null_to_empty, words
from bayflow.llm.training import (
    Arrays,
    SampleLimits,
    fit_on_executor,
    iter_hash_arrays,
    sample_labelled_documents,
    sigmoid,
)
from bayflow.operators.relational import with_columns_evaluated_once

_SYMBOL = r"[^\s\p{L}\p{M}\p{N}]"

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FactorizationMachine:
    """Model dimensions and AdaGrad hyperparameters.

    Parameters are stored in a table with one row per hashed feature: its weight followed by ``rank`` latent factors.
    Token features are L2-normalised, and each structural or metadata feature has the value ``trait_value``.
    """

    hash_bits: int = 18
    rank: int = 8
    trait_value: float = 0.3
    rate: float = 0.1
    l2: float = 1e-4
    epochs: int = 4

    def features(
        self, token_hashes: np.ndarray, category_hashes: np.ndarray
    ) -> Features:
        """Return a document's sparse feature vector as distinct parameter table indices and their values."""
        shift = np.uint64(64 - self.hash_bits)
        indices, counts = np.unique(
            np.concatenate([token_hashes, category_hashes]) >> shift, return_counts=True
        )
        values = np.sqrt(counts / max(len(token_hashes), 1), dtype=np.float32)
        values[np.searchsorted(indices, category_hashes >> shift)] = self.trait_value
        return indices.astype(np.int32), values

    def fit(self, examples: Sequence[Features], labels: Sequence[int]) -> Arrays:
        """Fit the parameter ``table`` by minimising logistic loss. Features unseen in training are set to zero."""
        rng = np.random.default_rng(0)
        table = 0.01 * rng.standard_normal(
            (1 << self.hash_bits, 1 + self.rank), np.float32
        )
        squared_grad_sums = np.zeros_like(table)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)):
                indices, values = examples[i]
                parameters = table[indices]
                error = sigmoid(margin(parameters, values)) - labels[i]
                grad_terms = values @ parameters - parameters * values[:, None]
                grad_terms[:, 0] = 1
                gradient = error * values[:, None] * grad_terms + self.l2 * parameters
                squared_grad_sums[indices] = updated_sums = (
                    squared_grad_sums[indices] + gradient * gradient
                )
                table[indices] = parameters - self.rate * gradient / np.sqrt(
                    updated_sums + 1e-3
                )
        return {"table": table * squared_grad_sums.any(axis=1, keepdims=True)}


def margin(parameters: np.ndarray, values: np.ndarray) -> float:
    """Compute the linear term plus all pairwise interactions, using the sum-of-squares identity."""
    sums = values @ parameters
    sums_of_squares = (values * values) @ (parameters * parameters)
    return sums[0] + 0.5 * (sums[1:] @ sums[1:] - sums_of_squares[1:].sum())


@dataclass(frozen=True)
class QualityModel:
    """A trained model with a fixed-size parameter table (9 MB by default) and its metadata feature expressions."""

    settings: FactorizationMachine
    metadata: Sequence[Column]
    table: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    settings: FactorizationMachine = FactorizationMachine(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train a quality model on a sample of ``docs`` drawn by ``sample_labelled_documents`` and limited by ``bound``.

    Each ``metadata`` expression is a categorical feature, such as the host or a rounded size; null is its own
    category. If there are no labels, the model scores every document 0.5.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Arrays:
        examples, targets = [], []
        for batch in batches:
            examples += map(
                settings.features,
                iter_hash_arrays(batch["tokens"]),
                iter_hash_arrays(batch["traits"]),
            )
            targets += batch["label"].to_pylist()
        return settings.fit(examples, targets)

    sample = sample_labelled_documents(
        docs, labels, bound, metadata=_hash_categorical_features("metadata", metadata)
    )
    return QualityModel(
        settings, metadata, **fit_on_executor(_extract_features(sample), fit_batches)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, using its full text and without a shuffle.

    Null text is treated as empty. Null and duplicate ids are preserved. Empty input returns no rows.
    """
    settings = model.settings
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)

    @F.arrow_udf("double")
    def predict_quality(token_hashes: pa.Array, category_hashes: pa.Array) -> pa.Array:
        features = map(
            settings.features,
            iter_hash_arrays(token_hashes),
            iter_hash_arrays(category_hashes),
        )
        return pa.array(
            [
                sigmoid(margin(broadcast_table.value.take(indices, axis=0), x))
                for indices, x in features
            ],
            pa.float64(),
        )

    inputs = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        _hash_categorical_features("metadata", model.metadata),
    )
    return with_columns_evaluated_once(
        _extract_features(inputs), {"score": predict_quality("tokens", "traits")}
    ).select("doc_id", "score")


def _extract_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` and ``metadata`` with hashed words and symbols (``tokens``) and categoricals (``traits``)."""
    hashed_columns = {
        "tokens": hash_tokens(words("text", f"{WORD}|{_SYMBOL}+")),
        "lines": hash_tokens(F.split("text", "\n")),
    }
    category_hashes = F.concat(
        _hash_categorical_features("structure", _structural_features()), "metadata"
    )
    return (
        with_columns_evaluated_once(docs, hashed_columns)
        .withColumn("traits", category_hashes)
        .drop("text", "lines", "metadata")
    )


def _structural_features() -> list[Column]:
    """Return coarsely binned text statistics. The first is a constant that serves as the bias term."""
    n_chars = F.length("text")
    n_tokens = F.size("tokens")
    n_lines = F.size("lines")

    def bin_ratio(count: Column, total: Column) -> Column:
        return F.floor(8 * F.sqrt(F.try_divide(count, total)))

    def bin_char_ratio(pattern: str) -> Column:
        return bin_ratio(F.regexp_count("text", F.lit(pattern)), n_chars)

    consecutive_duplicates = F.filter(
        "tokens", lambda token, i: token == F.get("tokens", i + 1)
    )
    return [
        F.lit(1),
        F.floor(F.log2(n_tokens + 1)),
        F.floor(2 * F.log2(1 + F.try_divide(n_chars, n_tokens))),
        F.floor(F.log2(1 + n_chars / n_lines)),
        bin_ratio(n_tokens - F.size(F.array_distinct("tokens")), n_tokens),
        bin_ratio(n_lines - F.size(F.array_distinct("lines")), n_lines),
        bin_ratio(F.size(consecutive_duplicates), n_tokens),
        bin_char_ratio(_SYMBOL),
        bin_char_ratio(r"\d"),
        bin_char_ratio(r"\p{Lu}"),
    ]


def _hash_categorical_features(name: str, values: Sequence[Column]) -> Column:
    hashes = [F.xxhash64(F.lit(f"{name} {i}"), value) for i, value in enumerate(values)]
    return F.array(*hashes).cast("array<bigint>").alias(name)
