"""Toxicity scoring using logistic regression trained with FTRL-proximal (McMahan et al. 2013).

The features are hashed words, bigrams and skip-grams, plus word stems so that inflected forms share weights. Feature
values use sublinear term frequency without length normalisation, because an insult is just as toxic in a long text.
Each feature is scaled by how reliably it separates the classes (after Wang and Manning 2012), so with few toxic
examples the model learns their insults rather than their topics. Learning rates are per feature, and L1
regularisation keeps nearly all weights at exactly zero, so the model broadcast to executors is tiny.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayflow.llm.text import to_utf8_bytes
from bayflow.llm.training import (
    Arrays,
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
    sigmoid,
)
from bayflow.llm.word_hashes import hash_words
from bayflow.operators.relational import with_columns_evaluated_once

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIAS = 0


class Example(NamedTuple):
    """A text's sparse feature vector: distinct feature ``indices`` and their ``values``."""

    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, features: np.ndarray) -> "Example":
        indices, counts = np.unique(features, return_counts=True)
        return cls(indices, (1 + np.log(counts)).astype(np.float16))

    def scaled(self, scales: np.ndarray) -> "Example":
        values = scales[self.indices] * self.values
        return Example(self.indices[values != 0].astype(np.intp), values[values != 0])


@dataclass(frozen=True)
class Ftrl:
    """Feature extraction settings and FTRL hyperparameters.

    Two words form a pair if at most ``max_skip`` words separate them. Pair features are weighted by ``pair_value``
    relative to words, which keeps the many pairs from overfitting. Stems are word prefixes of the ``stem_lengths``.
    ``doubt`` is the number of standard errors subtracted in ``scales``, and ``l1`` is the L1 penalty per epoch.
    """

    hash_bits: int = 22
    max_skip: int = 2
    stem_lengths: tuple[int, ...] = (3, 5, 7)
    pair_value: float = 0.5
    doubt: float = 2.0
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    epochs: int = 6

    def features(self, text: bytes) -> np.ndarray:
        """Return a text's feature indices, including duplicates: 0 for the bias, even for words and odd for pairs."""
        tokens, stems = hash_words(text, self.stem_lengths)
        shift = np.uint64(64 - self.hash_bits)
        index_arrays = [
            np.full(1, _BIAS, np.uint64),
            (np.concatenate([tokens, stems]) >> shift) & ~np.uint64(1),
        ]
        for distance in range(1, self.max_skip + 2):
            pairs = (
                tokens[:-distance] * _HASH_MULTIPLIER
                + tokens[distance:]
                + np.uint64(distance > 1)
            ) * _HASH_MULTIPLIER
            index_arrays.append((pairs >> shift) | np.uint64(1))
        return np.concatenate(index_arrays).astype(np.int32)

    def scales(self, examples: Sequence[Example], labels: Sequence[int]) -> np.ndarray:
        """Return each feature's absolute log odds ratio between classes, minus ``doubt`` standard errors, clipped at 0.

        A feature that occurs in only one example also gets 0, however rare that example's class is.
        """
        doc_freqs = np.zeros((2, 1 << self.hash_bits), np.float32)
        for example, label in zip(examples, labels):
            doc_freqs[label, example.indices] += 1
        frequent_indices = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
        n_present = doc_freqs[:, frequent_indices] + 0.5
        n_absent = (
            np.array([[labels.count(0) + 1], [labels.count(1) + 1]], np.float32)
            - n_present
        )
        clean_log_odds, toxic_log_odds = np.log(n_present / n_absent)
        std_error = np.sqrt((1 / n_present + 1 / n_absent).sum(axis=0))

        scales = np.zeros(1 << self.hash_bits, np.float32)
        scales[frequent_indices] = np.maximum(
            np.abs(toxic_log_odds - clean_log_odds) - self.doubt * std_error, 0
        )
        scales[1::2] *= self.pair_value
        scales[_BIAS] = 1
        return scales

    def fit(self, examples: Sequence[Example], labels: Sequence[int]) -> Arrays:
        """Train the model and return its non-zero ``weights``, multiplied by ``scales``, and their ``indices``."""
        scales = self.scales(examples, labels)
        examples = [example.scaled(scales) for example in examples]
        z, n = np.zeros((2, 1 << self.hash_bits), np.float32)
        rng = np.random.default_rng(0)
        for epoch in range(1, self.epochs + 1):
            for i in rng.permutation(len(labels)):
                active, x = examples[i]
                z_old, n_old = z[active], n[active]
                weights = self._weights(z_old, n_old, epoch)
                gradient = (sigmoid(weights @ x) - labels[i]) * x
                n[active] = n_new = n_old + gradient * gradient
                z[active] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        indices = np.flatnonzero(np.abs(z) > self.l1 * self.epochs)
        weights = self._weights(z[indices], n[indices], self.epochs) * scales[indices]
        return {"indices": indices.astype(np.int32), "weights": weights}

    def _weights(self, z: np.ndarray, n: np.ndarray, epoch: int) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1 * epoch, self.l1 * epoch)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only non-zero weights. Its size is bounded by the hash space."""

    settings: Ftrl
    indices: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: Ftrl = Ftrl(),
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on a labelled sample of ``docs``, limited by ``bound``. Without labels, every score is 0.5."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Arrays:
        examples, targets = [], []
        for batch in batches:
            examples += [
                Example.counting(settings.features(text.as_py()))
                for text in batch["text"]
            ]
            targets += batch["label"].to_pylist()
        return settings.fit(examples, targets)

    sample = sample_labelled_documents(docs, labels, bound).withColumn(
        "text", to_utf8_bytes("text")
    )
    return ToxicityModel(settings, **fit_on_executor(sample, fit_batches))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each input row, based only on its full text, without a shuffle.

    Null or empty text is scored from the bias alone. Null and duplicate ids pass through. Empty input returns no rows.
    """
    settings = model.settings
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.indices, model.weights)
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << settings.hash_bits, np.float32)
        np.put(weights, *broadcast_weights.value)
        is_nonzero = weights != 0
        for texts in batches:
            features = (settings.features(text.as_py()) for text in texts)
            examples = (
                Example.counting(doc_features[is_nonzero[doc_features]])
                for doc_features in features
            )
            yield pa.array(
                [sigmoid(weights[indices] @ values) for indices, values in examples],
                pa.float64(),
            )

    scored = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {"score": toxicity(to_utf8_bytes("text"))}
    )
    return scored.select("doc_id", "score")
