"""Helpers for training an online learner on a bounded sample of labelled documents."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.llm.text import null_to_empty
from bayflow.workspace import checkpoint_dataframe

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: the maximum documents per label and the approximate total text size in bytes.

    These bound training time and memory regardless of corpus size. Texts are never truncated.
    """

    rows_per_label: int = 8_000
    text_bytes: int = 48_000_000


def in_fold(folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``folds`` deterministic folds. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, **extra_columns: Column
) -> DataFrame:
    """Return a pseudo-random sample of documents with ``doc_id``, ``label``, ``text`` and any ``extra_columns``.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 or 1 are ignored, and conflicting labels
    resolve to 1. Documents that share an id are deduplicated by keeping the one that sorts last.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels = checkpoint_dataframe(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.rows_per_label)
        for label in (0, 1)
    )
    example = F.struct(
        null_to_empty("text").alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    sample = checkpoint_dataframe(
        docs.select("doc_id", example.alias("example"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "label", "example.*")
    )
    fraction = limits.text_bytes / (
        sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    )
    return sample.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) < 10_000 * fraction
    )


def fit_on_executor(
    examples: DataFrame, fit_fn: Callable[[Iterator[pa.RecordBatch]], Arrays]
) -> Arrays:
    """Run ``fit_fn`` on a bounded sample sorted by ``doc_id`` and return the fitted parameters.

    Online learning is sequential, so it runs in a single task. The task is deterministic and retried on executor loss.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.savez(buffer := io.BytesIO(), **fit_fn(batches))
        yield pa.record_batch(
            {"parameters": pa.array([buffer.getvalue()], pa.binary())}
        )

    sorted_examples = examples.repartition(1).sortWithinPartitions("doc_id")
    results = sorted_examples.mapInArrow(fit_partition, "parameters binary").collect()
    return (
        dict(np.load(io.BytesIO(results[0].parameters)))
        if results
        else fit_fn(iter([]))
    )


def iter_hash_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of an ``array<bigint>`` column as zero-copy uint64 views of the Arrow buffer."""
    values = column.values.to_numpy().view(np.uint64)
    offsets = column.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def sigmoid(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(0.5 * float(margin)))
