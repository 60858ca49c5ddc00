"""Span-level language identification.

Each word's candidate languages are restricted to those that use its script and are scored by character n-grams.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch. In addition to the
trained languages, ``und`` (undetermined) scores at chance level and covers unknown scripts and gibberish.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bayflow.llm.scripts import N_SCRIPTS, CodePointTables
from bayflow.llm.text import to_utf8_bytes
from bayflow.llm.viterbi import decode_spans

UNDETERMINED = "und"
# In nats. Roughly the score of one clearly foreign word, so it takes two to offset switching language and back.
SWITCH_PENALTY = 30.0

_RESULT = "lang string, score double, spans array<struct<start: int, end: int, lang: string, n_letters: int>>"
_HAS_LETTER = r"\p{L}"
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# One odd multiplier for each n-gram length, from 1 to 4.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
# Fixed-point units per nat. Integer scores keep sums and ties exact.
_SCORE_SCALE = 256
_IMPOSSIBLE_SCORE = -(1 << 32)
_UNSEEN_MASS = 0.05
_MIN_SCRIPT_SHARE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram ``scores`` (log-likelihood ratios against chance, 128 KB) and ``scripts`` for each language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5_000, max_languages: int = 256
) -> LanguageModel:
    """Train on the ``text`` of a pseudo-random sample of about ``docs_per_language`` documents per ``lang``.

    Rows with a null or ``und`` label and texts without letters are ignored. Tasks count n-grams into fixed-size
    tables, so a dominant language doesn't create a hot key. To bound the model size, more than ``max_languages``
    distinct labels raise ``ValueError``.
    """
    labelled = docs.select("doc_id", "lang", "text").where(
        F.col("lang") != UNDETERMINED
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = list(doc_counts)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_tables = CodePointTables()
        counts = np.zeros((len(languages), _BUCKETS + N_SCRIPTS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                parsed = char_tables.read(text.as_py())
                lang_counts = counts[languages.index(lang)]
                np.add.at(
                    lang_counts,
                    np.concatenate(
                        [*_hash_ngrams(parsed.letters), _BUCKETS + parsed.scripts]
                    ),
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    doc_count_map = F.create_map(
        *[F.lit(x) for entry in doc_counts.items() for x in entry]
    ).cast("map<string, bigint>")
    sample = labelled.where(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count_map[F.col("lang")])
        < docs_per_language
    )
    partial_counts = sample.select(
        "lang", to_utf8_bytes("text").alias("text")
    ).mapInArrow(count_features, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS + N_SCRIPTS))
    np.put(counts, totals["cell"].to_numpy(), totals["n"].to_numpy())
    return _build_model(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and ``spans`` for each row, using its full text and without a shuffle.

    Each span has ``start`` and ``end`` code point offsets, ``lang`` and ``n_letters``. The row's ``lang`` is the
    trained language with the most letters, with ties broken by total score and then by name. ``score`` is that
    language's fraction of all letters times its posterior over its spans, so it is 0 for an unknown script.
    ``switch_penalty`` is in nats.

    Null text, text without letters, or a model with no languages yields ``und``, a score of 0 and no spans. Null and
    duplicate ids are preserved. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", _language_column(docs.sparkSession, model, switch_penalty)
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_share: float = 0.5,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Keep rows with at least ``min_share`` of their letters in the ``wanted`` languages, preserving all columns.

    ``wanted`` defaults to all trained languages, and a text may mix them. Texts without letters are always dropped.
    If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_HAS_LETTER))

    def count_letters(spans: Column) -> Column:
        return F.aggregate(
            spans, F.lit(0), lambda total, span: total + span["n_letters"]
        )

    spans = _language_column(docs.sparkSession, model, switch_penalty)["spans"]
    matching_spans = F.filter(
        spans,
        lambda span: span["lang"].isin(
            list(model.languages if wanted is None else wanted)
        ),
    )
    return docs.where(
        F.try_divide(count_letters(matching_spans), count_letters(spans)) >= min_share
    )


def _build_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    counts[:, 0] = 0
    has_data = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts[has_data], [_BUCKETS], axis=1)
    )
    # N-grams of different lengths cover the same letters, so their scores are averaged rather than summed.
    scores = (
        np.log(_UNSEEN_MASS + (1 - _UNSEEN_MASS) * _BUCKETS * ngram_freqs)
        * _SCORE_SCALE
        / len(_HASH_MULTIPLIERS)
    )
    scores[:, 0] = 0
    trained_languages = [
        lang for lang, has_letters in zip(languages, has_data) if has_letters
    ]
    return LanguageModel(
        trained_languages,
        scores.round().astype(np.int16),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each position.

    N-grams never cross word boundaries. Gaps between words map to bucket 0.
    """
    context = np.zeros_like(letters)
    within_word = letters[:-1] != 0
    for multiplier in _HASH_MULTIPLIERS:
        hashes = (context + letters) * multiplier
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        context[1:] = (hashes ^ (hashes >> 15))[:-1] * within_word


def _language_column(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, model.scores, model.scripts)
    )
    result_type = DataType.fromDDL(_RESULT)

    @F.arrow_udf(result_type)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_tables = CodePointTables()
        local_model = LanguageModel(*broadcast_model.value)
        for batch in batches:
            results = [
                _identify_language(
                    text.as_py(),
                    char_tables,
                    local_model,
                    round(switch_penalty * _SCORE_SCALE),
                )
                for text in batch
            ]
            yield pa.array(results, to_arrow_type(result_type))

    return identify(to_utf8_bytes("text")).alias("found")


def _identify_language(
    text: bytes, char_tables: CodePointTables, model: LanguageModel, penalty: int
) -> tuple[str, float, list[tuple]]:
    parsed = char_tables.read(text)
    if not len(parsed.starts) or not model.languages:
        return UNDETERMINED, 0.0, []
    script_mask = model.scripts[:, parsed.scripts]
    candidates = np.flatnonzero(script_mask.any(axis=1)).tolist() or [0]
    labels = [model.languages[candidate] for candidate in candidates] + [UNDETERMINED]

    ngrams = list(_hash_ngrams(parsed.letters))
    scores = np.zeros((len(labels), len(parsed.starts)), np.int64)
    for state, candidate in enumerate(candidates):
        position_scores = sum(
            model.scores[candidate].take(buckets) for buckets in ngrams
        )
        scores[state] = np.where(
            script_mask[candidate],
            np.add.reduceat(position_scores, parsed.starts, dtype=int),
            _IMPOSSIBLE_SCORE,
        )

    spans = []
    n_letters = np.zeros(len(labels), int)
    span_scores = np.zeros((len(labels), len(labels)))
    for start, end, state in decode_spans(scores, penalty):
        span_letter_count = int(
            (parsed.ends[start:end] - parsed.starts[start:end]).sum()
        )
        spans.append(
            (
                int(parsed.starts[start]),
                int(parsed.ends[end - 1]),
                labels[state],
                span_letter_count,
            )
        )
        n_letters[state] += span_letter_count
        span_scores[state] += scores[:, start:end].sum(axis=1) / _SCORE_SCALE
    best_state = max(
        range(len(candidates)),
        key=lambda state: (n_letters[state], span_scores[:, state].sum()),
    )
    posterior = (
        1 / np.exp(span_scores[best_state] - span_scores[best_state].max()).sum()
    )
    return (
        labels[best_state],
        float(posterior * n_letters[best_state] / n_letters.sum()),
        spans,
    )
