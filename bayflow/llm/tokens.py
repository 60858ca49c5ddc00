"""Token counting for a unigram tokenizer (Kudo 2018) without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary matches in a text. The Viterbi recurrence then stores only the best
score and its piece count at each position, with no lattice or backpointers. The rules follow SentencePiece: ties go
to the path with the longer last piece, an out-of-vocabulary character scores 10 below the lowest-scoring piece, and
such characters count as one token per byte or, without byte fallback, one token per run.
Scores accumulate in float32 over the whole text, so rounding resolves near ties as it does in SentencePiece.
"""

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bayflow.llm.text import to_utf8_bytes

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
# The tokenizer resets the running score to zero below this threshold. Above it, sums of multiples of 1/64 are exact.
_RESET_BELOW, _EXACT_STEPS = -100_000.0, 64
# Maximum entry count and segment length for the per-task cache. A full cache uses 60 to 150 MB.
_REMEMBERED, _REMEMBERED_LENGTH = 500_000, 32


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log probabilities. ``model`` is a serialised SentencePiece model used to normalise text."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(
        cls, filename: str, directory: str | None = None, ranked: bool = False
    ) -> "Vocabulary":
        """Load a model file from ``directory`` (default: ``TOKENIZER_DIR``). Only the driver needs the file.

        Set ``ranked`` for BPE models, which store merge ranks instead of probabilities. Probabilities are then derived
        from Zipf's law, so counts are exact for the resulting unigram model but only approximate the BPE tokenizer's.
        """
        model = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in piece_ids}
        byte_fallback = any(map(processor.is_byte, range(len(processor))))
        return cls(_zipf_log_probs(scores) if ranked else scores, byte_fallback, model)

    def normaliser(self) -> Callable[[str], str]:
        if self.model:
            return SentencePieceProcessor(model_proto=self.model).normalize
        return lambda text: text and SPACE + text.replace(" ", SPACE)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each input row, regardless of its id, without a shuffle.

    Null and empty texts have zero tokens, malformed bytes are replaced with U+FFFD, and special token strings are
    treated as plain text. Empty input returns no rows.
    """
    has_exact_sums = all(
        score * _EXACT_STEPS % 1 == 0 for score in vocabulary.scores.values()
    )
    counter_cls = _PieceCounts if has_exact_sums else _RoundedPieceCounts

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise = vocabulary.normaliser()
        counter = counter_cls(vocabulary)
        split_segments = _build_segment_pattern(vocabulary.scores).findall
        for batch in batches:
            texts = (normalise(text.as_py().decode(errors="replace")) for text in batch)
            yield pa.array(
                [counter.total(split_segments(text)) for text in texts], pa.int64()
            )

    return docs.select("doc_id", n_tokens(to_utf8_bytes("text")).alias("n_tokens"))


class _PieceCounts(dict):
    """Lazily populated cache from a normalised text segment to the piece count of its best tokenization."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = _to_float32(
            min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        )
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def total(self, segments: Iterable[str]) -> int:
        return sum(map(self.__getitem__, segments))

    def __missing__(self, text: str) -> int:
        # Index i is the end of character i; the sentinel at index -1 represents the start of the text.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for end, (length, score, n_pieces) in self._matches(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_pieces:
                    n_pieces = end - 1 not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], counts[end] = score, counts[end - length] + n_pieces
        return self._remembered(text, counts[-2], len(text))

    def _remembered(self, key, value, length: int):
        if length <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = value
        return value

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Iterate over matches as ``(end, (length, score, token count))``, ordered by end and then longest first.

        A count of 0 marks an unknown character that merges with adjacent unknowns into one token.
        """
        known = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return known
        unknown = [
            (
                end,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for end, character in enumerate(text)
            if character not in self._alphabet
        ]
        return iter(sorted([*known, *unknown], key=lambda match: match[0]))


class _RoundedPieceCounts(_PieceCounts):
    """Cache from ``(segment, start score)`` to ``(end score, piece count)``, for sums subject to float32 rounding.

    Between consecutive powers of two, rounding depends only on the start score's least significant bit. A segment whose
    scores stay in that range uses one of two canonical start scores, so even a frequent one is rarely recomputed.
    """

    def total(self, segments: Iterable[str]) -> int:
        score, total = 0.0, 0
        for text in segments:
            start_score, (mantissa, exponent) = score, math.frexp(score)
            lower_bound = score + len(text) * (self._unknown_score - 1)
            if lower_bound > _RESET_BELOW and math.frexp(lower_bound)[1] == exponent:
                start_score = -math.ldexp(0.5 + mantissa % 2**-23, exponent)
            end_score, count = self[text, start_score]
            score = score - start_score + end_score
            total = total + count
        return total

    def __missing__(self, key: tuple[str, float]) -> tuple[float, int]:
        text, start_score = key
        best_scores = array("f", [-math.inf] * len(text) + [start_score])
        counts = [0] * (len(text) + 1)
        unknown_ends, max_end = set(), -1
        for end, (length, score, n_pieces) in sorted(
            self._matches(text), key=lambda match: match[0] - match[1][0]
        ):
            start = end - length
            if (offset := best_scores[start]) < _RESET_BELOW:
                for position in range(start, max_end + 1):
                    best_scores[position] -= offset
            score = _to_float32(score + best_scores[start])
            max_end = max(max_end, end)
            if score > best_scores[end]:
                if not n_pieces:
                    n_pieces = start not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], counts[end] = score, counts[start] + n_pieces
        return self._remembered(key, (best_scores[-2], counts[-2]), len(text))


def _to_float32(score: float) -> float:
    return array("f", [score])[0]


def _build_segment_pattern(pieces: Mapping[str, float]) -> re.Pattern:
    """Build a regex that splits text only at boundaries that no piece or run of unknown characters can span.

    Most vocabularies never merge a space with the preceding text, or letters with punctuation. The segments are then
    words, which repeat often enough that most are served from the cache.
    """
    stripped_pieces = [piece.lstrip(SPACE) for piece in pieces]
    if (
        SPACE not in pieces
        or not any(stripped_pieces)
        or any(SPACE in stripped for stripped in stripped_pieces)
    ):
        return re.compile(".+", re.DOTALL)
    letters, reachable = set(), {Counter("".join(stripped_pieces)).most_common(1)[0][0]}
    while reachable != letters:
        letters, reachable = reachable, set(
            "".join(
                stripped
                for stripped in stripped_pieces
                if not reachable.isdisjoint(stripped)
            )
        )
    if not all(letter in pieces for letter in letters):
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f"{SPACE}*(?:[{char_class}]+|[^{char_class}{SPACE}]+)|{SPACE}+")


def _zipf_log_probs(ranks: Mapping[str, float]) -> dict[str, float]:
    """Convert ranks to Zipf log probabilities, quantised to multiples of 1/64 so that sums and ties are exact."""
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranks) + 1))
    sorted_pieces = sorted(ranks, key=ranks.get, reverse=True)
    quantised = {
        piece: round(-_EXACT_STEPS * math.log(rank * harmonic_sum))
        for rank, piece in enumerate(sorted_pieces, 1)
    }
    return {piece: steps / _EXACT_STEPS for piece, steps in quantised.items()}
