"""Vectorised hashing of words and their stems, without allocating a string for each.

Each character is hashed with its position in its word, and the hashes are accumulated into prefix sums. The hash of
any word prefix is then the difference of two sums, so stems add almost no cost over hashing whole words.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

_CODE_POINT_BITS = 21
# The two multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def hash_words(
    text: bytes, stem_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of a UTF-8 text's lower-cased words, in order, and the hashes of their stems.

    Words are runs of letters, marks and digits; malformed bytes act as separators. A word has a stem (prefix) for each
    of the ``stem_lengths`` that it exceeds. A stem hashes differently from a whole word with the same spelling.
    """
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_word_char = _word_character_mask().take(code_points)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    starts = lengths.cumsum() - lengths

    characters = code_points[is_word_char]
    positions = np.arange(len(characters)) - starts.repeat(lengths)
    sums = np.zeros(len(characters) + 1, np.uint64)
    _mix_bits((positions << _CODE_POINT_BITS | characters).view(np.uint64)).cumsum(
        out=sums[1:]
    )

    prefix_lengths = np.array(stem_lengths, np.intp)
    prefix_idx, word_idx = np.nonzero(lengths > prefix_lengths[:, None])
    stem_starts = starts[word_idx]
    return sums[starts + lengths] - sums[starts], ~(
        sums[stem_starts + prefix_lengths[prefix_idx]] - sums[stem_starts]
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask of word characters, indexed by code point."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values
