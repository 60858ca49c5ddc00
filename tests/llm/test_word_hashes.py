"""Tests for word and stem hashing against a string-slicing reference."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from bayflow.llm.word_hashes import hash_words


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text() | st.text("abAé漢1\u0301 -\n", max_size=200))
def test_hashes_match_if_and_only_if_words_or_stems_match(text):
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}]+",
        "".join(c if c.isprintable() else " " for c in text.lower()),
    )
    expected = words + [
        f"{word[:length]}-" for length in (1, 3) for word in words if len(word) > length
    ]
    actual = [
        value
        for hashes in hash_words(text.encode(), (1, 3))
        for value in hashes.tolist()
    ]
    assert len(actual) == len(expected)
    assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))


def test_word_hash_is_position_independent_and_malformed_bytes_are_delimiters():
    (word_hash,), stem_hashes = hash_words(b"word")
    assert hash_words(b"other WORD\xffword!")[0].tolist()[1:] == [word_hash, word_hash]
    assert len(stem_hashes) == 0
