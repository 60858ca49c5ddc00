"""Tests for token counts against the SentencePiece and Hugging Face unigram tokenizers."""

import math
import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from bayflow.llm.queries import read, token_counts
from bayflow.llm.tokens import SPACE, Vocabulary, count_tokens
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

# Values of SentencePiece's piece type enum.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def build_sentencepiece_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialise a unigram model as protobuf, with a normaliser that preserves all whitespace."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *[encode_piece(text, score, NORMAL) for text, score in scores.items()],
    ]
    pieces += [encode_piece(text, 0, BYTE) for text in BYTE_PIECES if byte_fallback]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, b"\x20\x00")
    )


@pytest.mark.parametrize("unit", [1, 2.3], ids=["exact sums", "rounded sums"])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "extra",
    [[], ["?a", "b?"], [f"a{SPACE}b"]],
    ids=["words", "letter unknown alone", "phrases"],
)
def test_counts_match_sentencepiece_with_tied_scores(
    spark, tmp_path, unit, byte_fallback, extra
):
    rng = random.Random(2)
    random_pieces = [
        rng.choice(["", SPACE]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
        for _ in range(60)
    ]
    pieces = [*"abé.", "..", SPACE, SPACE * 2, *random_pieces, *extra]
    model = build_sentencepiece_model(
        {text: -unit * (len(text) + rng.choice([0, 0, 1])) for text in pieces},
        byte_fallback,
    )
    (tmp_path / "ties.model").write_bytes(model)
    texts = [
        "".join(rng.choices("aaabbéé  .?語😀\n", k=rng.randrange(60)))
        for _ in range(500)
    ] + ["abé" * 9000]
    texts.append("".join(rng.choices("aaabbéé  .?語", k=120_000)))

    counts = count_tokens(
        table(spark, enumerate(texts)),
        Vocabulary.from_sentencepiece("ties.model", str(tmp_path)),
    )
    assert collect_sorted_rows(counts) == list(
        enumerate(map(len, SentencePieceProcessor(model_proto=model).encode(texts)))
    )


def test_corpus_counts_match_unigram_exactly_and_approximate_bpe(spark, data_dirs):
    model_name = "piece_bpe_32k.model"
    docs = collect_sorted_rows(
        read(spark, data_dirs["sample"], "documents").select("doc_id", "text")
    )
    bpe = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], model_name))
    )
    scores = Vocabulary.from_sentencepiece(model_name, ranked=True).scores
    special_tokens = [(text, min(scores.values())) for text in ["<unk>", *BYTE_PIECES]]
    unigram = Tokenizer(
        Unigram([*special_tokens, *scores.items()], unk_id=0, byte_fallback=True)
    )

    counts = collect_sorted_rows(token_counts(spark, data_dirs["sample"]))
    assert counts == [
        (doc_id, len(unigram.encode(bpe.normalize(text)))) for doc_id, text in docs
    ]
    assert sum(n for _, n in counts) == pytest.approx(
        sum(len(bpe.encode(text)) for _, text in docs), rel=0.05
    )


def test_counts_match_sentencepiece_on_large_unigram_model_with_unrounded_scores(
    spark, data_dirs, tmp_path
):
    pieces = Vocabulary.from_sentencepiece("piece_bpe_32k.model", ranked=True).scores
    model = build_sentencepiece_model(
        {text: -math.log(11 * rank) for rank, text in enumerate(pieces, 1)},
        byte_fallback=True,
    )
    (tmp_path / "large.model").write_bytes(model)
    texts = [
        text
        for _, text in collect_sorted_rows(
            read(spark, data_dirs["sample"], "documents").select("doc_id", "text")
        )
    ]
    texts.append(" ".join(texts[:200]))

    counts = count_tokens(
        table(spark, enumerate(texts)),
        Vocabulary.from_sentencepiece("large.model", str(tmp_path)),
    )
    assert collect_sorted_rows(counts) == list(
        enumerate(map(len, SentencePieceProcessor(model_proto=model).encode(texts)))
    )


def test_returns_one_count_per_input_row(spark):
    vocabulary = Vocabulary({SPACE: -1, "a": -1, f"{SPACE}a": -1.5})
    rows = [(None, "a"), (1, None), (2, ""), (3, "aa"), (3, "aa"), (4, "a " * 500_000)]
    counts = count_tokens(with_conflicting_columns(table(spark, rows)), vocabulary)
    assert collect_sorted_rows(counts) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 500_001),
    ]
    assert count_tokens(table(spark, []), vocabulary).collect() == []
