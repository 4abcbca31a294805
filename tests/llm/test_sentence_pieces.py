"""Compare the transducer with SentencePiece. Variants of the public model are built by appending protobuf fields."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reviewtone.frames import create_local_df
from reviewtone.llm.piece_model import PieceType
from reviewtone.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, tokenizer_file

TEXT_FRAGMENTS = [
    *"aabbcte  .1\n\t▁é漢👍\x00ﬁ①Ａ\u0301\u00a0",
    "the",
    "ing",
    "<s>",
    "<tag>",
    " " * 9,
    "=" * 7,
]


def field(number: int, value: int | bytes) -> bytes:
    """Encode a small protobuf field. Appending it to a message extends or overrides the existing value."""
    return (
        bytes([8 * number, value])
        if isinstance(value, int)
        else bytes([8 * number + 2, len(value)]) + value
    )


def piece(text: str, score: float = 0.0, kind: PieceType = PieceType.NORMAL) -> bytes:
    return field(
        1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + field(3, kind)
    )


def model_variant(name: str) -> bytes:
    bpe = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    rng = random.Random(2)
    vocab = sorted(
        {
            *"▁abcte",
            *("".join(rng.choices("▁abcte", k=rng.randint(2, 4))) for _ in range(300)),
        }
    )
    unigram = piece("<unk>", kind=PieceType.UNKNOWN) + b"".join(
        piece(t, -rng.randint(900, 9000) / 1024) for t in vocab
    )
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    whitespace_spec = field(3, field(3, 1) + field(4, 1) + field(5, 1))
    symbol = piece("<tag>", kind=PieceType.USER_DEFINED)
    return {
        "bpe": bpe,
        "normalising": bpe + nfkc + whitespace_spec + symbol,
        "unigram": unigram + whitespace_spec + symbol,
    }[name]


@pytest.mark.parametrize("name", ["bpe", "normalising", "unigram"])
def test_encoding_and_decoding_match_sentencepiece(name):
    rng = random.Random(3)
    model_proto = model_variant(name)
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ] + [" ".join(generate_words(1, 2000))]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(sequence) if sequence else "" for sequence in ids.to_pylist()
    ]


def test_decoding_random_ids_matches_sentencepiece():
    rng = random.Random(4)
    model_proto = model_variant("bpe")
    sequences = [
        rng.choices([0, 1, 2, 35, 28705, *range(130, 280)], k=rng.randint(1, 8))
        for _ in range(2000)
    ]
    decoded = PieceCodec(model_proto).decode(pa.array(sequences)).to_pylist()
    assert decoded == SentencePieceProcessor(model_proto=model_proto).decode(
        sequences, num_threads=1
    )


def test_edge_case_texts_round_trip(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 150_000, "ab" * 20_000]),
        (None, "no id"),
        (3, "x"),
    ]
    encoded_df = encode_texts(documents(spark, [*rows, (99, "marker ▁")]), path)
    *actual, marker_row = encoded_df.collect()
    reference = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, None if text is None else reference.encode(text))
        for doc_id, text in rows
    ]
    assert actual == [
        (n, ids, *((None, None) if ids is None else (len(ids), True)))
        for n, ids in expected
    ]
    assert marker_row.lossless is False
    assert decode_ids(encoded_df, path).collect() == [*rows, (99, "marker  ")]


def test_handles_unknown_ids_invalid_utf8_and_empty_input(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    unknown_ids_df = create_local_df(
        spark, [(1, [None, -1, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert decode_ids(unknown_ids_df, path).first().text == " ⁇ " * 3
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        decode_ids(encode_texts(invalid_utf8_df, path), path).first().text == "a\ufffd"
    )
    assert encode_texts(documents(spark, []), path).isEmpty()
