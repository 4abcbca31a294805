"""Test that packing preserves all tokens, leaves no gaps and matches sequential shortest-pack-first placement."""

import random
import string
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from reviewtone.frames import create_local_df
from reviewtone.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing_patterns,
)
from reviewtone.llm.token_ids import TextEncoder
from reviewtone.llm.words import WordTokenCache
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_despite_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(WordTokenCache, "CAPACITY", 50)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"aZΣİß1'.,- \t\n\x1c\x85\u00a0\u0301漢👍",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    encoder = TextEncoder(tokenizer.to_str().encode())
    for batch in (texts[:3], texts[3:800], texts[500:]):
        offsets, ids = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def assert_token_ids_match(tokenizer: Tokenizer, texts: list[str]) -> None:
    offsets, ids = TextEncoder(tokenizer.to_str().encode()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_plain_words_bypass_full_tokenizer(monkeypatch):
    fallback_words = []
    encode = TextEncoder._encode_words
    monkeypatch.setattr(
        TextEncoder,
        "_encode_words",
        lambda self, words: fallback_words.extend(words) or encode(self, words),
    )
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert_token_ids_match(
        tokenizer, ["Kettle kettle?! KETTLE: Été été?! Straße:", "it's 4x4"]
    )
    assert sorted(filter(None, fallback_words)) == ["4x4", ":", "?!", "it's"]


def test_token_ids_match_tokenizer_for_letters_and_punctuation():
    rng = random.Random(2)
    letters = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
    suffixes = [*string.punctuation, "'s", "×", "\u0338", "<|endoftext|>"]
    samples = (
        rng.choices(letters, k=n % 5) + rng.choices(suffixes, k=n % 4)
        for n in range(5_000)
    )
    texts = [
        *(letter + suffix for letter in letters for suffix in suffixes),
        *map("".join, samples),
        "Long" * 500,
    ]
    assert_token_ids_match(
        Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), texts
    )


@pytest.mark.parametrize("changed", ["normalizer", "pre_tokenizer", "added_tokens"])
def test_custom_tokenizer_rules_apply_to_plain_words(changed):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    if changed == "normalizer":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), normalizers.Replace("colour", "color")]
        )
    elif changed == "pre_tokenizer":
        steps = [pre_tokenizers.Whitespace(), pre_tokenizers.Split("our", "isolated")]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    else:
        tokenizer.add_tokens(["c++", "lour"])
    assert_token_ids_match(tokenizer, ["Colourful colours, in C++!", "c++ été"])


def test_cache_encodes_words_once_without_retaining_python_objects():
    batch_sizes = []
    words = pa.array([f"w{n}" for n in range(50_000)])
    cache = WordTokenCache(
        lambda batch: batch_sizes.append(len(batch))
        or [word.encode() for word in batch]
    )
    cache.of(words[:10])
    blocks_before = sys.getallocatedblocks()
    for batch in (words, words[::-1], words[:0]):
        assert cache.of(batch).cast(pa.string()).equals(batch)
    assert sum(batch_sizes) == len(words)
    assert sys.getallocatedblocks() - blocks_before < len(words) / 10


@pytest.mark.parametrize("shared", [0, 2**64 - 1])
def test_cache_returns_correct_ids_despite_hash_collisions(shared, monkeypatch):
    monkeypatch.setattr(
        "reviewtone.llm.words.hash_strings",
        lambda words: np.full(len(words), shared, np.uint64),
    )
    cache = WordTokenCache(lambda batch: [word.encode() for word in batch])
    for words in (["a", "b"], ["b", "", "c", "a"], ["c", "long" * 20, "a", ""]):
        assert cache.of(pa.array(words)).to_pylist() == [
            word.encode() for word in words
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_sequential_shortest_pack_first(lengths):
    packs: list[int] = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        packs[:1] = (
            [packs[0] + length]
            if packs and packs[0] + length <= 24
            else [*packs[:1], length]
        )
    patterns = plan_packing_patterns(Counter(lengths), 24)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(packs)
    packed_lengths = (
        length
        for pattern in patterns
        for length, repeats in pattern.runs
        for _ in range(repeats * pattern.count)
    )
    assert sorted(packed_lengths) == sorted(lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, n % 37)) for n in range(150)),
        *["hot copy"] * 90,
        "long text " * 40_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), path, end_id=1, capacity=96),
        capacity=96,
    )
    sequences = assemble_sequences(packed_df, pad_id=7, capacity=96).collect()

    actual = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, doc_id, start, length in sequence.pieces:
            assert offset == n_tokens
            actual[doc_id, start, tuple(ids[offset : offset + length])] += 1
            n_tokens += length
        assert n_tokens == sequence.n_tokens <= 96 and ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (96 - n_tokens)
        )
    tokenizer = Tokenizer.from_file(path)
    tokenized = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, i, ids[i : i + 96])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 96)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(len(ids) for _, ids in tokenized) > 0.99 * 96 * len(sequences)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, start bigint, length bigint, rank string, piece string, lane string, offset string"
    (packed_row,) = pack_pieces(
        create_local_df(spark, [(1, 0, 5, "a", "b", "c", "d")], schema)
    ).collect()
    assert packed_row == (1, 0, 5, "a", "b", "c", 0, 0)
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 5, "a", "b", "c", "d")], schema), capacity=4
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), tokenizer_file("word_bpe_49k.json"), 1)
    ).isEmpty()
