"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import string
import struct
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewtone.llm.tasks import lengths_to_offsets
from reviewtone.llm.words import (
    WHITE_SPACE,
    WordTokenCache,
    gather_token_ids,
    split_words,
)

_WORDS_PER_CALL = 256
_SPACING_PROBE = "".join(
    f"{space}New York,{space * 2}it's 12 of the{space}" for space in WHITE_SPACE
)
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("_", "")
_FOLDING_PROBE = [
    *((letter, "") for letter in _LETTERS),
    *(
        (word, punct)
        for word in ("New", "YORK", "etc", "Café", "A")
        for punct in ("", *_PUNCTUATION, "...", _PUNCTUATION)
    ),
]
# CLIP's normalizer and pre-tokenizer, which never split or rewrite a run of lowercase letters.
_CLIP_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _CLIP_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without added special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its words' ids.
    Each distinct word is then encoded only once, which is several times faster. If it also ignores case and splits
    before punctuation, "Word", "word," and "word?!" share one cached encoding. Both properties are detected with
    probe strings. When the configuration is known to leave a run of lowercase letters intact, the run is passed
    directly to the tokenizer's model, which takes a third of the time of a full call.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = list(chain.from_iterable(map(self._ids, _SPACING_PROBE.split())))
        self._word_ids = (
            WordTokenCache(self._encode_words)
            if per_word_ids == self._ids(_SPACING_PROBE)
            else None
        )
        self._letter_ids = None
        if self._folds_words():
            self._spelling = self._letter_spelling(json.loads(tokenizer_json))
            self._letter_ids = WordTokenCache(
                self._encode_letters if self._spelling else self._encode_words
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. Null texts are treated as empty."""
        if self._word_ids:
            words = split_words(texts)
            return gather_token_ids(
                self._vocabulary_ids(words.vocabulary), words.index, words.first
            )
        ids = [np.array(self._ids(text or ""), "<i4") for text in texts.to_pylist()]
        return lengths_to_offsets([len(text_ids) for text_ids in ids]), np.concatenate(
            ids
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _folds_words(self) -> bool:
        """Return whether lowercasing a word and splitting off trailing punctuation leaves its ids unchanged."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            not token.content.lstrip(_LETTERS).rstrip(_PUNCTUATION)
            for token in added_tokens
        ):
            return False
        original = " ".join(letters + punct for letters, punct in _FOLDING_PROBE)
        normalized = " ".join(
            f"{letters.lower()} {punct}" for letters, punct in _FOLDING_PROBE
        )
        return self._ids(original) == self._ids(normalized)

    def _letter_spelling(self, config: dict) -> dict[int, str] | None:
        """Map each lowercase letter to its pre-tokenized form. Return None unless runs are known to stay intact."""
        pipeline = (
            config.get("normalizer"),
            config.get("pre_tokenizer"),
            config["model"].get("type"),
        )
        if pipeline != (_CLIP_NORMALIZER, _CLIP_PRE_TOKENIZER, "BPE"):
            return None
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS.lower()}

    def _vocabulary_ids(self, words: pa.Array) -> pa.Array:
        if not self._letter_ids:
            return self._word_ids.of(words)
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punct = pc.utf8_ltrim(words, _LETTERS)
        # The two substrings overlap unless the word consists only of letters followed by punctuation.
        can_split = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punct)),
            pc.binary_length(words),
        )
        prefixes = pc.utf8_lower(pc.if_else(can_split, letters, "")).dictionary_encode()
        suffixes = pc.if_else(can_split, punct, words).dictionary_encode()
        prefix_ids = self._letter_ids.of(prefixes.dictionary).take(prefixes.indices)
        suffix_ids = self._word_ids.of(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(
            prefix_ids, suffix_ids, pa.scalar(b"", pa.large_binary())
        )

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        pre_tokenized = (
            word if word.isascii() else word.translate(self._spelling) for word in words
        )
        token_lists = map(self._tokenizer.model.tokenize, pre_tokenized)
        return [
            struct.pack(f"<{len(tokens)}i", *[token.id for token in tokens])
            for tokens in token_lists
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded_words = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            packed_ids = np.array(encoding.ids, "<i4").tobytes()
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            offsets = 4 * np.searchsorted(
                [begin for begin, _ in encoding.offsets], word_starts
            )
            encoded_words += [
                packed_ids[begin:end] for begin, end in pairwise(offsets.tolist())
            ]
        return encoded_words
