"""Split a chunk of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in their original order.

    ``data`` holds the concatenated UTF-8 texts. ``text_starts`` gives the byte offset of each text, and ``starts``
    and ``ends`` the byte range of each word. Text ``i`` spans words ``first[i]:first[i + 1]``, and word ``j`` is
    ``vocabulary[index[j]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    vocabulary: pa.Array
    index: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
    """Split texts on runs of ``separators``, which must be ASCII and include a newline. Nulls yield no words."""
    data, text_starts = to_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    in_word = np.frombuffer(
        data.tobytes().translate(
            bytes(chr(byte) not in separators for byte in range(256))
        ),
        bool,
    )
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = bounds[::2], bounds[1::2]
    words = (
        from_byte_buffers(data, np.append(bounds, len(data)))
        .take(np.arange(0, len(bounds), 2))
        .dictionary_encode()
    )
    word_offsets = np.searchsorted(starts, text_starts)
    return Words(
        data,
        text_starts,
        starts,
        ends,
        word_offsets,
        words.dictionary,
        words.indices.to_numpy(),
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and value offsets. The inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the input."""
    padded = np.concatenate((hashes, np.zeros(ngram_size - 1, np.uint64)))
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += padded[offset : offset + len(hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes


class WordTokenCache:
    """A bounded cache of token ids per word. Only cache misses are passed to the encoder.

    Storage is columnar, which is smaller and faster than one Python object per word. Lookups binary-search a
    sorted hash index and then compare the word itself, so hash collisions do not affect correctness.
    """

    CAPACITY = 400_000
    LONGEST_CACHED = 32

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        """``encode`` must return each word's token ids as little-endian 32-bit integers."""
        self._encode = encode
        # Entry 0 is a sentinel that matches no word and has the maximum hash, keeping every search in bounds.
        self._words = pa.nulls(1, pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids for each word in an array of distinct words."""
        words = vocabulary.cast(pa.large_string())
        hashes = hash_strings(vocabulary)
        hash_order = np.argsort(hashes)
        entries = np.empty(len(words), np.int32)
        entries[hash_order] = self._entries[
            np.searchsorted(self._hashes, hashes[hash_order])
        ]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).fill_null(True)
        )
        new_words = words.take(misses)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids.take(entries), new_ids]).take(indices)
        cacheable = np.flatnonzero(
            pc.utf8_length(new_words).to_numpy() <= self.LONGEST_CACHED
        )
        if len(cacheable):
            self._remember(
                new_words.take(cacheable),
                new_ids.take(cacheable),
                hashes[misses[cacheable]],
            )
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        hash_order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[hash_order])
        self._entries = np.insert(
            self._entries, insert_positions, len(self._words) + hash_order
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])
        if len(self._words) > self.CAPACITY:
            # Evict the newest entries, since frequent words tend to be cached first.
            size = 1 + self.CAPACITY * 2 // 3
            keep_mask = self._entries < size
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )
            self._words, self._ids = self._words[:size], self._ids[:size]


def gather_token_ids(
    word_ids: pa.Array, vocab_indices: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and flattened token ids for texts in the ``Words`` layout, given each vocabulary word's ids."""
    data, offsets = to_byte_buffers(
        word_ids.cast(pa.large_binary()).take(vocab_indices)
    )
    return offsets[word_offsets] // 4, data.view("<i4")
