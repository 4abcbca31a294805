"""Extract terms (lowercase words and their stems) from text and select the terms that predict a label."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log

from reviewtone.llm.tasks import distinct, map_chunks
from reviewtone.llm.words import WHITE_SPACE, Words, split_words

# A stem is a word prefix with a trailing asterisk, as in "idio*", which keeps stemming language-independent.
STEM_LENGTHS = (4, 6)
# Rates are per this many words. It is also added to each text's length to avoid inflated rates for short texts.
RATE_WORDS = 100
# Window size in words. Windows overlap by half, so any passage of half this length fits entirely in one window.
WINDOW_WORDS = 300

_SEPARATORS = WHITE_SPACE + string.punctuation
# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›\u00a0"


class TermRates(NamedTuple):
    """A sparse matrix in COO format: text ``texts[i]`` contains term ``terms[i]`` at rate ``rates[i]``."""

    texts: np.ndarray
    terms: np.ndarray
    rates: np.ndarray


class TermList:
    """A fixed list of terms to match against texts."""

    def __init__(self, terms: Sequence[str]):
        self.terms = tuple(terms)
        self._by_length = {}
        for length in (None, *STEM_LENGTHS):
            term_ids = [
                i
                for i, term in enumerate(self.terms)
                if length == (len(term) - 1 if "*" in term else None)
            ]
            if term_ids:
                prefixes = pa.array([self.terms[i].rstrip("*") for i in term_ids])
                self._by_length[length] = prefixes, np.array([*term_ids, -1])

    def hits(self, words: Words) -> np.ndarray:
        """Count the words in each text that match any term."""
        is_match = np.zeros(len(words.vocabulary), bool)
        for term_lookup in self._numbers(words):
            is_match |= term_lookup >= 0
        return np.diff(
            np.searchsorted(np.flatnonzero(is_match.take(words.index)), words.first)
        )

    def rates(self, words: Words) -> TermRates:
        """Return the square root of each term's count per ``RATE_WORDS`` words, for each text.

        Several distinct terms therefore outweigh one repeated term, and a single match in a long text has low weight.
        """
        positions, term_ids = self._matches(words)
        keys, counts = np.unique(
            words.owner[positions] << 32 | term_ids, return_counts=True
        )
        text_ids = keys >> 32
        return TermRates(
            text_ids,
            keys & 0xFFFFFFFF,
            np.sqrt(counts / (1 + words.counts[text_ids] / RATE_WORDS)),
        )

    def window_rates(self, words: Words) -> tuple[np.ndarray, TermRates]:
        """Return the text index and the term ``rates`` of each sliding window that contains a term.

        Partial windows still count as ``WINDOW_WORDS`` long, so words at the end of a text are not overweighted.
        """
        positions, term_ids = self._matches(words)
        step = WINDOW_WORDS // 2
        offsets = positions - words.first[words.owner[positions]]
        keys = (positions - offsets % step) << 32 | term_ids
        unique_keys, counts = np.unique(
            np.concatenate((keys, keys[offsets >= step] - (step << 32))),
            return_counts=True,
        )
        window_starts, window_ids = np.unique(unique_keys >> 32, return_inverse=True)
        rates = np.sqrt(counts / (1 + WINDOW_WORDS / RATE_WORDS))
        return words.owner[window_starts], TermRates(
            window_ids, unique_keys & 0xFFFFFFFF, rates
        )

    def _matches(self, words: Words) -> np.ndarray:
        """Return a two-row array with the word position and the term id of every match."""
        matches = [np.empty((2, 0), np.int64)]
        for term_lookup in self._numbers(words):
            positions = np.flatnonzero((term_lookup >= 0).take(words.index))
            matches.append(np.stack((positions, term_lookup[words.index[positions]])))
        return np.hstack(matches)

    def _numbers(self, words: Words) -> list[np.ndarray]:
        """For whole words and each stem length, map every vocabulary word to its term id, or -1 if unmatched."""
        return [
            term_ids[
                pc.index_in(_word_prefixes(words, length), prefixes)
                .fill_null(-1)
                .to_numpy()
            ]
            for length, (prefixes, term_ids) in self._by_length.items()
        ]


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    words = split_words(texts, _SEPARATORS)
    vocabulary = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION)
    ).cast(pa.string())
    return Words(
        words.data,
        words.text_starts,
        words.starts,
        words.ends,
        words.first,
        vocabulary,
        words.index,
    )


def select_predictive_terms(
    examples: DataFrame, limit: int, min_texts: int = 3
) -> dict[str, float]:
    """Return up to ``limit`` terms that predict label 1 in ``examples(text, label)``, most significant first.

    Labels may be probabilities. Each term maps to its precision (the mean label of the texts containing it), which
    must be at least halfway from the base rate to 1. Significance is the log-likelihood ratio against the base rate.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return {}

    def count_terms(chunk: pa.RecordBatch) -> list:
        words = split_normalized_words(chunk["text"])
        labels = chunk["label"].to_numpy()
        terms, text_counts, label_sums = [], [], []
        for length in (None, *STEM_LENGTHS):
            prefixes = _word_prefixes(words, length).dictionary_encode()
            keys = distinct(
                words.owner << 32 | prefixes.indices.to_numpy()[words.index]
            )
            long_enough = pc.utf8_length(prefixes.dictionary).to_numpy() >= (
                length or 1
            )
            terms.append(
                pc.binary_join_element_wise(
                    prefixes.dictionary.filter(long_enough), "*" if length else "", ""
                )
            )
            text_counts.append(np.bincount(keys & 0xFFFFFFFF)[long_enough])
            label_sums.append(
                np.bincount(keys & 0xFFFFFFFF, labels[keys >> 32])[long_enough]
            )
        return [
            pa.concat_arrays(terms),
            np.concatenate(text_counts),
            np.concatenate(label_sums),
        ]

    counts_df = map_chunks(
        examples,
        count_terms,
        "term string, texts bigint, positive double",
        max_bytes=2 * 2**20,
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("positive").alias("positive")
    )
    precision = col("positive") / col("texts")
    error_rate = greatest(1 - precision, lit(1e-12))
    llr = col("texts") * (
        precision * log(precision / base_rate)
        + error_rate * log(error_rate / (1 - base_rate))
    )
    predictive_df = totals_df.filter(
        (col("texts") >= min_texts) & (precision >= (1 + base_rate) / 2)
    )
    return dict(
        predictive_df.orderBy(F.round(llr, 6).desc(), "term")
        .limit(limit)
        .select("term", precision)
        .collect()
    )


def _word_prefixes(words: Words, length: int | None) -> pa.Array:
    return (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        if length
        else words.vocabulary
    )
