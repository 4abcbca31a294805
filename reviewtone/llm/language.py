"""Language identification by kernel ridge regression over a blended-spectrum presence kernel.

The kernel of two texts is the number of character n-grams of length 1 to ``MAX_NGRAM_LENGTH`` that they share,
normalised so that a text has kernel 1 with itself. The Nyström method restricts the solution to the kernels
against a few landmark texts. Tasks accumulate the normal equations, whose size depends only on the number of
landmarks, and a single solve fits the one-versus-rest regression for every language.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from reviewtone.frames import create_local_df
from reviewtone.llm.tables import document_uniform_draw, select_id_and_text
from reviewtone.llm.tasks import (
    iter_chunk_slices,
    distinct,
    build_list_array,
    map_chunks,
)
from reviewtone.llm.workspace import workspace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds the model size regardless of the training data.
NGRAM_HASH_BITS = 20

_BATCH_BYTES = 2**18
_BATCH_TEXTS = 256
_CHUNK_CHARACTERS = 2**19
_CHUNK_NGRAMS = 8192
_MAX_TRAINING_TASKS = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per n-gram in ``grams`` and a column per language.

    The kernel is an inner product, so the product of the landmarks and their coefficients is precomputed.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class GramSets:
    """The hashed n-gram sets of ``size`` texts, stored as sorted ``(texts[i], grams[i])`` pairs."""

    size: int
    texts: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "GramSets":
        """Extract n-grams from full, lowercased texts, treating everything but letters and marks as a space."""
        padding = " " * (MAX_NGRAM_LENGTH - 1)
        padded = [padding + (text or "") for text in texts.to_pylist()]
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), np.uint32
        )
        symbols = _build_char_map(int(code_points.max()).bit_length()).take(code_points)
        text_keys = np.repeat(
            np.arange(len(padded), dtype=np.uint32) << NGRAM_HASH_BITS,
            [len(text) for text in padded],
        )
        pairs = np.empty(0, np.uint32)
        for start in range(0, len(text_keys), _CHUNK_CHARACTERS):
            chunk_text_keys = text_keys[start : start + _CHUNK_CHARACTERS]
            pair_arrays = [pairs]
            rolling_hash = np.ones(len(chunk_text_keys), np.uint32)
            for offset in range(start, start + MAX_NGRAM_LENGTH):
                rolling_hash += symbols[offset : offset + len(chunk_text_keys)]
                rolling_hash *= _HASH_MULTIPLIER
                pair_arrays.append(
                    rolling_hash >> (32 - NGRAM_HASH_BITS) | chunk_text_keys
                )
            pairs = distinct(np.concatenate(pair_arrays))
        return cls(
            len(padded),
            (pairs >> NGRAM_HASH_BITS).astype(np.intp),
            (pairs & (2**NGRAM_HASH_BITS - 1)).astype(np.intp),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's pairs, followed by the total number of pairs."""
        return np.searchsorted(self.texts, np.arange(self.size + 1))

    def times(
        self, ngram_index: np.ndarray, fetch_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by a matrix with a row per known n-gram.

        ``ngram_index`` maps each n-gram to its row, or -1 if unknown. ``fetch_rows`` loads only the required rows.
        """
        shifted_rows = ngram_index.take(self.grams) + 1
        row_mask = np.zeros(shifted_rows.max() + 1, bool)
        row_mask[shifted_rows] = row_mask[0] = True
        presence = np.zeros((row_mask.sum(), self.size), np.uint8)
        presence[(np.cumsum(row_mask) - 1).take(shifted_rows), self.texts] = 1
        row_indices, presence = np.flatnonzero(row_mask[1:]), presence[1:]
        blocks = (
            slice(start, start + _CHUNK_NGRAMS)
            for start in range(0, len(row_indices) + 1, _CHUNK_NGRAMS)
        )
        product = sum(
            presence[block].T @ fetch_rows(row_indices[block]) for block in blocks
        )
        return product / np.sqrt(np.diff(self.offsets))[:, None]


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 16_000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on about ``sample_rows`` rows of ``labelled_docs(doc_id, text, lang)``.

    The sample and the ``landmarks`` are stratified evenly by language; ``doc_id`` is used only for sampling.
    Rows with a null language or no letters are skipped, and texts are deduplicated. Returns an empty model if
    no rows are usable. Raises ``ValueError`` if there are more languages than landmarks.
    """
    spark = labelled_docs.sparkSession
    input_df = labelled_docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    ).dropna(subset="lang")
    lang_counts = input_df.groupBy("lang").count().take(landmarks + 1)
    if len(lang_counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks.")
    # A uniform draw times the language's row count approximates a random rank within that language.
    sample_df = (
        input_df.join(
            broadcast(create_local_df(spark, lang_counts, "lang string, size bigint")),
            "lang",
        )
        .withColumn("place", document_uniform_draw("language") * col("size"))
        .filter((col("place") < sample_rows / max(len(lang_counts), 1)) & _has_letter())
        .groupBy("text", "lang")
        .agg(F.min("place").alias("place"))
    )
    with workspace(spark, "language-sample") as work:
        sample_df = work.table(sample_df)
        languages = tuple(
            sorted(row.lang for row in sample_df.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageModel((), np.empty(0, np.intp), np.empty((0, 0)))
        ngrams, presence = _build_landmark_ngram_matrix(
            sample_df.orderBy("place", "text").limit(landmarks)
        )
        norms = np.sqrt(presence.sum(axis=0))
        equations = _compute_normal_equations(
            sample_df, languages, ngrams, np.packbits(presence, axis=1), norms
        )

    blocks = np.array_split(presence, len(presence) // _CHUNK_NGRAMS + 1)
    kernel = sum(block.T @ block.astype(np.float32) for block in blocks) / np.outer(
        norms, norms
    )
    gram_matrix, rhs = np.hsplit(equations, [len(norms)])
    # Diagonal jitter keeps the system non-singular when two landmarks have the same n-grams.
    coefficients = np.linalg.solve(
        gram_matrix + ridge * kernel + 1e-6 * np.eye(len(norms)), rhs
    )
    return LanguageModel(
        languages,
        ngrams,
        np.vstack([block @ (coefficients / norms[:, None]) for block in blocks]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and a ``score`` from 0 to 1 for each row of ``docs(doc_id, text)``, without a shuffle.

    The score is the top language's share of the positive regression outputs; ties resolve to the first language in
    sorted order. Null texts, texts without letters and all texts under an empty model get ``und`` and 0. Long texts
    are not truncated. Null ids and duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    input_df = select_id_and_text(docs)
    if not model.languages:
        return input_df.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_ngram_index(model.grams), model.weights)
    )
    labels = np.array(model.languages, object)

    def predict(chunk: pa.RecordBatch) -> list:
        ngram_index, weights = broadcast_model.value
        outputs = GramSets.of(chunk["text"]).times(
            ngram_index, lambda row_indices: weights.take(row_indices, axis=0)
        )
        clipped = np.maximum(outputs, 1e-9)
        has_letter = chunk["readable"].to_numpy(zero_copy_only=False)
        predictions = np.where(has_letter, labels[outputs.argmax(axis=1)], UNDETERMINED)
        return [
            chunk["doc_id"],
            predictions,
            has_letter * clipped.max(axis=1) / clipped.sum(axis=1),
        ]

    schema = "doc_id bigint, lang_pred string, score double"
    flagged_df = input_df.withColumn("readable", _has_letter())
    return map_chunks(
        flagged_df, predict, schema, max_bytes=_BATCH_BYTES, max_rows=_BATCH_TEXTS
    )


def _build_landmark_ngram_matrix(landmarks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' distinct n-grams and a binary n-gram-by-landmark presence matrix."""

    def extract_ngrams(chunk: pa.RecordBatch) -> list:
        ngram_sets = GramSets.of(chunk["text"])
        return [build_list_array(ngram_sets.offsets, ngram_sets.grams)]

    ngrams_df = map_chunks(
        landmarks.select("text"),
        extract_ngrams,
        "grams array<int>",
        max_rows=_BATCH_TEXTS,
    )
    ngram_sets = [row.values.to_numpy() for row in ngrams_df.toArrow()["grams"]]
    ngrams = distinct(np.concatenate(ngram_sets))
    presence = np.zeros((len(ngrams), len(ngram_sets)), np.uint8)
    for landmark_idx, landmark_ngrams in enumerate(ngram_sets):
        presence[np.searchsorted(ngrams, landmark_ngrams), landmark_idx] = 1
    return ngrams, presence


def _compute_normal_equations(
    sample_df: DataFrame,
    languages: tuple[str, ...],
    ngrams: np.ndarray,
    presence_bits: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Sum K'[K Y] over the sample, where K holds the kernels against the landmarks and Y the one-hot targets."""
    sc = sample_df.sparkSession.sparkContext
    broadcast_landmarks = sc.broadcast((_build_ngram_index(ngrams), presence_bits))
    shape = (len(norms), len(norms) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_index, bits = broadcast_landmarks.value

        def unpack_presence(row_indices: np.ndarray) -> np.ndarray:
            return np.unpackbits(bits[row_indices], axis=1, count=len(norms)).astype(
                np.float32
            )

        total = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_chunk_slices(
                batch["text"], 4 * _BATCH_BYTES, _BATCH_TEXTS
            ):
                kernel = (
                    GramSets.of(batch["text"][row_slice]).times(
                        ngram_index, unpack_presence
                    )
                    / norms
                )
                targets = np.equal.outer(
                    np.array(batch["lang"][row_slice].to_pylist(), object),
                    np.array(languages, object),
                )
                total += kernel.T @ np.hstack((kernel, targets))
        yield pa.record_batch({"total": [total.tobytes()]})

    num_partitions = min(sc.defaultParallelism, _MAX_TRAINING_TASKS)
    partial_sums = (
        sample_df.select("text", "lang")
        .repartition(num_partitions)
        .mapInArrow(accumulate, "total binary")
        .collect()
    )
    broadcast_landmarks.destroy()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    ngram_index = np.full(2**NGRAM_HASH_BITS, -1, np.int32)
    ngram_index[ngrams] = np.arange(len(ngrams))
    return ngram_index


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


@cache
def _build_char_map(bits: int) -> np.ndarray:
    """Map code points below ``2 ** bits`` to lowercase for letters and marks, and to a space otherwise."""
    characters = map(chr, range(min(2**bits, 0x110000)))
    symbols = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, symbols), np.uint32)
