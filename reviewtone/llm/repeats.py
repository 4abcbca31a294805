"""Substring deduplication by line or paragraph hashing.

Every unit of every text is normalised and hashed, the digests are grouped over the whole corpus, and each unit
stays only at its earliest occurrence. Only digests and offsets are grouped, never the texts.

A passage that was pasted into the middle of a line changes that line's digest, so all runs of words are compared too.
Winnowing (Schleimer et al., 2003) gives each run a shorter seed, which is the same in all its copies, and neighbouring
runs with one seed form one unit. A unit that reads like an earlier one goes whole. Where the other units of a seed
differ, as at the ends of a passage, their runs are hashed and compared one by one.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from reviewtone.llm.tasks import distinct, map_chunks, lengths_to_offsets, ship_library
from reviewtone.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ngrams,
    hash_strings,
    split_words,
)
from reviewtone.llm.workspace import Workspace, write_persistent_table, workspace

_SEPARATOR_NEWLINE_COUNTS = {"line": 1, "paragraph": 2}
_WHITESPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]*")
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_UNIT_SCHEMA = "doc_id bigint, version int, rank double, digest bigint, check bigint, start int, length int, verdict tinyint"
# The verdicts on a unit: no repeat is known, it goes whole, or its runs have to be compared one by one.
_OPEN, _CUT, _SPLIT = range(3)


@dataclass(frozen=True)
class SpanDedupConfig:
    """What counts as a repeat.

    Every later occurrence of a whole line or paragraph goes, however short it is. So does every run of
    ``min_words`` words that occurs earlier, wherever it lies. Up to ``passage_stride`` neighbouring runs are
    compared as one, which changes the cost but not the result. ``None`` hashes only lines or paragraphs.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 32
    passage_stride: int | None = 8


def remove_duplicate_spans(
    docs: DataFrame, rule: SpanDedupConfig = SpanDedupConfig(), rank: str | None = None
) -> DataFrame:
    """Cut from ``docs(doc_id, text)`` whatever occurs earlier, in another document or in the same one.

    Returns a row per input row: ``doc_id``, the remaining ``text``, ``removed``, which lists the ``start`` and
    ``end`` of each cut in code points of the original, and ``removed_chars``. Documents are ordered by the numeric
    column ``rank``, with nulls last, and on ties or without it by id. Units are compared in NFKC and lower case,
    whatever their spacing. Long texts are read whole. A null text stays null, and a row with a null id takes no
    part and stays as it is. Rows with one id never cut each other. No rows give no rows.
    """
    total = aggregate(
        "cut.removed",
        lit(0).cast("bigint"),
        lambda size, cut: size + cut["end"] - cut["start"],
    )
    return _compute_row_removals(docs, rule, rank).select(
        "doc_id", "cut.text", "cut.removed", total.alias("removed_chars")
    )


def deduplicate_passages(
    docs: DataFrame, rule: SpanDedupConfig = SpanDedupConfig(), rank: str | None = None
) -> DataFrame:
    """Like ``remove_repeats``, but keep all columns, and drop the rows of which the cuts leave nothing."""
    rows = _compute_row_removals(docs, rule, rank).filter(
        (F.size("cut.removed") == 0) | (col("cut.text") != "")
    )
    return rows.select(
        *(
            col("cut" if name == "text" else "row")[name].alias(name)
            for name in docs.columns
        )
    )


def _compute_row_removals(
    docs: DataFrame, rule: SpanDedupConfig, rank: str | None
) -> DataFrame:
    """Return each ``row`` with its ``cut``. A checksum of the text tells rows with one id apart."""
    ship_library(docs.sparkSession)
    text = col("text").cast("string")
    rows = docs.select(
        col("doc_id").cast("bigint"),
        F.hash(text).alias("version"),
        text.alias("text"),
        struct("*").alias("row"),
    )
    order = (
        coalesce(col("row")[rank].cast("double"), lit(float("inf")))
        if rank
        else lit(0.0)
    )
    place = struct("rank", "doc_id") if rank else col("doc_id")
    spans = _find_duplicate_spans(
        rows.select("doc_id", "version", order.alias("rank"), "text"), rule, place
    )

    @arrow_udf("text string, removed array<struct<start: bigint, end: bigint>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        affected = repeated.is_valid()
        remaining, removed = [], [[]] * len(texts)
        for row in np.flatnonzero(affected):
            whole = texts[row].as_py()
            removed[row] = list(
                _merge_removal_spans(
                    whole, repeated[row].values.to_numpy().reshape(-1, 2).tolist()
                )
            )
            edges = [0, *(edge for span in removed[row] for edge in span), len(whole)]
            remaining.append(
                "".join(whole[start:end] for start, end in zip(edges[::2], edges[1::2]))
            )
        shortened = pc.replace_with_mask(
            texts, affected, pa.array(remaining, texts.type)
        )
        return pa.StructArray.from_arrays(
            [shortened, pa.array(removed, _SPAN_LIST_TYPE)], ["text", "removed"]
        )

    # A hash join spares sorting the texts. A function marked as non-deterministic is not copied into later filters.
    joined = rows.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left")
    return joined.withColumn(
        "cut", cut.asNondeterministic()(make_valid_utf8("text"), "spans")
    )


def _find_duplicate_spans(
    rows: DataFrame, rule: SpanDedupConfig, place: Column
) -> DataFrame:
    """Per document, list start, end, start, end, ... of the units and runs that have an earlier ``place``."""
    with workspace(rows.sparkSession, "shared-units") as work:
        shared = work.table(
            _find_candidate_units(rows.dropna(subset="doc_id"), rule, place)
        )
        if rule.passage_stride:
            spans = work.table(
                _aggregate_spans(shared.filter(col("verdict") == _SPLIT))
            )
            shared = shared.unionByName(
                _find_duplicate_ngrams(rows, spans, rule.min_words, place)
            )
        return write_persistent_table(
            _aggregate_spans(shared.filter(col("verdict") == _CUT)), "repeated-spans"
        )


def _find_candidate_units(
    rows: DataFrame, rule: SpanDedupConfig, place: Column
) -> DataFrame:
    """Give the lines or paragraphs and the stretches that may repeat something, each with its ``verdict``."""

    def hash_units(chunk: pa.RecordBatch) -> list:
        return _build_unit_columns(chunk, *_units(chunk["text"], rule))

    return _resolve_duplicate_units(map_chunks(rows, hash_units, _UNIT_SCHEMA), place)


def _find_duplicate_ngrams(
    rows: DataFrame, spans: DataFrame, width: int, place: Column
) -> DataFrame:
    """Give the runs of ``width`` words that recur within ``spans``, each with its ``verdict``."""

    def hash_each_run(chunk: pa.RecordBatch) -> list:
        return _build_unit_columns(
            chunk, *_extract_ngrams_in_spans(chunk["text"], chunk["spans"], width)
        )

    marked = rows.join(spans.hint("shuffle_hash"), ["doc_id", "version"])
    return _resolve_duplicate_units(
        map_chunks(marked, hash_each_run, _UNIT_SCHEMA), place
    )


def _resolve_duplicate_units(units: DataFrame, place: Column) -> DataFrame:
    """Compare the open units in one shuffle, and keep all units that then have a verdict.

    A unit is cut if its digest and check have an earlier ``place``, and else split if its digest has other checks.
    Units that their chunk has settled are dealt by document, so the copies of a hot passage do not meet in one task.
    """
    is_open = col("verdict") == _OPEN
    key = {
        "digest": when(is_open, units.digest).otherwise(units.doc_id),
        "check": when(is_open, units.check),
    }
    # Ordered by check, so that one sort serves both windows.
    ordered = Window.partitionBy("digest").orderBy("check")
    variants = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    verdict = (
        when(~is_open, col("verdict"))
        .when(place != col("earliest"), _CUT)
        .when(~col("alike"), _SPLIT)
    )
    return (
        units.withColumns(key)
        .withColumn(
            "alike", F.min("check").over(variants) == F.max("check").over(variants)
        )
        .withColumn(
            "earliest", F.min(place).over(Window.partitionBy("digest", "check"))
        )
        .select("doc_id", "version", "start", "length", verdict.alias("verdict"))
        .dropna(subset="verdict")
    )


def _aggregate_spans(units: DataFrame) -> DataFrame:
    spans = flatten(
        sort_array(collect_set(array("start", col("start") + col("length"))))
    )
    return units.groupBy("doc_id", "version").agg(spans.alias("spans"))


def _build_unit_columns(
    chunk: pa.RecordBatch,
    owners: np.ndarray,
    digests: np.ndarray,
    checks: np.ndarray,
    *extents: np.ndarray,
) -> list:
    """Lay units out as ``_UNIT``, with the verdicts that their chunk alone allows.

    Of each digest, only the earliest units of two wordings stay open. Two show the other chunks that it has several.
    """
    rows = chunk.select(["doc_id", "version", "rank"]).take(owners)
    order = np.lexsort((rows["doc_id"], rows["rank"], checks, digests))
    ids = rows["doc_id"].to_numpy()[order]
    new_digest = _mark_run_starts(digests[order])
    new_wording = new_digest | _mark_run_starts(checks[order])
    digest = np.cumsum(new_digest) - 1
    wording = np.cumsum(new_wording) - 1
    in_earlier_document = ids != ids[new_wording][wording]
    earlier_in_text = ~new_wording & ~_mark_run_starts(owners[order])
    further_wording = wording - wording[new_digest][digest] >= 2
    verdicts = np.empty(len(order), np.int8)
    verdicts[order] = np.select(
        [in_earlier_document | earlier_in_text, further_wording], [_CUT, _SPLIT], _OPEN
    )
    return [*rows.columns, digests, checks, *extents, verdicts]


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first value and each that differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _units(texts: pa.Array, rule: SpanDedupConfig) -> tuple[np.ndarray, ...]:
    """Describe lines or paragraphs, and stretches of runs. A stretch's digest is its seed's, and its check its own."""
    words, hashes = _tokenize_and_hash(texts)
    line = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    edges = distinct(
        np.concatenate(
            (
                words.first,
                np.flatnonzero(np.diff(line) >= _SEPARATOR_NEWLINE_COUNTS[rule.unit])
                + 1,
            )
        )
    )
    view = memoryview(hashes)
    packed = b"".join(
        [
            xxhash.xxh3_128_digest(view[low:high])
            for low, high in pairwise(edges.tolist())
        ]
    )
    digests = np.frombuffer(packed, "<i8")[::2]
    checks = np.frombuffer(packed, "<i4")[3::4]
    kinds = [(edges[:-1], edges[1:], digests, checks)]
    if rule.passage_stride:
        seed_words = max(rule.min_words - rule.passage_stride + 1, 1)
        seeds, first, stop = _find_minimizer_spans(
            words, hashes, rule.min_words, seed_words
        )
        # 48 bits do for a seed, since a collision only has more runs compared one by one.
        digests = _hash_word_spans(hashes, seeds, seeds + seed_words) >> 16
        kinds.append(
            (first, stop, digests, _hash_word_spans(hashes, first, stop, salt=1))
        )
    return _build_unit_metadata(words, *map(np.concatenate, zip(*kinds)))


def _extract_ngrams_in_spans(
    texts: pa.Array, spans: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Describe every run of ``width`` words that lies within one of the ``spans`` of its text."""
    words, hashes = _tokenize_and_hash(texts)
    origins, starts = _to_code_point_offsets(words, words.text_starts, words.starts)
    offsets = pc.list_flatten(spans).to_numpy() + np.repeat(
        origins[:-1], pc.list_value_length(spans).to_numpy()
    )
    low, high = np.searchsorted(starts, offsets).reshape(-1, 2).T
    # Two lines whose digests collide are split too. They can be shorter than a run, or overlap a stretch.
    counts = np.maximum(high - low - width + 1, 0)
    first = distinct(
        np.repeat(low - lengths_to_offsets(counts)[:-1], counts)
        + np.arange(counts.sum())
    )
    digests, checks = (
        _hash_word_spans(hashes, first, first + width, salt) for salt in (0, 1)
    )
    return _build_unit_metadata(
        words, first, first + width, digests, (checks >> 32).astype(np.int32)
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts)
    return (
        words,
        hash_strings(pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC")))[
            words.index
        ],
    )


def _build_unit_metadata(
    words: Words,
    first: np.ndarray,
    stop: np.ndarray,
    digests: np.ndarray,
    checks: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each unit's text, digest, check, start and length."""
    owners = words.owner[first]
    origin, start, end = _to_code_point_offsets(
        words, words.text_starts[owners], words.starts[first], words.ends[stop - 1]
    )
    return owners, digests, checks, start - origin, end - start


def _to_code_point_offsets(words: Words, *byte_offsets: np.ndarray) -> list[np.ndarray]:
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    return [
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    ]


def _hash_word_spans(
    hashes: np.ndarray, first: np.ndarray, stop: np.ndarray, salt: int = 0
) -> np.ndarray:
    """Hash short runs to 64 bits, as the sum of their word hashes under unrelated odd factors."""
    digests = np.zeros(len(first), np.uint64)
    widths = stop - first
    for place in range(widths.max(initial=0)):
        factor = np.uint64(xxhash.xxh3_64_intdigest(bytes([salt]), seed=place) | 1)
        digests += factor * hashes[place:].take(first, mode="clip") * (place < widths)
    return digests.view(np.int64)


def _find_minimizer_spans(
    words: Words, hashes: np.ndarray, width: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Seed each run by where its words hash lowest. Return the seeds, and the first word and stop of each one's runs.

    That place is sought in the whole run and taken modulo the stride (mod-sampling, Groot Koerkamp and Pibiri, 2024).
    It seldom changes from run to run, so most seeds serve a full stride of runs.
    """
    count = max(len(hashes) - width + 1, 0)
    stride = width - seed_words + 1
    # Keys of four words or more seldom tie. Seeds are fewest if they are a whole number of strides longer than a key.
    key_words = min(4 + (seed_words - 4) % stride, seed_words)
    keys = hash_ngrams(hashes, key_words) >> 32 << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    lowest = keys[:count].copy()
    for step in range(1, width - key_words + 1):
        np.minimum(lowest, keys[step : step + count], out=lowest)
    runs = np.flatnonzero(words.owner[:count] == words.owner[width - 1 :])
    seeds = runs + (lowest[runs].astype(np.uint32) - runs) % stride
    edges = np.flatnonzero(np.diff(seeds, prepend=-1, append=-1))
    return seeds[edges[:-1]], runs[edges[:-1]], runs[edges[1:] - 1] + width


def _merge_removal_spans(
    text: str, repeated: Iterable[list[int]]
) -> Iterator[tuple[int, int]]:
    """Merge sorted units into stretches, and give each with the weaker of the two gaps around it."""
    stretches: list[list[int]] = []
    for start, end in repeated:
        if (
            stretches
            and start <= _WHITESPACE_PATTERN.match(text, stretches[-1][1]).end()
        ):
            stretches[-1][1] = max(stretches[-1][1], end)
        else:
            stretches.append([start, end])
    for start, end in stretches:
        before = start
        after = _WHITESPACE_PATTERN.match(text, end).end()
        while before and text[before - 1] in WHITE_SPACE:
            before -= 1
        if before == 0 or after == len(text):
            yield before, after
        elif text.count("\n", before, start) < text.count("\n", end, after):
            yield before, end
        else:
            yield start, after
