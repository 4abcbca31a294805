"""Sequence packing using shortest-pack-first histogram packing.

Documents are tokenized and split into pieces no longer than a sequence. The packing plan needs only the histogram
of piece lengths, so its size is independent of the corpus size. Each piece is then assigned a slot by its rank among
pieces of the same length. The method follows Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021).
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reviewtone.frames import create_local_df
from reviewtone.llm.tables import select_id_and_text
from reviewtone.llm.tasks import ModelFile, map_chunks, lengths_to_offsets
from reviewtone.llm.token_ids import TextEncoder
from reviewtone.llm.words import from_byte_buffers
from reviewtone.llm.workspace import write_persistent_table

SEQUENCE_TOKENS = 2048
# Ranking is salted across this many buckets to avoid skew: otherwise one task would sort a very common length.
NUM_SALT_BUCKETS = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, copies bigint"


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, each holding ``used`` tokens in runs of (piece length, copies)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, copies: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``copies`` pieces of ``length`` appended to each."""
        *leading_runs, last_run = self.runs
        runs = (
            (*leading_runs, (length, last_run[1] + copies))
            if last_run[0] == length
            else (*self.runs, (length, copies))
        )
        return Pattern(self.used + length * copies, runs, count)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which are little-endian
    32-bit integers. A null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null id count as
    separate documents. Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    encoder = ModelFile(docs.sparkSession, tokenizer_path, TextEncoder)

    def encode_and_split(chunk: pa.RecordBatch) -> list:
        offsets, ids = encoder.get().encode(chunk["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = np.repeat(np.arange(len(doc_lengths)), np.diff(piece_offsets))
        start = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        length = np.minimum(doc_lengths[doc_indices] - start, capacity)
        piece_ids = from_byte_buffers(
            terminated_ids.view(np.uint8),
            4 * lengths_to_offsets(length),
            pa.large_binary(),
        )
        return [
            chunk["doc_id"].take(doc_indices),
            start,
            length,
            doc_lengths[doc_indices],
            piece_ids,
        ]

    return map_chunks(
        select_id_and_text(docs), encode_and_split, _PIECE_SCHEMA, max_bytes=2 * 2**20
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each of ``pieces(doc_id, start, length)`` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing columns with those two names are
    replaced; all others are kept. Pieces of equal length are ranked by id, so the result is independent of
    partitioning. Duplicate rows each get a slot. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    persisted_df = write_persistent_table(
        pieces.drop("sequence_id", "offset"), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(persisted_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    # Safe to broadcast: at most three patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots_df = broadcast(
        create_local_df(
            spark,
            _generate_slots(plan_packing_patterns(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )

    rank = col("rank")
    assigned_df = (
        _rank_within_length(persisted_df)
        .join(slots_df, "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    )
    return assigned_df.select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``pieces``, ``n_tokens`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two and so already a valid batch shape.
    """
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(
            collect_list(struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    layout = transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        layout.alias("pieces"),
        concat(ids, padding).alias("ids"),
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign the lengths in ``histogram``, longest first, to the shortest packs with enough remaining capacity."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        # Only new packs can fit the remaining pieces, so fill each with this length before opening the next.
        max_copies = capacity // length
        for copies, count in (
            (max_copies, remaining // max_copies),
            (remaining % max_copies, 1),
        ):
            if copies and count:
                heapq.heappush(
                    patterns, Pattern(copies * length, ((length, copies),), count)
                )
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each run of each pattern, with the range of piece ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * pattern.count, sequence_id, offset, copies
            next_rank[length] += copies * pattern.count
            offset += copies * length
        sequence_id += pattern.count


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, as the salt bucket's offset plus the position within that bucket."""
    salt = pmod(xxhash64("doc_id", "start"), lit(NUM_SALT_BUCKETS))
    salted_df = pieces.select("length", salt.alias("lane"), struct("*").alias("piece"))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.start")
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )
