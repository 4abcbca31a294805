"""Tables with idempotent writes keyed by batch id."""

import math
import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import LongType, StructField, StructType

from reviewtone import storage
from reviewtone.frames import create_empty_df, union_all
from reviewtone.schemas import RECORD_SCHEMA

# Number of small parts at one level that triggers compaction into a single part at the next level.
ROLL_AFTER = 30
# Parts of at least this size are efficient to read individually and are never compacted again.
LARGE_PART_BYTES = 128 * 2**20

Span = Sequence[int]


class Part(NamedTuple):
    """A directory with rows from batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int = 0
    is_large: bool = False
    span: Span | None = None

    def may_touch(self, time_ranges: Sequence[Span] | None) -> bool:
        """Return whether the part may overlap any of ``time_ranges``. ``None`` matches all times."""
        if time_ranges is None or not self.span:
            return True
        return any(
            low <= self.span[1] and self.span[0] <= high for low, high in time_ranges
        )


class BatchTable:
    """An append-only log with one ``batch_id=<n>`` partition per batch and a manifest of active parts.

    Small batches are compacted into larger files as they accumulate. Reads need no directory listing, and the
    number of parts opened scales with table size, not age. Nothing is deleted: directories dropped from the manifest
    are left to a retention policy. If ``timed_by`` names a timestamp column, reads can use it to prune parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType = RECORD_SCHEMA,
        format: str = "parquet",
        timed_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.format = format
        self.timed_by = timed_by

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch. Replaying a committed batch is a no-op for streams and an overwrite for batch jobs."""
        parts = self._parts()
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        is_replay = batch_id < _next_batch_id(parts)
        self._claim(query_id or "batch-jobs", is_replay)
        if is_replay and query_id:
            # Readers may be using the files, so do not overwrite. Still compute the batch to commit streaming state.
            batch_df.write.save(format="noop", mode="overwrite")
            return
        part = Part(batch_id, batch_id)
        if is_replay and part not in parts:
            raise FileExistsError(
                f"Batch {batch_id} of {self.path} is too old to be replaced."
            )
        batch_df.write.save(
            self._folder(part),
            self.format,
            "overwrite",
            **self._options(),
            **storage.MARK_SUCCESS,
        )
        if not is_replay:
            storage.write_json_atomic(
                self.spark, self._manifest, self._tidy([*parts, part], batch_df.schema)
            )

    def read(
        self,
        first: int = 0,
        end: int | None = None,
        during: Sequence[Span] | None = None,
    ) -> DataFrame:
        """Read the committed batches from ``first`` (inclusive) to ``end`` (exclusive), with their ``batch_id``.

        ``during`` lists time ranges in epoch seconds. Rows outside all of them may be pruned.
        """
        end = 2**63 - 1 if end is None else end
        parts = [
            part
            for part in self._parts()
            if first <= part.last and part.first < end and part.may_touch(during)
        ]
        df = self._scan(parts, self.schema)
        all_in_range = all(first <= part.first and part.last < end for part in parts)
        return (
            df if all_in_range else df.filter(col("batch_id").between(first, end - 1))
        )

    def next_batch_id(self) -> int:
        """Return the id after the latest committed batch."""
        return _next_batch_id(self._parts())

    def batch_ids(self) -> list[int]:
        """Return the sorted ids of all completed batch directories. Unlike ``read``, this lists the whole table."""
        markers = storage.find(self.spark, self.path, "batch_id=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    @property
    def _manifest(self) -> str:
        return f"{self.path}/_manifest.json"

    def _parts(self) -> list[Part]:
        """Return the manifest's parts, latest batch last. Fall back to a directory listing if there is no manifest."""
        manifest_entries = storage.read_json(self.spark, self._manifest)
        if manifest_entries is None:
            return [Part(batch_id, batch_id) for batch_id in self.batch_ids()]
        return [Part(*entry) for entry in manifest_entries]

    def _tidy(self, parts: list[Part], schema: StructType) -> list[Part]:
        """Compact each level that has enough small parts. Exclude the latest batch, which may be replayed."""
        for level in count():
            candidates = [
                part for part in parts[:-1] if part.level == level and not part.is_large
            ]
            if len(candidates) < ROLL_AFTER:
                return parts
            remaining_parts = [part for part in parts if part not in candidates]
            parts = sorted(
                remaining_parts + self._roll(candidates, schema),
                key=lambda part: part.last,
            )

    def _roll(self, parts: list[Part], schema: StructType) -> list[Part]:
        sizes = {
            part: storage.folder_bytes(self.spark, self._folder(part)) for part in parts
        }
        small_parts = [part for part in parts if sizes[part] < LARGE_PART_BYTES]
        result = [
            part._replace(is_large=True, span=self._span(part))
            for part in parts
            if part not in small_parts
        ]
        if small_parts:
            result.append(
                Part(
                    small_parts[0].first, small_parts[-1].last, small_parts[0].level + 1
                )
            )
            num_files = math.ceil(
                (sum(map(sizes.get, small_parts)) + 1) / LARGE_PART_BYTES
            )
            self._scan(small_parts, schema).coalesce(num_files).write.parquet(
                self._folder(result[-1]), "overwrite"
            )
        return result

    def _span(self, part: Part) -> Span | None:
        if not self.timed_by:
            return None
        epoch_seconds = unix_seconds(self.timed_by)
        time_range = tuple(
            self._scan([part], self.schema)
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .first()
        )
        return None if None in time_range else time_range

    def _scan(self, parts: list[Part], data_schema: StructType) -> DataFrame:
        fields = [field for field in data_schema if field.name != "batch_id"]
        schema = StructType([*fields, StructField("batch_id", LongType())])
        scans = []
        if batch_paths := [self._folder(part) for part in parts if not part.level]:
            scans.append(
                self.spark.read.load(
                    batch_paths,
                    self.format,
                    schema,
                    basePath=self.path,
                    **self._options(),
                )
            )
        if compacted_paths := [self._folder(part) for part in parts if part.level]:
            scans.append(self.spark.read.load(compacted_paths, "parquet", schema))
        return union_all(scans) if scans else create_empty_df(self.spark, schema)

    def _folder(self, part: Part) -> str:
        if part.level:
            return f"{self.path}/_rolled/{part.level}-{part.first}-{part.last}"
        return f"{self.path}/batch_id={part.first}"

    def _options(self) -> dict[str, str]:
        # The default JSON format truncates timestamps to milliseconds.
        return (
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
            if self.format == "json"
            else {}
        )

    def _claim(self, writer_id: str, is_replay: bool) -> None:
        """Register the writer, identified by its checkpoint, and reject replays from unregistered writers.

        A stream with a new checkpoint restarts batch ids at 0, so its batches would be mistaken for replays.
        """
        marker_path = f"{self.path}/_writer-{writer_id}"
        if not storage.exists(self.spark, marker_path):
            if is_replay:
                raise FileExistsError(
                    f"{self.path} holds batches of another checkpoint or job. Use a new path."
                )
            storage.make_folder(self.spark, marker_path)


class Snapshots(BatchTable):
    """A table in which each batch is a full snapshot."""

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch ``before`` if given."""
        return self._scan(self._newest(before), self.schema).drop("batch_id")

    def next_batch_id(self, before: int | None = None) -> int:
        """Return the id after the snapshot that ``latest`` reads."""
        return _next_batch_id(self._newest(before))

    def _newest(self, before: int | None) -> list[Part]:
        return [part for part in self._parts() if before is None or part.last < before][
            -1:
        ]

    def _tidy(self, parts: list[Part], schema: StructType) -> list[Part]:
        """Keep only the last two snapshots in the manifest. Replaying the latest batch needs the previous one."""
        return parts[-2:]


def _next_batch_id(parts: list[Part]) -> int:
    return parts[-1].last + 1 if parts else 0
