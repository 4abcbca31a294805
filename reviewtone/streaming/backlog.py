"""Read a stored table as a stream for backfills and replays."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, lit

from reviewtone import storage
from reviewtone.sources.topics import MAX_BATCH_BYTES_PER_CORE
from reviewtone.streaming.runner import StreamJob

MIN_BATCHES = 3
MIN_ROWS_PER_TASK = 1_000
MIN_ROWS_PER_PARTITION = 5_000
MAX_ROWS_PER_PARTITION = 20_000_000


@dataclass(frozen=True)
class Backlog:
    """A table streamed in bounded micro-batches, with a partition count based on its row count."""

    stream: DataFrame
    partitions: int

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, schema: str, staging_dir: str
    ) -> "Backlog":
        """Stream the Parquet table at ``path`` in at least three micro-batches, provided it has that many rows.

        Micro-batches consist of whole files. A table with enough files on the first run is streamed in place;
        otherwise it is split into more files in ``staging_dir``. In both cases, a later run with the same
        ``staging_dir`` also picks up newly added rows.
        """
        num_cores = spark.sparkContext.defaultParallelism
        df = spark.read.schema(schema).parquet(path)
        file_row_counts = storage.rows_per_file(df)
        num_rows = sum(file_row_counts.values())
        num_tasks = max(
            1, min(num_cores, num_rows // (MIN_BATCHES * MIN_ROWS_PER_TASK))
        )
        num_batches = max(
            MIN_BATCHES,
            math.ceil(
                storage.size_in_bytes(df) / (num_cores * MAX_BATCH_BYTES_PER_CORE)
            ),
        )

        num_staged = _stage_new_rows(
            df, file_row_counts, staging_dir, num_batches * num_tasks
        )
        files_per_batch = _chunk_size(
            len(file_row_counts) if num_staged is None else num_staged, num_batches
        )
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        stream = (
            reader.parquet(path)
            if num_staged is None
            else reader.parquet(staging_dir, recursiveFileLookup=True)
        )
        # A small batch with few files would leave most cores idle. Large files are already split by the scan.
        if num_batches == MIN_BATCHES and files_per_batch < num_tasks / 2:
            stream = stream.repartition(num_tasks)
        num_partitions = max(
            1,
            min(num_cores, num_rows // MIN_ROWS_PER_PARTITION),
            math.ceil(num_rows / MAX_ROWS_PER_PARTITION),
        )
        return cls(stream, num_partitions)

    def run(self, job: StreamJob) -> None:
        """Process one micro-batch as a smoke test, then restart and drain the remaining backlog.

        This fails fast if the job cannot write its output or resume from its checkpoint.
        """
        configured_job = replace(job, partitions=job.partitions or self.partitions)
        configured_job.step()
        configured_job.drain()


def _stage_new_rows(
    df: DataFrame, file_row_counts: dict[str, int], staging_dir: str, num_files: int
) -> int | None:
    """Copy unstaged rows to a new subdirectory of ``staging_dir`` and return the file count of the latest copy.

    Returns ``None`` if the table is streamed in place. The manifest next to ``staging_dir`` is updated last, so an
    interrupted copy is retried. If a source file was modified or deleted after staging, falls back to a row-level diff.
    """
    spark = df.sparkSession
    manifest_path = f"{staging_dir}.json"
    manifest = storage.read_json(spark, manifest_path)
    if manifest is None:
        manifest = {
            "in_place": len(file_row_counts) >= MIN_BATCHES,
            "copies": 0,
            "sources": [],
            "pieces": 0,
        }
        storage.write_json_atomic(spark, manifest_path, manifest)
    if manifest["in_place"]:
        return None
    storage.make_folder(spark, staging_dir)
    if new_files := sorted(file_row_counts.keys() - set(manifest["sources"])):
        if file_row_counts.keys() >= set(manifest["sources"]):
            new_df = (
                df.filter(array_contains(lit(new_files), storage.file_version()))
                if manifest["copies"]
                else df
            )
        else:
            staged_paths = (
                f"{staging_dir}/{index}" for index in range(manifest["copies"])
            )
            new_df = df.exceptAll(spark.read.schema(df.schema).parquet(*staged_paths))
        num_rows = sum(map(file_row_counts.get, new_files))
        max_records = _chunk_size(num_rows, num_files)
        new_df.write.option("maxRecordsPerFile", max_records).parquet(
            f"{staging_dir}/{manifest['copies']}", "overwrite"
        )
        manifest |= {
            "copies": manifest["copies"] + 1,
            "sources": sorted(file_row_counts),
            "pieces": math.ceil(num_rows / max_records),
        }
        storage.write_json_atomic(spark, manifest_path, manifest)
    return manifest["pieces"]


def _chunk_size(num_items: int, num_chunks: int) -> int:
    """Return a chunk size that yields at least ``num_chunks`` roughly equal chunks, given enough items."""
    return max(
        1, min(math.ceil(num_items / num_chunks), (num_items - 1) // (num_chunks - 1))
    )
