"""Utilities for Hadoop-compatible file systems and job output directories."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

# Write options that force a _SUCCESS marker on commit, even if the cluster configuration disables it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def output_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Return ``out`` if set, otherwise a unique path for ``job`` under the cluster's shared directory."""
    return (out or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}").rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, which ``spark.checkpoint.dir`` names.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewtone-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_folder(
    spark: SparkSession, job: str, inside: str | None = None
) -> Iterator[str]:
    """Create a temporary directory, by default under the shared directory, and delete it on exit."""
    temp_dir = f"{inside or shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_file_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers see either the old or the new content and never a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # LocalFileSystem stores checksums in a sidecar file, which cannot be replaced atomically with the data.
        fs = hadoop.FileSystem.getLocal(fs.getConf()).getRawFileSystem()
    temp_path = hadoop.Path(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    # A plain rename overwrites a local file. HDFS rejects that and needs Rename.OVERWRITE to replace it atomically.
    if not fs.rename(temp_path, hadoop_path):
        rename_enum = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def write_json_atomic(spark: SparkSession, path: str, value: dict | list) -> None:
    """Write ``value``, typically progress metadata, as JSON using ``write_file_atomic``."""
    write_file_atomic(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> dict | list | None:
    """Read a file written by ``write_json_atomic``, or return ``None`` if ``path`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    This truncates the lineage, so recovering from executor loss only requires a re-read.
    """
    replace_output(df, path, partition_by, format)
    return df.sparkSession.read.load(path, format, df.schema)


def replace_output(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite ``path`` with ``df``. Raise ``FileExistsError`` if the existing content is not Spark job output."""
    spark = df.sparkSession
    if exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        output_prefixes = ("_temporary", "part-", ".part-", f"{partition_by}=")
        if not all(
            status.getPath().getName().startswith(output_prefixes)
            for status in fs.listStatus(hadoop_path)
        ):
            raise FileExistsError(
                f"{path} holds files that no Spark job wrote, so it is not replaced."
            )
    df.write.save(
        path,
        format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="static",
        **MARK_SUCCESS,
        **options,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or an empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an existing file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan from its plan statistics, without listing the files again."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_version() -> Column:
    """Return an identifier for a row's source file that changes when the file is rewritten."""
    mtime_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", mtime_ms)


def rows_per_file(scan_df: DataFrame) -> dict[str, int]:
    """Return the row count of each non-empty file, keyed by ``file_version``, without reading data columns."""
    return dict(
        scan_df.select(file_version().alias("file")).groupBy("file").count().collect()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths inside ``folder`` that match the glob ``pattern``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
