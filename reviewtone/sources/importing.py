"""Import exports, topics, prediction stores and models into the data directory read by the jobs in ``plans``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reviewtone import storage
from reviewtone.functions.numbers import generate_ids_after
from reviewtone.model import SentimentModel
from reviewtone.operators.messages import is_json_object, parse_reviews
from reviewtone.schemas import RECORD_COLUMNS, REVIEW_COLUMNS, TABLE_SCHEMAS
from reviewtone.sources.json_lines import read_lines
from reviewtone.sources.models import model_to_row
from reviewtone.sources.stores import MongoCollection, open_records, open_store
from reviewtone.sources.tables import read_table, table_path
from reviewtone.sources.topics import Topic
from reviewtone.storage import replace_output, write_table


def import_exports(spark: SparkSession, path: str, data_dir: str) -> None:
    """Overwrite ``review_lines`` with the lines of JSON Lines files, and ``reviews`` with those that parse as objects.

    Each review's ``review_id`` is its ``line_id``.
    """
    raw_lines = read_lines(spark, path).select(
        generate_ids_after(None).alias("line_id"), "file_name", "line_text"
    )
    lines = write_table(raw_lines, table_path(data_dir, "review_lines"))
    reviews = parse_reviews(lines, "line_text").filter(is_json_object())
    replace_output(
        reviews.selectExpr("line_id AS review_id", *REVIEW_COLUMNS),
        table_path(data_dir, "reviews"),
    )


def import_topic(topic: Topic, data_dir: str) -> None:
    """Overwrite ``review_messages`` with all messages in the topic."""
    replace_output(topic.read(), table_path(data_dir, "review_messages"))


def import_store(
    spark: SparkSession, store_address: str, data_dir: str, origin: str | None = None
) -> None:
    """Append a prediction store's batches to ``prediction_log``, skipping those already imported for ``origin``.

    New records get ids greater than all existing ones, so reports can be refreshed incrementally. Each record also
    includes its ``origin``, which defaults to the store's address, and its ``message_id``.

    Files are first written to a staging directory hidden from readers. One atomic metadata write commits them with
    the store's new position. They are then moved into the log; if interrupted, the next import completes the move.
    """
    origin = origin or _normalize_store_address(spark, store_address)
    log_path = table_path(data_dir, "prediction_log")
    records = open_records(spark, store_address)
    progress = storage.read_json(spark, f"{log_path}/_imports.json") or {
        "imports": 0,
        "positions": {},
    }
    _move_committed_files(spark, log_path, progress["imports"])
    start = progress["positions"].get(origin, 0)
    end = records.next_batch_id()
    if end < start:
        raise ValueError(
            f"{store_address} holds fewer batches than were imported from {origin!r}. Give it another name."
        )
    if end == start:
        return
    storage.make_folder(spark, log_path)
    max_id = (
        read_table(spark, data_dir, "prediction_log")
        .agg(F.max("prediction_id"))
        .first()[0]
    )
    id_cols = (
        generate_ids_after(max_id).alias("prediction_id"),
        lit(origin).alias("origin"),
        "message_id",
        "batch_id",
    )
    import_id = progress["imports"] + 1
    positions = progress["positions"] | {origin: end}
    replace_output(
        records.read(start, end).select(*id_cols, *RECORD_COLUMNS),
        f"{log_path}/_imports/{import_id}",
    )
    storage.write_json_atomic(
        spark,
        f"{log_path}/_imports.json",
        {"imports": import_id, "positions": positions},
    )
    _move_committed_files(spark, log_path, import_id)


def read_with_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``prediction_log`` with ``origin`` and ``message_id``, which are null for records that were not imported."""
    schema = f"{TABLE_SCHEMAS['prediction_log']}, origin string, message_id bigint"
    return spark.read.schema(schema).parquet(table_path(data_dir, "prediction_log"))


def import_model(spark: SparkSession, model: SentimentModel, data_dir: str) -> None:
    """Upsert a model into ``saved_models`` by name, making it active from the current time."""
    writer = (
        model_to_row(spark, model)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(table_path(data_dir, "saved_models"), partitionBy="model_name")


def _move_committed_files(spark: SparkSession, log_path: str, import_id: int) -> None:
    """Move any remaining staged files of a committed import into the log."""
    for path in storage.find(spark, f"{log_path}/_imports/{import_id}", "part-*"):
        storage.move(spark, path, f"{log_path}/{path.rsplit('/', 1)[1]}")


def _normalize_store_address(spark: SparkSession, store_address: str) -> str:
    """Return the store's canonical address, without credentials or options."""
    if isinstance(open_store(spark, store_address), MongoCollection):
        return re.sub(r"(?<=//).*@|\?.*", "", store_address)
    return storage.absolute_path(spark, store_address)
