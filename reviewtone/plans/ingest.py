"""Jobs that ingest and publish reviews: raw exports, typed tables and topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size, when, xxhash64

from reviewtone.frames import create_local_df
from reviewtone.operators.examples import SPLITS, filter_splits, split_dataset
from reviewtone.operators.messages import (
    decode_messages,
    encode_messages,
    is_json_object,
    parse_messages,
    parse_reviews,
    extract_reviewer_and_text,
)
from reviewtone.operators.quality import (
    validate_reviews,
    find_offset_gaps,
    profile_fields,
)
from reviewtone.schemas import REVIEW_COLUMNS
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.json_lines import read_lines, read_splits, write_splits
from reviewtone.sources.tables import read_for_text_processing, read_table
from reviewtone.sources.topics import FolderTopic, publish_lines
from reviewtone.storage import output_folder, write_table

SET_ASIDE = "set_aside"
SENT = "topic string, messages bigint"


def split_review_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split raw JSON Lines exports 80/10/10 into train, validation and test directories.

    Lines are assigned by id, so no shuffle is needed and assignments stay stable as lines are added.
    """
    out = output_folder(spark, "split_review_files", out)
    return split_lines(read_for_text_processing(spark, data_dir, "review_lines"), out)


def split_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Like ``split_review_files``, for export files. Lines have no id, so the split key hashes file name and content."""
    return split_lines(
        read_lines(spark, exports).withColumn(
            "line_id", xxhash64("file_name", "line_text")
        ),
        out,
    )


def split_lines(lines: DataFrame, out: str) -> DataFrame:
    """Split the reviews in ``lines`` pseudo-randomly into ``<out>/splits`` in one pass, and read the splits back.

    Lines that are not a single strict JSON object go to ``split=set_aside``, with their file, text and reason.
    """
    parsed = parse_reviews(split_dataset(lines, key="line_id"), "line_text").withColumn(
        "reason", col("status")
    )
    reject_cols = (
        when(~is_json_object(), col(name)).alias(name)
        for name in ("file_name", "line_text", "reason")
    )
    split = when(is_json_object(), col("split")).otherwise(SET_ASIDE).alias("split")
    write_splits(parsed.select(split, *REVIEW_COLUMNS, *reject_cols), f"{out}/splits")
    return filter_splits(
        read_splits(lines.sparkSession, f"{out}/splits"), *SPLITS
    ).select("split", *REVIEW_COLUMNS)


def load_review_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load raw exports into a typed review table and quarantine the corrupt lines.

    Both partitions are written in one pass: ``lines/loaded=true`` is the table, and ``lines/loaded=false``
    holds the corrupt lines with their file name, raw text and status.
    """
    out = output_folder(spark, "load_review_files", out)
    parsed = parse_reviews(
        read_for_text_processing(spark, data_dir, "review_lines"), "line_text"
    )
    flagged = parsed.withColumns(
        {
            "loaded": is_json_object(),
            "line_text": when(~is_json_object(), col("line_text")),
        }
    )
    return write_table(flagged, f"{out}/lines", partition_by="loaded").select(
        "line_id", "loaded", *REVIEW_COLUMNS
    )


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of the raw exports to detect unknown fields and type conflicts before loading."""
    return profile_fields(
        read_for_text_processing(spark, data_dir, "review_lines"), "line_text"
    )


def publish_review_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each export line that is strict JSON to ``topic``, and write the rest to ``rejects``.

    Each run appends its published message count to the ``sent`` table.
    """
    out = output_folder(spark, "publish_review_lines", out)
    topic = FolderTopic(spark, f"{out}/topic")
    sent_count, invalid_lines = publish_lines(
        read_for_text_processing(spark, data_dir, "review_lines"), topic
    )
    _write_sent_count(topic, sent_count, out)
    rejected = write_table(invalid_lines, f"{out}/rejects").selectExpr(
        "'rejected' AS status", "line_id AS rejected_line_id"
    )
    published = extract_reviewer_and_text(
        decode_messages(topic.read()).selectExpr("'published' AS status", "message"),
        "message",
    )
    return rejected.unionByName(published, allowMissingColumns=True)


def encode_review_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the review table to ``topic`` as JSON, and parse each payload to show the round trip is lossless.

    Messages have no id, so ``outbox`` maps each review id to its payload.
    """
    out = output_folder(spark, "encode_review_messages", out)
    encoded = encode_messages(read_for_text_processing(spark, data_dir, "reviews"))
    outbox = write_table(encoded.select("review_id", "payload"), f"{out}/outbox")
    topic = FolderTopic(spark, f"{out}/topic")
    _write_sent_count(topic, topic.publish(outbox.select("payload")), out)
    return parse_messages(outbox).select("review_id", "payload", *REVIEW_COLUMNS)


def validate_review_fields(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each review's fields and return one row per failed check.

    Writes ``reviews/verdict=clean`` and ``reviews/verdict=quarantined`` (with the failed checks) in one pass.
    """
    out = output_folder(spark, "validate_review_fields", out)
    verdict = when(size("problems") == 0, "clean").otherwise("quarantined")
    validated = validate_reviews(read_table(spark, data_dir, "reviews")).withColumn(
        "verdict", verdict
    )
    quarantined = write_table(
        validated, f"{out}/reviews", partition_by="verdict"
    ).filter("verdict = 'quarantined'")
    return quarantined.select("review_id", explode("problems").alias("problem"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's missing offset ranges, which a consumer that tolerates data loss would silently skip."""
    return find_offset_gaps(read_table(spark, data_dir, "review_messages"))


def _write_sent_count(topic: FolderTopic, sent_count: int, out: str) -> None:
    sent_table = BatchTable(topic.spark, f"{out}/sent", SENT)
    sent_table.write(
        create_local_df(topic.spark, [(topic.path, sent_count)], SENT),
        sent_table.next_batch_id(),
    )
