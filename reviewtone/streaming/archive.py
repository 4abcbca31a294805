"""Archive a topic's messages as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from reviewtone.functions.strict_json import on_one_line
from reviewtone.operators.messages import check_json, decode_messages
from reviewtone.schemas import REJECT_COLUMNS
from reviewtone.sources.batches import BatchTable
from reviewtone.streaming.runner import Sink, StreamJob
from reviewtone.streaming.sinks import fan_out, with_transform


def archive_folder(spark: SparkSession, path: str) -> BatchTable:
    """Open a JSON Lines archive as a table with one ``line_text`` row per line."""
    return BatchTable(spark, path, "line_text string", format="text")


def archive_stream(
    messages_df: DataFrame, archive_sink: Sink, reject_sink: Sink, checkpoint_dir: str
) -> StreamJob:
    """Build a job that archives each strictly valid JSON message as one line and rejects the rest with a reason.

    Messages are validated but not re-serialized, which preserves unknown fields and non-ASCII text.
    """

    def to_valid_lines(batch_df: DataFrame) -> DataFrame:
        return decode_messages(batch_df.filter("reason IS NULL")).select(
            on_one_line("message").alias("line_text")
        )

    def filter_rejected(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("reason IS NOT NULL")

    checked_df = check_json(decode_messages(messages_df), "message").select(
        *REJECT_COLUMNS
    )
    return StreamJob(
        checked_df,
        fan_out(
            [
                with_transform(to_valid_lines, archive_sink),
                with_transform(filter_rejected, reject_sink),
            ]
        ),
        checkpoint_dir,
    )
