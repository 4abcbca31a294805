"""End-to-end jobs, from raw reviews to reports."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.frames import run_in_parallel
from reviewtone.functions.labels import rating_label
from reviewtone.functions.times import review_timestamp
from reviewtone.model import TUNED
from reviewtone.operators.examples import (
    TEST,
    TRAIN,
    drop_incomplete,
    filter_splits,
    prepare_examples,
)
from reviewtone.operators.reports import overall_sentiment, sentiment_timeline
from reviewtone.operators.scoring import to_prediction_records, score_reviews
from reviewtone.operators.training import train_pipeline
from reviewtone.plans.inputs import (
    reviews_with_text,
    split_examples,
    materialize_splits,
)
from reviewtone.plans.replay import Replay
from reviewtone.schemas import MESSAGE_SCHEMA, REVIEW_ID
from reviewtone.sources.models import load_model, save_model
from reviewtone.sources.tables import read_table
from reviewtone.sources.topics import FolderTopic, publish_reviews
from reviewtone.storage import exists, output_folder, rows_per_file, write_table
from reviewtone.streaming.scoring import score_stream


def reviews_to_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train split, score every review, and count the predicted classes by review date."""
    model = train_pipeline(filter_splits(split_examples(spark, data_dir), TRAIN), TUNED)
    scored = score_reviews(model, reviews_with_text(spark, data_dir))
    timeline = sentiment_timeline(
        to_prediction_records(scored, at=review_timestamp("unix_review_time"))
    )
    return timeline.selectExpr(
        "date",
        "negative + neutral + positive AS reviews",
        "negative",
        "neutral",
        "positive",
    )


def replay_test_split_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a model, publish the test split, score it as a stream, and write predictions and reports.

    Returns each stored prediction with the newly fitted model's batch prediction. They match if model
    serialization and message delivery are lossless; a dropped review appears with nulls. The topic,
    checkpoint and store are scoped to one corpus version, so a changed corpus is replayed from scratch.
    """
    out = output_folder(spark, "replay_test_split_end_to_end", out)
    reviews = materialize_splits(spark, data_dir, f"{out}/splits")
    model = train_pipeline(
        prepare_examples(filter_splits(reviews, TRAIN)), TUNED, "tuned"
    )
    save_model(spark, model, f"{out}/model")

    corpus_files = sorted(rows_per_file(read_table(spark, data_dir, "reviews")))
    replay_dir = (
        f"{out}/replay-{hashlib.sha256(repr(corpus_files).encode()).hexdigest()[:16]}"
    )
    test_reviews = filter_splits(reviews, TEST)
    topic = FolderTopic(spark, f"{replay_dir}/topic")
    if not exists(spark, topic.path) or topic.read().isEmpty():
        publish_reviews(test_reviews, topic, extra=[REVIEW_ID])
    replay = Replay.of(spark, topic.path, MESSAGE_SCHEMA, replay_dir)
    stream_predictions = replay.store(
        score_stream(
            load_model(spark, f"{out}/model"), replay.stream, extra=[REVIEW_ID]
        )
    )

    reports = {
        "overall": overall_sentiment(stream_predictions),
        "daily": sentiment_timeline(stream_predictions),
    }
    run_in_parallel(
        spark, lambda name: write_table(reports[name], f"{out}/reports/{name}"), reports
    )

    batch_predictions = score_reviews(model, drop_incomplete(test_reviews)).select(
        "review_id",
        rating_label("overall").alias("label"),
        col("prediction").alias("batch_prediction"),
    )
    comparison = batch_predictions.join(stream_predictions, "review_id", "left")
    return comparison.select(
        "review_id", "review_text", "label", "predicted_sentiment", "batch_prediction"
    )
