"""Stream scoring with online learning, using the reviews' star ratings as labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from reviewtone.frames import cached
from reviewtone.functions.labels import best_class, rating_label
from reviewtone.model import SentimentModel
from reviewtone.operators.features import count_terms
from reviewtone.operators.messages import extract_valid_reviews
from reviewtone.operators.online import refine_model
from reviewtone.operators.scoring import score_counts
from reviewtone.schemas import ENVELOPE_COLUMNS
from reviewtone.sources.batches import Snapshots
from reviewtone.sources.deliveries import SeenMessages, select_admitted_rows
from reviewtone.sources.models import model_to_row, models_from_rows
from reviewtone.streaming.runner import Sink, StreamJob

EVALUATION_SCHEMA = "message_id bigint, sent_at timestamp, label double, prediction double, initial_prediction double"


def learn_from_stream(
    initial_model: SentimentModel,
    messages_df: DataFrame,
    evaluation_sink: Sink,
    model_versions: Snapshots,
    checkpoint_dir: str,
    max_lateness: str | None = None,
) -> StreamJob:
    """Build a job that scores each micro-batch, trains on its ratings and saves the model to ``model_versions``.

    Each message is scored once, before it is used for training, so ``evaluation_sink`` receives leakage-free
    predictions alongside those of ``initial_model``. Each batch starts from the previous batch's model
    version, so a retry does not apply its update twice. Messages rejected by ``max_lateness`` are
    retained in the checkpoint's ``SeenMessages``.
    """
    seen = SeenMessages(messages_df.sparkSession, checkpoint_dir, max_lateness)

    def score_then_train(batch_df: DataFrame, batch_id: int) -> None:
        model = next(
            iter(models_from_rows(model_versions.latest(before=batch_id))),
            initial_model,
        )
        with cached(batch_df), cached(
            _examples(
                initial_model,
                select_admitted_rows(batch_df, seen.admit(batch_df, batch_id)),
            )
        ) as examples_df:
            scored_df = score_counts(model, examples_df).withColumn(
                "prediction", best_class("margins")
            )
            evaluation_sink(scored_df.drop("counts", "margins"), batch_id)
            updated_model = refine_model(
                model, examples_df.filter("label IS NOT NULL"), key="message_id"
            )
        model_versions.write(
            model_to_row(batch_df.sparkSession, updated_model), batch_id
        )

    reviews_df = extract_valid_reviews(messages_df).select(
        *ENVELOPE_COLUMNS, "review_text", rating_label("overall").alias("label")
    )
    return StreamJob(reviews_df, score_then_train, checkpoint_dir)


def learning_progress(evaluation_df: DataFrame) -> DataFrame:
    """Compute the accuracy of the online and initial models on the rated messages of each micro-batch."""
    return evaluation_df.groupBy("batch_id").agg(
        count("*").alias("messages"),
        count("label").alias("rated"),
        expr("avg(double(prediction = label)) AS accuracy"),
        expr("avg(double(initial_prediction = label)) AS initial_accuracy"),
    )


def _examples(initial_model: SentimentModel, df: DataFrame) -> DataFrame:
    scored_df = score_counts(
        initial_model,
        count_terms(df, initial_model.num_features, initial_model.stop_words),
    )
    return scored_df.select(
        "message_id",
        "sent_at",
        "label",
        "counts",
        best_class("margins").alias("initial_prediction"),
    )
