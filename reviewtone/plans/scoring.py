"""Batch jobs that score the review table with saved models and evaluate those models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from reviewtone.functions.labels import per_class
from reviewtone.functions.text import has_negation
from reviewtone.functions.times import review_timestamp
from reviewtone.functions.vectors import vector_values
from reviewtone.model import SentimentModel
from reviewtone.operators import evaluation, explain
from reviewtone.operators.features import extract_terms, remove_stop_words, tokenize
from reviewtone.operators.reports import monthly_sentiment
from reviewtone.operators.scoring import (
    to_prediction_records,
    score_reviews,
    score_terms,
)
from reviewtone.plans.inputs import all_examples, reviews_with_text, split_examples
from reviewtone.plans.models import CHOSEN_MODEL, model_job, saved_model
from reviewtone.schemas import RECORD_SCHEMA
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.models import ModelRegistry, save_model, to_mllib_pipeline
from reviewtone.sources.tables import read_table
from reviewtone.storage import output_folder, write_table

_VERDICT = "p_negative double, p_neutral double, p_positive double, prediction double"


@model_job(
    f"review_id bigint, margin_negative double, margin_neutral double, margin_positive double, {_VERDICT}"
)
def score_reviews_batch(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Score every review that has text, returning class margins, probabilities and the predicted class."""
    scored = score_reviews(
        saved_model(spark, data_dir, model_name), reviews_with_text(spark, data_dir)
    )
    return scored.select(
        "*", *per_class("margins", "margin"), *per_class("probabilities", "p")
    )


@model_job(f"review_id bigint, {_VERDICT}")
def export_mllib_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Export a saved model to ``mllib_model`` as built-in MLlib stages, and score all reviews with the export.

    Applications can load the export without this library, and the returned scores show the output to expect.
    """
    pipeline = to_mllib_pipeline(saved_model(spark, data_dir, model_name))
    out = output_folder(spark, "export_mllib_model", out)
    pipeline.write().overwrite().save(f"{out}/mllib_model")
    scored = PipelineModel.load(f"{out}/mllib_model").transform(
        reviews_with_text(spark, data_dir)
    )
    return scored.select("*", *per_class(vector_values("probability"), "p"))


@model_job(f"review_id bigint, {RECORD_SCHEMA}")
def backfill_prediction_records(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Backfill a prediction ``store`` from historical reviews, using review time as the prediction timestamp.

    The backfill is the store's only batch, which a rerun overwrites. Reviews without text go to ``set_aside``.
    """
    records = _records_at_review_time(
        saved_model(spark, data_dir, model_name), reviews_with_text(spark, data_dir)
    )
    out = output_folder(spark, "backfill_prediction_records", out)
    store = BatchTable(spark, f"{out}/store", records.schema)
    store.write(records, batch_id=0)
    write_table(
        read_table(spark, data_dir, "reviews").filter(isnull("review_text")),
        f"{out}/set_aside",
    )
    return store.read()


@model_job(
    "month string, negative bigint, neutral bigint, positive bigint, mean_rating double"
)
def monthly_sentiment_by_review_time(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Report predicted class counts and mean star rating by the month in which reviews were written."""
    model = saved_model(spark, data_dir, model_name)
    return monthly_sentiment(
        _records_at_review_time(model, reviews_with_text(spark, data_dir))
    )


@model_job(
    "predicted_sentiment double, population bigint, sampled bigint, share double, standard_error double"
)
def sampled_sentiment_share(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Estimate the corpus's class distribution, with standard errors, by scoring a 10% random sample."""
    model = saved_model(spark, data_dir, model_name)
    return evaluation.estimate_class_shares(
        model, reviews_with_text(spark, data_dir), key="review_id"
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank all saved models on the validation split, then test the best model and save it as ``chosen_model``."""
    out = output_folder(spark, "compare_saved_models", out)
    registry = ModelRegistry.in_folder(spark, data_dir)
    examples = split_examples(spark, data_dir)
    prediction_counts = registry.for_all(
        lambda models: evaluation.count_holdout_predictions(models, examples)
    )
    ranking = write_table(
        evaluation.rank_models(prediction_counts).drop("test_examples"),
        f"{out}/ranking",
    )
    best_model_row = ranking.filter("rank = 1").first()
    if best_model_row:
        save_model(
            spark, registry.get(best_model_row.model_name), f"{out}/chosen_model"
        )
    return ranking


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for every saved model, since accuracy hides rare-class errors."""
    registry = ModelRegistry.in_folder(spark, data_dir)
    examples = all_examples(spark, data_dir)
    return evaluation.precision_recall(
        registry.for_all(lambda models: evaluation.count_predictions(models, examples))
    )


@model_job(
    "bin int, examples bigint, mean_confidence double, accuracy double, "
    "coverage_from_bin double, accuracy_from_bin double"
)
def confidence_calibration(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Compare a model's confidence with its accuracy, to help choose a confidence threshold."""
    model = saved_model(spark, data_dir, model_name)
    return evaluation.calibration(score_reviews(model, all_examples(spark, data_dir)))


@model_job(
    "label double, has_negation boolean, examples bigint, correct bigint, accuracy double"
)
def negation_accuracy(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Compute accuracy on reviews with and without negations, which English stop word removal drops."""
    model = saved_model(spark, data_dir, model_name)
    examples = remove_stop_words(
        tokenize(all_examples(spark, data_dir)), model.stop_words
    )
    scored = score_terms(
        model,
        examples.select("label", has_negation("words").alias("has_negation"), "terms"),
    )
    return evaluation.accuracy(scored, by=["label", "has_negation"])


@model_job(
    "label double, rank int, bucket int, effect double, top_term string, distinct_terms bigint"
)
def model_top_terms(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Return each class's top 20 hash buckets by effect, mapped back to terms for interpretability."""
    model = saved_model(spark, data_dir, model_name)
    return explain.top_buckets_per_class(
        model, extract_terms(reviews_with_text(spark, data_dir), model.stop_words)
    )


@model_job(
    "review_id bigint, rank int, prediction double, term string, contribution double"
)
def explain_predictions(
    spark: SparkSession, data_dir: str, model_name: str = CHOSEN_MODEL
) -> DataFrame:
    """Return the three terms that contribute most to each review's predicted class."""
    model = saved_model(spark, data_dir, model_name)
    reviews = extract_terms(reviews_with_text(spark, data_dir), model.stop_words)
    return explain.top_contributing_terms(model, reviews, key="review_id")


def _records_at_review_time(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    return to_prediction_records(
        score_reviews(model, reviews),
        ["review_id"],
        at=review_timestamp("unix_review_time"),
    )
