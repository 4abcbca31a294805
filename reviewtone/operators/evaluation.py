"""Evaluation metrics for models and stored predictions.

Every metric first aggregates to a small set of counts, with partial aggregation before the
shuffle. Window functions run only on those counts.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    when,
)

from reviewtone.frames import create_local_df
from reviewtone.functions.draws import DEFAULT_SEED, uniform_draw
from reviewtone.functions.labels import (
    CLASS_NAMES,
    LABELS,
    class_counts,
    is_valid_class,
    rating_label,
)
from reviewtone.functions.numbers import ColumnOrName, ratio
from reviewtone.functions.times import utc_day
from reviewtone.model import SentimentModel
from reviewtone.operators.examples import (
    TEST,
    VALIDATION,
    drop_incomplete,
    filter_splits,
)
from reviewtone.operators.scoring import score_reviews, predict_with_models


def accuracy(scored: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Count ``examples`` and ``correct`` predictions, overall or per group.

    Also returns ``accuracy`` and ``majority_share``, the baseline accuracy of always predicting the majority class.
    """
    counts = scored.groupBy(*by).agg(
        count("*").alias("examples"),
        expr("count_if(prediction = label) AS correct"),
        *class_counts("label"),
    )
    metrics = {
        "accuracy": ratio("correct", "examples"),
        "majority_share": ratio(greatest(*CLASS_NAMES), "examples"),
    }
    return counts.withColumns(metrics).drop(*CLASS_NAMES)


def get_labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Return the stored predictions that have a rating, adding ``label`` and ``prediction`` for evaluation."""
    rated = drop_incomplete(predictions, ["rating"])
    return rated.withColumns(
        {"label": rating_label("rating"), "prediction": col("predicted_sentiment")}
    )


def accuracy_by_day(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of rated stored predictions per UTC scoring day. Unknown class codes count as incorrect."""
    day = utc_day("prediction_timestamp").alias("day")
    return accuracy(get_labelled_predictions(predictions), [day]).withColumnRenamed(
        "examples", "rated"
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Compute all nine cells of the confusion matrix, with each cell's share of its true label."""
    schema = "label double, prediction double, seen int"
    zero_counts = create_local_df(
        scored.sparkSession, product(LABELS, LABELS, [0]), schema
    )
    pairs = (
        scored.filter(is_valid_class("prediction"))
        .selectExpr("label", "prediction", "1 AS seen")
        .unionByName(zero_counts)
    )
    counts = pairs.groupBy("label", "prediction").agg(
        F.sum("seen").alias("predictions")
    )
    label_total = F.sum("predictions").over(Window.partitionBy("label"))
    return counts.withColumn("share_of_label", ratio("predictions", label_total))


def count_predictions(
    models: Sequence[SentimentModel], examples: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``examples`` per ``model_name``, ``label``, ``prediction`` and ``by`` columns, in one pass.

    A zero-count row is added for every model and label, so that all of them appear in downstream metrics.
    """
    predictions = explode_outer("predictions").alias("model_name", "prediction")
    counts = (
        predict_with_models(models, examples)
        .select(*by, "label", predictions)
        .filter("model_name IS NOT NULL")
        .groupBy("model_name", *by, "label", "prediction")
        .agg(count("*").alias("examples"))
    )
    zero_counts = (
        (model.name, label, label, 0) for model in models for label in LABELS
    )
    schema = "model_name string, label double, prediction double, examples bigint"
    return counts.unionByName(
        create_local_df(examples.sparkSession, zero_counts, schema),
        allowMissingColumns=True,
    )


def count_holdout_predictions(
    models: Sequence[SentimentModel], examples: DataFrame
) -> DataFrame:
    """Count each model's predictions on the validation and test examples, by ``split``."""
    return count_predictions(
        models, filter_splits(examples, VALIDATION, TEST), by=["split"]
    )


def rank_models(prediction_counts: DataFrame) -> DataFrame:
    """Rank models by validation accuracy, then by name, from their holdout prediction counts.

    Test accuracy is reported only for the best model, so that the test split cannot bias model selection.
    """

    def count_where(condition: str):
        return expr(f"sum(IF({condition}, examples, 0))")

    totals = prediction_counts.groupBy("model_name").agg(
        count_where(f"split = '{VALIDATION}'").alias("validation_examples"),
        count_where(f"split = '{VALIDATION}' AND prediction = label").alias("correct"),
        count_where(f"split = '{TEST}'").alias("test_examples"),
        count_where(f"split = '{TEST}' AND prediction = label").alias("test_correct"),
    )
    return (
        totals.withColumn(
            "validation_accuracy", ratio("correct", "validation_examples")
        )
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("correct"), "model_name"))
        )
        .withColumn(
            "test_accuracy",
            when(col("rank") == 1, ratio("test_correct", "test_examples")),
        )
        .drop("test_correct")
    )


def compare_models(models: Sequence[SentimentModel], examples: DataFrame) -> DataFrame:
    """Rank models on the validation split of ``examples`` and report the best model's test accuracy."""
    return rank_models(count_holdout_predictions(models, examples))


def precision_recall(prediction_counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and class. A metric with a zero denominator is null."""
    counts = (
        prediction_counts.withColumn("class", explode(lit(list(LABELS))))
        .groupBy("model_name", "class")
        .agg(
            expr("sum(IF(label = class, examples, 0)) AS actual"),
            expr("sum(IF(prediction = class, examples, 0)) AS predicted"),
            expr(
                "sum(IF(label = class AND prediction = class, examples, 0)) AS correct"
            ),
        )
    )
    return counts.withColumnRenamed("class", "label").withColumns(
        {
            "precision": ratio("correct", "predicted"),
            "recall": ratio("correct", "actual"),
            "f1": ratio(expr("2 * correct"), expr("actual + predicted")),
        }
    )


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare confidence with accuracy per confidence bin, with cumulative metrics for that bin and above."""
    counts = (
        scored.withColumn("confidence", array_max("probabilities"))
        .groupBy(
            least(floor(col("confidence") * bins), lit(bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(
            count("*").alias("examples"),
            avg("confidence").alias("mean_confidence"),
            expr("count_if(prediction = label) AS correct"),
        )
    )
    cumulative_window = Window.orderBy(desc("bin"))
    cumulative_examples = F.sum("examples").over(cumulative_window)
    return counts.select(
        "bin",
        "examples",
        "mean_confidence",
        ratio("correct", "examples").alias("accuracy"),
        ratio(cumulative_examples, F.sum("examples").over(Window.partitionBy())).alias(
            "coverage_from_bin"
        ),
        ratio(F.sum("correct").over(cumulative_window), cumulative_examples).alias(
            "accuracy_from_bin"
        ),
    )


def estimate_class_shares(
    model: SentimentModel,
    reviews: DataFrame,
    key: str,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each class's share, with its standard error, by scoring a deterministic sample based on ``key``.

    Unsampled texts are set to null rather than filtered out, so the same scan also counts the population.
    """
    sampled_text = when(
        uniform_draw(key, "sample", seed) < fraction, col("review_text")
    )
    scored = score_reviews(
        model, drop_incomplete(reviews).select(sampled_text.alias("review_text"))
    )
    counts = scored.agg(
        count("*").alias("population"),
        count("prediction").alias("drawn"),
        *class_counts("prediction"),
    )
    share = ratio("sampled", "drawn")
    return counts.select(
        "*", posexplode(array(*CLASS_NAMES)).alias("code", "sampled")
    ).select(
        col("code").cast("double").alias("predicted_sentiment"),
        "population",
        "sampled",
        share.alias("share"),
        sqrt(ratio(share * (1 - share), "drawn")).alias("standard_error"),
    )
