"""Model scoring for reviews. Scoring requires no shuffle, runs in the JVM and supports streaming DataFrames."""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from reviewtone.frames import evaluate_once
from reviewtone.functions.labels import LABELS, best_class, softmax
from reviewtone.functions.numbers import ColumnOrName, column
from reviewtone.functions.vectors import vector_values
from reviewtone.model import SentimentModel
from reviewtone.operators.features import extract_terms, hashed_tf
from reviewtone.schemas import RECORD_COLUMN_MAPPING


def score_counts(
    model: SentimentModel,
    df: DataFrame,
    counts_col: str = "counts",
    out: str = "margins",
) -> DataFrame:
    """Add an array of class margins computed from the hashed term counts in ``counts_col``."""
    return score_stacked([model], df, counts_col, out)


def score_stacked(
    models: Sequence[SentimentModel], df: DataFrame, counts_col: str, out: str
) -> DataFrame:
    """Add the margins of several models as one array. Use ``slice_model_margins`` to extract each model's margins.

    This is a single matrix-vector product. The vectors in ``counts_col`` must match the largest ``num_features``.
    """
    classifier = (
        as_mllib_classifier(models)
        .setFeaturesCol(counts_col)
        .setRawPredictionCol("_raw")
    )
    scored = classifier.setProbabilityCol("").setPredictionCol("").transform(df)
    return evaluate_once(scored, out, vector_values("_raw")).drop("_raw")


def slice_model_margins(stacked_col: str, model_index: int) -> Column:
    """Extract the margins of the model at ``model_index`` from an array produced by ``score_stacked``."""
    return F.slice(stacked_col, model_index * len(LABELS) + 1, len(LABELS))


def score_terms(model: SentimentModel, df: DataFrame) -> DataFrame:
    """Add ``margins`` and ``prediction`` from the ``terms`` arrays, which must be non-null."""
    scored = score_counts(
        model, hashed_tf(df, model.num_features, out="_counts"), "_counts"
    )
    return scored.drop("_counts").withColumn("prediction", best_class("margins"))


def score_reviews(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """Add the ``margins`` and ``probabilities`` arrays, and the most probable class as ``prediction``.

    All three depend only on ``review_text`` and are null where it is null.
    """
    scored = score_terms(model, _with_terms(reviews, model.stop_words)).drop("terms")
    has_text = isnotnull("review_text")
    scores = {
        "margins": col("margins"),
        "probabilities": softmax("margins"),
        "prediction": col("prediction"),
    }
    return scored.withColumns(
        {name: when(has_text, score) for name, score in scores.items()}
    )


def predict_with_models(
    models: Sequence[SentimentModel], reviews: DataFrame
) -> DataFrame:
    """Add ``predictions``, a map from model name to predicted class. Expects non-null ``review_text``."""
    scored, margins = _score_with_all(models, reviews)
    predictions = map_from_arrays(
        lit(list(margins)), array(*map(best_class, margins.values()))
    )
    return scored.select(
        *reviews.columns, predictions.cast("map<string,double>").alias("predictions")
    )


def score_with_selected_model(
    models: Sequence[SentimentModel], reviews: DataFrame, model_col: str
) -> DataFrame:
    """Add ``margins`` and ``prediction`` from the model named in ``model_col``, or nulls if no model matches."""
    scored, margins = _score_with_all(models, reviews)
    cases = (
        when(col(model_col) == name, model_margins)
        for name, model_margins in margins.items()
    )
    selected_margins = coalesce(*cases, lit(None).cast("array<double>"))
    return scored.select(
        *reviews.columns, selected_margins.alias("margins")
    ).withColumn("prediction", best_class("margins"))


def active_model_name(
    schedule: Sequence[tuple[datetime, str]], at: ColumnOrName
) -> Column:
    """Return the model name in ``schedule`` with the latest start time at or before ``at``.

    Ties are broken by ascending name.
    """
    newest_first = sorted(sorted(schedule), key=lambda entry: entry[0], reverse=True)
    cases = (when(column(at) >= lit(start), name) for start, name in newest_first)
    return coalesce(*cases, lit(None).cast("string"))


def add_prediction_timestamp(
    scored: DataFrame, at: ColumnOrName | None = None
) -> DataFrame:
    """Add ``prediction_timestamp``: ``at``, or else the scoring time.

    On a stream that is one value per micro-batch, which a retry of the batch repeats.
    """
    return scored.withColumn(
        "prediction_timestamp", current_timestamp() if at is None else column(at)
    )


def to_prediction_records(
    scored: DataFrame,
    passthrough_cols: Sequence[str] = (),
    at: ColumnOrName | None = None,
) -> DataFrame:
    """Convert scored reviews to timestamped prediction store records, with ``passthrough_cols`` first."""
    rename_exprs = (
        f"{source} AS {target}" for source, target in RECORD_COLUMN_MAPPING.items()
    )
    timestamped = add_prediction_timestamp(scored, at)
    return timestamped.selectExpr(
        *passthrough_cols,
        *rename_exprs,
        "prediction AS predicted_sentiment",
        "prediction_timestamp",
    )


def as_mllib_classifier(models: Sequence[SentimentModel]) -> LogisticRegressionModel:
    """Build an MLlib classifier over raw term counts that concatenates the classes of all ``models``.

    Each model's ``num_features`` must divide the largest. A smaller model's hash bucket is then the largest
    model's bucket modulo its own ``num_features``, so tiling its weights lets it score the same vectors.

    PySpark cannot build a classifier from existing weights, so this calls the JVM constructor directly.
    The weights are sent to tasks as one array, rather than as thousands of literals in every query plan.
    """
    max_features = max(model.num_features for model in models)
    coefficients = np.vstack(
        [np.tile(model.effects, max_features // model.num_features) for model in models]
    )
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            f"LogisticRegression_{uuid.uuid4().hex[:12]}",
            DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True),
            DenseVector(np.concatenate([model.intercepts for model in models])),
            len(coefficients),
            True,
        )
    )


def _with_terms(reviews: DataFrame, stop_words: Sequence[str] | None) -> DataFrame:
    """Add ``terms``, using an empty array for null text because MLlib stages fail on null."""
    return extract_terms(reviews, stop_words).withColumn(
        "terms", coalesce("terms", array())
    )


def _score_with_all(
    models: Sequence[SentimentModel], reviews: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Score with every model, returning the scored DataFrame and the margin columns keyed by model name.

    Terms and hashed counts are reused across compatible models.
    """
    model_groups = defaultdict(lambda: defaultdict(list))
    for model in models:
        feature_dims = (
            other.num_features
            for other in models
            if other.stop_words == model.stop_words
        )
        model_groups[model.stop_words][
            max(dim for dim in feature_dims if dim % model.num_features == 0)
        ].append(model)
    scored, margins = reviews, {}
    for stop_words, models_by_dim in model_groups.items():
        scored = _with_terms(scored, stop_words)
        for dim, group in models_by_dim.items():
            counts_col, stacked_col = (
                f"_counts_{len(margins)}",
                f"_margins_{len(margins)}",
            )
            scored = score_stacked(
                group, hashed_tf(scored, dim, out=counts_col), counts_col, stacked_col
            )
            margins |= {
                model.name: slice_model_margins(stacked_col, index)
                for index, model in enumerate(group)
            }
    return scored, margins
