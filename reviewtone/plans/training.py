"""Model training, tuning and selection jobs. Jobs that persist a model save it at ``<out>/model``."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, zeroifnull

from reviewtone.frames import cached, run_in_parallel, create_local_df
from reviewtone.functions.labels import per_class, softmax
from reviewtone.model import BASELINE, PRESETS, TUNED, SentimentModel, Hyperparameters
from reviewtone.operators import features
from reviewtone.operators.evaluation import accuracy, compare_models
from reviewtone.operators.examples import (
    TEST,
    TRAIN,
    VALIDATION,
    assign_folds,
    filter_splits,
    prepare_examples,
)
from reviewtone.operators.maintenance import REVIEW_KEY, find_new_reviews
from reviewtone.operators.scoring import score_reviews, score_terms
from reviewtone.operators.training import (
    TrainingSet,
    fit_classifier,
    fit_naive_bayes,
    fit_on_texts,
    train_pipeline,
    training_set,
)
from reviewtone.operators.tuning import cross_validate, predict_out_of_fold, select_best
from reviewtone.operators.vocabulary import term_occurrences
from reviewtone.plans.inputs import (
    all_examples,
    split_examples,
    streamed_reviews,
    materialize_training_splits,
)
from reviewtone.sources.models import load_model, save_model
from reviewtone.sources.tables import read_table
from reviewtone.storage import output_folder, write_table

# Iteration limit high enough for the solver to reach its convergence tolerance first.
UNTIL_CONVERGED = 1_000
CONVERGED_RIDGE = replace(TUNED, max_iter=UNTIL_CONVERGED)
CONVERGED_ELASTIC_NET = Hyperparameters(
    reg_param=0.01, elastic_net=0.5, max_iter=UNTIL_CONVERGED
)


def train_baseline_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train the unregularized classifier on the materialized train split, then save, reload and score with it."""
    out = output_folder(spark, "train_baseline_model", out)
    train = prepare_examples(
        materialize_training_splits(spark, data_dir, f"{out}/splits", TRAIN)
    )
    save_model(spark, train_pipeline(train, BASELINE, "baseline"), f"{out}/model")
    return _class_probabilities(
        load_model(spark, f"{out}/model"), split_examples(spark, data_dir)
    )


def train_class_weighted_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train with balanced class weights to improve minority-class recall, and score the held-out examples."""
    out = output_folder(spark, "train_class_weighted_model", out)
    examples = split_examples(spark, data_dir)
    model = train_pipeline(
        filter_splits(examples, TRAIN), replace(TUNED, balanced=True), "balanced"
    )
    save_model(spark, model, f"{out}/model")
    return _class_probabilities(model, filter_splits(examples, VALIDATION, TEST))


def tune_and_save_best_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cross-validate 27 configurations on the materialized train split, then refit, validate and save the best."""
    out = output_folder(spark, "tune_and_save_best_model", out)
    reviews = materialize_training_splits(
        spark, data_dir, f"{out}/splits", TRAIN, VALIDATION
    )
    return tune_on_splits(reviews, f"{out}/model", fold_key="review_id")


def tune_on_splits(
    reviews: DataFrame, model_path: str, fold_key: str = "review_text"
) -> DataFrame:
    """Search the default grid on reviews with a ``split`` column, save the best model, and return all results.

    The best model is evaluated once on the validation split. The test split is not read.
    """
    spark = reviews.sparkSession
    train = prepare_examples(
        assign_folds(filter_splits(reviews, TRAIN), fold_key), keep=["fold"]
    )
    accuracies = cross_validate(train)
    best_fit, best_params = select_best(train, accuracies, "tuned")
    save_model(spark, best_fit.model, model_path)
    metrics = accuracy(
        score_reviews(
            best_fit.model, prepare_examples(filter_splits(reviews, VALIDATION))
        )
    ).first()
    dataset_stats = (best_fit.examples, metrics.examples, metrics.majority_share)

    def build_result_row(params: Hyperparameters) -> tuple:
        selection_result = (
            (True, metrics.accuracy) if params == best_params else (False, None)
        )
        param_values = (params.num_features, params.reg_param, params.elastic_net)
        return (*param_values, accuracies[params], *selection_result, *dataset_stats)

    return create_local_df(
        spark,
        map(build_result_row, accuracies),
        "num_features int, reg_param double, elastic_net double, cv_accuracy double, is_best boolean, "
        "validation_accuracy double, train_examples bigint, validation_examples bigint, majority_share double",
    )


def fit_ridge_to_convergence(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the deployment model to convergence on all examples, using the tuned hyperparameters."""
    out = output_folder(spark, "fit_ridge_to_convergence", out)
    examples = all_examples(spark, data_dir)
    model = train_pipeline(examples, CONVERGED_RIDGE, "ridge")
    save_model(spark, model, f"{out}/model")
    confidence = array_max("probabilities").alias("confidence")
    return score_reviews(model, examples).select(
        "review_id", "label", confidence, "prediction"
    )


def fit_elastic_net_coefficients(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a sparse model with an elastic-net penalty and export it to ``weights``, by class and bucket."""
    out = output_folder(spark, "fit_elastic_net_coefficients", out)
    with training_set(all_examples(spark, data_dir)) as train_data:
        model = fit_classifier(train_data, CONVERGED_ELASTIC_NET, "elastic_net").model
    labels, buckets = (
        axis.ravel()
        for axis in np.meshgrid(
            train_data.classes, np.arange(model.num_features, dtype=np.int32)
        )
    )
    weights = {
        "label": labels.astype(float),
        "bucket": buckets,
        "idf": model.idf[buckets],
        "weight": model.weights[labels, buckets],
        "intercept": model.intercepts[labels],
    }
    return write_table(
        spark.createDataFrame(pa.table(weights)).coalesce(1), f"{out}/weights"
    )


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective at each solver iteration for both presets, to check whether 20 iterations suffice."""
    with training_set(all_examples(spark, data_dir)) as train_data:
        fits = run_in_parallel(
            spark, lambda name: fit_classifier(train_data, PRESETS[name], name), PRESETS
        )
    loss_rows = [
        (name, iteration, fit.objectives[min(iteration, len(fit.objectives) - 1)])
        for (name, params), fit in zip(PRESETS.items(), fits)
        for iteration in range(params.max_iter + 1)
        if fit.objectives
    ]
    return create_local_df(
        spark, loss_rows, "preset string, iteration int, objective double"
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each example, for error analysis without data leakage."""
    scored = predict_out_of_fold(
        assign_folds(all_examples(spark, data_dir), "review_id")
    )
    label_probability = softmax("margins")[col("label").cast("int")]
    return scored.select(
        "review_id", "label", "fold", "prediction", label_probability.alias("p_label")
    )


def select_model_on_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train both presets and naive Bayes, select the best on validation, then test and save only that model."""
    out = output_folder(spark, "select_model_on_validation", out)
    examples = split_examples(spark, data_dir)
    with training_set(filter_splits(examples, TRAIN)) as train_data:
        lr_models = run_in_parallel(
            spark,
            lambda name: fit_classifier(train_data, PRESETS[name], name).model,
            PRESETS,
        )
    ranking = _save_best_model([*lr_models, fit_naive_bayes(train_data)], examples, out)
    return ranking.selectExpr(
        "model_name AS candidate",
        f"bigint({train_data.size}) AS train_examples",
        "validation_examples",
        "test_examples",
        "validation_accuracy",
        "rank = 1 AS is_best",
        "test_accuracy",
    )


def retrain_with_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retrain with the topic's rated reviews added, and promote the model only if validation accuracy improves.

    Messages that duplicate a corpus review are excluded so that held-out reviews do not leak into training.
    """
    out = output_folder(spark, "retrain_with_archive", out)
    examples = split_examples(spark, data_dir)
    train = filter_splits(examples, TRAIN).select("review_text", "label")
    rated_reviews = prepare_examples(
        streamed_reviews(spark, data_dir), keep=["message_id", *REVIEW_KEY]
    )
    new_reviews = find_new_reviews(
        write_table(rated_reviews, f"{out}/archive"),
        read_table(spark, data_dir, "reviews"),
    )
    candidates = {
        "current": train,
        "retrained": train.unionByName(new_reviews.select(*train.columns)),
    }
    current, retrained = run_in_parallel(
        spark, lambda name: fit_on_texts(candidates[name], TUNED, name), candidates
    )
    return _save_best_model(
        [current.model, retrained.model], filter_splits(examples, VALIDATION), out
    ).selectExpr(
        "model_name AS model",
        f"bigint(IF(model_name = 'current', {current.examples}, {retrained.examples})) AS train_examples",
        "validation_examples",
        "correct",
        "rank = 1 AS promoted",
    )


def train_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lemmatization and custom stop words against the default preprocessing on the validation split."""
    tokenized = features.tokenize(
        filter_splits(split_examples(spark, data_dir), TRAIN, VALIDATION)
    )
    lemmatized = features.lemmatize(
        tokenized, read_table(spark, data_dir, "lemma_forms")
    )
    variants = {
        "default": features.remove_stop_words(tokenized),
        "lemmatized": features.remove_stop_words(lemmatized, col="lemmas"),
        "custom_stop_words": features.remove_listed_words(
            tokenized, read_table(spark, data_dir, "custom_stop_words")
        ),
    }

    def evaluate_variant(name: str) -> tuple:
        with cached(
            features.hashed_tf(variants[name]).select(
                "split", "label", "terms", "counts"
            )
        ) as features_df:
            train = filter_splits(features_df, TRAIN)
            model = fit_classifier(TrainingSet.of(train), TUNED, name).model
            term_stats = (
                term_occurrences(train)
                .agg(zeroifnull(F.sum("occurrences")), count("*"))
                .first()
            )
            metrics = accuracy(
                score_terms(model, filter_splits(features_df, VALIDATION))
            ).first()
        return (name, *term_stats, metrics.examples, metrics.correct)

    schema = "variant string, train_terms bigint, vocabulary bigint, validation_examples bigint, correct bigint"
    return create_local_df(
        spark, run_in_parallel(spark, evaluate_variant, variants), schema
    )


def _class_probabilities(model: SentimentModel, examples: DataFrame) -> DataFrame:
    scored = score_reviews(model, examples)
    return scored.select(
        "review_id", "split", "label", "prediction", *per_class("probabilities", "p")
    )


def _save_best_model(
    models: list[SentimentModel], examples: DataFrame, out: str
) -> DataFrame:
    """Write the model ranking to ``<out>/ranking``, save the top-ranked model, and return the ranking."""
    ranking = write_table(compare_models(models, examples), f"{out}/ranking")
    best_name = ranking.filter("rank = 1").first().model_name
    save_model(
        examples.sparkSession,
        next(model for model in models if model.name == best_name),
        f"{out}/model",
    )
    return ranking
