"""Tests for model training, scoring and persistence, using small synthetic corpora and MLlib as a reference."""

import random
import shutil
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, expr

from reviewtone.frames import create_local_df
from reviewtone.model import TUNED, Hyperparameters
from reviewtone.operators.evaluation import (
    accuracy,
    precision_recall,
    count_predictions,
)
from reviewtone.operators.examples import assign_folds
from reviewtone.operators.features import count_terms, fit_idf
from reviewtone.operators.online import refine_model
from reviewtone.operators.scoring import score_reviews, predict_with_models
from reviewtone.operators.training import (
    fit_classifier,
    fit_naive_bayes,
    train_pipeline,
    training_set,
)
from reviewtone.operators.tuning import cross_validate, select_best
from reviewtone.sources.models import (
    ModelRegistry,
    from_mllib_pipeline,
    load_model,
    save_model,
    to_mllib_pipeline,
)
from reviewtone.sources.tables import read_table
from tests import exact
from tests.support import assert_same_rows, rows

SMALL_MODEL_SETTINGS = Hyperparameters(num_features=64, reg_param=0.1)
CLASS_KEYWORDS = (["awful", "broke"], ["okay", "plain"], ["great", "love"])
FILLER_WORDS = ["kettle", "strap", "lamp", "the", "not", "été", ""]


def make_corpus(
    spark, size: int = 90, noise: float = 0.2, cues=CLASS_KEYWORDS, seed: int = 1
):
    """Generate examples with one keyword for their label, or for a random class with probability ``noise``."""
    rng, examples = random.Random(seed), []
    for review_id in range(size):
        label = rng.choice([0, 1, 2, 2])
        keyword = rng.choice(rng.choice(cues) if rng.random() < noise else cues[label])
        examples.append(
            (
                review_id,
                " ".join([*rng.choices(FILLER_WORDS, k=3), keyword]),
                float(label),
            )
        )
    return create_local_df(
        spark, examples, "review_id bigint, review_text string, label double"
    ).coalesce(1)


def build_reference_pipeline(**lr_params) -> Pipeline:
    return Pipeline(
        stages=[
            Tokenizer(inputCol="review_text", outputCol="words"),
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(
                inputCol="terms",
                outputCol="counts",
                numFeatures=SMALL_MODEL_SETTINGS.num_features,
            ),
            IDF(inputCol="counts", outputCol="features"),
            LogisticRegression(maxIter=20, **lr_params),
        ]
    )


def probabilities(model, examples_df) -> np.ndarray:
    if isinstance(model, PipelineModel):
        return np.array(
            [
                row.probability.toArray()
                for row in model.transform(examples_df).collect()
            ]
        )
    return np.array(
        [row.probabilities for row in score_reviews(model, examples_df).collect()]
    )


def test_trained_imported_and_exported_models_match_mllib(spark, tmp_path):
    examples_df = make_corpus(spark)
    mllib_model = build_reference_pipeline(regParam=SMALL_MODEL_SETTINGS.reg_param).fit(
        examples_df
    )
    expected = probabilities(mllib_model, examples_df)
    np.testing.assert_allclose(
        probabilities(train_pipeline(examples_df, SMALL_MODEL_SETTINGS), examples_df),
        expected,
        atol=1e-6,
    )

    mllib_model.save(f"{tmp_path}/stock")
    imported = load_model(spark, f"{tmp_path}/stock")
    np.testing.assert_allclose(
        probabilities(imported, examples_df), expected, atol=1e-12
    )
    to_mllib_pipeline(imported).save(f"{tmp_path}/exported")
    exported = PipelineModel.load(f"{tmp_path}/exported")
    np.testing.assert_allclose(
        probabilities(exported, examples_df), expected, atol=1e-12
    )


def test_import_accepts_binary_pipeline_and_rejects_unexpected_stages(spark):
    examples_df = make_corpus(spark).filter("label < 2")
    mllib_model = build_reference_pipeline(regParam=0.1).fit(examples_df)
    expected = np.pad(probabilities(mllib_model, examples_df), [(0, 0), (0, 1)])
    np.testing.assert_allclose(
        probabilities(from_mllib_pipeline(mllib_model, "binary"), examples_df),
        expected,
        atol=1e-12,
    )
    with pytest.raises(ValueError, match="Expected the stages"):
        from_mllib_pipeline(PipelineModel(mllib_model.stages[1:]), "headless")


def test_import_preserves_custom_stop_words_and_remaps_legacy_labels(
    spark, model, tmp_path
):
    examples_df = make_corpus(spark)
    pipeline = build_reference_pipeline(regParam=0.1)
    pipeline.getStages()[1].setStopWords(["KETTLE", "love"])
    mllib_model = pipeline.fit(examples_df.withColumn("label", expr("(3 - label) % 3")))
    mllib_model.save(f"{tmp_path}/legacy")
    save_model(
        spark, load_model(spark, f"{tmp_path}/legacy", "legacy"), f"{tmp_path}/saved"
    )
    imported = load_model(spark, f"{tmp_path}/saved")
    expected = probabilities(mllib_model, examples_df)[:, [0, 2, 1]]
    for scorer in (imported, to_mllib_pipeline(imported)):
        np.testing.assert_allclose(
            probabilities(scorer, examples_df), expected, atol=1e-12
        )
    predictions = [
        row.predictions
        for row in predict_with_models([imported, model], examples_df).collect()
    ]
    assert [by_model["legacy"] for by_model in predictions] == list(
        expected.argmax(axis=1)
    )
    assert [by_model["tuned"] for by_model in predictions] == list(
        probabilities(model, examples_df).argmax(axis=1)
    )


def test_import_raises_descriptive_error_for_missing_weights_or_stage(spark, tmp_path):
    mllib_model = build_reference_pipeline(regParam=0.1).fit(make_corpus(spark))
    mllib_model.save(f"{tmp_path}/whole")
    for ignore_pattern, expected_error in (
        ("data", "lacks the weights of its stage IDF"),
        ("2_*", "lacks its stage HashingTF"),
    ):
        shutil.copytree(
            tmp_path / "whole",
            tmp_path / ignore_pattern[0],
            ignore=shutil.ignore_patterns(ignore_pattern),
        )
        with pytest.raises(ValueError, match=expected_error):
            load_model(spark, f"{tmp_path}/{ignore_pattern[0]}")
    with pytest.raises(ValueError, match="A stage is missing after HashingTF"):
        from_mllib_pipeline(
            PipelineModel(mllib_model.stages[:3] + mllib_model.stages[4:]), "unweighted"
        )


def test_save_overwrites_existing_model(spark, model, tmp_path):
    save_model(
        spark,
        replace(model, name="earlier", weights=-model.weights),
        f"{tmp_path}/model",
    )
    missing_class_model = replace(model, intercepts=np.array([-np.inf, 0.5, 0.25]))
    save_model(spark, missing_class_model, f"{tmp_path}/model")
    np.testing.assert_equal(
        vars(load_model(spark, f"{tmp_path}/model")), vars(missing_class_model)
    )
    with pytest.raises(LookupError, match="no saved model"):
        load_model(spark, f"{tmp_path}/elsewhere")


def test_model_trained_on_empty_data_does_not_overwrite_saved_model(
    spark, model, tmp_path
):
    save_model(spark, model, str(tmp_path))
    with pytest.raises(ValueError, match="no examples"):
        save_model(spark, train_pipeline(make_corpus(spark, size=0)), str(tmp_path))
    assert load_model(spark, str(tmp_path)).name == model.name


@pytest.mark.parametrize("labels", [(0, 2), (1, 2), (1,)])
def test_class_without_examples_has_zero_probability(spark, labels):
    examples_df = make_corpus(spark).filter(col("label").isin(*labels))
    labeled_docs = [
        {"label": int(row.label), "terms": exact.extract_terms(row.review_text)}
        for row in examples_df.collect()
    ]
    actual = probabilities(train_pipeline(examples_df, TUNED), examples_df)
    np.testing.assert_allclose(
        actual,
        exact.ReferenceRegression(labeled_docs).probabilities(labeled_docs),
        rtol=1e-3,
    )


def test_term_in_every_document_has_zero_weight_regardless_of_term_frequency(spark):
    examples_df = make_corpus(spark).withColumn(
        "review_text", expr("repeat('always ', int(label) + 1) || review_text")
    )
    model = train_pipeline(examples_df, TUNED)
    bucket = exact.murmur3("always") % TUNED.num_features
    assert model.idf[bucket] == 0
    assert not model.weights[:, bucket].any()


def test_solver_is_skipped_only_when_l1_penalty_zeroes_all_weights(spark):
    examples_df = make_corpus(spark)
    labeled_docs = [
        {"label": int(row.label), "terms": exact.extract_terms(row.review_text)}
        for row in examples_df.collect()
    ]
    with training_set(examples_df, 64) as data:
        for factor, has_nonzero_weights in ((0.97, True), (1.03, False)):
            penalty = factor * data.strongest_signal()
            fit, reference = fit_classifier(
                data, Hyperparameters(64, penalty, 1.0)
            ), exact.ReferenceRegression(labeled_docs, penalty, 1.0, 64)
            assert (
                fit.model.weights.any()
                == reference.effects.any()
                == has_nonzero_weights
            )
            assert fit.objectives[-1] == pytest.approx(reference.minimum, rel=1e-5)


def test_naive_bayes_matches_mllib(spark):
    with training_set(make_corpus(spark), 64) as data:
        model = fit_naive_bayes(data)
        mllib_model = NaiveBayes(featuresCol="counts").fit(data.rows)
    np.testing.assert_allclose(model.effects, mllib_model.theta.toArray())
    np.testing.assert_allclose(model.intercepts, mllib_model.pi.toArray())


def test_idf_with_min_doc_freq_matches_mllib(spark):
    hashed_df = count_terms(make_corpus(spark), 64)
    mllib_model = IDF(inputCol="counts", outputCol="features", minDocFreq=15).fit(
        hashed_df
    )
    np.testing.assert_allclose(
        fit_idf(hashed_df, 64, min_doc_freq=15).weights, mllib_model.idf.toArray()
    )


def test_cross_validation_matches_mllib(spark):
    examples_df = assign_folds(make_corpus(spark), "review_id", folds=2)
    pipeline = build_reference_pipeline()
    grid = [
        Hyperparameters(4, 0.1, 0.0),
        Hyperparameters(64, 0.1, 0.5),
        Hyperparameters(64, 1.0, 1.0),
    ]
    _, _, hashing_tf, _, lr = pipeline.getStages()
    params = (hashing_tf.numFeatures, lr.regParam, lr.elasticNetParam)
    param_maps = [dict(zip(params, astuple(hyperparams))) for hyperparams in grid]
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    mllib_cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        foldCol="fold",
        numFolds=2,
        parallelism=3,
    )
    assert list(cross_validate(examples_df, grid, folds=2).values()) == pytest.approx(
        mllib_cv.fit(examples_df).avgMetrics
    )


def test_select_best_breaks_ties_by_fewest_features_then_lowest_regularization(spark):
    accuracies = {
        Hyperparameters(64, 0.1): 0.9,
        Hyperparameters(32, 1.0): 0.9,
        Hyperparameters(32, 0.5): 0.9,
        Hyperparameters(8, 0.1): 0.8,
    }
    refit, best_params = select_best(make_corpus(spark), accuracies)
    assert refit.examples == 90
    assert (
        best_params
        == Hyperparameters(refit.model.num_features, refit.model.reg_param)
        == Hyperparameters(32, 0.5)
    )


def test_registry_exceeding_max_buckets_is_evaluated_in_groups(spark, awkward):
    models_df = read_table(spark, awkward, "saved_models")
    examples_df = make_corpus(spark)
    default_registry = ModelRegistry(models_df)
    limited_registry = ModelRegistry(models_df, max_buckets=200)
    assert (len(default_registry.groups()), limited_registry.groups()) == (
        1,
        [["wide"], ["ragged", "tuned"], ["twin"]],
    )
    prediction_counts = (
        registry.for_all(lambda models: count_predictions(models, examples_df))
        for registry in (default_registry, limited_registry)
    )
    assert_same_rows(
        *(rows(precision_recall(counts_df)) for counts_df in prediction_counts)
    )


def test_excessive_num_features_is_rejected():
    with pytest.raises(ValueError, match="num_features"):
        Hyperparameters(num_features=2**30)


def test_refine_model_learns_new_vocabulary_and_is_noop_on_empty_batch(spark, model):
    slang = (["zonk"], ["mehish"], ["yayly"])
    batch_df, holdout_df = (
        make_corpus(spark, 400, noise=0.0, cues=slang, seed=seed) for seed in (1, 2)
    )
    refined = refine_model(model, count_terms(batch_df), "review_id")
    accuracy_before, accuracy_after = (
        accuracy(score_reviews(version, holdout_df)).first().accuracy
        for version in (model, refined)
    )
    assert accuracy_before < 0.6 and accuracy_after > 0.9
    assert (
        refine_model(model, count_terms(batch_df).filter("false"), "review_id") is model
    )
