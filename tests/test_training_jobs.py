"""Test training jobs against reference models and check their held-out accuracy."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from reviewtone.functions.labels import CLASS_NAMES
from reviewtone.plans import end_to_end, streams, training
from reviewtone.plans.streams_sql import PARSE_REVIEW_MESSAGES
from reviewtone.sources.models import load_model
from tests import exact
from tests.support import rows, run_sql, table_rows, is_within_binomial_tolerance


def collect_sorted_by_review_id(df) -> list[dict]:
    return sorted(rows(df), key=lambda row: row["review_id"])


def column(records: list[dict], name: str) -> np.ndarray:
    return np.array([record[name] for record in records])


def compute_per_class_recall(scored: list[dict]) -> list[float]:
    labels = column(scored, "label")
    predictions = column(scored, "prediction")
    return [
        (predictions[labels == class_id] == class_id).mean() for class_id in range(3)
    ]


def majority_share(examples: list[dict]) -> float:
    return np.bincount(column(examples, "label")).max() / len(examples)


def load_valid_messages(data_dir: str) -> list[dict]:
    parsed = run_sql(data_dir, PARSE_REVIEW_MESSAGES).to_pylist()
    return sorted(
        (exact.annotate(row) for row in parsed if row["status"] == "ok"),
        key=lambda row: row["message_id"],
    )


def assert_scored_by(model, scored: list[dict], examples: list[dict]) -> None:
    assert [(row["review_id"], row["split"], row["label"]) for row in scored] == [
        (row["review_id"], row["split"], row["label"]) for row in examples
    ]
    expected_probs = exact.softmax(
        exact.TermCountMatrix(examples, model.num_features).times(model.effects)
        + model.intercepts
    )
    actual_probs = np.column_stack(
        [column(scored, name) for name in ("p_negative", "p_neutral", "p_positive")]
    )
    np.testing.assert_allclose(actual_probs, expected_probs, atol=1e-9)
    assert (column(scored, "prediction") == actual_probs.argmax(axis=1)).all()


def test_baseline_scores_match_saved_model_and_generalise(spark, sample, tmp_path):
    scored = collect_sorted_by_review_id(
        training.train_baseline_model(spark, sample, str(tmp_path))
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert_scored_by(model, scored, exact.examples(sample))
    np.testing.assert_allclose(model.idf, exact.ridge(sample, "train").idf)
    assert (
        np.mean(
            compute_per_class_recall([row for row in scored if row["split"] != "train"])
        )
        > 0.45
    )


def test_class_weighted_model_recalls_minority_classes(spark, sample, tmp_path):
    scored = collect_sorted_by_review_id(
        training.train_class_weighted_model(spark, sample, str(tmp_path))
    )
    assert_scored_by(
        load_model(spark, f"{tmp_path}/model"),
        scored,
        exact.examples(sample, "validation", "test"),
    )
    assert min(compute_per_class_recall(scored)) > 0.25
    assert np.mean(compute_per_class_recall(scored)) > 0.55


def test_converged_ridge_matches_reference_model(spark, data_dir):
    scored = collect_sorted_by_review_id(
        training.fit_ridge_to_convergence(spark, data_dir)
    )
    examples = exact.examples(data_dir)
    expected_probs = exact.ridge(data_dir).probabilities(examples)
    np.testing.assert_allclose(
        column(scored, "confidence"), expected_probs.max(axis=1), rtol=0.01
    )
    predicted_class_probs = expected_probs[
        np.arange(len(scored)), column(scored, "prediction").astype(int)
    ]
    assert (predicted_class_probs >= expected_probs.max(axis=1) - 0.02).all()


def test_elastic_net_coefficients_minimise_objective(spark, data_dir):
    coefficients = sorted(
        rows(training.fit_elastic_net_coefficients(spark, data_dir)),
        key=lambda row: tuple(row.values()),
    )
    idf, weights, intercepts = (
        column(coefficients, name).reshape(3, 10_000)
        for name in ("idf", "weight", "intercept")
    )
    reference = exact.ReferenceRegression(
        exact.examples(data_dir), penalty=0.01, l1_share=0.5
    )
    np.testing.assert_allclose(idf[0], reference.idf)
    assert reference.objective(weights * idf, intercepts[:, 0]) == pytest.approx(
        reference.minimum, rel=0.005
    )
    assert not weights[:, reference.deviation == 0].any()
    assert 0 < np.count_nonzero(weights) < 3 * np.count_nonzero(reference.deviation)


def test_loss_curves_decrease_from_label_entropy_to_minimum(spark, data_dir):
    points = rows(training.training_loss_curve(spark, data_dir))
    assert [(row["preset"], row["iteration"]) for row in points] == [
        (preset, iteration)
        for preset in ("baseline", "tuned")
        for iteration in range(21)
    ]
    baseline, tuned = column(points, "objective").reshape(2, 21)
    class_priors = np.bincount(column(exact.examples(data_dir), "label")) / len(
        exact.examples(data_dir)
    )
    for curve in (baseline, tuned):
        assert curve[0] == pytest.approx(
            -(class_priors * np.log(class_priors)).sum(), abs=0.001
        )
        assert (np.diff(curve) <= 0).all()
    assert tuned[-1] == pytest.approx(exact.ridge(data_dir).minimum, rel=0.01)
    assert 0 <= baseline[-1] <= tuned[-1]


def test_out_of_fold_predictions_use_models_trained_on_other_folds(spark, data_dir):
    scored = collect_sorted_by_review_id(
        training.out_of_fold_predictions(spark, data_dir)
    )
    examples = exact.examples(data_dir)
    folds = column(scored, "fold")
    expected_probs = np.zeros((len(examples), 3))
    for fold in range(3):
        assert is_within_binomial_tolerance((folds == fold).sum(), len(examples), 1 / 3)
        model = exact.ReferenceRegression(
            [row for row, row_fold in zip(examples, folds) if row_fold != fold]
        )
        expected_probs[folds == fold] = model.probabilities(
            [row for row, row_fold in zip(examples, folds) if row_fold == fold]
        )
    true_class_probs = expected_probs[
        np.arange(len(examples)), column(examples, "label")
    ]
    is_class_mismatch = column(scored, "prediction") != expected_probs.argmax(axis=1)
    assert (
        is_class_mismatch | (abs(column(scored, "p_label") - true_class_probs) > 0.02)
    ).sum() <= 0.02 * len(scored) + 2


def test_tuning_saves_best_of_27_parameter_combinations(spark, sample, tmp_path):
    grid = rows(training.tune_and_save_best_model(spark, sample, str(tmp_path)))
    assert (
        len(
            {
                (row["num_features"], row["reg_param"], row["elastic_net"])
                for row in grid
            }
        )
        == len(grid)
        == 27
    )
    (best,) = (row for row in grid if row["is_best"])
    assert best["cv_accuracy"] == max(column(grid, "cv_accuracy"))
    assert [row for row in grid if row["validation_accuracy"] is not None] == [best]

    validation = exact.examples(sample, "validation")
    model = load_model(spark, f"{tmp_path}/model")
    assert (model.num_features, model.reg_param, model.elastic_net) == tuple(
        best.values()
    )[:3]
    margins = (
        exact.TermCountMatrix(validation, model.num_features).times(model.effects)
        + model.intercepts
    )
    assert (
        best["validation_accuracy"]
        == (margins.argmax(axis=1) == column(validation, "label")).mean()
    )
    assert best["validation_accuracy"] >= majority_share(validation) + 0.03
    dataset_stats = {
        (row["train_examples"], row["validation_examples"], row["majority_share"])
        for row in grid
    }
    assert dataset_stats == {
        (
            len(exact.examples(sample, "train")),
            len(validation),
            majority_share(validation),
        )
    }


def test_model_selection_tests_and_saves_only_best_validation_model(
    spark, sample, tmp_path
):
    selection_df = training.select_model_on_validation(spark, sample, str(tmp_path))
    candidates = {row["candidate"]: row for row in rows(selection_df)}
    assert sorted(candidates) == ["baseline", "naive_bayes", "tuned"]
    best_name = max(
        sorted(candidates), key=lambda name: candidates[name]["validation_accuracy"]
    )
    for name, row in candidates.items():
        assert (
            row["is_best"] == (name == best_name) == (row["test_accuracy"] is not None)
        )
        for split in ("train", "validation", "test"):
            assert row[f"{split}_examples"] == len(exact.examples(sample, split))
    assert candidates[best_name]["test_accuracy"] > majority_share(
        exact.examples(sample, "test")
    )
    assert load_model(spark, f"{tmp_path}/model").name == best_name


def test_text_preprocessing_variants_match_reference_models(spark, data_dir):
    form_lemma_pairs = [
        tuple(row.values())
        for row in table_rows(data_dir, "lemma_forms")
        if None not in row.values()
    ]
    lemmas = {
        form: min(lemma for other_form, lemma in form_lemma_pairs if other_form == form)
        for form, _ in form_lemma_pairs
    }
    custom_stop_words = {
        row["word"].lower()
        for row in table_rows(data_dir, "custom_stop_words")
        if row["word"] is not None
    }
    variants = {
        "default": exact.without_stop_words,
        "lemmatized": lambda words: exact.without_stop_words(
            [lemmas.get(word, word) for word in words]
        ),
        "custom_stop_words": lambda words: [
            word for word in words if word not in custom_stop_words
        ],
    }
    results = rows(training.train_text_variants(spark, data_dir))
    assert [row["variant"] for row in results] == list(variants)
    for result, extract_terms in zip(results, variants.values()):
        train, validation = (
            [
                row | {"terms": extract_terms(exact.words_of(row["review_text"]))}
                for row in exact.examples(data_dir, split)
            ]
            for split in ("train", "validation")
        )
        terms = [term for row in train for term in row["terms"]]
        assert (result["train_terms"], result["vocabulary"]) == (
            len(terms),
            len(set(terms)),
        )
        assert result["validation_examples"] == len(validation)
        assert (
            abs(
                result["correct"] - exact.ReferenceRegression(train).correct(validation)
            )
            <= 0.01 * len(validation) + 2
        )


def test_retraining_adds_only_new_rated_messages(spark, data_dir, tmp_path):
    def get_dedup_key(row: dict) -> tuple:
        return row["reviewer_id"], row["asin"], row["review_text"]

    existing_keys = set(map(get_dedup_key, table_rows(data_dir, "reviews")))
    rated_messages = {
        row["message_id"]: row
        for row in load_valid_messages(data_dir)
        if row["label"] is not None
    }
    train = exact.examples(data_dir, "train")
    validation = exact.examples(data_dir, "validation")
    expected = {
        "current": train,
        "retrained": train
        + [
            row
            for row in rated_messages.values()
            if get_dedup_key(row) not in existing_keys
        ],
    }

    results = {
        row["model"]: row
        for row in rows(training.retrain_with_archive(spark, data_dir, str(tmp_path)))
    }
    for name, examples in expected.items():
        result = results[name]
        assert (result["train_examples"], result["validation_examples"]) == (
            len(examples),
            len(validation),
        )
        assert (
            abs(
                result["correct"]
                - exact.ReferenceRegression(examples).correct(validation)
            )
            <= 0.01 * len(validation) + 2
        )
    best_name = (
        "retrained"
        if results["retrained"]["correct"] > results["current"]["correct"]
        else "current"
    )
    assert [name for name, row in results.items() if row["promoted"]] == [best_name]
    assert load_model(spark, f"{tmp_path}/model").name == best_name


def test_daily_review_sentiment_matches_reference_model(spark, data_dir):
    def to_iso_date(epoch_seconds: int | None) -> str | None:
        is_valid = epoch_seconds is not None and 0 <= epoch_seconds < 253_402_300_800
        return (
            datetime.fromtimestamp(epoch_seconds, UTC).date().isoformat()
            if is_valid
            else None
        )

    reviews = exact.documents(data_dir)
    expected_classes = (
        exact.ridge(data_dir, "train").probabilities(reviews).argmax(axis=1)
    )
    dates = [to_iso_date(review["unix_review_time"]) for review in reviews]
    report = rows(end_to_end.reviews_to_daily_sentiment(spark, data_dir))
    daily_counts_nulls_first = sorted(
        Counter(dates).items(), key=lambda pair: pair[0] or ""
    )
    assert [(row["date"], row["reviews"]) for row in report] == daily_counts_nulls_first
    actual_counts = Counter(
        {
            (row["date"], class_id): row[name]
            for row in report
            for class_id, name in enumerate(CLASS_NAMES)
        }
    )
    assert (
        Counter(zip(dates, expected_classes)) - actual_counts
    ).total() <= 0.02 * len(reviews) + 2


def test_replayed_test_split_matches_batch_predictions(spark, data_dir, tmp_path):
    stored = collect_sorted_by_review_id(
        end_to_end.replay_test_split_end_to_end(spark, data_dir, str(tmp_path))
    )
    test = [row for row in exact.documents(data_dir) if row["split"] == "test"]
    for name in ("review_id", "review_text", "label"):
        assert [row[name] for row in stored] == [row[name] for row in test]
    stream_predictions = column(stored, "predicted_sentiment")
    assert (stream_predictions == column(stored, "batch_prediction")).all()
    assert (
        stream_predictions
        != exact.ridge(data_dir, "train").probabilities(test).argmax(axis=1)
    ).sum() <= 0.02 * len(test) + 2
    assert dict(spark.read.parquet(f"{tmp_path}/reports/overall").collect()) == Counter(
        stream_predictions
    )
    daily_report = spark.read.parquet(f"{tmp_path}/reports/daily").collect()
    assert sum(row.positive for row in daily_report) == (stream_predictions == 2).sum()


def test_seed_model_predictions_match_reference_model(spark, data_dir):
    seed_examples = [
        row
        for row in map(exact.annotate, table_rows(data_dir, "starter_examples"))
        if row["label"] is not None
    ]
    stored = sorted(
        rows(streams.score_stream_seed_model(spark, data_dir)),
        key=lambda row: row["message_id"],
    )
    valid_messages = load_valid_messages(data_dir)
    assert [
        (row["message_id"], row["review_text"], row["product_id"]) for row in stored
    ] == [
        (row["message_id"], row["review_text"], row["asin"]) for row in valid_messages
    ]
    expected_probs = exact.ReferenceRegression(seed_examples).probabilities(
        valid_messages
    )
    predicted_class_probs = expected_probs[
        np.arange(len(stored)), column(stored, "predicted_sentiment").astype(int)
    ]
    assert (predicted_class_probs >= expected_probs.max(axis=1) - 0.02).all()
