"""Tests for weakly supervised toxicity classification. All texts, including the insults, are synthetic test data."""

import random

import numpy as np
import pytest

from reviewtone.llm.label_model import LabelModel
from reviewtone.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_comments(
    seed: int, count: int, insults: list[str]
) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` pairs of harmless words, adding three insults to every fifth text."""
    rng = random.Random(seed)
    harmless = generate_words("harmless", 300)
    texts = (
        rng.choices(harmless, k=30) + rng.sample(insults, 3 * (doc_id % 5 == 0))
        for doc_id in range(count)
    )
    return [
        (doc_id, " ".join(rng.sample(words, len(words))))
        for doc_id, words in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.25
    rates = np.array([[0.02, 0.8], [0.1, 0.7], [0.05, 0.5], [0.2, 0.6], [0.3, 0.3]])
    votes = (rng.random((len(y_true), 5)) < rates[:, y_true.astype(int)].T).astype(int)
    votes = np.column_stack((votes, votes[:, 3], votes[:, 3]))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        patterns[:, :3].sum(axis=1).clip(0, 2) / 2,
    )
    assert model.prior == pytest.approx(0.25, abs=0.04)
    np.testing.assert_allclose(
        model.accuracies, y_true @ votes / votes.sum(axis=0), atol=0.08
    )
    assert sum(model.parents[lf_index] in (3, 5, 6) for lf_index in (3, 5, 6)) == 2
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 1, 1, 0, 0, 0, 0]])
    )
    assert p_correlated < 0.1 and p_independent > 0.9


def test_classifier_generalizes_beyond_labeling_functions_without_manual_labels(spark):
    train_df = documents(
        spark,
        generate_comments(1, 400, ["idiot", "moron", "stupid", "zorgle", "blarg"]),
    )
    model = fit_toxicity_model(train_df, table(spark, [], LABELS_SCHEMA))
    test_df = documents(
        spark,
        enumerate(
            [
                "Zorgle, BLARG!",
                "«imbecile» and vermin",
                " ".join(generate_words("harmless", 300)),
            ]
        ),
    )
    assert [row.predicted for row in score_toxicity(test_df, model).collect()] == [
        1,
        1,
        0,
    ]


def test_lexicon_terms_are_detected_in_languages_absent_from_training_data(spark):
    train_df = documents(
        spark, generate_comments(1, 400, ["idiot", "moron", "stupid", "jerk", "vile"])
    )
    abusive = [
        "Du Trottel, du Dummkopf!",
        "Quel abruti, quel crétin !",
        "¡Imbécil, eres un estúpido!",
    ]
    harmless = [
        "Die Lieferung kam pünktlich.",
        "Le colis est bien arrivé.",
        "Un café con leche, por favor.",
    ]
    model = fit_toxicity_model(train_df, table(spark, [], LABELS_SCHEMA))
    predictions = score_toxicity(
        documents(spark, enumerate(abusive + harmless)), model
    ).collect()
    assert [row.predicted for row in predictions] == [1, 1, 1, 0, 0, 0]


def test_learns_new_language_from_manual_labels_and_scores_edge_cases(spark):
    insults = [f"grüxx{suffix}" for suffix in ("a", "en", "ig", "ung", "ei", "or")]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (1, None),
        (None, 1),
        (9999, 1),
        (5, 1),
    ]
    rows = generate_comments(2, 400, insults) + [(None, "no id"), (3, None)]
    model = fit_toxicity_model(
        documents(spark, rows + rows[:50]),
        table(spark, labels, LABELS_SCHEMA),
        sample_rows=300,
    )

    held_out = generate_comments(3, 100, [*insults, "grüxxlich"])
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (0, "fine " * 400_000 + " ".join(insults))
    ]
    test_df = documents(spark, held_out + edge_cases)
    predictions = score_toxicity(test_df, model).collect()
    assert [row.predicted for row in predictions] == [
        int(n is not None and n % 5 == 0) for n, _ in held_out + edge_cases
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        row.predicted
        for row in score_toxicity(
            test_df, model, min(row.score for row in predictions)
        ).collect()
    )
    filtered_df = drop_toxic(test_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        test_df.columns,
        sum(not row.predicted for row in predictions),
    )


def test_long_text_is_flagged_for_toxic_passage_at_any_position_but_not_single_insult(
    spark,
):
    insults = ["idiot", "moron", "stupid", "jerk", "vile"]
    model = fit_toxicity_model(
        documents(spark, generate_comments(1, 400, insults)),
        table(spark, [], LABELS_SCHEMA),
    )
    for words, expected in ((insults, 1), (insults[:1], 0)):
        texts = [
            "fine " * n + " ".join(words) + " fine" * (20_000 - n)
            for n in (0, 148, 298, 9_999, 20_000)
        ]
        predictions = score_toxicity(
            documents(spark, enumerate(texts)), model
        ).collect()
        assert [row.predicted for row in predictions] == [expected] * len(texts)
        assert [row.score for row in predictions] == pytest.approx(
            [predictions[0].score] * len(texts)
        )


def test_model_fitted_on_empty_corpus_predicts_prior(spark):
    model = fit_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(
        documents(spark, [(1, "idiot")]), model
    ).first().score == pytest.approx(0.1)
    assert score_toxicity(documents(spark, []), model).isEmpty()
