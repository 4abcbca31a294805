"""Test language identification on synthetic languages, using exact kernel ridge regression as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reviewtone.llm.language import GramSets, fit_language_model, identify_languages
from tests.llm.corpora import documents, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka ta mi no ru sa".split(),
    "bb": "ka sch ung ei ü ta".split(),
    "cc": "до ва ни ре ka".split(),
}


def generate_sentences(seed: int, count: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)

    def generate_sentence(lang: str) -> str:
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 9))
        )

    return [
        (n, generate_sentence(lang), lang)
        for n, lang in enumerate(rng.choices(list(SYLLABLES), (6, 3, 1), k=count))
    ]


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    def ngrams(text: str) -> set[str]:
        return {
            f"   {text}   "[i : i + n]
            for i in range(len(text) + 3)
            for n in (1, 2, 3, 4)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, right)]
            for a in map(ngrams, left)
        ]
    )


def test_model_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = generate_sentences(1, 30)
    queries = [
        f"{a[1]} {b[1]}"
        for a, b in zip(generate_sentences(2, 20), generate_sentences(3, 20))
    ]
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), ridge=0.1)
    texts = [row[1] for row in rows]
    targets = [[row[2] == lang for lang in model.languages] for row in rows]
    outputs = np.maximum(
        kernel(queries, texts)
        @ np.linalg.solve(kernel(texts, texts) + 0.1 * np.eye(30), targets),
        0,
    )
    scores = [
        row.score
        for row in identify_languages(
            documents(spark, enumerate(queries)), model
        ).collect()
    ]
    np.testing.assert_allclose(
        scores, outputs.max(axis=1) / outputs.sum(axis=1), atol=0.01
    )


def test_classifies_held_out_and_edge_case_texts_with_few_landmarks(spark):
    noisy_rows = [
        (None, "kata", "aa"),
        (-1, None, "zz"),
        (-2, "123", "zz"),
        (-3, "kata", None),
    ]
    model = fit_language_model(
        table(spark, generate_sentences(4, 600) * 2 + noisy_rows, LABELLED_SCHEMA),
        sample_rows=400,
        landmarks=24,
    )
    assert model.languages == ("aa", "bb", "cc")
    padded_text = "... " * 300_000 + "ДОВАНИ РЕДО"
    rows = [
        *generate_sentences(5, 200),
        (None, padded_text, "cc"),
        *[(7, text, "und") for text in (None, "", "12 👍!")] * 2,
    ]
    actual = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    ).collect()
    assert [row[:2] for row in actual] == [(doc_id, lang) for doc_id, _, lang in rows]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in actual
    )


def test_ngrams_are_independent_of_adjacent_texts():
    single = GramSets.of(pa.array(["kata"]))
    batch = GramSets.of(pa.array(["ü", "KATA", "до"]))
    assert single.grams.tolist() == batch.grams[batch.texts == 1].tolist()


def test_handles_empty_input_and_rejects_more_languages_than_landmarks(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, [(1, "kata")]), model).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            table(spark, generate_sentences(1, 30), LABELLED_SCHEMA), landmarks=1
        )
