"""Toxicity scoring by weak supervision.

1. Lexicon and regex labelling functions vote on every text. Additional lexicons are mined from manual labels,
   if available, to cover languages without a built-in lexicon.
2. A label model estimates the reliability of each labelling function from the vote pattern counts.
3. A logistic regression over terms is trained on the label model's posteriors. It sees far more texts than were
   labelled manually, so it learns abuse that no labelling function detects. Scoring needs only this classifier.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, make_valid_utf8

from reviewtone.functions.draws import uniform_draw
from reviewtone.llm.label_model import LabelModel, sigmoid
from reviewtone.llm.tables import document_uniform_draw, select_id_and_text
from reviewtone.llm.tasks import (
    iter_chunk_slices,
    build_list_array,
    map_chunks,
    ship_library,
)
from reviewtone.llm.terms import (
    TermList,
    TermRates,
    split_normalized_words,
    select_predictive_terms,
)
from reviewtone.llm.voters import LEXICONS, PATTERNS, LabellingFunctions
from reviewtone.llm.workspace import Workspace, workspace

THRESHOLD = 0.3
# Minimum precision on the manual labels for a mined term to be added to a lexicon.
MINED_PRECISION = 0.9
# Bounds the label model's input size. Fitting fails if there are more distinct vote patterns.
MAX_VOTE_PATTERNS = 200_000

_MAX_EPOCHS = 40
_L1_PENALTY, _L2_PENALTY = 0.1, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over term rates, with the labelling function names and label model used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float
    voters: tuple[str, ...]
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_terms: int = 4096,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Fit a model on ``docs(doc_id, text)`` and manual ``labels(doc_id, toxic)``, which may be empty.

    Votes are aggregated over all documents. Lexicons are mined from at most ``sample_rows`` manual labels, and the
    classifier is fitted on about as many posterior labels, with up to ``max_terms`` learned terms. Null labels and
    labels with no matching document are ignored, and conflicting labels are averaged. Samples are deduplicated by
    text. If ``docs`` is empty, the model scores every text at its prior of 0.1.
    """
    text_df = select_id_and_text(docs)
    with workspace(docs.sparkSession, "toxicity-samples") as scratch:
        labelled_df = text_df.join(
            broadcast(scratch.table(_sample_manual_labels(labels, sample_rows))),
            "doc_id",
            "left",
        )
        mined_lexicons = _mine_lexicons(
            _deduplicate_examples(labelled_df.dropna(subset="label"), scratch),
            max_terms,
        )
        labelling_fns = LabellingFunctions({**lexicons, **mined_lexicons}, patterns)
        label_model = _fit_label_model(labelled_df, labelling_fns)

        def assign_soft_labels(chunk: pa.RecordBatch) -> list:
            posterior = label_model.posterior(
                labelling_fns.unpack(labelling_fns.vote(chunk["text"]))
            )
            return [chunk["text"], pc.coalesce(chunk["label"], pa.array(posterior))]

        sample_df = labelled_df.filter(
            document_uniform_draw("posterior label") * text_df.count() < sample_rows
        )
        train_df = _deduplicate_examples(
            map_chunks(sample_df, assign_soft_labels, "text string, label double"),
            scratch,
        )
        lexicon_terms = {term for terms in lexicons.values() for term in terms}
        terms = TermList(
            list(
                dict.fromkeys(
                    [
                        *select_predictive_terms(train_df, max_terms),
                        *sorted(lexicon_terms),
                    ]
                )
            )
        )
        in_lexicon = np.array([term in lexicon_terms for term in terms.terms], bool)
        weights, intercept = _fit_logistic(
            *_collect_training_data(train_df, terms), in_lexicon
        )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms.terms[i] for i in nonzero),
        weights[nonzero],
        intercept,
        labelling_fns.names,
        label_model,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return a ``score`` in [0, 1] and a ``predicted`` label per row of ``docs(doc_id, text)``, without a shuffle.

    ``predicted`` is 1 when ``score >= threshold``. Null and empty texts score the same as texts with no known
    terms. The score is the maximum over the full text and overlapping windows covering it, so benign text cannot
    dilute an abusive passage. Null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    scored_df = select_id_and_text(docs).select(
        "doc_id", _toxicity_score(docs, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_library(docs.sparkSession)
    terms = TermList(model.terms)
    weights = model.weights
    intercept = model.intercept

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw_scores = np.zeros(len(texts))
        for rows in iter_chunk_slices(texts):
            words = split_normalized_words(texts[rows])
            doc_rates, (doc_indices, windows) = terms.rates(words), terms.window_rates(
                words
            )
            np.add.at(
                raw_scores[rows],
                doc_rates.texts,
                weights[doc_rates.terms] * doc_rates.rates,
            )
            np.maximum.at(
                raw_scores[rows],
                doc_indices,
                np.bincount(windows.texts, weights[windows.terms] * windows.rates),
            )
        return pa.array(sigmoid(intercept + raw_scores))

    return score(make_valid_utf8(col("text").cast("string")))


def _sample_manual_labels(labels: DataFrame, most: int) -> DataFrame:
    """Sample up to ``most`` labelled document ids, each with the fraction of its labels that are toxic."""
    is_toxic = (col("toxic").cast("int") != 0).cast("double")
    valid_df = labels.select(
        col("doc_id").cast("bigint"), is_toxic.alias("label")
    ).dropna()
    mean_labels_df = valid_df.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels_df.orderBy(uniform_draw("doc_id", "hand label")).limit(most)


def _deduplicate_examples(examples: DataFrame, scratch: Workspace) -> DataFrame:
    """Deduplicate a bounded sample by text, averaging its labels, and materialise it as one file per core."""
    deduplicated_df = examples.groupBy("text").agg(avg("label").alias("label"))
    return scratch.table(
        deduplicated_df.repartition(
            examples.sparkSession.sparkContext.defaultParallelism
        )
    )


def _mine_lexicons(examples: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Return the terms that predict toxic manual labels, and the subset needed to explain those labels.

    When a toxic text has many near-duplicates, all of its words correlate with the label. They are excluded from
    the subset because a more significant term already explains that text.
    """
    terms = [
        term
        for term, precision in select_predictive_terms(examples, max_terms).items()
        if precision >= MINED_PRECISION
    ]
    features, _ = _collect_training_data(
        examples.filter("label >= 0.5"), TermList(terms)
    )
    top_terms = features.terms[np.unique(features.texts, return_index=True)[1]]
    return {
        "mined": terms,
        "decisive": [terms[i] for i in np.flatnonzero(np.bincount(top_terms) >= 2)],
    }


def _fit_label_model(
    labelled_df: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    def compute_votes(chunk: pa.RecordBatch) -> list:
        return [labelling_fns.vote(chunk["text"]), chunk["label"]]

    votes_df = map_chunks(labelled_df, compute_votes, "votes bigint, label double")
    patterns = (
        votes_df.groupBy("votes", "label")
        .count()
        .orderBy("votes", "label")
        .limit(MAX_VOTE_PATTERNS + 1)
        .toArrow()
    )
    if len(patterns) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters gave more than {MAX_VOTE_PATTERNS} different patterns. Merge some of them."
        )
    bitmasks, manual_labels, counts = (column.to_numpy() for column in patterns.columns)
    return LabelModel.fit(
        labelling_fns.unpack(bitmasks),
        counts,
        manual_labels,
        labelling_fns.first_guess(bitmasks),
    )


def _collect_training_data(
    examples: DataFrame, terms: TermList
) -> tuple[TermRates, np.ndarray]:
    """Collect the term rates and labels of a bounded sample to the driver."""

    def extract_features(chunk: pa.RecordBatch) -> list:
        features = terms.rates(split_normalized_words(chunk["text"]))
        offsets = np.searchsorted(features.texts, np.arange(len(chunk) + 1))
        return [
            build_list_array(offsets, features.terms),
            build_list_array(offsets, features.rates),
            chunk["label"],
        ]

    table = map_chunks(
        examples,
        extract_features,
        "terms array<int>, rates array<double>, label double",
    ).toArrow()
    doc_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    flat_columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "rates")
    )
    return TermRates(doc_indices, *flat_columns), table["label"].to_numpy()


def _fit_logistic(
    features: TermRates, labels: np.ndarray, in_lexicon: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the cross-entropy against soft labels by coordinate descent, with an elastic-net penalty.

    Weights are constrained to be non-negative, so no term can offset abuse. Lexicon terms also get a shared
    weight, which covers those missing from the sample.
    """
    values = features.rates
    term_order = np.argsort(features.terms, kind="stable")
    term_entries = np.split(
        term_order,
        np.searchsorted(features.terms[term_order], np.arange(1, len(in_lexicon) + 1)),
    )[:-1]
    pooled = np.bincount(features.texts, values * in_lexicon[features.terms])
    columns = [
        (np.flatnonzero(pooled), pooled[pooled > 0]),
        *((features.texts[idx], values[idx]) for idx in term_entries),
    ]
    # Add a pseudo-example with no terms and label 0.1 to keep the intercept finite.
    labels = np.append(labels, 0.1)
    weights = np.zeros(len(columns))
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(_MAX_EPOCHS):
        for column, (rows, x) in enumerate(columns):
            p = sigmoid(margins[rows])
            gradient = (
                x @ (p - labels[rows]) + _L1_PENALTY + _L2_PENALTY * weights[column]
            )
            if weights[column] or gradient < 0:
                step = max(
                    min(-gradient / ((x * x) @ (p * (1 - p)) + _L2_PENALTY), 1),
                    -1,
                    -weights[column],
                )
                weights[column] += step
                margins[rows] += step * x
        p = sigmoid(margins)
        margins -= np.clip((p - labels).sum() / (p @ (1 - p)), -1, 1)
    return weights[1:] + weights[0] * in_lexicon, float(margins[-1])
