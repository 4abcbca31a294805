"""Sentiment class codes and names, and the mapping from star ratings to labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    count_if,
    exp,
    lit,
    nanvl,
    signum,
    when,
)

from reviewtone.functions.numbers import ColumnOrName, column

NEGATIVE, NEUTRAL, POSITIVE = LABELS = (0.0, 1.0, 2.0)
CLASS_NAMES = ("negative", "neutral", "positive")
NEUTRAL_STARS = 3.0

# Codes for (negative, neutral, positive). Models and stores from older streaming scorers use the legacy encoding.
LABEL_ENCODINGS = {"standard": (0, 1, 2), "legacy": (0, 2, 1)}


def rating_label(rating: ColumnOrName, missing: float | None = None) -> Column:
    """Map a rating to a label: negative below three stars, neutral at three, positive above.

    A null or NaN rating maps to ``missing``. Older models were trained with ``missing=POSITIVE``.
    """
    label = signum(column(rating) - NEUTRAL_STARS) + NEUTRAL
    label_or_null = nanvl(label, lit(None))
    return label_or_null if missing is None else coalesce(label_or_null, lit(missing))


def rating_label_stream(rating: ColumnOrName) -> Column:
    """Map a rating to the legacy streaming encoding: 0 below three stars, 1 above or for NaN, otherwise 2.

    This encoding swaps neutral and positive, so it must never be used in reports.
    """
    stars = column(rating)
    return (
        when(stars < NEUTRAL_STARS, 0.0)
        .when(stars != NEUTRAL_STARS, 1.0)
        .otherwise(2.0)
    )


def is_valid_class(code: ColumnOrName) -> Column:
    """Check whether ``code`` is one of the three class codes. Never returns null."""
    return coalesce(column(code).isin(*LABELS), lit(False))


def swap_neutral_positive(code: ColumnOrName) -> Column:
    """Swap the neutral and positive codes, leaving other values unchanged."""
    code = column(code)
    return when(code.isin(NEUTRAL, POSITIVE), NEUTRAL + POSITIVE - code).otherwise(code)


def sentiment_name(code: ColumnOrName, unknown: str | None = None) -> Column:
    """Map a class code to ``Negative``, ``Neutral`` or ``Positive``, and any other value to ``unknown``."""
    names = lit([name.capitalize() for name in CLASS_NAMES])
    return when(is_valid_class(code), names[column(code).cast("int")]).otherwise(
        lit(unknown)
    )


def class_counts(code: ColumnOrName) -> list[Column]:
    """Return count aggregates named ``negative``, ``neutral`` and ``positive``. Other codes are ignored."""
    code = column(code)
    return [
        count_if(code == label).alias(name) for label, name in zip(LABELS, CLASS_NAMES)
    ]


def get_class_count(pairs: ColumnOrName, code: float) -> Column:
    """Return the count for one class from an array of ``(sentiment, count)`` structs, or 0 if it is absent."""
    return aggregate(
        pairs,
        lit(0).cast("bigint"),
        lambda acc, pair: acc
        + when(pair["sentiment"] == code, pair["count"]).otherwise(0),
    )


def best_class(margins: ColumnOrName) -> Column:
    """Return the class with the largest margin (argmax), breaking ties by lowest code."""
    return (array_position(margins, array_max(margins)) - 1).cast("double")


def softmax(margins: ColumnOrName) -> Column:
    """Convert margins to class probabilities. Subtracting the maximum margin prevents overflow on long texts."""
    margins = column(margins)
    max_margin = array_max(margins)
    exp_margins = [exp(margins[index] - max_margin) for index in range(len(LABELS))]
    total = sum(exp_margins[1:], exp_margins[0])
    return array(*(value / total for value in exp_margins))


def per_class(values: ColumnOrName, prefix: str) -> list[Column]:
    """Expand an array with one element per class into columns such as ``<prefix>_negative``."""
    values = column(values)
    return [
        values[index].alias(f"{prefix}_{name}")
        for index, name in enumerate(CLASS_NAMES)
    ]
