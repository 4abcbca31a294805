"""Example-based and property-based tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from reviewtone.frames import create_local_df
from reviewtone.functions import labels, strict_json, text, times
from tests import exact
from tests.awkward import LINES, NAN, TEXTS

# Each generated example is a whole table, so a few of them cover many values.
spark_property_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values: list, data_type: str) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression("value")).toArrow().column(0).to_pylist()


def test_rating_label_encodings(spark):
    ratings = [0.0, 2.5, 3.0, 3.0000001, 6.0, float("inf"), float("-inf"), None, NAN]
    assert evaluate_expression(spark, labels.rating_label, ratings, "double") == [
        0,
        0,
        1,
        2,
        2,
        2,
        0,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, labels.rating_label_stream, ratings, "double"
    ) == [0, 0, 2, 1, 1, 1, 0, 2, 1]
    with_default = evaluate_expression(
        spark,
        lambda rating: labels.rating_label(rating, labels.POSITIVE),
        ratings,
        "double",
    )
    assert with_default[-2:] == [2, 2]


def test_sentiment_name_returns_null_or_default_for_unknown_codes(spark):
    codes = [0.0, 1.0, 2.0, 1.5, 1e300, NAN, None]
    assert evaluate_expression(spark, labels.sentiment_name, codes, "double") == [
        "Negative",
        "Neutral",
        "Positive",
        *[None] * 4,
    ]
    assert (
        evaluate_expression(
            spark, lambda code: labels.sentiment_name(code, "?"), codes, "double"
        )[3:]
        == ["?"] * 4
    )


def test_softmax_is_numerically_stable_and_ties_resolve_to_lowest_class(spark):
    margins = [[5000.0, 5000.0, -5000.0], [float("-inf"), -900.0, -900.0]]
    assert evaluate_expression(spark, labels.softmax, margins, "array<double>") == [
        [0.5, 0.5, 0],
        [0, 0.5, 0.5],
    ]
    assert evaluate_expression(spark, labels.best_class, margins, "array<double>") == [
        0,
        1,
    ]


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 4, tzinfo=UTC),
        None,
    ]
    assert evaluate_expression(spark, times.day_key, timestamps, "timestamp") == [
        "2024-03-03",
        "2024-03-04",
        None,
    ]
    assert evaluate_expression(spark, times.utc_week, timestamps, "timestamp") == [
        date(2024, 2, 26),
        date(2024, 3, 4),
        None,
    ]


def test_stop_words_match_mllib(spark):
    assert list(text.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords(
        "english"
    )


@spark_property_settings
@given(
    st.lists(
        st.text("aB ΣİßÉ \t\n\r\x0b\x0c\x1c\x85\xa0\u2028", max_size=6),
        min_size=60,
        max_size=120,
    )
)
def test_tokens_match_mllib_and_python(spark, generated):
    texts = [*generated, *filter(None, TEXTS)]
    assert evaluate_expression(spark, text.tokens, texts, "string") == [
        exact.words_of(value) for value in texts
    ]
    # Java and Unicode define Greek word boundaries differently, which affects how a capital sigma is lowercased.
    df = create_local_df(
        spark, [(value,) for value in texts if "Σ" not in value], "value string"
    )
    mllib_df = Tokenizer(inputCol="value", outputCol="words").transform(df)
    assert mllib_df.filter(col("words") != text.tokens("value")).isEmpty()


def test_lowercasing_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert evaluate_expression(spark, text.tokens, ["IT IS", "É IS"], "string") == [
            ["it", "is"],
            ["é", "is"],
        ]
    finally:
        locale.setDefault(original_locale)


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    shifted_boundaries = [("a", "bc"), ("ab", "c"), ('a","b', "c"), ("a", 'b","c')]
    pairs = [*shifted_boundaries, (None, "a"), ("a", None), ("null", "a"), ("", "a")]
    digests_df = create_local_df(spark, pairs * 2, "x string, y string").select(
        text.content_digest("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)


JSON_FRAGMENTS = [*'{}[],:"\\01-.e \n\x0c', '"a"', "null", "NaN", "/*"]


@spark_property_settings
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join),
        min_size=200,
        max_size=300,
    )
)
def test_strict_json_matches_python(spark, generated):
    texts = [*generated, *LINES, "\ufeff{}", "01", '1,"x"]', None]
    expected = [exact.strict_json(value) is not exact.INVALID for value in texts]
    assert evaluate_expression(spark, strict_json.is_json, texts, "string") == expected


@pytest.mark.parametrize(
    "document", ['{\r\n "a": "x\\ny  z",\n\n"b": [1,\r2]\n}\r', '"one line"']
)
def test_converting_json_to_single_line_preserves_value(spark, document):
    (line,) = evaluate_expression(spark, strict_json.on_one_line, [document], "string")
    assert not set(line) & set("\r\n")
    assert exact.strict_json(line) == exact.strict_json(document)
