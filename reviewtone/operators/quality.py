"""Data quality checks: field validation, schema profiling of raw exports and topic offset gap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    get,
    inline,
    isnull,
    lag,
    lit,
    nanvl,
    nullifzero,
    regexp_extract,
    schema_of_variant,
    shiftright,
    try_parse_json,
    when,
)

from reviewtone.frames import evaluate_once, union_all
from reviewtone.functions.numbers import finite
from reviewtone.functions.times import format_review_date, review_timestamp, utc_day
from reviewtone.operators.messages import split_valid_json
from reviewtone.schemas import REVIEW_FIELDS


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``problems``: the names of the validation rules that a review fails. Values are not trimmed."""
    rating = nanvl("overall", lit(None))
    helpful_votes, total_votes = (finite(get("helpful", index)) for index in (0, 1))
    has_valid_votes = (array_size("helpful") == 2) & helpful_votes.between(
        0, total_votes
    )
    review_ts = review_timestamp("unix_review_time")
    rules = {
        "no_text": isnull("review_text"),
        "no_rating": rating.isNull(),
        "rating_range": ~rating.between(1, 5),
        "no_reviewer": coalesce("reviewer_id", lit("")) == "",
        "no_product": coalesce("asin", lit("")) == "",
        "bad_votes": ~has_valid_votes.eqNullSafe(True),
        "bad_time": review_ts.isNull(),
        "date_mismatch": review_ts.isNotNull()
        & ~equal_null("review_time", format_review_date(utc_day(review_ts))),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return evaluate_once(reviews, "problems", array_compact(violations))


def profile_fields(lines: DataFrame, col: str) -> DataFrame:
    """Profile every top-level key of the lines that are strict JSON objects.

    ``inferred_type`` is the narrowest type that holds all of a key's values, or ``string`` if
    their types conflict. Keys are exploded into rows, so any number of them can be profiled.
    """
    objects, _ = split_valid_json(lines, col, need_object=True)
    field_map = try_parse_json(col).cast("map<string,variant>")
    field_types = objects.select(
        explode(field_map).alias("field_name", "value")
    ).select(
        "field_name",
        regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0).alias("kind"),
    )
    dtype = F.col("kind")
    profile = field_types.groupBy("field_name").agg(
        count("*").alias("lines"),
        count_if(dtype == "VOID").alias("null_values"),
        count_if(dtype == "STRING").alias("string_values"),
        count_if(dtype == "BIGINT").alias("bigint"),
        count_if(dtype.isin("BIGINT", "DECIMAL", "DOUBLE")).alias("double"),
        count_if(dtype == "BOOLEAN").alias("boolean"),
        count_if(dtype == "ARRAY").alias("array"),
        count_if(dtype == "OBJECT").alias("struct"),
    )
    non_null_count = nullifzero(F.col("lines") - F.col("null_values"))
    candidate_types = (
        when(F.col(name) == non_null_count, name)
        for name in ("bigint", "double", "boolean", "array", "struct")
    )
    return profile.select(
        "field_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "lines",
        "null_values",
        "string_values",
        F.col("field_name")
        .isin([field.key for field in REVIEW_FIELDS])
        .alias("declared"),
    )


def find_offset_gaps(
    messages: DataFrame, block_bits: Sequence[int] = (20, 40)
) -> DataFrame:
    """Return the offset ranges that are missing between the messages of each topic partition.

    A skewed partition may hold most of the topic, so partitions are never fully sorted. Gaps are found within
    blocks of ``2 ** block_bits[0]`` offsets, then each block is reduced to its minimum and maximum offset and the
    search repeats on progressively larger blocks. Each window partition holds only the ranges of one block.
    """
    ranges = _find_contiguous_offset_ranges(messages)
    gaps = []
    for block in (*(shiftright("low", bits) for bits in block_bits), lit(0)):
        blocks = ranges.withColumn("block", block)
        previous_high = lag("high").over(
            Window.partitionBy("topic_partition", "block").orderBy("low")
        )
        gaps.append(
            blocks.select(
                "topic_partition", (previous_high + 1).alias("first_missing"), "low"
            )
        )
        ranges = blocks.groupBy("topic_partition", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(gaps)
        .filter("first_missing < low")
        .selectExpr(
            "topic_partition",
            "first_missing",
            "low - 1 AS last_missing",
            "low - first_missing AS missing",
        )
    )


def _find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges, from ``low`` to ``high``. Offsets are shuffled as 64-bit bitmaps."""
    bitmaps = messages.groupBy(
        "topic_partition", expr("topic_offset & ~63 AS base")
    ).agg(expr("bit_or(shiftleft(1L, int(topic_offset & 63))) AS bits"))

    def decode_offsets(mask: str) -> Column:
        return expr(
            f"filter(sequence(base, base + 63), (offset, bit) -> getbit({mask}, bit) = 1)"
        )

    starts = decode_offsets("bits & ~shiftleft(bits, 1)")
    ends = decode_offsets("bits & ~shiftrightunsigned(bits, 1)")
    return bitmaps.select(
        "topic_partition", inline(arrays_zip(starts, ends)).alias("low", "high")
    )
