"""Decoding, validation, parsing and encoding of JSON review messages. Malformed input never raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    transform,
    when,
)

from reviewtone.frames import evaluate_once
from reviewtone.functions.numbers import finite
from reviewtone.functions.strict_json import (
    json_error_reason,
    variant_to_number_array,
    variant_to_string,
)
from reviewtone.schemas import REJECT_COLUMNS, REVIEW_FIELDS, ReviewField

OK, NO_TEXT = "ok", "no_text"
_NUMBER_ARRAY_TYPE = "array<double>"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``message``, the binary ``payload`` cast to a string. Invalid UTF-8 bytes are preserved."""
    return messages.withColumn("message", F.col("payload").cast("string"))


def check_json(lines: DataFrame, col: str, need_object: bool = False) -> DataFrame:
    """Add ``reason``: why the text in ``col`` is not a single strict JSON value (or object), or null if valid."""
    return evaluate_once(lines, "reason", json_error_reason(col, need_object))


def split_valid_json(
    lines: DataFrame, col: str, need_object: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and invalid strict JSON. Invalid lines include a ``reason``."""
    checked = check_json(lines, col, need_object)
    return checked.filter(isnull("reason")).drop("reason"), checked.filter(
        isnotnull("reason")
    )


def parse_reviews(
    lines: DataFrame, col: str, extra_fields: Sequence[ReviewField] = ()
) -> DataFrame:
    """Parse the JSON text in ``col`` into ``status``, the nine review columns and any ``extra_fields``.

    ``status`` is the first match among ``empty``, ``bad_encoding``, ``not_json``, ``not_object``,
    ``no_text`` and ``ok``; fields are populated only for the last two. Keys are case-sensitive, unknown keys are
    ignored, and a type mismatch nulls only the affected field.
    """
    fields = (*REVIEW_FIELDS, *extra_fields)
    # Read arrays as variants: one invalid element in a typed array would break parsing of the fields after it.
    schema = ", ".join(
        f"`{key}` {'variant' if dtype == _NUMBER_ARRAY_TYPE else dtype}"
        for _, key, dtype in fields
    )
    document = from_json(col, schema, {"allowNonNumericNumbers": "false"})
    checked = check_json(lines, col, need_object=True)
    parsed = evaluate_once(checked, "_document", when(isnull("reason"), document))

    def extract_field(field: ReviewField) -> Column:
        raw = F.col(f"_document.`{field.key}`")
        return variant_to_number_array(raw) if field.type == _NUMBER_ARRAY_TYPE else raw

    values = {field.column: extract_field(field) for field in fields}
    status = coalesce(
        "reason", when(isnull(values["review_text"]), NO_TEXT).otherwise(OK)
    )
    return parsed.withColumns({"status": status, **values}).drop("reason", "_document")


def is_json_object() -> Column:
    """Return whether a parsed row was a JSON object, with or without review text."""
    return F.col("status").isin(OK, NO_TEXT)


def parse_messages(
    messages: DataFrame, extra_fields: Sequence[ReviewField] = ()
) -> DataFrame:
    """Decode and parse topic messages, keeping every row and column."""
    return parse_reviews(decode_messages(messages), "message", extra_fields).drop(
        "message"
    )


def extract_valid_reviews(messages: DataFrame) -> DataFrame:
    """Parse messages and return the reviews that have text, dropping the payload."""
    return (
        parse_messages(messages).filter(F.col("status") == OK).drop("status", "payload")
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the topic position, raw ``payload`` and rejection ``reason`` of each invalid parsed message."""
    return (
        parsed.filter(F.col("status") != OK)
        .withColumnRenamed("status", "reason")
        .select(*REJECT_COLUMNS)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a table or micro-batch by ``message_id``, with partial aggregation before the shuffle."""
    return messages.dropDuplicates(["message_id"])


def encode_messages(
    reviews: DataFrame, extra_fields: Sequence[ReviewField] = ()
) -> DataFrame:
    """Add ``payload``: the review as one line of strict UTF-8 JSON, with explicit nulls.

    JSON has no NaN or infinity, so those become null.
    """

    def sanitize_field(field: ReviewField) -> Column:
        if field.type == _NUMBER_ARRAY_TYPE:
            return transform(field.column, finite)
        return finite(field.column) if field.type == "double" else F.col(field.column)

    document = struct(
        *(
            sanitize_field(field).alias(field.key)
            for field in (*REVIEW_FIELDS, *extra_fields)
        )
    )
    return reviews.withColumn(
        "payload", to_json(document, {"ignoreNullFields": "false"}).cast("binary")
    )


def extract_reviewer_and_text(lines: DataFrame, col: str) -> DataFrame:
    """Extract ``reviewer_id`` and ``review_text`` from any valid JSON. Non-string values become null."""
    parsed = evaluate_once(
        lines, "_peek", from_json(col, "reviewerID variant, reviewText variant")
    )
    return parsed.select(
        *lines.columns,
        variant_to_string(F.col("_peek.reviewerID")).alias("reviewer_id"),
        variant_to_string(F.col("_peek.reviewText")).alias("review_text"),
    )
