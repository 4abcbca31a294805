"""Repair rules for recovering rejected messages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    from_json,
    is_valid_utf8,
    isnotnull,
    regexp_extract,
    try_validate_utf8,
    when,
)

from reviewtone.frames import evaluate_once
from reviewtone.functions.strict_json import json_error_reason, variant_to_string
from reviewtone.operators.messages import NO_TEXT, OK, parse_messages


def read_as_latin1(payload: Column) -> Column:
    """Transcode the whole payload from ISO-8859-1 to UTF-8 unless it is already valid UTF-8."""
    transcoded = encode(decode(payload, "ISO-8859-1"), "UTF-8")
    return when(is_valid_utf8(payload.cast("string")), payload).otherwise(transcoded)


def unwrap_single_object(payload: Column) -> Column:
    """Unwrap a strict JSON array whose only element is an object. Other payloads are unchanged."""
    text = try_validate_utf8(payload.cast("string"))
    element = regexp_extract(text, r"(?s)\A[ \t\n\r]*\[(.*)\][ \t\n\r]*\z", 1)
    return when(
        json_error_reason(element, need_object=True).isNull(), element.cast("binary")
    ).otherwise(payload)


@dataclass(frozen=True)
class RepairRules:
    """Message repair rules. The ``payload`` functions run in order, and each is a no-op where it does not apply.

    An object that still has no review text falls back to the first string value among its top-level ``text_keys``.
    """

    payload: Sequence[Callable[[Column], Column]] = (
        read_as_latin1,
        unwrap_single_object,
    )
    text_keys: Sequence[str] = ("review_body",)


def parse_with_repairs(
    messages: DataFrame, repairs: RepairRules = RepairRules()
) -> DataFrame:
    """Parse messages like ``parse_messages``, applying ``repairs``. ``payload`` retains the original bytes."""
    repaired = messages.withColumn("_sent", col("payload"))
    for repair in repairs.payload:
        repaired = evaluate_once(repaired, "payload", repair(col("payload")))
    parsed = parse_messages(repaired)
    for key in repairs.text_keys:
        fallback_text = variant_to_string(
            from_json(col("payload").cast("string"), f"`{key}` variant")[key]
        )
        parsed = evaluate_once(
            parsed, "_text", when(col("status") == NO_TEXT, fallback_text)
        )
        status = when(isnotnull("_text"), OK).otherwise(col("status"))
        parsed = parsed.withColumns(
            {"status": status, "review_text": coalesce("review_text", "_text")}
        )
    return parsed.withColumn("payload", col("_sent")).drop("_sent", "_text")
