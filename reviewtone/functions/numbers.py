"""Safe arithmetic on untrusted values, row id generation, and literals too large for ``lit``."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), column(number))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def generate_ids_after(last_id: int | None) -> Column:
    """Generate unique row ids greater than ``last_id``. The ids may have gaps, which avoids a shuffle."""
    return monotonically_increasing_id() + (0 if last_id is None else last_id + 1)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a constant-folded array or map literal, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)
