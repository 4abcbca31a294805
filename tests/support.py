"""Helpers for building test tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtone.frames import create_local_df
from reviewtone.plans.catalog import JOBS
from reviewtone.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``. Missing fields default to null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        ([row.get(name) for name in columns] for row in rows),
        TABLE_SCHEMAS[table_name],
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def message(
    message_id: int, payload: dict | bytes | None, hours: float = 0, partition: int = 0
) -> dict:
    """Build a topic record for ``message_id``, sent ``hours`` after ``START``."""
    return {
        "message_id": message_id,
        "topic_partition": partition,
        "topic_offset": message_id,
        "sent_at": START + timedelta(hours=hours),
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    }


def load_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its companion ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffle_volume(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle write (``records``, ``bytes``) and input (``rows_read``) metrics for jobs in a ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        metrics.update(
            records=stage_data.shuffleWriteRecords(),
            bytes=stage_data.shuffleWriteBytes(),
        )
        metrics.update(rows_read=stage_data.inputRecords())


def is_within_binomial_tolerance(count: int, trials: int, probability: float) -> bool:
    """Return whether ``count`` is within five standard deviations, plus one, of the binomial mean."""
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, records), key=_sort_key)
        for records in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row) -> tuple:
    """Build a sort key that compares floats last, so that rounding errors rarely change the row order."""
    exact_values, float_values = [], []

    def visit(value) -> None:
        if isinstance(value, tuple):
            for element in value:
                visit(element)
        elif isinstance(value, float) and not math.isnan(value):
            float_values.append(round(value, 6))
        else:
            exact_values.append(repr(value))

    visit(row)
    return exact_values, float_values


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
