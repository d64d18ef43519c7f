"""Shared test helpers for synthetic incidents, sample tables and result comparison."""

import math
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.functions.rows import lookup
from emberlake.incidents import KEY, SCHEMA
from emberlake.plans.silver import enrich
from emberlake.quality.defects import DEFECTS, inject_defects
from emberlake.session import run_concurrently
from emberlake.sources.control import control_table

START = datetime(2024, 3, 4, tzinfo=UTC)
INPUT_TABLES = (
    "incidents_raw",
    "extract_csv_lines",
    "batch_deliveries",
    "batch_rows",
    "batch_csv_lines",
    "quality_rules",
    "run_log_lines",
)

table = control_table


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **more)


def make_incident(number: int, **overrides) -> dict:
    """Build an incident whose defaults pass every rule and quality gate, then apply ``overrides``."""
    return {
        "incident_id": f"INC-{number}",
        "created_at": at(0),
        "resolved_at": at(30),
        "service": "billing",
        "region": "north",
        "severity": "SEV2",
        "category": "data",
        "status": "RESOLVED",
        "description": "Totals are wrong",
        "affected_users": 10,
        "error_rate": 1.5,
        "latency_ms": 120.0,
        "request_volume": 1000,
        "cpu_utilization": 40.0,
        "memory_utilization": 50.0,
        "root_cause": "late file",
        "resolution": "Reran the job",
        "resolver_team": "ledger",
        "source_system": "pager",
        "environment": "prod",
        "created_by": "bot",
        "ingested_at": at(35),
    } | overrides


def make_open_incident(number: int, **overrides) -> dict:
    """Build a synthetic incident that is still open."""
    return make_incident(number, **{"status": "OPEN", "resolved_at": None, **overrides})


def incidents(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame from the records using the incident schema."""
    rows = [[record[name] for name in SCHEMA.names] for record in records]
    return table(spark, rows, SCHEMA.struct().toDDL())


def make_extract_with_defects(spark: SparkSession) -> DataFrame:
    """Build 100 synthetic incidents, one per day, eight of which have one known defect each."""
    daily_incidents = [
        make_incident(n, created_at=at(days=n), resolved_at=at(30, days=n))
        for n in range(100)
    ]
    defects = {f"INC-{number}": column for number, column in enumerate(DEFECTS)}
    return inject_defects(incidents(spark, *daily_incidents), lookup(KEY, defects))


def silver(spark: SparkSession, *records: dict) -> DataFrame:
    """Create an enriched silver DataFrame from the records."""
    return enrich(incidents(spark, *records))


def csv_line(record: dict) -> str:
    """Format a record as a CSV line, without quoting or escaping values."""
    values = (record[name] for name in SCHEMA.names)
    cells = (v.isoformat() if isinstance(v, datetime) else v for v in values)
    return ",".join("" if cell is None else str(cell) for cell in cells)


def write_csv(path: Path, *records: dict) -> str:
    """Write a CSV file with a header, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(SCHEMA.names), *map(csv_line, records)]) + "\n")
    return str(path)


def write_parquet(path: Path, records: list[dict], schema: StructType) -> str:
    """Write a Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps independent of the local time zone."""
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    def normalize(value):
        if isinstance(value, float):
            return f"{value:.6g}"
        return str(value.timestamp() if isinstance(value, datetime) else value)

    exact_keys = [
        (value is None, normalize(value))
        for value in row
        if not isinstance(value, float)
    ]
    return exact_keys, [normalize(value) for value in row if isinstance(value, float)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, folder: str, tables: Sequence[str] = INPUT_TABLES) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.astimezone(UTC) == right.astimezone(UTC)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, tables: Sequence[str] = INPUT_TABLES
) -> None:
    """Assert that ``df`` matches the SQL result, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(sql, folder, tables)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)} in {folder}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in result.to_pylist()), key=_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {folder}"


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, folders: list[str]
) -> None:
    """Run a query on several folders concurrently and assert each matches the reference SQL."""

    def check_folder(folder: str) -> None:
        assert_matches_sql(query(spark, folder), sql, folder)

    run_concurrently(spark, *[partial(check_folder, folder) for folder in folders])


def executed_plan(df: DataFrame) -> str:
    """Run a query, and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(df: DataFrame) -> int:
    """Run a query, and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def fail_with(error: Exception) -> Callable:
    """Return a stub that accepts any arguments and raises ``error``."""

    def fail(*args, **kwargs):
        raise error

    return fail
