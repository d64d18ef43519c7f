"""Silver layer: Bronze records with trimmed names and derived duration and lifecycle columns."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import utc_date
from emberlake.incidents import (
    COLUMNS,
    OPEN,
    RESOLVED,
    duration_seconds,
    lifecycle_is_consistent,
    priority,
)
from emberlake.operators.gates import (
    Gate,
    GateSuite,
    no_violations_gate,
    row_count_gate,
)
from emberlake.plans.layer import Layer
from emberlake.sources.run_log import SILVER_JOB

SILVER_COLUMNS = (
    *COLUMNS,
    "incident_duration_minutes",
    "severity_priority",
    "is_resolved",
    "created_date",
    "resolution_status_consistent",
)


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "service": F.trim("service"),
        "region": F.trim("region"),
        "incident_duration_minutes": duration_seconds() / 60,
        "severity_priority": priority(),
        "is_resolved": F.col("status") == RESOLVED,
        "created_date": utc_date("created_at"),
        "resolution_status_consistent": lifecycle_is_consistent(),
    }


def enrich(incidents: DataFrame) -> DataFrame:
    """Trim service and region and add the five derived Silver columns.

    Preserves all rows and input columns, whether validated or not. This is idempotent.
    """
    return incidents.withColumns(_derived_columns())


def _is_false_or_null(condition: Column) -> Column:
    """Flag a false or null condition. Unlike row rules, Silver gates treat null as a violation."""
    return ~condition.eqNullSafe(True)


def has_invalid_duration() -> Column:
    """Flag durations that are null or negative when resolved, or non-null when unresolved."""
    minutes = F.col("incident_duration_minutes")
    resolved = F.col("is_resolved")
    return _is_false_or_null(
        F.when(resolved, minutes >= 0).when(~resolved, minutes.isNull())
    )


def has_invalid_derived_fields() -> Column:
    """Flag rows whose priority, date or resolved flag is null or inconsistent with its source."""
    return _is_false_or_null(
        (F.col("severity_priority") == priority())
        & (F.col("created_date") == utc_date("created_at"))
        & (F.col("is_resolved") == (F.col("status") == RESOLVED))
        & F.col("status").isin(OPEN, RESOLVED)
    )


def has_invalid_lifecycle() -> Column:
    """Flag rows whose status and resolution time conflict, or that are not marked consistent."""
    return _is_false_or_null(
        lifecycle_is_consistent() & F.col("resolution_status_consistent")
    )


@cache
def row_gates() -> tuple[Gate, ...]:
    """Return the row-level quality gates for Silver."""
    return (
        no_violations_gate("durations", has_invalid_duration()),
        no_violations_gate("derived_fields", has_invalid_derived_fields()),
        no_violations_gate("lifecycle", has_invalid_lifecycle()),
    )


def silver_gates(bronze_row_count: int) -> GateSuite:
    """Return the five quality gates for a Silver candidate, given the Bronze row count."""
    return GateSuite(
        SILVER_COLUMNS, [row_count_gate("row_count", bronze_row_count), *row_gates()]
    )


def find_blocking_rows(bronze: DataFrame) -> DataFrame:
    """Return enriched Bronze rows that fail a row-level gate. Any one blocks publishing Silver."""
    return enrich(bronze).filter(
        has_invalid_duration() | has_invalid_derived_fields() | has_invalid_lifecycle()
    )


SILVER = Layer(
    SILVER_JOB,
    enrich,
    lambda bronze, row_count: silver_gates(row_count),
    gate_after_write=False,
)
