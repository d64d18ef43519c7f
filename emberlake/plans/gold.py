"""Gold: the daily incident summary and the daily resolution times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import any_of
from emberlake.functions.times import mean_minutes, utc_date
from emberlake.incidents import OPEN, RESOLVED, has_resolution
from emberlake.operators.gates import GateSuite, no_violations_gate, column_sum_gate
from emberlake.operators.quantiles import (
    histogram,
    observation_count,
    quantile,
    value_total,
    with_ranks,
)
from emberlake.plans.layer import Layer
from emberlake.sources.run_log import RESOLUTION_JOB, SUMMARY_JOB

SUMMARY_GRAIN = ("created_date", "service", "region", "severity")
SUMMARY_INPUTS = (*SUMMARY_GRAIN, "status", "incident_duration_minutes")
SUMMARY_COUNTS = ("incident_count", "resolved_count", "open_count")
SUMMARY_TOTALS = (*SUMMARY_COUNTS, "timed_count", "total_seconds")
SUMMARY_COLUMNS = (*SUMMARY_GRAIN, *SUMMARY_COUNTS, "avg_duration_minutes")

RESOLUTION_GRAIN = ("resolution_date", "service", "severity")
RESOLUTION_INPUTS = (
    "resolved_at",
    "service",
    "severity",
    "status",
    "incident_duration_minutes",
)
RESOLUTION_METRICS = (
    "avg_resolution_minutes",
    "median_resolution_minutes",
    "max_resolution_minutes",
)
RESOLUTION_COLUMNS = (
    *RESOLUTION_GRAIN,
    "resolved_incident_count",
    "duration_observation_count",
    *RESOLUTION_METRICS,
)


def _duration_in_seconds() -> Column:
    """Convert the Silver duration from minutes back to the original whole seconds."""
    return F.rint(F.col("incident_duration_minutes") * 60).cast("long")


def summary_aggregates() -> list[Column]:
    """Return the ``SUMMARY_TOTALS`` aggregates. Unlike a mean, they can be added and subtracted."""
    aggregates = (
        F.count("*"),
        F.count_if(F.col("status") == RESOLVED),
        F.count_if(F.col("status") == OPEN),
        F.count("incident_duration_minutes"),
        F.coalesce(F.sum(_duration_in_seconds()), F.lit(0)),
    )
    return [
        expr.alias(name) for name, expr in zip(SUMMARY_TOTALS, aggregates, strict=True)
    ]


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Replace ``total_seconds`` and ``timed_count`` with ``avg_duration_minutes``."""
    mean = mean_minutes(F.col("total_seconds"), F.col("timed_count"))
    return totals.withColumn("avg_duration_minutes", mean).drop(
        "total_seconds", "timed_count"
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Compute incident counts and mean duration by creation date, service, region and severity."""
    return with_mean_duration(silver.groupBy(*SUMMARY_GRAIN).agg(*summary_aggregates()))


def resolved_incidents(silver: DataFrame) -> DataFrame:
    """Filter to the incidents included in resolution metrics and add the UTC resolution date."""
    return silver.filter(has_resolution()).withColumn(
        "resolution_date", utc_date("resolved_at")
    )


def daily_resolution(silver: DataFrame) -> DataFrame:
    """Compute mean, exact median and max duration by resolution date, service and severity."""
    durations = histogram(
        resolved_incidents(silver), RESOLUTION_GRAIN, _duration_in_seconds()
    )
    return (
        with_ranks(durations, RESOLUTION_GRAIN)
        .groupBy(*RESOLUTION_GRAIN)
        .agg(
            F.sum("weight").alias("resolved_incident_count"),
            observation_count().alias("duration_observation_count"),
            mean_minutes(value_total(), observation_count()).alias(
                "avg_resolution_minutes"
            ),
            (quantile(0.5) / 60).alias("median_resolution_minutes"),
            (F.max("value") / 60).alias("max_resolution_minutes"),
        )
    )


def summary_gates(silver_count: int) -> GateSuite:
    """Build the four quality gates for the summary table, given the Silver row count."""
    total, resolved_count, open_count = map(F.col, SUMMARY_COUNTS)
    has_invalid_counts = any_of(
        [
            total <= 0,
            F.least(resolved_count, open_count) < 0,
            resolved_count + open_count != total,
        ]
    )
    gates = [
        column_sum_gate("total", "incident_count", silver_count),
        no_violations_gate("group_counts", has_invalid_counts),
    ]
    return GateSuite(SUMMARY_COLUMNS, gates, SUMMARY_GRAIN)


def resolution_gates(resolved_count: int) -> GateSuite:
    """Build the four quality gates for the resolution table, given the resolved Silver row count."""
    incident_count = F.col("resolved_incident_count")
    duration_count = F.col("duration_observation_count")
    violations = [incident_count <= 0, ~duration_count.between(0, incident_count)]
    for metric in map(F.col, RESOLUTION_METRICS):
        violations += [metric < 0, metric.isNull() != (duration_count == 0)]
    gates = [
        column_sum_gate("total", "resolved_incident_count", resolved_count),
        no_violations_gate("metrics", any_of(violations)),
    ]
    return GateSuite(RESOLUTION_COLUMNS, gates, RESOLUTION_GRAIN)


SUMMARY = Layer(
    SUMMARY_JOB,
    daily_summary,
    lambda silver, row_count: summary_gates(row_count),
    gate_after_write=True,
)
RESOLUTION = Layer(
    RESOLUTION_JOB,
    daily_resolution,
    lambda silver, row_count: resolution_gates(resolved_incidents(silver).count()),
    gate_after_write=True,
)
