"""Reliability reports on the valid incidents in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import (
    causes,
    freshness,
    outages,
    resolution,
    spread,
    volume,
    workload,
)
from emberlake.analytics.repeats import find_duplicate_reports
from emberlake.history.states import union_states, get_latest_states, valid_batch_rows
from emberlake.tables import InputTables


def _load_silver(spark: SparkSession, input_dir: str) -> DataFrame:
    return InputTables(spark, input_dir).enriched_incidents()


def summary_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and mean duration by month, service and region, with subtotals."""
    return volume.monthly_rollup(_load_silver(spark, input_dir))


def incident_spike_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return days when a service's incident count spiked above its trailing four-week baseline."""
    return volume.detect_spike_days(_load_silver(spark, input_dir))


def time_between_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean, median and maximum time between incidents for each service."""
    return volume.compute_interarrival_stats(_load_silver(spark, input_dir))


def resolution_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact median and tail resolution times over the full history."""
    return resolution.compute_percentiles(_load_silver(spark, input_dir))


def approx_resolution_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily and monthly resolution time statistics with an approximate median."""
    return resolution.approximate_resolution_stats(_load_silver(spark, input_dir))


def rolling_resolution_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each service's rolling 7-day mean time to resolve with the prior 7 days."""
    return resolution.weekly_trend(_load_silver(spark, input_dir))


def resolution_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the probability of being unresolved at each horizon, including open incidents."""
    return resolution.estimate_survival(_load_silver(spark, input_dir))


def top_impact_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five highest-impact resolved incidents per service and month."""
    return resolution.get_costliest_incidents(_load_silver(spark, input_dir))


def open_backlog_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each service's end-of-day backlog for days when an incident opened or closed."""
    return workload.daily_backlog(_load_silver(spark, input_dir))


def open_incident_aging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize incidents still open after applying all batches, by team, severity and age."""
    tables = InputTables(spark, input_dir)
    updates = valid_batch_rows(tables.batch_rows(), tables.deliveries())
    return workload.open_by_age(
        get_latest_states(union_states(tables.valid_incidents(), updates))
    )


def team_peak_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the peak number of concurrent incidents per team and day."""
    return workload.peak_load(_load_silver(spark, input_dir))


def service_outage_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the continuous outage periods for each service and region."""
    return outages.outage_periods(_load_silver(spark, input_dir))


def service_availability_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return downtime and availability per service and region for each day with an outage."""
    return outages.daily_availability(service_outage_periods(spark, input_dir))


def ingestion_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ingestion lag statistics by source and day."""
    return freshness.lag_by_source(InputTables(spark, input_dir).valid_incidents())


def root_cause_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each category's root causes by frequency, with cumulative share and total duration."""
    return causes.rank_causes(_load_silver(spark, input_dir))


def approx_frequent_root_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate which root causes account for at least 1% of each severity's incidents."""
    return causes.find_frequent_causes(_load_silver(spark, input_dir))


def recurring_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return incidents whose cause recurred within a week of a fix, along with that fix."""
    return causes.find_recurrences(_load_silver(spark, input_dir))


def repeat_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate reports of the same event filed under a new incident ID."""
    return find_duplicate_reports(_load_silver(spark, input_dir))


def incident_cascades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group incidents into cascades linked by shared services and causes within a region."""
    return spread.assign_cascades(_load_silver(spark, input_dir))


def follow_up_roots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the root of each incident's follow-up chain."""
    return spread.trace_follow_up_chains(_load_silver(spark, input_dir))


def upstream_blame_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each service by the incidents attributed to it, directly or transitively."""
    return spread.rank_services_by_blame(_load_silver(spark, input_dir))


def service_cofailure_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of services that repeatedly fail together."""
    return spread.find_cofailing_services(_load_silver(spark, input_dir))
