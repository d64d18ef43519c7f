"""Reports on the archived run logs in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.runs import reports
from emberlake.runs.cycles import summarize_refresh_cycles
from emberlake.sources.run_log import parse_log_lines
from emberlake.tables import InputTables


def run_log_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse log lines into typed records and flag corrupt lines."""
    return parse_log_lines(InputTables(spark, input_dir).run_log_lines())


def _load_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.deduplicate_runs(run_log_scan(spark, input_dir))


def latest_run_per_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest run and last published version for each site and job."""
    return reports.get_latest_runs(_load_runs(spark, input_dir))


def run_health_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize run outcomes, duration and the most frequent error by day and job."""
    return reports.summarize_daily_health(_load_runs(spark, input_dir))


def run_failure_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of unsuccessful runs that left a published table stale."""
    return reports.find_failure_streaks(_load_runs(spark, input_dir))


def run_count_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each Gold run's input row count with the preceding Silver run's output."""
    return reports.reconcile_run_counts(_load_runs(spark, input_dir))


def refresh_cycle_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each site's hourly refresh cycles for completion, failures and missing run records."""
    return summarize_refresh_cycles(_load_runs(spark, input_dir))
