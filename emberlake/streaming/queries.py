"""Queries that replay input tables through the streaming jobs, with one stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.incidents import SCHEMA
from emberlake.plans.batches import BatchIngest
from emberlake.plans.lake import Lake
from emberlake.sources.line_archive import restore_files, restored_format
from emberlake.streaming.ingest import InboxIngest
from emberlake.streaming.records import (
    HourlyCountsJob,
    RejectRateAlertsJob,
    RuleRoutingJob,
)
from emberlake.streaming.replay import (
    JobFactory,
    replay_deliveries,
    replay_records,
    write_partitioned_parquet,
)
from emberlake.streaming.storms import IncidentStormsJob
from emberlake.streaming.updates import IncrementalSummaryJob, StatusTransitionsJob
from emberlake.tables import InputTables


def stream_row_rule_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct streamed record with its destination sink and validation issues."""
    return replay_records(InputTables(spark, input_dir).raw_incidents(), RuleRoutingJob)


def stream_hourly_incident_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate reports and affected users by hour, service and severity, including late data."""
    return replay_records(
        InputTables(spark, input_dir).raw_incidents(), HourlyCountsJob
    )


def stream_reject_rate_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 24-hour sliding windows in which a source's reject rate exceeds 1/8."""
    return replay_records(
        InputTables(spark, input_dir).raw_incidents(), RejectRateAlertsJob
    )


def stream_incident_storms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-service sessions of at least three incidents, using a 15-minute inactivity gap."""
    return replay_records(
        InputTables(spark, input_dir).raw_incidents(), IncidentStormsJob
    )


def _replay_batch_rows(
    spark: SparkSession, input_dir: str, job_factory: JobFactory
) -> DataFrame:
    tables = InputTables(spark, input_dir)
    staging_dir = write_partitioned_parquet(tables.batch_rows(), "delivery_id")
    return replay_deliveries(spark, staging_dir, tables.deliveries(), job_factory)


def stream_gold_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily summary computed from each incident's latest streamed state."""
    return _replay_batch_rows(spark, input_dir, IncrementalSummaryJob)


def stream_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the streamed updates that resolved, reopened, escalated or downgraded an incident."""
    return _replay_batch_rows(spark, input_dir, StatusTransitionsJob)


def _make_archived_csv_ingest_job(
    spark: SparkSession, source: str, target: str
) -> InboxIngest:
    lake = Lake.at(target)
    csv_format = restored_format(SCHEMA)
    ingestor = BatchIngest(
        spark, lake.bronze, lake.batch_quarantine, csv_format, stamp_batch_id=True
    )
    return InboxIngest(ingestor, source, target)


def stream_batch_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the CSV deliveries into Bronze and return its rows with their source batch ids."""
    tables = InputTables(spark, input_dir)
    staging_dir = restore_files(tables.batch_lines(), by="delivery_id")
    return replay_deliveries(
        spark, staging_dir, tables.deliveries(), _make_archived_csv_ingest_job
    )
