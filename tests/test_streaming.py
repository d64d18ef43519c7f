"""Tests for streaming jobs covering restarts, crash recovery and late-arriving data."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from emberlake.incidents import KEY, SCHEMA
from emberlake.plans.batches import BatchIngest
from emberlake.streaming.inbox import Inbox
from emberlake.streaming.ingest import InboxIngest
from emberlake.streaming.job import StreamJob
from emberlake.streaming.records import (
    HourlyCountsJob,
    RejectRateAlertsJob,
    RuleRoutingJob,
)
from emberlake.streaming.stores import ChangeLog
from emberlake.streaming.storms import IncidentStormsJob
from emberlake.streaming.updates import IncrementalSummaryJob, StatusTransitionsJob
from tests.support import (
    at,
    make_incident,
    make_open_incident,
    rows,
    table,
    write_csv,
    write_parquet,
)


class StreamingJobHarness:
    """Writes test input to a source directory and creates a new job instance for each run."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self._numbers = count()
        self.inbox = Inbox(spark, root / "source")

    def send(self, *records: dict) -> None:
        path = self.root / "source" / f"{next(self._numbers)}.parquet"
        write_parquet(path, list(records), SCHEMA.struct())

    def deliver(self, batch_id: str, *records: dict, csv: bool = False) -> None:
        """Submit a batch to the inbox with one file per record."""
        upload_dir = self.root / f"upload-{next(self._numbers)}"
        upload_dir.mkdir()
        for index, record in enumerate(records):
            if csv:
                write_csv(upload_dir / f"{index}.csv", record)
            else:
                write_parquet(
                    upload_dir / f"{index}.parquet", [record], SCHEMA.struct()
                )
        self.inbox.receive(batch_id, str(upload_dir))

    def run(self, job_factory) -> StreamJob:
        job = job_factory(self.spark, self.root / "source", self.root / "target")
        job.catch_up()
        return job

    def crash_after_storing(self, job_class) -> None:
        """Fail a job after it writes a micro-batch but before Spark commits the checkpoint."""

        class CrashingJob(job_class):
            def store(self, batch_df, micro_batch_id):
                super().store(batch_df, micro_batch_id)
                raise OSError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            self.run(CrashingJob)


@pytest.fixture
def feed(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_records_are_routed_exactly_once_despite_redelivery_and_crash(feed):
    valid_record = make_incident(1)
    invalid_record = make_incident(2, created_at=None)
    feed.send(valid_record, valid_record, invalid_record)
    feed.crash_after_storing(RuleRoutingJob)
    feed.send(valid_record, invalid_record, make_incident(1, affected_users=11))
    assert rows(
        feed.run(RuleRoutingJob).result(), KEY, "destination", "quality_issues"
    ) == [
        ("INC-1", "accepted", ""),
        ("INC-1", "accepted", ""),
        ("INC-2", "quarantine", "created_at_not_null"),
    ]


def test_late_record_is_counted_in_its_event_time_window(feed):
    feed.send(make_incident(1), make_open_incident(2, created_at=at(days=365)))
    feed.crash_after_storing(HourlyCountsJob)
    feed.send(
        make_incident(1), make_open_incident(3, created_at=at(59), affected_users=None)
    )
    counts_df = feed.run(HourlyCountsJob).result()
    expected = [(at(0), 2, 10), (at(days=365), 1, 10)]
    assert rows(counts_df, "hour_start", "report_count", "affected_users") == expected


def test_alert_clears_when_reject_rate_drops(feed):
    feed.send(make_incident(0, status="?"), *[make_incident(1)] * 6)
    assert rows(feed.run(RejectRateAlertsJob).result(), "total_records") == [(7,)] * 4
    feed.send(make_incident(1))
    assert feed.run(RejectRateAlertsJob).result().isEmpty()


def test_late_record_merges_two_sessions_into_one_storm(feed):
    feed.send(
        *[make_open_incident(n, created_at=at(n)) for n in (0, 1, 2, 32, 33, 34, 300)]
    )
    assert rows(feed.run(IncidentStormsJob).result(), "incident_count") == [(3,), (3,)]
    feed.send(make_open_incident(0, created_at=at(17), severity="SEV1"))
    feed.crash_after_storing(IncidentStormsJob)
    assert rows(feed.run(IncidentStormsJob).result()) == [
        ("billing", at(0), at(34), 6, 1)
    ]


def test_incremental_summary_retracts_previous_state_exactly_once(feed):
    feed.deliver("one", make_open_incident(1), make_incident(2, service="mail"))
    feed.run(IncrementalSummaryJob)
    feed.deliver("two", make_incident(1, service="mail", resolved_at=at(90)))
    feed.deliver("one", make_incident(3))
    feed.crash_after_storing(IncrementalSummaryJob)
    summary_df = feed.run(IncrementalSummaryJob).result()
    assert [row[1:] for row in rows(summary_df)] == [
        ("mail", "north", "SEV2", 2, 2, 0, 60.0)
    ]


def test_transition_state_persists_across_restarts(feed):
    feed.deliver("one", make_open_incident(1))
    feed.run(StatusTransitionsJob)
    feed.deliver("two", make_incident(1, severity="SEV1"))
    feed.deliver("doubled", make_open_incident(1), make_open_incident(1))
    feed.deliver("three", make_open_incident(1, severity=None))
    feed.crash_after_storing(StatusTransitionsJob)
    events_df = feed.run(StatusTransitionsJob).result()
    assert rows(events_df, "previous_batch_id", "batch_id", "transition") == [
        ("one", "two", "escalated"),
        ("one", "two", "resolved"),
        ("two", "three", "reopened"),
    ]


@pytest.mark.parametrize(
    "job_class", [IncrementalSummaryJob, StatusTransitionsJob, IncidentStormsJob]
)
def test_single_row_batch_updates_only_affected_state(spark, feed, job_class):
    history = [make_open_incident(n, created_at=at(days=n)) for n in range(300)]
    for batch_id, records in {"history": history, "news": [make_incident(0)]}.items():
        if job_class is IncidentStormsJob:
            feed.send(*records)
        else:
            write_parquet(
                feed.root / batch_id / "rows.parquet", records, SCHEMA.struct()
            )
            feed.inbox.receive(batch_id, str(feed.root / batch_id))
        queries = job_class(
            spark, feed.root / "source", feed.root / "target"
        ).catch_up()
        # Corrupt the existing output so that the job fails if it tries to rescan it.
        for output_file in (feed.root / "target").rglob("*.parquet"):
            output_file.write_text("spoilt for the test")
    progress_reports = [query.lastProgress for query in queries]
    state_operators = [
        op for progress in progress_reports for op in progress.stateOperators
    ]
    assert 0 < max(op.numRowsUpdated for op in state_operators) <= 2
    assert max(progress.numInputRows for progress in progress_reports) <= 2


def test_inbox_batches_are_applied_once_and_in_arrival_order(spark, feed, lake):
    def make_job(spark, source, target):
        return InboxIngest(
            BatchIngest(spark, lake.bronze, lake.batch_quarantine), source, target
        )

    feed.deliver("z", make_incident(1), make_incident(2), make_incident(2), csv=True)
    feed.deliver("hollow", csv=True)
    feed.run(make_job)
    feed.deliver("hollow", make_incident(3), csv=True)
    feed.deliver("../up", make_incident(4), csv=True)
    feed.deliver("a", make_incident(1, affected_users=99), csv=True)
    ingestor = feed.run(make_job).ingest
    assert ingestor.bronze.current().lineage.contained == ["z", "hollow", "a"]
    assert rows(ingestor.current_rows(), KEY, "affected_users") == [("INC-1", 99)]
    assert rows(ingestor.rejected_rows(), "batch_id", KEY) == [("z", "INC-2")] * 2


def test_change_log_reads_from_latest_snapshot(spark, tmp_path):
    change_log = ChangeLog(
        spark, tmp_path / "log", "key string, value int", keys=["key"]
    )
    change_log.snapshot_every = 2
    assert change_log.read().isEmpty()
    for micro_batch_id, key in enumerate(["a", None, "b", "a", None]):
        change_log.write(
            micro_batch_id,
            table(spark, [(key, micro_batch_id)], "key string, value int"),
        )
    assert rows(change_log.read()) == [(None, 4), ("a", 3), ("b", 2)]
    scanned_dirs = {
        tuple(file.split("/")[-3:-1]) for file in change_log.read().inputFiles()
    }
    assert scanned_dirs == {
        ("snapshots", "micro_batch=3"),
        ("changes", "micro_batch=4"),
    }
