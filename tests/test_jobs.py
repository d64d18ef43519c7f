"""Tests for the full load, derived layers, run log and repair job."""

import logging
from pathlib import Path

import pytest

from emberlake.incidents import KEY
from emberlake.operators.rules import ISSUES
from emberlake.plans.bronze import load_extract, load_rows
from emberlake.plans.layer import JobError
from emberlake.plans.refresh import (
    ingest_and_refresh,
    get_published_row_count,
    refresh_all,
)
from emberlake.plans.repair import reload_repaired
from emberlake.plans.silver import SILVER
from emberlake.sources.run_log import Run, RunLog
from emberlake.sources.versioned import VersionedTable
from tests.support import (
    make_incident,
    incidents,
    make_open_incident,
    records,
    rows,
    write_csv,
)


def statuses(runs: dict[str, Run]) -> list[str]:
    assert list(runs) == ["bronze", "silver", "gold_summary", "gold_resolution"]
    return [run.status for run in runs.values()]


def test_full_load_validates_across_files_and_replaces_both_tables(
    spark, lake, tmp_path
):
    write_csv(tmp_path / "first" / "a.csv", make_incident(1), make_incident(2))
    write_csv(tmp_path / "first" / "b.csv", make_incident(2))
    report = load_extract(spark, tmp_path / "first", lake.bronze, lake.quarantine)
    assert (report.total_records, report.valid_records, report.invalid_records) == (
        3,
        1,
        2,
    )
    assert rows(report.rejected) == [("INC-2", ["incident_id_unique"])] * 2

    load_extract(
        spark,
        write_csv(tmp_path / "next.csv", make_incident(7)),
        lake.bronze,
        lake.quarantine,
    )
    assert rows(VersionedTable(spark, lake.bronze).read(), KEY) == [("INC-7",)]
    assert VersionedTable(spark, lake.quarantine).read().isEmpty()
    assert rows(spark.read.parquet(report.published_path)) == rows(
        incidents(spark, make_incident(1))
    )
    assert {entry.name for entry in Path(lake.bronze).iterdir()} == {
        "publications",
        "versions",
    }


def test_layer_without_a_source_fails_and_is_logged(spark, lake):
    with pytest.raises(JobError) as exc_info:
        SILVER.build(spark, lake.bronze, lake.silver, lake.run_log)
    assert not exc_info.value.refused
    (run,) = records(RunLog(spark, lake.run_log).read())
    assert (run["job_name"], run["status"]) == ("build_silver", "FAILED")
    assert run["input_records"] is None
    assert run["error_message"].startswith("NotPublishedError: ")
    assert run["started_at"] <= run["finished_at"]


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        (make_incident(1), ["SUCCESS", "SUCCESS", "SUCCESS", "SUCCESS"]),
        (make_open_incident(1), ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED"]),
        (
            make_incident(1, resolved_at=None),
            ["SUCCESS", "FAILED", "SKIPPED", "SKIPPED"],
        ),
        (None, ["FAILED", "SKIPPED", "SKIPPED", "SKIPPED"]),
    ],
)
def test_failed_task_publishes_nothing_and_skips_downstream(
    spark, lake, tmp_path, record, expected
):
    path = tmp_path / "extract.csv"
    if record:
        write_csv(path, record)
    assert statuses(refresh_all(spark, str(path), lake)) == expected
    paths = (lake.bronze, lake.silver, lake.summary, lake.resolution)
    row_counts = [get_published_row_count(spark, path) for path in paths]
    assert row_counts == [1 if status == "SUCCESS" else None for status in expected]
    run_log_df = RunLog(spark, lake.run_log).read()
    assert rows(run_log_df, "status") == sorted(
        (s,) for s in expected if s != "SKIPPED"
    )


def test_last_good_tables_stay_published_until_a_batch_fixes_the_gate_failure(
    spark, lake
):
    def ingest_batch(batch_id: str, *batch: dict):
        return ingest_and_refresh(lake, batch_id, incidents(spark, *batch))

    assert ingest_batch("good", make_incident(1))[1:] == (1, 0, True, 1, 1, 1)
    assert ingest_batch("blocking", make_incident(2, severity=None))[1:] == (
        2,
        1,
        False,
        1,
        1,
        1,
    )
    assert ingest_batch("blocking", make_incident(2)) is None
    assert ingest_batch("mending", make_incident(2, severity="SEV1"))[1:] == (
        2,
        0,
        True,
        2,
        2,
        2,
    )


def test_run_log_write_failure_does_not_mask_job_outcome(spark, tmp_path, caplog):
    Path(tmp_path, "taken").write_text("a file where the log folder should be")
    log = RunLog(spark, tmp_path / "taken")
    with caplog.at_level(logging.WARNING, "emberlake"):
        with log.recording(Run("works")) as run:
            run.output_records = 1
        with pytest.raises(KeyError), log.recording(Run("breaks")):
            raise KeyError("its own error")
    assert run.status == "SUCCESS"
    assert sum("was not logged" in message for message in caplog.messages) == 2


def test_interrupted_run_is_logged_as_running(spark, lake):
    log = RunLog(spark, lake.run_log)
    assert log.read().isEmpty()
    with pytest.raises(SystemExit), log.recording(Run("stopped")):
        raise SystemExit
    assert rows(log.read(), "corrupt", "status", "finished_at") == [
        (False, "RUNNING", None)
    ]


def test_repair_moves_recovered_rows_to_bronze_and_is_idempotent(spark, lake):
    raw_df = incidents(
        spark,
        make_incident(1),
        make_incident(2, severity=" sev2"),
        *[make_incident(3), make_incident(3, status="resolved")],
        *[make_incident(4), make_incident(4, affected_users=11)],
    )
    load_rows(raw_df, lake.bronze, lake.quarantine)
    for _ in range(2):
        reload_repaired(spark, lake.bronze, lake.quarantine)
        bronze_df = VersionedTable(spark, lake.bronze).read()
        quarantine_df = VersionedTable(spark, lake.quarantine).read()
        assert rows(bronze_df) == rows(
            incidents(spark, make_incident(1), make_incident(2), make_incident(3))
        )
        assert (
            rows(quarantine_df, KEY, ISSUES) == [("INC-4", ["incident_id_unique"])] * 2
        )
