"""Tests for the command-line interface."""

import json

import pytest

from emberlake.cli import main
from emberlake.incidents import INCIDENT_CSV
from emberlake.streaming.inbox import Inbox
from tests.support import make_extract_with_defects, make_incident, write_csv


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON."""

    def run_command(*args) -> tuple[int, dict]:
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


def test_refresh_builds_both_gold_tables_from_extract(spark, run, tmp_path):
    INCIDENT_CSV.write(make_extract_with_defects(spark), tmp_path / "raw")
    exit_code, tasks = run("refresh", tmp_path / "raw", "--lake", tmp_path / "lake")
    assert exit_code == 0
    assert [task["input_records"] for task in tasks.values()] == [100, 92, 92, 92]
    _, preview = run("show", "gold_summary", "--lake", tmp_path / "lake")
    dates = [row["created_date"] for row in preview["first_rows"]]
    assert preview["records"] == tasks["gold_summary"]["output_records"]
    assert len(dates) == 10
    assert dates == sorted(dates)


def test_each_layer_can_run_separately(run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    assert run("build", "silver", *lake_args)[0] == 1
    extract_path = write_csv(
        tmp_path / "extract.csv", make_incident(1), make_incident(2, status="resolved")
    )
    assert run("load", extract_path, *lake_args)[1]["bronze"]["output_records"] == 1
    assert run("repair", *lake_args) == (0, {"recovered": 1, "still_rejected": 0})
    assert run("build", "silver", *lake_args)[1]["silver"]["output_records"] == 2


def test_ingest_loads_rules_file_and_fails_only_for_unsafe_batch_id(run, tmp_path):
    rules_path = tmp_path / "rules.yaml"
    rules_path.write_text(
        "rules: [{id: owned, check: not_null, column: resolver_team}]"
    )
    batch_path = write_csv(
        tmp_path / "batch.csv", make_incident(1), make_incident(2, resolver_team=None)
    )
    results = [
        run(
            "ingest",
            batch_id,
            batch_path,
            "--lake",
            tmp_path / "lake",
            "--rules",
            rules_path,
        )
        for batch_id in ("one", "one", "../two")
    ]
    assert [
        (exit_code, output["status"], output["quarantined_records"])
        for exit_code, output in results
    ] == [
        (0, "processed", 1),
        (0, "skipped", None),
        (1, "refused", None),
    ]


def test_load_reports_rejects_path_and_batches_can_be_reapplied(spark, run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    for number in (3, 4):
        run(
            "ingest",
            f"b{number}",
            write_csv(tmp_path / f"{number}.csv", make_incident(number)),
            *lake_args,
        )
    extract_path = write_csv(
        tmp_path / "extract.csv", make_incident(1), make_incident(2, status="?")
    )
    result = run("load", extract_path, *lake_args)[1]["bronze"]
    assert (
        result["rejected_records"]
        == spark.read.parquet(result["rejects_path"]).count()
        == 1
    )
    assert run("reapply", *lake_args)[1]["batch_ids"] == ["b3", "b4"]
    assert run("withdraw", "b3", *lake_args) == (
        0,
        {"withdrawn": True, "published_records": 2},
    )
    assert run("catch-up", *lake_args)[1]["silver"]["output_records"] == 2
    assert run("catch-up", *lake_args)[0] == 0


def test_watch_ingests_available_batches(spark, run, tmp_path):
    write_csv(tmp_path / "upload" / "a.csv", make_incident(1), make_incident(2))
    Inbox(spark, tmp_path / "inbox").receive("one", str(tmp_path / "upload"))
    path_args = ("--lake", tmp_path / "lake", "--state", tmp_path / "state")
    assert run("watch", tmp_path / "inbox", *path_args) == (0, {"published_records": 2})


def test_report_is_written_as_parquet(spark, run, awkward, tmp_path):
    assert run("report", "rule_violation_counts", awkward, tmp_path / "out")[0] == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 13
