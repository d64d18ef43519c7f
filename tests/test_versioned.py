"""Tests for publishing table versions. The corrupt publication records are synthetic."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberlake.sources.names import UnsafeNameError
from emberlake.sources.storage import Folder
from emberlake.sources.versioned import (
    AuditError,
    CorruptTableError,
    WriteConflictError,
    NotPublishedError,
    VersionedTable,
    VersionExistsError,
)
from tests.support import executed_plan, fail_with, rows


@pytest.fixture
def numbers(spark, tmp_path) -> VersionedTable:
    """Return a table with one published version, ``first``, containing two rows."""
    table = VersionedTable(spark, tmp_path / "numbers")
    table.publish(spark.range(2), version_id="first")
    return table


def list_stored_versions(table: VersionedTable) -> list[str]:
    """List all entries in the versions directory, including hidden staging directories."""
    return sorted(entry.name for entry in Path(table.path, "versions").iterdir())


def test_read_raises_before_first_publish(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "new")
    table.stage(spark.range(1))
    assert table.latest() is None
    with pytest.raises(NotPublishedError):
        table.read()


def test_reads_latest_version_and_retains_history(spark, numbers):
    numbers.publish(spark.range(5, 6))
    numbers.publish(spark.range(0))
    reader = VersionedTable(spark, numbers.path)
    assert reader.read().columns == ["id"]
    assert [rows(reader.read(p)) for p in reader.publications()] == [
        [(0,), (1,)],
        [(5,)],
        [],
    ]


def test_partitioned_version_round_trips_and_supports_pruning(spark, numbers):
    dated_df = spark.range(6).selectExpr(
        "date_from_unix_date(int(nullif(id % 3, 2))) AS day", "id"
    )
    numbers.publish(dated_df, partition_by=["day"])
    assert rows(numbers.read()) == rows(dated_df)
    single_day_df = numbers.read().filter("day = '1970-01-02'")
    assert "PartitionFilters: [isnotnull(day" in executed_plan(single_day_df)
    numbers.publish(dated_df.limit(0), partition_by=["day"])
    assert numbers.read().isEmpty()


@pytest.mark.parametrize(
    ("checks", "error"),
    [
        ({"expected_rows": 4}, AuditError),
        ({"audit": fail_with(ValueError("unfit"))}, ValueError),
        ({"version_id": "first"}, VersionExistsError),
        ({"version_id": "../first"}, UnsafeNameError),
    ],
)
def test_rejected_publish_leaves_table_unchanged(spark, numbers, checks, error):
    with pytest.raises(error):
        numbers.publish(spark.range(3), **checks)
    assert numbers.read().count() == 2
    assert list_stored_versions(numbers) == ["first"]


def test_failed_write_leaves_no_partial_version(spark, numbers):
    with pytest.raises(Exception, match="broken row"):
        numbers.publish(spark.range(1).filter(F.raise_error("broken row").isNull()))
    assert list_stored_versions(numbers) == ["first"]


def test_adopt_validates_row_count_of_staged_files(spark, numbers):
    staging_path = f"{numbers.path}/_draft"
    source_df = spark.range(3)
    source_df.write.parquet(staging_path)
    with pytest.raises(AuditError):
        numbers.adopt(staging_path, source_df.schema, expected_rows=4)
    assert list_stored_versions(numbers) == ["first"]
    assert (
        numbers.read(
            numbers.adopt(staging_path, source_df.schema, expected_rows=3)
        ).count()
        == 3
    )


def test_failed_commit_leaves_validated_version_unpublished(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(Folder, "write_text", fail_with(OSError("disk full")))
    with pytest.raises(OSError, match="disk full"):
        numbers.publish(spark.range(3), version_id="second")
    assert numbers.read().count() == 2
    assert list_stored_versions(numbers) == ["first", "second"]


def test_stale_writer_raises_write_conflict(spark, numbers):
    base_version = numbers.current()
    staged_version = numbers.stage(spark.range(3))
    numbers.publish(spark.range(4))
    with pytest.raises(WriteConflictError):
        numbers.switch_to(staged_version, base_version)
    assert numbers.read().count() == 4


@pytest.mark.parametrize(
    "damage",
    [
        {"version_id": "../../elsewhere"},
        {"version_id": "missing"},
        {"lineage": {"contained": "week_1"}},
        {"lineage": {"recorded": [7]}},
        {"unknown": 1},
        "{not json",
        "[]",
    ],
)
def test_corrupt_publication_record_raises_instead_of_reading_as_empty(numbers, damage):
    text = (
        damage
        if isinstance(damage, str)
        else json.dumps(asdict(numbers.current()) | damage)
    )
    Path(numbers.path, "publications", "000000000002.json").write_text(text)
    with pytest.raises(CorruptTableError):
        numbers.read()
