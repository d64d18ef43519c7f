"""Tests for incremental ingestion: ordering, replays, quarantine and recovery."""

from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.operators.rules import ISSUES, RuleSet
from emberlake.plans.batches import PROCESSED, REFUSED, SKIPPED, BatchIngest
from emberlake.sources.batch_store import BatchStore
from emberlake.sources.deliveries import (
    Delivery,
    select_applied_deliveries,
    sort_deliveries_by_arrival,
)
from emberlake.sources.versioned import CorruptTableError, VersionedTable
from tests.support import (
    at,
    fail_with,
    make_incident,
    incidents,
    rows,
    table,
    write_csv,
)


@pytest.fixture
def ingest(spark, lake) -> BatchIngest:
    return BatchIngest(spark, lake.bronze, lake.batch_quarantine)


def test_batches_upsert_valid_rows_and_quarantine_invalid_rows(ingest, tmp_path):
    batches = {
        "001": [make_incident(1), make_incident(2)],
        "002": [
            make_incident(1, severity="SEV4", ingested_at=at(-5)),
            make_incident(3),
        ],
        "003": [make_incident(4), make_incident(2, severity="SEV0")],
    }
    results = [
        ingest.ingest_files(
            batch_id, write_csv(tmp_path / f"{batch_id}.csv", *records)
        )[1:5]
        for batch_id, records in batches.items()
    ]
    assert results == [(PROCESSED, 2, 0, 2), (PROCESSED, 2, 0, 3), (PROCESSED, 1, 1, 4)]
    severities = rows(ingest.current_rows(), KEY, "severity")
    assert severities[:2] == [("INC-1", "SEV4"), ("INC-2", "SEV2")]
    assert rows(ingest.rejected_rows(), "batch_id", KEY, ISSUES) == [
        ("003", "INC-2", ["severity_valid"])
    ]


def test_replay_is_skipped_without_being_read(spark, ingest, lake):
    ingest.ingest_rows("one", incidents(spark, make_incident(1)))
    assert ingest.ingest_files("one", "/no/such/file.csv").status == SKIPPED
    assert len(ingest.bronze.publications()) == 1
    assert not Path(lake.batch_quarantine).exists()
    assert ingest.rejected_rows().isEmpty()


@pytest.mark.parametrize(
    "batch_id", ["", "../up", "a/b", "_hidden", "a b", "a\n", "é", None]
)
def test_unsafe_batch_id_is_refused_before_any_write(spark, ingest, lake, batch_id):
    assert (
        ingest.ingest_rows(batch_id, incidents(spark, make_incident(1))).status
        == REFUSED
    )
    assert not Path(lake.bronze).parent.exists()


def test_empty_and_all_invalid_batches_are_published_and_recorded(spark, ingest):
    assert ingest.ingest_rows(
        "bad", incidents(spark, make_incident(1), make_incident(1))
    )[2:5] == (0, 2, 0)
    assert ingest.ingest_rows("none", incidents(spark))[2:5] == (0, 0, 0)
    assert ingest.bronze.current().lineage.contained == ["bad", "none"]


def test_duplicate_ids_are_rejected_even_with_empty_rule_set(spark, lake):
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine, rules=RuleSet([]))
    batch_df = incidents(
        spark, make_incident(1), make_incident(1), make_incident(2, severity="SEV0")
    )
    assert ingestor.ingest_rows("one", batch_df)[2:5] == (1, 2, 1)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(BatchStore, "write"), (VersionedTable, "stage"), (VersionedTable, "switch_to")],
)
def test_retry_after_failed_step_adds_no_duplicates(
    spark, ingest, lake, monkeypatch, owner, step
):
    ingest.ingest_rows(
        "one", incidents(spark, make_incident(1), make_incident(8, status="?"))
    )
    batch_df = incidents(spark, make_incident(2), make_incident(9, status="?"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(owner, step, fail_with(OSError("lost")))
        ingest.ingest_rows("two", batch_df)
    assert ingest.bronze.current().lineage.contained == ["one"]
    assert rows(ingest.current_rows(), KEY) == [("INC-1",)]

    restarted = BatchIngest(spark, lake.bronze, lake.batch_quarantine)
    assert restarted.ingest_rows("two", batch_df).status == PROCESSED
    assert rows(restarted.current_rows(), KEY) == [("INC-1",), ("INC-2",)]
    assert rows(restarted.rejected_rows(), "batch_id", KEY) == [
        ("one", "INC-8"),
        ("two", "INC-9"),
    ]


def test_corrupt_publication_record_stops_ingestion(spark, ingest, lake):
    # Simulate a truncated publication record.
    record_path = Path(lake.bronze, "publications", "000000000001.json")
    record_path.parent.mkdir(parents=True)
    record_path.write_text('{"version_id": ')
    with pytest.raises(CorruptTableError):
        ingest.ingest_rows("one", incidents(spark, make_incident(1)))


def test_first_delivery_per_safe_batch_id_is_applied_in_arrival_order(spark):
    deliveries_df = table(
        spark,
        [
            (1, "b", at(9)),
            (3, "a", at(5)),
            (2, "a", at(5)),
            (4, "c d", at(0)),
            (5, "A", at(7)),
        ],
        "delivery_id long, batch_id string, arrived_at timestamp",
    )
    assert [
        d.delivery_id
        for d in select_applied_deliveries(sort_deliveries_by_arrival(deliveries_df))
    ] == [2, 5, 1]


def test_backlog_matches_sequential_ingestion_but_rewrites_bronze_once(
    spark, ingest, tmp_path
):
    records_by_delivery = {
        Delivery(1, "known"): [make_incident(1, status="?")],
        Delivery(2, "007"): [
            make_incident(1),
            make_incident(2),
            make_incident(3),
            make_incident(3),
        ],
        Delivery(3, "hollow"): [],
        Delivery(4, "007"): [make_incident(4)],
        Delivery(5, "last"): [
            make_incident(1, root_cause=None),
            make_incident(2, status="?"),
            make_incident(3),
        ],
    }
    bulk_ingestor = BatchIngest(spark, tmp_path / "bronze", tmp_path / "quarantine")
    for ingestor in (ingest, bulk_ingestor):
        ingestor.ingest_rows(
            "known", incidents(spark, make_incident(2, service="old"), make_incident(9))
        )
    batch_dfs = []
    for delivery, records in records_by_delivery.items():
        batch_df = incidents(spark, *records)
        ingest.ingest_rows(delivery.batch_id, batch_df)
        batch_dfs.append(
            batch_df.withColumn("delivery_id", F.lit(delivery.delivery_id))
        )
    backlog_df = reduce(DataFrame.union, batch_dfs)

    result = bulk_ingestor.ingest_deliveries(list(records_by_delivery), backlog_df)
    assert (result.total_records, result.valid_records, result.invalid_records) == (
        7,
        4,
        3,
    )
    assert (
        bulk_ingestor.ingest_deliveries(list(records_by_delivery), backlog_df) is None
    )
    assert len(bulk_ingestor.bronze.publications()) == 2
    assert bulk_ingestor.bronze.current().lineage.contained == [
        "known",
        "007",
        "hollow",
        "last",
    ]
    assert bulk_ingestor.bronze.current().lineage == ingest.bronze.current().lineage
    assert rows(bulk_ingestor.current_rows()) == rows(ingest.current_rows())
    assert rows(bulk_ingestor.rejected_rows()) == rows(ingest.rejected_rows())


def test_bronze_write_attempts_are_logged(spark, lake, monkeypatch):
    ingest = BatchIngest(
        spark, lake.bronze, lake.batch_quarantine, run_log_path=lake.run_log
    )
    batch_df = incidents(spark, make_incident(1), make_incident(2, status="?"))
    for _ in range(2):
        ingest.ingest_rows("one", batch_df)
    monkeypatch.setattr(VersionedTable, "switch_to", fail_with(OSError("lost")))
    with pytest.raises(OSError):
        ingest.ingest_rows("two", batch_df)
    ingest.ingest_rows("../up", batch_df)
    log_df = ingest.run_log.read()
    assert rows(
        log_df,
        "batch_id",
        "status",
        "input_records",
        "rejected_records",
        "output_records",
    ) == [
        ("../up", "FAILED", None, None, None),
        ("one", "SUCCESS", 2, 1, 1),
        ("two", "FAILED", 2, 1, 1),
    ]
    failure = rows(
        log_df.filter("batch_id = 'two'"), "error_message", "published_version_path"
    )
    assert failure == [("OSError: lost", None)]
