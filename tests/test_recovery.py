"""Tests for corrected retries, full reloads, batch rollbacks and interrupted refreshes."""

import json
from pathlib import Path

import pytest

from emberlake.drills.faults import SimulatedCrash, PublishFailingTable
from emberlake.incidents import KEY
from emberlake.plans.batches import SKIPPED, BatchIngest
from emberlake.plans.bronze import load_rows
from emberlake.plans.refresh import (
    catch_up,
    ingest_and_refresh,
    get_published_row_count,
)
from emberlake.sources.run_log import Run
from emberlake.sources.versioned import VersionedTable
from tests.support import make_incident, incidents, rows


@pytest.fixture
def ingest(spark, lake) -> BatchIngest:
    return BatchIngest(spark, lake.bronze, lake.batch_quarantine)


@pytest.fixture
def doomed(spark, lake) -> BatchIngest:
    """Return an ingestor for the same lake that crashes before each Bronze publish."""
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine)
    ingestor.bronze = PublishFailingTable(spark, lake.bronze)
    return ingestor


def states(spark, affected_users: int, *incident_numbers: int):
    return incidents(
        spark,
        *[make_incident(n, affected_users=affected_users) for n in incident_numbers],
    )


def affected_users_by_incident(ingestor: BatchIngest) -> dict[int, int]:
    return {
        int(key[4:]): count
        for key, count in rows(ingestor.current_rows(), KEY, "affected_users")
    }


@pytest.mark.parametrize("rejected", [[3], []])
def test_corrected_retry_replaces_rejected_rows_from_failed_attempt(
    spark, ingest, doomed, rejected
):
    with pytest.raises(SimulatedCrash):
        doomed.ingest_rows(
            "one", incidents(spark, make_incident(1), make_incident(2, status="?"))
        )
    assert ingest.rejected_rows().isEmpty()
    retry_df = incidents(
        spark, make_incident(2), *[make_incident(n, status="?") for n in rejected]
    )
    ingest.ingest_rows("one", retry_df)
    assert affected_users_by_incident(ingest) == {2: 10}
    assert rows(ingest.rejected_rows(), KEY) == [(f"INC-{n}",) for n in rejected]


def test_batches_overwritten_by_full_reload_are_reapplied_in_order(spark, ingest, lake):
    ingest.ingest_rows("z", states(spark, 1, 1, 2))
    ingest.ingest_rows("a", states(spark, 2, 2, 4, 4))
    load_rows(states(spark, 0, 1, 3), lake.bronze, lake.quarantine)
    lineage = ingest.bronze.current().lineage
    assert (lineage.contained, lineage.lost) == ([], ["z", "a"])
    assert ingest.ingest_rows("z", states(spark, 9, 1)).status == SKIPPED

    report = ingest.reapply_lost()
    assert (report.total_records, report.valid_records, report.invalid_records) == (
        5,
        3,
        2,
    )
    assert affected_users_by_incident(ingest) == {1: 1, 2: 2, 3: 0}
    assert ingest.reapply_lost() is None
    assert len(ingest.bronze.publications()) == 4


def test_batch_rollback_restores_earlier_states_and_keeps_later_updates(
    spark, ingest, doomed, lake
):
    load_rows(states(spark, 0, 1, 2, 5), lake.bronze, lake.quarantine)
    ingest.ingest_rows("early", states(spark, 1, 2))
    ingest.ingest_rows("bad", states(spark, 2, 1, 2, 3, 4))
    ingest.ingest_rows("late", states(spark, 3, 3))
    with pytest.raises(SimulatedCrash):
        doomed.withdraw("bad")
    assert affected_users_by_incident(ingest) == {1: 2, 2: 2, 3: 3, 4: 2, 5: 0}

    assert ingest.withdraw("bad").lineage.contained == ["early", "late"]
    assert affected_users_by_incident(ingest) == {1: 0, 2: 1, 3: 3, 5: 0}
    assert (
        ingest.withdraw("bad")
        is ingest.withdraw("unknown")
        is ingest.reapply_lost()
        is None
    )
    ingest.withdraw("late")
    assert affected_users_by_incident(ingest) == {1: 0, 2: 1, 5: 0}


def test_replay_refreshes_downstream_layers_when_interrupted_after_bronze(
    spark, ingest, lake
):
    ingest.ingest_rows("one", states(spark, 1, 1, 2))
    assert ingest_and_refresh(lake, "one", states(spark, 1, 1, 2)) is None
    row_counts = [
        get_published_row_count(spark, path)
        for path in (lake.silver, lake.summary, lake.resolution)
    ]
    assert row_counts == [2, 1, 1]
    assert {run.status for run in catch_up(spark, lake).values()} == {"CURRENT"}
    assert len(VersionedTable(spark, lake.silver).publications()) == 1


def test_publication_record_with_legacy_batch_ids_is_readable(spark, ingest, lake):
    ingest.ingest_rows("one", states(spark, 1, 1))
    (path,) = Path(lake.bronze, "publications").glob("*.json")
    record = json.loads(path.read_text())
    record |= {"batch_ids": record.pop("lineage")["contained"], "sequence": 2}
    path.with_name("000000000002.json").write_text(json.dumps(record))
    assert ingest.bronze.current().lineage == ingest.bronze.publication(1).lineage


@pytest.mark.parametrize(
    "count", ["input_records", "output_records", "rejected_records"]
)
def test_run_record_rejects_negative_count(count):
    with pytest.raises(ValueError, match=count):
        Run("job", **{count: -1})
    with pytest.raises(ValueError, match=count):
        setattr(Run("job", **{count: 0}), count, -1)
