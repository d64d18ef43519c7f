"""Test shuffle volume when merging a backlog of batches, using synthetic incidents."""

from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.plans import batches
from emberlake.plans.bronze import load_rows
from emberlake.sources.deliveries import Delivery
from tests.support import at, make_incident, incidents, rows


def test_only_incidents_with_multiple_versions_are_ranked(spark, lake, monkeypatch):
    ranked_counts = []
    original_latest = batches._latest

    def spy_latest(versions_df):
        ranked_counts.append(versions_df.count())
        return original_latest(versions_df)

    def make_delivery(delivery_id: int, incident_numbers: range):
        records = [
            make_incident(n, affected_users=delivery_id) for n in incident_numbers
        ]
        return incidents(spark, *records).withColumn(
            "delivery_id", F.lit(delivery_id).cast("long")
        )

    monkeypatch.setattr(batches, "_latest", spy_latest)
    ingest = batches.BatchIngest(spark, lake.bronze, lake.batch_quarantine)
    backlog_df = make_delivery(1, range(105)).union(make_delivery(2, range(100, 200)))
    expected = sorted((f"INC-{n}", 1 if n < 100 else 2) for n in range(200))
    ingest.ingest_deliveries(
        [Delivery(1, "first", at(0)), Delivery(2, "second", at(1))], backlog_df
    )
    assert rows(ingest.current_rows(), KEY, "affected_users") == expected
    load_rows(incidents(spark, make_incident(0)), lake.bronze, lake.quarantine)
    ingest.reapply_lost()
    assert rows(ingest.current_rows(), KEY, "affected_users") == expected
    assert len(ranked_counts) == 2
    assert all(10 <= count < 30 for count in ranked_counts)
