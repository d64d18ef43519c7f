"""Tests for the two Gold tables and their quality gates."""

from datetime import date

import pytest

from emberlake.operators.gates import GateError
from emberlake.plans import gold
from emberlake.plans.restate import restate_resolution
from tests.support import at, make_incident, make_open_incident, rows, silver, table

DAY = date(2024, 3, 4)
SUMMARY_SCHEMA = (
    "created_date date, service string, region string, severity string, incident_count long, "
    "resolved_count long, open_count long, avg_duration_minutes double"
)
RESOLUTION_SCHEMA = (
    "resolution_date date, service string, severity string, resolved_incident_count long, "
    "duration_observation_count long, avg_resolution_minutes double, "
    "median_resolution_minutes double, max_resolution_minutes double"
)


def first_failed_gate(gates, candidate_df) -> str | None:
    failure = gates.evaluate(candidate_df).failure
    return failure and failure.gate


def test_summary_counts_by_status_and_averages_non_null_durations(spark):
    silver_df = silver(
        spark,
        make_incident(1, resolved_at=at(20)),
        make_incident(2, resolved_at=at(50), service=" billing"),
        make_open_incident(3),
        make_open_incident(4, service=None),
    )
    assert rows(gold.daily_summary(silver_df)) == [
        (DAY, None, "north", "SEV2", 1, 0, 1, None),
        (DAY, "billing", "north", "SEV2", 3, 2, 1, 35.0),
    ]


def test_resolution_computes_exact_median_of_resolved_incidents_only(spark):
    silver_df = silver(
        spark,
        *[
            make_incident(n, resolved_at=at(minutes))
            for n, minutes in enumerate([10, 10, 40, 100])
        ],
        make_incident(4, created_at=None),
        make_incident(5, created_at=None, resolved_at=at(days=1)),
        make_incident(6, status="OPEN"),
        make_incident(7, resolved_at=None),
    )
    assert rows(gold.daily_resolution(silver_df)) == [
        (DAY, "billing", "SEV2", 5, 4, 40.0, 25.0, 100.0),
        (date(2024, 3, 5), "billing", "SEV2", 1, 0, None, None, None),
    ]


@pytest.mark.parametrize("build", [gold.daily_summary, gold.daily_resolution])
def test_tables_are_identical_regardless_of_partitioning(spark, build):
    silver_df = silver(
        spark, *[make_incident(n, resolved_at=at(seconds=n * n + 7)) for n in range(99)]
    )
    assert rows(build(silver_df.coalesce(1))) == rows(build(silver_df.repartition(7)))


@pytest.mark.parametrize(
    ("groups", "silver_records", "failed"),
    [
        ([("a", 3, 2, 1), (None, 1, 0, 1)], 4, None),
        ([("a", 3, 2, 1)], 4, "total"),
        ([], 0, "total"),
        ([("a", 3, 1, 1)], 3, "group_counts"),
        ([("a", 0, 0, 0)], 0, "group_counts"),
        ([("a", 1, 2, -1)], 1, "group_counts"),
        ([(None, 1, 1, 0), (None, 1, 1, 0)], 2, "unique_grain"),
    ],
)
def test_summary_gates(spark, groups, silver_records, failed):
    records = [
        (DAY, service, "north", "SEV1", *counts, None) for service, *counts in groups
    ]
    gates = gold.summary_gates(silver_records)
    assert first_failed_gate(gates, table(spark, records, SUMMARY_SCHEMA)) == failed


@pytest.mark.parametrize(
    ("groups", "failed"),
    [
        ([(2, 2, 0.0, 0.0, 0.0)], None),
        ([(2, 0, None, None, None)], None),
        ([(3, 3, 1.0, 1.0, 1.0)], "total"),
        ([(2, 3, 1.0, 1.0, 1.0)], "metrics"),
        ([(2, 2, 1.0, -1.0, 1.0)], "metrics"),
        ([(2, 2, 1.0, 1.0, None)], "metrics"),
        ([(2, 0, 1.0, None, None)], "metrics"),
        ([(1, 1, 1.0, 1.0, 1.0)] * 2, "unique_grain"),
    ],
)
def test_resolution_gates(spark, groups, failed):
    candidate_df = table(
        spark, [(DAY, "a", None, *measures) for measures in groups], RESOLUTION_SCHEMA
    )
    assert first_failed_gate(gold.resolution_gates(2), candidate_df) == failed


def test_gate_error_lists_missing_columns(spark):
    with pytest.raises(GateError, match="missing open_count, region$"):
        gold.summary_gates(0).enforce(
            table(spark, [], SUMMARY_SCHEMA).drop("region", "open_count")
        )


def test_restatement_recomputes_only_affected_groups(spark):
    previous_df = silver(
        spark,
        make_incident(1),
        make_incident(2),
        make_incident(3, service="mail"),
        make_incident(4, service="cdn"),
    )
    changes_df = silver(
        spark,
        make_incident(2, resolved_at=at(90)),
        make_open_incident(3, service="mail"),
    )
    # A sentinel in the stored table distinguishes carried-over rows from recomputed ones.
    stored_df = gold.daily_resolution(previous_df).replace(30.0, -1.0)
    restated_df = restate_resolution(stored_df, previous_df, changes_df)
    assert rows(restated_df, "service", "median_resolution_minutes", "restated") == [
        ("billing", 60.0, True),
        ("cdn", -1.0, False),
    ]
