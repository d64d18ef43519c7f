"""Tests for Silver derived fields and quality gates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.operators.gates import GateError
from emberlake.plans.silver import (
    SILVER_COLUMNS,
    find_blocking_rows,
    enrich,
    silver_gates,
)
from tests.support import at, make_incident, incidents, make_open_incident, rows, silver

QUALITY_CHECKS = [
    "required_columns",
    "row_count",
    "durations",
    "derived_fields",
    "lifecycle",
]


def failures(report_df) -> dict[str, int]:
    return {
        check: violations for check, violations, passed in rows(report_df) if not passed
    }


def test_derived_fields(spark):
    enriched_df = silver(
        spark,
        make_incident(1, resolved_at=at(90), severity="SEV1"),
        make_open_incident(2, created_at=at(microseconds=-1), severity="SEV4"),
        make_incident(
            3, created_at=at(seconds=0.9), resolved_at=at(seconds=1.1), status="OPEN"
        ),
        make_incident(4, resolved_at=None, severity="sev1"),
        make_incident(5, status=None, created_at=None),
    )
    day = date(2024, 3, 4)
    assert enriched_df.columns == list(SILVER_COLUMNS)
    assert rows(enriched_df, KEY, *SILVER_COLUMNS[-5:]) == [
        ("INC-1", 90.0, 1, True, day, True),
        ("INC-2", None, 4, False, date(2024, 3, 3), True),
        ("INC-3", 1 / 60, 2, False, day, False),
        ("INC-4", None, None, True, day, False),
        ("INC-5", None, 2, None, None, None),
    ]


def test_enrich_trims_only_outer_spaces_and_is_idempotent(spark):
    enriched_df = silver(
        spark, make_incident(1, service="  a b\t ", region="  ", description=" x ")
    )
    assert rows(enriched_df, "service", "region", "description") == [
        ("a b\t", "", " x ")
    ]
    assert rows(enrich(enriched_df)) == rows(enriched_df)


def test_valid_candidate_passes_all_quality_checks(spark):
    candidate_df = silver(spark, make_incident(1), make_open_incident(2))
    assert [tuple(row) for row in silver_gates(2).report(candidate_df).collect()] == [
        (check, 0, True) for check in QUALITY_CHECKS
    ]
    silver_gates(2).enforce(candidate_df)
    silver_gates(0).enforce(candidate_df.limit(0))


@pytest.mark.parametrize(
    ("column", "value", "expected"),
    [
        ("incident_duration_minutes", -1.0, {"durations": 2}),
        ("incident_duration_minutes", None, {"durations": 1}),
        ("incident_duration_minutes", 0.0, {"durations": 1}),
        ("is_resolved", None, {"durations": 2, "derived_fields": 2}),
        ("severity_priority", 3, {"derived_fields": 2}),
        ("severity", None, {"derived_fields": 2}),
        ("created_date", date(2024, 3, 5), {"derived_fields": 2}),
        ("status", "PAUSED", {"derived_fields": 2, "lifecycle": 2}),
        ("resolved_at", None, {"lifecycle": 1}),
        ("resolution_status_consistent", None, {"lifecycle": 2}),
    ],
)
def test_quality_checks_count_invalid_rows(spark, column, value, expected):
    valid_df = silver(spark, make_incident(1), make_open_incident(2))
    invalid_df = valid_df.withColumn(
        column, F.lit(value).cast(valid_df.schema[column].dataType)
    )
    assert failures(silver_gates(2).report(invalid_df)) == expected


def test_enforce_raises_on_first_failed_check(spark):
    candidate_df = silver(spark, make_incident(1, status=None))
    with pytest.raises(GateError, match="row_count failed: 4 violations"):
        silver_gates(5).enforce(candidate_df)
    with pytest.raises(GateError, match="missing created_date, service$"):
        silver_gates(5).enforce(candidate_df.drop("service", "created_date"))


def test_find_blocking_rows_returns_rows_failing_quality_checks(spark):
    bronze_df = incidents(
        spark,
        make_incident(1),
        make_incident(2, status="OPEN"),
        make_incident(3, severity=None),
    )
    assert rows(find_blocking_rows(bronze_df), KEY) == [("INC-2",), ("INC-3",)]
