"""Tests for row-level validation rules, issue tagging and duplicate key detection."""

import math

import pytest

from emberlake.incidents import KEY, SCHEMA, STANDARD_RULES
from emberlake.operators.duplicates import describe_duplicates, find_duplicate_keys
from emberlake.operators.rules import (
    ISSUES,
    Rule,
    RuleError,
    RuleSet,
    filter_valid_rows,
    split_tagged,
    tag_issues,
)
from tests.support import at, make_incident, incidents, rows, table

# Each case pairs field overrides for a valid incident with the expected rule violations.
RULE_CASES = [
    ({}, []),
    ({"incident_id": None}, ["incident_id_not_null"]),
    ({"incident_id": ""}, []),
    ({"created_at": None}, ["created_at_not_null"]),
    ({"resolved_at": at(0)}, ["resolved_at_after_created_at"]),
    ({"resolved_at": at(0, microseconds=1)}, []),
    ({"severity": "sev1"}, ["severity_valid"]),
    ({"category": "data "}, ["category_valid"]),
    ({"status": ""}, ["status_valid"]),
    ({"severity": None, "category": None, "status": None, "error_rate": None}, []),
    ({"affected_users": 0, "error_rate": 100.0, "cpu_utilization": 0.0}, []),
    ({"affected_users": -1}, ["affected_users_non_negative"]),
    ({"error_rate": math.nan, "latency_ms": math.nan}, ["error_rate_range"]),
    ({"cpu_utilization": 100.01}, ["cpu_utilization_range"]),
    (
        {"memory_utilization": -0.1, "request_volume": -1, "latency_ms": -1.0},
        [
            "latency_non_negative",
            "request_volume_non_negative",
            "memory_utilization_range",
        ],
    ),
]


def test_standard_rules_handle_boundary_values(spark):
    records = [
        make_incident(n, created_by=f"{n:02}", **overrides)
        for n, (overrides, _) in enumerate(RULE_CASES)
    ]
    tagged_df = tag_issues(incidents(spark, *records), STANDARD_RULES)
    assert [issues for _, issues in rows(tagged_df, "created_by", ISSUES)] == [
        c[1] for c in RULE_CASES
    ]


def test_all_duplicate_ids_are_rejected_with_uniqueness_issue_last(spark):
    null_id_record = make_incident(0, incident_id=None)
    duplicates = (make_incident(1), make_incident(1, severity="SEV9"))
    raw_df = incidents(
        spark, *duplicates, make_incident(2), null_id_record, null_id_record
    )
    valid_df, rejected_df = split_tagged(tag_issues(raw_df, STANDARD_RULES))
    assert valid_df.columns == raw_df.columns
    assert rows(valid_df) == rows(filter_valid_rows(raw_df, STANDARD_RULES))
    assert rows(valid_df, KEY) == [("INC-2",)]
    assert rows(rejected_df, KEY, ISSUES) == [
        (None, ["incident_id_not_null"]),
        (None, ["incident_id_not_null"]),
        ("INC-1", ["incident_id_unique"]),
        ("INC-1", ["severity_valid", "incident_id_unique"]),
    ]


def test_uniqueness_rule_supports_groups_and_non_string_keys(spark):
    raw_df = table(
        spark, [(1, 7), (1, 7), (2, 7), (None, 7), (None, 7)], "batch int, key long"
    )
    rules = RuleSet([]).with_unique("key")
    assert rows(filter_valid_rows(raw_df, rules, within=["batch"])) == [(2, 7)]


def test_shared_rule_id_is_reported_once(spark):
    rules = RuleSet([Rule("filled", "not_null", "a"), Rule("filled", "not_null", "b")])
    raw_df = table(spark, [(None, None)], "a int, b int")
    assert rows(tag_issues(raw_df, rules), ISSUES) == [(["filled"],)]
    assert rows(tag_issues(raw_df, RuleSet([])), ISSUES) == [([],)]


def test_yaml_rules_support_shorthand_syntax(tmp_path):
    path = tmp_path / "rules.yaml"
    path.write_text(
        "rules:\n"
        "  - {id: ordered, check: resolved_at_greater_than_created_at}\n"
        "  - {id: some, check: greater_than_or_equal, column: affected_users, value: 1}\n"
    )
    assert RuleSet.from_yaml(path).rules == (
        Rule("ordered", "time_order", "resolved_at", start_column="created_at"),
        Rule("some", "greater_than_or_equal", "affected_users", minimum=1),
    )


@pytest.mark.parametrize(
    ("entry", "message"),
    [
        ({"id": "r", "check": "matches", "column": "service"}, "unknown check"),
        ({"check": "not_null", "column": "service"}, "lacks its id"),
        (
            {"id": "r", "check": "range", "column": "error_rate", "min": 0},
            "lacks its maximum",
        ),
        ({"id": "r", "check": "not_null", "column": "Service"}, "unknown column"),
        (
            {"id": "r", "check": "range", "column": "service", "min": 0, "max": 1},
            "cannot apply",
        ),
    ],
)
def test_malformed_rule_raises_rule_error(entry, message):
    with pytest.raises(RuleError, match=message):
        RuleSet.from_entries([entry]).require_fit(SCHEMA.struct())


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    raw_df = table(
        spark,
        [("a", math.nan, "x")] * 3
        + [
            ("b", 1.0, "x"),
            ("b", None, "x"),
            (None, 1.0, "x"),
            (None, 2.0, "y"),
            ("c", 1.0, "x"),
        ],
        "key string, number double, text string",
    )
    assert rows(find_duplicate_keys(raw_df, ["key"])) == [(None, 2), ("a", 3), ("b", 2)]
    assert rows(describe_duplicates(raw_df, ["key"])) == [
        (None, 2, 2, "number,text", 2),
        ("a", 3, 1, "", 1),
        ("b", 2, 2, "number", 2),
    ]
