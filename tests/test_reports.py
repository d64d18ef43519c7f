"""Test reports on small, hand-checkable synthetic datasets covering ties, nulls and boundaries."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from emberlake.analytics.outages import daily_availability, outage_periods
from emberlake.analytics.workload import daily_backlog, peak_load
from emberlake.history import states
from emberlake.history.batches import compare_replays, distribution_drift, merge_metrics
from emberlake.incidents import KEY, SCHEMA, STANDARD_RULES
from emberlake.quality.proposals import Proposals, compute_impact_by_source
from emberlake.quality.suggestions import (
    RULE_TABLE_SCHEMA,
    as_rule_table,
    suggest_rules,
    evaluate_rules_on_batches,
)
from emberlake.runs import reports
from emberlake.runs.cycles import summarize_refresh_cycles
from emberlake.sources.deliveries import Delivery
from emberlake.sources.run_log import (
    FAILED,
    RESOLUTION_JOB,
    SILVER_JOB,
    SUCCESS,
    SUMMARY_JOB,
)
from tests.support import (
    at,
    make_incident,
    incidents,
    make_open_incident,
    rows,
    silver,
    table,
)

DELIVERIES = [
    Delivery(1, "one", at(1)),
    Delivery(2, "one", at(2)),
    Delivery(3, "two", at(3)),
]


@pytest.fixture(scope="module")
def runs(spark) -> DataFrame:
    """Return two-minute runs: a complete cycle, a failed one, a gap, then one missing Silver."""
    run_specs = [
        ("a", SILVER_JOB, SUCCESS, 0, 90, None),
        ("b", SUMMARY_JOB, SUCCESS, 2, 90, None),
        ("c", RESOLUTION_JOB, SUCCESS, 1, 90, None),
        ("d", SILVER_JOB, None, 60, None, None),
        ("e", SILVER_JOB, FAILED, 60, 95, "OSError: disk: full"),
        ("f", SUMMARY_JOB, SUCCESS, 299, 95, None),
    ]
    return table(
        spark,
        [
            (
                "site",
                run_id,
                job,
                status,
                at(start),
                at(start + 2),
                count,
                count,
                None,
                run_id,
                error,
            )
            for run_id, job, status, start, count, error in run_specs
        ],
        "site string, run_id string, job_name string, status string, started_at timestamp, "
        "finished_at timestamp, input_records long, output_records long, "
        "quality_gate_passed boolean, published_version_path string, error_message string",
    )


@pytest.fixture(scope="module")
def bronze(spark) -> DataFrame:
    return incidents(spark, make_incident(1), make_incident(2), make_incident(3))


@pytest.fixture(scope="module")
def delivered(spark) -> DataFrame:
    """Return three deliveries: resend, stale reopen and insert; skipped replay; rejected update and fix."""
    delivery_rows = [
        (1, make_incident(1)),
        (1, make_open_incident(2, ingested_at=at(5))),
        (1, make_incident(4, severity=None)),
        (2, make_incident(9)),
        (3, make_incident(1, status="?")),
        (3, make_incident(4)),
    ]
    schema = f"delivery_id long, {SCHEMA.struct().toDDL()}"
    return table(
        spark,
        [
            (delivery_id, *map(row.get, SCHEMA.names))
            for delivery_id, row in delivery_rows
        ],
        schema,
    )


def test_cycles_distinguish_skipped_jobs_from_missing_records(runs):
    assert [row[1:] for row in rows(summarize_refresh_cycles(runs))] == [
        (at(0), "succeeded", "succeeded", "succeeded", True, 240.0, 0),
        (at(60), "failed", "skipped", "skipped", False, None, 0),
        (at(240), "missing", "succeeded", "missing", False, None, 2),
    ]


def test_runs_with_same_start_time_are_ordered_by_id(runs):
    latest_df = reports.get_latest_runs(runs).filter(f"job_name = '{SILVER_JOB}'")
    assert rows(
        latest_df, "run_id", "published_version_path", "runs_since_success"
    ) == [("e", "a", 2)]
    streaks_df = reports.find_failure_streaks(runs)
    assert rows(streaks_df, "first_run_id", "run_count", "recovered") == [
        ("d", 2, False)
    ]


def test_health_counts_a_null_status_as_unfinished(runs):
    health_df = reports.summarize_daily_health(runs).filter(
        f"job_name = '{SILVER_JOB}'"
    )
    assert [row[2:] for row in rows(health_df)] == [
        (3, 1, 1, 1, 0, 1, 120.0, "OSError")
    ]


def test_gold_run_matches_silver_run_that_finished_exactly_at_its_start(runs):
    lineage = rows(
        reports.reconcile_run_counts(runs), "run_id", "silver_run_id", "verdict"
    )
    assert lineage == [
        ("b", "a", "match"),
        ("c", None, "no_source"),
        ("f", "a", "mismatch"),
    ]


def test_merge_metrics_distinguish_resends_from_changes(bronze, delivered):
    metrics_df = merge_metrics(bronze, delivered, DELIVERIES)
    count_cols = [
        f"{outcome}_records"
        for outcome in ("inserted", "changed", "unchanged", "untouched")
    ]
    assert rows(metrics_df, "batch_id", *count_cols) == [
        ("one", 1, 1, 1, 1),
        ("two", 0, 1, 0, 3),
    ]


def test_detects_replay_mismatch_and_drift_to_new_value(bronze, delivered):
    assert rows(compare_replays(delivered, DELIVERIES)) == [
        (2, "one", 1, 1, 3, 1, 3, False)
    ]
    drift_df = distribution_drift(bronze, delivered, DELIVERIES, ["severity"])
    assert rows(drift_df, "batch_id", "distance", "new_values") == [
        ("one", pytest.approx(1 / 3), 1),
        ("two", 0.0, 0),
    ]


def test_history_skips_resends_and_detects_stale_overwrite(bronze, delivered):
    all_states_df = states.union_states(
        bronze, states.valid_batch_rows(delivered, DELIVERIES)
    )
    assert rows(
        states.build_version_history(all_states_df), KEY, "valid_from", "valid_to"
    ) == [
        ("INC-1", None, None),
        ("INC-2", None, at(1)),
        ("INC-2", at(1), None),
        ("INC-3", None, None),
        ("INC-4", at(1), at(3)),
        ("INC-4", at(3), None),
    ]
    overwrites = rows(states.find_stale_overwrites(all_states_df))
    assert overwrites == [("INC-2", "one", None, at(5), at(35), True, True)]


def test_gate_violation_is_fixed_and_rejected_update_leaves_bronze_stale(
    bronze, delivered
):
    violations_df = states.find_gate_violations(
        states.valid_batch_rows(delivered, DELIVERIES)
    )
    assert rows(violations_df, KEY, "replaced_by", "mended") == [("INC-4", "two", True)]
    rejected_updates = rows(
        states.find_rejected_last_updates(bronze, delivered, DELIVERIES)
    )
    assert rejected_updates == [
        ("INC-1", "two", "status_valid", True, "one", "RESOLVED")
    ]


def test_rejects_rule_sets_with_shorthand_or_empty_id_and_compares_valid_sets(spark):
    rule_specs = [
        ("shorthand", 1, "r", "resolved_at_greater_than_created_at", "nonesuch"),
        ("nameless", 1, "", "not_null", "service"),
        ("owned", 1, "r", "not_null", "resolver_team"),
    ]
    rules_df = table(
        spark,
        [(*rule, None, None, None, None) for rule in rule_specs],
        RULE_TABLE_SCHEMA,
    )
    proposals = Proposals.from_table(rules_df, SCHEMA.struct())
    assert sorted(proposals.refused) == ["nameless", "shorthand"]
    overrides = [{}, {"status": "?"}, {"status": "?"}, {"resolver_team": None}]
    raw_df = incidents(
        spark,
        *[
            make_incident(n, source_system=None, **fields)
            for n, fields in enumerate(overrides)
        ],
    )
    assert rows(compute_impact_by_source(raw_df, STANDARD_RULES, proposals)) == [
        ("owned", None, 4, 1, 0, 1, 2)
    ]


def test_suggested_rules_are_strictest_and_round_trip_through_rule_table(spark):
    schema = "name string, size double, blank string"
    baseline_df = table(
        spark, [("b", 1.0, None), ("a", 3.0, None), (None, float("nan"), None)], schema
    )
    rules = suggest_rules(baseline_df, max_values=2)
    rules_df = as_rule_table(spark, "suggested", rules)
    assert (
        Proposals.from_table(rules_df, baseline_df.schema).usable["suggested"].rules
        == rules.rules
    )
    batch_rows = [
        (1, "a", 3.0, None),
        (1, "a", 3.5, None),
        (2, "a", 0.0, "x"),
        (2, "c", None, None),
    ]
    result_df = evaluate_rules_on_batches(
        rules_df, rules, table(spark, batch_rows, f"batch_no int, {schema}")
    )
    assert rows(
        result_df, "rule_id", "checked_records", "violations", "failing_batches"
    ) == [
        ("name_allowed_values", 4, 1, 1),
        ("name_unique", 4, 2, 1),
        ("size_not_null", 4, 1, 1),
        ("size_range", 4, 2, 2),
    ]


def test_adjacent_incidents_across_midnight(spark):
    overnight_df = silver(
        spark,
        make_incident(1, created_at=at(-30), resolved_at=at(10)),
        make_incident(2, created_at=at(10), resolved_at=at(20)),
        make_open_incident(3, created_at=at(-1)),
    )
    prev_day, day = date(2024, 3, 3), date(2024, 3, 4)
    periods_df = outage_periods(overnight_df)
    assert rows(periods_df, "period_start", "period_end") == [(at(-30), at(20))]
    availability = [row[-1] for row in rows(daily_availability(periods_df))]
    assert availability == pytest.approx([1 - 30 / 1440, 1 - 20 / 1440])
    assert [(row[1], row[-1]) for row in rows(daily_backlog(overnight_df))] == [
        (prev_day, 2),
        (day, 1),
    ]
    assert [row[1:3] for row in rows(peak_load(overnight_df))] == [
        (prev_day, 1),
        (day, 1),
    ]
