"""Test reliability reports against hand-computed cases: ties, null groups and boundaries."""

import pytest

from emberlake.analytics.causes import rank_causes, find_recurrences
from emberlake.analytics.freshness import lag_by_source
from emberlake.analytics.resolution import (
    get_costliest_incidents,
    compute_percentiles,
    estimate_survival,
    weekly_trend,
)
from emberlake.analytics.volume import compute_interarrival_stats
from emberlake.analytics.workload import open_by_age
from emberlake.incidents import KEY
from tests.support import at, make_incident, make_open_incident, rows, silver


def test_percentiles_interpolate_and_include_null_service_group(spark):
    resolved = [
        make_incident(n, service=None, resolved_at=at(m))
        for n, m in enumerate([10, 10, 110])
    ]
    assert rows(compute_percentiles(silver(spark, *resolved))) == [
        (overall, None, "SEV2", 3, 10.0, pytest.approx(90), pytest.approx(108), 110.0)
        for overall in (False, True)
    ]


def test_trend_window_spans_calendar_days_not_rows(spark):
    resolved = [
        make_incident(day, created_at=at(days=day), resolved_at=at(minutes, days=day))
        for day, minutes in [(0, 10), (6, 20), (7, 40), (14, 80)]
    ]
    assert [row[3:] for row in rows(weekly_trend(silver(spark, *resolved)))] == [
        (1, 10.0, 0, None),
        (2, 15.0, 0, None),
        (2, 30.0, 1, 10.0),
        (1, 80.0, 2, 30.0),
    ]


def test_survival_estimate_right_censors_open_incidents(spark):
    resolved = [
        make_incident(n, resolved_at=at(minutes))
        for n, minutes in enumerate([15, 60, 100])
    ]
    silver_df = silver(spark, *resolved, make_open_incident(3, created_at=at(70)))
    assert [row[2:] for row in rows(estimate_survival(silver_df, [14, 15, 60]))] == [
        (14, 4, 0, 1.0),
        (15, 4, 1, pytest.approx(3 / 4)),
        (60, 4, 2, pytest.approx(3 / 8)),
    ]


def test_impact_rank_breaks_ties_by_smaller_id(spark):
    silver_df = silver(
        spark,
        make_incident(2, affected_users=10),
        make_incident(1, affected_users=5, resolved_at=at(60)),
        make_incident(3, affected_users=0),
        make_incident(4, affected_users=None),
    )
    ranked = rows(
        get_costliest_incidents(silver_df), "impact_rank", KEY, "user_minutes"
    )
    assert ranked == [(1, "INC-1", 300.0), (2, "INC-2", 300.0), (3, "INC-3", 0.0)]


def test_causes_are_normalized_before_ranking(spark):
    causes = [" Disk  full", "disk full", "dns", "bug", " ", None]
    silver_df = silver(
        spark, *[make_incident(n, root_cause=cause) for n, cause in enumerate(causes)]
    )
    ranked = rows(rank_causes(silver_df), "cause_rank", "cause", "cumulative_share")
    assert ranked == [(1, "disk full", 0.5), (2, "bug", 0.75), (3, "dns", 1.0)]


def test_recurrence_window_includes_exactly_one_week_after_resolution(spark):
    silver_df = silver(
        spark,
        make_incident(1),
        make_incident(2),
        make_open_incident(3, created_at=at(30, days=7)),
        make_open_incident(4, created_at=at(30, days=7, microseconds=1)),
    )
    assert rows(find_recurrences(silver_df), KEY, "previous_incident_id") == [
        ("INC-3", "INC-1")
    ]


def test_30_minute_lag_is_not_late_and_negative_lag_is_excluded(spark):
    ingested = [
        make_incident(n, ingested_at=at(30, seconds=s))
        for n, s in enumerate([-1, 1800, 1801])
    ]
    lags = rows(lag_by_source(silver(spark, *ingested)))
    assert [row[2:] for row in lags] == [(3, 1, 1, 1800.5, 1801)]


def test_interarrival_stats_include_zero_gaps_and_report_earliest_longest_gap(spark):
    arrivals = [
        make_open_incident(n, created_at=at(minutes))
        for n, minutes in enumerate([0, 0, 9, 18])
    ]
    assert rows(
        compute_interarrival_stats(
            silver(spark, *arrivals, make_incident(9, service="lone"))
        )
    ) == [
        ("billing", 4, 6.0, 9.0, 9.0, at(0)),
        ("lone", 1, None, None, None, None),
    ]


def test_age_of_exactly_one_day_is_in_second_band(spark):
    start_times = [at(0), at(microseconds=1), at(days=1)]
    backlog_df = silver(
        spark,
        *[
            make_open_incident(n, created_at=start)
            for n, start in enumerate(start_times)
        ]
    )
    bands = rows(
        open_by_age(backlog_df), "age_band", "open_count", "oldest_incident_id"
    )
    assert bands == [("1d_to_7d", 1, "INC-0"), ("under_1d", 2, "INC-1")]
