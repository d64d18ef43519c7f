"""Test the built-in queries against their SQL definitions and on empty tables."""

from pathlib import Path

import pytest

from emberlake.cli import discover_reports
from emberlake.definitions import get_definition
from emberlake.operators import joins
from tests.support import assert_matches_sql, assert_query_matches_sql

QUERIES = discover_reports()

# These have no single correct result. See test_estimates.py, test_models.py and test_retrieval.py.
NON_EXACT_QUERIES = {
    "approx_column_profile",
    "approx_distinct_incidents_by_batch",
    "approx_frequent_root_causes",
    "approx_resolution_median",
    "category_from_description",
    "description_topics",
    "incident_volume_forecast",
    "quarantine_review_sample",
    "resolution_time_model",
    "resolver_team_routing",
    "severity_classifier",
    "similar_resolved_incidents",
    "suggested_resolution_text",
    "telemetry_clusters",
    "telemetry_outliers",
}
EXACT_QUERIES = sorted(set(QUERIES) - NON_EXACT_QUERIES)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_definition(spark, sample, awkward, empty, name):
    assert_query_matches_sql(
        spark, QUERIES[name], get_definition(name), [sample, awkward, empty]
    )


@pytest.mark.parametrize("name", sorted(NON_EXACT_QUERIES - {"approx_column_profile"}))
def test_non_exact_query_returns_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "tag_quality_issues",
        "duplicate_incident_ids",
        "configured_rules_check",
        "bronze_full_load",
        "snapshot_upsert",
        "follow_up_roots",
        "incident_cascades",
    ],
)
def test_result_is_unchanged_when_inputs_exceed_broadcast_threshold(
    spark, awkward, large_inputs, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    assert_matches_sql(QUERIES[name](spark, awkward), get_definition(name), awkward)


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError, match="nonesuch"):
        get_definition("nonesuch")
