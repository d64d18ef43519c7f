"""Test sketches and sampling against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.analytics import queries as analytics
from emberlake.analytics.causes import find_frequent_causes
from emberlake.definitions import get_definition
from emberlake.history import queries as history
from emberlake.history.sketches import IncidentSketches
from emberlake.operators import partitions
from emberlake.operators.sampling import stratified_sample
from emberlake.quality import queries as quality
from emberlake.quality.profile import profile_columns
from tests.support import records, rows, run_sql, table


def run_reference_query(name: str, folder: str) -> list[dict]:
    return run_sql(get_definition(name), folder).to_pylist()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approximate_median_is_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in run_reference_query("silver_incidents", folder):
        if row["has_resolution"]:
            day = row["resolution_date"]
            minutes = row["incident_duration_minutes"]
            groups["day", day, row["service"], row["severity"]].append(minutes)
            groups["month", day.replace(day=1), row["service"], row["severity"]].append(
                minutes
            )
    actual = rows(analytics.approx_resolution_median(spark, folder))
    assert len(actual) == len(groups)
    for *key, count, mean, median, max_minutes in actual:
        minutes = np.array(groups[tuple(key)])
        assert (count, max_minutes) == (len(minutes), minutes.max())
        assert mean == pytest.approx(minutes.mean())
        assert max((minutes < median).mean(), (minutes > median).mean()) <= 0.51


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_column_profile(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = run_sql("SELECT * FROM incidents_raw", folder).to_pydict()
    profiles = rows(quality.approx_column_profile(spark, folder))
    assert [row[0] for row in profiles] == sorted(raw)
    for name, row_count, null_count, distinct_count, *quantiles in profiles:
        values = [value for value in raw[name] if value is not None]
        assert (row_count, null_count) == (len(raw[name]), len(raw[name]) - len(values))
        assert distinct_count == approx_count(len(set(map(str, values))))
        finite = np.array(
            [v for v in values if isinstance(v, int | float) and math.isfinite(v)]
        )
        for probability, value in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            if finite.size:
                assert (
                    (finite < value).mean() - 0.002
                    <= probability
                    <= (finite <= value).mean() + 0.002
                )
            else:
                assert value is None


def test_profile_stays_accurate_with_two_stage_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASKS_PER_GROUP", 3)
    size = 1_000_000
    (profile,) = rows(profile_columns(spark.range(size, numPartitions=8)))
    assert profile[:4] == ("id", size, 0, approx_count(size))
    assert profile[4:] == pytest.approx(
        [0.01 * size, 0.5 * size, 0.99 * size], abs=0.002 * size
    )


def test_per_batch_and_cumulative_distinct_incident_counts(spark, folder):
    ids_by_batch_source = defaultdict(list)
    for row in sorted(
        run_reference_query("judged_batch_rows", folder),
        key=lambda row: row["batch_no"],
    ):
        if row["incident_id"] is not None:
            ids_by_batch_source[row["batch_id"], row["source_system"]].append(
                row["incident_id"]
            )
    estimates = rows(history.approx_distinct_incidents_by_batch(spark, folder))
    actual = {row[:2]: row[2:] for row in estimates}
    assert actual.keys() == ids_by_batch_source.keys()
    seen = defaultdict(set)
    for (batch_id, source), ids in ids_by_batch_source.items():
        seen[source].update(ids)
        expected = (
            len(ids),
            approx_count(len(set(ids))),
            approx_count(len(seen[source])),
        )
        assert actual[batch_id, source] == expected


def test_sketch_updates_are_incremental_and_idempotent(spark, tmp_path):
    sketches = IncidentSketches(spark, tmp_path / "sketches")
    for batch_no in (1, 2, 2):
        ids_df = spark.range(batch_no * 100_000, batch_no * 100_000 + 200_000)
        batch_exprs = (
            f"{batch_no} AS batch_no",
            f"'b{batch_no}' AS batch_id",
            "'pager' AS source_system",
        )
        sketches.add(
            ids_df.selectExpr("concat('INC-', id) AS incident_id", *batch_exprs)
        )
    assert rows(sketches.estimates()) == [
        ("b1", "pager", 200_000, approx_count(200_000), approx_count(200_000)),
        ("b2", "pager", 200_000, approx_count(200_000), approx_count(300_000)),
    ]


def test_frequent_causes(spark, folder):
    rows_with_cause = [
        row for row in run_reference_query("silver_incidents", folder) if row["cause"]
    ]
    counts = Counter((row["severity"], row["cause"]) for row in rows_with_cause)
    totals = Counter(row["severity"] for row in rows_with_cause)
    actual = {
        row[:2]: row[2:]
        for row in rows(analytics.approx_frequent_root_causes(spark, folder))
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_finds_frequent_causes_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "TASKS_PER_GROUP", 3)
    cause_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 250 = 1 THEN 'out' ELSE string(id) END"
    long_tail_df = spark.range(300_000, numPartitions=8).selectExpr(
        "'SEV1' AS severity", f"{cause_expr} AS root_cause"
    )
    assert rows(find_frequent_causes(long_tail_df)) == [
        ("SEV1", "in", pytest.approx(3_000, abs=1_500), 300_000)
    ]


def test_review_sample_draws_up_to_twenty_source_rows_per_stratum(spark, folder):
    strata = defaultdict(Counter)
    samples = defaultdict(list)
    for row in run_reference_query("tag_quality_issues", folder):
        for rule in filter(None, row["quality_issues"].split(",")):
            strata[rule, row["source_system"]][
                row["incident_id"], row["quality_issues"]
            ] += 1
    for row in records(quality.quarantine_review_sample(spark, folder)):
        samples[row["rule_id"], row["source_system"]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        size = strata[stratum].total()
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, min(20, size) + 1)
        )
        assert {row["stratum_size"] for row in sample} == {size}
        assert (
            Counter((r["incident_id"], r["quality_issues"]) for r in sample)
            <= strata[stratum]
        )


def test_sample_is_unbiased_for_duplicates_and_ignores_row_order(spark):
    members = [0] * 30 + list(range(1, 31))
    source_df = table(
        spark, [(s, m) for s in range(200) for m in members], "stratum int, member int"
    )
    sample = rows(stratified_sample(source_df, ["stratum"], 5, seed=3))
    shuffled_df = source_df.orderBy(F.rand(1)).repartition(5)
    assert sample == rows(stratified_sample(shuffled_df, ["stratum"], 5, seed=3))
    assert sum(member == 0 for _, member, _, _ in sample) == pytest.approx(
        500, abs=4 * 250**0.5
    )
