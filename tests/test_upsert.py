"""Tests for snapshot upserts and diffs."""

import math

import pytest
from pyspark.sql import functions as F

from emberlake.operators import joins
from emberlake.operators.upsert import MergeError, union_by_name, diff_snapshots, upsert
from emberlake.scratch import materialize
from tests.support import executed_plan, rows, shuffled_bytes, table

SCHEMA = "key long, name string"


@pytest.fixture
def snapshot(spark):
    return table(spark, [(1, "kept"), (2, "old"), (3, "old")], SCHEMA)


def test_upsert_updates_inserts_and_retains_rows_regardless_of_column_order(
    spark, snapshot
):
    updates_df = table(
        spark, [("new", 2), (None, 3), ("added", 4)], "name string, key long"
    )
    merged_df = upsert(snapshot, updates_df, ["key"])
    assert rows(merged_df) == [(1, "kept"), (2, "new"), (3, None), (4, "added")]
    assert rows(upsert(merged_df, updates_df, ["key"])) == rows(merged_df)


def test_upsert_handles_empty_source_or_target(snapshot):
    assert rows(upsert(snapshot, snapshot.limit(0), ["key"])) == rows(snapshot)
    assert rows(upsert(snapshot.limit(0), snapshot, ["key"])) == rows(snapshot)


def test_upsert_rejects_duplicate_source_keys(spark, snapshot):
    with pytest.raises(MergeError, match="repeat"):
        upsert(snapshot, table(spark, [(9, "a"), (9, "a")], SCHEMA), ["key"])


def test_mismatched_columns_raise_merge_error(snapshot):
    with pytest.raises(MergeError, match="label, name"):
        upsert(snapshot, snapshot.withColumnRenamed("name", "label"), ["key"])
    with pytest.raises(MergeError, match="name"):
        union_by_name(snapshot, snapshot.drop("name"))


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (10, False)])
def test_keys_are_broadcast_only_within_size_limit(
    snapshot, large_inputs, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    plan = executed_plan(upsert(snapshot, snapshot.filter("key > 1"), ["key"]))
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_diff_reports_change_type_and_changed_columns(spark):
    schema = "key long, a double, b string"
    old_df = table(spark, [(1, math.nan, None), (2, 1.0, "x"), (3, 1.0, "x")], schema)
    new_df = table(
        spark, [(1, math.nan, None), (2, 2.0, None), (4, None, None)], schema
    )
    assert rows(
        diff_snapshots(old_df, new_df, ["key"]), "key", "change_type", "changed_columns"
    ) == [
        (2, "updated", "a,b"),
        (3, "deleted", None),
        (4, "inserted", None),
    ]


def test_unchanged_rows_are_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, large_inputs, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    digests = [F.sha2(F.format_string(f"{n} %d", "id"), 512) for n in range(8)]
    wide_df = spark.range(5_100).select(
        F.col("id").alias("key"), F.concat(*digests).alias("name")
    )
    old_df = materialize(wide_df.filter("key < 5000"))
    updates_df = materialize(
        wide_df.filter("key >= 4900").withColumn("name", F.upper("name"))
    )
    merged_df = upsert(old_df, updates_df, ["key"])
    changes_df = diff_snapshots(old_df, materialize(merged_df), ["key"])
    assert rows(changes_df, "key", "change_type") == [
        (key, "updated" if key < 5_000 else "inserted") for key in range(4_900, 5_100)
    ]
    assert merged_df.count() == 5_100
    assert (
        max(shuffled_bytes(merged_df), shuffled_bytes(changes_df)) < 5_000 * 1_024 / 5
    )


def test_upsert_matches_different_key_types_above_broadcast_limit(
    spark, snapshot, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    updates_df = table(
        spark, [(key, "new") for key in range(2, 20)], "key int, name string"
    )
    assert rows(upsert(snapshot, updates_df, ["key"])) == [
        (1, "kept"),
        *rows(updates_df),
    ]
