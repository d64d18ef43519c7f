"""Scalability tests for scan pruning, shuffle avoidance and skew handling."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators import joins
from emberlake.operators.rules import RuleSet, has_issues, tag_issues
from emberlake.operators.running import BLOCK, assign_range_blocks
from emberlake.plans import gold
from emberlake.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    shared_folder,
    working_tables,
)
from emberlake.session import run_concurrently, defaults
from emberlake.sources.control import collect_control_rows
from emberlake.tables import InputTables
from tests.support import executed_plan, table

ROW_COUNT = 48_000


def get_max_partition_fraction(df: DataFrame, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(ROW_COUNT, numPartitions=32).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def test_gold_prunes_scans_and_shuffles_only_aggregates(spark, sample):
    silver_df = materialize(InputTables(spark, sample).enriched_incidents())
    summary_plan = executed_plan(gold.daily_summary(silver_df))
    resolution_plan = executed_plan(gold.daily_resolution(silver_df))
    for plan, input_cols in (
        (summary_plan, gold.SUMMARY_INPUTS),
        (resolution_plan, gold.RESOLUTION_INPUTS),
    ):
        (scanned_cols,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
        assert sorted(re.findall(r"(\w+)#", scanned_cols)) == sorted(input_cols)
        assert "partial_count" in plan
        assert "Python" not in plan
    assert summary_plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: \[.*EqualTo\(status,RESOLVED\)", resolution_plan)


def test_validation_shuffles_only_ids_when_duplicates_fit_broadcast_limit(
    spark, sample, large_inputs
):
    plan = executed_plan(InputTables(spark, sample).tagged_incidents())
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_uniqueness_check_spreads_hot_key_across_partitions(
    skewed, large_inputs, monkeypatch, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    tagged_df = tag_issues(skewed.select("key"), RuleSet([]).with_unique("key"))
    assert tagged_df.filter(has_issues()).count() == ROW_COUNT // 3
    assert get_max_partition_fraction(tagged_df, F.spark_partition_id()) < 0.1


def test_range_blocks_stay_balanced_with_hot_key(skewed, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    assert (
        get_max_partition_fraction(assign_range_blocks(skewed, ["key"], ["id"]), BLOCK)
        < 0.1
    )


def test_tiled_join_spreads_hot_key_across_partitions(
    spark, skewed, large_inputs, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    right_df = table(spark, [(0,)] * 5, "key long")
    joined_df = joins.tiled_join(skewed, right_df, ["key"], "id")
    assert joined_df.count() == 5 * ROW_COUNT // 3
    assert get_max_partition_fraction(joined_df, F.spark_partition_id()) < 0.15


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_control_table_raises_instead_of_truncating(spark):
    assert len(collect_control_rows(spark.range(3), "rules", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_control_rows(spark.range(4), "rules", limit=3)


def test_working_tables_cleans_up_only_tables_created_in_scope(spark):
    def create_table_file() -> Path:
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(file).path)

    existing_file = create_table_file()
    with working_tables(spark):
        scoped_files = [
            create_table_file(),
            *run_concurrently(spark, create_table_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [file.exists() for file in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_defaults_respect_session_config_and_are_unset_on_exit(spark):
    with defaults(
        spark, {"spark.sql.shuffle.partitions": "1", "emberlake.unset": "given"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("emberlake.unset") == "given"
    assert spark.conf.get("emberlake.unset", None) is None
