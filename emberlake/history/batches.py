"""Per-batch Bronze merge metrics, replay audits and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint
from emberlake.history.states import (
    FULL_LOAD_BATCH_NO,
    union_states,
    history_window,
    valid_batch_rows,
)
from emberlake.incidents import COLUMNS, KEY
from emberlake.operators.joins import join_groups
from emberlake.plans.silver import enrich
from emberlake.scratch import materialize
from emberlake.sources.control import control_table
from emberlake.sources.deliveries import (
    Delivery,
    select_applied_deliveries,
    build_applied_batches,
    select_applied_rows,
)

DRIFT_COLUMNS = ("service", "region", "severity", "category", "status", "source_system")


def merge_metrics(
    bronze_df: DataFrame, batch_df: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Count quarantined, inserted, changed, unchanged and untouched rows per applied batch."""
    states_df = union_states(bronze_df, valid_batch_rows(batch_df, deliveries)).select(
        KEY, "batch_no", fingerprint(COLUMNS).alias("content")
    )
    change_counts_df = (
        states_df.withColumn(
            "same", F.lag("content").over(history_window()) == F.col("content")
        )
        .groupBy("batch_no")
        .agg(
            F.count_if(F.isnull("same")).alias("inserted_records"),
            F.count_if(~F.col("same")).alias("changed_records"),
            F.count_if("same").alias("unchanged_records"),
        )
    )
    batch_sizes_df = (
        select_applied_rows(batch_df, deliveries).groupBy("batch_no").count()
    )
    metrics_df = (
        build_applied_batches(batch_df.sparkSession, deliveries)
        .join(batch_sizes_df, "batch_no", "left")
        .join(change_counts_df, "batch_no", "full")
        .fillna(0)
        .withColumn(
            "snapshot_records",
            F.sum("inserted_records").over(Window.orderBy("batch_no")),
        )
    )
    valid_count = (
        F.col("inserted_records")
        + F.col("changed_records")
        + F.col("unchanged_records")
    )
    return metrics_df.filter(F.col("batch_no") != FULL_LOAD_BATCH_NO).select(
        "batch_id",
        "batch_no",
        F.col("count").alias("incoming_records"),
        (F.col("count") - valid_count).alias("quarantined_records"),
        "inserted_records",
        "changed_records",
        "unchanged_records",
        (F.col("snapshot_records") - valid_count).alias("untouched_records"),
        "snapshot_records",
    )


def compare_replays(batch_df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Compare each delivery skipped as a replay with its original, as multisets of rows.

    Replays are detected by batch id alone, so a content mismatch indicates data loss.
    """
    spark = batch_df.sparkSession
    original_ids = {
        delivery.batch_id: delivery.delivery_id
        for delivery in select_applied_deliveries(deliveries)
    }
    replays = [
        (delivery_id, batch_id, original_ids[batch_id])
        for delivery_id, batch_id, _ in deliveries
        if original_ids.get(batch_id, delivery_id) != delivery_id
    ]
    id_pairs = [
        (delivery_id, replay_id)
        for replay_id, _, original_id in replays
        for delivery_id in (replay_id, original_id)
    ]
    in_replay = F.col("delivery_id") == F.col("replay_id")
    count_diff = F.col("in_replay") - F.col("in_original")
    diff_df = (
        batch_df.filter(
            F.col("delivery_id").isin([delivery_id for delivery_id, _ in id_pairs])
        )
        .join(
            control_table(spark, id_pairs, "delivery_id long, replay_id long"),
            "delivery_id",
        )
        .groupBy("replay_id", fingerprint(COLUMNS).alias("content"))
        .agg(
            F.count_if(in_replay).alias("in_replay"),
            F.count_if(~in_replay).alias("in_original"),
        )
        .groupBy(F.col("replay_id").alias("delivery_id"))
        .agg(
            F.sum("in_replay").alias("replay_records"),
            F.sum("in_original").alias("original_records"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_in_replay"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_in_original"),
        )
    )
    schema = "delivery_id long, batch_id string, original_delivery_id long"
    return (
        control_table(spark, replays, schema)
        .join(diff_df, "delivery_id", "left")
        .fillna(0)
        .withColumn(
            "same_content", F.col("only_in_replay") + F.col("only_in_original") == 0
        )
    )


def distribution_drift(
    bronze_df: DataFrame,
    batch_df: DataFrame,
    deliveries: Sequence[Delivery],
    columns: Sequence[str] = DRIFT_COLUMNS,
) -> DataFrame:
    """Compute the total variation distance between each batch and the full load, per column.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between
    batch and baseline shares. This avoids joining baseline-only values to every batch.
    """
    counts_df = materialize(
        enrich(union_states(bronze_df, valid_batch_rows(batch_df, deliveries)))
        .unpivot("batch_no", list(columns), "column_name", "value")
        .groupBy("batch_no", "column_name", "value")
        .count()
    )
    group_keys = ["batch_no", "column_name"]
    totals_df = counts_df.groupBy(*group_keys).agg(F.sum("count").alias("records"))
    shares_df = join_groups(counts_df, totals_df, group_keys).withColumn(
        "share", F.col("count") / F.col("records")
    )
    is_baseline = F.col("batch_no") == FULL_LOAD_BATCH_NO
    baseline_df = shares_df.filter(is_baseline).select(
        "column_name", "value", F.col("share").alias("usual_share")
    )
    excess_share = F.greatest(
        F.col("share") - F.coalesce("usual_share", F.lit(0.0)), F.lit(0.0)
    )
    has_baseline = not counts_df.filter(is_baseline).isEmpty()
    drift_df = (
        join_groups(
            shares_df.filter(~is_baseline),
            baseline_df,
            ["column_name", "value"],
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("batch_records"),
            F.when(F.lit(has_baseline), F.least(F.sum(excess_share), F.lit(1.0))).alias(
                "distance"
            ),
            F.count_if(F.isnull("usual_share")).alias("new_values"),
        )
    )
    return (
        build_applied_batches(batch_df.sparkSession, deliveries)
        .withColumn("column_name", F.explode(F.lit(list(columns))))
        .join(drift_df, group_keys, "left")
        .select("batch_id", "column_name", "batch_records", "distance", "new_values")
        .fillna(0, ["batch_records", "new_values"])
    )
