"""Root cause frequency and recurrence analysis. Every function takes enriched incidents."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import elapsed_micros, micros
from emberlake.incidents import KEY, cause, duration_seconds, has_cause
from emberlake.operators.asof import asof_join
from emberlake.operators.joins import prepare_lookup, join_groups
from emberlake.operators.partitions import task_group
from emberlake.operators.running import accumulate_over_blocks, assign_range_blocks
from emberlake.scratch import materialize


def _incidents_with_cause(silver: DataFrame) -> DataFrame:
    return silver.filter(has_cause()).withColumn("cause", cause())


def rank_causes(silver: DataFrame) -> DataFrame:
    """Rank each category's causes by incident count, with total duration and cumulative share.

    Causes are high-cardinality free text (up to one per incident), so the ranking is distributed.
    """
    order_by = [F.desc("incident_count"), "cause"]
    cause_counts = (
        _incidents_with_cause(silver)
        .groupBy("category", "cause")
        .agg(
            F.count("*").alias("incident_count"),
            (F.coalesce(F.sum(duration_seconds()), F.lit(0)) / 60).alias(
                "total_minutes"
            ),
        )
    )
    causes = assign_range_blocks(cause_counts, ["category"], order_by)
    ranked = accumulate_over_blocks(
        causes,
        ["category"],
        order_by,
        {"cause_rank": (F.sum, F.lit(1)), "covered": (F.sum, F.col("incident_count"))},
    )
    totals = causes.groupBy("category").agg(F.sum("incident_count").alias("total"))
    share = F.col("covered") / F.col("total")
    return join_groups(ranked, prepare_lookup(totals), ["category"]).select(
        *cause_counts.columns, "cause_rank", share.alias("cumulative_share")
    )


def find_frequent_causes(silver: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the approximate frequent causes for each severity.

    Returns every cause with at least ``min_support`` of the incidents and none below half of it.
    Tasks shuffle fixed-size frequent-items sketches instead of the long tail of causes. The error
    of an m-item sketch is at most 3.5/m of the rows, here less than a quarter of ``min_support``.
    """
    k = F.lit(math.ceil(2 / min_support))
    sketch_size = F.lit(math.ceil(16 / min_support))
    sketch = F.call_function("approx_top_k_accumulate", F.col("cause"), sketch_size)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    top_causes = F.call_function("approx_top_k_estimate", merged_sketch, k)
    return (
        _incidents_with_cause(silver)
        .groupBy("severity", task_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("severity")
        .agg(top_causes.alias("leaders"), F.sum("rows").alias("severity_total"))
        .select(
            "severity",
            F.inline("leaders").alias("cause", "approx_count"),
            "severity_total",
        )
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("severity_total"))
    )


def find_recurrences(
    silver: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Match incidents to the latest fix for the same service and cause within ``lookback``."""
    join_keys = ["service", "cause"]
    incidents = materialize(
        _incidents_with_cause(silver)
        .filter(F.isnotnull("service"))
        .select(KEY, *join_keys, "created_at", "resolved_at", "resolution")
    )
    matched = asof_join(
        incidents.select(KEY, *join_keys, "created_at"),
        incidents.drop("created_at"),
        join_keys,
        row_id=KEY,
        row_time="created_at",
        event_time="resolved_at",
        prefer=[KEY],
        name="fix",
    )
    return matched.filter(
        elapsed_micros("fix.resolved_at", "created_at") <= micros(lookback)
    ).select(
        KEY,
        *join_keys,
        "created_at",
        F.col(f"fix.{KEY}").alias("previous_incident_id"),
        F.col("fix.resolved_at").alias("previous_resolved_at"),
        F.col("fix.resolution").alias("previous_resolution"),
    )
