"""Operators on time intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.running import (
    BLOCK,
    Accumulation,
    accumulate_over_blocks,
    assign_range_blocks,
    add_running_totals,
)


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    totals: Mapping[str, Accumulation],
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key and aggregate ``totals`` over them.

    An interval starts a new period if all earlier intervals ended before it. Intervals are first
    merged within evenly sized blocks, then only the two boundary segments of each block are merged
    across blocks. For any key, a task therefore processes at most one block, or two rows per block.
    """
    merge_aggs = [
        F.max(end_col).alias(end_col),
        *[agg_func(name).alias(name) for name, (agg_func, _) in totals.items()],
    ]
    by_start = (
        df.withColumns({name: value for name, (_, value) in totals.items()})
        .groupBy(*keys, start_col)
        .agg(*merge_aggs)
    )
    running_max_end = {"_reach": (F.max, F.col(end_col))}
    blocks = assign_range_blocks(by_start, keys, [start_col])
    with_max_end = accumulate_over_blocks(
        blocks, keys, [start_col], running_max_end, include_current=False
    )

    period_start = F.when(
        F.isnull("_reach") | (F.col("_reach") < F.col(start_col)), F.col(start_col)
    )
    block_window = Window.partitionBy(*keys, BLOCK)
    segments = (
        with_max_end.withColumn(
            "_opened", F.max(period_start).over(block_window.orderBy(start_col))
        )
        .groupBy(*keys, BLOCK, "_opened")
        .agg(*merge_aggs)
    )

    is_interior = F.col("_opened") < F.max("_opened").over(block_window)
    merge_window = Window.partitionBy(*keys, "_inner_of").orderBy(BLOCK, "_opened")
    return (
        segments.withColumn("_inner_of", F.when(is_interior, F.col(BLOCK)))
        .withColumn(start_col, F.max("_opened").over(merge_window))
        .groupBy(*keys, "_inner_of", start_col)
        .agg(*merge_aggs)
        .drop("_inner_of")
    )


def count_concurrent_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count the ``started`` and ``active`` intervals per key at each start time (``instant``).

    Intervals are half-open: the start is inclusive and the end is exclusive.
    """
    endpoints = F.array(
        F.struct(F.col(start_col).alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias("instant"), F.lit(-1).alias("step")),
    )
    endpoint_counts = (
        df.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "instant")
        .agg(
            F.count_if(F.col("step") > 0).alias("started"), F.count("*").alias("_edges")
        )
    )
    net_change = 2 * F.col("started") - F.col("_edges")
    active_counts = add_running_totals(
        endpoint_counts, keys, ["instant"], {"active": (F.sum, net_change)}
    )
    return active_counts.filter(F.col("started") > 0).drop("_edges")
