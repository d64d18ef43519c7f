"""Running aggregates that avoid sorting all rows of a skewed key in one task.

A regular window sends all rows of a key to a single task. This module range-partitions by key and
sort order into evenly sized blocks, so a skewed key spans many blocks however its rows are
distributed. Each block is aggregated, and the block totals are accumulated (one row per key and
block). Each block then runs its own window, using the total of the preceding blocks as an offset.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.scratch import materialize

BLOCK = "_block"

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Accumulation = tuple[Callable[[Column | str], Column], Column]


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``BLOCK``, a range partition id that is non-decreasing in ``order`` within each key.

    Spark picks range boundaries by sampling, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))


def accumulate_over_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Accumulation],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Compute :func:`add_running_totals` for rows that are already assigned to blocks.

    ``blocks`` must come from :func:`assign_range_blocks` with the same keys and order.
    """

    def build_aggregates(window=None) -> dict[str, Column]:
        exprs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
        return {
            name: expr.over(window) if window else expr for name, expr in exprs.items()
        }

    values = {name: value for name, (_, value) in totals.items()}
    data_rows = blocks.withColumns({"_is_row": F.lit(True), **values})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        data_rows.groupBy(*keys, BLOCK)
        .agg(*[expr.alias(name) for name, expr in build_aggregates().items()])
        .withColumns({"_is_row": F.lit(False), **build_aggregates(preceding_blocks)})
        .dropna("all", subset=list(totals))
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        data_rows.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(build_aggregates(running_window))
        .filter("_is_row")
        .drop("_is_row")
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Accumulation],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate for each of ``totals``, grouped by ``keys`` and sorted by ``order``.

    Rows that tie in ``order`` stay in the same block and are accumulated in arbitrary order.
    """
    blocks = assign_range_blocks(df, keys, order)
    return accumulate_over_blocks(
        blocks, keys, order, totals, include_current=include_current
    ).drop(BLOCK)
