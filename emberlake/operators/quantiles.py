"""Exact quantiles of integer values, computed from a histogram.

Spark's built-in ``percentile`` holds a group's values in memory. This module counts equal values
before the shuffle and derives quantiles from the cumulative counts::

    ranked = with_ranks(histogram(df, keys, seconds), keys)
    ranked.groupBy(*keys).agg(quantile(0.5))

A histogram has the key columns, ``value`` and ``weight``. Null values are counted but not ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.joins import join_groups
from emberlake.operators.running import accumulate_over_blocks, assign_range_blocks


def histogram(df: DataFrame, keys: Sequence[Column | str], value: Column) -> DataFrame:
    """Count the occurrences of each ``value`` per group."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def _non_null_weight() -> Column:
    return F.when(F.isnotnull("value"), F.col("weight")).otherwise(0)


def with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative weights required by :func:`quantile` to a histogram.

    Each group's distinct values are sorted in a single task. Their number is bounded by the value
    range, regardless of the input row count.
    """
    group_window = Window.partitionBy(*keys).orderBy("value")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_through": observation_count().over(running_window),
            "_size": observation_count().over(full_window),
        }
    )


def with_ranks_in_blocks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`with_ranks` for a few high-cardinality groups, splitting each across tasks."""
    blocks = assign_range_blocks(counts, keys, ["value"])
    ranked = accumulate_over_blocks(
        blocks, keys, ["value"], {"_through": (F.sum, _non_null_weight())}
    )
    return join_groups(
        ranked, blocks.groupBy(*keys).agg(observation_count().alias("_size")), keys
    )


def observation_count() -> Column:
    """Return an aggregate that counts a group's non-null values."""
    return F.sum(_non_null_weight())


def value_total() -> Column:
    """Return an aggregate that sums a group's values."""
    return F.sum(F.col("value") * F.col("weight"))


def quantile(fraction: float) -> Column:
    """Return an aggregate that linearly interpolates at zero-based index ``fraction * (n - 1)``."""
    position = (F.col("_size") - 1) * fraction
    lower = F.min(F.when(F.col("_through") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
