"""Duplicate key detection.

Keys are counted with ``groupBy`` so that partial aggregation reduces hot keys before the shuffle.
A window count would send all rows for a hot key to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.rows import join_matching_names
from emberlake.operators.joins import prepare_lookup, join_counted, join_groups
from emberlake.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Null keys are grouped together."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _has_conflicting_values(column: str) -> Column:
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return is_partly_null | (F.min(column) != F.max(column))


def describe_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile each duplicate key to distinguish exact duplicates from conflicting records.

    Returns ``row_count``, ``distinct_rows``, the comma-separated ``conflicting_columns``, and
    ``frequency_rank``, a dense rank in which 1 is the most frequent key.
    """
    conflicts = join_matching_names(
        {name: _has_conflicting_values(name) for name in df.columns if name not in keys}
    )
    duplicate_stats = materialize(
        join_counted(df, find_duplicate_keys(df, keys), keys, "row_count", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            conflicts.alias("conflicting_columns"),
        )
    )
    # N rows have fewer than sqrt(2N) distinct counts, so an unpartitioned window is safe here.
    ranks = (
        duplicate_stats.select("row_count")
        .distinct()
        .withColumn(
            "frequency_rank", F.row_number().over(Window.orderBy(F.desc("row_count")))
        )
    )
    return join_groups(duplicate_stats, prepare_lookup(ranks), ["row_count"])
