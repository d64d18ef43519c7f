"""Top-k row selection, per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the limit in every map task before the shuffle, so even a
    skewed group sends at most ``k`` rows per map task to the window.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group by ``order``."""
    return top_k(df, keys, order, 1, "_rank").drop("_rank")


def first_rows(
    df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, numbered from 1, without a full sort."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
