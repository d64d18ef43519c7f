"""Sessionization of events by key, based on an inactivity gap.

Time is divided into buckets as wide as the gap. All events of a key in one bucket belong to the
same session, so they are aggregated before the shuffle and only the buckets are sorted. The number
of buckets per key is bounded by the time range, regardless of the event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import elapsed_micros, micros, time_bucket
from emberlake.operators.joins import join_groups

SESSION = "_session"


def assign_session_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add a per-key ``SESSION`` id, starting a new session after inactivity longer than ``gap``.

    Each key's intervals are sorted in a single task, so there should be only a few per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(
        SESSION, elapsed_micros(prev_max_end, start_col) > micros(gap)
    ).withColumn(SESSION, F.count_if(SESSION).over(window))


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    gap: timedelta,
    label: str,
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the ``label`` and row count (``size``) of each session.

    The label is the minimum of the ``label`` column within the session. Inactivity of exactly
    ``gap`` does not end a session. Rows with a null key or time have no session and get null.
    """
    bucketed = df.withColumn("_cell", time_bucket(time, gap))
    bucket_keys = [*keys, "_cell"]
    bucket_stats = (
        bucketed.dropna(subset=bucket_keys)
        .groupBy(*bucket_keys)
        .agg(
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
            F.min(label).alias("_label"),
            F.count("*").alias("_size"),
        )
    )
    session_window = Window.partitionBy(*keys, SESSION)
    summary = F.struct(
        F.min("_label").over(session_window).alias("label"),
        F.sum("_size").over(session_window).alias("size"),
    )
    sessionized = assign_session_ids(bucket_stats, keys, "_first", "_last", gap)
    sessions = sessionized.select(*bucket_keys, summary.alias(name))
    return join_groups(bucketed, sessions, bucket_keys, "left").drop("_cell")
