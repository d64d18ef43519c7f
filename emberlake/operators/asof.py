"""As-of join that matches each row to the nearest event for its key without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.ranking import first_per_group
from emberlake.operators.running import add_running_totals


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    row_time: Column | str,
    event_time: str,
    prefer: Sequence[Column | str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add a struct column ``name`` with the key's latest event at or before ``row_time``, or null.

    If ``forward`` is true, match the earliest event at or after that time instead. Ties between
    events with the same timestamp are broken by the ``prefer`` ordering. Rows and events are
    unioned into one timeline and the latest event is forward-filled. Rows with the same timestamp
    are ordered by a hash of ``row_id``, so hot keys and hot timestamps are spread across tasks.
    """
    direction = -1 if forward else 1
    payload_cols = [column for column in events.columns if column not in keys]
    timed_events = events.filter(F.isnotnull(event_time)).withColumn(
        "_tick", F.unix_micros(event_time) * direction
    )
    right = first_per_group(timed_events, [*keys, "_tick"], prefer).select(
        *keys,
        "_tick",
        F.struct("_tick", F.struct(*payload_cols).alias("event")).alias("_nearest"),
    )
    left = df.withColumns(
        {"_tick": F.unix_micros(row_time) * direction, "_request": F.xxhash64(row_id)}
    )
    # Nulls sort first, so events precede rows with the same timestamp and follow rows without one.
    timeline = add_running_totals(
        left.unionByName(right, allowMissingColumns=True),
        keys,
        order=["_tick", "_request"],
        totals={"_nearest": (F.max, F.col("_nearest"))},
    )
    return timeline.filter(F.isnotnull("_request")).select(
        *df.columns, F.col("_nearest.event").alias(name)
    )
