"""Downtime and availability metrics that do not double-count overlapping incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import DAY, elapsed_seconds, time_bucket
from emberlake.operators.intervals import merge_intervals

_LOCATION_KEYS = ("service", "region")


def outage_periods(silver: DataFrame) -> DataFrame:
    """Merge incidents with an end time into continuous outage periods per service and region."""
    finished = silver.filter(
        F.isnotnull("service") & F.isnotnull("region") & F.isnotnull("resolved_at")
    )
    periods = merge_intervals(
        finished.withColumnsRenamed(
            {"created_at": "period_start", "resolved_at": "period_end"}
        ),
        _LOCATION_KEYS,
        "period_start",
        "period_end",
        {
            "incident_count": (F.sum, F.lit(1)),
            "worst_priority": (F.min, F.col("severity_priority")),
        },
    )
    return periods.withColumn(
        "outage_minutes", elapsed_seconds("period_start", "period_end") / 60
    )


def daily_availability(periods: DataFrame) -> DataFrame:
    """Split outages at UTC midnight and compute downtime and availability per affected day."""
    seconds_per_day = int(DAY.total_seconds())
    days = F.sequence(time_bucket("period_start", DAY), time_bucket("period_end", DAY))
    day_start = F.col("day") * seconds_per_day
    clipped_start = F.greatest(F.unix_seconds("period_start"), day_start)
    clipped_end = F.least(F.unix_seconds("period_end"), day_start + seconds_per_day)
    return (
        periods.withColumn("day", F.explode(days))
        .withColumn("seconds", clipped_end - clipped_start)
        .filter(F.col("seconds") > 0)
        .groupBy(
            *_LOCATION_KEYS,
            F.date_from_unix_date(F.col("day").cast("int")).alias("outage_date")
        )
        .agg(
            F.count("*").alias("outage_count"),
            (F.sum("seconds") / 60).alias("outage_minutes"),
            (1 - F.sum("seconds") / seconds_per_day).alias("availability"),
        )
    )
