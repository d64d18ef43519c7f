"""Incident backlog and team workload metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import micros, utc_date
from emberlake.incidents import KEY, OPEN
from emberlake.operators.intervals import count_concurrent_intervals
from emberlake.scratch import materialize_with_metric

# Exclusive upper bound of each age bucket. The first matching bucket applies.
AGE_BUCKETS = {
    "under_1d": timedelta(days=1),
    "1d_to_7d": timedelta(days=7),
    "7d_to_30d": timedelta(days=30),
}
OLDEST_BUCKET = "30d_or_more"


def daily_backlog(silver: DataFrame) -> DataFrame:
    """Compute each service's end-of-day backlog for days when an incident opened or closed."""
    events = F.stack(
        F.lit(2),
        F.col("created_date"),
        F.lit(True),
        utc_date("resolved_at"),
        F.lit(False),
    )
    running_window = Window.partitionBy("service").orderBy("backlog_date")
    return (
        silver.select("service", events.alias("backlog_date", "opens"))
        .filter(F.isnotnull("backlog_date"))
        .groupBy("service", "backlog_date")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
    )


def open_by_age(snapshot: DataFrame) -> DataFrame:
    """Summarize open incidents by team, severity and age, as of the snapshot's latest incident."""
    snapshot, as_of = materialize_with_metric(
        snapshot.select(
            KEY, "created_at", "status", "resolver_team", "severity", "affected_users"
        ),
        F.max(F.unix_micros("created_at")),
    )
    buckets = [
        F.when(F.col("age") < micros(limit), label)
        for label, limit in AGE_BUCKETS.items()
    ]
    oldest = F.min(F.struct("created_at", KEY))
    return (
        snapshot.filter(F.col("status") == OPEN)
        .withColumn("age", F.lit(as_of) - F.unix_micros("created_at"))
        .withColumn("age_band", F.coalesce(*buckets, F.lit(OLDEST_BUCKET)))
        .groupBy("resolver_team", "severity", "age_band")
        .agg(
            F.count("*").alias("open_count"),
            F.coalesce(F.sum("affected_users"), F.lit(0)).alias("affected_users"),
            oldest[KEY].alias("oldest_incident_id"),
            oldest["created_at"].alias("oldest_created_at"),
        )
    )


def peak_load(silver: DataFrame) -> DataFrame:
    """Compute each team's daily peak concurrency and its timestamp, over finished incidents."""
    finished = silver.filter(F.isnotnull("resolver_team") & F.isnotnull("resolved_at"))
    return (
        count_concurrent_intervals(
            finished, ["resolver_team"], "created_at", "resolved_at"
        )
        .groupBy("resolver_team", utc_date("instant").alias("load_date"))
        .agg(
            F.sum("started").alias("started_count"),
            F.max("active").alias("peak_active"),
            F.min(F.struct(-F.col("active"), "instant"))["instant"].alias("peak_at"),
        )
    )
