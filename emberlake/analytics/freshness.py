"""Data freshness metrics based on ingestion lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import elapsed_seconds, utc_date
from emberlake.operators.quantiles import histogram, quantile, with_ranks


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def lag_by_source(incidents: DataFrame, late_after_seconds: int = 1_800) -> DataFrame:
    """Summarize the lag from an incident's last event to its ingestion, by source and day.

    A negative lag indicates clock skew. Such records are counted as early and excluded from the
    median and maximum.
    """
    keys = ["source_system", "ingest_date"]
    lag = elapsed_seconds(F.coalesce("resolved_at", "created_at"), "ingested_at")
    ingested = incidents.filter(F.isnotnull("ingested_at")).withColumn(
        "ingest_date", utc_date("ingested_at")
    )
    return (
        with_ranks(histogram(ingested, keys, F.when(lag >= 0, lag)), keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("record_count"),
            _weighted_count_if(F.isnull("value")).alias("early_count"),
            _weighted_count_if(F.col("value") > late_after_seconds).alias("late_count"),
            quantile(0.5).alias("median_lag_seconds"),
            F.max("value").alias("max_lag_seconds"),
        )
    )
