"""Record count reconciliation across layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_by_service(df: DataFrame, **measures: Column) -> DataFrame:
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return df.groupBy(F.trim("service").alias("service")).agg(*sums)


def reconcile(
    raw: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    summary: DataFrame,
    resolution: DataFrame,
) -> DataFrame:
    """Count incidents per service in each layer; ``balanced`` is true if the counts reconcile."""
    layer_counts = [
        _sum_by_service(raw, raw_records=F.lit(1)),
        _sum_by_service(quarantine, quarantined_records=F.lit(1)),
        _sum_by_service(silver, silver_records=F.lit(1)),
        _sum_by_service(
            summary,
            summary_incidents=F.col("incident_count"),
            summary_resolved=F.col("resolved_count"),
        ),
        _sum_by_service(
            resolution, resolution_incidents=F.col("resolved_incident_count")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_counts
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns[1:]
    ]
    is_balanced = (
        (F.col("raw_records") == F.col("quarantined_records") + F.col("silver_records"))
        & (F.col("silver_records") == F.col("summary_incidents"))
        & (F.col("summary_resolved") == F.col("resolution_incidents"))
    )
    return combined.groupBy("service").agg(*totals).withColumn("balanced", is_balanced)
