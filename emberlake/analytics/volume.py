"""Incident volume over time. Every function takes enriched (Silver) incidents.

Window functions here run over daily aggregates, so a hot service does not cause partition skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import mean_minutes, utc_month
from emberlake.operators.quantiles import (
    observation_count,
    quantile,
    value_total,
    with_ranks,
)
from emberlake.operators.running import add_running_totals
from emberlake.operators.subtotals import compute_subtotals
from emberlake.plans.gold import summary_aggregates, with_mean_duration
from emberlake.scratch import materialize_with_metric

_ROLLUP_LEVELS = {
    "region": ("created_month", "service", "region"),
    "service": ("created_month", "service"),
    "month": ("created_month",),
    "all": (),
}


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Summarize by month, service and region with subtotals. Means weight incidents equally."""
    base_summary = silver.groupBy(
        utc_month("created_at").alias("created_month"), "service", "region"
    ).agg(*summary_aggregates())
    return with_mean_duration(
        compute_subtotals(base_summary, _ROLLUP_LEVELS, "rollup_level")
    )


def detect_spike_days(
    silver: DataFrame, baseline_days: int = 28, z_threshold: int = 3, min_count: int = 3
) -> DataFrame:
    """Find days when a service's count is over ``z_threshold`` stddevs above its trailing mean.

    Days without incidents count as 0, and a day is evaluated only once a full baseline exists. The
    comparison uses exact integer arithmetic, so a count exactly on the threshold is never a spike.
    """
    daily, first_day = materialize_with_metric(
        silver.filter(F.isnotnull("service"))
        .groupBy("service", "created_date")
        .agg(F.count("*").alias("incident_count"))
        .withColumn("day", F.unix_date("created_date")),
        F.min("day"),
    )
    baseline_window = (
        Window.partitionBy("service").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    count = F.col("incident_count").cast("decimal(14)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    sum_sq = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    stats = daily.withColumns(
        {"total": total, "spread": baseline_days * sum_sq - total * total}
    )
    scaled_deviation = baseline_days * count - F.col("total")
    return stats.filter(
        (F.col("day") - F.lit(first_day) >= baseline_days)
        & (count >= min_count)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * F.col("spread"))
    ).select(
        "service",
        "created_date",
        "incident_count",
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt("spread") / baseline_days).alias("baseline_stddev"),
    )


def compute_interarrival_stats(silver: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum time between consecutive incidents per service."""
    second = F.col("second")
    counts_per_second = (
        silver.filter(F.isnotnull("service"))
        .groupBy("service", F.unix_seconds("created_at").alias("second"))
        .agg(F.count("*").alias("incidents"))
    )
    lagged = add_running_totals(
        counts_per_second,
        ["service"],
        ["second"],
        {"previous": (F.max, second)},
        include_current=False,
    )
    # One incident per second gets the gap since the last arrival (null if none); the rest get 0.
    arrivals = F.stack(
        F.lit(2),
        *(second - F.col("previous"), F.lit(1).cast("long"), F.col("previous")),
        *(F.lit(0).cast("long"), F.col("incidents") - 1, second),
    )
    gaps = (
        lagged.select("service", arrivals.alias("value", "arrivals", "since"))
        .filter(F.col("arrivals") > 0)
        .groupBy("service", "value")
        .agg(F.sum("arrivals").alias("weight"), F.min("since").alias("since"))
    )
    return (
        with_ranks(gaps, ["service"])
        .groupBy("service")
        .agg(
            F.sum("weight").alias("incident_count"),
            mean_minutes(value_total(), observation_count()).alias("mean_gap_minutes"),
            (quantile(0.5) / 60).alias("median_gap_minutes"),
            (F.max("value") / 60).alias("max_gap_minutes"),
            F.timestamp_seconds(F.max_by("since", "value")).alias("longest_gap_start"),
        )
    )
