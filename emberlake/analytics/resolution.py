"""Resolution time metrics. Every function takes enriched (Silver) incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import mean_minutes, utc_month
from emberlake.incidents import KEY, duration_seconds
from emberlake.operators.quantiles import (
    histogram,
    observation_count,
    quantile,
    with_ranks_in_blocks,
)
from emberlake.operators.ranking import top_k
from emberlake.plans.gold import resolved_incidents
from emberlake.scratch import materialize_with_metric

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
HORIZONS_MINUTES = (15, 60, 240, 1440, 10080)

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def compute_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact resolution time percentiles by severity, per service and overall."""
    keys = ["all_services", "service", "severity"]
    scoped = (
        resolved_incidents(silver)
        .withColumn("all_services", F.explode(F.lit([False, True])))
        .withColumn("service", F.when(~F.col("all_services"), F.col("service")))
    )
    return (
        with_ranks_in_blocks(histogram(scoped, keys, duration_seconds()), keys)
        .groupBy(*keys)
        .agg(
            observation_count().alias("resolved_incident_count"),
            *[
                (quantile(fraction) / 60).alias(name)
                for name, fraction in PERCENTILES.items()
            ],
            (F.max("value") / 60).alias("max_minutes"),
        )
    )


def approximate_resolution_stats(silver: DataFrame) -> DataFrame:
    """Compute daily and monthly resolution stats in one shuffle, using an approximate median."""
    day = F.col("resolution_date")
    periods = F.stack(
        F.lit(2), F.lit("day"), day, F.lit("month"), F.trunc(day, "month")
    )
    return (
        resolved_incidents(silver)
        .select(
            periods.alias("period_kind", "period_start"),
            "service",
            "severity",
            duration_seconds().alias("seconds"),
        )
        .groupBy("period_kind", "period_start", "service", "severity")
        .agg(
            F.count("*").alias("resolved_incident_count"),
            mean_minutes(F.sum("seconds"), F.count("seconds")).alias(
                "avg_resolution_minutes"
            ),
            (F.percentile_approx("seconds", 0.5, MEDIAN_ACCURACY) / 60).alias(
                "approx_median_minutes"
            ),
            (F.max("seconds") / 60).alias("max_resolution_minutes"),
        )
    )


def weekly_trend(silver: DataFrame) -> DataFrame:
    """Compute each service's mean time to resolve over a rolling 7 days and the prior 7 days."""
    daily = (
        resolved_incidents(silver)
        .groupBy("service", "resolution_date")
        .agg(
            F.count("*").alias("resolved_today"),
            F.sum(duration_seconds()).alias("seconds"),
        )
    )
    service_window = Window.partitionBy("service").orderBy("day")

    def build_weekly_metrics(suffix: str, offset_days: int) -> list[Column]:
        week_window = service_window.rangeBetween(-offset_days - 6, -offset_days)
        resolved_count = F.coalesce(F.sum("resolved_today").over(week_window), F.lit(0))
        mean = mean_minutes(F.sum("seconds").over(week_window), resolved_count)
        return [
            resolved_count.alias(f"resolved_{suffix}"),
            mean.alias(f"avg_minutes_{suffix}"),
        ]

    return daily.withColumn("day", F.unix_date("resolution_date")).select(
        "service",
        "resolution_date",
        "resolved_today",
        *build_weekly_metrics("7d", 0),
        *build_weekly_metrics("prior_7d", 7),
    )


def estimate_survival(
    silver: DataFrame, horizons_minutes: Sequence[int] = HORIZONS_MINUTES
) -> DataFrame:
    """Estimate the probability of being unresolved at each horizon, by severity and category.

    Uses the Kaplan-Meier estimator. Incidents without an end time are right-censored at the latest
    timestamp in the data. Durations beyond the last horizon share one bucket, which leaves the
    estimates unchanged and limits each group to one row per second up to that horizon.
    """
    keys = ["severity", "category"]
    duration_cap = F.lit(max(horizons_minutes) * 60 + 1)
    is_resolved = F.isnotnull("resolved_at")
    grouped, as_of = materialize_with_metric(
        silver.groupBy(
            *keys,
            F.when(is_resolved, F.least(duration_seconds(), duration_cap)).alias(
                "lasted"
            ),
            F.when(~is_resolved, F.unix_seconds("created_at")).alias("open_since"),
        ).agg(
            F.count("*").alias("leaving"),
            F.count("resolved_at").alias("resolved"),
            F.max(F.greatest("created_at", "resolved_at")).alias("last_seen"),
        ),
        F.unix_seconds(F.max("last_seen")),
    )
    duration = F.coalesce(
        "lasted", F.least(F.lit(as_of) - F.col("open_since"), duration_cap)
    )
    event_table = grouped.groupBy(*keys, duration.alias("seconds")).agg(
        F.sum("leaving").alias("leaving"), F.sum("resolved").alias("resolved")
    )
    at_risk = F.sum("leaving").over(
        Window.partitionBy(*keys).orderBy(F.desc("seconds"))
    )

    def estimate_at_horizon(minutes: int) -> Column:
        in_horizon = F.col("seconds") <= minutes * 60
        return F.struct(
            F.lit(minutes).alias("horizon_minutes"),
            F.sum("leaving").alias("incident_count"),
            F.sum(F.when(in_horizon, F.col("resolved")).otherwise(0)).alias(
                "resolved_by_horizon"
            ),
            F.product(F.when(in_horizon, F.col("staying")).otherwise(1.0)).alias(
                "unresolved_probability"
            ),
        )

    return (
        event_table.withColumn("staying", 1 - F.col("resolved") / at_risk)
        .groupBy(*keys)
        .agg(F.array(*map(estimate_at_horizon, horizons_minutes)).alias("curve"))
        .select(*keys, F.inline("curve"))
    )


def get_costliest_incidents(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` resolved incidents by user-minutes lost, per service and month."""
    # Cast to decimal because a very large user count times a large duration overflows a long.
    user_seconds = F.col("affected_users").cast("decimal(10)") * duration_seconds()
    scored = (
        resolved_incidents(silver)
        .filter(F.isnotnull("affected_users"))
        .withColumns(
            {"resolution_month": utc_month("resolved_at"), "user_seconds": user_seconds}
        )
    )
    keys = ["service", "resolution_month"]
    return top_k(scored, keys, [F.desc("user_seconds"), KEY], k, "impact_rank").select(
        *keys,
        "impact_rank",
        KEY,
        "severity",
        "affected_users",
        F.col("incident_duration_minutes").alias("duration_minutes"),
        (F.col("user_seconds").cast("double") / 60).alias("user_minutes"),
    )
