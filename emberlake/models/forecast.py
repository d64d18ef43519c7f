"""Daily incident volume forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.scratch import materialize_with_metric

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 42


def _weekday_factors(weekday_totals: dict[int, int], days: range) -> list[float]:
    """Return each weekday's seasonal factor relative to the daily mean over ``days``.

    Each weekday is smoothed with one extra average day, so an unobserved weekday has a factor of 1.
    """
    if not weekday_totals:
        return [1.0] * DAYS_PER_WEEK
    daily_mean = sum(weekday_totals.values()) / len(days)
    occurrences = [
        len(days[(weekday - days.start) % DAYS_PER_WEEK :: DAYS_PER_WEEK])
        for weekday in range(DAYS_PER_WEEK)
    ]
    return [
        (weekday_totals.get(weekday, 0) / daily_mean + 1) / (count + 1)
        for weekday, count in enumerate(occurrences)
    ]


def backtest_last_week(silver: DataFrame) -> DataFrame:
    """Return forecast and actual counts per service for the last seven days, fit on earlier days.

    The forecast is the service's level multiplied by a weekday factor. The level is an
    exponentially weighted daily mean in which days without incidents count as 0. Weekday factors
    are pooled across services because most have too few incidents to estimate weekly seasonality.
    """
    day = F.col("day")
    daily_counts, last_day = materialize_with_metric(
        silver.filter(F.isnotnull("service"))
        .groupBy("service", F.unix_date("created_date").alias("day"))
        .agg(F.count("*").alias("actual_count")),
        F.coalesce(F.max(day), F.lit(0)),
    )
    week_start = last_day - DAYS_PER_WEEK + 1
    history = daily_counts.filter(day < week_start)
    weekday = F.pmod(day, F.lit(DAYS_PER_WEEK))
    weekday_stats = (
        history.groupBy(weekday).agg(F.sum("actual_count"), F.min(day)).collect()
    )
    days = range(
        min((first_day for _, _, first_day in weekday_stats), default=week_start),
        week_start,
    )
    factors = _weekday_factors({dow: total for dow, total, _ in weekday_stats}, days)

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    exposure = sum(
        decay ** (week_start - epoch_day) * factors[epoch_day % DAYS_PER_WEEK]
        for epoch_day in days
    )
    weighted_count = F.sum(
        F.col("actual_count") * F.pow(F.lit(decay), week_start - day)
    )
    return (
        history.groupBy("service")
        .agg(F.try_divide(weighted_count, F.lit(exposure)).alias("level"))
        .withColumn("day", F.explode(F.sequence(F.lit(week_start), F.lit(last_day))))
        .join(daily_counts.filter(day >= week_start), ["service", "day"], "left")
        .select(
            "service",
            F.date_from_unix_date(day).alias("forecast_date"),
            F.coalesce("actual_count", F.lit(0)).alias("actual_count"),
            (F.col("level") * F.get(F.lit(factors), weekday)).alias("forecast_count"),
        )
    )
