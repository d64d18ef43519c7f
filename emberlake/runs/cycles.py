"""Reconstruct hourly refresh cycles from the separate Silver and Gold job logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import HOUR, elapsed_micros, time_bucket, utc_hour
from emberlake.sources.run_log import (
    FAILED,
    RESOLUTION_JOB,
    SILVER_JOB,
    SUCCESS,
    SUMMARY_JOB,
)

_JOBS = {"silver": SILVER_JOB, "summary": SUMMARY_JOB, "resolution": RESOLUTION_JOB}


def _job_field_array(field: str) -> Column:
    return F.array(*[F.col(f"{name}.{field}") for name in _JOBS])


def summarize_refresh_cycles(runs_df: DataFrame) -> DataFrame:
    """Return the latest job states and preceding missed hours per site and UTC hour with a run.

    A Gold job with no run is ``skipped`` if Silver ran but did not succeed. Otherwise, a job with
    no run record is ``missing``. The window sorts hourly aggregates, so each site's partition is
    bounded by the number of hours covered.
    """
    status = F.col("status")
    state = F.when(status == SUCCESS, "succeeded").when(status == FAILED, "failed")
    run = F.struct(
        "started_at",
        "run_id",
        "finished_at",
        state.otherwise("unfinished").alias("state"),
    )
    latest_runs = [
        F.max(F.when(F.col("job_name") == job, run)).alias(name)
        for name, job in _JOBS.items()
    ]

    default_state = F.when(F.col("silver.state") != "succeeded", "skipped").otherwise(
        "missing"
    )
    is_complete = F.forall(
        _job_field_array("state"), lambda state: state.eqNullSafe("succeeded")
    )
    start_times = _job_field_array("started_at")
    end_times = _job_field_array("finished_at")
    seconds = elapsed_micros(F.array_min(start_times), F.array_max(end_times)) / 1e6
    hour = time_bucket("cycle_hour", HOUR)
    missed_hours = (
        hour - F.lag(hour).over(Window.partitionBy("site").orderBy("cycle_hour")) - 1
    )
    return (
        runs_df.filter(F.col("job_name").isin(*_JOBS.values()))
        .groupBy("site", utc_hour("started_at").alias("cycle_hour"))
        .agg(*latest_runs)
        .select(
            "site",
            "cycle_hour",
            *[
                F.coalesce(f"{name}.state", default_state).alias(f"{name}_state")
                for name in _JOBS
            ],
            is_complete.alias("complete"),
            F.when(is_complete & F.forall(end_times, F.isnotnull), seconds).alias(
                "cycle_seconds"
            ),
            F.coalesce(missed_hours, F.lit(0)).alias("missed_hours_before"),
        )
    )
