"""Job health, staleness and lineage reports built from parsed run logs across sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import elapsed_micros, utc_date
from emberlake.operators.asof import asof_join
from emberlake.operators.joins import join_groups
from emberlake.operators.ranking import first_per_group
from emberlake.operators.running import add_running_totals
from emberlake.scratch import materialize
from emberlake.sources.run_log import (
    FAILED,
    RESOLUTION_JOB,
    SILVER_JOB,
    SUCCESS,
    SUMMARY_JOB,
)

_JOB_KEYS = ("site", "job_name")
_RUN_ORDER = ("started_at", "run_id")


def deduplicate_runs(log_df: DataFrame) -> DataFrame:
    """Keep the latest record per site and run, ignoring any without a run ID, job or start time."""
    valid_df = log_df.dropna(subset=["run_id", "job_name", "started_at"])
    return first_per_group(
        valid_df, ["site", "run_id"], [F.desc("file_name"), F.desc("line_no")]
    )


def _has_status(status: str) -> Column:
    return F.col("status").eqNullSafe(status)


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest run, last published version and runs since success per site and job."""
    outcome_columns = (
        "status",
        "error_message",
        "finished_at",
        "published_version_path",
    )
    runs_df = materialize(runs_df.select(*_JOB_KEYS, *_RUN_ORDER, *outcome_columns))
    success = F.struct(
        F.struct(*_RUN_ORDER).alias("position"), "finished_at", "published_version_path"
    )
    last_success_df = runs_df.groupBy(*_JOB_KEYS).agg(
        F.max(F.when(_has_status(SUCCESS), success)).alias("success")
    )
    is_after_success = F.isnull("success") | (
        F.struct(*_RUN_ORDER) > F.col("success.position")
    )
    return (
        join_groups(runs_df, last_success_df, _JOB_KEYS)
        .groupBy(*_JOB_KEYS, "success")
        .agg(
            F.max(F.struct(*_RUN_ORDER, "status", "error_message")).alias("last"),
            F.count_if(is_after_success).alias("runs_since_success"),
        )
        .select(
            *_JOB_KEYS,
            "last.run_id",
            "last.status",
            "last.started_at",
            "last.error_message",
            F.col("success.finished_at").alias("last_success_at"),
            "success.published_version_path",
            "runs_since_success",
        )
    )


def summarize_daily_health(runs_df: DataFrame) -> DataFrame:
    """Summarize outcomes, duration and the most frequent error by day and job across all sites."""
    group_keys = ["run_date", "job_name"]
    failed = _has_status(FAILED)
    succeeded = _has_status(SUCCESS)
    duration_micros = F.when(succeeded, elapsed_micros("started_at", "finished_at"))
    outcomes_df = runs_df.groupBy(
        utc_date("started_at").alias("run_date"),
        "job_name",
        F.when(failed, F.col("site")).alias("failing_site"),
        F.when(failed, F.substring_index("error_message", ":", 1)).alias("error_type"),
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("successes"),
        F.count_if(failed).alias("failures"),
        F.count_if(failed & F.col("quality_gate_passed")).alias("after_gate"),
        F.count(duration_micros).alias("timed"),
        F.sum(duration_micros.cast("decimal(28)")).alias("micros"),
    )
    outcomes_df = materialize(outcomes_df)
    totals_df = outcomes_df.groupBy(*group_keys).agg(
        F.sum("runs").alias("run_count"),
        F.sum("successes").alias("succeeded"),
        F.sum("failures").alias("failed"),
        F.sum(F.col("runs") - F.col("successes") - F.col("failures")).alias(
            "unfinished"
        ),
        F.sum("after_gate").alias("failed_after_gate"),
        F.count_distinct("failing_site").alias("failing_sites"),
        F.try_divide(F.sum("micros").cast("double"), F.sum("timed") * 1e6).alias(
            "avg_success_seconds"
        ),
    )
    errors_df = (
        outcomes_df.dropna(subset="error_type")
        .groupBy(*group_keys, "error_type")
        .sum("runs")
    )
    top_error_df = first_per_group(
        errors_df, group_keys, [F.desc("sum(runs)"), "error_type"]
    )
    return join_groups(
        totals_df,
        top_error_df.select(*group_keys, F.col("error_type").alias("top_error_type")),
        group_keys,
        "left",
    )


def find_failure_streaks(runs_df: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive unsuccessful runs and the success that ended each.

    Runs are grouped into streaks by their next successful run.
    """
    success = F.when(_has_status(SUCCESS), F.struct(*_RUN_ORDER, "finished_at"))
    with_recovery_df = add_running_totals(
        runs_df.select(
            *_JOB_KEYS, *_RUN_ORDER, "status", "finished_at", "error_message"
        ),
        _JOB_KEYS,
        order=[F.desc(column) for column in _RUN_ORDER],
        totals={"recovery": (F.min, success)},
    )
    return (
        with_recovery_df.filter(~_has_status(SUCCESS))
        .groupBy(*_JOB_KEYS, "recovery")
        .agg(
            F.min(F.struct(*_RUN_ORDER, "error_message")).alias("first"),
            F.count("*").alias("run_count"),
        )
        .select(
            *_JOB_KEYS,
            F.col("first.run_id").alias("first_run_id"),
            F.col("first.started_at").alias("began_at"),
            F.col("first.error_message").alias("first_error"),
            "run_count",
            F.isnotnull("recovery").alias("recovered"),
            F.col("recovery.finished_at").alias("recovered_at"),
        )
    )


def reconcile_run_counts(runs_df: DataFrame) -> DataFrame:
    """Join each Gold run to the latest successful Silver run as of its start and compare counts."""
    metric_columns = ("started_at", "finished_at", "input_records", "output_records")
    runs_df = materialize(
        runs_df.select(*_JOB_KEYS, "run_id", "status", *metric_columns)
    )
    silver_runs_df = runs_df.filter(
        (F.col("job_name") == SILVER_JOB) & _has_status(SUCCESS)
    )
    joined_df = asof_join(
        runs_df.filter(F.col("job_name").isin(SUMMARY_JOB, RESOLUTION_JOB)),
        silver_runs_df.select("site", "finished_at", "run_id", "output_records"),
        ["site"],
        row_id="run_id",
        row_time="started_at",
        event_time="finished_at",
        prefer=[F.desc("run_id")],
        name="source",
    )
    counts_match = F.col("input_records") == F.col("source.output_records")
    match_status = (
        F.when(F.isnull("source"), "no_source")
        .when(counts_match, "match")
        .when(~counts_match, "mismatch")
        .otherwise("unknown")
    )
    return joined_df.select(
        "site",
        "run_id",
        "job_name",
        "input_records",
        F.col("source.run_id").alias("silver_run_id"),
        F.col("source.output_records").alias("silver_records"),
        match_status.alias("verdict"),
    )
