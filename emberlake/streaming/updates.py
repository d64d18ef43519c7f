"""Streaming jobs for upsert batches, where each valid row replaces its incident's latest state.

Uniqueness is checked across a whole delivery, which requires a batch query. One stream therefore
validates the deliveries, and a downstream one tracks each incident's states in Spark's keyed state.
The cost of a micro-batch then scales with its own rows rather than the full history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.history.states import valid_batch_rows
from emberlake.incidents import KEY, OPEN, RESOLVED, SCHEMA, STANDARD_RULES, priority
from emberlake.operators.rules import RuleSet
from emberlake.plans.gold import (
    SUMMARY_GRAIN,
    SUMMARY_TOTALS,
    summary_aggregates,
    with_mean_duration,
)
from emberlake.plans.silver import enrich
from emberlake.scratch import materialize
from emberlake.streaming.inbox import Inbox
from emberlake.streaming.job import StreamJob
from emberlake.streaming.stores import AppendLog, ChangeLog

_GRAIN_SCHEMA = "created_date date, service string, region string, severity string"
_TOTALS_SCHEMA = ", ".join(
    [_GRAIN_SCHEMA, *[f"{name} long" for name in SUMMARY_TOTALS]]
)
_ENRICHMENT_INPUTS = (
    "created_at",
    "resolved_at",
    "service",
    "region",
    "severity",
    "status",
)


class ValidUpdatesJob(StreamJob):
    """Logs selected Silver columns of the valid rows in an :class:`Inbox` of Parquet deliveries.

    ``state_ddl`` declares those columns. Replayed and unsafe deliveries are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: RuleSet,
        state_ddl: str,
    ):
        super().__init__(spark, source, target)
        self.inbox = Inbox(spark, source)
        self.rules = rules.with_unique(KEY)
        metadata_ddl = f"{KEY} string, batch_no int, batch_id string"
        self.log = AppendLog(spark, f"{target}/log", f"{metadata_ddl}, {state_ddl}")

    def stream(self) -> DataFrame:
        return self.inbox.stream_parquet(SCHEMA.struct())

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        # Materialize because a micro-batch has no size statistics and each scan reads all columns.
        required_columns = dict.fromkeys(
            ["delivery_id", KEY, *_ENRICHMENT_INPUTS, *self.rules.columns]
        )
        valid_df = valid_batch_rows(
            materialize(rows.select(*required_columns)),
            self.inbox.deliveries(),
            self.rules,
        )
        self.log.write(micro_batch_id, enrich(valid_df))

    def result(self) -> DataFrame:
        return self.log.read()


def track_state_changes(updates_df: DataFrame) -> DataFrame:
    """Pair each incoming state (``new``) with the state it replaces (``old``), in update mode.

    The state store holds a list of each incident's states, at most one per delivery, tagged with
    their micro-batch timestamps. States that share the last state's timestamp are the new arrivals.
    """
    state_columns = [
        name for name in updates_df.columns if name not in (KEY, "batch_no")
    ]
    state = F.struct("batch_no", *state_columns, F.current_timestamp().alias("arrival"))
    return (
        updates_df.select(KEY, state.alias("state"))
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("state")).alias("states"))
        .select("*", F.posexplode("states").alias("place", "new"))
        .filter(F.col("new.arrival") == F.element_at("states", -1)["arrival"])
        .select(KEY, F.get("states", F.col("place") - 1).alias("old"), "new")
    )


class StateChangeJob(StreamJob):
    """Runs :func:`track_state_changes` on valid updates, applies ``transform`` and appends the result."""

    output_mode = "update"

    def __init__(
        self,
        updates_job: ValidUpdatesJob,
        target: str,
        transform: Callable[[DataFrame], DataFrame],
        output_ddl: str,
    ):
        super().__init__(updates_job.spark, updates_job.source, target)
        self.upstream = updates_job
        self.derive = transform
        self.log = AppendLog(self.spark, f"{target}/log", output_ddl)

    def stream(self) -> DataFrame:
        return track_state_changes(self.upstream.log.stream())

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.log.write(micro_batch_id, self.derive(rows))

    def result(self) -> DataFrame:
        return self.log.read()


def summary_changes(replaced: DataFrame) -> DataFrame:
    """Compute signed deltas for each group's totals, adding new states and retracting old ones."""
    signed_df = replaced.select(
        F.stack(F.lit(2), F.lit(1), "new", F.lit(-1), "old").alias("sign", "state")
    )
    return (
        signed_df.filter(F.isnotnull("state"))
        .select("sign", "state.*")
        .groupBy("sign", *SUMMARY_GRAIN)
        .agg(*summary_aggregates())
        .withColumns({name: F.col(name) * F.col("sign") for name in SUMMARY_TOTALS})
    )


class IncrementalSummaryJob(StreamJob):
    """Maintains the daily summary by adding each new state and retracting the one it replaces."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: RuleSet = STANDARD_RULES,
    ):
        super().__init__(spark, source, target)
        state_ddl = f"{_GRAIN_SCHEMA}, status string, incident_duration_minutes double"
        updates_job = ValidUpdatesJob(
            spark, source, f"{target}/updates", rules, state_ddl
        )
        self.upstream = StateChangeJob(
            updates_job, f"{target}/changes", summary_changes, _TOTALS_SCHEMA
        )
        self.totals = ChangeLog(
            spark, f"{target}/totals", _TOTALS_SCHEMA, keys=SUMMARY_GRAIN
        )

    def stream(self) -> DataFrame:
        grouped_deltas = self.upstream.log.stream().groupBy(*SUMMARY_GRAIN)
        return grouped_deltas.agg(*[F.sum(name).alias(name) for name in SUMMARY_TOTALS])

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.totals.write(micro_batch_id, rows)

    def result(self) -> DataFrame:
        return with_mean_duration(
            self.totals.read().filter(F.col("incident_count") > 0)
        )


def _transition_struct(column: str, transition: Column) -> Column:
    return F.struct(
        transition.alias("transition"),
        F.col(f"old.{column}").alias("old_value"),
        F.col(f"new.{column}").alias("new_value"),
    )


def transitions(replaced: DataFrame) -> DataFrame:
    """Return an event each time an incident is resolved, reopened, escalated or downgraded."""
    old_status = F.col("old.status")
    new_status = F.col("new.status")
    status_change = F.when(
        (old_status == OPEN) & (new_status == RESOLVED), "resolved"
    ).when((old_status == RESOLVED) & (new_status == OPEN), "reopened")
    priority_delta = priority("new.severity") - priority("old.severity")
    severity_change = F.when(priority_delta < 0, "escalated").when(
        priority_delta > 0, "downgraded"
    )
    events = F.array(
        _transition_struct("status", status_change),
        _transition_struct("severity", severity_change),
    )
    return (
        replaced.withColumns(
            {"events": events, "previous_batch_id": F.col("old.batch_id")}
        )
        .select(KEY, "new.batch_id", F.inline("events"), "previous_batch_id")
        .filter(F.isnotnull("transition"))
    )


class StatusTransitionsJob(StateChangeJob):
    """Appends each incident's :func:`transitions` to a sink exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: RuleSet = STANDARD_RULES,
    ):
        super().__init__(
            ValidUpdatesJob(
                spark,
                source,
                f"{target}/updates",
                rules,
                "status string, severity string",
            ),
            target,
            transitions,
            f"{KEY} string, batch_id string, transition string, old_value string, "
            "new_value string, previous_batch_id string",
        )
