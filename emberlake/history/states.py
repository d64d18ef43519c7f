"""State history of each incident, from the full load through the applied batches.

All batches are validated and compared in a single query plan rather than replayed sequentially.
Valid ids are unique within a batch, so an incident's window has at most one row per batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberlake.incidents import COLUMNS, KEY, OPEN, RESOLVED, STANDARD_RULES
from emberlake.operators.ranking import first_per_group
from emberlake.operators.rules import (
    ISSUES,
    RuleSet,
    filter_valid_rows,
    tag_issues,
    with_issue_text,
)
from emberlake.operators.upsert import materialize_with_key_profile, upsert
from emberlake.plans.silver import (
    has_invalid_derived_fields,
    has_invalid_lifecycle,
    enrich,
)
from emberlake.sources.deliveries import Delivery, applied_only, select_applied_rows

FULL_LOAD_BATCH_NO = 0


def valid_batch_rows(
    batch_df: DataFrame, deliveries: Sequence[Delivery], rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the valid rows of the applied deliveries, validating each delivery independently."""
    valid_df = filter_valid_rows(
        applied_only(batch_df, deliveries), rules, within=["delivery_id"]
    )
    return select_applied_rows(valid_df, deliveries)


def union_states(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union the full load, as batch number 0 with a null batch id, with the batch updates."""
    full_load_df = bronze_df.withColumn("batch_no", F.lit(FULL_LOAD_BATCH_NO))
    return full_load_df.unionByName(updates_df, allowMissingColumns=True)


def history_window() -> WindowSpec:
    """Return a window partitioned by incident and ordered by batch number."""
    return Window.partitionBy(KEY).orderBy("batch_no")


def get_latest_states(states_df: DataFrame) -> DataFrame:
    """Return each incident's latest state by batch number, regardless of ``ingested_at``."""
    return first_per_group(states_df, [KEY], [F.desc("batch_no")])


def merge_with_origin(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert all batches at once, adding each row's ``last_batch_id`` and ``origin``.

    Only the latest update per incident is applied, so the snapshot is rewritten once regardless of
    the number of batches. The origin is ``kept``, ``replaced`` or ``inserted``.
    """
    existing_keys_df = bronze_df.select(KEY, F.lit("replaced").alias("origin"))
    incoming_df = (
        get_latest_states(updates_df)
        .join(existing_keys_df, KEY, "left")
        .select(
            *bronze_df.columns,
            F.col("batch_id").alias("last_batch_id"),
            F.coalesce("origin", F.lit("inserted")).alias("origin"),
        )
    )
    audit_defaults = {
        "last_batch_id": F.lit(None).cast("string"),
        "origin": F.lit("kept"),
    }
    incoming_df, key_profile = materialize_with_key_profile(incoming_df, [KEY])
    return upsert(
        bronze_df.withColumns(audit_defaults), incoming_df, [KEY], key_profile
    )


def build_version_history(states_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with validity intervals, dropping consecutive duplicates."""
    state = F.struct(*COLUMNS)
    flagged_df = states_df.withColumn(
        "is_resend", F.lag(state).over(history_window()).eqNullSafe(state)
    )
    return flagged_df.filter(~F.col("is_resend")).select(
        *COLUMNS,
        F.row_number().over(history_window()).alias("version_no"),
        "batch_id",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(history_window()).alias("valid_to"),
        F.lead("batch_no").over(history_window()).isNull().alias("is_current"),
    )


def find_stale_overwrites(states_df: DataFrame) -> DataFrame:
    """Find upserts whose ``ingested_at`` is earlier than that of the row they overwrote."""
    is_reopened = (F.lag("status").over(history_window()) == RESOLVED) & (
        F.col("status") == OPEN
    )
    return states_df.select(
        KEY,
        "batch_id",
        F.lag("batch_id").over(history_window()).alias("replaced_batch_id"),
        F.col("ingested_at").alias("incoming_ingested_at"),
        F.lag("ingested_at").over(history_window()).alias("replaced_ingested_at"),
        is_reopened.eqNullSafe(True).alias("undoes_resolution"),
        F.lead("batch_no").over(history_window()).isNull().alias("still_current"),
    ).filter(F.col("incoming_ingested_at") < F.col("replaced_ingested_at"))


def find_gate_violations(updates_df: DataFrame) -> DataFrame:
    """Find valid batch rows that would fail the Silver quality gate.

    Includes the batch that supersedes each row and whether that update passes the gate.
    """
    flagged_df = enrich(updates_df).withColumns(
        {
            "fails_derived_fields": has_invalid_derived_fields(),
            "fails_lifecycle": has_invalid_lifecycle(),
        }
    )
    fails_gate = F.col("fails_derived_fields") | F.col("fails_lifecycle")
    return flagged_df.select(
        "batch_id",
        KEY,
        "severity",
        "status",
        "resolved_at",
        "fails_derived_fields",
        "fails_lifecycle",
        F.lead("batch_id").over(history_window()).alias("replaced_by"),
        F.lead(~fails_gate, default=False).over(history_window()).alias("mended"),
    ).filter(fails_gate)


def find_rejected_last_updates(
    bronze_df: DataFrame,
    batch_df: DataFrame,
    deliveries: Sequence[Delivery],
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Find incidents that are stale or missing in Bronze because their last update was rejected.

    Returns the rejected update's batch and issues, plus the batch and status of the current Bronze
    row, if any. For duplicate ids within a batch, the issue text that sorts last is returned.
    """
    tagged_df = tag_issues(
        applied_only(batch_df, deliveries), rules, within=["delivery_id"]
    )
    updates_df = with_issue_text(select_applied_rows(tagged_df, deliveries)).filter(
        F.isnotnull(KEY)
    )
    valid_state = F.when(
        F.col(ISSUES) == "", F.struct("batch_no", "batch_id", "status")
    )
    return (
        union_states(bronze_df.withColumn(ISSUES, F.lit("")), updates_df)
        .groupBy(KEY)
        .agg(
            F.max(F.struct("batch_no", "batch_id", ISSUES)).alias("last"),
            F.max(valid_state).alias("stored"),
        )
        .filter(F.col(f"last.{ISSUES}") != "")
        .select(
            KEY,
            "last.batch_id",
            f"last.{ISSUES}",
            F.isnotnull("stored").alias("in_bronze"),
            F.col("stored.batch_id").alias("stored_batch_id"),
            F.col("stored.status").alias("stored_status"),
        )
    )
