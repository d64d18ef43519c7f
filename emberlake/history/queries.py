"""Reports on the full load and the batches in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.history import states
from emberlake.history.batches import compare_replays, distribution_drift, merge_metrics
from emberlake.history.sketches import IncidentSketches
from emberlake.incidents import COLUMNS, KEY
from emberlake.operators.upsert import diff_snapshots, upsert
from emberlake.plans.gold import RESOLUTION_INPUTS, daily_resolution
from emberlake.plans.lake import Lake
from emberlake.plans.restate import publish_restated
from emberlake.plans.silver import enrich
from emberlake.scratch import materialize, scratch_folder
from emberlake.session import run_concurrently
from emberlake.sources.deliveries import select_applied_rows
from emberlake.sources.versioned import VersionedTable
from emberlake.tables import InputTables


def _load_updates(tables: InputTables) -> DataFrame:
    return states.valid_batch_rows(tables.batch_rows(), tables.deliveries())


def _load_states(tables: InputTables) -> DataFrame:
    return states.union_states(tables.valid_incidents(), _load_updates(tables))


def snapshot_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert all batches and return the published Bronze with each row's last batch and origin."""
    tables = InputTables(spark, input_dir)
    bronze = VersionedTable(spark, Lake.temporary(spark).bronze)
    merged_df = states.merge_with_origin(
        tables.valid_incidents(), _load_updates(tables)
    )
    return bronze.read(bronze.publish(merged_df))


def snapshot_version_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Diff Bronze's retained full-load version against the version with all batches applied."""
    tables = InputTables(spark, input_dir)
    bronze = VersionedTable(spark, Lake.temporary(spark).bronze)
    full_load_version, updates_df = run_concurrently(
        spark,
        lambda: bronze.publish(tables.valid_incidents()),
        lambda: materialize(
            states.get_latest_states(_load_updates(tables)).select(*COLUMNS)
        ),
    )
    bronze.publish(upsert(bronze.read(), updates_df, [KEY]))
    return diff_snapshots(bronze.read(full_load_version), bronze.read(), [KEY]).select(
        KEY,
        "change_type",
        "changed_columns",
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    )


def incident_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every version of each incident with its validity interval (SCD Type 2)."""
    return states.build_version_history(_load_states(InputTables(spark, input_dir)))


def stale_overwrite_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find upserts where a late-arriving batch overwrote a newer state with an older one."""
    return states.find_stale_overwrites(_load_states(InputTables(spark, input_dir)))


def unapplied_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find incidents that are stale or missing in Bronze because their last update was rejected."""
    tables = InputTables(spark, input_dir)
    return states.find_rejected_last_updates(
        tables.valid_incidents(), tables.batch_rows(), tables.deliveries()
    )


def silver_gate_offenders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find valid batch rows that fail the Silver quality gate, and the batches superseding them."""
    return states.find_gate_violations(_load_updates(InputTables(spark, input_dir)))


def batch_merge_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count quarantined, inserted, changed, unchanged and untouched rows per applied batch."""
    tables = InputTables(spark, input_dir)
    return merge_metrics(
        tables.valid_incidents(), tables.batch_rows(), tables.deliveries()
    )


def replayed_batch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each delivery skipped as a replay has the same rows as its original."""
    tables = InputTables(spark, input_dir)
    return compare_replays(tables.batch_rows(), tables.deliveries())


def batch_distribution_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each batch's distribution drift from the full load for the categorical columns."""
    tables = InputTables(spark, input_dir)
    return distribution_drift(
        tables.valid_incidents(), tables.batch_rows(), tables.deliveries()
    )


def approx_distinct_incidents_by_batch(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Estimate per-batch and cumulative distinct incident counts for each source."""
    tables = InputTables(spark, input_dir)
    sketches = IncidentSketches(spark, scratch_folder(spark, "sketches"))
    sketches.add(select_applied_rows(tables.batch_rows(), tables.deliveries()))
    return sketches.estimates()


def resolution_incremental_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the full load's resolution table, then recompute only the groups the batches affect."""
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)

    def materialize_inputs(incidents_df: DataFrame) -> DataFrame:
        return materialize(enrich(incidents_df).select(KEY, *RESOLUTION_INPUTS))

    def publish_full_load() -> DataFrame:
        silver_df = materialize_inputs(tables.valid_incidents())
        VersionedTable(spark, lake.resolution).publish(daily_resolution(silver_df))
        return silver_df

    silver_df, updates_df = run_concurrently(
        spark,
        publish_full_load,
        lambda: materialize_inputs(states.get_latest_states(_load_updates(tables))),
    )
    return publish_restated(lake.resolution, silver_df, updates_df)
