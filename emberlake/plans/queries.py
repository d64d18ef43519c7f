"""End-to-end jobs that run against a directory of input tables.

Jobs that write data use a temporary lake and return the results read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.incidents import COLUMNS, KEY, OPEN, SCHEMA
from emberlake.operators.ranking import first_rows
from emberlake.operators.rules import ISSUES, has_issues, split_tagged, with_issue_text
from emberlake.plans import gold
from emberlake.plans.batches import BatchIngest
from emberlake.plans.bronze import LoadReport, load_extract, load_rows
from emberlake.plans.lake import Lake
from emberlake.plans.layer import JobError, Layer
from emberlake.plans.reconciliation import reconcile
from emberlake.plans.refresh import (
    incidents_covered,
    ingest_and_refresh,
    get_published_row_count,
    refresh_all,
)
from emberlake.plans.repair import reload_repaired
from emberlake.plans.silver import SILVER, enrich
from emberlake.scratch import materialize, scratch_folder
from emberlake.sources.control import control_table
from emberlake.sources.deliveries import get_delivery_rows
from emberlake.sources.line_archive import restore_files, restored_format
from emberlake.sources.versioned import VersionedTable
from emberlake.tables import InputTables

PREVIEW_ROWS = 10
WITHDRAWN_BATCH = "week_03"
_ARCHIVED_CSV = restored_format(SCHEMA)


def csv_contract_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the CSV extract with the declared schema, including each record's source file name."""
    files = restore_files(InputTables(spark, input_dir).extract_lines(), by="file_name")
    return _ARCHIVED_CSV.read(spark, files.path, folders=["file_name"])


def bronze_full_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the CSV extract and return each record with its destination and validation issues."""
    files = restore_files(InputTables(spark, input_dir).extract_lines(), by="file_name")
    lake = Lake.temporary(spark)
    load_extract(spark, files.path, lake.bronze, lake.quarantine, _ARCHIVED_CSV)
    bronze = VersionedTable(spark, lake.bronze).read()
    quarantine = with_issue_text(VersionedTable(spark, lake.quarantine).read())
    return bronze.withColumns(
        {"destination": F.lit("bronze"), ISSUES: F.lit("")}
    ).unionByName(quarantine.withColumn("destination", F.lit("quarantine")))


def bronze_batch_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the CSV deliveries sequentially into an empty Bronze table and report each result."""
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    files = restore_files(tables.batch_lines(), by="delivery_id")
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine, _ARCHIVED_CSV)
    results = [
        (
            delivery_id,
            *ingestor.ingest_files(batch_id, files.make(f"delivery_id={delivery_id}"))[
                :5
            ],
        )
        for delivery_id, batch_id, _ in tables.deliveries()
    ]
    return control_table(
        spark,
        results,
        "delivery_id long, batch_id string, status string, valid_records long, "
        "quarantined_records long, published_records long",
    )


def bronze_reload_reapply(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report counts after each phase: full load, batch merge, full reload and two batch replays.

    The reload overwrites the merged batches. The first replay restores them from storage, and the
    second is a no-op.
    """
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine)

    def run_full_load() -> LoadReport:
        return load_rows(tables.raw_incidents(), lake.bronze, lake.quarantine)

    def merge_batches() -> LoadReport | None:
        return ingestor.ingest_deliveries(tables.deliveries(), tables.batch_rows())

    def collect_counts(report: LoadReport | None) -> tuple[int, ...]:
        valid, invalid = (
            (report.valid_records, report.invalid_records) if report else (0, 0)
        )
        users = F.coalesce(F.sum("affected_users"), F.lit(0))
        totals = ingestor.current_rows().agg(
            F.count("*"), F.count_if(F.col("status") == OPEN), users
        )
        lineage = ingestor.bronze.current().lineage
        batch_counts = len(lineage.recorded), len(lineage.contained)
        return valid + invalid, valid, invalid, *totals.first(), *batch_counts

    phases = (
        run_full_load,
        merge_batches,
        run_full_load,
        ingestor.reapply_lost,
        ingestor.reapply_lost,
    )
    return control_table(
        spark,
        [
            (phase_no, *collect_counts(phase()))
            for phase_no, phase in enumerate(phases, start=1)
        ],
        "phase int, total_records long, valid_records long, invalid_records long, "
        "bronze_records long, open_records long, bronze_affected_users long, "
        "recorded_batches long, contained_batches long",
    )


def batch_withdrawal(
    spark: SparkSession, input_dir: str, batch_id: str = WITHDRAWN_BATCH
) -> DataFrame:
    """Roll back one batch from Bronze and return each incident with the rollback's ``effect``."""
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    ingestor = BatchIngest(
        spark, lake.bronze, lake.batch_quarantine, stamp_batch_id=True
    )
    ingestor.bronze.publish(tables.valid_incidents())
    ingestor.ingest_deliveries(tables.deliveries(), tables.batch_rows())
    before_df = ingestor.current_rows().select(
        KEY, F.col("batch_id").alias("supplied_by")
    )
    ingestor.withdraw(batch_id)

    batch_keys = ingestor.accepted.read(SCHEMA.struct(), [batch_id]).select(
        KEY, F.lit(True).alias("sent")
    )
    after_df = ingestor.current_rows().withColumn("remains", F.lit(True))
    effect = (
        F.when(F.isnull("sent"), "untouched")
        .when(F.col("supplied_by") != batch_id, "superseded")
        .when(F.col("remains"), "restored")
        .otherwise("removed")
    )
    return (
        before_df.join(batch_keys, KEY, "left")
        .join(after_df, KEY, "left")
        .select(
            *COLUMNS, effect.alias("effect"), F.col("batch_id").alias("last_batch_id")
        )
    )


def enrich_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the Silver columns to all raw rows, including invalid ones."""
    return enrich(InputTables(spark, input_dir).raw_incidents())


def _build_layer_from_rows(layer: Layer, source_df: DataFrame) -> DataFrame:
    """Publish the source and build the layer; return its new version or the rejected candidate."""
    spark = source_df.sparkSession
    root = scratch_folder(spark, layer.job_name)
    source, target = (
        VersionedTable(spark, f"{root}/{name}") for name in ("source", "target")
    )
    source.publish(source_df)
    try:
        layer.build(spark, source.path, target.path, f"{root}/runs")
    except JobError as error:
        if not error.refused:
            raise
        return layer.derive(source.read()).withColumn("published", F.lit(False))
    return target.read().withColumn("published", F.lit(True))


def silver_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build Silver from valid incidents; ``published`` is true if its quality gates passed."""
    return _build_layer_from_rows(
        SILVER, InputTables(spark, input_dir).valid_incidents()
    )


def gold_incident_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize valid incidents by day; ``published`` is true if the quality gates passed."""
    silver = InputTables(spark, input_dir).enriched_incidents()
    return _build_layer_from_rows(gold.SUMMARY, silver.select(*gold.SUMMARY_INPUTS))


def gold_resolution_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build daily resolution times for valid incidents and return the published rows."""
    silver = InputTables(spark, input_dir).enriched_incidents()
    resolution = _build_layer_from_rows(
        gold.RESOLUTION, silver.select(*gold.RESOLUTION_INPUTS)
    )
    return resolution.filter("published").drop("published")


def gold_ordered_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the first ten rows of each Gold table, ordered by grain, under a common schema."""
    silver = InputTables(spark, input_dir).enriched_incidents()
    summary = gold.daily_summary(silver).select(
        F.col("created_date").alias("grain_date"),
        "service",
        "region",
        "severity",
        F.col("incident_count").alias("incidents"),
        F.col("avg_duration_minutes").alias("avg_minutes"),
    )
    resolution = gold.daily_resolution(silver).select(
        F.col("resolution_date").alias("grain_date"),
        "service",
        F.lit(None).cast("string").alias("region"),
        "severity",
        F.col("resolved_incident_count").alias("incidents"),
        F.col("avg_resolution_minutes").alias("avg_minutes"),
    )

    def preview(name: str, df: DataFrame) -> DataFrame:
        grain = ["grain_date", "service", "region", "severity"]
        head = first_rows(df, grain, PREVIEW_ROWS, "row_no")
        return head.select(F.lit(name).alias("gold_table"), "row_no", *df.columns)

    return preview("summary", summary).unionByName(preview("resolution", resolution))


def refresh_all_layers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh every layer from the CSV extract and report each task's status and row counts."""
    files = restore_files(InputTables(spark, input_dir).extract_lines(), by="file_name")
    lake = Lake.temporary(spark)
    runs = refresh_all(spark, files.path, lake, _ARCHIVED_CSV)

    def summarize_task(task: str, path: str) -> tuple:
        counts = get_published_row_count(spark, path), incidents_covered(spark, path)
        return task, runs[task].status, runs[task].input_records, *counts

    return control_table(
        spark,
        [
            summarize_task("bronze", lake.bronze),
            summarize_task("silver", lake.silver),
            summarize_task("gold_summary", lake.summary),
            summarize_task("gold_resolution", lake.resolution),
        ],
        "task string, status string, input_records long, published_records long, "
        "incidents_covered long",
    )


def refresh_after_each_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh Silver and Gold after each applied delivery and report the published row counts."""
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    batch_rows = tables.batch_rows()
    results = [
        ingest_and_refresh(
            lake, delivery.batch_id, get_delivery_rows(batch_rows, delivery)
        )
        for delivery in tables.deliveries()
    ]
    return control_table(
        spark,
        filter(None, results),
        "batch_id string, bronze_records long, blocking_records long, silver_published boolean, "
        "silver_records long, summary_rows long, resolution_rows long",
    )


def quarantine_repair_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the raw incidents, repair the quarantined rows and report which were recovered."""
    lake = Lake.temporary(spark)
    load_rows(
        InputTables(spark, input_dir).raw_incidents(), lake.bronze, lake.quarantine
    )
    return reload_repaired(spark, lake.bronze, lake.quarantine).select(
        *COLUMNS,
        "copies",
        F.array_join(ISSUES, ",").alias("remaining_issues"),
        (~has_issues()).alias("recovered"),
    )


def layer_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile per-service counts across raw input, quarantine, Silver and both Gold tables."""
    enriched = enrich(InputTables(spark, input_dir).tagged_incidents())
    raw = materialize(enriched.select(*gold.SUMMARY_INPUTS, "resolved_at", ISSUES))
    silver, quarantine = split_tagged(raw)
    return reconcile(
        raw,
        quarantine,
        silver,
        gold.daily_summary(silver),
        gold.daily_resolution(silver),
    )
