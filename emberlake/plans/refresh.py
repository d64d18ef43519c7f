"""Layer refresh orchestration. A failed task publishes nothing and its dependents are skipped."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.incidents import INCIDENT_CSV, STANDARD_RULES
from emberlake.operators.rules import RuleSet
from emberlake.plans.batches import PROCESSED, REFUSED, BatchIngest
from emberlake.plans.bronze import load_extract
from emberlake.plans.gold import RESOLUTION, SUMMARY
from emberlake.plans.lake import Lake
from emberlake.plans.layer import JobError, Layer, logged_job
from emberlake.plans.silver import SILVER, find_blocking_rows
from emberlake.session import run_concurrently
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.run_log import BRONZE_JOB, SUCCESS, Run
from emberlake.sources.versioned import VersionedTable, get_lineage

SKIPPED = "SKIPPED"
CURRENT = "CURRENT"

GOLD_TABLES = {"gold_summary": SUMMARY, "gold_resolution": RESOLUTION}
DERIVED_TABLES = {"silver": SILVER, **GOLD_TABLES}


class BatchRefreshResult(NamedTuple):
    """Published table state after a batch. Row counts are None for tables never published."""

    batch_id: str
    bronze_records: int
    blocking_records: int
    silver_published: bool
    silver_records: int | None
    summary_rows: int | None
    resolution_rows: int | None


def load_bronze(
    spark: SparkSession,
    input_path: str,
    lake: Lake,
    csv_format: CsvFormat = INCIDENT_CSV,
    rules: RuleSet = STANDARD_RULES,
) -> Run:
    """Load a full CSV extract into the lake, and return the logged run even if it failed."""
    try:
        with logged_job(spark, BRONZE_JOB, lake.run_log) as run:
            report = load_extract(
                spark, input_path, lake.bronze, lake.quarantine, csv_format, rules
            )
            run.input_records, run.output_records = (
                report.total_records,
                report.valid_records,
            )
            run.rejected_records, run.rejects_path = (
                report.invalid_records,
                report.rejects_path,
            )
            run.published_version_path = report.published_path
    except JobError as error:
        return error.run
    return run


def get_source_and_target_paths(lake: Lake, table: str) -> tuple[str, str]:
    """Return the source and target paths for one of the ``DERIVED_TABLES``."""
    return {
        "silver": (lake.bronze, lake.silver),
        "gold_summary": (lake.silver, lake.summary),
        "gold_resolution": (lake.silver, lake.resolution),
    }[table]


def build_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    layers: Mapping[str, Layer] = DERIVED_TABLES,
) -> Run:
    """Build one of the ``DERIVED_TABLES``, and return the logged run even if it failed."""
    try:
        return layers[table].build(
            spark, *get_source_and_target_paths(lake, table), lake.run_log
        )
    except JobError as error:
        return error.run


def _make_skipped_runs(tables: Iterable[str]) -> dict[str, Run]:
    return {
        table: Run(DERIVED_TABLES[table].job_name, status=SKIPPED) for table in tables
    }


def _run_in_dependency_order(
    spark: SparkSession, run_task: Callable[[str], Run]
) -> dict[str, Run]:
    silver_run = run_task("silver")
    if silver_run.status not in (SUCCESS, CURRENT):
        return {"silver": silver_run, **_make_skipped_runs(GOLD_TABLES)}
    gold_runs = run_concurrently(
        spark, *[partial(run_task, table) for table in GOLD_TABLES]
    )
    return {"silver": silver_run, **dict(zip(GOLD_TABLES, gold_runs, strict=True))}


def refresh_downstream(spark: SparkSession, lake: Lake) -> dict[str, Run]:
    """Rebuild Silver from current Bronze, then the two independent Gold tables concurrently."""
    return _run_in_dependency_order(spark, partial(build_table, spark, lake))


def catch_up(
    spark: SparkSession, lake: Lake, layers: Mapping[str, Layer] = DERIVED_TABLES
) -> dict[str, Run]:
    """Like :func:`refresh_downstream`, but rebuild only tables that are stale relative to their source.

    Up-to-date tables are reported as ``CURRENT``. Only persisted state is used, so this can resume
    a refresh that was interrupted at any point.
    """

    def build_if_stale(table: str) -> Run:
        source, target = (
            VersionedTable(spark, path).latest()
            for path in get_source_and_target_paths(lake, table)
        )
        if source and get_lineage(target).source_version == source.version_id:
            return Run(layers[table].job_name, status=CURRENT)
        return build_table(spark, lake, table, layers)

    return _run_in_dependency_order(spark, build_if_stale)


def refresh_all(
    spark: SparkSession,
    input_path: str,
    lake: Lake,
    csv_format: CsvFormat = INCIDENT_CSV,
    rules: RuleSet = STANDARD_RULES,
) -> dict[str, Run]:
    """Refresh Bronze, Silver and both Gold tables from a CSV extract; return each task's run."""
    bronze_run = load_bronze(spark, input_path, lake, csv_format, rules)
    if bronze_run.status != SUCCESS:
        return {"bronze": bronze_run, **_make_skipped_runs(DERIVED_TABLES)}
    return {"bronze": bronze_run, **refresh_downstream(spark, lake)}


def get_published_row_count(spark: SparkSession, path: str) -> int | None:
    """Return the verified row count of a table's current version, or None if unpublished."""
    current = VersionedTable(spark, path).latest()
    return current.row_count if current else None


def incidents_covered(spark: SparkSession, path: str) -> int | None:
    """Count the incidents stored or aggregated in the current version; None if unpublished."""
    table = VersionedTable(spark, path)
    if not (current := table.latest()):
        return None
    df = table.read(current)
    for count_column in {"incident_count", "resolved_incident_count"}.intersection(
        df.columns
    ):
        return df.agg(F.sum(count_column)).first()[0]
    return current.row_count


def ingest_and_refresh(
    lake: Lake, batch_id: str, batch_df: DataFrame, rules: RuleSet = STANDARD_RULES
) -> BatchRefreshResult | None:
    """Merge a batch into Bronze and refresh downstream; return None if it is skipped or rejected.

    Bronze is updated even if some of its rows fail the Silver gates, so a later batch can correct
    them. Until then, readers see the last published Silver and Gold versions. A replayed batch
    still refreshes stale layers, since it may be a retry of a run that stopped right after Bronze.
    """
    spark = batch_df.sparkSession
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine, rules=rules)
    result = ingestor.ingest_rows(batch_id, batch_df)
    if result.status == REFUSED:
        return None
    silver_published = catch_up(spark, lake)["silver"].status == SUCCESS
    if result.status != PROCESSED:
        return None
    return BatchRefreshResult(
        batch_id,
        result.published_records,
        0 if silver_published else find_blocking_rows(ingestor.bronze.read()).count(),
        silver_published,
        *[
            get_published_row_count(spark, path)
            for path in (lake.silver, lake.summary, lake.resolution)
        ],
    )
