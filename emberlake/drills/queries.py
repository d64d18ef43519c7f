"""Recovery drills that run in a temporary lake against a folder of input tables."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.drills.faults import SimulatedCrash, CrashingTable, PublishFailingTable
from emberlake.history.states import merge_with_origin, valid_batch_rows
from emberlake.incidents import COLUMNS, STANDARD_RULES
from emberlake.operators.rules import ISSUES, with_issue_text
from emberlake.plans import refresh
from emberlake.plans.batches import BatchIngest
from emberlake.plans.gold import RESOLUTION
from emberlake.plans.lake import Lake
from emberlake.plans.validation import validated
from emberlake.session import run_concurrently
from emberlake.sources.control import control_table
from emberlake.sources.deliveries import select_applied_deliveries, get_delivery_rows
from emberlake.sources.versioned import AuditError, VersionedTable, VersionExistsError
from emberlake.tables import InputTables


def batch_ingest_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return Bronze after two ingestion crashes and restarts; it should match an uninterrupted run.

    Ingestion crashes before publishing the second applied batch and right after publishing the
    fourth. Each restart replays all deliveries in a new job that relies only on persisted state.
    """
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    batch_df = tables.batch_rows()
    deliveries = tables.deliveries()
    batch_ids = [
        delivery.batch_id for delivery in select_applied_deliveries(deliveries)
    ]
    crash_before = set(batch_ids[1:2])
    crash_after = set(batch_ids[3:4])
    while True:
        ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine)
        ingestor.bronze = CrashingTable(spark, lake.bronze, crash_before, crash_after)
        with suppress(SimulatedCrash):
            for delivery in deliveries:
                ingestor.ingest_rows(
                    delivery.batch_id, get_delivery_rows(batch_df, delivery)
                )
            return ingestor.current_rows()


def batch_quarantine_retry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the quarantine after writing each batch's rejected rows twice, to check idempotency.

    The first ingestion attempt crashes just before publishing, and the retry succeeds.
    """
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    ingestor = BatchIngest(spark, lake.bronze, lake.batch_quarantine)
    for table_cls in (PublishFailingTable, VersionedTable):
        ingestor.bronze = table_cls(spark, lake.bronze)
        with suppress(SimulatedCrash):
            ingestor.ingest_deliveries(tables.deliveries(), tables.batch_rows())
    return with_issue_text(ingestor.rejected_rows())


def batch_attempt_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each delivery's run log entry when only the last attempt at a batch can publish.

    ``stored_rejects`` shows that the quarantine retains only the last attempt's rejected rows.
    """
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    ingestor = BatchIngest(
        spark, lake.bronze, lake.batch_quarantine, run_log_path=lake.run_log
    )
    batch_df = tables.batch_rows()
    deliveries = tables.deliveries()
    last_by_batch = {delivery.batch_id: delivery for delivery in deliveries}
    for delivery in deliveries:
        table_cls = (
            VersionedTable
            if delivery == last_by_batch[delivery.batch_id]
            else PublishFailingTable
        )
        ingestor.bronze = table_cls(spark, lake.bronze)
        with suppress(SimulatedCrash):
            ingestor.ingest_rows(
                delivery.batch_id,
                get_delivery_rows(batch_df, delivery),
                delivery.delivery_id,
            )

    reject_counts_df = ingestor.rejected_rows().groupBy("batch_id").count()
    was_read = F.isnotnull("input_records")
    return (
        ingestor.run_log.read()
        .join(reject_counts_df, "batch_id", "left")
        .select(
            "delivery_id",
            "batch_id",
            "status",
            "input_records",
            "rejected_records",
            "output_records",
            F.when(was_read, F.coalesce("count", F.lit(0))).alias("stored_rejects"),
        )
    )


def stale_layer_catch_up(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each task's status and reader-visible state after each of four catch-up passes.

    Pass 1 follows the full load. All batches are then merged, and pass 2 fails to publish the
    resolution table. Pass 3 rebuilds only that table, and pass 4 is a no-op.
    """
    tables = InputTables(spark, input_dir)
    lake = Lake.temporary(spark)
    bronze = VersionedTable(spark, lake.bronze)
    silver = VersionedTable(spark, lake.silver)

    def get_published_state(task: str) -> tuple:
        _, target_path = refresh.get_source_and_target_paths(lake, task)
        latest = upstream = VersionedTable(spark, target_path).latest()
        if not latest:
            return None, None, None, 0
        versions = {
            pub.version_id: pub
            for pub in (*bronze.publications(), *silver.publications())
        }
        while upstream.lineage.source_version:
            upstream = versions[upstream.lineage.source_version]
        incident_count = refresh.incidents_covered(spark, target_path)
        return upstream.sequence, latest.row_count, incident_count, latest.sequence

    def run_pass(pass_no: int, **overrides) -> list[tuple]:
        runs = refresh.catch_up(spark, lake, refresh.DERIVED_TABLES | overrides)
        return [
            (pass_no, task, run.status, *get_published_state(task))
            for task, run in runs.items()
        ]

    bronze.publish(tables.valid_incidents())
    results = run_pass(1)
    updates_df = valid_batch_rows(tables.batch_rows(), tables.deliveries())
    bronze.publish(merge_with_origin(bronze.read(), updates_df).select(*COLUMNS))
    results += run_pass(
        2, gold_resolution=replace(RESOLUTION, open_target=PublishFailingTable)
    )
    return control_table(
        spark,
        [*results, *run_pass(3), *run_pass(4)],
        "pass_no int, task string, status string, bronze_version int, published_records long, "
        "incidents_covered long, published_versions int",
    )


def _try_publish(publish: Callable[[], object]) -> str:
    try:
        publish()
    except AuditError:
        return "audit_failed"
    except VersionExistsError:
        return "version_exists"
    except SimulatedCrash:
        return "switch_failed"
    return "published"


def _get_visible_state(table: VersionedTable) -> tuple[int, ...]:
    """Return the table state visible to readers.

    The tuple holds the current version's number, row count and total affected users, followed by
    the number of published versions and the first version's row count.
    """
    version_dfs = [table.read(publication) for publication in table.publications()]
    totals_df = table.read().agg(
        F.count("*"), F.coalesce(F.sum("affected_users"), F.lit(0))
    )
    totals, first_row_count = run_concurrently(
        table.spark, totals_df.first, version_dfs[0].count
    )
    return int(table.current().version_id), *totals, len(version_dfs), first_row_count


def versioned_publish_and_read(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the reader-visible state after each of six publish attempts, three of which must fail.

    The third has a wrong expected row count, the fourth reuses a version id, and the fifth crashes
    during the version switch. Each new version uses its attempt number as its id.
    """
    raw_df = InputTables(spark, input_dir).raw_incidents()
    path = Lake.temporary(spark).bronze
    table = CrashingTable(spark, path, before={"5"}, after=set())
    with validated(raw_df, STANDARD_RULES) as validation:
        valid_df = validation.valid
        invalid_df = validation.rejected.drop(ISSUES)
        wrong_row_count = validation.rejected_records + 1
        attempts = [
            lambda: table.publish(raw_df, version_id="1"),
            lambda: table.publish(valid_df, version_id="2"),
            lambda: table.publish(
                invalid_df, version_id="3", expected_rows=wrong_row_count
            ),
            lambda: table.publish(invalid_df, version_id="1"),
            lambda: table.publish(invalid_df, version_id="5"),
            lambda: table.publish(valid_df, version_id="6"),
        ]
        results = [
            (
                attempt_no,
                _try_publish(attempt),
                *_get_visible_state(VersionedTable(spark, path)),
            )
            for attempt_no, attempt in enumerate(attempts, start=1)
        ]
    return control_table(
        spark,
        results,
        "attempt int, outcome string, current_attempt int, current_records long, "
        "current_affected_users long, published_versions int, first_version_records long",
    )
