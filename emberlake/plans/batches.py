"""Incremental ingestion: merge named batches into Bronze, each exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.incidents import INCIDENT_CSV, KEY, STANDARD_RULES
from emberlake.operators.duplicates import find_duplicate_keys
from emberlake.operators.joins import prepare_lookup, split_by_bloom_filter
from emberlake.operators.ranking import first_per_group
from emberlake.operators.rules import ISSUES, RuleSet, tagged_schema
from emberlake.operators.upsert import (
    profile_keys,
    materialize_with_key_profile,
    exclude_incoming_keys,
    upsert,
)
from emberlake.plans.bronze import LoadReport
from emberlake.plans.validation import ValidationResult, validated
from emberlake.session import run_concurrently
from emberlake.sources.batch_store import BatchStore
from emberlake.sources.control import control_table
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.deliveries import (
    Delivery,
    select_applied_deliveries,
    applied_only,
    select_applied_rows,
)
from emberlake.sources.names import is_safe_name, require_safe_name
from emberlake.sources.run_log import (
    BATCH_JOB,
    REAPPLY_JOB,
    WITHDRAWAL_JOB,
    Run,
    RunLog,
)
from emberlake.sources.versioned import (
    Lineage,
    Publication,
    Version,
    VersionedTable,
    get_lineage,
    lineage_after_merge,
)

PROCESSED = "processed"
SKIPPED = "skipped"
REFUSED = "refused"


class BatchResult(NamedTuple):
    """Outcome of ingesting a batch. Counts and paths are set only for processed batches."""

    batch_id: str
    status: str
    valid_records: int | None = None
    quarantined_records: int | None = None
    published_records: int | None = None
    published_path: str | None = None
    rejects_path: str | None = None


def _latest(states: DataFrame) -> DataFrame:
    return first_per_group(states, [KEY], [F.desc("batch_no")])


def _deduplicate_backlog(states: DataFrame) -> DataFrame:
    """Like :func:`_latest`, but use a Bloom filter so most rows with unique keys skip the shuffle."""
    duplicate_keys_df, key_profile = materialize_with_key_profile(
        find_duplicate_keys(states, [KEY]).select(KEY), [KEY]
    )
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        states, duplicate_keys_df, key_profile.size_bytes
    )
    return unique_df.unionByName(_latest(possible_duplicates_df))


class BatchIngest:
    """Applies batches to a single Bronze table in submission order.

    All progress is persisted. To recover from an interruption at any point, resubmit the same
    batches to a new instance: published batches are skipped, and the interrupted one is retried
    without creating duplicates. If ``stamp_batch_id`` is set, each Bronze row includes its source
    batch ID. If ``run_log_path`` is set, every attempt to modify Bronze is logged there.

    Each batch's accepted rows are stored alongside Bronze, so the batch can later be reapplied or
    withdrawn without the source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        quarantine_path: str,
        csv: CsvFormat = INCIDENT_CSV,
        rules: RuleSet = STANDARD_RULES,
        *,
        stamp_batch_id: bool = False,
        run_log_path: str | None = None,
    ):
        self.spark = spark
        self.bronze = VersionedTable(spark, bronze_path)
        self.accepted = BatchStore(spark, f"{bronze_path}/batches")
        self.quarantine = BatchStore(spark, quarantine_path)
        self.quarantine_path = str(quarantine_path)
        self.run_log = RunLog(spark, run_log_path) if run_log_path else None
        self.csv = csv
        self.rules = rules
        self.stamp_batch_id = stamp_batch_id

    def ingest_files(
        self, batch_id: str, path: str, delivery_id: int | None = None
    ) -> BatchResult:
        """Ingest a batch from the CSV files at ``path``. Skipped or refused batches are not read."""
        return self._offer(
            batch_id, delivery_id, lambda: self.csv.read(self.spark, path)
        )

    def ingest_rows(
        self, batch_id: str, rows: DataFrame, delivery_id: int | None = None
    ) -> BatchResult:
        """Ingest a batch of typed rows. ``delivery_id`` is used only for the run log."""
        return self._offer(batch_id, delivery_id, lambda: rows)

    def ingest_deliveries(
        self, deliveries: Sequence[Delivery], rows: DataFrame
    ) -> LoadReport | None:
        """Ingest a backlog of rows tagged with ``delivery_id``. Return None if no batch is pending.

        The resulting Bronze table and quarantine match sequential ingestion, but Bronze is
        rewritten only once and all the batches are recorded in a single publication.
        """
        base = self.bronze.latest()
        recorded_ids = set(get_lineage(base).recorded)
        pending = [
            delivery
            for delivery in select_applied_deliveries(deliveries)
            if delivery.batch_id not in recorded_ids
        ]
        if not pending:
            return None

        def write_batches(store: BatchStore, df: DataFrame) -> None:
            store.write_each(
                select_applied_rows(df, pending).drop("batch_no", "arrived_at")
            )

        batch_ids = [delivery.batch_id for delivery in pending]
        run = Run(BATCH_JOB)
        read_rows = partial(applied_only, rows, pending)
        with self._attempt(
            run, batch_ids, read_rows, within=["delivery_id"]
        ) as validation:
            snapshot_df = self._rows_of(base)
            latest_df = _deduplicate_backlog(
                select_applied_rows(validation.valid, pending)
            ).select(*snapshot_df.columns)
            version, *_ = run_concurrently(
                self.spark,
                lambda: self.bronze.stage(
                    upsert(snapshot_df, latest_df, [KEY], validation.valid_keys)
                ),
                lambda: write_batches(self.accepted, validation.valid),
                lambda: write_batches(self.quarantine, validation.rejected),
            )
            self._switch(run, version, base, lineage_after_merge(base, batch_ids))
        return self._report(run, batch_ids)

    def reapply_lost(self) -> LoadReport | None:
        """Reapply batches overwritten by a full load, in their original order and in one rewrite.

        Their rejected rows are already quarantined. Nothing is published if no batches were lost.
        """
        base = self.bronze.latest()
        if not (lost_ids := get_lineage(base).lost):
            return None
        with self._logged(Run(REAPPLY_JOB)) as run:
            snapshot_df = self._rows_of(base)
            accepted_df = self._accepted_states(lost_ids)
            latest_df = _deduplicate_backlog(accepted_df).select(*snapshot_df.columns)
            key_profile = profile_keys(latest_df, [KEY])
            version, valid_count, run.rejected_records = run_concurrently(
                self.spark,
                lambda: self.bronze.stage(
                    upsert(snapshot_df, latest_df, [KEY], key_profile)
                ),
                accepted_df.count,
                self.rejected_rows(lost_ids).count,
            )
            run.input_records, run.rejects_path = (
                valid_count + run.rejected_records,
                self.quarantine_path,
            )
            self._switch(run, version, base, lineage_after_merge(base, lost_ids))
        return self._report(run, lost_ids)

    def withdraw(self, batch_id: str) -> Publication | None:
        """Roll back a batch's changes to Bronze and prevent it from being applied again.

        Incidents updated by a later batch are unchanged. The rest revert to their state in an
        earlier batch or the full load, or are deleted if they have no prior state. This is a no-op
        for an unknown or already withdrawn batch.
        """
        base = self.bronze.latest()
        old_lineage = get_lineage(base)
        if batch_id not in old_lineage.recorded or batch_id in old_lineage.withdrawn:
            return None
        remaining_ids = [
            other_id for other_id in old_lineage.contained if other_id != batch_id
        ]
        new_lineage = replace(
            old_lineage,
            contained=remaining_ids,
            withdrawn=[*old_lineage.withdrawn, batch_id],
        )
        with self._logged(Run(WITHDRAWAL_JOB, batch_id=batch_id)) as run:
            is_contained = batch_id in old_lineage.contained
            version = (
                self.bronze.stage(self._without(base, batch_id))
                if is_contained
                else base
            )
            return self._switch(run, version, base, new_lineage)

    def current_rows(self) -> DataFrame:
        """Return the current Bronze snapshot, which is empty until the first publication."""
        return self._rows_of(self.bronze.latest())

    def rejected_rows(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Return rows rejected by each batch's published attempt, with ``batch_id`` and issues."""
        recorded_ids = set(get_lineage(self.bronze.latest()).recorded)
        selected_ids = (
            recorded_ids if batch_ids is None else recorded_ids.intersection(batch_ids)
        )
        return self.quarantine.read(
            tagged_schema(self.csv.schema.struct()), selected_ids
        )

    def _offer(
        self, batch_id: str, delivery_id: int | None, read_rows: Callable[[], DataFrame]
    ) -> BatchResult:
        """Process a batch, refusing unsafe IDs and skipping recorded IDs regardless of content."""
        run = Run(BATCH_JOB, batch_id=batch_id, delivery_id=delivery_id)
        if not is_safe_name(batch_id):
            with suppress(ValueError), self._logged(run):
                require_safe_name(batch_id, "batch id")
            return BatchResult(batch_id, REFUSED)
        base = self.bronze.latest()
        if batch_id in get_lineage(base).recorded:
            return BatchResult(batch_id, SKIPPED)

        with self._attempt(run, [batch_id], read_rows) as validation:
            merged_df = self._stamped(validation.valid, batch_id)
            if base:
                merged_df = upsert(
                    self._rows_of(base), merged_df, [KEY], validation.valid_keys
                )
            write_tasks = [lambda: self.bronze.stage(merged_df)]
            if validation.rejected_records:
                write_tasks.append(
                    lambda: self.quarantine.write(batch_id, validation.rejected)
                )
            version, *_ = run_concurrently(self.spark, *write_tasks)
            self.accepted.adopt(batch_id, validation.valid_folder)
            self._switch(run, version, base, lineage_after_merge(base, [batch_id]))
        return BatchResult(
            batch_id,
            PROCESSED,
            validation.valid_records,
            validation.rejected_records,
            run.output_records,
            run.published_version_path,
            run.rejects_path,
        )

    def _logged(self, run: Run) -> AbstractContextManager[Run]:
        return self.run_log.recording(run) if self.run_log else nullcontext(run)

    @contextmanager
    def _attempt(
        self,
        run: Run,
        batch_ids: Sequence[str],
        read_rows: Callable[[], DataFrame],
        within: Sequence[str] = (),
    ) -> Iterator[ValidationResult]:
        """Validate rows in a single run that succeeds or fails with the ``with`` block.

        Any output stored under these batch IDs by a failed attempt is superseded, because the
        input rows may have changed.
        """
        with self._logged(run), validated(
            read_rows(), self.rules, within, self.bronze.path
        ) as validation:
            run.input_records = validation.valid_records + validation.rejected_records
            run.rejected_records, run.rejects_path = (
                validation.rejected_records,
                self.quarantine_path,
            )
            for batch_id in batch_ids:
                self.accepted.supersede(batch_id)
                self.quarantine.supersede(batch_id)
            yield validation

    def _switch(
        self, run: Run, version: Version, base: Publication | None, lineage: Lineage
    ) -> Publication:
        run.output_records = version.row_count
        publication = self.bronze.switch_to(version, base, lineage)
        run.published_version_path = self.bronze.location(version)
        return publication

    def _report(self, run: Run, batch_ids: Sequence[str]) -> LoadReport:
        return LoadReport(
            total_records=run.input_records,
            valid_records=run.input_records - run.rejected_records,
            invalid_records=run.rejected_records,
            published_path=run.published_version_path,
            rejects_path=run.rejects_path,
            rejected=self.rejected_rows(batch_ids).select(KEY, ISSUES),
        )

    def _accepted_states(self, batch_ids: Sequence[str]) -> DataFrame:
        """Read the batches' accepted rows, with ``batch_no`` following the order of ``batch_ids``."""
        batch_order_df = control_table(
            self.spark, enumerate(batch_ids, 1), "batch_no int, batch_id string"
        )
        return self.accepted.read(self.csv.schema.struct(), batch_ids).join(
            batch_order_df, "batch_id"
        )

    def _without(self, publication: Publication, batch_id: str) -> DataFrame:
        """Return the snapshot with one of its batches reverted, shuffling only that batch's incidents."""
        contained_ids = publication.lineage.contained
        base_sequence = publication.lineage.base_sequence
        batch_index = contained_ids.index(batch_id)
        batch_df = self._accepted_states([batch_id])
        later_df = self._accepted_states(contained_ids[batch_index + 1 :])
        rollback_keys_df = prepare_lookup(
            batch_df.select(KEY).join(later_df, KEY, "left_anti")
        )
        full_load_df = self._rows_of(
            self.bronze.publication(base_sequence) if base_sequence else None
        )
        earlier_df = self._accepted_states(contained_ids[:batch_index]).unionByName(
            full_load_df.withColumn("batch_no", F.lit(0)), allowMissingColumns=True
        )
        unchanged_df = exclude_incoming_keys(
            self._rows_of(publication), rollback_keys_df, [KEY]
        )
        return unchanged_df.union(
            _latest(earlier_df.join(rollback_keys_df, KEY, "left_semi")).select(
                *unchanged_df.columns
            )
        )

    def _rows_of(self, publication: Publication | None) -> DataFrame:
        if publication:
            return self._stamped(self.bronze.read(publication), None)
        return self._stamped(
            control_table(self.spark, [], self.csv.schema.struct().toDDL()), None
        )

    def _stamped(self, rows: DataFrame, batch_id: str | None) -> DataFrame:
        if self.stamp_batch_id and "batch_id" not in rows.columns:
            return rows.withColumn("batch_id", F.lit(batch_id).cast("string"))
        return rows
