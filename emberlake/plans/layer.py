"""Common job workflow for derived layers: read, transform, validate, publish and log."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.gates import GateError, GateSuite
from emberlake.sources.run_log import Run, RunLog
from emberlake.sources.versioned import VersionedTable


class JobError(RuntimeError):
    """A job failed and published nothing. ``run`` is its log record; the cause is chained."""

    def __init__(self, run: Run):
        super().__init__(f"{run.pipeline_name} failed with {run.error_message}")
        self.run = run

    @property
    def refused(self) -> bool:
        """Whether the failure was caused by a quality gate rather than an execution error."""
        return isinstance(self.__cause__, GateError)


@contextmanager
def logged_job(spark: SparkSession, name: str, run_log_path: str) -> Iterator[Run]:
    """Log the ``with`` block as one job run, and raise :class:`JobError` if it fails."""
    run = Run(name)
    try:
        with RunLog(spark, run_log_path).recording(run):
            yield run
    except Exception as error:
        raise JobError(run) from error


@dataclass(frozen=True)
class Layer:
    """A table derived from the current version of a source table.

    ``gates`` receives the source DataFrame and its row count. Output that is cheap to compute is
    validated before it is written. For expensive output, set ``gate_after_write`` to compute it
    once and run the quality gates on the written files. Each publication records its source version.
    """

    job_name: str
    derive: Callable[[DataFrame], DataFrame]
    gates: Callable[[DataFrame, int], GateSuite]
    gate_after_write: bool
    open_target: Callable[[SparkSession, str], VersionedTable] = VersionedTable

    def build(
        self, spark: SparkSession, source_path: str, target_path: str, run_log_path: str
    ) -> Run:
        """Publish a new version if all gates pass. On any failure the old one stays current."""
        with logged_job(spark, self.job_name, run_log_path) as run:
            source = VersionedTable(spark, source_path)
            target = self.open_target(spark, target_path)
            source_version = source.current()
            source_df = source.read(source_version)
            run.input_records = source_version.row_count

            def enforce_gates(candidate_df: DataFrame) -> None:
                result = self.gates(source_df, source_version.row_count).evaluate(
                    candidate_df
                )
                run.output_records = result.row_count
                result.enforce()
                run.quality_gate_passed = True

            output_df = self.derive(source_df)
            if self.gate_after_write:
                publish_kwargs = {"audit": enforce_gates}
            else:
                enforce_gates(output_df)
                publish_kwargs = {"expected_rows": run.output_records}
            publication = target.publish(
                output_df, source_version.version_id, **publish_kwargs
            )
            run.published_version_path = target.location(publication)
        return run
