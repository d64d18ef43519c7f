"""Audit log with one JSON line per job run, whether it succeeds or fails."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.parsing import parse_instant
from emberlake.functions.rows import evaluate_once
from emberlake.functions.text import is_blank
from emberlake.sources.storage import Folder

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Job names recorded in the log for each layer.
BRONZE_JOB = "load_bronze"
BATCH_JOB = "ingest_batch"
REAPPLY_JOB = "reapply_batches"
WITHDRAWAL_JOB = "withdraw_batch"
SILVER_JOB = "build_silver"
SUMMARY_JOB = "build_gold"
RESOLUTION_JOB = "build_resolution_performance"

# Log record schema. Timestamps are read as strings and then parsed strictly.
_LINE_FIELDS = (
    "run_id string, pipeline_name string, status string, started_at string, finished_at string, "
    "input_records long, output_records long, quality_gate_passed boolean, "
    "published_version_path string, error_message string"
)
# Additional fields populated only by Bronze ingestion jobs.
_LOAD_FIELDS = {
    "batch_id": "string",
    "delivery_id": "long",
    "rejected_records": "long",
    "rejects_path": "string",
}
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="microseconds")


@dataclass
class Run:
    """A run log record. The job sets its counts, quality gate result and version as it runs."""

    pipeline_name: str
    run_id: str = field(default_factory=lambda: str(uuid4()))
    status: str = "RUNNING"
    started_at: str = field(default_factory=_utc_now_iso)
    finished_at: str | None = None
    input_records: int | None = None
    output_records: int | None = None
    quality_gate_passed: bool | None = None
    published_version_path: str | None = None
    error_message: str | None = None
    batch_id: str | None = None
    delivery_id: int | None = None
    rejected_records: int | None = None
    rejects_path: str | None = None

    def __setattr__(self, name: str, value) -> None:
        if name.endswith("_records") and value is not None and value < 0:
            raise ValueError(f"{name} cannot be negative, but is {value}")
        super().__setattr__(name, value)


class RunLog:
    """A directory of JSON Lines files. Each run writes its own file to avoid write conflicts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @contextmanager
    def recording(self, run: Run) -> Iterator[Run]:
        """Log the outcome of the block. Exceptions propagate; an interrupted run stays RUNNING."""
        try:
            yield run
        except Exception as error:
            run.status, run.finished_at = FAILED, _utc_now_iso()
            run.error_message = f"{type(error).__name__}: {error}"
            raise
        else:
            run.status, run.finished_at = SUCCESS, _utc_now_iso()
        finally:
            self._append(run)

    def _append(self, run: Run) -> None:
        line = json.dumps(asdict(run)) + "\n"
        try:
            Folder(self.spark, self.path).write_text(f"{run.run_id}.jsonl", line)
        except Exception:
            logger.warning(
                "Run %s was not logged to %s", run.run_id, self.path, exc_info=True
            )

    def read(self) -> DataFrame:
        """Read all logged runs with :func:`parse_log_lines`, including Bronze ingestion fields."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return parse_log_lines(
            self.spark.read.text(paths).toDF("line_text"), _LOAD_FIELDS
        )


def parse_log_lines(
    lines_df: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``line_text`` into a ``corrupt`` flag, ten typed fields and any ``extra_fields``.

    Blank lines are dropped. A line that is not a complete JSON object is corrupt, and all its
    fields are null. In other lines, only fields with a type mismatch become null. Spark flags
    both cases as corrupt records, so flagged lines are reparsed with no data fields in the
    schema, which fails only for malformed JSON.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    extra_fields = extra_fields or {}
    schema_ddl = ", ".join([_LINE_FIELDS, *map(" ".join, extra_fields.items())])
    parsed = F.from_json("line_text", f"{schema_ddl}, _unparsed string", _STRICT_JSON)
    syntax_check = F.from_json("line_text", "_unparsed string", _STRICT_JSON)
    is_valid_json = F.isnull("typed._unparsed") | syntax_check["_unparsed"].isNull()
    return (
        lines_df.filter(~is_blank("line_text"))
        .withColumn("typed", evaluate_once(parsed))
        .withColumn("run", evaluate_once(F.when(is_valid_json, F.col("typed"))))
        .select(
            *passthrough_columns,
            F.isnull("run").alias("corrupt"),
            "run.run_id",
            F.col("run.pipeline_name").alias("job_name"),
            "run.status",
            parse_instant(F.col("run.started_at")).alias("started_at"),
            parse_instant(F.col("run.finished_at")).alias("finished_at"),
            "run.input_records",
            "run.output_records",
            "run.quality_gate_passed",
            "run.published_version_path",
            "run.error_message",
            *[f"run.{name}" for name in extra_fields],
        )
    )
