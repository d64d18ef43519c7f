"""Validation shared by full loads and batches: evaluate each row once, then split and count."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.operators.joins import estimate_broadcast_row_bytes
from emberlake.operators.rules import (
    ISSUES,
    RuleSet,
    add_duplicate_counts,
    tag_issues,
    tagged_schema,
)
from emberlake.operators.upsert import KeyProfile
from emberlake.scratch import scratch_folder, working_tables
from emberlake.sources.storage import Folder


@dataclass(frozen=True)
class ValidationResult:
    """Valid and rejected rows with their counts. ``valid_folder`` holds valid rows as Parquet."""

    valid: DataFrame
    rejected: DataFrame
    valid_records: int
    rejected_records: int
    valid_keys: KeyProfile
    valid_folder: str


def _write_partitioned_by_validity(df: DataFrame, path: str) -> dict[str, int]:
    """Write rows partitioned by ``is_valid`` and return the metrics observed during the write."""
    is_valid = F.col("is_valid")
    observation = Observation()
    observed = df.observe(
        observation,
        F.count_if(is_valid).alias("valid"),
        F.count_if(~is_valid).alias("rejected"),
        F.count_if(is_valid & F.isnull(KEY)).alias("null_keys"),
        F.coalesce(
            F.sum(F.when(is_valid, estimate_broadcast_row_bytes([KEY]))), F.lit(0)
        ).alias("key_bytes"),
    )
    observed.write.mode("append").partitionBy("is_valid").parquet(path)
    return observation.get


@contextmanager
def validated(
    rows: DataFrame,
    rules: RuleSet,
    within: Sequence[str] = (),
    under: str | None = None,
    publishable: bool = False,
) -> Iterator[ValidationResult]:
    """Split rows into valid and rejected in one pass. Both are readable until the context exits.

    Rows are staged in a temporary folder inside ``under`` (by default, with the working tables), so
    no caching is needed regardless of input size. Bronze has one row per incident, so duplicate ids
    are rejected even without an explicit uniqueness rule.

    Both partitions are written with an issues column, unless the valid files must be
    ``publishable`` as is. In that case, issues are recomputed from the rejected rows alone, which
    is safe because they include every occurrence of a duplicate value.
    """
    spark = rows.sparkSession
    rules = rules.with_unique(KEY)
    rules.require_fit(rows.schema)
    with (
        working_tables(spark),
        Folder(
            spark, under or scratch_folder(spark, "split")
        ).temporary() as staging_path,
    ):
        with_counts = add_duplicate_counts(rows, rules.unique_columns, within)
        issues = (
            [] if publishable else [F.when(rules.rejects, rules.issues).alias(ISSUES)]
        )
        flagged = with_counts.select(
            *rows.columns, *issues, (~rules.rejects).alias("is_valid")
        )
        metrics = _write_partitioned_by_validity(flagged, staging_path)
        staging = Folder(spark, staging_path)
        valid_path = staging.make("is_valid=true")
        rejected_path = staging.make("is_valid=false")
        tagged = spark.read.schema(tagged_schema(rows.schema)).parquet(rejected_path)
        yield ValidationResult(
            valid=spark.read.schema(rows.schema).parquet(valid_path),
            rejected=(
                tag_issues(tagged.drop(ISSUES), rules, within)
                if publishable
                else tagged
            ),
            valid_records=metrics["valid"],
            rejected_records=metrics["rejected"],
            valid_keys=KeyProfile(
                unique=metrics["null_keys"] <= 1, size_bytes=metrics["key_bytes"]
            ),
            valid_folder=valid_path,
        )
