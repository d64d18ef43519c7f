"""Full load: overwrite Bronze and the quarantine with the contents of one extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberlake.incidents import INCIDENT_CSV, KEY, STANDARD_RULES
from emberlake.operators.rules import ISSUES, RuleSet
from emberlake.plans.validation import validated
from emberlake.session import run_concurrently
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load. ``rejected`` lists the quarantined ids with their issues."""

    total_records: int
    valid_records: int
    invalid_records: int
    published_path: str
    rejects_path: str
    rejected: DataFrame


def load_rows(
    df: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    rules: RuleSet = STANDARD_RULES,
) -> LoadReport:
    """Overwrite Bronze with the valid rows and the quarantine with the rejected rows, even if empty.

    Both versions are written and verified before either becomes current. The quarantine is
    published first, so readers can always look up why a rejected row is missing from Bronze.
    """
    spark = df.sparkSession
    bronze = VersionedTable(spark, bronze_path)
    quarantine = VersionedTable(spark, quarantine_path)
    old_bronze = bronze.latest()
    old_quarantine = quarantine.latest()
    with validated(df, rules, under=bronze_path, publishable=True) as validation:
        bronze_version, quarantine_version = run_concurrently(
            spark,
            lambda: bronze.adopt(
                validation.valid_folder, df.schema, validation.valid_records
            ),
            lambda: quarantine.stage(
                validation.rejected, expected_rows=validation.rejected_records
            ),
        )
    quarantine.switch_to(quarantine_version, old_quarantine)
    bronze.switch_to(bronze_version, old_bronze)
    return LoadReport(
        total_records=bronze_version.row_count + quarantine_version.row_count,
        valid_records=bronze_version.row_count,
        invalid_records=quarantine_version.row_count,
        published_path=bronze.location(bronze_version),
        rejects_path=quarantine.location(quarantine_version),
        rejected=quarantine.read(quarantine_version).select(KEY, ISSUES),
    )


def load_extract(
    spark: SparkSession,
    input_path: str,
    bronze_path: str,
    quarantine_path: str,
    csv_format: CsvFormat = INCIDENT_CSV,
    rules: RuleSet = STANDARD_RULES,
) -> LoadReport:
    """Run :func:`load_rows` on CSV files. Ids must be unique across all files."""
    return load_rows(
        csv_format.read(spark, input_path), bronze_path, quarantine_path, rules
    )
