"""Recovery of rows quarantined only for casing, surrounding spaces or exact duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.incidents import KEY, STANDARD_RULES
from emberlake.operators.rules import ISSUES, RuleSet, split_tagged, tag_issues
from emberlake.operators.upsert import upsert
from emberlake.scratch import materialize
from emberlake.session import run_concurrently
from emberlake.sources.versioned import VersionedTable


def repair(rejected: DataFrame) -> DataFrame:
    """Normalize severity, status and category, then deduplicate rows and count their ``copies``."""
    normalized = rejected.drop(ISSUES).withColumns(
        {
            "severity": F.upper(F.trim("severity")),
            "status": F.upper(F.trim("status")),
            "category": F.lower(F.trim("category")),
        }
    )
    return normalized.groupBy(*normalized.columns).agg(F.count("*").alias("copies"))


def reload_repaired(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Repair the full-load quarantine, upsert valid rows into Bronze and re-quarantine the rest.

    Returns every repaired row with its ``copies`` and remaining issues. Conflicting rows with the
    same id stay rejected. Bronze is committed before the quarantine, so a failure between the two
    commits loses no data and the job is safe to rerun.
    """
    bronze = VersionedTable(spark, bronze_path)
    quarantine = VersionedTable(spark, quarantine_path)
    old_bronze = bronze.current()
    old_quarantine = quarantine.current()
    repaired = repair(quarantine.read(old_quarantine))
    revalidated = materialize(tag_issues(repaired, rules.with_unique(KEY)))
    recovered, still_rejected = split_tagged(revalidated.drop("copies"))
    staged_bronze, staged_quarantine = run_concurrently(
        spark,
        lambda: bronze.stage(upsert(bronze.read(old_bronze), recovered, [KEY])),
        lambda: quarantine.stage(still_rejected),
    )
    bronze.switch_to(staged_bronze, old_bronze, old_bronze.lineage)
    quarantine.switch_to(staged_quarantine, old_quarantine)
    return revalidated
