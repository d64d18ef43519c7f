"""Data quality reports for a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.history.states import valid_batch_rows
from emberlake.incidents import INCIDENT_CSV, KEY, SCHEMA, STANDARD_RULES
from emberlake.operators.duplicates import describe_duplicates
from emberlake.operators.rules import ISSUES, has_issues, with_issue_text
from emberlake.quality.csv_audit import audit_file_structure, find_cast_failures
from emberlake.quality.loads import (
    summarize_quality,
    sample_rejects,
    count_schema_violations,
    count_violations_by_rule,
)
from emberlake.quality.profile import profile_columns
from emberlake.quality.proposals import (
    Proposals,
    compute_detection_rates,
    compute_impact_by_source,
    find_rejects_by_rule_set,
)
from emberlake.quality.suggestions import (
    as_rule_table,
    suggest_rules,
    evaluate_rules_on_batches,
)
from emberlake.scratch import materialize
from emberlake.tables import InputTables


def _load_proposals(tables: InputTables) -> Proposals:
    return Proposals.from_table(tables.proposed_rules(), SCHEMA.struct())


def tag_quality_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each raw incident with the standard rules it violates."""
    return with_issue_text(InputTables(spark, input_dir).tagged_incidents())


def rejected_rows_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ID, source and issues of each rejected row, to report to the data provider."""
    rejected_df = InputTables(spark, input_dir).tagged_incidents().filter(has_issues())
    return with_issue_text(rejected_df.select(KEY, "source_system", ISSUES))


def duplicate_incident_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank duplicate IDs by frequency and list the columns with conflicting values."""
    return describe_duplicates(InputTables(spark, input_dir).raw_incidents(), [KEY])


def load_quality_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count valid and invalid rows overall, by source, and by source and day."""
    return summarize_quality(InputTables(spark, input_dir).tagged_incidents())


def rule_violation_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each standard rule's violation count, sole-violation count and top source."""
    return count_violations_by_rule(
        InputTables(spark, input_dir).tagged_incidents(), STANDARD_RULES
    )


def contract_gap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count valid rows that violate schema constraints not enforced by any standard rule."""
    return count_schema_violations(
        InputTables(spark, input_dir).valid_incidents(), SCHEMA
    )


def quarantine_review_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample 20 rejected rows per rule and source for manual review."""
    return sample_rejects(InputTables(spark, input_dir).tagged_incidents())


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and quantiles of each raw column."""
    return profile_columns(InputTables(spark, input_dir).raw_incidents())


def configured_rules_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the raw rows rejected by each proposed rule set, and any malformed rule sets."""
    tables = InputTables(spark, input_dir)
    return find_rejects_by_rule_set(tables.raw_incidents(), _load_proposals(tables))


def rule_set_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows per source that each proposed rule set would newly reject or accept."""
    tables = InputTables(spark, input_dir)
    return compute_impact_by_source(
        tables.raw_incidents(), STANDARD_RULES, _load_proposals(tables)
    )


def defect_injection_drill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which injected defects the standard rules and each proposed rule set detect."""
    tables = InputTables(spark, input_dir)
    return compute_detection_rates(
        tables.valid_incidents(), STANDARD_RULES, _load_proposals(tables)
    )


def suggested_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer rules from valid incidents and count the valid batch rows each would reject."""
    tables = InputTables(spark, input_dir)
    rules = suggest_rules(tables.valid_incidents())
    rules_df = materialize(as_rule_table(spark, "suggested", rules))
    batches_df = materialize(valid_batch_rows(tables.batch_rows(), tables.deliveries()))
    return evaluate_rules_on_batches(rules_df, rules, batches_df).select(
        "column_name",
        "check_kind",
        F.array_join("allowed_values", ",").alias("allowed_values"),
        "min_value",
        "max_value",
        "checked_records",
        "violations",
        "failing_batches",
    )


def csv_lost_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report CSV extract values silently cast to null, and whether their rows reach Bronze."""
    return find_cast_failures(
        InputTables(spark, input_dir).extract_lines(), INCIDENT_CSV, STANDARD_RULES
    )


def csv_file_shape_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the header and field counts of each CSV extract file against the schema."""
    return audit_file_structure(
        InputTables(spark, input_dir).extract_lines(), INCIDENT_CSV
    )
