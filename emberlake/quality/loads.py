"""Data quality metrics for a load, broken down by source and rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.times import utc_date
from emberlake.incidents import KEY
from emberlake.operators.rules import ISSUES, RuleSet, has_issues
from emberlake.operators.sampling import stratified_sample
from emberlake.operators.subtotals import compute_subtotals
from emberlake.sources.control import control_table
from emberlake.sources.schema import TableSchema

_SUMMARY_LEVELS = {
    "source_day": ("source_system", "ingest_date"),
    "source": ("source_system",),
    "load": (),
}


def summarize_quality(tagged: DataFrame) -> DataFrame:
    """Count total, valid and invalid rows overall, per source, and per source and day."""
    daily = tagged.groupBy(
        "source_system", utc_date("ingested_at").alias("ingest_date")
    ).agg(
        F.count("*").alias("total_records"),
        F.count_if(~has_issues()).alias("valid_records"),
        F.count_if(has_issues()).alias("invalid_records"),
    )
    return compute_subtotals(daily, _SUMMARY_LEVELS, "summary_level").withColumn(
        "invalid_share", F.try_divide("invalid_records", "total_records")
    )


def count_violations_by_rule(tagged: DataFrame, rules: RuleSet) -> DataFrame:
    """Report violation counts and the top source for every rule, even those with no violations.

    ``sole_violations`` counts the rows that fail only that rule.
    """
    by_source = (
        tagged.select(F.explode(ISSUES).alias("rule_id"), "source_system", ISSUES)
        .groupBy("rule_id", "source_system")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.size(ISSUES) == 1).alias("sole_rows"),
        )
    )
    sort_key = F.when(
        F.isnotnull("source_system"), F.struct(-F.col("rows"), "source_system")
    )
    by_rule = by_source.groupBy("rule_id").agg(
        F.sum("rows").alias("violations"),
        F.sum("sole_rows").alias("sole_violations"),
        F.min(sort_key)["source_system"].alias("top_source"),
    )
    severities = {rule.id: rule.severity for rule in rules.rules}
    schema = "rule_id string, rule_severity string"
    all_rules = control_table(tagged.sparkSession, severities.items(), schema)
    return all_rules.join(by_rule, "rule_id", "left").fillna(0)


def count_schema_violations(valid_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Count accepted rows that violate schema constraints, by source and column.

    ``gap`` is ``missing`` for a null in a required column, and ``not_allowed`` for a value outside
    the allowed list. Each may indicate a missing validation rule.
    """
    checks = [
        (f.name, "missing", F.isnull(f.name)) for f in schema.fields if not f.nullable
    ] + [
        (f.name, "not_allowed", ~F.col(f.name).isin(*f.allowed_values))
        for f in schema.fields
        if f.allowed_values
    ]
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("gap")),
        )
        for name, kind, is_violated in checks
    ]
    # Emit exactly one null finding per row, so the null group gives each source's total row count.
    findings = F.array_distinct(F.array(F.lit(None), *violations))
    return (
        valid_df.select("source_system", KEY, F.explode(findings).alias("finding"))
        .groupBy("source_system", "finding.column_name", "finding.gap")
        .agg(F.count("*").alias("violations"), F.min(KEY).alias("first_incident_id"))
        .select(
            "source_system",
            "column_name",
            "gap",
            "violations",
            F.max("violations")
            .over(Window.partitionBy("source_system"))
            .alias("source_records"),
            "first_incident_id",
        )
        .filter(F.isnotnull("gap"))
    )


def sample_rejects(tagged: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rejected rows per rule and source."""
    candidates = tagged.select(
        F.explode(ISSUES).alias("rule_id"),
        "source_system",
        KEY,
        "created_at",
        F.array_join(ISSUES, ",").alias(ISSUES),
    )
    return stratified_sample(
        candidates, ["rule_id", "source_system"], size, seed
    ).select(
        "rule_id",
        "source_system",
        "sample_no",
        "stratum_size",
        KEY,
        "created_at",
        ISSUES,
    )
