"""Infer quality rules from trusted data and evaluate them on later batches."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from emberlake.functions.numbers import finite_or_null
from emberlake.operators.ranking import top_k
from emberlake.operators.rules import UNIQUE, Rule, RuleSet, add_duplicate_counts
from emberlake.sources.control import control_table

MAX_ALLOWED_VALUES = 20
RULE_TABLE_SCHEMA = (
    "rule_set string, rule_no int, rule_id string, check_kind string, column_name string, "
    "start_column string, allowed_values array<string>, min_value double, max_value double"
)


def _collect_column_stats(df: DataFrame) -> Row:
    """Collect each column's non-null count, null count, and finite minimum and maximum."""
    stat_exprs = []
    for field in df.schema:
        name = field.name
        is_numeric = isinstance(field.dataType, NumericType)
        finite_value = finite_or_null(
            (F.col(name) if is_numeric else F.lit(None)).cast("double")
        )
        counts = F.count(name).alias("present"), F.count_if(F.isnull(name)).alias(
            "absent"
        )
        bounds = F.min(finite_value).alias("lowest"), F.max(finite_value).alias(
            "highest"
        )
        stat_exprs.append(F.struct(*counts, *bounds).alias(name))
    return df.agg(*stat_exprs).first()


def _collect_frequent_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> list[Row]:
    """Collect the ``limit`` most frequent non-null values of each column, with their counts."""
    if not columns:
        return []
    grouped = (
        df.unpivot([], list(columns), "column", "value")
        .dropna()
        .groupBy("column", "value")
    )
    return top_k(
        grouped.count(), ["column"], [F.desc("count"), "value"], limit, "rank"
    ).collect()


def suggest_rules(df: DataFrame, max_values: int = MAX_ALLOWED_VALUES) -> RuleSet:
    """Infer the strictest not-null, uniqueness, allowed-values and range rules ``df`` satisfies.

    All-null columns get no rules, and ranges exclude NaN and infinite values.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    column_stats = _collect_column_stats(df)
    top_values = _collect_frequent_values(df, string_columns, max_values + 1)

    def infer_checks(column: str) -> Iterator[tuple[str, dict]]:
        stats = column_stats[column]
        counts = {
            value: count for name, value, count, _ in top_values if name == column
        }
        if stats.present and not stats.absent:
            yield "not_null", {}
        if set(counts.values()) == {1}:
            yield UNIQUE, {}
        if 0 < len(counts) <= max_values:
            yield "allowed_values", {"values": tuple(sorted(counts))}
        if stats.lowest is not None:
            yield "range", {"minimum": stats.lowest, "maximum": stats.highest}

    return RuleSet(
        Rule(f"{column}_{check}", check, column, **parameters)
        for column in df.columns
        for check, parameters in infer_checks(column)
    )


def as_rule_table(spark: SparkSession, name: str, rules: RuleSet) -> DataFrame:
    """Convert a rule set to the table format read by ``Proposals.from_table``."""
    rows = [
        (
            name,
            rule_no,
            r.id,
            r.check,
            r.column,
            r.start_column,
            r.values,
            r.minimum,
            r.maximum,
        )
        for rule_no, r in enumerate(rules.rules, start=1)
    ]
    return control_table(spark, rows, RULE_TABLE_SCHEMA)


def evaluate_rules_on_batches(
    rules_df: DataFrame, rules: RuleSet, batches_df: DataFrame
) -> DataFrame:
    """Add failing row and batch counts to each rule, evaluating each ``batch_no`` independently."""
    rule_counts = [F.col("broken")[index] for index in range(len(rules.rules))]
    counts_array = F.array(
        *[F.count_if(rule.violation()) for rule in rules.rules]
    ).alias("broken")
    checked_count, *rule_totals = (
        add_duplicate_counts(batches_df, rules.unique_columns, within=["batch_no"])
        .groupBy("batch_no")
        .agg(F.count("*").alias("rows"), counts_array)
        .agg(
            F.sum("rows"),
            *[F.array(F.sum(count), F.count_if(count > 0)) for count in rule_counts],
        )
        .first()
    )
    results = [
        (rule.id, checked_count or 0, violations or 0, failing_batches)
        for rule, (violations, failing_batches) in zip(
            rules.rules, rule_totals, strict=True
        )
    ]
    schema = (
        "rule_id string, checked_records long, violations long, failing_batches long"
    )
    return rules_df.join(
        control_table(batches_df.sparkSession, results, schema), "rule_id"
    )
