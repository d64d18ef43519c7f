"""Dry-run evaluation of proposed rule sets. All sets are evaluated in a single pass."""

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.incidents import KEY
from emberlake.operators.rules import ISSUES, RuleError, RuleSet, add_duplicate_counts
from emberlake.quality.defects import DEFECTS, inject_defects
from emberlake.sources.control import collect_control_rows, control_table

# Maps rule table columns to the corresponding rule file keys.
_ENTRY_KEYS = {
    "rule_id": "id",
    "check_kind": "check",
    "column_name": "column",
    "allowed_values": "values",
    "min_value": "min",
    "max_value": "max",
}


@dataclass
class Proposals:
    """Proposals by name: ``usable`` holds valid rule sets, ``refused`` the errors for the rest."""

    usable: dict[str, RuleSet] = field(default_factory=dict)
    refused: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, rules_df: DataFrame, schema: StructType) -> "Proposals":
        """Parse a rule table. A malformed or schema-incompatible rule invalidates its whole set."""
        entries_by_set = defaultdict(list)
        rows = collect_control_rows(rules_df.withColumnsRenamed(_ENTRY_KEYS), "rules")
        for row in sorted(rows, key=lambda row: (row.rule_set, row.rule_no)):
            entries_by_set[row.rule_set].append(row.asDict())
        proposals = cls()
        for name, entries in entries_by_set.items():
            try:
                rule_set = RuleSet.from_entries(entries)
                rule_set.require_fit(schema)
            except RuleError as error:
                proposals.refused[name] = str(error)
            else:
                proposals.usable[name] = rule_set
        return proposals

    @property
    def unique_columns(self) -> list[str]:
        """The columns that any usable rule set checks for uniqueness."""
        return [
            column for rules in self.usable.values() for column in rules.unique_columns
        ]


def _explode_by_rule_set(
    set_names: list[str | None], values: Column | str, alias: str
) -> Column:
    """Explode the ``values`` array into one row per ``rule_set``, matched by position."""
    zipped = F.arrays_zip(F.lit(set_names).cast("array<string>"), values)
    return F.inline(zipped).alias("rule_set", alias)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def find_rejects_by_rule_set(df: DataFrame, proposals: Proposals) -> DataFrame:
    """Return each usable set's rejected rows with their issues, plus one row per invalid set."""
    issues = F.array(
        *[F.array_join(rules.issues, ",") for rules in proposals.usable.values()]
    )
    rejected_rows = (
        add_duplicate_counts(df, proposals.unique_columns)
        .select(
            KEY,
            _explode_by_rule_set(
                list(proposals.usable), issues.cast("array<string>"), ISSUES
            ),
        )
        .filter(F.col(ISSUES) != "")
        .select("rule_set", F.lit(False).alias("refused"), KEY, ISSUES)
    )
    invalid_sets = control_table(
        df.sparkSession,
        [(name, True) for name in proposals.refused],
        "rule_set string, refused boolean",
    )
    return rejected_rows.unionByName(invalid_sets, allowMissingColumns=True)


def compute_impact_by_source(
    df: DataFrame, baseline: RuleSet, proposals: Proposals
) -> DataFrame:
    """Compare each usable set's validation results with the ``baseline`` rules, per source."""
    reject_flags = F.array(*[rules.rejects for rules in proposals.usable.values()])
    outcome_counts = (
        add_duplicate_counts(df, baseline.unique_columns + proposals.unique_columns)
        .groupBy(
            "source_system",
            baseline.rejects.alias("before"),
            reject_flags.cast("array<boolean>").alias("verdicts"),
        )
        .agg(F.count("*").alias("rows"))
    )
    rejected_before = F.col("before")
    rejected_after = F.col("after")
    return (
        outcome_counts.select(
            "*", _explode_by_rule_set(list(proposals.usable), "verdicts", "after")
        )
        .groupBy("rule_set", "source_system")
        .agg(
            F.sum("rows").alias("total_records"),
            _count_rows_where(~rejected_before & ~rejected_after).alias(
                "accepted_by_both"
            ),
            _count_rows_where(rejected_before & rejected_after).alias(
                "rejected_by_both"
            ),
            _count_rows_where(~rejected_before & rejected_after).alias(
                "newly_rejected"
            ),
            _count_rows_where(rejected_before & ~rejected_after).alias(
                "newly_accepted"
            ),
        )
    )


def compute_detection_rates(
    valid_df: DataFrame, baseline: RuleSet, proposals: Proposals
) -> DataFrame:
    """Inject each known defect into a copy of every valid row and count detections per rule set.

    A corrupted copy counts only for sets that accept the original row. Uniqueness checks are
    excluded, and the ``baseline`` rules are reported under a null ``rule_set``.
    """
    set_names = [None, *proposals.usable]
    reject_flags = F.array(
        *[rules.row_rules.rejects for rules in (baseline, *proposals.usable.values())]
    )
    corrupted_df = inject_defects(
        valid_df.withColumn("original_rejected", reject_flags).withColumn(
            "defect_column", F.explode(F.lit(list(DEFECTS)))
        ),
        F.col("defect_column"),
    )
    outcome_counts = corrupted_df.groupBy(
        "defect_column", "original_rejected", reject_flags.alias("copy_rejected")
    ).agg(F.count("*").alias("rows"))
    outcomes_by_set = outcome_counts.select(
        "defect_column",
        "rows",
        _explode_by_rule_set(
            set_names, F.arrays_zip("original_rejected", "copy_rejected"), "trial"
        ),
    )
    all_combinations = control_table(
        valid_df.sparkSession,
        [(name, defect) for name in set_names for defect in DEFECTS],
        "rule_set string, defect_column string",
    )
    is_eligible = ~F.col("trial.original_rejected")
    is_detected = F.col("trial.copy_rejected")
    return (
        outcomes_by_set.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy("rule_set", "defect_column")
        .agg(
            _count_rows_where(is_eligible).alias("injected"),
            _count_rows_where(is_eligible & is_detected).alias("caught"),
            _count_rows_where(is_eligible & ~is_detected).alias("missed"),
        )
    )
