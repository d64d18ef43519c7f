"""Configurable row-level data quality rules.

Nulls pass every check except ``not_null``. As elsewhere in Spark, NaN is greater than any number,
so it passes a minimum check and fails a range check. String comparisons are exact.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from emberlake.functions.rows import any_of
from emberlake.operators.duplicates import find_duplicate_keys
from emberlake.operators.joins import join_counted

ISSUES = "quality_issues"
UNIQUE = "unique"


class RuleError(ValueError):
    """Raised when a rule is incomplete, unknown, or incompatible with the table schema."""


def _duplicate_count_column(column: str) -> str:
    return f"_repeats_of_{column}"


class _Check(NamedTuple):
    parameters: tuple[str, ...]
    column_type: type[DataType]
    violation: Callable[[Column, "Rule"], Column]


_CHECKS = {
    "not_null": _Check((), DataType, lambda value, rule: value.isNull()),
    UNIQUE: _Check(
        (),
        DataType,
        lambda value, rule: F.isnotnull(_duplicate_count_column(rule.column)),
    ),
    "allowed_values": _Check(
        ("values",), StringType, lambda value, rule: ~value.isin(list(rule.values))
    ),
    "greater_than_or_equal": _Check(
        ("minimum",), NumericType, lambda value, rule: value < rule.minimum
    ),
    "range": _Check(
        ("minimum", "maximum"),
        NumericType,
        lambda value, rule: (value < rule.minimum) | (value > rule.maximum),
    ),
    "time_order": _Check(
        ("start_column",),
        TimestampType,
        lambda value, rule: value <= F.col(rule.start_column),
    ),
}

# Aliases allowed in rule files; each expands to a check with predefined columns.
_SHORTHANDS = {
    "resolved_at_greater_than_created_at": {
        "check": "time_order",
        "column": "resolved_at",
        "start_column": "created_at",
    }
}


@dataclass(frozen=True)
class Rule:
    """A single check on a column. Rules may share an ``id``; ``severity`` is informational only."""

    id: str
    check: str
    column: str
    values: tuple[str, ...] | None = None
    minimum: float | None = None
    maximum: float | None = None
    start_column: str | None = None
    severity: str | None = None

    def __post_init__(self):
        if self.check not in _CHECKS:
            raise RuleError(f"Rule {self.id!r} has the unknown check {self.check!r}")
        required_fields = ("id", "column", *_CHECKS[self.check].parameters)
        if missing := [
            name for name in required_fields if getattr(self, name) in (None, "")
        ]:
            raise RuleError(f"Rule {self.id!r} lacks its {' and '.join(missing)}")

    @classmethod
    def from_entry(cls, entry: Mapping) -> "Rule":
        """Build a rule from a rule file entry. The lower bound comes from ``min`` or ``value``."""
        values = entry.get("values")
        return cls(
            id=entry.get("id"),
            check=entry.get("check"),
            column=entry.get("column"),
            values=(
                None if values is None else tuple(v for v in values if v is not None)
            ),
            minimum=entry.get("min", entry.get("value")),
            maximum=entry.get("max"),
            start_column=entry.get("start_column"),
            severity=entry.get("severity"),
        )

    @property
    def columns(self) -> list[str]:
        """The columns referenced by this rule."""
        return (
            [self.column, self.start_column]
            if self.check == "time_order"
            else [self.column]
        )

    def require_fit(self, schema: StructType) -> None:
        """Raise :class:`RuleError` if a referenced column is missing or has an unsupported type."""
        check = _CHECKS[self.check]
        for name in self.columns:
            if name not in schema.names:
                raise RuleError(f"Rule {self.id!r} reads the unknown column {name!r}")
            if not isinstance(schema[name].dataType, check.column_type):
                raise RuleError(
                    f"Rule {self.id!r} cannot apply {self.check} to column {name!r}"
                )

    def violation(self) -> Column:
        """Return a predicate that is true if a row violates the rule, otherwise false or null."""
        if self.check == "allowed_values" and not self.values:
            return F.isnotnull(self.column)
        return _CHECKS[self.check].violation(F.col(self.column), self)


class RuleSet:
    """Rules in reporting order: input order, with uniqueness checks last.

    If the set has uniqueness checks, apply :func:`add_duplicate_counts` before evaluating its
    expressions.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(sorted(rules, key=lambda rule: rule.check == UNIQUE))

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping]) -> "RuleSet":
        """Build a rule set from mappings in the format accepted by :meth:`Rule.from_entry`."""
        return cls(Rule.from_entry(entry) for entry in entries)

    @classmethod
    def from_yaml(cls, path: str | Path) -> "RuleSet":
        """Load a rule set from the ``rules`` list of a YAML file, expanding shorthand checks."""
        entries = yaml.safe_load(Path(path).read_bytes())["rules"]
        return cls.from_entries(
            entry | _SHORTHANDS.get(entry.get("check"), {}) for entry in entries
        )

    @cached_property
    def row_rules(self) -> "RuleSet":
        """The rules that can be evaluated on each row independently."""
        return RuleSet(rule for rule in self.rules if rule.check != UNIQUE)

    @property
    def columns(self) -> list[str]:
        """The columns referenced by any rule."""
        return sorted({name for rule in self.rules for name in rule.columns})

    @property
    def unique_columns(self) -> list[str]:
        """The columns that have a uniqueness check."""
        return sorted({rule.column for rule in self.rules if rule.check == UNIQUE})

    def with_unique(self, column: str) -> "RuleSet":
        """Return this set plus a ``<column>_unique`` rule if ``column`` has no uniqueness check."""
        if column in self.unique_columns:
            return self
        return RuleSet([*self.rules, Rule(f"{column}_unique", UNIQUE, column)])

    def require_fit(self, schema: StructType) -> None:
        """Raise :class:`RuleError` if any rule is incompatible with ``schema``."""
        for rule in self.rules:
            rule.require_fit(schema)

    @cached_property
    def rejects(self) -> Column:
        """Whether a row violates any rule."""
        return any_of(rule.violation() for rule in self.rules)

    @cached_property
    def issues(self) -> Column:
        """The distinct ids of the rules that a row violates, in order; empty for a valid row."""
        null_string = F.lit(None).cast("string")
        violated_ids = F.array(
            null_string, *[F.when(rule.violation(), rule.id) for rule in self.rules]
        )
        # Unlike array_compact, array_except also deduplicates and supports codegen.
        return F.array_except(violated_ids, F.array(null_string))


def _join_duplicate_values(
    df: DataFrame, source_df: DataFrame, column: str, within: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to the non-null values of ``column`` that are duplicated in ``source_df``."""
    keys = [*within, column]
    count_col = _duplicate_count_column(column)
    duplicates = find_duplicate_keys(source_df.filter(F.isnotnull(column)), keys)
    return join_counted(
        df, duplicates.withColumnRenamed("row_count", count_col), keys, count_col, how
    )


def add_duplicate_counts(
    df: DataFrame, columns: Iterable[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the count of each duplicated value in ``columns``, as required by uniqueness checks."""
    counted_df = df
    for column in sorted(set(columns)):
        counted_df = _join_duplicate_values(counted_df, df, column, within, "left")
    return counted_df


def tag_issues(df: DataFrame, rules: RuleSet, within: Sequence[str] = ()) -> DataFrame:
    """Add ``quality_issues``, the ids of the rules each row violates, without dropping any rows.

    Every occurrence of a duplicated value fails its uniqueness check. Uniqueness is scoped to the
    ``within`` columns, so multiple batches can be validated independently in one pass.
    """
    rules.require_fit(df.schema)
    counted_df = add_duplicate_counts(df, rules.unique_columns, within)
    return counted_df.select(*df.columns, rules.issues.alias(ISSUES))


def filter_valid_rows(
    df: DataFrame, rules: RuleSet, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that :func:`tag_issues` would consider valid, without computing the tags."""
    rules.require_fit(df.schema)
    valid_df = df.filter(~rules.row_rules.rejects)
    for column in rules.unique_columns:
        valid_df = _join_duplicate_values(valid_df, df, column, within, "left_anti")
    return valid_df


def has_issues() -> Column:
    """Return a predicate that is true if a tagged row has any quality issues."""
    return F.size(ISSUES) > 0


def split_tagged(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (without the issues column) and rejected rows (with it)."""
    return tagged_df.filter(~has_issues()).drop(ISSUES), tagged_df.filter(has_issues())


def with_issue_text(tagged_df: DataFrame) -> DataFrame:
    """Format each row's issues as a comma-separated string, for reports and flat files."""
    return tagged_df.withColumn(ISSUES, F.array_join(ISSUES, ","))


def tagged_schema(schema: StructType) -> StructType:
    """Return ``schema`` with the ``quality_issues`` column appended."""
    return StructType([*schema.fields, StructField(ISSUES, ArrayType(StringType()))])
