"""The incident data model: schema, standard validation rules and derived column expressions."""

from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.functions.rows import lookup
from emberlake.functions.text import normalize_text
from emberlake.functions.times import elapsed_seconds
from emberlake.operators.rules import RuleSet
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.schema import TableSchema

_CONFIG_DIR = Path(__file__).parent / "config"

SCHEMA = TableSchema.from_yaml(_CONFIG_DIR / "incident_schema.yaml")
STANDARD_RULES = RuleSet.from_yaml(_CONFIG_DIR / "standard_rules.yaml")
INCIDENT_CSV = CsvFormat(SCHEMA)
COLUMNS = tuple(SCHEMA.names)
KEY = "incident_id"

OPEN = "OPEN"
RESOLVED = "RESOLVED"

# Maps severity to priority; 1 is the most severe.
PRIORITIES = {"SEV1": 1, "SEV2": 2, "SEV3": 3, "SEV4": 4}


def priority(severity: Column | str = "severity") -> Column:
    """Map SEV1-SEV4 to priorities 1-4, and any other value to null."""
    return lookup(severity, PRIORITIES)


def duration_seconds() -> Column:
    """Return whole seconds from creation to resolution for any status; null if either is null."""
    return elapsed_seconds("created_at", "resolved_at")


def has_resolution() -> Column:
    """Return true for incidents counted in resolution metrics: RESOLVED with ``resolved_at``."""
    return (F.col("status") == RESOLVED) & F.isnotnull("resolved_at")


def lifecycle_is_consistent() -> Column:
    """Return true for RESOLVED with ``resolved_at`` or OPEN without it; null if status is null."""
    return F.col("status") == F.when(F.isnull("resolved_at"), OPEN).otherwise(RESOLVED)


def has_cause() -> Column:
    """Return true if ``root_cause`` is non-empty after trimming spaces."""
    return F.trim("root_cause") != ""


def cause() -> Column:
    """Return the root cause with case and spacing normalised, or null if it is missing or blank."""
    return F.when(has_cause(), normalize_text("root_cause"))
