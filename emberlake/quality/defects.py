"""Defect injection for measuring a rule set's detection rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each defect overwrites one column. The resolved_at value is an offset in minutes from created_at.
DEFECTS = {
    "severity": "SEV99",
    "affected_users": -500,
    "error_rate": 135.5,
    "cpu_utilization": 125.0,
    "memory_utilization": -10.0,
    "resolved_at": -30,
    "incident_id": None,
    "status": "UNKNOWN",
}


def _bad_value(column: str) -> Column:
    value = F.lit(DEFECTS[column])
    if column == "resolved_at":
        return F.timestamp_micros(
            F.unix_micros("created_at") + value.cast("long") * 60_000_000
        )
    return value


def inject_defects(incidents: DataFrame, defect: Column) -> DataFrame:
    """Set the column named by ``defect`` to an invalid value; skip rows with a null ``defect``."""
    return incidents.withColumns(
        {
            name: F.when(defect == name, _bad_value(name)).otherwise(F.col(name))
            for name in DEFECTS
        }
    )
