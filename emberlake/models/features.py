"""Model features, computed row by row to avoid leakage from the test set."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.functions.numbers import finite_or_null

# Long-tailed measures span orders of magnitude; utilization measures are percentages of capacity.
LONG_TAILED_MEASURES = ("affected_users", "error_rate", "latency_ms", "request_volume")
UTILIZATION_MEASURES = ("cpu_utilization", "memory_utilization")
MEASURES = (*LONG_TAILED_MEASURES, *UTILIZATION_MEASURES)


def scaled_measures() -> dict[str, Column]:
    """Return all measures, with log1p applied to long-tailed ones; null if missing or not finite."""
    return {
        name: finite_or_null(
            F.log1p(name) if name in LONG_TAILED_MEASURES else F.col(name)
        )
        for name in MEASURES
    }


def category_terms(columns: Sequence[str]) -> Column:
    """Build an array with one ``column=value`` term per non-null column."""
    return F.array_compact(
        F.array(*[F.concat(F.lit(f"{name}="), name) for name in columns])
    )
