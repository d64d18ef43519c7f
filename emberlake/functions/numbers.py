"""Expressions for cleaning numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: Column) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = column.cast("double")
    return F.when(F.abs(value) < math.inf, value)
