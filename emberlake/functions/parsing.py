"""Strict parsing of strings into typed values. Malformed input becomes null.

A plain cast is too permissive for data feeds: it parses ``12d`` as a double, and ``09:15`` as that
time on the date the job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Regex components of an ISO 8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Patterns that the entire string must match for numeric and boolean types.
_TYPE_PATTERNS = {
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|NaN|[+-]?Inf(?:inity)?",
    BooleanType(): r"(?i)true|false",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, requiring an explicit UTC offset."""
    return F.when(_is_full_match(text, _DATE + _TIME + _OFFSET), text).try_cast(
        "timestamp"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp or date, defaulting to UTC if it has no offset."""
    return (
        F.when(_is_full_match(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(_is_full_match(text, _DATE + _TIME + _OFFSET), text)
        .when(_is_full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid."""
    if data_type == StringType():
        return text
    if data_type == TimestampType():
        return parse_timestamp(text)
    return F.when(
        _is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )
