"""Create and collect small control tables, such as rule lists and job results, on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONTROL_ROWS = 100_000


def collect_control_rows(
    df: DataFrame, label: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a small table, raising an error instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {label}")
    return rows


def control_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples and a DDL schema.

    Passing the rows through Arrow yields a local relation of known size and avoids Python workers.
    """
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
