"""CSV feeds archived as a table with one row per line of text.

An archive has ``line_no`` (1-based within each file), ``line_text``, and columns identifying the
source file. Line 1 of each file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import is_blank
from emberlake.scratch import scratch_folder
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.schema import TableSchema
from emberlake.sources.storage import Folder


def is_header() -> Column:
    """Return a predicate matching the first line of each file."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return a predicate matching lines that are neither headers nor blank."""
    return ~is_header() & ~is_blank("line_text")


def restored_format(schema: TableSchema) -> CsvFormat:
    """Return the CSV format of the files written by :func:`restore_files`."""
    return CsvFormat(schema, header=False, options={"lineSep": "\n"})


def restore_files(lines_df: DataFrame, by: str) -> Folder:
    """Write archived records back to CSV files, partitioned on the ``by`` column.

    Each task writes its own part files, so large files need neither a shuffle nor a single
    writer. As a result, the part files have no header.
    """
    spark = lines_df.sparkSession
    path = scratch_folder(spark, "csv")
    lines_df.filter(is_record()).select(by, "line_text").write.partitionBy(by).text(
        path
    )
    return Folder(spark, path)
