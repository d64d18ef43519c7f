"""Read and write CSV files with an explicit schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from emberlake.functions.parsing import parse_as
from emberlake.functions.text import is_blank
from emberlake.sources.schema import TableSchema

# Matches a double-quoted field whose embedded quotes are backslash-escaped.
_QUOTED_CELL = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'
_ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LINE = StructField("line", StringType())
_LINE_SEPARATOR = "lineSep"


@dataclass(frozen=True)
class CsvFormat:
    """The file format of a CSV feed.

    Fields map to the schema by position, regardless of the header: missing fields are null and
    extra fields are dropped. Empty or unparseable values become null without affecting the rest
    of the record. Blank lines are skipped. ``options`` are passed to Spark's CSV source.

    Spark's CSV source also skips lines containing only control characters. To keep those lines as
    records, files that have no header and need no CSV-specific options are read with the text
    source instead.
    """

    schema: TableSchema
    header: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str, folders: Sequence[str] = ()
    ) -> DataFrame:
        """Read typed rows from a file, directory or glob, ``folders`` partition columns first."""
        return self.typed(self.cells(spark.read, path, folders), *folders)

    def cells(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        """Read records as string columns using a batch or streaming reader."""
        partition_fields = [StructField(name, StringType()) for name in folders]
        reader = reader.options(**self.options)
        if not self.header and not self._cell_options:
            lines_df = reader.schema(StructType([_LINE, *partition_fields])).text(
                str(path)
            )
            # With no input files, the text source would treat partition columns as data columns.
            if lines_df.isStreaming or not folders or lines_df.inputFiles():
                split_df = lines_df.filter(~is_blank("line")).withColumn(
                    "cells", self.split("line")
                )
                return split_df.select("cells.*", *folders)
        read_schema = StructType([*self.schema.text_struct(), *partition_fields])
        return reader.schema(read_schema).csv(str(path), header=self.header)

    @property
    def _cell_options(self) -> dict[str, str]:
        return {
            name: value
            for name, value in self.options.items()
            if name != _LINE_SEPARATOR
        }

    def typed(self, raw_df: DataFrame, *leading_columns: Column | str) -> DataFrame:
        """Select ``leading_columns``, then each string column cast to its declared type."""
        return raw_df.select(*leading_columns, *self._conversions)

    @cached_property
    def _conversions(self) -> list[Column]:
        return [
            parse_as(F.col(f.name), f.data_type).alias(f.name)
            for f in self.schema.fields
        ]

    def split(self, line: Column | str) -> Column:
        """Parse a CSV line into a struct of strings, matching the file reader's behavior."""
        return F.from_csv(line, self.schema.text_struct().toDDL(), self._cell_options)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory of CSV files that round-trip through :meth:`read`.

        Values containing line breaks can only be read back with the ``multiLine`` option.
        """
        df.select(*self.schema.names).write.options(timeZone="UTC", **self.options).csv(
            str(path),
            header=self.header,
            timestampFormat=_ISO_MICROSECONDS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def cell_count(line: Column | str) -> Column:
    """Count the fields in a comma-separated line, including trailing empty fields."""
    return F.regexp_count(F.regexp_replace(line, _QUOTED_CELL, ""), F.lit(",")) + 1
