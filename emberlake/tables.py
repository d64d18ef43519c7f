"""Readers for the input tables of the built-in queries, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from emberlake.incidents import SCHEMA, STANDARD_RULES
from emberlake.operators.rules import filter_valid_rows, tag_issues
from emberlake.plans.silver import enrich
from emberlake.quality.suggestions import RULE_TABLE_SCHEMA
from emberlake.sources.deliveries import Delivery, sort_deliveries_by_arrival

_LINES = "file_name string, line_no long, line_text string"


class InputTables:
    """Reader for a directory containing one Parquet table, ``<name>.parquet``, per input."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def raw_incidents(self) -> DataFrame:
        """Read the full extract, typed but not validated."""
        return self._read("incidents_raw", SCHEMA.struct())

    def tagged_incidents(self) -> DataFrame:
        """Return the full extract with each row tagged with its standard rule violations."""
        return tag_issues(self.raw_incidents(), STANDARD_RULES)

    def valid_incidents(self) -> DataFrame:
        """Return the rows of the full extract that pass the standard rules."""
        return filter_valid_rows(self.raw_incidents(), STANDARD_RULES)

    def enriched_incidents(self) -> DataFrame:
        """Return the valid rows with trimmed names and the derived Silver columns."""
        return enrich(self.valid_incidents())

    def extract_lines(self) -> DataFrame:
        """Read the full CSV extract, stored as one row per line."""
        return self._read("extract_csv_lines", _LINES)

    def deliveries(self) -> list[Delivery]:
        """Return all batch deliveries in arrival order."""
        schema = "delivery_id long, batch_id string, arrived_at timestamp"
        return sort_deliveries_by_arrival(self._read("batch_deliveries", schema))

    def batch_rows(self) -> DataFrame:
        """Read the typed rows of all deliveries."""
        schema = StructType([StructField("delivery_id", LongType()), *SCHEMA.struct()])
        return self._read("batch_rows", schema)

    def batch_lines(self) -> DataFrame:
        """Read the CSV files of all deliveries, stored as one row per line."""
        return self._read("batch_csv_lines", f"delivery_id long, {_LINES}")

    def proposed_rules(self) -> DataFrame:
        """Read the rule sets proposed to replace the standard rules, one rule per row."""
        return self._read("quality_rules", RULE_TABLE_SCHEMA)

    def run_log_lines(self) -> DataFrame:
        """Read the run logs of all sites, stored as one row per line."""
        return self._read("run_log_lines", f"site string, {_LINES}")
