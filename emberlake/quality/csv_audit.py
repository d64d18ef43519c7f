"""Audits for errors hidden by permissive CSV parsing. Both read the lines of an archived feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import evaluate_once
from emberlake.functions.text import is_blank
from emberlake.incidents import KEY
from emberlake.operators.joins import prepare_lookup, join_groups
from emberlake.operators.rules import RuleSet, add_duplicate_counts
from emberlake.sources.csv_files import CsvFormat, cell_count
from emberlake.sources.line_archive import is_header, is_record


def find_cast_failures(
    lines: DataFrame, csv_format: CsvFormat, rules: RuleSet
) -> DataFrame:
    """Return each non-empty cell that was cast to null, and whether its record is accepted."""
    records = lines.filter(is_record()).select(
        "file_name",
        "line_no",
        evaluate_once(csv_format.split("line_text")).alias("text"),
    )
    typed = csv_format.typed(
        records.select("*", "text.*"), "file_name", "line_no", "text"
    )

    def check_cast(name: str) -> Column:
        cell = F.struct(
            F.lit(name).alias("column_name"), F.col(f"text.{name}").alias("cell_text")
        )
        return F.when(F.isnotnull(f"text.{name}") & F.isnull(name), cell)

    failures = F.array(
        *[
            check_cast(field.name)
            for field in csv_format.schema.fields
            if field.type != "string"
        ]
    )
    return (
        add_duplicate_counts(typed, rules.unique_columns)
        .withColumns(
            {"lost": F.array_compact(failures), "reaches_bronze": ~rules.rejects}
        )
        .select("file_name", "line_no", F.inline_outer("lost"), KEY, "reaches_bronze")
        .filter(F.isnotnull("column_name"))
    )


def audit_file_structure(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Check each file's header and per-record field counts against the schema."""
    names = csv_format.schema.names
    match_count = sum(
        F.col(f"cells.{name}").eqNullSafe(name).cast("int") for name in names
    )
    headers = (
        lines.filter(is_header())
        .withColumn("cells", evaluate_once(csv_format.split("line_text")))
        .select(
            "file_name",
            F.col("line_text").alias("header"),
            match_count.alias("in_place"),
            cell_count("line_text").alias("header_width"),
        )
    )
    mismatch_count = len(names) - F.coalesce(F.max("in_place"), F.lit(0))
    field_count = F.col("width")
    return (
        join_groups(lines, prepare_lookup(headers), ["file_name"], "left")
        .withColumn("width", F.when(is_record(), cell_count("line_text")))
        .groupBy("file_name")
        .agg(
            ((mismatch_count == 0) & (F.max("header_width") == len(names))).alias(
                "header_matches"
            ),
            mismatch_count.alias("misplaced_columns"),
            F.count(field_count).alias("record_count"),
            F.count_if(field_count < len(names)).alias("short_records"),
            F.count_if(field_count > len(names)).alias("long_records"),
            F.count_if(~is_header() & is_blank("line_text")).alias("blank_lines"),
            F.count_if(
                field_count.isNotNull() & (F.col("line_text") == F.col("header"))
            ).alias("repeated_headers"),
        )
    )
