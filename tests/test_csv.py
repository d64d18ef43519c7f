"""Tests for schemas, CSV files and known defects. All malformed values are synthetic."""

from datetime import UTC, datetime

import pytest

from emberlake.incidents import INCIDENT_CSV, SCHEMA, STANDARD_RULES
from emberlake.operators.rules import ISSUES, split_tagged, tag_issues
from emberlake.plans.queries import csv_contract_scan
from emberlake.quality.queries import csv_file_shape_audit
from emberlake.sources.csv_files import CsvFormat, cell_count
from emberlake.sources.schema import Field, TableSchema
from tests.support import (
    at,
    make_extract_with_defects,
    make_incident,
    incidents,
    make_open_incident,
    rows,
    table,
)

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def test_incident_schema_column_order_and_nullability():
    assert len(SCHEMA.names) == 22
    types = [field.simpleString() for field in SCHEMA.struct()]
    assert types[:2] == ["incident_id:string", "created_at:timestamp"]
    nullable_columns = [field.name for field in SCHEMA.fields if field.nullable]
    assert nullable_columns == [
        "resolved_at",
        "root_cause",
        "resolution",
        "resolver_team",
    ]


@pytest.mark.parametrize(
    "entries",
    [[], [{"name": "a", "type": "decimal"}], [{"name": "a", "type": "long"}] * 2],
)
def test_invalid_schema_is_rejected(entries):
    with pytest.raises(ValueError):
        TableSchema.from_entries(entries)


@pytest.mark.parametrize(
    ("kind", "cells"),
    [
        ("string", {" a ": " a ", '"x, \\"y\\""': 'x, "y"', '""': None, "": None}),
        (
            "integer",
            {"+5": 5, "-0": 0, "2147483648": None, "1.0": None, '"1,200"': None},
        ),
        ("long", {"2147483648": 2**31, "9" * 19: None, "1e3": None}),
        (
            "double",
            {"1e3": 1000.0, "-.5": -0.5, "12d": None, "0x1p3": None, "5%": None},
        ),
        ("boolean", {"TRUE": True, "false": False, "1": None, "yes": None}),
        (
            "timestamp",
            {
                "2024-05-06T12:00:00": NOON,
                "2024-05-06 14:00:00.000+02:00": NOON,
                "2024-02-30T00:00:00": None,
                "12:00": None,
            },
        ),
    ],
)
def test_cell_parses_to_declared_type_or_null(spark, tmp_path, kind, cells):
    path = tmp_path / "cells.csv"
    path.write_text(
        "\n".join(["n,cell", *[f"{n},{text}" for n, text in enumerate(cells)]])
    )
    csv_format = CsvFormat(TableSchema((Field("n", "integer"), Field("cell", kind))))
    assert rows(csv_format.read(spark, path)) == list(enumerate(cells.values()))


def test_columns_map_by_position_and_blank_lines_are_skipped(spark, tmp_path):
    path = tmp_path / "ragged.csv"
    path.write_text("b;a\n1\n\n \n2;x;extra\nb;a\n")
    schema = TableSchema((Field("a", "integer"), Field("b", "string")))
    parsed_df = CsvFormat(schema, options={"sep": ";"}).read(spark, path)
    assert rows(parsed_df) == [(None, "a"), (1, None), (2, "x")]


def test_scan_and_audit_agree_on_control_characters_and_unicode_whitespace(
    spark, tmp_path
):
    texts = ["header", "INC-1", "\x1a", "\x00\x00", "\u00a0", "\u3000\t", ""]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts, start=1)]
    lines_df = table(spark, lines, "file_name string, line_no long, line_text string")
    lines_df.write.parquet(str(tmp_path / "extract_csv_lines.parquet"))
    assert len(rows(csv_contract_scan(spark, str(tmp_path)))) == 3
    assert rows(
        csv_file_shape_audit(spark, str(tmp_path)), "record_count", "blank_lines"
    ) == [(3, 3)]


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    source_df = incidents(
        spark,
        make_incident(1, created_at=at(microseconds=123_456), service=" padded "),
        make_open_incident(
            2, description='said "no, thanks" 応答', affected_users=None
        ),
    )
    INCIDENT_CSV.write(source_df, tmp_path / "out")
    assert rows(INCIDENT_CSV.read(spark, tmp_path / "out")) == rows(source_df)


def test_cell_count_respects_quotes(spark):
    expected = {"a": 1, "a,,": 3, '"a,b",c': 2, '"a\\",b",c': 2, '5" disk,3" disk': 2}
    lines_df = table(spark, [(line,) for line in expected], "line string")
    assert dict(rows(lines_df.select("line", cell_count("line")))) == expected


def test_each_known_defect_violates_a_distinct_rule(spark):
    valid_df, rejected_df = split_tagged(
        tag_issues(make_extract_with_defects(spark), STANDARD_RULES)
    )
    assert valid_df.count() == 92
    assert len({rule for ((rule,),) in rows(rejected_df, ISSUES)}) == 8
