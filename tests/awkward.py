"""Small edge-case input tables with ties, boundary values, nulls and malformed records.

All data is synthetic, including the deliberately corrupted CSV and JSON lines.
Values have low cardinality, and timestamps fall on five-minute intervals with sub-second jitter,
so the edge cases that expose subtly incorrect queries occur frequently.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from pyspark.sql.types import StructType

from emberlake.incidents import SCHEMA
from tests.support import at, make_incident, write_parquet

TIMESTAMP_JITTER = [
    timedelta(microseconds=offset) for offset in (0, 0, 0, 0, 1, -1, 900_000)
]
SERVICES = ["billing"] * 6 + [
    "search",
    "mail",
    "Mail",
    "cdn",
    " billing ",
    "\tcdn",
    " ",
    None,
]
CAUSES = [
    *["late file"] * 3,
    *(" Late  FILE", "late\tfile", "café closed", "CAFÉ closed", "", "  ", None),
    *(
        "upstream mail down",
        " UPSTREAM  Billing",
        "upstream cdn",
        "upstream dns",
        "upstream ",
    ),
]
WORDS = "disk full on the primary node after retry storm Ошибка 応答 déjà".split()
DEFECTS = [
    {"incident_id": None},
    {"incident_id": "INC-PENDING"},
    {"created_at": None},
    {"severity": " sev1"},
    {"severity": "SEV9", "latency_ms": -1.0},
    {"status": "resolved "},
    {"category": "Data"},
    {"error_rate": math.nan},
    {"cpu_utilization": 100.001},
    {"memory_utilization": -math.inf},
    {"affected_users": -1, "request_volume": -1},
]
DELIVERIES = [
    (9, "first", at(0)),
    (2, "hollow", at(5)),
    (3, "007", at(10)),
    (4, "first", at(10)),
    (5, "../escape", at(15)),
    (6, "hollow", at(20)),
    (7, "First", at(25)),
    (8, "line\n", at(25)),
    (1, "last", at(30)),
]
RULES = [
    ("shared", 2, "b", "not_null", "service", None, None, None, None),
    ("shared", 1, "a", "unique", "latency_ms", None, None, None, None),
    ("shared", 3, "a", "allowed_values", "region", None, ["north", None], None, None),
    ("shared", 4, "c", "unique", "incident_id", None, None, None, None),
    ("shared", 5, "b", "time_order", "ingested_at", "resolved_at", None, None, None),
    (
        "nothing allowed",
        1,
        "a",
        "allowed_values",
        "resolution",
        None,
        [None],
        None,
        None,
    ),
    ("bounds", 1, "a", "range", "affected_users", None, None, 0.5, 10.0),
    ("bounds", 2, "b", "greater_than_or_equal", "latency_ms", None, None, 100.0, None),
    ("no id", 1, None, "not_null", "service", None, None, None, None),
    ("no bound", 1, "a", "range", "error_rate", None, None, 0.0, None),
    ("wrong case", 1, "a", "not_null", "Service", None, None, None, None),
    ("wrong type", 1, "a", "time_order", "resolved_at", "service", None, None, None),
]


def _random_incident(rng: Random, number: int, sound: bool = False) -> dict:
    """Generate a random incident. With ``sound``, it cannot block Silver if it passes the rules."""
    choice = rng.choice
    day = choice([0, 0, 0, 40, 40, 41, rng.randrange(50), rng.randrange(50)])
    created = at(5 * rng.randrange(-6, 30), days=day) + choice(TIMESTAMP_JITTER)
    minutes = choice([5, 5, 10, 15, 60, 240, 1440, 10080, 0, None, None])
    resolved = (
        None
        if minutes is None
        else created + timedelta(minutes=minutes) + choice(TIMESTAMP_JITTER)
    )
    status = "RESOLVED" if resolved else "OPEN"
    words = WORDS[: choice([4, 5, 8, 10])] + rng.sample(WORDS, choice([0, 0, 1]))
    text = choice([" ", ", ", "_"]).join(words) + choice(["", "", f" trace {number}"])
    mention = (
        f"Follow-up of INC-{choice([number - 1] * 4 + [number, number + 1, 7, 99999])}"
    )
    record = make_incident(
        number,
        created_at=created,
        resolved_at=resolved,
        service=choice(SERVICES),
        region=choice(["north"] * 6 + ["south", " north", "", None]),
        severity=choice(["SEV1", "SEV2", "SEV2", "SEV4"] + [None] * (not sound)),
        category=choice(["data", "security", None]),
        status=status if sound else choice([status] * 8 + ["OPEN", "RESOLVED", None]),
        description=choice([text, text, text.upper(), mention, mention, "?!", None]),
        affected_users=choice([0, 1, 10, 10, 2**31 - 1, None]),
        error_rate=choice([0.0, 100.0, 2.5, None]),
        latency_ms=choice([0.0, 120.0, float(number), math.nan, None]),
        root_cause=choice(CAUSES),
        resolution=choice(["Reran the job", "Added disk", None]),
        resolver_team=choice(["ledger", "ledger", "Ledger", None]),
        source_system=choice(["pager", "pager", "desk", None]),
        environment=choice(["prod", "prod", "PROD", None]),
        ingested_at=choice(
            [
                None,
                *[
                    (resolved or created) + timedelta(seconds=s)
                    for s in (-1, 0, 7, 1800, 1801)
                ],
            ]
        ),
    )
    return record | (choice(DEFECTS) if rng.random() < 0.15 else {})


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 15)


def _random_csv_line(rng: Random, record: dict) -> str:
    def format_field(value) -> str:
        if value is None:
            return rng.choice(["", '""'])
        if isinstance(value, datetime):
            tz = timezone(timedelta(hours=5, minutes=45))
            variants = [value.replace(tzinfo=None), value, value.astimezone(tz)]
            return rng.choice(variants).isoformat(rng.choice("T "))
        if isinstance(value, str):
            return (
                '"' + value.replace('"', '\\"') + '"'
                if set(value) & set(',"')
                else value
            )
        return str(value).replace("nan", "NaN")

    fields = [format_field(record[name]) for name in SCHEMA.names]
    if rng.random() < 0.15:
        malformed = [
            "12d",
            "0x1F",
            '"1,200"',
            "9" * 20,
            "+5",
            "1e3",
            "09:15",
            "2024-02-30T00:00:00",
        ]
        fields[rng.choice([1, 9, 10, 12, 21])] = rng.choice(malformed)
    fields[16] = rng.choice([fields[16], r'"said \"retry, please\""'])
    return ",".join(
        rng.choice([fields] * 12 + [fields[:11], [*fields, ""], [*fields, "x", "y"]])
    )


def _random_csv_file(
    rng: Random, file_name: str, incident_numbers, header: str | None = None
) -> list[dict]:
    header = header or ",".join(SCHEMA.names)
    body = [
        _random_csv_line(rng, _random_incident(rng, number, sound=True))
        for number in incident_numbers
    ]
    if body:
        body = _with_duplicates(rng, body) + ["", " \t", header, "# resumed", ","]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([header, *body], start=1)
    ]


def _random_log_line(rng: Random) -> str:
    choice = rng.choice
    started = at(5 * rng.randrange(-3, 4), days=rng.randrange(4))
    finished = (
        started + timedelta(minutes=choice([0, 5, 10])) + choice(TIMESTAMP_JITTER)
    )
    utc_minus_3 = timezone(-timedelta(hours=3))
    run = {
        "run_id": choice([None] + [f"run-{rng.randrange(150)}"] * 20),
        "pipeline_name": choice(
            ["build_silver", "build_gold", "build_resolution_performance"]
        ),
        "status": choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "RUNNING", None]),
        "started_at": choice([started.isoformat()] * 20 + ["soon", 17]),
        "finished_at": choice(
            [finished.astimezone(utc_minus_3).isoformat()] * 5 + [None]
        ),
        "input_records": choice([5, 5, 6, None, "5", 5.5, 2**70, {"rows": 5}]),
        "output_records": choice([5, 5, None, [5]]),
        "quality_gate_passed": choice([True, None, False, "true"]),
        "published_version_path": choice([None, f"/lake/{rng.randrange(99)}"]),
        "error_message": choice(
            [None, "OSError: a: b", 'ValueError: "é"\n', "Timeout", ""]
        ),
        "Status": "ignored",
    }
    line = json.dumps(
        dict(rng.sample(sorted(run.items()), len(run) - choice([0, 0, 0, 1])))
    )
    malformed = [
        line[:-1],
        line[:40],
        f"[{line}]",
        line.replace('"', "'"),
        "null",
        "7",
        "{}",
        " ",
    ]
    return choice(malformed) if rng.random() < 0.15 else line


def _generate_tables(rng: Random) -> dict[str, tuple[str, list[dict]]]:
    incident_ddl = SCHEMA.struct().toDDL()
    line_ddl = "file_name string, line_no long, line_text string"
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    after_epoch = before_epoch + TIMESTAMP_JITTER[-1]
    epoch_incident = make_incident(
        0, service=None, created_at=before_epoch, resolved_at=after_epoch
    )
    nonempty_ids = [
        delivery_id for delivery_id, _, _ in DELIVERIES if delivery_id != 2
    ] + [404]

    def make_delivery_rows(delivery_id: int) -> list[dict]:
        ids = rng.sample(range(560, 640), 50)
        rows = [_random_incident(rng, n, sound=delivery_id in (9, 3)) for n in ids]
        redelivered = [
            _random_incident(Random(n), n, sound=True)
            for n in rng.sample(range(700, 720), 12)
        ]
        return _with_duplicates(rng, rows + redelivered)

    def with_delivery_id(delivery_id: int, rows: list[dict]) -> list[dict]:
        return [row | {"delivery_id": delivery_id} for row in rows]

    def make_batch_csv(file_name: str) -> list[dict]:
        return _random_csv_file(rng, file_name, rng.sample(range(60), 15))

    rule_ddl = (
        "rule_set string, rule_no int, rule_id string, check_kind string, column_name string, "
        "start_column string, allowed_values array<string>, min_value double, max_value double"
    )
    return {
        "incidents_raw": (
            incident_ddl,
            _with_duplicates(rng, [_random_incident(rng, n) for n in range(1, 600)])
            + [epoch_incident],
        ),
        "extract_csv_lines": (
            line_ddl,
            _random_csv_file(rng, "a.csv", range(80))
            + _random_csv_file(
                rng, "b=1 %/é.csv", range(75, 120), ",".join(SCHEMA.names).upper()
            )
            + _random_csv_file(
                rng, "007", range(120, 130), ",".join([*SCHEMA.names, "extra"])
            )
            + _random_csv_file(rng, "headless.csv", range(130, 140))[1:]
            + _random_csv_file(rng, "only_header.csv", []),
        ),
        "batch_deliveries": (
            "delivery_id long, batch_id string, arrived_at timestamp",
            DELIVERIES,
        ),
        "batch_rows": (
            f"delivery_id long, {incident_ddl}",
            [
                row
                for n in nonempty_ids
                for row in with_delivery_id(n, make_delivery_rows(n))
            ],
        ),
        "batch_csv_lines": (
            f"delivery_id long, {line_ddl}",
            [
                row
                for n in nonempty_ids
                for row in with_delivery_id(
                    n, make_batch_csv("1.csv") + make_batch_csv("2.csv")
                )
            ],
        ),
        "quality_rules": (rule_ddl, RULES),
        "run_log_lines": (
            f"site string, {line_ddl}",
            [
                (site, file_name, line_no, _random_log_line(rng))
                for site in ("east", "East")
                for file_name in ("a.jsonl", "b.jsonl")
                for line_no in range(1, 120)
            ],
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all input tables to ``output_dir``. If ``empty`` is set, write only their schemas."""
    for table_name, (ddl, rows) in _generate_tables(Random(seed)).items():
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        write_parquet(
            output_dir / f"{table_name}.parquet", [] if empty else records, schema
        )
    return str(output_dir)
