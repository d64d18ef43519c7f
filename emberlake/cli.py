"""Command-line interface with one subcommand per job, suitable for any scheduler.

Each command prints its result as one line of JSON. The exit code is 0 on success or a no-op, and 1
if a job failed or a batch was rejected.
"""

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.incidents import KEY, SCHEMA, STANDARD_RULES
from emberlake.operators.rules import RuleSet, has_issues
from emberlake.plans import refresh
from emberlake.plans.batches import REFUSED, BatchIngest
from emberlake.plans.gold import RESOLUTION_GRAIN, SUMMARY_GRAIN
from emberlake.plans.lake import Lake
from emberlake.plans.repair import reload_repaired
from emberlake.scratch import working_tables
from emberlake.session import build_session
from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.run_log import SUCCESS, Run
from emberlake.sources.schema import TableSchema
from emberlake.sources.versioned import VersionedTable, get_lineage
from emberlake.streaming.ingest import InboxIngest

_REPORT_PACKAGES = (
    "analytics",
    "drills",
    "history",
    "models",
    "plans",
    "quality",
    "runs",
    "streaming",
)

# Maps each published table to the Lake attribute holding its path, and to its sort keys.
_TABLES = {
    "bronze": ("bronze", [KEY]),
    "quarantine": ("quarantine", [KEY]),
    "silver": ("silver", [KEY]),
    "gold_summary": ("summary", SUMMARY_GRAIN),
    "gold_resolution": ("resolution", RESOLUTION_GRAIN),
}


class Outcome(NamedTuple):
    """A command's output payload and success flag."""

    details: Mapping
    succeeded: bool = True


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each report package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"emberlake.{package}.queries")
        for package in _REPORT_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(options.schema, options=dict(options.csv_option))


def _build_batch_ingest(
    spark: SparkSession, options: argparse.Namespace
) -> BatchIngest:
    lake = options.lake
    csv_format = _build_csv_format(options)
    return BatchIngest(
        spark,
        lake.bronze,
        lake.batch_quarantine,
        csv_format,
        options.rules,
        run_log_path=lake.run_log,
    )


def _summarize_runs(runs: Mapping[str, Run]) -> Outcome:
    succeeded = all(run.status in (SUCCESS, refresh.CURRENT) for run in runs.values())
    return Outcome({task: asdict(run) for task, run in runs.items()}, succeeded)


def _load(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Overwrite Bronze and the quarantine table from a full CSV extract."""
    run = refresh.load_bronze(
        spark, options.input, options.lake, _build_csv_format(options), options.rules
    )
    return _summarize_runs({"bronze": run})


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Merge a named CSV batch into Bronze, skipping it if already merged."""
    result = _build_batch_ingest(spark, options).ingest_files(
        options.batch_id, options.input
    )
    return Outcome(result._asdict(), result.status != REFUSED)


def _reapply(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Reapply the batches that a full load overwrote in Bronze."""
    ingestor = _build_batch_ingest(spark, options)
    lost_batch_ids = get_lineage(ingestor.bronze.latest()).lost
    result = ingestor.reapply_lost()
    counts = (
        {name: value for name, value in vars(result).items() if name != "rejected"}
        if result
        else {}
    )
    return Outcome({"batch_ids": lost_batch_ids, **counts})


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Roll back one batch from Bronze, preserving changes from later batches."""
    published = _build_batch_ingest(spark, options).withdraw(options.batch_id)
    row_count = refresh.get_published_row_count(spark, options.lake.bronze)
    return Outcome({"withdrawn": published is not None, "published_records": row_count})


def _watch(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Merge CSV batches arriving in an inbox directory, exactly once and in order."""
    job = InboxIngest(_build_batch_ingest(spark, options), options.inbox, options.state)
    (query,) = job.keep_running(options.every) if options.every else job.catch_up()
    query.awaitTermination()
    return Outcome(
        {
            "published_records": refresh.get_published_row_count(
                spark, options.lake.bronze
            )
        }
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Build one derived table and publish it if it passes its quality gates."""
    return _summarize_runs(
        {options.table: refresh.build_table(spark, options.lake, options.table)}
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Rebuild Silver and both Gold tables, after loading a full CSV extract if one is given."""
    if options.input is None:
        return _summarize_runs(refresh.refresh_downstream(spark, options.lake))
    return _summarize_runs(
        refresh.refresh_all(
            spark,
            options.input,
            options.lake,
            _build_csv_format(options),
            options.rules,
        )
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Rebuild only the derived tables that are stale relative to their source."""
    return _summarize_runs(refresh.catch_up(spark, options.lake))


def _repair(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Move quarantined rows into Bronze if their only issues are case, whitespace or duplicates."""
    repair_results = reload_repaired(
        spark, options.lake.bronze, options.lake.quarantine, options.rules
    )
    counts = dict(repair_results.groupBy(has_issues()).count().collect())
    return Outcome(
        {"recovered": counts.get(False, 0), "still_rejected": counts.get(True, 0)}
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Describe the current version of a table, and list its first rows in key order."""
    path_attr, sort_keys = _TABLES[options.table]
    table = VersionedTable(spark, getattr(options.lake, path_attr))
    version = table.current()
    head = table.read(version).orderBy(*sort_keys).limit(options.rows)
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return Outcome(
        {
            "path": table.location(version),
            "published_at": version.published_at,
            "records": version.row_count,
            "first_rows": [
                json.loads(text) for (text,) in head.select(row_json).collect()
            ],
        }
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Run a built-in query on a directory of input tables and write the result as Parquet."""
    discover_reports()[options.name](spark, options.tables).write.parquet(
        options.output
    )
    return Outcome({"report": options.name, "path": options.output})


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", type=Lake.at, required=True, help="the folder of all layers"
    )
    rules_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    rules_parser.add_argument(
        "--rules", type=RuleSet.from_yaml, default=STANDARD_RULES, metavar="YAML"
    )
    csv_parser = argparse.ArgumentParser(add_help=False, parents=[rules_parser])
    csv_parser.add_argument(
        "--schema", type=TableSchema.from_yaml, default=SCHEMA, metavar="YAML"
    )
    csv_parser.add_argument(
        "--csv-option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    parser = argparse.ArgumentParser(prog="emberlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.description = handler.__doc__
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, csv_parser).add_argument("input")
    ingest_parser = add_command("ingest", _ingest, csv_parser)
    ingest_parser.add_argument("batch_id")
    ingest_parser.add_argument("input")
    add_command("reapply", _reapply, csv_parser)
    add_command("withdraw", _withdraw, csv_parser).add_argument("batch_id")
    watch_parser = add_command("watch", _watch, csv_parser)
    watch_parser.add_argument("inbox")
    watch_parser.add_argument(
        "--state", required=True, help="the folder for the stream's checkpoint"
    )
    watch_parser.add_argument(
        "--every", help="keep running, and look for files this often: '1 minute'"
    )
    add_command("build", _build, lake_parser).add_argument(
        "table", choices=refresh.DERIVED_TABLES
    )
    add_command("refresh", _refresh, csv_parser).add_argument("input", nargs="?")
    add_command("catch-up", _catch_up, lake_parser)
    add_command("repair", _repair, rules_parser)
    show_parser = add_command("show", _show, lake_parser)
    show_parser.add_argument("table", choices=_TABLES)
    show_parser.add_argument("--rows", type=int, default=10)
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=sorted(discover_reports()), metavar="name", help="%(choices)s"
    )
    report_parser.add_argument("tables")
    report_parser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session("emberlake")
    with working_tables(spark):
        result = options.run(spark, options)
    print(json.dumps(result.details))
    return 0 if result.succeeded else 1
