"""Command-line interface for ``python -m crewledger``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.absences.cleaning import EXPORT_LAYOUTS
from crewledger.plans.etl.imports import FEEDS, FILE_KINDS, run_imports
from crewledger.plans.etl.master import Locations, run_etl
from crewledger.plans.reports.publishing import publish
from crewledger.plans.warehouse.build import rebuild_star_schema, register_views
from crewledger.plans.warehouse.views import StoredViews
from crewledger.session import build_session
from crewledger.sinks.jdbc import Database
from crewledger.sinks.store import Store
from crewledger.streaming.runner import Pace

_JOB_MODULES = (
    "plans.etl",
    "plans.absences",
    "plans.attendance",
    "plans.timesheets",
    "plans.roster",
    "plans.warehouse",
    "plans.reports",
    "plans.quality",
    "plans.insights",
    "plans.models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions by name. Each takes a session and the input table directory."""
    modules = (
        import_module(f"crewledger.{package}.queries") for package in _JOB_MODULES
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    kwargs = {
        "output_dir": options.output,
        "load_time": options.load_time,
        "database": options.database
        and Database(**json.loads(options.database.read_text())),
        "pace": Pace(options.files_per_batch, options.every),
    }
    params = inspect.signature(job).parameters
    result = job(
        spark, options.data, **{name: kwargs[name] for name in kwargs if name in params}
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _etl(spark: SparkSession, options: argparse.Namespace) -> int:
    calendars = dict.fromkeys(EXPORT_LAYOUTS, options.calendars)
    locations = Locations(options.reports, calendars, options.earlier_attendance)
    summary = run_etl(Store(spark, options.output), locations, options.load_time)
    summary.show(truncate=False)
    return 0 if summary.filter(summary.status == "ERROR").isEmpty() else 1


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    args = vars(options)
    locations = {kind: args[kind] for kind in (*FILE_KINDS, *FEEDS) if args[kind]}
    run_imports(Store(spark, options.output), locations, options.load_time)
    return 0


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.output)
    publish(store, StoredViews(rebuild_star_schema(store)), options.format).show(
        truncate=False
    )
    return 0


def _tables(spark: SparkSession, options: argparse.Namespace) -> int:
    snapshot = Store(spark, options.output).snapshot()
    for table in sorted(snapshot.tables):
        print(table, *snapshot.folders(table).values(), sep="\n    ")
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    snapshot = Store(spark, options.output).snapshot()
    register_views(snapshot, snapshot.plain_tables())
    spark.sql(options.statement).show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Workforce ETL and reporting."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job")

    def add_command(
        name: str, action: Callable[..., int], summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master; by default the one that is configured"
        )
        subparser.add_argument(
            "--output", required=name != "run", help="folder of the kept tables"
        )
        return subparser

    run = add_command("run", _run, "run one job on a folder of input tables")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    run.add_argument(
        "--database", type=Path, help="JSON file with a JDBC url and its properties"
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )

    imports = add_command(
        "import", _import, "import hand-kept CSV files, and apply changes to them"
    )
    for kind in FILE_KINDS:
        imports.add_argument(f"--{kind}", help=f"{kind} file, or a folder of them")
    for kind, table in FEEDS.items():
        imports.add_argument(
            f"--{kind}", help=f"Parquet table with the columns of {table}"
        )

    etl = add_command(
        "etl", _etl, "take raw calendars and meeting reports to the staging tables"
    )
    etl.add_argument("--reports", help="folder of raw meeting reports")
    etl.add_argument("--calendars", help="folder of the cities' calendar exports")
    etl.add_argument(
        "--earlier-attendance", help="folder of clean attendance files made elsewhere"
    )

    reports = add_command(
        "publish", _publish, "build the star schema and all reports from kept tables"
    )
    reports.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    add_command(
        "tables", _tables, "show the folders that currently hold each kept table"
    )
    sql = add_command("sql", _sql, "query the kept tables by name")
    sql.add_argument("statement")

    for subparser in (run, sql):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    for subparser in (run, imports, etl):
        subparser.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="the time stamped on loaded rows; by default now",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    return options.action(build_session(options.master), options)
