"""Run the warehouse's loads, reports and streams.

Apart from a few recommended ones, Spark's settings come from spark-submit or spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from opsmetrics.catalog import LOADS, QUERIES, TARGET_TABLES
from opsmetrics.config import SiteConfig
from opsmetrics.plans.loading import LoadFailed
from opsmetrics.plans.operations.landing import LandedSource
from opsmetrics.plans.units.running_units import Selection
from opsmetrics.session import build_session
from opsmetrics.sources.readers import JdbcSource, Sources, source_from_settings
from opsmetrics.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if a load failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except LoadFailed:
        logging.exception(
            "No clean-up is needed. Run again with --run-time %s",
            arguments.run_time.isoformat(),
        )
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for heading, jobs in (("Loads", LOADS), ("Queries", QUERIES)):
        print(f"{heading}:")
        for name, job in jobs.items():
            print(f"  {name:34}{inspect.getdoc(job).splitlines()[0]}")


def _load(arguments: argparse.Namespace) -> None:
    load = LOADS[arguments.name]
    options = _build_job_kwargs(
        load, arguments, "lookback_months", "lookback_days", "loaded_through"
    )
    spark = build_session(f"opsmetrics {arguments.name}")
    warehouse = Warehouse(spark, arguments.warehouse, arguments.database)
    load(_build_sources(spark, arguments, warehouse), warehouse, **options)


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = _build_job_kwargs(
        query, arguments, "warehouse", "into", "every", "cutoff", "selection"
    )
    is_stream = "every" in inspect.signature(query).parameters
    if is_stream and "sources" in arguments.config:
        logging.warning(
            "Streams watch the files in %s; [sources] does not apply to them.",
            arguments.sources,
        )
    spark = build_session(f"opsmetrics {arguments.name}")
    if arguments.into:
        options["into"] = Warehouse(spark, arguments.into)
    if arguments.warehouse:
        options["warehouse"] = Warehouse(spark, arguments.warehouse, arguments.database)
    result = query(
        spark,
        arguments.sources if is_stream else _build_sources(spark, arguments),
        **options,
    )
    if arguments.output:
        result.write.save(arguments.output, format=arguments.format, header=True)
    else:
        result.show(truncate=False)


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for spec in TARGET_TABLES:
        for folder in warehouse.table(spec).unused_folders(arguments.keep_versions):
            print(folder)


def _build_sources(
    spark: SparkSession, arguments: argparse.Namespace, landing: Warehouse | None = None
) -> Sources:
    """Build the configured sources. JDBC tables are staged once, in ``landing`` or a scratch warehouse if omitted."""
    table_sources = {}
    for table, settings in arguments.config.get("sources", {}).items():
        source = source_from_settings(settings)
        is_jdbc = isinstance(source, JdbcSource)
        table_sources[table] = (
            LandedSource(source, landing or Warehouse.scratch(spark))
            if is_jdbc
            else source
        )
    return Sources(spark, arguments.sources, table_sources, strict=True)


def _build_job_kwargs(
    job: Callable, arguments: argparse.Namespace, *option_names: str
) -> dict[str, Any]:
    """Build a job's kwargs: ``site`` and ``run_time`` if it accepts them, plus any ``option_names`` that are set."""
    signature = inspect.signature(job)
    common = {
        "site": SiteConfig.from_settings(arguments.config.get("site", {})),
        "run_time": arguments.run_time,
    }
    options = {
        name: value for name, value in common.items() if name in signature.parameters
    }
    options |= {
        name: value
        for name in option_names
        if (value := getattr(arguments, name)) is not None
    }
    try:
        signature.bind("source", "target", **options)
    except TypeError as error:
        raise SystemExit(f"{arguments.name}: {error}") from None
    return options


def _read_toml(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _read_selection(path: str) -> Selection:
    return Selection(**_read_toml(path))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--sources",
        required=True,
        help="folder that holds <table>.parquet for each source table",
    )
    common.add_argument(
        "--config",
        type=_read_toml,
        default={},
        help="TOML file with [site] and [sources.<table>]",
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="loads: default is now",
    )

    parser = argparse.ArgumentParser(prog="opsmetrics", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name all loads and queries").set_defaults(
        command=_list_jobs
    )

    load = commands.add_parser(
        "load", parents=[common], help="change the warehouse's tables"
    )
    load.add_argument("name", choices=LOADS)
    load.add_argument("--warehouse", required=True, help="folder of the target tables")
    load.add_argument(
        "--database", help="catalog database in which to show the target tables"
    )
    load.add_argument(
        "--lookback-months",
        type=int,
        help="aging: whole months to reload before the last one",
    )
    load.add_argument(
        "--lookback-days",
        type=int,
        help="census-late: days of entries, up to the run day",
    )
    load.add_argument(
        "--loaded-through",
        type=date.fromisoformat,
        help="denials-merge: last day already loaded",
    )
    load.set_defaults(command=_load)

    query = commands.add_parser(
        "query", parents=[common], help="run a report or a stream"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    query.add_argument(
        "--warehouse",
        help="reports on stored tables: the folder that the loads maintain",
    )
    query.add_argument(
        "--database", help="catalog database in which the loads show that warehouse"
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="models: first day to score rather than learn from",
    )
    query.add_argument(
        "--selection",
        type=_read_selection,
        help="running totals: TOML file with what to show",
    )
    query.add_argument(
        "--into",
        help="streams: warehouse folder that keeps the table and its checkpoint",
    )
    query.add_argument(
        "--every",
        help='streams: keep running, with a batch at an interval such as "1 minute"',
    )
    query.set_defaults(command=_run_query)

    unused = commands.add_parser(
        "unused", help="name the folders of replaced and failed loads"
    )
    unused.add_argument(
        "--warehouse", required=True, help="folder of the target tables"
    )
    unused.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        help="how many of the last versions stay readable",
    )
    unused.set_defaults(command=_list_unused_folders)
    return parser
