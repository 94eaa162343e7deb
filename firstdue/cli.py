"""The command line: one command per job that a scheduler would start."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from firstdue.catalogue import all_queries
from firstdue.config import ScreeningConfig
from firstdue.operators.history import conform_history
from firstdue.plans import maintenance
from firstdue.plans.options import EARLIER_RUN_DATE, Options
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import build_session
from firstdue.sources.schemas import HISTORY, SCHEMAS
from firstdue.sources.scratch import scratch_scope
from firstdue.streaming.conflicts import CardConflicts
from firstdue.streaming.ingest import HistoryIngest
from firstdue.streaming.monitors import ArrearsCases, LateWindows
from firstdue.streaming.signals import DefaultAlerts, NeverPayWatch

_STREAM_JOB_CLASSES = (
    HistoryIngest,
    DefaultAlerts,
    NeverPayWatch,
    LateWindows,
    ArrearsCases,
    CardConflicts,
)
STREAM_JOBS = {job.name: job for job in _STREAM_JOB_CLASSES}


def run(args: Namespace) -> None:
    """Run the screening and store its 13 tables. A run that stopped is resumed."""
    screening = _build_screening(args)
    if args.rebuild:
        screening = PublishedScreening(
            screening.inputs, screening.config, screening.warehouse
        )
    screening.inputs.check_schemas()
    mart = screening.run()
    print(f"{mart.count()} rows in {screening.warehouse.path(maintenance.MART)}")


def merge(args: Namespace) -> None:
    """Merge a new run into the stored mart, and count what changed."""
    screening = _build_screening(args)
    changes = maintenance.merge_mart(
        screening.warehouse, screening.default_mart, screening.run_id
    )
    changes.groupBy("action").count().show()


def backfill(args: Namespace) -> None:
    """Reload a range of closes in the portfolio that is stored by close."""
    screening = _build_screening(args).share("portfolio_build")
    last = args.last or screening.config.as_of
    maintenance.backfill_portfolio(
        screening.warehouse, screening.portfolio_build, args.first, last
    )


def upsert(args: Namespace) -> None:
    """Upsert one load of raw history into the current history."""
    screening = _build_screening(args)
    load = screening.inputs.spark.read.schema(SCHEMAS[HISTORY]).parquet(args.load)
    current = maintenance.CurrentHistory(screening.warehouse)
    current.upsert(conform_history(load, screening.config), args.name)
    if args.compact:
        current.table.compact()


def stream(args: Namespace) -> None:
    """Start or resume a streaming job over the files in a landing folder."""
    STREAM_JOBS[args.job](_build_screening(args)).start(
        args.landing, args.every
    ).awaitTermination()


def query(args: Namespace) -> None:
    """Run one query, reading whatever tables the same run has already stored."""
    result = all_queries()[args.name](
        build_session(), args.inputs, _build_options(args)
    )
    if args.output:
        csv = {"header": "true", "escape": '"'} if args.format == "csv" else {}
        result.write.save(args.output, format=args.format, **csv)
    else:
        result.show(truncate=60)


def queries(_args: Namespace) -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name:26}{function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firstdue").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.command(args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="firstdue", description="Screen loans for early payment default."
    )
    commands = parser.add_subparsers(required=True)
    day = {"type": date.fromisoformat, "metavar": "DATE"}
    renaming = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("INPUT", "TABLE"),
    }

    def add(command: Callable[[Namespace], None]) -> ArgumentParser:
        purpose = command.__doc__
        own = commands.add_parser(command.__name__, help=purpose, description=purpose)
        own.set_defaults(
            command=command, earlier_run=EARLIER_RUN_DATE, as_published=False
        )
        return own

    def add_job(command: Callable[[Namespace], None]) -> ArgumentParser:
        own = add(command)
        source = own.add_mutually_exclusive_group(required=True)
        source.add_argument("--inputs", help="folder of the five raw inputs")
        source.add_argument(
            "--input-database", help="catalog database of the five raw inputs"
        )
        own.add_argument(
            "--input-table", **renaming, help="an input's name in that database"
        )
        own.add_argument(
            "--warehouse", required=command is not query, help="folder to store in"
        )
        own.add_argument("--database", help="catalog database of the stored tables")
        own.add_argument("--config", type=Path, help="JSON file of business parameters")
        own.add_argument(
            "--as-of", **day, help="run date (default: the file's, or today)"
        )
        return own

    add_job(run).add_argument(
        "--rebuild", action="store_true", help="redo finished tables too"
    )
    add_job(merge)
    own = add_job(backfill)
    own.add_argument("--first", **day, required=True, help="first close to reload")
    own.add_argument(
        "--last", **day, help="last close to reload (default: the run date)"
    )
    own = add_job(upsert)
    own.add_argument(
        "--load", required=True, help="Parquet file or folder of history rows"
    )
    own.add_argument("--name", required=True, help="name of the load's reject folder")
    own.add_argument(
        "--compact", action="store_true", help="also merge all waiting loads in"
    )
    own = add_job(stream)
    own.add_argument("job", choices=STREAM_JOBS)
    own.add_argument(
        "--landing", required=True, help="folder with one subfolder per source"
    )
    own.add_argument("--every", help='keep running at an interval such as "10 minutes"')
    own = add_job(query)
    own.add_argument("name", choices=all_queries(), metavar="NAME")
    own.add_argument("--earlier-run", **day, help="run date to replay or compare with")
    own.add_argument(
        "--as-published", action="store_true", help="read any run's stored tables"
    )
    own.add_argument(
        "--output", help="new folder for the result (default: print the first rows)"
    )
    own.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    add(queries)
    return parser


def _build_options(args: Namespace) -> Options:
    settings = (
        json.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    )
    if args.as_of:
        settings["as_of"] = args.as_of
    return Options(
        ScreeningConfig.from_dict(settings),
        args.warehouse,
        args.database,
        args.earlier_run,
        args.input_database,
        dict(args.input_table),
        args.as_published,
    )


def _build_screening(args: Namespace) -> PublishedScreening:
    return _build_options(args).screening(build_session(), args.inputs)
