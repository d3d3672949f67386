"""The command line: list the jobs, run a report, load deliveries or follow a feed."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from deedworks.errors import InputError
from deedworks.operators.fitting import ALL_FAMILIES
from deedworks.plans.catalogue import discover_reports
from deedworks.plans.full_run import full_analysis_run
from deedworks.plans.scope import DEFAULT_SCOPE, Scope
from deedworks.session import build_session
from deedworks.sources.deliveries import load_deliveries, quarantine
from deedworks.sources.inputs import Inputs
from deedworks.sources.tables import StoredTable
from deedworks.streaming.feeds import Inbox
from deedworks.streaming.jobs import JOBS

PREVIEW_ROWS = 20
SCOPE_OPTIONS = {
    "town": {"help": "the town of the district reports"},
    "misfiled_districts": {"nargs": "*", "help": "districts to leave out of that town"},
    "year": {"type": int, "help": "the year of the district report"},
    "since": {"type": date.fromisoformat, "help": "the first day of the recent series"},
    "rates_until": {
        "type": date.fromisoformat,
        "help": "the day that closes the rate series",
    },
    "national_grid": {
        "action": "store_const",
        "const": True,
        "help": "generate the map squares",
    },
    "first_year": {"type": int, "help": "the first year of the maps"},
    "last_year": {"type": int, "help": "the last year of the maps"},
    "unfinished_years": {
        "type": int,
        "nargs": "*",
        "help": "years that have no year end yet",
    },
}


def _build_scope(args: argparse.Namespace) -> Scope:
    """Build a ``Scope`` from CLI options. Changing town clears the default district exclusions."""
    overrides = {
        name: value
        for name in SCOPE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if overrides.get("town", DEFAULT_SCOPE.town) != DEFAULT_SCOPE.town:
        overrides.setdefault("misfiled_districts", ())
    return Scope(**overrides)


def _list_jobs(_: argparse.Namespace) -> None:
    for heading, jobs in (("Reports", discover_reports()), ("Streams", JOBS)):
        print(f"{heading}:")
        for name, job in jobs.items():
            print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_analysis(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    full_analysis_run(spark, args.input, args.output, _build_scope(args)).show(
        truncate=False
    )


def _run_report(args: argparse.Namespace) -> None:
    report = discover_reports()[args.name]
    report_params = inspect.signature(report).parameters
    options = {"output_dir": args.output} if "output_dir" in report_params else {}
    if (scope := _build_scope(args)) != DEFAULT_SCOPE:
        options["scope"] = scope
    if args.families:
        options["families"] = args.families
    if unsupported := options.keys() - report_params.keys():
        raise InputError(
            f"The report {args.name} takes no {' or '.join(sorted(unsupported))}"
        )
    spark = build_session(args.master)
    table = StoredTable(spark, f"{args.output}/{args.name}") if args.output else None
    previous_version = table and table.latest()
    result = report(spark, args.input, **options)
    if table and table.latest() == previous_version:
        result = table.write(result)
    result.show(PREVIEW_ROWS, truncate=40)


def _run_load(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    sales = load_deliveries(spark, args.deliveries, args.output)
    rejected = quarantine(spark, args.output)
    print(f"Loaded {sales.count()} sales and set {rejected.count()} lines aside")


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    source = Inbox(
        spark, args.inbox, args.files_per_batch, args.every, args.keep_versions
    )
    table = JOBS[args.name](Inputs(spark, args.input), source, args.output).wait()
    table.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedworks", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_jobs, "name and describe all reports and streams")

    analyse = add_command(
        "analyse", _run_analysis, "save the standard reports, resuming a stopped run"
    )
    analyse.add_argument("input", help="folder of input tables")
    analyse.add_argument("output", help="folder for the reports")

    report = add_command(
        "report", _run_report, "run one report and show its first rows"
    )
    report.add_argument(
        "name", choices=discover_reports(), metavar="name", help="see the list command"
    )
    report.add_argument("input", help="folder of input tables")
    report.add_argument(
        "--output", help="folder in which to save the report and its tables"
    )
    report.add_argument(
        "--families", nargs="+", choices=ALL_FAMILIES, help="whose curves to give"
    )
    for subparser in (analyse, report):
        for field, settings in SCOPE_OPTIONS.items():
            subparser.add_argument(f"--{field.replace('_', '-')}", **settings)

    load = add_command(
        "load", _run_load, "turn headerless CSV deliveries into a stored sales table"
    )
    load.add_argument("deliveries", help="CSV file or folder")
    load.add_argument(
        "output", help="folder for the loaded lines, to use as an input folder"
    )

    stream = add_command(
        "stream", _run_stream, "keep a table current from the files that arrive"
    )
    stream.add_argument("name", choices=JOBS)
    stream.add_argument("inbox", help="folder in which files arrive")
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--input", default=".", help="folder of lookups and the starting register"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, stop after the backlog"
    )
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument(
        "--keep-versions", type=int, help="remove the older ones this run wrote"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("deedworks").setLevel(logging.INFO)
    try:
        args.run(args)
    except InputError as error:
        print(f"deedworks: {error}", file=sys.stderr)
        return 1
    return 0
