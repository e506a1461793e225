"""The command line: ``tallymart <job> --source-dir ...``, ``follow <table>`` and ``audit``.

Every public function from ``(spark, source_dir, ...)`` to a DataFrame is a job, unless it is a
reader. Its name is the command, its docstring the help, and its parameters are the options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tallymart
from tallymart.plans.marts import report_table
from tallymart.quality.audit import audit_report
from tallymart.session import build_session
from tallymart.sinks.warehouse import Warehouse
from tallymart.sources.catalog import read_source
from tallymart.streaming.job import StreamJob

Job = Callable[..., DataFrame]

# These jobs report failures as rows instead of raising. Any failing row sets the exit code to 1.
FAILING_STATUSES = {
    "build_all_models": ("error", "skipped"),
    "rebuild_fresher_sources": ("error", "skipped"),
    "bulk_load": ("failed",),
    "bulk_load_into_catalog": ("failed",),
    "audit": ("fail", "error"),
    "dq_suite": ("fail", "error"),
    "dq_store_failures": ("fail", "error"),
}

_JOB_PACKAGES = "analytics claims identity incremental learning plans quality sources streaming".split()

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def jobs() -> dict[str, Job]:
    """Discover the package's jobs and return them keyed by name."""
    registry = {
        name: member
        for name, member in sorted(
            _public_members(inspect.isfunction), key=lambda item: item[0]
        )
        if list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
        and typing.get_type_hints(member)["return"] is DataFrame
        and not name.startswith("read_")
    }
    # Use the variant that also reports each rebuild's status, which determines the exit code.
    registry["rebuild_fresher_sources"] = registry.pop("rebuild_fresher")
    return registry


def stream_jobs() -> dict[str, type[StreamJob]]:
    """Discover the package's streaming jobs and return them keyed by target table name."""
    classes = [member for _, member in _public_members(inspect.isclass)]
    return {job.name: job for job in classes if StreamJob in job.__mro__[1:]}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, ``follow`` for streaming jobs, and ``audit``."""
    parser = argparse.ArgumentParser(prog="tallymart", description=_summary(tallymart))
    parser.add_argument("--master", help="by default, the one given to spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs().items():
        command = commands.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(command, job)

    follow = commands.add_parser(
        "follow", help="Keep a table current from arriving files."
    )
    follow.add_argument("table", choices=sorted(stream_jobs()))
    follow.add_argument(
        "--inbox", required=True, help="has a subfolder for each source"
    )
    follow.add_argument("--output-dir", required=True)
    follow.add_argument("--source-dir", help="has the sources that do not stream")
    follow.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    audit = commands.add_parser(
        "audit", help="Check the reporting table as it is stored."
    )
    audit.add_argument(
        "--output-dir", required=True, help="has the table, and gets the failures"
    )
    audit.add_argument("--table", help="a catalog table to check instead")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    spark = build_session(
        arguments.master, dict(pair.split("=", 1) for pair in arguments.conf)
    )
    handler = {"follow": _follow, "audit": _audit}.get(arguments.command, _run_job)
    return handler(spark, arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = jobs()[arguments.command]
    result = job(
        spark, **{option.name: vars(arguments)[option.name] for option in _options(job)}
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)
    return _exit_code(arguments.command, result)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.output_dir)
    report = (
        spark.table(arguments.table)
        if arguments.table
        else report_table(warehouse).read()
    )
    result = audit_report(report, warehouse)
    result.show(truncate=False)
    return _exit_code(arguments.command, result)


def _exit_code(command: str, result: DataFrame) -> int:
    failing = FAILING_STATUSES.get(command)
    return int(
        bool(failing) and not result.filter(F.col("status").isin(*failing)).isEmpty()
    )


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job_cls = stream_jobs()[arguments.table]
    if job_cls.static_sources and not arguments.source_dir:
        raise SystemExit(
            f"{job_cls.name} needs --source-dir for {', '.join(job_cls.static_sources)}."
        )
    static_dfs = [
        read_source(spark, arguments.source_dir, name)
        for name in job_cls.static_sources
    ]
    job = job_cls(Warehouse(spark, arguments.output_dir), *static_dfs)
    if arguments.every:
        job.follow(arguments.inbox, arguments.every).awaitTermination()
    else:
        job.catch_up(arguments.inbox)
    return 0


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for option in _options(job):
        hint = hints[option.name]
        option_type = (typing.get_args(hint) or [hint])[0]
        required = option.name in ("source_dir", "output_dir")
        flag = f"--{option.name.replace('_', '-')}"
        if option_type is bool:
            action = argparse.BooleanOptionalAction
            parser.add_argument(flag, action=action, default=option.default)
            continue
        parser.add_argument(
            flag,
            type=_PARSERS.get(option_type, option_type),
            nargs="+" if typing.get_origin(hint) is Collection else None,
            required=required,
            default=option.default,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new folder, as Parquet"
    )


def _options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "").replace("%", "%%")


def _public_members(
    predicate: Callable[[object], bool],
) -> Iterator[tuple[str, typing.Any]]:
    for package in (
        importlib.import_module(f"tallymart.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                importlib.import_module(module.name), predicate
            ):
                if member.__module__ == module.name and not name.startswith("_"):
                    yield name, member
