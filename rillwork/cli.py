"""CLI with a subcommand for each job and report in :mod:`rillwork.plans`, plus query and maintenance commands."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import re
import signal
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql.functions import struct

from rillwork import plans
from rillwork.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from rillwork.operators.errors import BadRecordError, OnError
from rillwork.session import get_session
from rillwork.sources.keyed_json import to_payload
from rillwork.sources.tables import Table, open_table, read_output
from rillwork.streaming.job import Job, JobConfig

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 2 for an invalid path, column or filter condition."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rillwork").setLevel(logging.INFO)
    try:
        return options["run"](options)
    except (FileNotFoundError, AnalysisException) as error:
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 2


def run_job(options: Mapping[str, Any]) -> int:
    """Run a job. SIGINT or SIGTERM stops a streaming job after its current micro-batch."""
    job, source = options["job"], options["input"]
    state_dir = options["state"] or f"{options['output']}/_state"
    config = JobConfig(
        options["output"],
        state_dir,
        options["follow"],
        options["files_per_batch"],
        options["on_disorder"],
    )
    job_kwargs = {
        name: _resolve_option_value(name, default, options)
        for name, default in _get_keyword_defaults(job).items()
    }
    spark = get_session()
    try:
        with _stop_on_signal(config):
            if "config" in inspect.signature(job).parameters:
                result = job(spark, source, config, **job_kwargs)
            else:
                result = Job(spark, source, config).publish(
                    job(spark, source, **job_kwargs), "report"
                )
    except BadRecordError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    if options["show"] and result is not None:
        result.show(options["show"], truncate=False)
    return 0


def query_output(options: Mapping[str, Any]) -> int:
    """Print rows of a job's output as JSON lines, or count them. Unless counting, exit with 1 if no rows match."""
    df = read_output(get_session(), options["path"]).filter(options["where"])
    if options["count"]:
        print(df.count())
        return 0
    if options["order_by"]:
        df = df.orderBy(*options["order_by"])
    lines = df.select(to_payload(struct("*"))).take(options["limit"])
    for (line,) in lines:
        print(line)
    return 0 if lines else 1


def compact_tables(options: Mapping[str, Any]) -> int:
    """Compact the small files that a long-running job has appended to the given tables. Safe while the job runs."""
    for path in options["paths"]:
        table = open_table(get_session(), path)
        # Keyed tables are compacted automatically.
        if isinstance(table, Table):
            table.compact()
    return 0


def list_superseded(options: Mapping[str, Any]) -> int:
    """List the directories of the given tables that were superseded by later writes and can be expired."""
    for path in options["paths"]:
        for folder in open_table(get_session(), path).superseded():
            print(folder)
    return 0


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in ``plans`` that take ``(spark, source, ...)``, keyed by command name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "source"]:
                jobs[name.replace("_", "-")] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving options and help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="rillwork", description="Run a job on keyed event streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_output_commands(subparsers)
    for name, job in discover_jobs().items():
        description = re.sub(r":func:|`", "", inspect.getdoc(job))
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.set_defaults(run=run_job, job=job)
        job_parser.add_argument(
            "--input",
            required=True,
            help="a folder of logs, kafka://host:port or dump:FOLDER",
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder for results"
        )
        job_parser.add_argument(
            "--state",
            help="the folder for checkpoints and state (default: OUTPUT/_state)",
        )
        job_parser.add_argument(
            "--follow",
            type=duration,
            help="keep running, and look for input this often",
        )
        job_parser.add_argument(
            "--files-per-batch",
            type=int,
            default=JobConfig.files_per_batch,
            help="the most files of each log in one micro-batch, or 0 for all (default: %(default)s)",
        )
        job_parser.add_argument(
            "--on-disorder",
            type=OnError,
            choices=list(OnError),
            default=JobConfig.on_disorder,
            help="what to do with a record whose file was added out of order (default: %(default)s)",
        )
        job_parser.add_argument(
            "--show", type=int, metavar="ROWS", help="print some of the result"
        )
        for parameter, default in _get_keyword_defaults(job).items():
            _add_option(job_parser, parameter, default)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``15s``, ``10m``, ``6h`` or ``1d``."""
    match = re.fullmatch(r"(\d+)(ms|s|m|h|d)", text)
    if not match:
        raise ValueError(text)
    return int(match[1]) * _UNITS[match[2]]


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_output_commands(subparsers) -> None:
    query_parser = subparsers.add_parser(
        "query",
        help="Look up or count rows of an output.",
        description=query_output.__doc__,
    )
    query_parser.set_defaults(run=query_output)
    query_parser.add_argument("path", help="the folder of one output")
    query_parser.add_argument(
        "--where",
        default="true",
        help="a SQL condition, such as a key or a range of windows",
    )
    query_parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="the order in which to print"
    )
    query_parser.add_argument(
        "--limit",
        type=int,
        default=100,
        help="the most rows to print (default: %(default)s)",
    )
    query_parser.add_argument(
        "--count", action="store_true", help="print only the number of rows"
    )

    for name, handler in (("compact", compact_tables), ("superseded", list_superseded)):
        maintenance_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        maintenance_parser.set_defaults(run=handler)
        maintenance_parser.add_argument(
            "paths",
            nargs="+",
            metavar="path",
            help="the folder of an output or state table",
        )


def _get_keyword_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a CLI option, inferring its type from the default. Functions and columns can only be passed from Python."""
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"dest": name, "default": default, "help": "default: %(default)s"}
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, f"{name}.{field.name}", getattr(default, field.name))
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]) if default else str,
            metavar="VALUE",
            **common_kwargs,
        )
    elif isinstance(default, Mapping):
        parser.add_argument(flag, type=json.loads, metavar="JSON", **common_kwargs)
    elif default is not None and not callable(default):
        converter = {
            timedelta: duration,
            datetime: instant,
            date: date.fromisoformat,
        }.get(type(default), type(default))
        parser.add_argument(flag, type=converter, metavar="VALUE", **common_kwargs)


def _resolve_option_value(name: str, default: Any, options: Mapping[str, Any]) -> Any:
    if not dataclasses.is_dataclass(default):
        return options.get(name, default)
    field_defaults = {
        field.name: getattr(default, field.name)
        for field in dataclasses.fields(default)
    }
    return type(default)(
        **{
            field: _resolve_option_value(f"{name}.{field}", value, options)
            for field, value in field_defaults.items()
        }
    )


@contextmanager
def _stop_on_signal(config: JobConfig) -> Iterator[None]:
    """Request a graceful shutdown on the first SIGINT or SIGTERM. A second signal goes to the original handler."""

    def restore_handlers() -> None:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)

    def request_stop(*_) -> None:
        config.stop.set()
        restore_handlers()

    original_handlers = {
        signum: signal.signal(signum, request_stop)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        restore_handlers()
