"""Command-line interface. Each command's arguments are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firegrid.commands import JOBS, REPORTS, STREAMS
from firegrid.session import build_session
from firegrid.sources.topics import BatchLimit
from firegrid.streaming.runtime import StreamSettings, run_stages

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. SIGINT and SIGTERM stop a stream gracefully."""
    options = vars(build_parser().parse_args(argv))
    parameters = inspect.signature(options["function"]).parameters
    if "spark" not in parameters:
        options["function"]()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firegrid").setLevel(logging.INFO)
    spark, stop = build_session(), Event()
    if "settings" in parameters or "stop" in parameters:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop.set())
    try:
        run_command(spark, stop, **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for every job, stream and report."""
    parser = argparse.ArgumentParser(
        "firegrid", description="Wildfire-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in {**JOBS, **STREAMS, **REPORTS}.items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name == "settings":
                _add_stream_options(subparser)
            elif parameter.name not in ("spark", "stop"):
                _add_argument(subparser, parameter)
    return parser


def run_command(
    spark: SparkSession, stop: Event, function: Callable, **options
) -> None:
    """Run a command with its parsed options, then show its report or await stream termination."""
    parameters = inspect.signature(function).parameters
    if "settings" in parameters:
        stream_options = {
            name: options.pop(name)
            for name in ("progress", "interval_s", "drain", "fresh")
        }
        options["settings"] = StreamSettings(
            **stream_options, limit=BatchLimit(options.pop("batch_files"))
        )
    if "stop" in parameters:
        options["stop"] = stop
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        run_stages([lambda: result], options["settings"].drain, stop)
    elif isinstance(result, DataFrame) and function in REPORTS.values():
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    converters = {
        "str": str,
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": _parse_timestamp,
    }
    converter = converters[parameter.annotation.removesuffix(" | None")]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder for saved progress and state"
    )
    parser.add_argument(
        "--interval-s", type=float, help="seconds from one batch to the next"
    )
    parser.add_argument(
        "--batch-files", type=int, help="the most input files in one batch"
    )
    parser.add_argument(
        "--drain", action="store_true", help="work off the input, then end"
    )
    parser.add_argument(
        "--fresh", action="store_true", help="ignore all progress saved so far"
    )
