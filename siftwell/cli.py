"""Command-line interface with one subcommand per function registered in `siftwell.commands`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from siftwell.commands import COMMANDS
from siftwell.plans.registry import discover_plans
from siftwell.session import build_session
from siftwell.sources.scratch import release_scratch
from siftwell.sources.topics import open_topic

# Keyword arguments for `add_argument`, keyed by command parameter name.
OPTIONS = {
    "archive": {"help": "folder with one Parquet table per raw feed"},
    "catalog_path": {"help": "CSV file or folder of the track catalogue"},
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "daily_language": {"help": "language code whose busiest day is reported"},
    "database": {"help": "database for the job's tables; created if missing"},
    "description": {
        "help": "cleaned item description to drill into, instead of the best seller"
    },
    "every": {
        "help": "keep running at this interval, such as '10 seconds'; else catch up and end"
    },
    "first_run": {
        "type": datetime.fromisoformat,
        "help": "earliest run, as an ISO time in UTC",
    },
    "infer_types": {
        "action": "store_true",
        "help": "infer the column types from the data",
    },
    "input_path": {"help": "input file, folder or pattern"},
    "interval": {"type": int, "help": "length of a counting interval in seconds"},
    "last_run": {
        "type": datetime.fromisoformat,
        "help": "latest run, as an ISO time in UTC",
    },
    "limit": {"type": int, "help": "most posts in one export"},
    "multi_line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether a quoted CSV field may span lines; if not, large files are split",
    },
    "name": {
        "choices": list(discover_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "output folder"},
    "phrase": {"help": "search phrase with one or more #hashtags"},
    "run_at": {
        "type": datetime.fromisoformat,
        "help": "time of the collection run, in UTC",
    },
    "settings": {
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "settings of the Kafka consumer",
    },
    "start": {
        "choices": ["earliest", "latest"],
        "help": "where a new subscription begins",
    },
    "stock_code": {"help": "stock code to drill into, instead of the best seller"},
    "table": {"help": "table name, as database.table"},
    "topic": {
        "type": open_topic,
        "help": "kafka://servers/name[?option=value&...], or a folder",
    },
    "total_language": {"help": "language code whose posts are counted"},
    "with_position": {
        "action": "store_true",
        "help": "keep partition, offset and arrival time",
    },
    "words": {"nargs": "+", "help": "words that a post must all contain"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="siftwell", description="Run a Siftwell job on Spark."
    )
    parser.add_argument("--master", help="Spark master; by default spark-submit's")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[parameter.name],
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(
        f"siftwell {command.__name__}", options.pop("master"), spark_conf
    )
    try:
        command(spark, **options)
    finally:
        release_scratch(spark)
