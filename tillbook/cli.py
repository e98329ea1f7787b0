"""Command-line interface. Subcommands and options are generated from the functions in `commands`.

Settings are resolved in order of precedence: command-line option, Spark config
`spark.tillbook.<name>`, then the default. Failures print the error and exit with code 1.
"""

import argparse
import inspect
import logging
import sys
import traceback
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillbook.commands import curation, reports, streams, upkeep
from tillbook.discovery import public_functions
from tillbook.filesystem import require_disjoint_paths
from tillbook.named_queries import discover_queries
from tillbook.session import create_session
from tillbook.settings import require_settings
from tillbook.workspace import working_space

Command = Callable[..., None]

COMMANDS: dict[str, Command] = {
    name.replace("_", "-"): command
    for name, command in public_functions(curation, reports, upkeep, streams).items()
}

_PARSERS: dict[type, Callable[[str], object]] = {
    date: date.fromisoformat,
    int: int,
    float: float,
}


def _get_parameters(command: Command) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list-queries", help="List the named queries and what they return."
    )
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=command.__doc__
        )
        for parameter in _get_parameters(command):
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                help="required" if is_required else f"default: {parameter.default}",
            )
    return parser


def resolve_settings(
    spark: SparkSession, command: Command, options: dict[str, str | None]
) -> dict[str, object]:
    """Resolve and parse a command's settings, checking for missing values and overlapping paths."""
    settings, required_settings = {}, {}
    for parameter in _get_parameters(command):
        name = parameter.name
        raw_value = options.get(name) or spark.conf.get(f"spark.tillbook.{name}", None)
        if parameter.default is parameter.empty:
            required_settings[name] = raw_value
        if raw_value:
            value_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            settings[name] = _PARSERS.get(value_type, str)(raw_value)
    require_settings(**required_settings)

    # Only `delivery_path` skips the overlap check, since it is expected to be inside the feed path.
    path_keys = [name for name in settings if name.endswith(("_path", "_dir"))]
    require_disjoint_paths(
        spark, **{name: settings[name] for name in path_keys if name != "delivery_path"}
    )
    return settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list-queries":
        for query_name, query in sorted(discover_queries().items()):
            print(f"{query_name}: {_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stdout
    )
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        spark = create_session(f"tillbook {name}")
        with working_space():
            COMMANDS[name](spark, **resolve_settings(spark, COMMANDS[name], options))
    except Exception as error:
        traceback.print_exc()
        print(f"tillbook {name} failed: {error}", file=sys.stderr)
        return 1
    return 0
