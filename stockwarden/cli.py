"""Command-line interface with one subcommand per query or job and one option per function parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from stockwarden.config import Thresholds
from stockwarden.plans import (
    customers,
    learning,
    loading,
    purchasing,
    quality,
    sourcing,
    stock,
    updates,
    vendors,
    warehouses,
    weekly,
)
from stockwarden.session import build_session
from stockwarden.sources.sinks import write_table
from stockwarden.sources.tables import SourceError
from stockwarden.streaming import runs

_PLANS = (
    weekly,
    loading,
    stock,
    vendors,
    purchasing,
    customers,
    sourcing,
    warehouses,
    quality,
    updates,
    learning,
)

# Help text for options shared by several commands.
_OPTION_HELP = {
    "report_date": "the day that the stored tables describe, as YYYY-MM-DD",
    "analyst": "who the report says prepared it",
    "weeks": "length of the period in weeks",
    "batches": "number of batches in which to work off the feed",
    "cutoff": "first day to predict, as YYYY-MM-DD; earlier history is learned from",
    "since": "first day to include, as YYYY-MM-DD",
    "model": "folder of a saved model",
}


def discover_commands(
    modules: Sequence[ModuleType] = (*_PLANS, runs)
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` that take `(spark, source)` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    annotation = parameter.annotation
    if annotation is Thresholds:
        group = parser.add_argument_group("thresholds")
        for field in fields(Thresholds):
            help_text = f"{field.metadata['help']} (default: %(default)s)"
            group.add_argument(
                _to_cli_flag(field.name),
                type=field.type,
                default=field.default,
                metavar="N",
                help=help_text,
            )
    elif parameter.name == "source":
        parser.add_argument(
            flag, required=True, help="folder of input tables, or catalog:DATABASE"
        )
    elif parameter.name == "out":
        parser.add_argument(
            flag, required=True, help="folder that the job publishes to"
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (get_args(annotation) or (annotation,))[0]
        # A scheduled run must not fall back to a hard-coded date.
        required = parameter.default is parameter.empty or isinstance(
            parameter.default, date
        )
        parser.add_argument(
            flag,
            type=date.fromisoformat if value_type is date else value_type,
            nargs=None if get_origin(annotation) in (None, UnionType) else "+",
            required=required,
            default=None if required else parameter.default,
            help=_OPTION_HELP.get(parameter.name, "")
            + ("" if required else " (default: %(default)s)"),
        )


def build_parser(
    commands: Mapping[str, Callable[..., DataFrame]] | None = None,
    program: str = "stockwarden",
    description: str = "Supply-chain exception analytics on Spark.",
) -> argparse.ArgumentParser:
    """Build the argument parser for `commands`, defaulting to the supply-chain commands."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, function in (commands or discover_commands()).items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=docstring
        )
        command.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help=f"also write the whole result as FOLDER/{name}.parquet",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: %(default)s)",
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command and print the first rows of its result."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    settings = dict(options.pop("conf") or [])
    if "thresholds" in inspect.signature(function).parameters:
        options["thresholds"] = Thresholds(
            **{field.name: options.pop(field.name) for field in fields(Thresholds)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockwarden").setLevel(logging.INFO)
    try:
        result_df = function(build_session(settings=settings), **options)
    except SourceError as error:
        parser.exit(1, f"stockwarden: {error}\n")
    if save_dir:
        result_df = write_table(result_df, save_dir, function.__name__)
    result_df.show(num_rows, truncate=100)
