"""Command-line interface: one subcommand per query or job, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from stagewarden.catalog import QUERIES
from stagewarden.plans.audit import Policy
from stagewarden.session import build_session

# Option value parsers by parameter type. Lists and mappings are passed as JSON.
_ARGUMENT_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter with a default, expanding a ``Policy`` into its fields."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is parameter.empty:
            continue
        param_type = hints[name]
        if isinstance(param_type, UnionType):
            (param_type,) = (
                member for member in get_args(param_type) if member is not NoneType
            )
        flag = "--" + name.replace("_", "-")
        if param_type is Policy:
            _add_options(parser, Policy)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_ARGUMENT_PARSERS.get(param_type, json.loads),
                default=parameter.default,
                metavar=(
                    param_type.__name__.upper()
                    if param_type in _ARGUMENT_PARSERS
                    else "JSON"
                ),
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stagewarden", description="Release audits on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        _add_options(subparser, query)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    name, output_dir, num_rows = (
        arguments.pop(option) for option in ("command", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stagewarden").setLevel(logging.INFO)
    query = QUERIES[name]
    if "policy" in inspect.signature(query).parameters:
        arguments["policy"] = Policy(
            **{f.name: arguments.pop(f.name) for f in fields(Policy)}
        )
    result = query(build_session(f"stagewarden {name}"), **arguments)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows)
