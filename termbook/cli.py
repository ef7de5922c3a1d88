"""Command-line interface with one subcommand per entry point and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields
from datetime import date
from typing import get_args, get_origin, get_type_hints

from termbook.catalog import QUERIES, Query
from termbook.cluster.session import build_session
from termbook.settings import RunSettings


def _get_argument_kwargs(hint: object) -> dict[str, object]:
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Sequence:
        return {"nargs": "+"}
    arg_type, *_ = get_args(hint) or [hint]
    return {"type": date.fromisoformat if arg_type is date else arg_type}


def _add_options(
    parser: argparse.ArgumentParser, target: Callable[..., object]
) -> None:
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if hints[name] is RunSettings:
            _add_options(parser, RunSettings)
            parser.set_defaults(**asdict(parameter.default))
        elif parameter.default is not parameter.empty:
            help_text = (
                "optional" if parameter.default is None else "default: %(default)s"
            )
            parser.add_argument(
                option,
                default=parameter.default,
                help=help_text,
                **_get_argument_kwargs(hints[name]),
            )
        elif name != "spark":
            parser.add_argument(
                option, required=True, **_get_argument_kwargs(hints[name])
            )


def build_parser(queries: Mapping[str, Query] = QUERIES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termbook", description="Book subscription orders and analyse revenue."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, query)
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> None:
    arguments = vars(build_parser(queries).parse_args(argv))
    query = queries[arguments.pop("job")]
    output = arguments.pop("output")
    if "settings" in inspect.signature(query).parameters:
        arguments["settings"] = RunSettings(
            **{field.name: arguments.pop(field.name) for field in fields(RunSettings)}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termbook").setLevel(logging.INFO)
    result = query(build_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
