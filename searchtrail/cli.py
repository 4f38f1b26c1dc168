"""CLI entry point. Each public function in a commands module becomes a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Literal, get_args, get_origin

from searchtrail import commands
from searchtrail.catalogue import get_public_functions
from searchtrail.session import cluster_session
from searchtrail.sources.endpoints import Endpoint

_PARSERS = {
    Endpoint: Endpoint.parse,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(module: ModuleType = commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=module.__package__, description=module.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(module).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command, eval_str=True).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    option_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(param_type) is Literal:
        parser.add_argument(flag, choices=get_args(param_type), **option_kwargs)
    else:
        param_type = next(iter(get_args(param_type)), param_type)
        parser.add_argument(
            flag, type=_PARSERS.get(param_type, param_type), **option_kwargs
        )


def main(argv: Sequence[str] | None = None, module: ModuleType = commands) -> None:
    options = vars(build_parser(module).parse_args(argv))
    command = options.pop("command")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = cluster_session()
    if (result := command(**options)) is not None:
        print(result)
