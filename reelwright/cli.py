"""Command-line interface: ``python -m reelwright <command> <directories> [options]``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from reelwright.commands import discover_commands
from reelwright.errors import ReelwrightError
from reelwright.functions.times import as_utc
from reelwright.runtime.session import build_session
from reelwright.sources.csv_files import write_csv

_ARGUMENT_CONVERTERS = {datetime: as_utc, Mapping: json.loads, Sequence: json.loads}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run a command. Return 0 on success, or 1 on a ``ReelwrightError`` such as a failed quality gate."""
    options = vars(_build_parser(offered or discover_commands()).parse_args(argv))
    command, settings, path, file_format = (
        options.pop(name) for name in ("command", "conf", "save", "format")
    )
    spark = build_session(settings=dict(setting.split("=", 1) for setting in settings))
    try:
        result = command(spark, **options)
    except ReelwrightError as error:
        print(f"{command.__name__} failed: {error}", file=sys.stderr)
        return 1
    if path is None:
        result.show(truncate=40)
    elif file_format == "csv":
        write_csv(result, path)
    else:
        result.write.save(path, file_format)
    return 0


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new folder instead of showing its head",
    )
    common.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="format of --save",
    )
    common.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        "reelwright", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in offered.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[common], help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "strict":
        # Always use strict mode, because schedulers detect failures only through the exit code.
        parser.set_defaults(strict=True)
    elif parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, type=_get_argument_converter(parameter.annotation)
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        converter = _get_argument_converter(parameter.annotation)
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def _get_argument_converter(annotation: type) -> Callable[[str], object]:
    arg_type = (
        get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else get_origin(annotation) or annotation
    )
    return _ARGUMENT_CONVERTERS.get(arg_type, arg_type)
