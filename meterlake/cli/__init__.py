"""Command-line interface: ``python -m meterlake COMMAND``.

The exit code is 0 on success, 1 for a data error (a missing or rejected file, a rejected edit, a failed check),
and 2 for invalid arguments.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterlake.cli import loading, reading
from meterlake.cli.invocation import CommandContext
from meterlake.cli.options import get_month_options_error, session_options
from meterlake.errors import DataError
from meterlake.logs import log
from meterlake.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if error_message := get_month_options_error(options):
        parser.error(error_message)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    try:
        options.action(CommandContext(spark, options))
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the parser for all commands, using each handler's docstring as its help text."""
    parser = ArgumentParser(
        prog="meterlake", description="A Spark lakehouse for monthly taxi-trip files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, options in (*loading.commands, *reading.commands):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_option in (*options, session_options):
            add_option(subparser)
    return parser
