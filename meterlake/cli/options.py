"""Shared command-line options and the command registry."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator
from typing import Any

from meterlake.cli.invocation import CREDENTIAL_ENV_VARS, CommandContext
from meterlake.functions import rules
from meterlake.jobs import monthly
from meterlake.months import validate_months
from meterlake.operators.conform import DEFAULT_SOURCE_ZONE
from meterlake.sources.database import Database

CommandHandler = Callable[[CommandContext], None]
Option = Callable[[ArgumentParser], Any]


class CommandRegistry:
    """Command handlers registered with the ``@commands.add(name, *options)`` decorator."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, CommandHandler, tuple[Option, ...]]] = []

    def __iter__(self) -> Iterator[tuple[str, CommandHandler, tuple[Option, ...]]]:
        return iter(self._declared)

    def add(
        self, name: str, *options: Option
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self._declared.append((name, handler, options))
            return handler

        return register


def make_option(*names: str, **kwargs: Any) -> Option:
    """Create a command-specific option. Takes the same arguments as ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def session_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def lake_options(parser: ArgumentParser) -> None:
    _add_env_option(parser, "--lake", "METERLAKE_LAKE", "the lake's folder")
    parser.add_argument(
        "--prefix",
        default="",
        help="goes before the names bronze, silver and gold in the catalog",
    )


def landing_options(parser: ArgumentParser) -> None:
    _add_env_option(
        parser,
        "--landing",
        "METERLAKE_LANDING",
        "the folder in which the monthly files arrive",
    )
    parser.add_argument(
        "--source-zone",
        default=DEFAULT_SOURCE_ZONE,
        help="the clock on which zoned times are read",
    )


def database_options(parser: ArgumentParser, required: bool = True) -> None:
    credential_vars = " and ".join(CREDENTIAL_ENV_VARS.values())
    _add_env_option(
        parser,
        "--jdbc-url",
        "METERLAKE_JDBC_URL",
        f"the database, logged in to with {credential_vars}",
        required,
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="the most to open at once",
    )


def month_options(parser: ArgumentParser) -> None:
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--year",
        type=int,
        help="alone: every month of that year that there is data for",
    )
    start_group.add_argument(
        "--from",
        dest="first",
        type=month_argument,
        metavar="YYYY-MM",
        help="a range's first month",
    )
    parser.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        metavar="1-12",
        help="one month of --year",
    )
    parser.add_argument(
        "--to",
        dest="last",
        type=month_argument,
        metavar="YYYY-MM",
        help="the range's last month",
    )


def run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retries",
        type=int,
        default=monthly.RETRIES,
        help="further attempts after a stop",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=monthly.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )
    parser.add_argument(
        "--check-loaded-only",
        action="store_true",
        help="check only these months of the fact",
    )
    parser.add_argument(
        "--publish",
        action="store_true",
        help="also replace the months in the database's silver",
    )
    database_options(parser, required=False)


def rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rate-codes",
        type=int,
        nargs="+",
        default=rules.RATE_CODES,
        help="the valid tariffs",
    )
    parser.add_argument(
        "--longest-minutes", type=int, default=rules.MAX_PLAUSIBLE_MINUTES
    )
    parser.add_argument("--longest-miles", type=int, default=rules.MAX_PLAUSIBLE_MILES)


def output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead of printing"
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to print")


def month_argument(text: str) -> str:
    """Validate and return a ``YYYY-MM`` month argument."""
    try:
        return validate_months([text])[0]
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def get_month_options_error(options: Namespace) -> str | None:
    """Return an error message if the combination of ``month_options`` is invalid, otherwise None."""
    if "year" not in options:
        return None
    if options.month and not options.year:
        return "--month needs --year"
    if options.last and not (options.first and options.first <= options.last):
        return "--to needs a --from that is not later"
    return None


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_env_option(
    parser: ArgumentParser,
    flag: str,
    env_var: str,
    help_text: str,
    required: bool = True,
) -> None:
    """Add an option that defaults to the value of an environment variable."""
    default = os.environ.get(env_var)
    parser.add_argument(
        flag,
        default=default,
        required=required and not default,
        help=f"{help_text} (or ${env_var})",
    )
