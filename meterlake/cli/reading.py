"""Query, report and model commands. None of them modifies a lake's tables."""

from __future__ import annotations

from collections.abc import Iterable

from meterlake import catalog
from meterlake.cli.invocation import CommandContext
from meterlake.cli.options import (
    CommandRegistry,
    Option,
    make_option,
    lake_options,
    landing_options,
    month_argument,
    month_options,
    output_options,
)
from meterlake.jobs import checks
from meterlake.models.demand import forecast_month

CHECKS_BY_LABEL = {check.label: check for check in checks.SUITE}

commands = CommandRegistry()
model_folder_option = make_option("--model", required=True, help="the model's folder")


def make_name_option(names: Iterable[str]) -> Option:
    """Create the positional argument that selects a report, check or model."""
    return make_option(
        "name", choices=sorted(names), metavar="NAME", help="one of: %(choices)s"
    )


@commands.add(
    "show", make_name_option(catalog.LAKE_SUMMARIES), lake_options, output_options
)
def show(call: CommandContext) -> None:
    """Show the indicators or another summary of the lake's tables."""
    call.emit(catalog.LAKE_SUMMARIES[call.options.name](call.lake))


@commands.add("sql", make_option("statement"), lake_options, output_options)
def sql(call: CommandContext) -> None:
    """Run a Spark SQL query over the lake's tables, such as gold.fct_trips."""
    catalog.register_stored_tables(call.lake)
    call.emit(call.spark.sql(call.options.statement))


@commands.add(
    "violations",
    make_name_option(CHECKS_BY_LABEL),
    lake_options,
    month_options,
    output_options,
)
def violations(call: CommandContext) -> None:
    """List the rows or values that fail a check."""
    call.emit(
        checks.violations(
            call.lake, CHECKS_BY_LABEL[call.options.name], call.months(call.lake.fact)
        )
    )


@commands.add(
    "inspect",
    make_name_option(catalog.LANDING_REPORTS),
    lake_options,
    landing_options,
    month_options,
    output_options,
)
def inspect(call: CommandContext) -> None:
    """Inspect landing files before loading, on their own or compared with the lake's data."""
    months = call.months(call.landing) or call.landing.months()
    call.emit(
        catalog.LANDING_REPORTS[call.options.name](call.lake, call.landing, months)
    )


@commands.add(
    "report",
    make_name_option(catalog.LAKE_REPORTS),
    lake_options,
    month_options,
    output_options,
)
def report(call: CommandContext) -> None:
    """Run an audit, report, estimate or zone analysis on the lake's trips."""
    call.emit(
        catalog.LAKE_REPORTS[call.options.name](
            call.lake, call.months(call.lake.silver)
        )
    )


@commands.add(
    "train",
    make_name_option(catalog.PREDICTORS),
    model_folder_option,
    lake_options,
    month_options,
)
def train(call: CommandContext) -> None:
    """Train a model on silver trips and save it."""
    trips = call.lake.silver.read(call.months(call.lake.silver))
    catalog.PREDICTORS[call.options.name].train(trips, call.options.model)


@commands.add(
    "predict",
    make_name_option(catalog.PREDICTORS),
    model_folder_option,
    lake_options,
    month_options,
    output_options,
)
def predict(call: CommandContext) -> None:
    """Score silver trips with a saved model."""
    trips = call.lake.silver.read(call.months(call.lake.silver))
    call.emit(catalog.PREDICTORS[call.options.name].predict(trips, call.options.model))


@commands.add(
    "forecast",
    make_option("target", type=month_argument, metavar="YYYY-MM"),
    lake_options,
    output_options,
)
def forecast(call: CommandContext) -> None:
    """Forecast daily pickups per zone for the target month from earlier trips."""
    call.emit(forecast_month(call.lake.silver.read(), call.options.target))


@commands.add(
    "query",
    make_name_option(catalog.EXTRACT_QUERIES),
    make_option("--extract", required=True, help="the folder of the extract's tables"),
    output_options,
)
def query(call: CommandContext) -> None:
    """Run an analysis or a pipeline dry run on an extract, without accessing any existing lake."""
    call.emit(
        catalog.EXTRACT_QUERIES[call.options.name](call.spark, call.options.extract)
    )
