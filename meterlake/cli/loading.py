"""Commands that write to a lake, its landing zone or its published database tables."""

from __future__ import annotations

from datetime import date

from meterlake import catalog
from meterlake.cli.invocation import CommandContext
from meterlake.cli.options import (
    CommandRegistry,
    make_option,
    database_options,
    lake_options,
    landing_options,
    month_options,
    output_options,
    rule_options,
    run_options,
)
from meterlake.errors import DataError
from meterlake.estimates import sketches
from meterlake.jobs import (
    bootstrap,
    bronze,
    catch_up,
    checks,
    compaction,
    gold,
    lookup,
    monthly,
    publish,
    quarantine,
    reconcile,
    restate,
    roll_back,
    silver,
)
from meterlake.logs import log_rows
from meterlake.months import last_complete_month
from meterlake.sources.lake import LAYERS
from meterlake.streaming.feed import FileStreamSource, await_queries

commands = CommandRegistry()


@commands.add("bootstrap", lake_options)
def set_up(call: CommandContext) -> None:
    """Create the layers and their tables, and seed the payment lookup."""
    bootstrap.initialize_lake(call.lake)


@commands.add(
    "land", landing_options, make_option("table", help="the Parquet table to split")
)
def land(call: CommandContext) -> None:
    """Split a Parquet table with a file_month column into monthly files in the landing zone."""
    call.landing.deliver(call.spark.read.parquet(call.options.table))


@commands.add(
    "run",
    lake_options,
    landing_options,
    month_options,
    run_options,
    make_option(
        "--run-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: today",
    ),
)
def run(call: CommandContext) -> None:
    """Load monthly files through all layers and run the checks; defaults to the month before the run date."""
    _run_months(
        call,
        call.months(call.landing)
        or [last_complete_month(call.options.run_date or date.today())],
    )


@commands.add("backfill", lake_options, landing_options, month_options, run_options)
def backfill(call: CommandContext) -> None:
    """Run the same pipeline as the run command; defaults to all months in the landing zone."""
    _run_months(call, call.months(call.landing) or call.landing.months())


@commands.add(
    "bronze",
    lake_options,
    landing_options,
    month_options,
    make_option(
        "--force",
        action="store_true",
        help="replace the months that bronze already holds",
    ),
)
def load_bronze(call: CommandContext) -> None:
    """Load landing files into bronze; defaults to all months not yet loaded."""
    report = bronze.load(
        call.lake, call.landing, call.months(call.landing), call.options.force
    )
    log_rows(
        "bronze", bronze.count_rows_by_month(call.lake, report.added + report.replaced)
    )
    report.raise_if_refused(call.landing)


@commands.add("silver", lake_options, month_options)
def build_silver(call: CommandContext) -> None:
    """Label bronze trips and write them to silver; defaults to all loaded months."""
    loaded_months = bronze.list_loaded_months(call.lake)
    months = call.months(call.lake.bronze) or loaded_months
    if missing := sorted(set(months) - set(loaded_months)):
        raise DataError(
            f"bronze has no rows for {', '.join(missing)}; to withdraw a month, run it from an empty file"
        )
    silver.build(call.lake, months)
    log_rows("silver", silver.build_report(call.lake, months))


@commands.add(
    "gold",
    lake_options,
    month_options,
    make_option(
        "--full-refresh",
        action="store_true",
        help="recreate the fact from all of silver, whatever the months",
    ),
)
def build_gold(call: CommandContext) -> None:
    """Build the dimensions, the fact table and the indicators from silver."""
    gold.build(call.lake, call.months(call.lake.silver), call.options.full_refresh)
    log_rows("gold", reconcile.gold_counts(call.lake))


@commands.add("refresh", lake_options, month_options)
def refresh(call: CommandContext) -> None:
    """Recompute the stored indicators from the fact table."""
    gold.refresh_indicators(call.lake, call.months(call.lake.fact))


@commands.add("check", lake_options, month_options)
def check(call: CommandContext) -> None:
    """Run the data quality checks on the lookup, dimension and fact tables."""
    _raise_if_checks_failed(checks.run(call.lake, months=call.months(call.lake.fact)))


@commands.add("catch-up", lake_options)
def reload_stale_months(call: CommandContext) -> None:
    """Reload the silver and gold months that are out of sync with bronze and the lookup."""
    catch_up.run(call.lake)


@commands.add("roll-back", lake_options, month_options)
def undo_last_load(call: CommandContext) -> None:
    """Roll back the given months in every layer to their state before the last delivery."""
    if not (months := call.months(call.lake.bronze)):
        raise DataError("name the months to roll back")
    roll_back.run(call.lake, months)


@commands.add(
    "compact",
    lake_options,
    month_options,
    make_option(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size of file to aim for",
    ),
)
def compact(call: CommandContext) -> None:
    """Compact the silver partitions that have many small files; considers all months by default."""
    compaction.run(call.lake, call.months(call.lake.silver), call.options.file_bytes)


@commands.add(
    "edit-lookup",
    lake_options,
    make_option("edits", help="a Parquet table of lookup rows with a batch_id"),
)
def edit_lookup(call: CommandContext) -> None:
    """Apply numbered batches of edits to the payment lookup."""
    results_df = lookup.apply_edits(
        call.lake, call.spark.read.parquet(call.options.edits)
    )
    if not results_df.filter("NOT accepted").isEmpty():
        raise DataError("some batches were rejected; the others were applied")


@commands.add("restate", lake_options, output_options)
def restate_revenue(call: CommandContext) -> None:
    """Restate silver and gold using the updated payment lookup, and compare revenue before and after."""
    call.emit(restate.run(call.lake))


@commands.add("quarantine", lake_options, month_options, rule_options)
def split_off_bad_records(call: CommandContext) -> None:
    """Split bronze records into a clean table and a quarantine table."""
    months = call.months(call.lake.bronze) or call.lake.bronze.months()
    quarantine.route_records(
        call.lake, call.lake.bronze.read(months), months, *call.rules
    )


@commands.add("release", lake_options, rule_options)
def release_records(call: CommandContext) -> None:
    """Move the quarantined records that pass relaxed rules to the clean table."""
    quarantine.release(call.lake, *call.rules)


@commands.add("sketch", lake_options, month_options)
def store_sketches(call: CommandContext) -> None:
    """Store the monthly sketches of distinct trips and routes."""
    months = call.months(call.lake.silver)
    sketches.store_distinct_sketches(call.lake, call.lake.silver.read(months), months)


@commands.add(
    "publish",
    lake_options,
    database_options,
    month_options,
    make_option(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=["silver"],
        help="default: silver",
    ),
)
def publish_layers(call: CommandContext) -> None:
    """Publish layers to a relational database, overwriting trip tables by month and small tables in full."""
    requested_months = (
        call.months(call.lake.silver)
        if call.options.first or call.options.month
        else None
    )
    for layer in call.options.layers:
        publish.publish_layer(
            call.lake, call.database, layer, requested_months, call.options.year
        )


@commands.add("import-lookup", lake_options, database_options)
def import_lookup(call: CommandContext) -> None:
    """Replace the payment lookup with the one in a relational database."""
    publish.import_lookup(call.lake, call.database)


@commands.add(
    "stream",
    lake_options,
    landing_options,
    make_option("name", choices=catalog.STREAMS),
    make_option(
        "--files-per-batch", type=int, help="the most Parquet parts to take at once"
    ),
    make_option(
        "--poll-every",
        metavar="'5 minutes'",
        help="keep running instead of stopping when caught up",
    ),
)
def stream(call: CommandContext) -> None:
    """Run a streaming job that updates a table from the landing zone."""
    source = FileStreamSource(
        call.landing, call.options.files_per_batch, call.options.poll_every
    )
    await_queries(catalog.STREAMS[call.options.name](call.lake, source))


def _run_months(call: CommandContext, months: list[str]) -> None:
    if not months:
        raise DataError(f"there is no finished file in {call.landing.folder}")
    if call.options.publish and not call.options.jdbc_url:
        raise DataError("--publish needs --jdbc-url")
    database = call.database if call.options.publish else None
    check_whole_fact = not call.options.check_loaded_only

    def run_pipeline() -> bool:
        return monthly.run(
            call.lake,
            call.landing,
            months,
            check_whole_fact=check_whole_fact,
            database=database,
        )

    checks_passed = monthly.with_retries(
        run_pipeline, call.options.retries, call.options.retry_delay
    )
    log_rows("bronze", bronze.count_rows_by_month(call.lake, months))
    log_rows("silver", silver.build_report(call.lake, months))
    _raise_if_checks_failed(checks_passed)


def _raise_if_checks_failed(checks_passed: bool) -> None:
    if not checks_passed:
        raise DataError(
            "some checks failed and nothing was rolled back; the command 'violations' shows why"
        )
