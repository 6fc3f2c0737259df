"""Tests that job reports are stored and logged without truncation and account for every row."""

import logging

from meterlake.functions.clock import format_month
from meterlake.jobs import bronze, lookup, silver
from meterlake.logs import log_rows
from meterlake.months import month_range
from meterlake.operators.labels import with_labels, with_revenue
from meterlake.schemas import PAYMENT_LOOKUP, PICKUP, PICKUP_MONTH
from tests.support import make_payment_lookup, column, make_df, records, trip


def test_every_rejected_batch_is_reported(spark, lake, caplog):
    edits_df = make_df(
        spark,
        [(n, 1, None, True) for n in range(250)],
        batch_id="bigint",
        **PAYMENT_LOOKUP.columns,
    )
    with caplog.at_level(logging.WARNING, "meterlake"):
        lookup.apply_edits(lake, edits_df)
    assert (
        len(caplog.records)
        == lake.table(lookup.EDIT_REPORT).read().filter("NOT accepted").count()
        == 250
    )


def test_long_report_logs_every_month_and_total(spark, lake, caplog):
    months = month_range("2009-01", "2025-12")
    rows = [
        *(trip(f"{month}-05 10:00") for month in months),
        trip(passenger_count=0),
        trip(total_amount=-1.0),
    ]
    bronze.overwrite_months(lake, records(spark, rows), months)
    silver.build(lake)
    with caplog.at_level(logging.INFO, "meterlake"):
        caplog.clear()
        log_rows("silver", silver.build_report(lake))
    assert len(caplog.messages) == 205
    assert (
        caplog.messages[-1]
        == "silver: pickup_year_month=all total_rows=206 valid_rows=205 anomaly_rows=1"
    )
    assert column(lake.table(bronze.LOADED_FILES).read(), "row_count") == [1] * 203 + [
        3
    ]


def test_accepted_batch_rows_are_routed_to_silver_or_out_of_month_table(spark, lake):
    labelled_df = with_labels(
        records(spark, [trip(), trip("2025-01-05 10:00", file="2025-03")])
    )
    batch_df = with_revenue(labelled_df, make_payment_lookup(spark)).withColumn(
        PICKUP_MONTH, format_month(PICKUP)
    )
    (result,) = silver.validate_and_load(lake, batch_df, ["2025-03"]).collect()
    assert (result.accepted, result.offered_rows, result.stray_rows) == (True, 2, 1)
    assert column(lake.silver.read(), PICKUP_MONTH) == ["2025-03"]
    assert column(lake.table(silver.OUT_OF_MONTH_TRIPS).read(), PICKUP_MONTH) == [
        "2025-01"
    ]
