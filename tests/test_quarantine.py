"""Tests for releasing quarantined records after the rules are relaxed."""

import pytest

from meterlake import Lake
from meterlake.functions import rules
from meterlake.jobs import quarantine
from meterlake.sources import files
from meterlake.sources.tables import MonthlyTable
from tests.support import assert_same_rows, records, stopped_in, trip

MONTHS = ["2025-02", "2025-03"]
RELAXED_RULES = rules.build_validity_rules([1, 99]), rules.build_anomaly_rules(
    minutes=720
)
ROWS = [
    trip(),
    *[trip(rate_code_id=99)] * 2,
    trip("2025-02-03 10:00", minutes=400),
    trip(minutes=800, rate_code_id=99),
    trip(total_amount=-1.0),
    trip(None),
]


@pytest.mark.parametrize(
    "stop", [(files, "move", 2), (MonthlyTable, "replace_months", 2)]
)
def test_rerun_of_interrupted_release_matches_fresh_routing(spark, lake, stop):
    quarantine.route_records(lake, records(spark, ROWS), MONTHS)
    with stopped_in(*stop):
        quarantine.release(lake, *RELAXED_RULES)
    assert quarantine.release(lake, *RELAXED_RULES) == MONTHS
    assert quarantine.release(lake, *RELAXED_RULES) == []

    fresh_lake = Lake.scratch(spark)
    quarantine.route_records(fresh_lake, records(spark, ROWS), MONTHS, *RELAXED_RULES)
    assert_same_rows(
        quarantine.read_routed_records(lake), quarantine.read_routed_records(fresh_lake)
    )
    assert lake.table(quarantine.CLEAN_TRIPS).read().count() == 4
