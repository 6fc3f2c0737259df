"""Tests that catalog entries and CLI commands are documented, and that reports handle an empty lake."""

from pathlib import Path

import pytest

from meterlake import Lake, catalog
from meterlake.cli import loading, reading
from tests.support import precompute_concurrently

DOCS_DIR = Path(__file__).parent.parent / "docs"


@pytest.fixture(scope="module")
def reports_on_nothing(request, spark):
    lake = Lake.scratch(spark)
    return precompute_concurrently(
        request, lambda name: catalog.LAKE_REPORTS[name](lake, None).collect()
    )


@pytest.mark.parametrize("name", catalog.LAKE_REPORTS)
def test_report_on_empty_lake_returns_no_rows_or_zero_total(reports_on_nothing, name):
    assert reports_on_nothing[name].result() == (
        [("all", 0, 0, 0)] if name == "quality_summary" else []
    )


def test_every_query_and_report_is_documented():
    text = (DOCS_DIR / "queries.md").read_text(encoding="utf-8")
    names = {
        *catalog.EXTRACT_QUERIES,
        *catalog.LAKE_REPORTS,
        *catalog.LAKE_SUMMARIES,
        *catalog.LANDING_REPORTS,
    }
    assert {name for name in names if f"`{name}`" not in text} == set()


def test_every_command_and_stream_is_documented():
    text = (DOCS_DIR / "operations.md").read_text(encoding="utf-8")
    names = {
        *catalog.STREAMS,
        *(name for name, _, _ in (*loading.commands, *reading.commands)),
    }
    assert {name for name in names if f"`{name}`" not in text} == set()
