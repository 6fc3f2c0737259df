"""Roll back a month's latest load in every layer, using the backup taken when bronze was overwritten."""

from __future__ import annotations

from collections.abc import Iterable

from meterlake.jobs import bronze, gold, silver
from meterlake.logs import log
from meterlake.months import validate_months
from meterlake.sources.lake import Lake


def run(lake: Lake, months: Iterable[str]) -> list[str]:
    """Restore each month's previous version, or empty the month if it has none. Return the restored months.

    No landing files are read. Trip keys are derived from row values, so the fact table regains its previous keys.
    Rerun to complete an interrupted rollback; a rerun never rolls back any further.
    """
    months = validate_months(months)
    restored = bronze.restore_previous_versions(lake, months)
    silver.build(lake, months)
    gold.build(lake, months)
    log.info(
        "rolled back: restored %s, removed %s",
        restored,
        sorted(set(months) - set(restored)),
    )
    return restored
