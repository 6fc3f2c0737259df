"""Data quality rules that flag trips as invalid or anomalous. Rules only label rows and never drop them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schemas import DROPOFF, PICKUP

MAX_PLAUSIBLE_MINUTES = 360
MAX_PLAUSIBLE_MILES = 100
# Rate codes defined in the publisher's data dictionary.
RATE_CODES = range(1, 7)


@dataclass(frozen=True)
class Rule:
    """A SQL violation condition and the reason recorded when it is true. A null result is not a violation."""

    name: str
    condition: str
    reason: str

    def fires(self) -> Column:
        """Return a non-null boolean column that is true when the rule is violated."""
        return any_rule_violated([self])


# The reason strings are published data: downstream consumers depend on their exact text and order.
def build_validity_rules(rate_codes: Iterable[int] = RATE_CODES) -> tuple[Rule, ...]:
    """Build the rules that flag a trip as invalid, given the allowed rate codes."""
    return (
        Rule(
            "missing_times",
            f"{PICKUP} IS NULL OR {DROPOFF} IS NULL",
            "datas de embarque/desembarque ausentes",
        ),
        Rule("time_order", f"{DROPOFF} < {PICKUP}", "desembarque anterior ao embarque"),
        Rule("negative_distance", "trip_distance < 0", "distância negativa"),
        Rule("negative_total", "total_amount < 0", "valor total negativo"),
        Rule(
            "rate_code",
            f"rate_code_id NOT IN ({', '.join(map(str, rate_codes))})",
            "tipo de tarifa fora do dicionário",
        ),
    )


def build_anomaly_rules(
    minutes: int = MAX_PLAUSIBLE_MINUTES, miles: int = MAX_PLAUSIBLE_MILES
) -> tuple[Rule, ...]:
    """Build the rules that flag a trip as anomalous, given the maximum plausible duration and distance."""
    return (
        Rule(
            "long_duration",
            f"trip_duration_minutes > {minutes}",
            f"duração acima de {minutes / 60:g} horas",
        ),
        Rule(
            "long_distance",
            f"trip_distance > {miles}",
            f"distância acima de {miles} milhas",
        ),
        Rule("no_passenger", "passenger_count = 0", "sem passageiro registrado"),
        Rule(
            "zero_distance_fare",
            "trip_distance = 0 AND fare_amount > 0",
            "distância zero com tarifa cobrada",
        ),
    )


VALIDITY_RULES = build_validity_rules()
ANOMALY_RULES = build_anomaly_rules()


def any_rule_violated(rules: Sequence[Rule]) -> Column:
    """Return whether any rule is violated; never null. Builds no strings, so it is cheap to filter on."""
    return F.expr(
        "(" + " OR ".join(f"({rule.condition})" for rule in rules) + ") IS TRUE"
    )


def violation_reasons(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated reasons of the violated rules in rule order, or null if there are none."""
    reasons = [F.when(F.expr(rule.condition), rule.reason) for rule in rules]
    return F.when(any_rule_violated(rules), F.concat_ws(", ", *reasons))
