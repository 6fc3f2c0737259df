"""Trip-level model specifications for duration, card tip and invalid payment risk."""

from __future__ import annotations

from meterlake.functions.rules import MAX_PLAUSIBLE_MILES, MAX_PLAUSIBLE_MINUTES
from meterlake.models.linear import ModelSpec
from meterlake.schemas import PICKUP

CARD_PAYMENT_TYPE = 1
# Clip the tip-to-fare ratio during training so that a few outliers do not inflate every prediction.
MAX_TIP_RATE = 0.5

PICKUP_FEATURES = {
    "vendor": "vendor_id",
    "origin": "pu_location_id",
    "hour": f"hour({PICKUP})",
    "weekend": f"weekday({PICKUP}) >= 5",
    "weekend_hour": f"IF(weekday({PICKUP}) >= 5, hour({PICKUP}), NULL)",
}

_LOG_MILES = "log2(greatest(trip_distance, 0.01))"
# Longer trips use faster roads, so duration is sublinear in distance. The distance bands adjust this baseline.
_BASELINE_LOG_MINUTES = f"0.6 * {_LOG_MILES}"

# Trained on log duration because effects such as rush hour or a slow zone are multiplicative, not additive.
DURATION_MODEL = ModelSpec(
    scope=(
        f"trip_distance > 0 AND trip_distance <= {MAX_PLAUSIBLE_MILES} "
        f"AND trip_duration_minutes > 0 AND trip_duration_minutes <= {MAX_PLAUSIBLE_MINUTES}"
    ),
    target=f"log2(trip_duration_minutes) - {_BASELINE_LOG_MINUTES}",
    categories={
        **PICKUP_FEATURES,
        "destination": "do_location_id",
        "distance_band": f"floor(2 * {_LOG_MILES})",
    },
    output="predicted_minutes",
    prediction=f"least(pow(2, estimate + {_BASELINE_LOG_MINUTES}), {MAX_PLAUSIBLE_MINUTES})",
    prior_trips=3,
)

# Only card tips are recorded. Riders tip a percentage of the fare, so the target is the tip rate.
CARD_TIP_MODEL = ModelSpec(
    scope=f"payment_type = {CARD_PAYMENT_TYPE} AND fare_amount > 0 AND tip_amount >= 0",
    target=f"least(tip_amount / fare_amount, {MAX_TIP_RATE})",
    categories={
        **PICKUP_FEATURES,
        "tariff": "rate_code_id",
        "fare_band": "floor(2 * log2(fare_amount))",
    },
    output="predicted_tip",
    prediction="greatest(estimate, 0) * IF(fare_amount < double('inf'), fare_amount, 0)",
    prior_trips=30,
)

PAYMENT_RISK_MODEL = ModelSpec(
    scope="true",
    target="is_valid_payment IS NOT TRUE",
    categories=PICKUP_FEATURES,
    output="risk",
    prediction="estimate",
    prior_trips=3,
    logistic=True,
)
