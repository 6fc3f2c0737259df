"""Detect anomalous trips by their surprisal relative to typical trips.

Each conditional feature measures how likely one trip attribute is given others, such as duration given distance.
The model is a frequency table of these combinations. It is fitted in one scan and makes every score explainable.

Surprisal is measured in bits: each additional bit means a value is half as likely as is typical for its context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows
from meterlake.functions.hashing import fingerprint
from meterlake.functions.money import unitemised_amount
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.labels import filter_unflagged
from meterlake.operators.numbering import with_row_number
from meterlake.operators.ordering import histogram
from meterlake.schemas import PICKUP, PICKUP_MONTH, RIDE_KEY, ROUTE_COLUMNS
from meterlake.sources.scratch import materialize, materialize_with_metrics

# Smoothing prior: conditional and marginal frequencies have equal weight when a context has this many trips.
PRIOR_TRIPS = 10
# Minimum score for a trip to be reported for review.
ANOMALY_SCORE_THRESHOLD = 6
# Digits beyond this precision depend on summation order and would make ties nondeterministic.
BITS_DECIMALS = 6
# Covers every column that a score depends on.
REPORT_COLUMNS = (
    *RIDE_KEY,
    "rate_code_id",
    "payment_type",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "unitemised_amount",
)


@dataclass(frozen=True)
class ConditionalFeature:
    """A trip column (``trait``) and the ``context`` columns it is conditioned on. All have low cardinality.

    Only surprisal above the ``everyday_bits`` threshold adds to the score, so minor deviations do not accumulate.
    """

    name: str
    trait: str
    context: tuple[str, ...]
    everyday_bits: int = 3


CONDITIONAL_FEATURES = (
    ConditionalFeature("hour_for_zone", "time_band", ("pu_location_id",)),
    # Most routes are rare, so rarity alone is a weak signal and needs a higher threshold.
    ConditionalFeature(
        "destination_for_zone", "do_location_id", ("pu_location_id",), everyday_bits=8
    ),
    ConditionalFeature("distance_for_route", "wide_distance_band", ROUTE_COLUMNS),
    ConditionalFeature("duration_for_distance", "duration_band", ("distance_band",)),
    ConditionalFeature(
        "fare_for_distance", "fare_band", ("distance_band", "rate_code_id")
    ),
    ConditionalFeature("tip_for_fare", "tip_band", ("wide_fare_band", "payment_type")),
    ConditionalFeature("total_for_charges", "unitemised_band", ("vendor_id",)),
)


def rank_unusual(
    trips: DataFrame, min_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score the trips that no rule has flagged and rank each month's anomalies for review, highest score first."""
    unflagged_df = filter_unflagged(trips)
    anomalies_df = materialize(
        score_trips(unflagged_df, fit_surprisals(unflagged_df)).filter(
            F.col("score") >= min_score
        )
    )
    ranked_df = with_row_number(
        anomalies_df.withColumn("_order", -F.col("score")),
        [PICKUP_MONTH],
        ["_order"],
        "unusual_rank",
    )
    return ranked_df.select(
        PICKUP_MONTH, "unusual_rank", "score", "main_cause", "copies", *REPORT_COLUMNS
    )


def fit_surprisals(trips: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed feature, context and value, in ``bits`` above the context mean.

    Uses leave-one-out counts so that a trip with a unique value does not inflate its own probability.
    """
    observations_df = with_binned_features(trips).select(
        explode_rows(*map(_frequency_key, CONDITIONAL_FEATURES))
    )
    counts_df = materialize(
        histogram(observations_df.filter(F.isnotnull("value")), observations_df.columns)
    )
    marginals_df = (
        counts_df.groupBy("aspect", "value")
        .agg(F.sum("copies").alias("trips"))
        .withColumn(
            "overall_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("aspect")),
        )
    )

    context_window = Window.partitionBy("aspect", "context")
    context_count = F.sum("copies").over(context_window)
    probability = (F.col("copies") - 1 + PRIOR_TRIPS * F.col("overall_share")) / (
        context_count - 1 + PRIOR_TRIPS
    )
    mean_bits = (
        F.sum(F.col("copies") * F.col("bits")).over(context_window) / context_count
    )
    return (
        counts_df.join(marginals_df, ["aspect", "value"])
        .withColumn("bits", -F.log2(probability))
        .select(
            "aspect",
            "context",
            "value",
            F.round(F.col("bits") - mean_bits, BITS_DECIMALS).alias("bits"),
        )
    )


def score_trips(trips: DataFrame, surprisals_df: DataFrame) -> DataFrame:
    """Compute the anomaly ``score`` in bits and its ``main_cause`` for the trips ``surprisals_df`` was fitted on.

    Trips with identical ``REPORT_COLUMNS`` are collapsed into one row, with their count in ``copies``. Trips that
    exceed no feature's threshold get no score and are filtered out before the aggregation shuffle.
    """
    excess_bits = (
        F.col("bits")
        - F.lit([aspect.everyday_bits for aspect in CONDITIONAL_FEATURES])[
            F.col("aspect")
        ]
    )
    rare_values_df = surprisals_df.filter(excess_bits > 0).select(
        F.xxhash64("aspect", "context", "value").alias("cell"),
        "aspect",
        excess_bits.alias("excess"),
    )
    rare_values_df, metrics = materialize_with_metrics(
        rare_values_df, cells=F.count("*")
    )

    join_keys = F.array(
        *(
            F.xxhash64(*_frequency_key(aspect).values())
            for aspect in CONDITIONAL_FEATURES
        )
    )
    contributions_df = (
        with_binned_features(trips)
        .select(PICKUP_MONTH, *REPORT_COLUMNS, F.explode(join_keys).alias("cell"))
        .join(broadcast_if_small(rare_values_df, metrics["cells"]), "cell")
    )
    top_feature_index = F.max(F.struct("excess", "aspect"))["aspect"]
    return (
        histogram(contributions_df, [PICKUP_MONTH, *REPORT_COLUMNS, "aspect", "excess"])
        .groupBy(PICKUP_MONTH, *REPORT_COLUMNS, "copies")
        .agg(
            F.round(F.sum("excess"), BITS_DECIMALS).alias("score"),
            F.lit([aspect.name for aspect in CONDITIONAL_FEATURES])[
                top_feature_index
            ].alias("main_cause"),
        )
    )


def with_binned_features(trips: DataFrame) -> DataFrame:
    """Add the binned time, distance and amount columns used by ``CONDITIONAL_FEATURES``."""
    return trips.withColumn("unitemised_amount", unitemised_amount()).withColumns(
        {
            "time_band": F.floor(F.hour(PICKUP) / 2),
            "distance_band": _signed_log_bin("trip_distance", per_doubling=3),
            "wide_distance_band": _signed_log_bin("trip_distance", per_doubling=2),
            "duration_band": _signed_log_bin("trip_duration_minutes", per_doubling=3),
            "fare_band": _signed_log_bin("fare_amount", per_doubling=3),
            "wide_fare_band": _signed_log_bin("fare_amount", per_doubling=2),
            "tip_band": _signed_log_bin("tip_amount", per_doubling=2),
            "unitemised_band": _signed_log_bin("unitemised_amount", per_doubling=1),
        }
    )


def _signed_log_bin(column: str, per_doubling: int) -> Column:
    """Bin a numeric column on a sign-preserving log scale, with ``per_doubling`` bins per power of two."""
    return F.expr(f"rint(signum({column}) * log2(1 + abs({column})) * {per_doubling})")


def _frequency_key(aspect: ConditionalFeature) -> dict[str, Column]:
    """Build a trip's key columns in the frequency table for one conditional feature."""
    return {
        "aspect": F.lit(CONDITIONAL_FEATURES.index(aspect)),
        "context": fingerprint(aspect.context),
        "value": F.col(aspect.trait).cast("double"),
    }
