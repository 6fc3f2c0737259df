"""Run the models on an extract's tables. Predictive models train on earlier trips and score a later holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.models import demand, predictions, tariff, unusual
from meterlake.models.linear import ModelSpec
from meterlake.schemas import PICKUP, PICKUP_MONTH, ROUTE_COLUMNS
from meterlake.sources.extract import Extract
from meterlake.sources.scratch import new_scratch_path

HOLDOUT_START_MONTH = "2025-08"
FORECAST_MONTH = "2025-09"


def fit_fare_model(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Estimate each month's effective tariff to reveal price changes and faulty meters."""
    return tariff.monthly_tariffs(Extract(spark, extract_folder).trips())


def predict_trip_duration(
    spark: SparkSession, extract_folder: str, scored_from: str = HOLDOUT_START_MONTH
) -> DataFrame:
    """Return actual and predicted durations for holdout trips, predicting from distance, zones and pickup time."""
    scored_df = _train_and_score_holdout(
        predictions.DURATION_MODEL, Extract(spark, extract_folder).trips(), scored_from
    )
    return scored_df.select(
        PICKUP,
        *ROUTE_COLUMNS,
        "trip_distance",
        "trip_duration_minutes",
        "predicted_minutes",
    )


def predict_card_tip(
    spark: SparkSession, extract_folder: str, scored_from: str = HOLDOUT_START_MONTH
) -> DataFrame:
    """Return actual and predicted tips for holdout trips paid by card."""
    scored_df = _train_and_score_holdout(
        predictions.CARD_TIP_MODEL, Extract(spark, extract_folder).trips(), scored_from
    )
    return scored_df.select(
        PICKUP, "pu_location_id", "fare_amount", "tip_amount", "predicted_tip"
    )


def predict_invalid_payment(
    spark: SparkSession, extract_folder: str, scored_from: str = HOLDOUT_START_MONTH
) -> DataFrame:
    """Return each holdout trip's invalid payment label and the risk predicted from features known at pickup."""
    scored_df = _train_and_score_holdout(
        predictions.PAYMENT_RISK_MODEL,
        Extract(spark, extract_folder).priced_trips(),
        scored_from,
    )
    label_expr = f"{predictions.PAYMENT_RISK_MODEL.target} AS invalid_payment"
    return scored_df.selectExpr(
        "vendor_id", PICKUP, "pu_location_id", label_expr, "risk"
    )


def forecast_zone_demand(
    spark: SparkSession, extract_folder: str, month: str = FORECAST_MONTH
) -> DataFrame:
    """Return actual and forecast daily pickups per zone for ``month``, forecasting from earlier data only."""
    return demand.forecast_month(Extract(spark, extract_folder).trips(), month)


def score_unusual_trips(spark: SparkSession, extract_folder: str) -> DataFrame:
    """Rank anomalous trips that no rule has flagged within each month, and report the main cause of each."""
    return unusual.rank_unusual(Extract(spark, extract_folder).trips())


def _train_and_score_holdout(
    model_spec: ModelSpec, trips: DataFrame, scored_from: str
) -> DataFrame:
    """Train on the months before ``scored_from``, save the model, and score the remaining months."""
    model_path = new_scratch_path(trips.sparkSession, "model")
    model_spec.train(trips.filter(F.col(PICKUP_MONTH) < scored_from), model_path)
    return model_spec.predict(
        trips.filter(F.col(PICKUP_MONTH) >= scored_from), model_path
    )
