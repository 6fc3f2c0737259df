"""Tests for model accuracy on held-out months."""

import math

import numpy as np
import pandas as pd
import pytest

from meterlake.errors import DataError
from meterlake.models import demand, predictions, queries, tariff, unusual
from meterlake.operators.labels import label_trips, filter_unflagged
from meterlake.sources.extract import Extract
from tests.support import (
    assert_same_rows,
    column,
    records,
    run_sql,
    make_silver_trips,
    trip,
)


@pytest.fixture(params=["small_extract", "medium_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "actual", "predicted", "scope", "share"),
    [
        (
            queries.predict_trip_duration,
            "trip_duration_minutes",
            "predicted_minutes",
            "trip_distance > 0 AND trip_distance <= 100 AND trip_seconds BETWEEN 1 AND 21600",
            0.45,
        ),
        (
            queries.predict_card_tip,
            "tip_amount",
            "predicted_tip",
            "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0",
            0.75,
        ),
    ],
)
def test_predictions_beat_training_median_baseline(
    spark, extract, query, actual, predicted, scope, share
):
    sql = (
        f"SELECT {actual}, pickup < '2025-08-01' AS seen FROM valid_trips WHERE {scope}"
    )
    trips_pdf = run_sql(extract, sql).to_pandas()
    scored_pdf = query(spark, extract).toPandas()
    assert sorted(scored_pdf[actual]) == sorted(trips_pdf[actual][~trips_pdf.seen])
    assert scored_pdf[predicted].between(0, 1e6).all()
    baseline_mae = (
        (scored_pdf[actual] - trips_pdf[actual][trips_pdf.seen].median()).abs().mean()
    )
    assert (
        scored_pdf[actual] - scored_pdf[predicted]
    ).abs().mean() <= share * baseline_mae


def test_payment_risk_meets_auc_and_calibration_thresholds(spark, extract):
    scored_pdf = queries.predict_invalid_payment(spark, extract).toPandas()
    invalid_count = scored_pdf.invalid_payment.sum()
    valid_count = (~scored_pdf.invalid_payment).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.invalid_payment].sum()
    auc = (rank_sum - invalid_count * (invalid_count + 1) / 2) / (
        invalid_count * valid_count
    )
    assert auc >= (0.68 if len(scored_pdf) >= 5_000 else 0.6)
    assert scored_pdf.risk.between(0, 1).all()
    assert abs(scored_pdf.risk.mean() - scored_pdf.invalid_payment.mean()) <= 0.07


@pytest.mark.parametrize(
    "predictor",
    [
        predictions.DURATION_MODEL,
        predictions.CARD_TIP_MODEL,
        predictions.PAYMENT_RISK_MODEL,
    ],
)
def test_predictions_are_finite_for_null_unseen_and_extreme_values(
    spark, tmp_path, predictor
):
    edge_cases = [
        trip(
            vendor_id=None, pu_location_id=None, do_location_id=None, rate_code_id=None
        ),
        trip(fare_amount=math.nan, tip_amount=math.inf),
        trip(fare_amount=math.inf, trip_distance=1e-300),
    ]
    predictor.train(
        make_silver_trips(spark, [trip(), *edge_cases]), str(tmp_path / "model")
    )
    unseen_trip = trip("2030-01-05 03:00", vendor_id=99, pu_location_id=-4)
    values = column(
        predictor.predict(
            make_silver_trips(spark, [unseen_trip, *edge_cases]),
            str(tmp_path / "model"),
        ),
        predictor.output,
    )
    assert len(values) == 4
    assert all(0 <= value < math.inf for value in values)


def test_train_raises_on_empty_training_set(spark, tmp_path):
    with pytest.raises(DataError, match="no trips"):
        predictions.CARD_TIP_MODEL.train(
            make_silver_trips(spark, [trip(payment_type=2)]), str(tmp_path / "model")
        )


def test_forecast_beats_seasonal_naive_baseline(spark, extract):
    sql = """
        SELECT pu_location_id, isodow(pickup) - 1 AS weekday, count(*) AS repeated FROM valid_trips
        WHERE pickup_date BETWEEN '2025-08-25' AND '2025-08-31' GROUP BY ALL
    """
    forecast_pdf = queries.forecast_zone_demand(spark, extract).toPandas()
    assert set(forecast_pdf.groupby("pu_location_id").date_day.nunique()) == {30}
    forecast_pdf["weekday"] = pd.to_datetime(forecast_pdf.date_day).dt.weekday
    forecast_pdf = forecast_pdf.merge(
        run_sql(extract, sql).to_pandas(), how="left"
    ).fillna({"repeated": 0})
    assert forecast_pdf.forecast_trips.between(0, 1e6).all()
    mse, baseline_mse = (
        np.mean((predicted - forecast_pdf.actual_trips) ** 2)
        for predicted in (forecast_pdf.forecast_trips, forecast_pdf.repeated)
    )
    assert mse <= 0.9 * baseline_mse


def test_forecast_includes_actuals_for_every_known_zone_and_day(spark, odd_extract):
    sql = """
        SELECT pu_location_id, pickup_date AS date_day, count(pickup) AS actual_trips
        FROM (
            SELECT DISTINCT pu_location_id, DATE '2025-09-01' + unnest(range(30))::INT AS pickup_date
            FROM valid_trips WHERE pickup < '2025-09-01' AND pu_location_id IS NOT NULL
        )
        LEFT JOIN valid_trips USING (pu_location_id, pickup_date)
        GROUP BY ALL
    """
    assert_same_rows(
        queries.forecast_zone_demand(spark, odd_extract).drop("forecast_trips"),
        run_sql(odd_extract, sql),
    )


def test_forecast_does_not_leak_target_month_data(spark):
    history = [trip(f"2025-01-{day:02d} 10:00") for day in (6, 7, 8) for _ in range(4)]
    target_trips = [
        trip("2025-02-03 10:00"),
        trip("2025-02-03 10:00", pu_location_id=5),
    ]
    history_only_df, with_target_df = (
        demand.forecast_month(make_silver_trips(spark, rows), "2025-02")
        for rows in (history, history + target_trips)
    )
    assert_same_rows(
        history_only_df.drop("actual_trips"), with_target_df.drop("actual_trips")
    )
    assert column(with_target_df, "forecast_trips") == pytest.approx([4] * 28)
    assert column(with_target_df, "actual_trips") == [0] * 27 + [1]


def test_forecast_is_robust_to_single_day_duplicate_spike(spark):
    daily_trips = [
        trip(day.to_pydatetime()) for day in pd.date_range("2025-01-01", "2025-03-31")
    ]
    forecast_df = demand.forecast_month(
        make_silver_trips(spark, daily_trips + [trip()] * 5_000), "2025-04"
    )
    assert max(column(forecast_df, "forecast_trips")) < 2


def test_tariff_fit_recovers_exact_coefficients_and_is_null_when_underdetermined(spark):
    def make_metered_trip(day, miles, minutes):
        return trip(
            f"{day} 10:00",
            minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.4 * minutes,
        )

    full_rank_trips = [
        make_metered_trip("2025-01-05", *features)
        for features in ((1.1, 9), (2.3, 8), (7.7, 31), (0.4, 2))
    ]
    collinear_trips = [
        make_metered_trip("2025-02-05", miles, miles * 10) for miles in (0.1, 0.7, 3.3)
    ]
    fits = sorted(
        tariff.monthly_tariffs(
            make_silver_trips(spark, [*full_rank_trips, *collinear_trips, trip()])
        ).collect()
    )
    assert fits[0][1:] == pytest.approx((4, 3, 2.5, 0.4, 0))
    assert fits[1:] == [
        ("2025-02", 3, None, None, None, None),
        ("2025-03", 1, None, None, None, None),
    ]


def test_outlier_scores_match_pandas_reference(spark, odd_extract):
    trips_df = Extract(spark, odd_extract).trips()
    features_pdf = unusual.with_binned_features(filter_unflagged(trips_df)).toPandas()
    expected = pd.Series(0.0, index=features_pdf.index)
    for feature in unusual.CONDITIONAL_FEATURES:
        non_null_pdf = features_pdf[features_pdf[feature.trait].notna()].assign(one=1)
        joint_count, context_count, value_count = (
            non_null_pdf.groupby(list(columns), dropna=False).one.transform("sum")
            for columns in (
                (*feature.context, feature.trait),
                feature.context,
                [feature.trait],
            )
        )
        probability = (
            joint_count - 1 + unusual.PRIOR_TRIPS * value_count / len(non_null_pdf)
        ) / (context_count - 1 + unusual.PRIOR_TRIPS)
        non_null_pdf["bits"] = -np.log2(probability)
        mean_bits = non_null_pdf.groupby(
            list(feature.context), dropna=False
        ).bits.transform("mean")
        expected = expected.add(
            (non_null_pdf.bits - mean_bits - feature.everyday_bits).clip(lower=0),
            fill_value=0,
        )

    ranked_pdf = unusual.rank_unusual(trips_df, min_score=0.5).toPandas()
    assert len(ranked_pdf) > 100
    assert sorted(ranked_pdf.score.repeat(ranked_pdf.copies)) == pytest.approx(
        sorted(expected[expected >= 0.5]), abs=1e-5
    )


def test_injected_outliers_rank_high_with_expected_cause(spark, medium_extract):
    source_df = Extract(spark, medium_extract).records()
    outliers_by_cause = {
        "duration_for_distance": trip("2025-03-12 08:00:00.000001", minutes=200),
        "tip_for_fare": trip(
            "2025-03-12 08:00:00.000002", tip_amount=500.0, total_amount=521.0
        ),
        "total_for_charges": trip("2025-03-12 08:00:00.000003", total_amount=2400.0),
    }
    flagged_trip = trip("2025-03-12 08:00:00.000004", minutes=2000)
    trips_df = label_trips(
        source_df.unionByName(
            records(spark, [*outliers_by_cause.values(), flagged_trip])
        )
    )
    ranked_pdf = unusual.rank_unusual(trips_df).toPandas().sort_values("unusual_rank")
    for _, month_pdf in ranked_pdf.groupby("pickup_year_month"):
        assert month_pdf.unusual_rank.tolist() == list(range(1, len(month_pdf) + 1))
        assert month_pdf.score.is_monotonic_decreasing

    top_pdf = (
        ranked_pdf.nlargest(300, "score").set_index("tpep_pickup_datetime").sort_index()
    )
    assert top_pdf.loc[
        "2025-03-12 08:00:00.000001":"2025-03-12 08:00:00.000004"
    ].main_cause.tolist() == list(outliers_by_cause)
