"""Tests that evaluate models on held-out trips and on synthetic trips with known ground truth."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    MONDAY,
    assert_matches_sql,
    column,
    frame,
    get_physical_plan,
    make_trip,
    collect_sorted_tuples,
    write_tables,
)
from tripmill.definitions import expand_includes
from tripmill.models import durations, fares, forecast, payments, queries, unusual
from tripmill.operators.features import filter_valid_trips
from tripmill.schema import PICKUP
from tripmill.session import TASK_ROWS_KEY
from tripmill.sources.tables import read_valid_trips

MARCH = datetime(2019, 3, 1)
HISTORY = date(2019, 1, 1)
WEEK = date(2019, 3, 25)


@pytest.fixture
def valid(spark):
    return lambda rows: filter_valid_trips(frame(spark, "trips", rows))


def test_fit_tariff_recovers_coefficients_unless_features_are_collinear(valid):
    samples = [(1.0, 10), (2.0, 10), (3.0, 40), (7.5, 25)]
    rows = [
        make_trip(
            0,
            MONDAY,
            minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + minutes / 2,
        )
        for miles, minutes in samples
    ]
    rows += [make_trip(0, minutes=181)]
    rows += [
        make_trip(0, MONDAY - timedelta(days=1), 7 * n, trip_distance=0.3 * n)
        for n in (1, 2, 3, 5)
    ]
    weekday_fit, weekend_fit = collect_sorted_tuples(fares.fit_tariff(valid(rows)))
    assert weekday_fit[1:] == pytest.approx((4, 3, 2.5, 0.5, 0), abs=1e-6)
    assert weekend_fit == (True, 4, None, None, None, None)


def test_fit_tariff_returns_nulls_for_constant_distance(valid):
    rows = [
        make_trip(n, minutes=3 + n, trip_distance=0.7, fare_amount=5.0 + n % 4)
        for n in range(100)
    ]
    assert collect_sorted_tuples(fares.fit_tariff(valid(rows))) == [
        (False, 100, None, None, None, None)
    ]


def test_duration_model_beats_median_baseline_on_holdout(spark, data_root, report):
    trips = read_valid_trips(spark, data_root / "sf0.01")
    _, actual, predicted = np.array(
        collect_sorted_tuples(durations.predict_trip_durations(trips, MARCH, report))
    ).T
    train_df = trips.filter(f"{PICKUP} < '{MARCH}' AND trip_duration_minutes <= 180")
    median = np.median(column(train_df, "trip_duration_minutes"))
    mae = {
        "model": np.abs(actual - predicted).mean(),
        "baseline": np.abs(actual - median).mean(),
    }
    assert mae["model"] <= 0.45 * mae["baseline"]
    assert report.sections["mean_absolute_error"] == pytest.approx(mae, rel=1e-3)


def test_duration_model_has_no_leakage_from_post_trip_columns(valid, report):
    holdout_trips = [make_trip(2, MARCH, 5, pulocationid=None, tip_amount=None)]
    holdout_trips += [make_trip(3, MARCH, 170, pulocationid=99, fare_amount=400.0)]
    predicted = column(
        durations.predict_trip_durations(
            valid([make_trip(1), *holdout_trips]), MARCH, report
        ),
        "predicted_minutes",
    )
    assert predicted == pytest.approx([30, 30])


def test_payment_model_beats_majority_class_baseline_on_holdout(
    spark, data_root, report
):
    result = payments.impute_payment_types(
        read_valid_trips(spark, data_root / "sf0.01"), MARCH, report
    )
    actual, predicted = np.array(
        collect_sorted_tuples(result.dropna(), "payment_type", "predicted_type")
    ).T
    error_rates = {
        "model": (actual != predicted).mean(),
        "baseline": (actual != payments.CARD).mean(),
    }
    assert error_rates["model"] <= error_rates["baseline"] / 2
    assert report.sections["share_wrong"] == pytest.approx(
        {"test_trips": len(actual), **error_rates}
    )


@pytest.mark.parametrize("only_type", [payments.CARD, payments.CASH])
def test_payment_model_trained_on_single_class_predicts_that_class(
    valid, report, only_type
):
    trips = valid(
        [make_trip(1, payment_type=only_type), make_trip(2, payment_type=None)]
    )
    result = payments.impute_payment_types(trips, MARCH, report)
    assert collect_sorted_tuples(result) == [
        (2, None, only_type == payments.CARD, only_type)
    ]


@pytest.mark.parametrize(("size", "allowed"), [("sf0.001", 1.1), ("sf0.1", 0.9)])
def test_forecast_rmse_is_within_allowed_ratio_of_zone_mean_baseline(
    spark, data_root, report, size, allowed
):
    trips = read_valid_trips(spark, data_root / size)
    train_df = trips.filter(f"{PICKUP} >= '{HISTORY}' AND {PICKUP} < '{WEEK}'")
    zone_counts = dict(train_df.groupBy("pulocationid").count().collect())
    rows = forecast.forecast_week(trips, HISTORY, WEEK, report).collect()
    rmse = {
        "model": math.sqrt(
            np.mean([(row.actual_trips - row.forecast_trips) ** 2 for row in rows])
        ),
        "baseline": math.sqrt(
            np.mean(
                [
                    (row.actual_trips - zone_counts[row.pulocationid] / 1992) ** 2
                    for row in rows
                ]
            )
        ),
    }
    assert rmse["model"] <= allowed * rmse["baseline"]
    assert report.sections["root_mean_squared_error"] == pytest.approx(rmse)


def test_forecast_has_no_leakage_from_future_trips(valid, report):
    def collect_forecasts(rows):
        return collect_sorted_tuples(
            forecast.forecast_week(valid(rows), HISTORY, WEEK, report).drop(
                "actual_trips"
            )
        )

    future_trips = [
        make_trip(n, datetime(2019, 3, 26, 9), pulocationid=n % 2) for n in range(2, 40)
    ]
    assert collect_forecasts([make_trip(1), *future_trips]) == collect_forecasts(
        [make_trip(1)]
    )


def test_forecast_is_robust_to_single_demand_spike(valid, report):
    hourly_trips = [
        make_trip(n, datetime(2019, 1, 1) + timedelta(hours=n)) for n in range(1992)
    ]
    trips_with_spike = valid(hourly_trips + [make_trip(0)] * 1000)
    forecasts = column(
        forecast.forecast_week(trips_with_spike, HISTORY, WEEK, report),
        "forecast_trips",
    )
    assert 0.9 < forecasts[0] and forecasts[-1] < 2


def test_baseline_includes_all_trips_in_demand_spike(valid, report):
    hourly_trips = [
        make_trip(n, datetime(2019, 1, 1) + timedelta(hours=n))
        for n in range(1992 + 168)
    ]
    forecast.forecast_week(
        valid(hourly_trips + [make_trip(0)] * 1992), HISTORY, WEEK, report
    )
    assert report.sections["root_mean_squared_error"] == pytest.approx(
        {"baseline": 1, "model": 1}
    )


@pytest.mark.parametrize(
    ("query", "sound", "rows"),
    [
        (
            queries.predict_trip_duration,
            "predicted_minutes > 0 AND predicted_minutes <= 180",
            """SELECT trip_seq, trip_duration_minutes AS actual_minutes FROM {{valid:trips}}
            WHERE actual_minutes <= 180 AND tpep_pickup_datetime >= '2019-03-01'""",
        ),
        (
            queries.impute_payment_type,
            "card_probability BETWEEN 0 AND 1 AND predicted_type = if(card_probability >= 0.5, 1, 2)",
            """SELECT trip_seq, payment_type FROM {{valid:trips}}
            WHERE payment_type IS NULL OR (payment_type IN (1, 2) AND tpep_pickup_datetime >= '2019-03-01')""",
        ),
        (
            queries.forecast_hourly_demand,
            "forecast_trips BETWEEN 0 AND 1e6",
            """WITH kept AS (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM {{valid:trips}})
            SELECT pulocationid, hour_start, count(trip_seq) AS actual_trips
            FROM (
                SELECT DISTINCT pulocationid, TIMESTAMP '2019-03-25' + to_hours(unnest(range(168))) AS hour_start
                FROM kept
                WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime::DATE BETWEEN '2019-01-01' AND '2019-03-24'
            ) LEFT JOIN kept USING (pulocationid, hour_start) GROUP BY ALL""",
        ),
    ],
    ids=["durations", "payments", "forecast"],
)
def test_predictions_are_valid_for_edge_cases_and_empty_for_empty_input(
    spark, odd_dir, tmp_path, query, sound, rows
):
    prediction_columns = (
        "predicted_minutes",
        "card_probability",
        "predicted_type",
        "forecast_trips",
    )
    assert_matches_sql(
        query(spark, odd_dir).filter(sound).drop(*prediction_columns),
        odd_dir,
        expand_includes(rows),
    )
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_multivariate_outliers_rank_first(valid):
    rng = random.Random(4)

    def make_noisy_trip(trip_seq, route_miles, detour=1.0, delay=1.0, markup=1.0):
        miles = route_miles * detour * rng.uniform(0.9, 1.1)
        fare = (3 + 2.5 * miles) * markup * rng.uniform(0.95, 1.05)
        minutes = 4 * miles * delay * rng.uniform(0.8, 1.2)
        return make_trip(
            trip_seq,
            minutes=minutes,
            trip_distance=miles,
            fare_amount=fare,
            dolocationid=route_miles,
        )

    outliers = [
        make_noisy_trip(-1, 2, markup=3),
        make_noisy_trip(-2, 2, delay=5),
        make_noisy_trip(-3, 2, detour=6),
        make_noisy_trip(-4, 12, markup=0.3),
    ]
    trips = valid(
        [make_noisy_trip(n, rng.choice([2, 5, 12])) for n in range(600)] + outliers
    )
    scored = sorted(
        unusual.rank_for_review(trips).collect(), key=lambda row: -row.score
    )
    assert [(row.place, row.is_unusual) for row in scored] == [
        (n, True) for n in (1, 2, 3, 4)
    ] + [(None, False)] * 600
    reasons = {row.trip_seq: row.reason for row in scored[:4]}
    assert reasons == {
        -1: "fare_high",
        -2: "time_high",
        -3: "distance_high",
        -4: "fare_low",
    }
    assert scored[3].score > 3 * scored[4].score


def test_all_outliers_are_ranked_without_single_partition_shuffle(valid, configure):
    configure(
        {TASK_ROWS_KEY: 1000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    trips = valid(
        [make_trip(n) for n in range(5000)]
        + [make_trip(-n, fare_amount=400 - n / 10) for n in range(1, 1201)]
    )
    ranked_df = unusual.rank_for_review(trips).filter("is_unusual")
    assert collect_sorted_tuples(ranked_df, "place", "trip_seq") == [
        (n, -n) for n in range(1, 1201)
    ]
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_every_valid_trip_gets_a_finite_score(spark, odd_dir, tmp_path):
    trips = read_valid_trips(spark, odd_dir)
    assert column(
        unusual.score_trips(trips).filter("score >= 0 AND score < 1e9")
    ) == column(trips)
    assert queries.score_unusual_trips(spark, write_tables(tmp_path)).collect() == []
