"""Boundary-value tests for cleaning, enrichment and building the star schema."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import column, frame, make_raw_trip, make_trip, collect_sorted_tuples
from tripmill.errors import MissingColumnError, TooFewRowsError
from tripmill.operators import cleaning, statistics
from tripmill.operators.cleaning import CleaningConfig, clean_trips
from tripmill.operators.features import enrich_trips, filter_valid_trips
from tripmill.operators.keys import PAYMENT, TIME
from tripmill.operators.rules import Limits
from tripmill.operators.star import StarLayout, attach_known_keys, build_star
from tripmill.quality.screening import download_funnel, quarantine
from tripmill.schema import COORDINATES, DROPOFF, FEATURES, PICKUP

BOUNDING_BOX_CORNERS = dict(zip(COORDINATES, ["40.4", "-74.3", "41.0", "-73.5"]))
# Each entry is (overrides to a valid trip, first failed rule). The malformed values are synthetic.
BOUNDARY_ROWS = [
    ({}, None),
    ({"fare_amount": "0"}, "fare"),
    ({"fare_amount": "500"}, None),
    ({"fare_amount": "500.01"}, "fare"),
    ({"fare_amount": "abc", PICKUP: "junk"}, "fare"),
    ({"fare_amount": None}, "fare"),
    ({"trip_distance": "0"}, "distance"),
    ({"trip_distance": "100", DROPOFF: "2019-01-07 09:15:00"}, None),
    ({"trip_distance": "100.01", DROPOFF: "2019-01-07 10:00:00"}, "distance"),
    (BOUNDING_BOX_CORNERS, None),
    ({"dropoff_latitude": "41.01"}, "coordinates"),
    ({"pickup_latitude": ""}, "coordinates"),
    ({PICKUP: None}, "required"),
    ({DROPOFF: "junk"}, "times"),
    ({DROPOFF: "2019-01-07 08:00:00"}, "plausible"),
    ({DROPOFF: "2019-01-07 07:50:00"}, "plausible"),
    ({DROPOFF: "2019-01-07 08:00:59", "trip_distance": "0.5"}, "plausible"),
    ({DROPOFF: "2019-01-07 08:01:00", "trip_distance": "0.5"}, None),
    ({"trip_distance": "40.5"}, "plausible"),
    (
        {
            PICKUP: "01/12/2019 11:50:00 PM",
            DROPOFF: "2019-01-13T00:20:00.000",
            "payment_type": "2",
        },
        None,
    ),
    ({"passenger_count": None, "payment_type": None}, None),
    (
        {
            PICKUP: "2019-03-10 02:30:00",
            DROPOFF: "2019-03-10 03:10:00",
            "passenger_count": "0",
        },
        None,
    ),
]
EXPECTED_OUTCOMES = {
    row_id: outcome for row_id, (_, outcome) in enumerate(BOUNDARY_ROWS, 1)
}
VALID_ROW_IDS = [
    row_id for row_id, outcome in EXPECTED_OUTCOMES.items() if outcome is None
]


@pytest.fixture
def raw(spark):
    rows = [
        make_raw_trip(row_id, **overrides)
        for row_id, (overrides, _) in enumerate(BOUNDARY_ROWS, 1)
    ]
    return frame(spark, "raw_trips", rows).repartition(3)


@pytest.fixture
def transformed(raw):
    return enrich_trips(clean_trips(raw))


def test_stages_keep_valid_rows_and_report_removal_counts(raw, report):
    materialized = report.store(
        "transformed", enrich_trips(clean_trips(raw, report=report), report=report)
    )
    assert column(materialized.frame) == VALID_ROW_IDS
    metrics = report.sections["transforming"] | report.sections["cleaning"]
    for rule in set(EXPECTED_OUTCOMES.values()) - {None}:
        assert metrics[f"removed_by_{rule}"] == list(EXPECTED_OUTCOMES.values()).count(
            rule
        )
    assert (metrics["initial_rows"], metrics["final_rows"], metrics["removed_pct"]) == (
        22,
        13,
        40.9,
    )


def test_each_row_is_accepted_or_quarantined_with_reason(raw, folder):
    rejected_df, accepted_df = quarantine(raw, folder)
    assert (
        dict(collect_sorted_tuples(rejected_df, "trip_seq", "first_rule"))
        | dict.fromkeys(column(accepted_df))
        == EXPECTED_OUTCOMES
    )
    assert collect_sorted_tuples(
        rejected_df.select(raw.columns).union(accepted_df)
    ) == collect_sorted_tuples(raw)
    assert (
        dict(collect_sorted_tuples(rejected_df, "trip_seq", "failed_rules"))[5]
        == "fare,times,plausible"
    )
    assert collect_sorted_tuples(
        download_funnel(raw), "rule_name", "removed"
    ) == collect_sorted_tuples(rejected_df.groupBy("first_rule").count())


def test_features_use_wall_clock_time(transformed):
    features = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(transformed, "trip_seq", *FEATURES)
    }
    assert features[1] == (30, 10, 4, 8, 0, False)
    assert features[8][1] == 80
    assert features[20] == (30, 10, 4, 23, 5, True)
    assert features[22] == (40, 7.5, 4, 2, 6, True)


def test_cleaning_is_idempotent(raw):
    assert collect_sorted_tuples(
        clean_trips(clean_trips(raw))
    ) == collect_sorted_tuples(clean_trips(raw))


def test_nan_is_treated_as_null(spark):
    rows = [
        make_trip(1, fare_amount=math.nan),
        make_trip(2, trip_distance=math.nan),
        make_trip(3, tip_amount=math.nan),
    ]
    assert collect_sorted_tuples(
        clean_trips(frame(spark, "trips", rows)), "trip_seq", "tip_amount"
    ) == [(3, None)]


def test_strict_pickup_parsing_raises_only_for_otherwise_valid_rows(spark, raw):
    strict_config = CleaningConfig(junk_pickup="fail")
    assert column(enrich_trips(clean_trips(raw, strict_config))) == VALID_ROW_IDS
    with pytest.raises(SparkRuntimeException, match="meter off"):
        clean_trips(
            frame(spark, "raw_trips", [make_raw_trip(1, **{PICKUP: "meter off"})]),
            strict_config,
        ).count()


def test_bounding_box_is_skipped_with_warning_when_coordinate_column_is_missing(
    raw, caplog
):
    assert {11, 12} <= set(column(clean_trips(raw.drop("dropoff_longitude"))))
    assert "dropoff_longitude" in caplog.text


def test_pickup_bounding_box_requires_pickup_columns_and_ignores_dropoff(raw):
    assert {11, 12} & set(column(clean_trips(raw, CleaningConfig(box="pickup")))) == {
        11
    }
    with pytest.raises(MissingColumnError):
        cleaning.filter_pickup_box(raw.drop("pickup_latitude"))


def test_limits_and_extra_rules_are_configurable(raw):
    config = CleaningConfig(
        Limits(max_fare=100, max_mph=81),
        extra_rules={"occupied": "passenger_count > 0"},
    )
    assert column(enrich_trips(clean_trips(raw, config), config)) == [
        1,
        8,
        10,
        18,
        19,
        20,
    ]


def test_min_row_count_is_inclusive(spark):
    assert cleaning.require_min_rows(spark.range(1000)).count() == 1000
    with pytest.raises(TooFewRowsError, match="999"):
        cleaning.require_min_rows(spark.range(999))


@pytest.mark.parametrize(
    ("layout", "time_ids", "payment_ids"),
    [
        (StarLayout(), [0, 1, 2], [0, 1, 2]),
        (StarLayout(first_id=1, payment_ids="positional"), [1, 2, 3], [1, 6, 7]),
        (StarLayout(time_ids="positional"), [0, 5, 7], [0, 1, 2]),
    ],
)
def test_surrogate_keys_follow_first_occurrence_order(
    transformed, layout, time_ids, payment_ids
):
    star = build_star(transformed, layout=layout, carried=["trip_seq"])
    slots = [(8, 0, False), (23, 5, True), (2, 6, True)]
    assert collect_sorted_tuples(star.dimensions[TIME].frame) == [
        (key, *slot) for key, slot in zip(time_ids, slots)
    ]
    assert collect_sorted_tuples(star.dimensions[PAYMENT].frame) == list(
        zip(payment_ids, [1, 2, None])
    )
    key_columns = ("trip_seq", *TIME.member, "payment_type")
    assert collect_sorted_tuples(
        star.resolved_facts(), *key_columns
    ) == collect_sorted_tuples(transformed, *key_columns)


def test_positional_ids_support_multiple_order_columns(transformed, any_size):
    paged_df = transformed.selectExpr(
        "*", "5000 * (trip_seq DIV 4) AS page_no", "trip_seq % 4 AS line_no"
    )
    star = build_star(
        paged_df, ["page_no", "line_no"], StarLayout(time_ids="positional")
    )
    assert column(star.dimensions[TIME].frame, "time_id") == [0, 5, 7]


def test_missing_payment_column_defaults_to_unknown_member(transformed):
    star = build_star(transformed.drop("payment_type"))
    assert collect_sorted_tuples(star.dimensions[PAYMENT].frame) == [(1, "unknown")]
    assert column(star.facts, "payment_id") == [1] * len(VALID_ROW_IDS)


def test_trips_without_dimension_match_are_dropped_and_reported(
    spark, transformed, report
):
    dimensions = {
        TIME: frame(
            spark,
            "known_time_slots",
            [(9, 8, 0, False), (4, 8, 0, False), (5, 23, 5, True)],
        ),
        PAYMENT: frame(spark, "known_payment_types", [(3, None), (7, 2)]),
    }
    facts_df = report.store(
        "facts", attach_known_keys(transformed, dimensions, report)
    ).frame
    assert collect_sorted_tuples(facts_df, "trip_seq", "time_id", "payment_id") == [
        (20, 5, 7),
        (21, 4, 3),
    ]
    assert report.sections["keying"] == {
        "trips": 8,
        "without_time_id": 1,
        "without_payment_id": 6,
        "left_out": 6,
    }


def test_quartiles_are_interpolated_and_single_trip_stddev_is_null(spark):
    trips_df = filter_valid_trips(
        frame(spark, "trips", [make_trip(n, minutes=10 * n) for n in (1, 2, 3, 4)])
    )
    stats_df = statistics.describe_features(trips_df, ["trip_duration_minutes"])
    assert collect_sorted_tuples(stats_df, "trip_count", "p25", "p50", "p75") == [
        (4, 17.5, 25, 32.5)
    ]
    single_trip_stats_df = statistics.describe_features(
        trips_df.filter("trip_seq = 1"), ["speed_mph"]
    )
    assert collect_sorted_tuples(single_trip_stats_df) == [
        ("speed_mph", 1, 30, None, 30, 30, 30, 30, 30)
    ]


def test_removed_percentage_rounds_half_up(spark):
    stages = {"first": {"rule": "id >= 23"}, "second": {"rule": "id < 0"}}
    summary_df = statistics.removal_summary(spark.range(2000), stages)
    assert collect_sorted_tuples(summary_df, "stage", "removed_pct") == [
        ("first", 1.2),
        ("second", 100),
        ("total", 100),
    ]
