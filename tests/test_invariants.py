"""Property-based tests of pipeline invariants on generated trips."""

import math
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, frame, make_trip, collect_sorted_tuples
from tripmill.operators.cleaning import CleaningConfig, clean_trips
from tripmill.operators.features import enrich_trips, filter_valid_trips, with_features
from tripmill.operators.rules import all_rules
from tripmill.operators.star import build_star
from tripmill.operators.statistics import rule_funnel
from tripmill.schema import DROPOFF, FEATURES, PICKUP

any_double = st.none() | st.floats()
rides = st.fixed_dictionaries(
    {
        "pickup": st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
        "minutes": st.floats(-2, 200) | st.sampled_from([None, 0, 1]),
        "fare_amount": st.floats(1, 500) | any_double,
        "trip_distance": st.floats(0.1, 10) | any_double,
        "payment_type": st.none() | st.integers(1, 3),
    }
)
tables = st.dictionaries(
    st.integers(-(2**63), 2**63 - 1), rides, min_size=15, max_size=40
).map(
    lambda trips_by_seq: [
        make_trip(trip_seq, **fields) for trip_seq, fields in trips_by_seq.items()
    ]
)
few_examples = settings(max_examples=6)


def is_valid(row):
    if None in (row[DROPOFF], row["fare_amount"], row["trip_distance"]):
        return False
    minutes = (row[DROPOFF] - row[PICKUP]) / timedelta(seconds=1) / 60
    in_range = 0 < row["fare_amount"] <= 500 and 0 < row["trip_distance"] <= 100
    return in_range and minutes >= 1 and row["trip_distance"] / (minutes / 60) <= 80


@few_examples
@given(rows=tables)
def test_every_row_is_either_removed_by_one_rule_or_kept(spark, rows):
    trips = frame(spark, "trips", rows)
    funnel = collect_sorted_tuples(
        rule_funnel(with_features(trips), all_rules()), "step", "removed", "remaining"
    )
    assert (
        funnel[-1][2]
        == len(rows) - sum(removed for _, removed, _ in funnel)
        == sum(map(is_valid, rows))
    )
    enriched_rows = collect_sorted_tuples(
        enrich_trips(clean_trips(trips, CleaningConfig(box="off"))),
        "trip_seq",
        *FEATURES
    )
    assert enriched_rows == collect_sorted_tuples(
        filter_valid_trips(trips), "trip_seq", *FEATURES
    )
    assert not any(math.isnan(value) for row in enriched_rows for value in row)


@few_examples
@given(rows=tables, partitions=st.integers(1, 5))
def test_one_fact_per_valid_trip_with_first_seen_ids_regardless_of_partitioning(
    spark, rows, partitions
):
    time_ids, payment_ids, expected = {}, {}, []
    for row in sorted(filter(is_valid, rows), key=lambda row: row["trip_seq"]):
        time_id = time_ids.setdefault(
            (row[PICKUP].hour, row[PICKUP].weekday()), len(time_ids)
        )
        expected.append(
            (
                row["trip_seq"],
                time_id,
                payment_ids.setdefault(row["payment_type"], len(payment_ids)),
            )
        )
    star = build_star(
        filter_valid_trips(frame(spark, "trips", rows).repartition(partitions)),
        carried=["trip_seq"],
    )
    assert_same_rows(
        collect_sorted_tuples(star.facts, "trip_seq", "time_id", "payment_id"), expected
    )
