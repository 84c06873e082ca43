"""Tests for parsing numbers and timestamps from strings. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import column, frame, make_raw_trip, collect_sorted_tuples
from tripmill.functions import values
from tripmill.operators.parsing import (
    coerce_numeric,
    parse_timestamps,
    cast_and_count_malformed,
    cast_fields,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(build_expr, texts):
        return dict(
            frame(spark, "text string", zip(texts))
            .selectExpr("text", build_expr("text"))
            .collect()
        )

    return evaluate


def test_parses_numbers(read):
    expected = {
        "7": 7,
        "+7.": 7,
        ".5": 0.5,
        "1.2e+01": 12,
        " -3E2  ": -300,
        "1e-400": 0,
    }
    expected |= dict.fromkeys([None, "", "NaN", "inf", "1e999", "1d", "2f", "0x1p3"])
    expected |= dict.fromkeys(["12,5", "$1", "１２", "7\n", ".", "1e"])
    assert read(values.number, expected) == expected


def test_parses_integers(read):
    expected = {
        "2": 2,
        "02": 2,
        "2.0": 2,
        "2e3": 2000,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    expected |= dict.fromkeys(["1.5", "2147483648", "1e999", "two", None])
    assert read(values.whole_number, expected) == expected


@pytest.mark.parametrize("data_type", ["double", "float", "decimal(12, 1)"])
def test_integer_cast_returns_null_for_fractional_numeric_values(spark, data_type):
    codes_df = frame(
        spark, "code double", zip([2.0, 2.9, -1.5, 3e9, float("nan"), None])
    )
    typed_df = cast_fields(
        codes_df.selectExpr(f"try_cast(code AS {data_type}) AS payment_type")
    )
    assert column(typed_df, "payment_type") == [None] * 5 + [2]


def test_null_markers_match_exactly(read):
    expected = dict.fromkeys([None, "", "  ", " NA ", *values.NULL_MARKERS], True)
    expected |= dict.fromkeys(["na", "NONE", "\t", "0", "N/A."], False)
    assert read(values.is_missing, expected) == expected


def test_parses_all_supported_timestamp_formats(read):
    expected = {
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        " 2019-01-07t08:00:01.5z ": datetime(2019, 1, 7, 8, 0, 1, 500000),
        "2019-01-07T08:00:00.000001-05:00": datetime(2019, 1, 7, 8, 0, 0, 1),
        "1/2/2019 12:05:00 AM": datetime(2019, 1, 2, 0, 5),
        "01/02/2019 12:05:00 pm": datetime(2019, 1, 2, 12, 5),
        "3/10/2019 2:30:00 AM": datetime(2019, 3, 10, 2, 30),
        "12/31/2019 11:59:59 PM": datetime(2019, 12, 31, 23, 59, 59),
        "2/29/2020 0:07": datetime(2020, 2, 29, 0, 7),
        "2/1/2020 23:07:09": datetime(2020, 2, 1, 23, 7, 9),
    }
    malformed = [
        "2019-02-30 10:15:00",
        "2019-01-07",
        "2019-01-07 08:00",
        "2019-01-07 24:00:00",
        "2019-01-07 23:59:60",
    ]
    malformed += [
        "0000-01-01 00:00:00",
        "2019-01-07 08:00:00.1234567",
        "1/2/2019 0:05:00 AM",
        "1/2/2019 1:05 PM",
    ]
    malformed += [
        "13/1/2019 1:05",
        "2/29/2019 1:05",
        "1/2/19 1:05",
        "now",
        "2019-01-07 08:00:00\n",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert read(values.wall_clock, expected) == expected


def test_parses_only_the_requested_timestamp_format(spark):
    df = frame(
        spark,
        "at string",
        [("2019-01-07 08:00:00",), ("2019-01-07T09:00:00",), ("1/7/2019 10:00",)],
    )
    for format_name, hour in (("iso_space", 8), ("iso_t", 9), ("us_24", 10)):
        assert column(parse_timestamps(df, ["at"], [format_name]), "at") == [
            None,
            None,
            datetime(2019, 1, 7, hour),
        ]


def test_strict_timestamp_parsing_allows_missing_values_and_raises_on_malformed(spark):
    assert column(
        parse_timestamps(frame(spark, "at string", [("NA",)]), ["at"], on_junk="fail"),
        "at",
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="unreadable at: meter off"):
        parse_timestamps(
            frame(spark, "at string", [("meter off",)]), ["at"], on_junk="fail"
        ).collect()


def test_casting_preserves_other_columns_and_column_order(spark):
    df = frame(
        spark,
        "`a.b` string, fare_amount string, payment_type double, `c d` string",
        [("x", "4", 2.0, "1e1")],
    )
    typed_df = coerce_numeric(cast_fields(df), ["c d"])
    assert typed_df.dtypes == [
        ("a.b", "string"),
        ("fare_amount", "double"),
        ("payment_type", "int"),
        ("c d", "double"),
    ]
    assert collect_sorted_tuples(typed_df) == [("x", 4.0, 2, 10.0)]


def test_malformed_count_excludes_missing_values(spark):
    rows = [
        make_raw_trip(1),
        make_raw_trip(
            2,
            fare_amount="abc",
            passenger_count="1.5",
            payment_type="NA",
            trip_distance=None,
        ),
    ]
    assert collect_sorted_tuples(
        cast_and_count_malformed(frame(spark, "raw_trips", rows)),
        "trip_seq",
        "junk_fields",
    ) == [(1, 0), (2, 2)]
