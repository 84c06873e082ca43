"""Recover rejected raw rows whose errors can all be repaired unambiguously."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import literal, with_columns_once
from tripmill.operators.features import filter_valid_trips
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import BOTH_ENDS, DEFAULT_LIMITS, Limits
from tripmill.schema import DROPOFF_POINT, PICKUP_POINT

# Integer part and optional fraction. A comma before three digits may be a thousands separator, so it is not matched.
_AMOUNT_PATTERN = r"(\d+)(?:\.(\d+)|,(\d\d?))?"
_FORMATTED_AMOUNT_PATTERNS = {
    "fare_amount": rf"^(?=.*[$,]) *\$? ?{_AMOUNT_PATTERN} *\z",
    "trip_distance": rf"^(?=.*[m,]) *{_AMOUNT_PATTERN}(?: ?mi(?:les?)?)? *\z",
}
_POINTS = {"pickup_point": PICKUP_POINT, "dropoff_point": DROPOFF_POINT}


def repair_trips(raw_df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the rows that pass validation only after repair, cast to their target types.

    Handles amounts with a dollar sign, unit suffix or decimal comma, and swapped latitude and
    longitude. No values are guessed or imputed. ``repairs`` lists the repaired fields.
    """
    repair_flags = {
        f"_{name}": f"{name} RLIKE {literal(pattern)}"
        for name, pattern in _FORMATTED_AMOUNT_PATTERNS.items()
    }
    normalized_amounts = {
        name: f"regexp_replace({name}, {literal(pattern)}, '$1.$2$3')"
        for name, pattern in _FORMATTED_AMOUNT_PATTERNS.items()
    }
    df = cast_fields(with_columns_once(raw_df, repair_flags | normalized_amounts))
    for name, (latitude, longitude) in _POINTS.items():
        is_swapped = f"{limits.in_box((longitude, latitude))} AND NOT ({limits.in_box((latitude, longitude))})"
        corrected_coords = {
            a: f"if({is_swapped}, {b}, {a})"
            for a, b in ((latitude, longitude), (longitude, latitude))
        }
        df = with_columns_once(df, {f"_{name}": is_swapped, **corrected_coords})
    repairs = ", ".join(
        f"if(_{name}, '{name}', NULL)"
        for name in (*_FORMATTED_AMOUNT_PATTERNS, *_POINTS)
    )
    repaired_df = df.selectExpr(
        *raw_df.columns, f"concat_ws(',', {repairs}) AS repairs"
    ).filter("repairs <> ''")
    return filter_valid_trips(repaired_df, limits, BOTH_ENDS).select(
        *repaired_df.columns
    )
