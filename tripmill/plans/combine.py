"""Build a single star schema from multiple feeds with different schemas."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmill.functions.expressions import literal
from tripmill.operators.features import filter_valid_trips
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import BOTH_ENDS, DEFAULT_LIMITS, Limits
from tripmill.operators.star import MEMBER_COLUMNS, Star, build_star
from tripmill.schema import COORDINATES, MEASURES


def build_combined_star(
    sources: Mapping[str, DataFrame], limits: Limits = DEFAULT_LIMITS
) -> Star:
    """Union the valid trips of all ``sources`` into one star schema, tagging each fact with its ``source``.

    Dimensions are shared, with keys assigned in first-seen order by source, then ``trip_seq``. The
    bounding box check applies only to sources that have coordinates.
    """
    valid_dfs = []
    for source_no, (name, df) in enumerate(sources.items()):
        points = BOTH_ENDS if set(COORDINATES) <= set(df.columns) else ()
        valid_dfs.append(
            filter_valid_trips(cast_fields(df), limits, points).selectExpr(
                f"{literal(name)} AS source",
                f"{source_no} AS source_no",
                "trip_seq",
                *MEASURES,
                *MEMBER_COLUMNS,
            )
        )
    trips = functools.reduce(lambda left, right: left.unionByName(right), valid_dfs)
    return build_star(
        trips, order=("source_no", "trip_seq"), carried=("source", "trip_seq")
    )
