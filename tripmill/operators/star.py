"""Star schema with time and payment dimensions and one fact row per trip."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.errors import require_choice
from tripmill.functions.expressions import named
from tripmill.operators import keys
from tripmill.operators.cleaning import require_columns
from tripmill.operators.joins import join_lookup
from tripmill.operators.keys import PAYMENT, TIME, Dimension
from tripmill.schema import MEASURES, TIME_SLOT
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame

FACT_TABLE = "fact_trips"
FACT_KEYS = (TIME.id, PAYMENT.id)
MEMBER_COLUMNS = (*TIME.member, *PAYMENT.member)

Dimensions = Mapping[Dimension, MaterializedDataFrame]


@dataclass(frozen=True)
class StarLayout:
    """Configuration for surrogate key assignment and the fact table layout.

    ``dense`` keys are consecutive in first-seen order; ``positional`` keys are the position of the
    member's first trip, and so have gaps. ``keyed`` facts hold foreign keys to the dimensions;
    ``flat`` facts are denormalized and store the pickup hour and payment type directly.
    """

    first_id: int = 0
    time_ids: str = "dense"
    payment_ids: str = "dense"
    facts: str = "keyed"

    def __post_init__(self) -> None:
        require_choice("time_ids", self.time_ids, ("dense", "positional"))
        require_choice("payment_ids", self.payment_ids, ("dense", "positional"))
        require_choice("facts", self.facts, ("keyed", "flat"))


DEFAULT_LAYOUT = StarLayout()


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions, with their row count bounds. Flat facts have no keys to resolve."""

    dimensions: Dimensions
    facts: DataFrame

    def resolved_facts(self) -> DataFrame:
        """Return the facts joined to their dimension attributes."""
        return self._resolve(self.facts)

    def summary(self, *group_cols: str) -> DataFrame:
        """Total trips, fares and miles by ``group_cols`` and both keys, then join the dimension attributes."""
        agg_exprs = {
            "trip_count": "count(*)",
            "fare_sum": "sum(fare_amount)",
            "distance_sum": "sum(trip_distance)",
        }
        totals = self.facts.groupBy(*group_cols, *FACT_KEYS).agg(*named(**agg_exprs))
        return self._resolve(totals).selectExpr(
            *group_cols, *FACT_KEYS, *MEMBER_COLUMNS, *agg_exprs
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        for dimension, dim_table in self.dimensions.items():
            df = join_lookup(df, dim_table, [dimension.id], "left")
        return df


def build_star(
    trips: DataFrame,
    order: Sequence[str] = ("trip_seq",),
    layout: StarLayout = DEFAULT_LAYOUT,
    carried: Sequence[str] = (),
) -> Star:
    """Build a star schema from enriched trips, passing the ``carried`` columns through to the fact table."""
    dimensions = build_dimensions(
        require_columns(trips, (*MEASURES, *TIME_SLOT)), order, layout
    )
    if layout.facts == "flat":
        return Star(dimensions, project_flat_fact(trips, carried))
    return Star(dimensions, project_fact(attach_keys(trips, dimensions), carried))


def build_dimensions(
    trips: DataFrame,
    order: Sequence[str] = ("trip_seq",),
    layout: StarLayout = DEFAULT_LAYOUT,
) -> Dimensions:
    """Build both dimensions. Without a ``payment_type`` column, the only payment member is (1, 'unknown')."""
    occurrences = keys.aggregate_member_occurrences(
        _with_default_payment_type(trips), order
    )

    def build_dimension(
        dimension: Dimension, key_strategy: str
    ) -> MaterializedDataFrame:
        if key_strategy == "dense":
            dim_table = keys.dense_surrogate_keys(
                occurrences, dimension, layout.first_id
            )
        else:
            dim_table = keys.positional_surrogate_keys(
                trips, occurrences, dimension, order, layout.first_id
            )
        return MaterializedDataFrame(dim_table, occurrences.row_count)

    if "payment_type" in trips.columns:
        payment_dim = build_dimension(PAYMENT, layout.payment_ids)
    else:
        payment_dim = MaterializedDataFrame(
            _with_default_payment_type(
                trips.sparkSession.range(1, 2, 1, 1).toDF(PAYMENT.id)
            ),
            1,
        )
    return {TIME: build_dimension(TIME, layout.time_ids), PAYMENT: payment_dim}


def attach_keys(
    trips: DataFrame, dimensions: Dimensions, how: str = "left"
) -> DataFrame:
    """Look up each trip's surrogate keys in the dimensions. An ``inner`` join drops unmatched trips."""
    keyed_df = _with_default_payment_type(trips) if PAYMENT in dimensions else trips
    for dimension, dim_table in dimensions.items():
        keyed_df = join_lookup(keyed_df, dim_table, dimension.member, how)
    return keyed_df


def attach_known_keys(
    trips: DataFrame, existing_dims: Mapping[Dimension, DataFrame], report: Report
) -> DataFrame:
    """Look up surrogate keys in previously loaded dimensions; report and drop unmatched trips."""
    dimensions = {
        dim: keys.deduplicate_members(dim_table, dim)
        for dim, dim_table in existing_dims.items()
    }
    null_key_checks = {
        f"without_{dim.id}": f"{dim.id} IS NULL" for dim in existing_dims
    }
    is_unmatched = " OR ".join(null_key_checks.values())
    counts = {
        name: f"count_if({check})"
        for name, check in {**null_key_checks, "left_out": is_unmatched}.items()
    }
    keyed_df = report.watch(
        "keying", attach_keys(trips, dimensions), trips="count(*)", **counts
    )
    return keyed_df.filter(f"NOT ({is_unmatched})")


def project_fact(keyed_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Select the fact columns for each trip: both foreign keys and the six measures."""
    return keyed_df.selectExpr(*carried, *FACT_KEYS, *MEASURES)


def project_flat_fact(trips: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Select the denormalized fact columns for each trip: the six measures, pickup hour and payment type."""
    return _with_default_payment_type(trips).selectExpr(
        *carried, *MEASURES, "pickup_hour", "payment_type"
    )


def _with_default_payment_type(df: DataFrame) -> DataFrame:
    return (
        df
        if "payment_type" in df.columns
        else df.selectExpr("*", "'unknown' AS payment_type")
    )
