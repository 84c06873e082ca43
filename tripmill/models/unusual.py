"""Score trips that pass validation for anomalous combinations of fare, time, distance and route.

Each trip is compared with its peer group on three metrics. Deviations are measured from the group's
median and scaled by its interquartile range (IQR), so the baseline is robust to outliers.
"""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import array, struct, with_columns
from tripmill.models.linear import LOG_MILES
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import ROUTE
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_DISTANCE_BUCKET = f"floor({LOG_MILES} * 4)"
# Maps each metric to its two peer group keys and the value to compare.
_ANOMALY_METRICS = {
    "fare": ("ratecodeid", _DISTANCE_BUCKET, "fare_per_mile"),
    "time": (
        "6 * int(is_weekend) + pickup_hour DIV 4",
        _DISTANCE_BUCKET,
        "try_divide(60, speed_mph)",
    ),
    "distance": (*ROUTE, "trip_distance"),
}
_PEER_GROUP_KEYS = ("peer_a", "peer_b")
_IQR_PER_STDDEV = 1.349
# Log-scale terms added in quadrature to the measured spread: a constant floor, and a prior for small peer groups.
_MIN_SPREAD = 0.05
_PRIOR_SPREAD = 0.5


def score_trips(trips: DataFrame, min_peers: int = 5) -> DataFrame:
    """Add a signed ``<metric>_deviation`` for fare, time and distance, and their combined ``score``.

    A metric's deviation is 0 if the trip's peer group has fewer than ``min_peers`` trips.
    """
    baselines = _fit_peer_baselines(trips, min_peers)
    for metric_index, (metric, (key_a, key_b, value)) in enumerate(
        _ANOMALY_METRICS.items()
    ):
        baseline = MaterializedDataFrame(
            baselines.frame.filter(f"aspect_no = {metric_index}").drop("aspect_no"),
            baselines.row_count,
        )
        keyed_trips = with_columns(
            trips, {"peer_a": f"bigint({key_a})", "peer_b": f"bigint({key_b})"}
        )
        deviation = {
            f"{metric}_deviation": f"coalesce((ln({value}) - usual) / spread, 0)"
        }
        trips = with_columns(
            join_lookup(keyed_trips, baseline, _PEER_GROUP_KEYS, "left"), deviation
        ).drop(*_PEER_GROUP_KEYS, "usual", "spread")
    sum_of_squares = " + ".join(
        f"pow({metric}_deviation, 2)" for metric in _ANOMALY_METRICS
    )
    return with_columns(trips, {"score": f"sqrt({sum_of_squares})"})


def rank_for_review(trips: DataFrame, min_score: float = 4) -> DataFrame:
    """Return every trip with its score, a ``reason`` naming its largest deviation, and an ``is_unusual`` flag.

    Trips scoring at least ``min_score`` are flagged and get a 1-based rank in ``place``, by descending score.
    The rest need no sorting and have a null ``place``.
    """
    reason_candidates = array(
        struct(
            size=f"abs({metric}_deviation)",
            reason=f"if({metric}_deviation > 0, '{metric}_high', '{metric}_low')",
        )
        for metric in _ANOMALY_METRICS
    )
    annotated = score_trips(trips).selectExpr(
        "trip_seq",
        "score",
        f"score >= {min_score} AS is_unusual",
        f"array_max({reason_candidates}).reason AS reason",
        *(f"{metric}_deviation" for metric in _ANOMALY_METRICS),
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        *ROUTE,
    )
    scored = checkpoint(annotated, unusual="count_if(is_unusual)")
    anomalies = MaterializedDataFrame(
        scored.frame.filter("is_unusual").selectExpr("*", "-score AS usualness"),
        scored.figures["unusual"],
    )
    ranked = with_row_number(anomalies, [], ["usualness", "trip_seq"], "place").select(
        "place", *annotated.columns
    )
    return ranked.unionByName(
        scored.frame.filter("NOT is_unusual"), allowMissingColumns=True
    )


def _fit_peer_baselines(trips: DataFrame, min_peers: int) -> MaterializedDataFrame:
    metric_structs = array(
        struct(
            aspect_no=metric_index,
            peer_a=f"bigint({key_a})",
            peer_b=f"bigint({key_b})",
            value=value,
        )
        for metric_index, (key_a, key_b, value) in enumerate(_ANOMALY_METRICS.values())
    )
    group_cols = ("aspect_no", *_PEER_GROUP_KEYS)
    metric_values = trips.selectExpr(f"inline({metric_structs})")
    quartiles = exact_quantiles(
        metric_values, group_cols, "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    robust_stddev = f"(ln(q3) - ln(q1)) / {_IQR_PER_STDDEV}"
    spread = f"sqrt(pow({robust_stddev}, 2) + pow({_MIN_SPREAD}, 2) + pow({_PRIOR_SPREAD}, 2) / value_count)"
    eligible_groups = quartiles.filter(f"value_count >= {min_peers}")
    return checkpoint(
        eligible_groups.selectExpr(
            *group_cols, "ln(q2) AS usual", f"{spread} AS spread"
        )
    )
