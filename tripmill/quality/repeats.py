"""Detect and reconcile duplicate rows and fare reversals."""

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date, minutes_between
from tripmill.functions.expressions import all_of, named
from tripmill.operators.features import with_features
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.operators.parsing import nan_to_null
from tripmill.operators.rules import DEFAULT_LIMITS, Limits, all_rules
from tripmill.schema import PICKUP, ROUTE, TIMES
from tripmill.storage.workspace import checkpoint

_DELIVERY_COLUMNS = ("trip_seq", "received_at")
_TRIP_MATCH_KEYS = ("vendorid", *TIMES, *ROUTE)


def content_columns(trips: DataFrame) -> list[str]:
    """Return the deduplication key: all columns except the delivery metadata."""
    return [name for name in trips.columns if name not in _DELIVERY_COLUMNS]


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips. Null and NaN are treated as equal."""
    aggs = {
        "first_trip_seq": "min(trip_seq)",
        "last_trip_seq": "max(trip_seq)",
        "copies": "count(*)",
        "first_received_at": "min(received_at)",
        "last_received_at": "max(received_at)",
    }
    groups = nan_to_null(trips).groupBy(*content_columns(trips)).agg(*named(**aggs))
    return groups.filter("copies > 1").selectExpr(*aggs)


def match_reversals(trips: DataFrame) -> DataFrame:
    """Return each negative fare with the charge it reverses, if any.

    Rows match on amount, vendor, timestamps and zones; rows with a null pickup time never match.
    Within a group, the k-th reversal is paired with the k-th charge by row number, which avoids
    a quadratic self-join on large groups.
    """
    match_keys = ("amount", *_TRIP_MATCH_KEYS)
    transactions = trips.filter(
        f"fare_amount < 0 OR (fare_amount > 0 AND NOT isnan(fare_amount) AND {PICKUP} IS NOT NULL)"
    ).selectExpr(
        *_DELIVERY_COLUMNS,
        *_TRIP_MATCH_KEYS,
        "abs(fare_amount) AS amount",
        "fare_amount < 0 AS is_reversal",
    )
    reversal_keys = checkpoint(
        transactions.filter("is_reversal").select(*match_keys).distinct()
    )
    candidates = checkpoint(
        join_lookup(transactions, reversal_keys, match_keys, "semi")
    )
    pair_aggs = named(
        reversal_trip_seq="max(if(is_reversal, trip_seq, NULL))",
        reversed_at="max(if(is_reversal, received_at, NULL))",
        charge_trip_seq="max(if(is_reversal, NULL, trip_seq))",
        charged_at="max(if(is_reversal, NULL, received_at))",
    )
    delay = minutes_between("charged_at", "reversed_at")
    return (
        with_row_number(candidates, [*match_keys, "is_reversal"], ["trip_seq"], "turn")
        .groupBy(*match_keys, "turn")
        .agg(*pair_aggs)
        .filter("reversal_trip_seq IS NOT NULL")
        .selectExpr(
            "reversal_trip_seq",
            "amount",
            "charge_trip_seq",
            f"{delay} AS delay_minutes",
        )
    )


def reconcile_fares(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Reconcile loaded fares to net fares for each pickup date.

    A load counts every duplicate of a valid trip, and drops reversals while keeping their charges. Here both
    charges and reversals are deduplicated, and then each reversal cancels one matching valid charge.
    """
    is_valid = all_of(all_rules(limits).values())
    deduped_df = (
        nan_to_null(trips)
        .groupBy(*content_columns(trips))
        .agg(*named(copies="count(*)"))
    )
    count_aggs = named(
        loaded=f"sum(if({is_valid}, copies, 0))",
        charges=f"count_if({is_valid})",
        reversals="count_if(fare_amount < 0)",
    )
    counts_df = (
        with_features(deduped_df)
        .groupBy(*_TRIP_MATCH_KEYS, *named(amount="abs(fare_amount)"))
        .agg(*count_aggs)
    )
    reconciliation_aggs = named(
        loaded_trips="sum(loaded)",
        loaded_fares="sum(amount * loaded)",
        repeated_fares="sum(amount * (loaded - charges))",
        reversed_fares="sum(amount * least(charges, reversals))",
        net_trips="sum(greatest(charges - reversals, 0))",
        net_fares="sum(amount * greatest(charges - reversals, 0))",
    )
    return (
        counts_df.filter("loaded > 0")
        .groupBy(*named(pickup_date=to_date(PICKUP)))
        .agg(*reconciliation_aggs)
    )


def page_overlaps(feed_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the rows in each non-empty page that duplicate rows of the previous page in ``pages``.

    Pages overlap when the source table changes during a download and row offsets shift. Rows are
    compared as strings, and each row of the earlier page matches at most one row of the later page.
    Page numbers may have gaps; a failed or empty page still counts as the next page's predecessor.
    """
    content_cols = [
        name for name in feed_rows.columns if name not in ("page_no", "line_no")
    ]
    page_ranks = checkpoint(
        with_row_number(
            checkpoint(pages.select("page_no").distinct()), [], ["page_no"], "place"
        )
    )
    return (
        join_lookup(feed_rows, page_ranks, ["page_no"], may_be_hot=False)
        .selectExpr(
            *content_cols,
            "page_no",
            "posexplode(array(place, place + 1)) AS (pages_back, place)",
        )
        .groupBy("place", *content_cols)
        .agg(
            *named(
                page_no="max(page_no)",
                here="count_if(pages_back = 0)",
                before="count_if(pages_back = 1)",
            )
        )
        .groupBy("place")
        .agg(
            *named(
                page_no="max(page_no)",
                data_rows="sum(here)",
                repeated_rows="sum(least(here, before))",
            )
        )
        .filter("data_rows > 0")
        .drop("place")
    )
