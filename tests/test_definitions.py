"""Test every exact query against its reference SQL on typical, edge-case and empty tables."""

import contextlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, write_tables
from tripmill.catalog import get_all_queries
from tripmill.definitions import has_plain_sql, load_plain_sql
from tripmill.errors import TooFewRowsError

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITH_MIN_ROWS = (
    "feed_to_star",
    "gps_trips_to_flat_fact",
    "ingest_feed",
    "ingest_trips",
    "open_feed_to_star",
    "require_min_rows",
    "run_from_settings",
)


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, tables, data_root, odd_dir, tmp_path_factory):
    """Run comparisons concurrently, since queries this small leave most cores idle."""
    data_dir = {"usual": str(data_root / "sf0.01"), "odd": odd_dir}.get(tables)
    data_dir = data_dir or write_tables(tmp_path_factory.mktemp("empty"))

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_plain_sql(name)
        )

    pool = ThreadPoolExecutor(8)
    futures = {}

    def get_result(name):
        for upcoming in EXACT_QUERIES[EXACT_QUERIES.index(name) :][:24]:
            if upcoming not in futures:
                futures[upcoming] = pool.submit(compare, upcoming)
        return futures[name].result()

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(tables, comparisons, name):
    should_raise = tables == "empty" and name in QUERIES_WITH_MIN_ROWS
    with pytest.raises(TooFewRowsError) if should_raise else contextlib.nullcontext():
        comparisons(name)
