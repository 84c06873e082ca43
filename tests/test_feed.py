"""Tests for feed requests, retries and page parsing. All URLs and responses are synthetic."""

import http.client
import io
import re
from types import SimpleNamespace

import pytest

from tests.support import frame, collect_sorted_tuples
from tripmill.errors import DownloadError, SettingsError
from tripmill.sources import feed, queries
from tripmill.sources.feed import Feed, RetryPolicy
from tripmill.sources.web import build_range_request, url_request

STATUS_HISTORIES = {
    1: [200, 200],
    2: [None, None, 200],
    3: [None, None, None, 200],
    4: [503, 200],
    5: [404] * 5,
}


def make_recorded_pages(spark):
    responses = [
        (page_no, attempt, status, status and f"fare_amount\n{page_no}.{attempt}")
        for page_no, statuses in STATUS_HISTORIES.items()
        for attempt, status in enumerate(statuses, 1)
    ]
    return frame(spark, "feed_pages", responses)


def make_scripted_request():
    pending_statuses = {
        f"feed://{page_no}": list(statuses)
        for page_no, statuses in STATUS_HISTORIES.items()
    }
    return lambda url: [(pending_statuses[url].pop(0), url)]


@pytest.mark.parametrize(
    ("policy", "requests"),
    [
        (RetryPolicy("connection", 3), [1, 3, 3, 1, 1]),
        (RetryPolicy("any", 3), [1, 3, 3, 2, 3]),
        (RetryPolicy("any", 5), [1, 3, 4, 2, 5]),
    ],
)
def test_live_and_recorded_feeds_make_the_same_requests(spark, policy, requests):
    live_df = feed.fetch_responses(
        spark, Feed("feed://{page}", policy), range(1, 6), make_scripted_request()
    )
    assert collect_sorted_tuples(live_df.groupBy("page_no").count()) == list(
        enumerate(requests, 1)
    )
    columns = ("page_no", "attempt", "http_status")
    assert collect_sorted_tuples(
        feed.replay_requests(make_recorded_pages(spark), [policy]), *columns
    ) == collect_sorted_tuples(live_df, *columns)


def test_only_responses_within_retry_policy_produce_rows(spark, report, any_size):
    pages = feed.downloaded_pages(make_recorded_pages(spark), RetryPolicy(), report)
    assert collect_sorted_tuples(feed.parse_pages(pages, ["fare_amount"])) == [
        (1, 2, "1.1"),
        (2, 2, "2.3"),
    ]
    assert collect_sorted_tuples(report.folder.read("failed_pages")) == [
        (3, 3, None),
        (4, 1, 503),
        (5, 1, 404),
    ]
    assert collect_sorted_tuples(
        report.folder.read("failed_attempts").filter("page_no = 2")
    ) == [(2, 1, None), (2, 2, None)]


def test_every_failed_attempt_is_reported(spark, report):
    feed.compare_policies(make_recorded_pages(spark), [RetryPolicy("any", 2)], report)
    failed_attempts = collect_sorted_tuples(
        report.folder.read("failed_attempts"), "page_no", "request_no"
    )
    assert failed_attempts == [(2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (5, 1), (5, 2)]


def test_pages_are_fetched_by_url_up_to_the_row_cap(spark, report, tmp_path):
    (tmp_path / "0-2.csv").write_text("x,fare_amount\n\n1, 7 \n1,2,3\n2,NA\n")
    (tmp_path / "4-1.csv").write_text('fare_amount\n"8,5"')
    live_feed = Feed(tmp_path.as_uri() + "/{offset}-{limit}.csv", rows=5, page_size=2)
    df = feed.read_paged_feed(spark, live_feed, report, ["fare_amount"])
    assert collect_sorted_tuples(df) == [(1, 3, " 7 "), (1, 5, None), (3, 2, "8,5")]
    assert collect_sorted_tuples(report.folder.read("failed_pages")) == [(2, 1, 404)]
    assert report.sections["download"] == {
        "pages": 3,
        "row_cap": 5,
        "stopped_by_cap": True,
    }


def test_reads_all_pages_by_default(spark, report, tmp_path):
    for page in range(1, 9):
        (tmp_path / f"{page}.csv").write_text("fare_amount" + "\n7" * 1000)
    assert (
        feed.read_paged_feed(
            spark, Feed(tmp_path.as_uri() + "/{page}.csv"), report
        ).count()
        == 8000
    )
    assert report.sections["download"] == {
        "pages": 8,
        "row_cap": None,
        "stopped_by_cap": False,
    }
    assert report.sections["failed_pages"]["count"] == 0


def test_pagination_continues_past_intermittent_failed_and_empty_pages(spark, report):
    def request(url):
        page = int(url.removeprefix("feed://"))
        body = "n\r\n" if page in (17, 18) or page > 20 else "n\n1"
        yield (503, "busy") if page in (3, 4, 5, 6, 20) else (200, body)

    unbounded_feed = Feed(
        "feed://{page}", lookahead=3, connections=2, end_on_empty=True
    )
    responses = feed.read_responses(spark, unbounded_feed, report, request)
    assert collect_sorted_tuples(responses, "page_no") == [
        (page,) for page in range(1, 21)
    ]
    assert report.sections["download"]["ended_on_empty"]


def test_only_missing_pages_end_pagination_by_default(spark, report, tmp_path):
    for page in range(1, 71):
        (tmp_path / f"{page}.csv").write_text("fare_amount\n" + "7" * (page in (1, 70)))
    df = feed.read_paged_feed(spark, Feed(tmp_path.as_uri() + "/{page}.csv"), report)
    assert collect_sorted_tuples(df, "page_no") == [(1,), (70,)]


def test_unbounded_empty_pages_raise_download_error(spark, report):
    unbounded_feed = Feed(
        "feed://{page}", lookahead=2, max_barren_pages=4, connections=2
    )
    with pytest.raises(DownloadError, match="end_on_empty"):
        feed.read_responses(spark, unbounded_feed, report, lambda url: [(200, "n\n")])


def test_service_outage_is_not_treated_as_end_of_feed(spark, report):
    unreachable_feed = Feed(
        "feed://{page}", lookahead=2, max_barren_pages=4, connections=2
    )
    with pytest.raises(DownloadError, match="has not ended"):
        feed.read_responses(spark, unreachable_feed, report, lambda url: [(None, None)])


def test_unpaged_url_is_fetched_once(spark, report):
    unpaged_feed = Feed("https://example.org/trips.csv?$limit={limit}", rows=5000)
    responses = feed.read_responses(
        spark, unpaged_feed, report, lambda url: [(200, url)]
    )
    assert unpaged_feed.is_live and collect_sorted_tuples(responses) == [
        (1, 1, 200, "https://example.org/trips.csv?$limit=5000")
    ]


def receive_chunks(monkeypatch, body, part_bytes, bytes_sent=None):
    """Read an in-memory response through ``http.client``, truncating its body to ``bytes_sent`` bytes."""
    stream = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body[:bytes_sent]
    )
    response = http.client.HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
    response.begin()
    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: response)
    return list(url_request(1, part_bytes)("https://example.org/trips.csv"))


def test_response_is_chunked_at_line_boundaries_with_header_repeated(monkeypatch):
    body = "a,b\r\n1,é\n2,ééé\n3,x".encode()
    chunks = ["a,b\r\n1,é\n", "a,b\r\n2,ééé\n", "a,b\r\n3,x"]
    assert receive_chunks(monkeypatch, body, 7) == [(200, chunk) for chunk in chunks]
    assert receive_chunks(monkeypatch, body, None) == [(200, body.decode())]
    assert receive_chunks(monkeypatch, b"", 7) == [(200, "")]


@pytest.mark.parametrize("part_bytes", [None, 4, 5])
def test_truncated_response_yields_only_complete_chunks_then_a_failure(
    monkeypatch, part_bytes
):
    body = b"n\n" + b"".join(b"%d\n" % number for number in range(12))
    all_chunks = receive_chunks(monkeypatch, body, part_bytes)
    for bytes_sent in range(len(body)):
        *received, last = receive_chunks(monkeypatch, body, part_bytes, bytes_sent)
        assert received == all_chunks[: len(received)] and last == (None, None)


def mock_file_server(monkeypatch, body, ranges="bytes", changed_from=None):
    """Serve ``body`` from memory. Ranges starting at or after ``changed_from`` get different content and a new ETag."""

    def mock_urlopen(request, timeout):
        range_header = None if isinstance(request, str) else request.get_header("Range")
        status, payload, headers = 200, body, {"Accept-Ranges": ranges, "ETag": '"1"'}
        if range_header:
            start, end = map(int, re.findall(r"\d+", range_header))
            status, payload, headers["Content-Range"] = (
                206,
                body[start : end + 1],
                f"bytes {start}-{end}/{len(body)}",
            )
            if changed_from is not None and start >= changed_from:
                payload, headers["ETag"] = payload[::-1], '"2"'
        raw_headers = "".join(
            f"{name}: {value}\r\n"
            for name, value in (headers | {"Content-Length": len(payload)}).items()
        )
        stream = io.BytesIO(
            f"HTTP/1.1 {status} OK\r\n{raw_headers}\r\n".encode() + payload
        )
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: stream)
        )
        response.begin()
        return response

    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)


@pytest.mark.parametrize("ending", ["", "\n"])
def test_byte_ranges_return_each_line_exactly_once_for_any_chunk_size(
    monkeypatch, ending
):
    lines = f"1,é\n\n2,{'é' * 30}\r\n3,x\n4,y{ending}"
    mock_file_server(monkeypatch, f"a,b\r\n{lines}".encode())
    for part_bytes in range(6, 80):
        num_chunks, request = build_range_request(
            "https://example.org/trips.csv", 1, part_bytes
        )
        chunks = [
            body
            for chunk_no in range(1, num_chunks + 1)
            for _, body in request(str(chunk_no))
        ]
        assert {chunk[:5] for chunk in chunks} == {"a,b\r\n"} and "".join(
            chunk[5:] for chunk in chunks
        ) == lines


@pytest.mark.parametrize(
    ("service", "tasks"), [({}, 4), ({"ranges": "none"}, 1), ({"changed_from": 300}, 1)]
)
def test_file_is_fetched_in_parallel_when_range_requests_succeed(
    spark, report, monkeypatch, service, tasks
):
    mock_file_server(
        monkeypatch,
        b"fare_amount\n" + b"".join(b"%03d\n" % number for number in range(200)),
        **service,
    )
    monkeypatch.setattr(feed, "_UNPAGED_PART_BYTES", 50)
    all_chunks = list(url_request(1, 50)("https://example.org/trips.csv"))
    monkeypatch.setattr(feed, "url_request", lambda *args: lambda url: all_chunks)
    responses = feed.read_responses(
        spark, Feed("https://example.org/trips.csv", connections=4), report
    )
    df = feed.parse_pages(
        feed.downloaded_pages(responses, RetryPolicy()), ["fare_amount"]
    )
    assert [int(fare) for _, _, fare in sorted(df.collect())] == list(range(200))
    assert len(responses.inputFiles()) == tasks
    assert ("failed_ranges" in report.sections) == ("changed_from" in service)


def make_interrupted_request(*chunks_per_attempt):
    pending_counts = list(chunks_per_attempt)
    chunks = [(200, f"fare_amount\n{number}") for number in range(4)]

    def request(url):
        num_sent = pending_counts.pop(0)
        return chunks if num_sent == len(chunks) else [*chunks[:num_sent], (None, None)]

    return request


def test_resumed_download_does_not_drop_or_duplicate_rows(spark, report):
    responses = feed.read_responses(
        spark,
        Feed("https://example.org/trips.csv"),
        report,
        make_interrupted_request(2, 1, 4),
    )
    df = feed.parse_pages(
        feed.downloaded_pages(responses, RetryPolicy(), report), ["fare_amount"]
    )
    assert collect_sorted_tuples(df, "page_no", "fare_amount") == [
        (1, "0"),
        (2, "1"),
        (3, "2"),
        (4, "3"),
    ]
    assert collect_sorted_tuples(report.folder.read("failed_attempts")) == [
        (3, 1, None),
        (3, 2, None),
    ]


def test_partial_download_raises_download_error(spark, report):
    with pytest.raises(DownloadError, match="broke off after page 3"):
        feed.read_responses(
            spark,
            Feed("https://example.org/trips.csv"),
            report,
            make_interrupted_request(2, 3, 0),
        )


def test_failed_page_raises_when_configured_to_fail(spark, report, tmp_path):
    (tmp_path / "6.csv").write_text("fare_amount\n7")
    with pytest.raises(DownloadError, match="5 of the feed's pages"):
        feed.read_paged_feed(
            spark,
            Feed(tmp_path.as_uri() + "/{page}.csv", on_failed_page="fail"),
            report,
        )


def test_policy_comparison_fetches_session_feed_with_most_permissive_policy(
    spark, tmp_path, configure
):
    for page in (1, 3):
        (tmp_path / f"{page}.csv").write_text("n\n1")
    settings = {
        "address": tmp_path.as_uri() + "/{page}.csv",
        "policies": "connection_4,any_2",
        "timeoutSeconds": 7,
    }
    configure(
        {f"spark.tripmill.feed.{name}": value for name, value in settings.items()}
    )
    source, _ = feed.feed_from_session(spark, "unused", "any_1")
    assert (source.retry, source.timeout_seconds) == (RetryPolicy("any", 4), 7)
    failed_df = queries.fetch_feed_pages(spark, "unused").filter("NOT succeeded")
    assert collect_sorted_tuples(failed_df, "page_no", "policy", "requests") == [
        (2, "any_2", 2),
        (2, "connection_4", 1),
    ]


@pytest.mark.parametrize(
    "failed_pages", [0, 5], ids=["in the first pages", "beyond them"]
)
def test_read_first_feed_rows_skips_leading_failed_pages(spark, failed_pages):
    responses = [
        (n, 1, 404 if n < failed_pages else 200, "fare_amount" + "\n7" * 10)
        for n in range(20)
    ]
    df = feed.read_first_feed_rows(
        frame(spark, "feed_pages", responses), RetryPolicy(), 24
    )
    expected = [(n + 1, failed_pages + n // 10, n % 10 + 2) for n in range(24)]
    assert collect_sorted_tuples(df, "row_no", "page_no", "line_no") == expected


def test_retry_policy_requires_at_least_one_attempt():
    with pytest.raises(SettingsError):
        RetryPolicy(attempts=0)
