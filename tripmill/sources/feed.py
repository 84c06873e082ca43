"""Ingest the paginated CSV feed: fetch pages with retries and parse them into rows.

Processing is based on a response table with one row per page and attempt. The executors fetch a live
feed into this table; a table of recorded responses can be used instead.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import DownloadError, SettingsError, require_choice
from tripmill.functions import values
from tripmill.functions.expressions import (
    array,
    literal,
    named,
    over,
    quoted,
    struct,
    sum_preceding,
)
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import first_rows
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import DEFAULT_LIMITS, Limits
from tripmill.schema import PICKUP, REQUIRED_FIELDS, TRIP_FIELDS
from tripmill.sources.csv_documents import HAS_EXTRA_FIELDS, split_lines
from tripmill.sources.tables import SCHEMAS, read_with_schema
from tripmill.sources.web import (
    WEB_SCHEMES,
    RequestFn,
    build_range_request,
    url_request,
)
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint, observe

_FIRST_ERROR_STATUS = 400
# HTTP statuses that indicate a nonexistent page: Not Found, Gone, Range Not Satisfiable.
_PAGE_NOT_FOUND_STATUSES = (404, 410, 416)
_HAS_DATA_LINE = literal(r"\A\s*+[^\n]*+\s++\S")
_FEW_ROWS_PER_RESPONSE = 8
_BATCH_PAGES_PER_CONNECTION = 128
_UNPAGED_PART_BYTES = 1 << 20
_CONF_PREFIX = "spark.tripmill.feed."


@dataclass(frozen=True)
class RetryPolicy:
    """Request a page up to ``attempts`` times, retrying on ``connection`` failures only or on ``any`` failure."""

    retry_after: str = "connection"
    attempts: int = 3

    def __post_init__(self) -> None:
        require_choice("retry_after", self.retry_after, ("connection", "any"))
        if self.attempts < 1:
            raise SettingsError(f"attempts must be at least 1, not {self.attempts}")

    @property
    def name(self) -> str:
        """A short label for reports, such as ``connection_3``."""
        return f"{self.retry_after}_{self.attempts}"

    @classmethod
    def named(cls, name: str) -> "RetryPolicy":
        """Parse a policy from its ``name``."""
        retry_after, _, attempts = name.strip().partition("_")
        if not attempts.isdecimal():
            raise SettingsError(f"a retry policy is named like any_3, not {name!r}")
        return cls(retry_after, int(attempts))

    @classmethod
    def covering(cls, policies: Sequence["RetryPolicy"]) -> "RetryPolicy":
        """Return a policy that makes every request that any of ``policies`` would make."""
        retry_http_errors = any(policy.retry_after == "any" for policy in policies)
        return cls(
            "any" if retry_http_errors else "connection",
            max(policy.attempts for policy in policies),
        )


@dataclass(frozen=True)
class Feed:
    """The feed's location and request settings.

    A live ``address`` is a URL template with ``{page}`` (1-based) or ``{offset}`` (0-based), and optionally
    ``{limit}``; the server must return rows in a stable order. An HTTP(S) URL with neither is downloaded in byte
    ranges if the server supports them, or otherwise streamed in one request and split into pages. Any other
    address is the path of a Parquet table of recorded responses.

    Pages are fetched by ``connections`` tasks until the end of the feed, detected as ``lookahead`` consecutive
    nonexistent pages. For servers that return empty pages past the end, ``end_on_empty`` counts those too.
    ``rows`` caps a live download for trial runs. Both stop conditions are recorded in the report.
    Pages that fail to download are reported, and with ``on_failed_page="fail"`` they also fail the job.
    ``max_barren_pages`` consecutive pages without rows, with no end detected, count as an outage and always fail it.
    """

    address: str
    retry: RetryPolicy = RetryPolicy()
    timeout_seconds: float = 60
    rows: int | None = None
    page_size: int = 1000
    connections: int = 8
    on_failed_page: str = "skip"
    lookahead: int = 32
    max_barren_pages: int = 256
    end_on_empty: bool = False

    def __post_init__(self) -> None:
        require_choice("on_failed_page", self.on_failed_page, ("skip", "fail"))
        if (
            min(
                self.page_size,
                self.connections,
                self.lookahead,
                1 if self.rows is None else self.rows,
            )
            < 1
        ):
            raise SettingsError(
                "rows, page_size, connections and lookahead must be at least 1"
            )
        if self.rows and not (self.is_paged or "{limit}" in self.address):
            raise SettingsError(
                "rows can only limit an address with {page}, {offset} or {limit}"
            )
        if not self.rows and not self.is_paged and "{limit}" in self.address:
            raise SettingsError("an address with {limit} but no paging needs rows")

    @property
    def is_paged(self) -> bool:
        """Whether the address is a paginated URL template."""
        return "{page}" in self.address or "{offset}" in self.address

    @property
    def is_live(self) -> bool:
        """Whether responses must be fetched rather than read from a recorded table."""
        return self.is_paged or self.address.startswith(WEB_SCHEMES)


def feed_from_session(
    spark: SparkSession, address: str, policies: str
) -> tuple[Feed, list[RetryPolicy]]:
    """Return a feed whose retry policy covers all configured policies, along with those policies.

    ``spark.tripmill.feed.address``, ``.policies`` (comma-separated names) and ``.timeoutSeconds``
    override the arguments and the default timeout.
    """

    def get_conf(name: str, default: object) -> str:
        return spark.conf.get(_CONF_PREFIX + name, str(default))

    retry_policies = [
        RetryPolicy.named(name) for name in get_conf("policies", policies).split(",")
    ]
    timeout = float(get_conf("timeoutSeconds", Feed.timeout_seconds))
    return (
        Feed(
            get_conf("address", address), RetryPolicy.covering(retry_policies), timeout
        ),
        retry_policies,
    )


def read_responses(
    spark: SparkSession, feed: Feed, report: Report, request: RequestFn | None = None
) -> DataFrame:
    """Return all responses of a live or recorded feed.

    A live feed is fetched in page batches of increasing size. Each batch is written to the report folder, so
    executor loss does not trigger a refetch. Metrics observed during the write detect the end of the feed.
    """
    if not feed.is_live:
        return read_with_schema(spark, feed.address, "feed_pages")
    if not feed.is_paged:
        range_responses = None if request else _download_ranges(spark, feed, report)
        return (
            _download_unpaged(spark, feed, report, request)
            if range_responses is None
            else range_responses
        )
    page_limit = math.ceil(feed.rows / feed.page_size) if feed.rows else math.inf
    last_fetched, last_pages = 0, {"filled": 0, "failed": 0, "answered": 0}
    last_found = 0
    while last_fetched < page_limit and last_fetched - last_found < feed.lookahead:
        if last_fetched - last_pages["filled"] >= max(
            feed.max_barren_pages, feed.lookahead
        ):
            raise DownloadError(
                f"the feed has sent no rows since page {last_pages['filled']}, and has not ended;"
                " raise max_barren_pages, or set end_on_empty if empty pages mark its end"
            )
        batch_size = min(
            max(2 * feed.lookahead, 2 * last_fetched),
            _BATCH_PAGES_PER_CONNECTION * feed.connections,
        )
        pages = range(last_fetched + 1, min(last_fetched + batch_size, page_limit) + 1)
        batch_df, observation = observe(
            fetch_responses(spark, feed, pages, request),
            **_last_page_aggregates(feed.retry),
        )
        (report.folder.append if last_fetched else report.folder.replace)(
            "feed_answers", batch_df
        )
        last_fetched, last_pages = pages[-1], {
            kind: page or last_pages[kind] for kind, page in observation.get.items()
        }
        last_found = max(
            last_pages["failed"],
            last_pages["filled" if feed.end_on_empty else "answered"],
        )
    has_ended = last_fetched - last_found >= feed.lookahead
    final_page = max(1, last_found) if has_ended else last_fetched
    _report_download(
        report,
        feed,
        final_page,
        has_ended,
        ended_on_empty=last_pages["answered"] > final_page,
    )
    return report.folder.read("feed_answers", SCHEMAS["feed_pages"]).filter(
        f"page_no <= {final_page}"
    )


def fetch_responses(
    spark: SparkSession, feed: Feed, pages: range, request: RequestFn | None = None
) -> DataFrame:
    """Fetch ``pages`` of a live feed on the executors and return one row per page and attempt.

    Each additional chunk of a response becomes the next page. Retries skip chunks already received.
    """
    request = request or url_request(
        feed.timeout_seconds, None if feed.is_paged else _UNPAGED_PART_BYTES
    )
    address = feed.address
    row_limit = feed.rows or math.inf
    page_size = feed.page_size if feed.is_paged else feed.rows or 0
    max_attempts = feed.retry.attempts
    retry_http_errors = feed.retry.retry_after == "any"
    schema = pa.schema(
        {
            "page_no": pa.int64(),
            "attempt": pa.int32(),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )

    def fetch_page(page: int, url: str) -> Iterator[pa.RecordBatch]:
        chunks_received = 0
        for attempt in range(1, max_attempts + 1):
            for chunk_index, (status, body) in enumerate(request(url)):
                succeeded = status is not None and status < _FIRST_ERROR_STATUS
                if chunk_index == chunks_received or not succeeded:
                    yield pa.record_batch(
                        [[page + chunks_received], [attempt], [status], [body]],
                        schema=schema,
                    )
                    chunks_received += succeeded
            if succeeded or (status is not None and not retry_http_errors):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["id"].to_pylist()):
            offset = (page - 1) * page_size
            yield from fetch_page(
                page,
                address.format(
                    page=page, offset=offset, limit=min(page_size, row_limit - offset)
                ),
            )

    num_partitions = max(1, min(len(pages), feed.connections))
    return spark.range(pages.start, pages.stop, pages.step, num_partitions).mapInArrow(
        fetch_partition, SCHEMAS["feed_pages"]
    )


def replay_requests(responses: DataFrame, policies: Sequence[RetryPolicy]) -> DataFrame:
    """Return the responses that a client would receive under each retry policy.

    Adds ``policy``, ``request_no``, ``succeeded``, ``is_final`` (the client's last request for the page)
    and ``has_later_answer``. Drop the bodies from ``responses`` first, since the rows are shuffled.
    """
    attempt_window = over(["page_no"], ["attempt"])
    policy_structs = array(
        struct(
            policy=literal(policy.name),
            attempts=policy.attempts,
            retries_errors=policy.retry_after == "any",
        )
        for policy in policies
    )
    requests_df = (
        responses.selectExpr("*", f"row_number() {attempt_window} AS request_no")
        .filter(f"request_no <= {max(policy.attempts for policy in policies) + 1}")
        .selectExpr(
            "*",
            f"coalesce(http_status < {_FIRST_ERROR_STATUS}, false) AS succeeded",
            f"lead(true, 1, false) {attempt_window} AS has_later_answer",
        )
        .selectExpr("*", f"inline({policy_structs})")
    )
    cannot_retry = "request_no = attempts OR NOT has_later_answer OR (http_status IS NOT NULL AND NOT retries_errors)"
    earlier_stops = sum_preceding(
        "int(is_final)", ["page_no", "policy"], ["request_no"]
    )
    return (
        requests_df.selectExpr(
            "* EXCEPT (attempts, retries_errors)",
            f"succeeded OR {cannot_retry} AS is_final",
        )
        .selectExpr("*", f"{earlier_stops} AS earlier_stops")
        .filter("earlier_stops = 0")
        .drop("earlier_stops")
    )


def compare_policies(
    responses: DataFrame, policies: Sequence[RetryPolicy], report: Report
) -> DataFrame:
    """Return each page's download outcome under each policy, and report every failed attempt."""
    metadata_df = responses.selectExpr(
        "* EXCEPT (body)", "bigint(coalesce(octet_length(body), 0)) AS body_bytes"
    )
    requests_df = checkpoint(replay_requests(metadata_df, policies)).frame
    failed_attempts = requests_df.filter("NOT succeeded").selectExpr(
        "page_no", "policy", "request_no", "http_status"
    )
    report.itemize("failed_attempts", failed_attempts)
    return requests_df.filter("is_final").selectExpr(
        "page_no",
        "policy",
        "request_no AS requests",
        "http_status",
        "succeeded",
        "if(succeeded, body_bytes, NULL) AS body_bytes",
    )


def downloaded_pages(
    responses: DataFrame, policy: RetryPolicy, report: Report | None = None
) -> DataFrame:
    """Return the ``page_no`` and ``body`` of the pages successfully downloaded under ``policy``.

    Reports the failed pages and every failed attempt, even if a retry succeeds.

    Outcomes are computed without the bodies. A successful response counts unless the client would have
    stopped before it, so the bodies are joined only to the pages with responses after the final attempt.
    """
    stopped_early = "is_final AND has_later_answer"
    failed_or_stopped = checkpoint(
        replay_requests(responses.drop("body"), [policy]).filter(
            f"NOT succeeded OR ({stopped_early})"
        ),
        stopped_early=f"count_if({stopped_early})",
    )
    if report:
        failed_attempts = failed_or_stopped.frame.filter("NOT succeeded")
        report.itemize(
            "failed_attempts",
            failed_attempts.select("page_no", "request_no", "http_status"),
        )
        failed_pages = failed_attempts.filter("is_final").selectExpr(
            "page_no", "request_no AS requests", "http_status"
        )
        report.itemize("failed_pages", failed_pages)
    final_attempts = failed_or_stopped.frame.filter(stopped_early).selectExpr(
        "page_no", "attempt AS final_attempt"
    )
    final_attempt_lookup = MaterializedDataFrame(
        final_attempts, failed_or_stopped.figures["stopped_early"]
    )
    successful_responses = responses.filter(f"http_status < {_FIRST_ERROR_STATUS}")
    return (
        join_lookup(
            successful_responses,
            final_attempt_lookup,
            ["page_no"],
            "left",
            may_be_hot=False,
            few_match=True,
        )
        .filter("final_attempt IS NULL OR attempt = final_attempt")
        .selectExpr("page_no", "body")
    )


def parse_pages(pages: DataFrame, columns: Sequence[str] = TRIP_FIELDS) -> DataFrame:
    """Parse data lines into string columns, with missing values as null. Lines with extra fields are skipped."""
    return (
        split_lines(pages, "page_no", columns)
        .filter(f"is_data AND NOT ({HAS_EXTRA_FIELDS})")
        .selectExpr(
            "page_no",
            "line_no",
            *(
                f"{values.null_if_missing(quoted(name))} AS {quoted(name)}"
                for name in columns
            ),
        )
    )


def read_paged_feed(
    spark: SparkSession,
    feed: Feed,
    report: Report,
    columns: Sequence[str] = TRIP_FIELDS,
) -> DataFrame:
    """Download the feed and return the parsed rows of the successful pages."""
    pages = downloaded_pages(read_responses(spark, feed, report), feed.retry, report)
    failed = report.sections["failed_pages"]
    if failed["count"] and feed.on_failed_page == "fail":
        raise DownloadError(
            f"{failed['count']} of the feed's pages did not arrive; see {failed['listed_in']}"
        )
    return parse_pages(pages, columns)


def read_first_feed_rows(
    responses: DataFrame, policy: RetryPolicy, count: int
) -> DataFrame:
    """Return the feed's first ``count`` rows, numbered by ``row_no``.

    The first few pages almost always suffice, so the rest are read only if those contain too few rows.
    """

    def parse_first_rows(df: DataFrame) -> DataFrame:
        return first_rows(
            parse_pages(downloaded_pages(df, policy)), count, ["page_no", "line_no"]
        )

    head_pages = (
        responses.select("page_no")
        .orderBy("page_no")
        .limit(count // _FEW_ROWS_PER_RESPONSE)
    )
    (cutoff_page,) = head_pages.selectExpr("max(page_no)").first()
    head_rows = checkpoint(
        parse_first_rows(responses.filter(responses.page_no <= cutoff_page))
    )
    return (
        head_rows.frame if head_rows.row_count == count else parse_first_rows(responses)
    )


def build_line_report(pages: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count each page's lines by category and flag pages that fail strict pickup timestamp validation."""
    lines = split_lines(pages, "page_no", REQUIRED_FIELDS).selectExpr(
        "*",
        f"is_data AND NOT ({HAS_EXTRA_FIELDS}) AS is_row",
        f"NOT {values.is_missing(PICKUP)} AS has_pickup",
    )
    has_malformed_pickup = f"is_row AND has_pickup AND {PICKUP} IS NULL"
    aggregates = named(
        blank_lines="count_if(is_blank)",
        long_lines=f"count_if(is_data AND {HAS_EXTRA_FIELDS})",
        short_lines="count_if(is_data AND field_count < header_fields)",
        data_rows="count_if(is_row)",
        junk_pickups=f"count_if({has_malformed_pickup})",
        refused=f"count_if({has_malformed_pickup} AND {limits.fare()} AND {limits.distance()}) > 0",
    )
    return cast_fields(lines).groupBy("page_no", "header_fields").agg(*aggregates)


def _download_ranges(
    spark: SparkSession, feed: Feed, report: Report
) -> DataFrame | None:
    """Download byte ranges in parallel, one per page. Return None if ranges are unavailable or any of them fails."""
    range_plan = build_range_request(
        feed.address.format(limit=feed.rows), feed.timeout_seconds, _UNPAGED_PART_BYTES
    )
    if range_plan is None:
        return None
    page_count, request = range_plan
    responses = fetch_responses(
        spark, replace(feed, address="{page}"), range(1, page_count + 1), request
    )
    observed_df, observation = observe(
        responses, arrived=f"count_if(http_status < {_FIRST_ERROR_STATUS})"
    )
    stored = report.folder.replace("feed_answers", observed_df)
    if observation.get["arrived"] < page_count:
        failed_attempts = stored.frame.filter(
            f"coalesce(http_status >= {_FIRST_ERROR_STATUS}, true)"
        )
        report.itemize("failed_ranges", failed_attempts.drop("body"))
        return None
    _report_download(report, feed, page_count, has_ended=not feed.rows)
    return stored.frame


def _download_unpaged(
    spark: SparkSession, feed: Feed, report: Report, request: RequestFn | None
) -> DataFrame:
    """Stream the feed in one request. Always fail if it stays truncated, since the amount missing is unknown."""
    metrics = {
        "pages": "max(page_no)",
        "arrived": f"count_if(http_status < {_FIRST_ERROR_STATUS})",
    }
    responses, observation = observe(
        fetch_responses(spark, feed, range(1, 2), request), **metrics
    )
    stored = report.folder.replace("feed_answers", responses)
    page_count, received_count = (observation.get[name] for name in metrics)
    if 0 < received_count < page_count:
        raise DownloadError(f"the download broke off after page {received_count}")
    _report_download(report, feed, page_count, has_ended=not feed.rows)
    return stored.frame


def _report_download(
    report: Report,
    feed: Feed,
    pages: int,
    has_ended: bool,
    ended_on_empty: bool = False,
) -> None:
    stopped_by_cap = bool(feed.rows) and not has_ended
    metrics = {"pages": pages, "row_cap": feed.rows, "stopped_by_cap": stopped_by_cap}
    if feed.end_on_empty:
        metrics["ended_on_empty"] = ended_on_empty
    report.add(
        "download",
        metrics,
        logging.WARNING if stopped_by_cap or ended_on_empty else logging.INFO,
    )


def _last_page_aggregates(policy: RetryPolicy) -> dict[str, str]:
    """Build aggregates for the last page that succeeded (``answered``), had rows (``filled``) or exists but ``failed``."""
    is_final = f"attempt = {policy.attempts} OR (http_status IS NOT NULL AND {policy.retry_after != 'any'})"
    is_failure = f"coalesce(http_status >= {_FIRST_ERROR_STATUS} AND http_status NOT IN {_PAGE_NOT_FOUND_STATUSES}, true)"
    return {
        "answered": f"max(if(http_status < {_FIRST_ERROR_STATUS}, page_no, NULL))",
        "filled": f"max(if(http_status < {_FIRST_ERROR_STATUS} AND body RLIKE {_HAS_DATA_LINE}, page_no, NULL))",
        "failed": f"max(if({is_failure} AND ({is_final}), page_no, NULL))",
    }
