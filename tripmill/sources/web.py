"""Request functions that fetch feed pages over HTTP or from a file system."""

import functools
import http.client
import math
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyarrow.fs import FileSystem

WEB_SCHEMES = ("http://", "https://")

# HTTP status and body, both None if the connection failed.
Response = tuple[int | None, str | None]
# Takes an address and yields the response in one or more chunks. A failure is always the last item.
RequestFn = Callable[[str], Iterable[Response]]

_HEADER_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*[^\n]*\n?")
_PARTIAL_CONTENT = 206


def url_request(timeout_seconds: float, chunk_bytes: int | None = None) -> RequestFn:
    """Build a request function that yields a CSV response in full, or streams it in chunks of about ``chunk_bytes``.

    Each chunk starts with the CSV header and ends on a line boundary. The closure is serialized by value, so
    executors can run it without this package installed.
    """

    def iter_chunks(response: http.client.HTTPResponse) -> Iterator[bytes]:
        header, is_last = b"", False
        while not is_last:
            lines = response.read(chunk_bytes)
            line_end = response.readline()
            is_last = not line_end.endswith(b"\n")
            if is_last and response.length:
                raise http.client.IncompleteRead(lines, response.length)
            if lines or not header:
                yield header + lines + line_end
            header = header or _HEADER_PATTERN.match(lines + line_end)[0]

    def request(url: str) -> Iterator[Response]:
        try:
            if url.startswith(WEB_SCHEMES):
                with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                    for chunk in iter_chunks(response):
                        yield response.status, chunk.decode("utf-8", "replace")
            else:
                fs, path = FileSystem.from_uri(url)
                with fs.open_input_stream(path) as stream:
                    yield 200, stream.read().decode("utf-8", "replace")
        except FileNotFoundError:
            yield 404, None
        except urllib.error.HTTPError as error:
            yield error.code, str(error.reason)
        except (OSError, http.client.HTTPException):
            yield None, None

    return request


def build_range_request(
    url: str, timeout_seconds: float, chunk_bytes: int
) -> tuple[int, RequestFn] | None:
    """Return a remote CSV file's chunk count and a request function whose address is a 1-based chunk number.

    A chunk holds the CSV header and the lines starting in its ``chunk_bytes`` range; it fails if the file has changed.
    Returns None if the file fits in one chunk, or if the server lacks range support or a strong ETag.
    """
    open_url = functools.partial(urllib.request.urlopen, timeout=timeout_seconds)

    def read_range(start: int, length: int) -> bytes:
        last_byte = min(start + length, file_size) - 1
        range_request = urllib.request.Request(
            url, headers={"Range": f"bytes={start}-{last_byte}", "If-Range": etag}
        )
        with open_url(range_request) as response:
            actual = (
                response.status,
                response.headers["Content-Range"],
                response.headers["ETag"],
            )
            data = (
                response.read()
                if actual
                == (_PARTIAL_CONTENT, f"bytes {start}-{last_byte}/{file_size}", etag)
                else b""
            )
        if len(data) != last_byte + 1 - start:
            raise http.client.HTTPException(
                "the answer is not the range that was asked for"
            )
        return data

    def read_lines(start: int) -> bytes:
        # Read one byte back to detect a line beginning at start, and read ahead to usually reach the last line's end.
        data = read_range(start - 1, chunk_bytes + chunk_bytes // 16 + 1)
        line_start = data.find(b"\n", 0, chunk_bytes) + 1
        if not line_start:
            return b""
        while (
            not (end := data.find(b"\n", chunk_bytes) + 1)
            and start - 1 + len(data) < file_size
        ):
            data += read_range(start - 1 + len(data), len(data))
        return data[line_start : end or None]

    def request(chunk_no: str) -> Iterator[Response]:
        try:
            lines = read_lines(len(header) + (int(chunk_no) - 1) * chunk_bytes)
            yield _PARTIAL_CONTENT, (header + lines).decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            yield error.code, str(error.reason)
        except (OSError, http.client.HTTPException):
            yield None, None

    try:
        with open_url(urllib.request.Request(url, method="HEAD")) as head_response:
            file_size = int(head_response.headers.get("Content-Length", 0))
            etag = head_response.headers.get("ETag", "")
            if (
                head_response.headers["Accept-Ranges"] != "bytes"
                or not etag.startswith('"')
                or file_size <= chunk_bytes
            ):
                return None
        header = _HEADER_PATTERN.match(read_range(0, chunk_bytes))[0]
    except (OSError, ValueError, http.client.HTTPException):
        return None
    return (
        (math.ceil((file_size - len(header)) / chunk_bytes), request)
        if len(header) < chunk_bytes
        else None
    )
