"""HTTP downloads that run on executors, with timeouts and retries."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"


class Response(NamedTuple):
    """An HTTP response."""

    status_code: int
    body: bytes | None
    charset: str | None = None


def http_get(url: str, timeout: float) -> Response:
    """Send one GET request. URLs come from untrusted pages, so only HTTP and HTTPS are allowed."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"{url!r} is not an HTTP address")
    try:
        with urllib.request.urlopen(
            quote(url, safe=_URL_SAFE_CHARS), timeout=timeout
        ) as response:
            return Response(
                response.status, response.read(), response.headers.get_content_charset()
            )
    except urllib.error.HTTPError as http_error:
        with http_error:
            return Response(http_error.code, None)


@dataclass(frozen=True)
class Downloader:
    """An HTTP downloader. ``get`` and ``wait`` are injectable, e.g. to use a proxy or mirror."""

    timeout_seconds: float = 10
    tries: int = 3
    first_wait_seconds: float = 5
    wait_factor: float = 2
    connections_per_task: int = 16
    get: Callable[[str, float], Response] = http_get
    wait: Callable[[float], None] = time.sleep

    def download(
        self, df: DataFrame, url_column: str, as_text: bool = False
    ) -> DataFrame:
        """Download each row's URL, adding ``status_code``, ``body``, ``tries`` and ``error``.

        Failures are recorded per row and do not fail the job. Every action on the result repeats
        the downloads, so write it once and use the written data downstream.
        """
        response_schema = pa.schema(
            {
                "status_code": pa.int32(),
                "body": pa.string() if as_text else pa.binary(),
                "tries": pa.int32(),
                "error": pa.string(),
            }
        )
        chunk_size = self.connections_per_task * 4

        def download_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.connections_per_task) as pool:
                for batch in batches:
                    for start in range(0, len(batch), chunk_size):
                        chunk = batch.slice(start, chunk_size)
                        urls = chunk[url_column].to_pylist()
                        results = list(
                            pool.map(lambda url: self.fetch(url, as_text), urls)
                        )
                        responses = pa.RecordBatch.from_pylist(results, response_schema)
                        yield pa.RecordBatch.from_arrays(
                            [*chunk.columns, *responses.columns],
                            [*chunk.schema.names, *response_schema.names],
                        )

        return df.mapInArrow(
            download_partition,
            StructType([*df.schema, *from_arrow_schema(response_schema)]),
        )

    def fetch(self, url: str, as_text: bool = False) -> dict:
        """Download one URL, retrying with exponential backoff."""
        result = {}
        for attempt in range(self.tries):
            if attempt:
                self.wait(self.first_wait_seconds * self.wait_factor ** (attempt - 1))
            result = {"tries": attempt + 1}
            try:
                response = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                result["error"] = repr(error)
                continue
            except ValueError as url_error:
                return {**result, "error": repr(url_error)}
            result["status_code"] = response.status_code
            if response.status_code < 400:
                return {
                    **result,
                    "body": _decode_body(response) if as_text else response.body,
                }
            result["error"] = f"HTTP status {response.status_code}"
        return result


def _decode_body(response: Response) -> str | None:
    if response.body is None:
        return None
    try:
        return response.body.decode(response.charset or "utf-8")
    except (UnicodeDecodeError, LookupError):
        return response.body.decode("cp1252", "replace")
