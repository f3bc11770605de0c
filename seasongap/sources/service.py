"""Requests to the remote catalog service, spread over executors and logged answer by answer."""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seasongap.operators.catalog import ENGLISH

# The client travels with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# No answer, too many requests, and server faults that tend to pass.
RETRY_STATUSES = (None, 429, 500, 502, 503, 504)

RESPONSES_PER_BATCH = 256

ServiceResponse = tuple[int | None, str | None]

_RESPONSE_SCHEMA = pa.schema(
    [
        ("series_id", pa.int64()),
        ("http_status", pa.int32()),
        ("payload", pa.string()),
        ("fetched_at", pa.timestamp("us")),
    ]
)


def http_get(request: urllib.request.Request, timeout: float) -> ServiceResponse:
    """The status and body of the answer, or two nulls if none came."""
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except HTTPError as refusal:
            response = refusal
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class CatalogService:
    """Where the service is and how hard it may be pressed.

    ``url`` has the placeholders ``{series_id}`` and ``{lang}``. At most ``connections`` tasks ask
    at once, and together they keep to ``requests_per_second``, retries included. Answers are
    stored about every ``series_per_commit`` requests, which bounds what a failure asks again.
    """

    url: str
    api_key: str | None = field(default=None, repr=False)
    connections: int = 8
    requests_per_second: float = 20.0
    series_per_commit: int = 5000
    attempts: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    transport: Callable[[urllib.request.Request, float], ServiceResponse] = http_get

    def ask(self, series_id: int, lang: str) -> ServiceResponse:
        """The first lasting answer about a series, or the last one when the attempts run out."""
        request = urllib.request.Request(
            self.url.format(series_id=series_id, lang=quote(lang))
        )
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        answer = self._paced(request)
        for retry in range(self.attempts - 1):
            if answer[0] not in RETRY_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            answer = self._paced(request)
        return answer

    def _paced(self, request: urllib.request.Request) -> ServiceResponse:
        free_at = time.monotonic() + self.connections / self.requests_per_second
        answer = self.transport(request, self.timeout_seconds)
        if (pause := free_at - time.monotonic()) > 0:
            time.sleep(pause)
        return answer


def fetch_responses(
    series: DataFrame, service: CatalogService, lang: str = ENGLISH
) -> DataFrame:
    """Ask once about each distinct ``series_id``. Failures become rows like any other answer.

    Every action on the result asks again, so store it before using it.
    """

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["series_id"].to_pylist()
            for start in range(0, len(ids), RESPONSES_PER_BATCH):
                answers = [
                    (series_id, *service.ask(series_id, lang), datetime.now(UTC))
                    for series_id in ids[start : start + RESPONSES_PER_BATCH]
                ]
                yield pa.record_batch(list(zip(*answers)), schema=_RESPONSE_SCHEMA)

    requests = (
        series.select("series_id")
        .distinct()
        .repartition(service.connections, "series_id")
    )
    return requests.mapInArrow(ask_all, from_arrow_schema(_RESPONSE_SCHEMA)).select(
        F.xxhash64("series_id", F.lit(lang), "fetched_at").alias("fetch_id"),
        "series_id",
        F.lit(lang).alias("lang"),
        F.col("fetched_at"),
        "http_status",
        "payload",
    )
