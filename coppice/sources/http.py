"""Poll the live feed over HTTP from the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coppice import tables
from coppice.operators.feed import BACKOFF_SECONDS
from coppice.session import ship_package
from coppice.sources.frames import get_arrow_schema, create_local_df

TIMEOUT_SECONDS = 30
_MAX_CONCURRENT_POLLS = 16
_MAX_GROUPS_PER_TICK = 1 << 16

# Takes a poll row and a 1-based attempt number. Returns the HTTP status and body, or raises
# ``OSError`` if no response is received.
Transport = Callable[[Mapping, int], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Sends a GET to ``<base_url>/data?group_number=<n>``, using a new connection per request."""

    base_url: str
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, poll: Mapping, attempt: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({"group_number": poll["group_number"]})
        try:
            response = urllib.request.urlopen(
                f"{self.base_url.rstrip('/')}/data?{query}", timeout=self.timeout
            )
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


def build_polls(spark: SparkSession, groups: Sequence[int], tick: int) -> DataFrame:
    """Build one poll per group, with IDs unique across ``tick`` values (e.g. Unix milliseconds)."""
    groups = sorted(set(groups))
    if len(groups) > _MAX_GROUPS_PER_TICK:
        raise ValueError(f"more than {_MAX_GROUPS_PER_TICK:,} groups")
    rows = (
        {"poll_id": tick * _MAX_GROUPS_PER_TICK + index, "group_number": group}
        for index, group in enumerate(groups)
    )
    return create_local_df(spark, rows, "poll_id bigint, group_number bigint")


def execute_polls(
    polls: DataFrame, transport: Transport, sleep: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Execute ``polls`` (unique ``poll_id``, ``group_number``) and return one row per attempt.

    Each poll is attempted up to three times, stopping at the first status below 400. Failures are
    recorded as rows, so one failing group does not block the others. Every evaluation of the result
    polls the feed again, so write it to storage and read from that copy.
    """
    ship_package(polls.sparkSession)
    schema = get_arrow_schema(tables.FEED_RESPONSES.schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_POLLS) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_CONCURRENT_POLLS):
                    rows = batch.slice(start, _MAX_CONCURRENT_POLLS).to_pylist()
                    results = pool.map(
                        lambda row: list(_poll_with_retries(row, transport, sleep)),
                        rows,
                    )
                    yield pa.RecordBatch.from_pylist(
                        [r for responses in results for r in responses], schema
                    )

    return polls.mapInArrow(fetch_partition, tables.FEED_RESPONSES.schema)


def _poll_with_retries(
    poll: Mapping, transport: Transport, sleep: Callable[[float], None]
) -> Iterator[dict]:
    for attempt, delay in enumerate(BACKOFF_SECONDS, start=1):
        if delay:
            sleep(delay)
        try:
            status, body = transport(poll, attempt)
        except (OSError, HTTPException):
            status = body = None
        yield {
            "response_id": poll["poll_id"] * len(BACKOFF_SECONDS) + attempt - 1,
            "poll_id": poll["poll_id"],
            "group_number": poll["group_number"],
            "attempt": attempt,
            "received_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
        }
        if status is not None and status < 400:
            return
