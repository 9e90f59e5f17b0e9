"""Fetching current weather for a table of locations.

Requests run on the executors: the locations are spread over ``partitions``
tasks (by default as many as a shuffle has; their number bounds how many
requests run at once), each task opens one
HTTP session and asks for each of its locations in metric units.  A failed
request (an exception, HTTP 429 or 5xx) is retried up to ``attempts`` times,
``wait_seconds`` apart.  A last 429/5xx is landed with its status, and an
exception on the last attempt with status 0 and its kind as the body: the
parser rejects both later, and no location costs another its answer.  Every
request has a timeout.  The API key travels only inside the request and is
never stored or returned.

Spark may run a task twice, so the output should be landed (written) once
and every later step read from the landed copy.
"""

from __future__ import annotations

import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status landed for a location that gave no answer.
UNREACHABLE = 0
DEFAULT_ATTEMPTS = 10
DEFAULT_WAIT_SECONDS = 10.0
DEFAULT_TIMEOUT_SECONDS = 30.0

LANDED_SCHEMA = (
    "location_id long, location string, fetched_at timestamp_ntz, status int, payload string")

# transport(url, params, timeout) -> (HTTP status, body text)
Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET with the standard library."""
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")


def _retryable(status: int) -> bool:
    return status == 429 or 500 <= status < 600


def fetch_one(
    transport: Transport, url: str, params: dict, attempts: int, wait_seconds: float,
    timeout: float,
) -> tuple[int, str]:
    """One location's response after up to ``attempts`` tries."""
    last: tuple[int, str] | None = None
    for attempt in range(1, attempts + 1):
        try:
            last = transport(url, params, timeout)
        except Exception as error:
            if attempt == attempts:
                return UNREACHABLE, type(error).__name__
        else:
            if not _retryable(last[0]) or attempt == attempts:
                return last
        time.sleep(wait_seconds)
    return last


def fetch_weather(
    locations: DataFrame,
    url: str,
    api_key: str,
    transport: Transport = http_transport,
    partitions: int | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Land one response per location: location_id, location, fetched_at
    (UTC), HTTP status and body.  ``url`` is the service's current-weather
    endpoint; it is called with ``lat``, ``lon``, ``units=metric`` and
    ``appid``."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for loc in batch.itertuples(index=False):
                params = {"lat": loc.latitude, "lon": loc.longitude, "units": "metric",
                          "appid": api_key}
                status, body = fetch_one(transport, url, params, attempts, wait_seconds, timeout)
                fetched = datetime.now(timezone.utc).replace(tzinfo=None)
                rows.append((loc.location_id, loc.location, fetched, int(status), body))
            yield pd.DataFrame(rows, columns=["location_id", "location", "fetched_at",
                                              "status", "payload"])

    return (
        locations.select("location_id", "location", "latitude", "longitude")
        .repartition(*([partitions] if partitions else []), "location_id")
        .mapInPandas(fetch_partition, LANDED_SCHEMA)
    )


def land(landed: DataFrame, path: str) -> None:
    """Write fetched responses once, as the payloads table that the weather load
    streams from; later steps read this copy."""
    payload_id = F.xxhash64("location_id", "fetched_at").alias("payload_id")
    landed.select(payload_id, "*").write.mode("append").parquet(path)


__all__ = ["fetch_weather", "fetch_one", "http_transport", "land"]
