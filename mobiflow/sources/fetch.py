"""Distributed fetching: one request per row, spread over executors.

The fetcher is injected (an HTTP client in production, a file reader in
tests). Each request is retried with exponential backoff; a request that keeps
failing yields its error text instead of a body, so one bad key never fails
the job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "key string, body string, error string"


def fetch_per_key(
    requests: DataFrame,
    fetcher: Callable[[str], str],
    partitions: int,
    attempts: int = 5,
    backoff_s: float = 2.0,
    max_backoff_s: float = 30.0,
) -> DataFrame:
    """Run ``fetcher(request)`` for every row of ``requests`` (columns ``key``, ``request``)."""

    def fetch_one(request: str) -> tuple[str | None, str | None]:
        delay, error = backoff_s, None
        for attempt in range(attempts):
            try:
                return fetcher(request), None
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if attempt + 1 < attempts:
                    time.sleep(delay)
                    delay = min(delay * 2, max_backoff_s)
        return None, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [fetch_one(r) for r in pdf["request"]]
            yield pd.DataFrame(
                {
                    "key": pdf["key"].astype(str),
                    "body": [b for b, _ in results],
                    "error": [e for _, e in results],
                }
            )

    return requests.select("key", "request").repartition(partitions).mapInPandas(run, FETCH_SCHEMA)
