"""Weather API source that sends requests from the executors and records every response, including failures."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.schemas import RESPONSES
from seriescast.session import get_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 15

# Takes a URL and returns (status, body), or (None, None) if no response was received.
HttpGetter = Callable[[str], tuple[int | None, str | None]]


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request without retries. Failures are returned rather than raised, and handled during ingestion."""
    try:
        try:
            response = urlopen(url, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def fetch(
    requests: DataFrame,
    endpoint: str,
    first_id: int,
    http_getter: HttpGetter = http_get,
) -> DataFrame:
    """Fetch the response for each request with a non-null query. Each task sends its requests sequentially.

    Tasks assign interleaved IDs starting at ``first_id``, so they need no coordination. Every action on the result
    resends the requests, so write it once and use the stored copy.
    """
    num_tasks = get_task_count(requests)
    columns = RESPONSES.names

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        response_ids = count(first_id + TaskContext.get().partitionId(), num_tasks)
        for batch in batches:
            rows = [
                (
                    next(response_ids),
                    request.location,
                    datetime.now(UTC),
                    *http_getter(f"{endpoint}?{request.query}"),
                )
                for request in batch.itertuples()
            ]
            yield pd.DataFrame(rows, columns=columns).astype({"status": "Int32"})

    return (
        requests.where(F.col("query").isNotNull())
        .repartition(num_tasks, "location")
        .mapInPandas(fetch_partition, RESPONSES)
    )
