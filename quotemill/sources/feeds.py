"""Fetch quote documents from the configured feeds, in parallel on the executors."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.sources.scratch import materialize

Download = Callable[[str], str]

_TIMEOUT_SECONDS = 60
_BODIES_PER_BATCH = 64


def download(url: str) -> str:
    """Return a URL's response body. Only HTTP(S) is allowed, so a feed can't read local files."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("A feed's address must start with http or https.")
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode(errors="replace")


def fetch_documents(
    feeds: DataFrame,
    run_id: int,
    *,
    tasks: int = 8,
    requests_per_task: int = 4,
    get: Download = download,
) -> DataFrame:
    """Eagerly fetch every feed and return rows to append to the quote documents table.

    A failed request produces a null body, which is quarantined on load. Concurrency is limited to
    ``tasks * requests_per_task`` requests. The result is materialized, so later actions don't
    repeat the requests.
    """
    responses = (
        feeds.select("feed_id", "stock", "url")
        .repartition(tasks, "feed_id")
        .mapInArrow(
            partial(_fetch_batches, get, requests_per_task),
            "feed_id BIGINT, stock STRING, fetched_at TIMESTAMP_NTZ, body STRING",
        )
    )
    run_id_sql = f"{run_id:d}L"
    return materialize(
        responses.selectExpr(
            f"xxhash64({run_id_sql}, feed_id) AS document_id",
            f"{run_id_sql} AS run_id",
            "*",
        )
    )


def _fetch_batches(
    get: Download, requests: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(requests) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BODIES_PER_BATCH):
                feeds = batch.slice(offset, _BODIES_PER_BATCH)
                responses = pool.map(
                    partial(_fetch_response, get), feeds["url"].to_pylist()
                )
                timestamps, bodies = zip(*responses, strict=True)
                yield (
                    feeds.drop_columns("url")
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                    .append_column("body", pa.array(bodies, pa.string()))
                )


def _fetch_response(get: Download, url: str) -> tuple[datetime, str | None]:
    try:
        body = get(url)
    except (OSError, HTTPException, ValueError) as error:
        # Log only the exception type: the message may include a URL containing an API key.
        logging.getLogger(__name__).warning(
            "A feed failed with %s.", type(error).__name__
        )
        body = None
    return datetime.now(UTC).replace(tzinfo=None), body
