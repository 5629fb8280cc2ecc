"""Fetch snapshots from source URLs on the executors."""

import time
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from http.client import HTTPException
from queue import Empty, SimpleQueue
from threading import Thread
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when
from pyspark.sql.types import BinaryType

from skyledger.functions.columns import evaluate_once, first_matching_label
from skyledger.functions.json_values import is_json
from skyledger.functions.times import timestamp_literal, to_epoch
from skyledger.schemas import schema
from skyledger.sources.landing import IDS_PER_MILLISECOND, landed_name

REQUEST_TIMEOUT_SECONDS = 30.0

_MAX_BUFFERED_RESPONSES = 64


def fetch_snapshots(
    sources: DataFrame,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
    schemes: Collection[str] = ("http", "https"),
    requests_per_task: int = 8,
) -> DataFrame:
    """Fetch each row's ``address`` and replace that column with ``status`` and ``payload`` (null unless ``ok``).

    The status is ``unreachable`` if the request fails, exceeds ``timeout`` seconds, or uses a URL scheme
    not in ``schemes``. It is ``not_json`` if the body is not a single UTF-8 JSON value.
    Every Spark action repeats the requests, so materialize the result before reusing it.
    """
    allowed_schemes = frozenset(schemes)

    def read_response(url: str, deadline: float, result_queue: SimpleQueue) -> None:
        body = bytearray()
        try:
            with urlopen(url, timeout=timeout) as response:
                while time.monotonic() < deadline and (
                    chunk := response.read1(1 << 16)
                ):
                    body += chunk
        except (OSError, ValueError, HTTPException):
            result_queue.put(None)
        else:
            result_queue.put(bytes(body) if time.monotonic() < deadline else None)

    def download(url: str | None) -> bytes | None:
        if url is None or url.partition(":")[0].lower() not in allowed_schemes:
            return None
        # Socket timeouts don't cover every blocking call, so run the request in a daemon thread that can be abandoned.
        result_queue = SimpleQueue()
        Thread(
            target=read_response,
            args=(url, time.monotonic() + timeout, result_queue),
            daemon=True,
        ).start()
        try:
            return result_queue.get(timeout=timeout)
        except Empty:
            return None

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    batch_slice = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    bodies = pa.array(
                        pool.map(download, batch_slice["address"].to_pylist()),
                        pa.binary(),
                    )
                    yield batch_slice.drop_columns("address").append_column(
                        "payload", bodies
                    )

    fetched_df = sources.mapInArrow(
        download_batches, schema(sources.drop("address").schema, payload=BinaryType())
    )
    payload = col("payload")
    failure_conditions = {
        "unreachable": payload.isNull(),
        "not_json": ~(is_valid_utf8(payload) & is_json(payload)),
    }
    return (
        fetched_df.withColumn("payload", payload.cast("string"))
        .withColumn(
            "status",
            evaluate_once(first_matching_label(failure_conditions, otherwise="ok")),
        )
        .withColumn("payload", when(col("status") == "ok", payload))
    )


def poll(
    spark: SparkSession, feed_urls: Mapping[str, str], now: datetime, **options
) -> DataFrame:
    """Fetch one snapshot per feed and return bronze rows with an additional ``status`` column."""
    first_id = int(to_epoch(now) * 1000) * IDS_PER_MILLISECOND
    source_rows = [
        (first_id + offset, *source)
        for offset, source in enumerate(sorted(feed_urls.items()))
    ]
    sources = spark.createDataFrame(
        source_rows, "snapshot_id long, feed string, address string"
    )
    landing_columns = {
        "landed_at": timestamp_literal(now),
        "file_name": landed_name(timestamp_literal(now)),
    }
    return fetch_snapshots(sources, **options).withColumns(landing_columns)
