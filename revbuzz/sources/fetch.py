"""Fetching planned review pages from a remote service, in parallel, with retries.

The plan is a DataFrame of page requests (one row per crawl and offset); the
fetch runs inside the executors through mapInPandas, so the number of
partitions bounds the concurrent requests and every task retries its own
failures with exponential backoff. Raw bodies are returned for storage
before decoding, so recomputing a downstream step never refetches.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

FETCHED_SCHEMA = StructType([
    StructField("crawl_id", StringType()), StructField("offset", LongType()),
    StructField("request", StringType()), StructField("attempts", IntegerType()),
    StructField("status", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

# Status codes worth retrying: rate limiting and server-side failures.
RETRY_STATUS = frozenset({429, 500, 502, 503, 504})

# Characters of fetched bodies that a task gathers before it hands them to Spark.
HELD_CHARACTERS = 4_000_000


def fetch_with_retries(fetch: Callable[[str], tuple[int, str]], request: str, max_attempts: int,
                       backoff_seconds: float) -> tuple[int, int, str | None]:
    """(attempts, status, body) of the last attempt; retries retryable statuses and errors."""
    status, body, attempt = 0, None, 0
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = fetch(request)
        except OSError:
            status, body = 0, None
        if status == 200 or (status not in RETRY_STATUS and status != 0):
            break
        if attempt < max_attempts and backoff_seconds > 0:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    return attempt, status, body


def fetch_pages(plan: DataFrame, make_fetch: Callable[[], Callable[[str], tuple[int, str]]],
                max_attempts: int = 3, backoff_seconds: float = 1.0,
                concurrency: int | None = None) -> DataFrame:
    """Fetch every planned request (columns crawl_id, offset, request).

    `make_fetch` is called once per task to build the fetch function (so
    connections or clients are created on the executor, not shipped).
    `concurrency` tasks fetch at a time, by default one per core of the cluster.
    Answers leave a task whenever HELD_CHARACTERS of them have come in, so its
    memory depends on neither the number of its requests nor the size of a plan's batch.
    """
    plan = plan.repartition(concurrency or plan.sparkSession.sparkContext.defaultParallelism)

    def answers(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[f.name for f in FETCHED_SCHEMA.fields])
        out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = make_fetch()
        for batch in batches:
            rows, held = [], 0
            for crawl_id, offset, request in zip(batch["crawl_id"], batch["offset"], batch["request"]):
                attempts, status, body = fetch_with_retries(fetch, request, max_attempts, backoff_seconds)
                rows.append((crawl_id, int(offset), request, attempts, status,
                             pd.Timestamp(dt.datetime.now(dt.timezone.utc)), body))
                held += len(body or "")
                if held >= HELD_CHARACTERS:
                    yield answers(rows)
                    rows, held = [], 0
            if rows:
                yield answers(rows)

    return plan.select("crawl_id", "offset", "request").mapInPandas(run, FETCHED_SCHEMA)


def fetch_and_store(plan: DataFrame, make_fetch: Callable[[], Callable[[str], tuple[int, str]]],
                    out_path: str, max_attempts: int = 3, backoff_seconds: float = 1.0,
                    concurrency: int | None = None) -> DataFrame:
    """Fetch the plan and write the raw answers to `out_path` before any use.

    Reading the stored answers back cuts the lineage at the fetch: if an
    executor is lost later, decoding recomputes from storage, never by
    fetching the pages again. Each run stores its answers in a folder of its
    own below `out_path`, and only these are returned.
    """
    fetched = fetch_pages(plan, make_fetch, max_attempts, backoff_seconds, concurrency)
    folder = f"{out_path}/fetch={uuid.uuid4().hex}"
    fetched.write.parquet(folder)
    return plan.sparkSession.read.parquet(folder)
