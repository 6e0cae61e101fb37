"""Tables and streams over split and repeated loads and restarts, and tasks used by fetches."""

import datetime as dt
import tempfile
from collections import defaultdict
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from revbuzz.plans import crawls, mentions, reviews
from revbuzz.sources.fetch import fetch_and_store, fetch_pages
from revbuzz.sources.tables import read_table
from revbuzz.streaming import mentions as S


def _folder():
    return tempfile.mkdtemp(prefix="restarts-")


@pytest.mark.parametrize("write,read,report,table,time", [
    (mentions.write_mention_ingest, mentions.read_mention_ingest, mentions.mention_ingest, "mentions", "ingested_at"),
    (reviews.write_current_reviews, reviews.read_current_reviews, reviews.review_upsert, "review_records", "LastModificationTime"),
    (crawls.write_review_pages_merge, crawls.read_review_pages_merge, crawls.review_pages_merge, "review_pages", "fetched_at")])
def test_loads_in_parts_add_up(spark, write, read, report, table, time):
    source, parts, path = data_dir("odd"), [_folder(), _folder()], f"{_folder()}/table"
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    later = F.pmod(F.xxhash64(time), F.lit(2)) == 1
    for part, kept in zip(parts, (rows.where(later), rows.where(~later))):
        kept.write.parquet(f"{part}/{table}.parquet")
    for part in (parts[1], parts[0], parts[1]):
        write(spark, part, path)
    want = report(spark, source)
    assert spark_rows(read(spark, path).select(*want.columns)) == spark_rows(want)


def test_deliveries_are_counted_by_their_times(spark):
    deliveries = read_table(spark, data_dir("odd"), "mentions").collect()
    times, first = defaultdict(set), {}
    for r in deliveries:
        times[r.mention_id].add(r.ingested_at)
        first[r.mention_id] = min(first.get(r.mention_id, r.ingested_at), r.ingested_at)
    assert len(deliveries) > sum(map(len, times.values()))
    got = {r.mention_id: (r.copies, r.first_ingested_at) for r in mentions.mention_ingest(spark, data_dir("odd")).collect()}
    assert got == {i: (len(times[i]), first[i]) for i in times}


def _delivery(spark, folder, *rows):
    """Write made-up mentions, given as id, hours of posting and of arrival, and source."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, start + dt.timedelta(hours=ts), start + dt.timedelta(hours=at), source, "u", "us", "en", "text", 1, None) for i, ts, at, source in rows]
    spark.createDataFrame(rows, S.MENTION_SCHEMA).coalesce(1).write.parquet(folder)


def test_a_known_mention_posted_on_another_day_is_not_added_again(spark):
    root = _folder()
    for number, ts in enumerate((1, 30, 60)):
        _delivery(spark, f"{root}/in/{number}", (7, ts, 70 + number, "BLOG"), (8 + number, 1, 70 + number, "BLOG"))
        S.start_ingest(spark, f"{root}/in/*", f"{root}/clean", f"{root}/progress").awaitTermination()
    kept = spark.read.parquet(f"{root}/clean").select("mention_id", F.hour("ts").alias("h")).collect()
    assert sorted(map(tuple, kept)) == [(7, 1), (8, 1), (9, 1), (10, 1)]


def test_a_day_is_counted_once_and_only_when_closed(spark):
    root = _folder()

    def run():
        S.start_ingest(spark, f"{root}/in/*", f"{root}/clean", f"{root}/progress/ingest").awaitTermination()
        for query in S.start_daily_counts(spark, f"{root}/in/*", f"{root}/clean", f"{root}/out", f"{root}/progress/days"):
            query.awaitTermination()
        return sorted((r.source, r.day.day, r.mentions, r.dropped_late) for r in S.daily_counts(spark, f"{root}/out").collect())

    _delivery(spark, f"{root}/in/0", (1, 1, 2, "BLOG"), (2, 23, 24, "BLOG"), (3, 25, 26, "NEWS"))
    assert run() == []
    # A copy, a mention that is just in time, and one that is not.
    _delivery(spark, f"{root}/in/1", (2, 23, 46, "BLOG"), (4, 22.5, 46.5, "BLOG"), (5, 1, 47, "BLOG"), (6, 46, 47, "NEWS"))
    assert run() == []
    _delivery(spark, f"{root}/in/2", (7, 49, 49, "NEWS"))
    assert run() == [("BLOG", 1, 3, 1)]
    assert run() == [("BLOG", 1, 3, 1)]
    S.write_heartbeat(spark, f"{root}/in/3", dt.datetime(2026, 1, 9))
    assert run() == [("BLOG", 1, 3, 1), ("NEWS", 2, 2, 0), ("NEWS", 3, 1, 0)]


def test_fetch_uses_several_tasks_and_returns_its_own_answers(spark):
    plan = spark.range(64).select(F.lit("c").alias("crawl_id"), F.col("id").alias("offset"), F.col("id").cast("string").alias("request"))

    def make_fetch():
        from pyspark import TaskContext
        return lambda request: (200, str(TaskContext.get().partitionId()))
    out = _folder()
    for _ in range(2):
        got = fetch_and_store(plan, make_fetch, out).collect()
        assert len(got) == 64 and len({r.body for r in got}) > 1


def test_fetched_answers_leave_a_task_before_its_last_request():
    plan, asked = Mock(), []

    def fetch(request):
        asked.append(request)
        return 200, request.rjust(1_000_000)  # a made-up long body
    fetch_pages(plan, lambda: fetch, concurrency=1)
    run = plan.repartition().select().mapInPandas.call_args[0][0]
    requests = pd.DataFrame({"crawl_id": "c", "offset": range(40), "request": [str(i) for i in range(40)]})
    got = [(len(asked), part) for part in run(iter([requests]))]
    assert got[0][0] < 10 and max(part["body"].str.len().sum() for _, part in got) < 10_000_000
    assert [int(body) for _, part in got for body in part["body"]] == list(range(40))
