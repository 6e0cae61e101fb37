"""Skew-safe ranking, sessions and term counts against brute force."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from revbuzz.operators.mentions import mention_terms
from revbuzz.operators.ranking import rank_within
from revbuzz.operators.sessions import sessionize


def test_rank_within_equals_row_number(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [("hot" if i % 3 else f"k{i % 7}", i, base + dt.timedelta(hours=(i * 37) % 500)) for i in range(3000)]
    rows += [("hot", 5000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, id bigint, t timestamp")
    order = [F.col("t").desc_nulls_last(), F.col("id")]
    got = rank_within(df, ["k"], order, bucket=F.to_date("t"), bucket_desc=True)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    bad = got.join(want, ["k", "id"]).where(F.col("rank") != F.col("want")).count()
    assert bad == 0 and got.count() == len(rows)


def test_sessionize_equals_brute_force(spark):
    base = dt.datetime(2026, 1, 1)
    gaps = [0, 10, 30, 31, 5, 120, 29, 30, 30, 90, 1, 0, 45]
    rows, t = [], base
    for i, g in enumerate(gaps * 20):
        t = t + dt.timedelta(minutes=g)
        rows.append(("a" if i % 4 else "b", i, t))
    df = spark.createDataFrame(rows, "u string, id bigint, ts timestamp")
    got = {(r["u"], r["id"]): r["session_no"] for r in sessionize(df, "u", "ts", "id", 1800, 3600).collect()}
    want = {}
    for u in ("a", "b"):
        evs = sorted((ts, i) for uu, i, ts in rows if uu == u)
        s, prev = 0, None
        for ts, i in evs:
            if prev is None or (ts - prev).total_seconds() > 1800:
                s += 1
            want[(u, i)] = s
            prev = ts
    assert got == want


def test_terms_are_counted_within_each_mention(spark):
    texts = ["b a B, a! c", "a", "", "?!", None, "zz b zz b zz", "Ünï 5g 5G " * 500, None]
    rows = [(i if i < 7 else None, text) for i, text in enumerate(texts)]
    got = mention_terms(spark.createDataFrame(rows, "mention_id bigint, content string"))
    want = {(i, term, n) for i, text in rows for term, n in Counter(re.findall(r"[^\W_]+", (text or "").lower())).items()}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # Groups of every mention's terms would fill a task's memory.
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
