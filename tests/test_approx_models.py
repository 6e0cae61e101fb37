"""Approximate reports against exact counts, and model quality on held-out rows."""

import math

import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir
from revbuzz.operators.reviews import current_reviews
from revbuzz.plans import mentions, models, reviews


def _mentions(scale="sf0.01"):
    m = pd.read_parquet(f"{data_dir(scale)}/mentions.parquet")
    return m.sort_values("ingested_at", kind="stable").drop_duplicates("mention_id")


def test_daily_unique_authors_within_tolerance(spark):
    m = pd.read_parquet(f"{data_dir('sf0.01')}/mentions.parquet")
    m["day"] = pd.to_datetime(m["ts"], utc=True).dt.date
    exact = m.groupby(["source", "day"]).agg(mentions=("mention_id", "nunique"), authors=("username", "nunique"))
    got = mentions.approx_daily_unique_authors(spark, data_dir("sf0.01")).toPandas().set_index(["source", "day"])
    assert len(got) == len(exact)
    joined = exact.join(got, rsuffix="_got")
    assert (joined["mentions"] == joined["mentions_got"]).all()
    assert (abs(joined["authors_estimate"] - joined["authors"]) <= 0.05 * joined["authors"]).all()


def test_top_terms_within_tolerance(spark):
    counts = _mentions()["content"].str.lower().str.findall(r"[^\W_]+").explode().value_counts()
    kth = counts.iloc[99]
    got = mentions.approx_top_terms(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == 100
    for term, est in zip(got["term"], got["count_estimate"]):
        assert abs(est - counts[term]) <= 0.02 * counts[term]
        assert counts[term] >= 0.98 * kth
    assert set(counts[counts > 1.02 * kth].index) <= set(got["term"])


def test_review_length_quantiles_ranks(spark):
    rec = pd.read_parquet(f"{data_dir('sf0.01')}/review_records.parquet")
    cur = rec.sort_values("LastModificationTime").drop_duplicates("Id", keep="last")
    cur = cur.assign(words=cur["ReviewText"].map(lambda t: len(t.split()) if isinstance(t, str) else 0))
    cur = cur[cur["words"] > 0]
    got = reviews.approx_review_length_quantiles(spark, data_dir("sf0.01")).toPandas().set_index("ProductId")
    assert set(got.index) == set(cur["ProductId"])
    for pid, g in cur.groupby("ProductId"):
        values = sorted(g["words"])
        n = len(values)
        assert got.loc[pid, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[pid, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sentiment_model_quality(spark):
    pred = models.mention_sentiment_model(spark, data_dir("sf0.01")).toPandas()
    m = _mentions()
    assert pred["mention_id"].is_unique and set(pred["mention_id"]) == set(m["mention_id"])
    assert set(pred["predicted"]) <= {"positive", "neutral", "negative"}
    held = m[(m["mention_id"] % 5 == 0) & m["sentiment"].notna()].merge(pred, on="mention_id")
    assert (held["predicted"] == held["sentiment"]).mean() >= 0.60


def test_rating_model_quality(spark):
    folder = data_dir("sf0.01")
    pred = models.review_rating_model(spark, folder)
    cur = current_reviews(spark.read.parquet(f"{folder}/review_records.parquet")
                          .select("Id", "LastModificationTime", "Rating"))
    train_median = cur.where((F.pmod("Id", F.lit(5)) != 0) & F.col("Rating").between(1, 5)) \
        .agg(F.percentile("Rating", 0.5)).first()[0]
    held = pred.join(cur, "Id").where((F.pmod("Id", F.lit(5)) == 0) & F.col("Rating").between(1, 5))
    mae = held.agg(F.avg(F.abs(F.col("predicted") - F.col("Rating")))).first()[0]
    base = held.agg(F.avg(F.abs(F.lit(train_median) - F.col("Rating")))).first()[0]
    assert pred.count() == cur.count()
    assert mae <= 0.8 and mae < base
