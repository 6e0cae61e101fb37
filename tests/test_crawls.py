"""Crawl reports against a plain-Python decoding of the same stored pages."""

import datetime as dt
import json
import math
import re

import pandas as pd

from compare import canon, data_dir, spark_rows
from revbuzz.plans import crawls

_WS = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
JSONP = re.compile(r"\A[" + re.escape(_WS) + r"]*[A-Za-z0-9_$.]+\((.*)\)[" + re.escape(_WS) + r"]*;?["
                   + re.escape(_WS) + r"]*\Z", re.S)


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) or math.isinf(f) else int(f)


def _results(status, body):
    if status != 200:
        return None
    m = JSONP.match(body)
    if not m:
        return None
    try:
        q0 = json.loads(m.group(1))["BatchedResults"]["q0"]
    except (ValueError, KeyError, TypeError):
        return None
    r = q0.get("Results") if isinstance(q0, dict) else None
    return r if isinstance(r, list) else None


def _used(scale):
    pages = pd.read_parquet(f"{data_dir(scale)}/review_pages.parquet")
    pages["results"] = [_results(s, b) for s, b in zip(pages["status"], pages["body"])]
    good = pages[pages["results"].notna()].sort_values("fetched_at", kind="stable")
    return pages, good, good.drop_duplicates(["crawl_id", "offset"], keep="last")


def _ts(v):
    return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()


def test_unnest_and_duplicates(spark):
    _, _, used = _used("sf0.1")
    rows, seen = [], {}
    for crawl_id, offset, results in zip(used["crawl_id"], used["offset"], used["results"]):
        for pos, r in enumerate(results):
            rows.append((crawl_id, offset, pos, _int(r.get("Id")), r.get("ProductId"), r.get("Title"),
                         r.get("ReviewText"), r.get("SubmissionTime"), r.get("UserNickname"), _int(r.get("Rating"))))
            seen.setdefault((crawl_id, _int(r.get("Id"))), []).append(offset)
    assert spark_rows(crawls.review_unnest(spark, data_dir("sf0.1"))) == canon(rows)
    dups = [(c, i, len(o), sorted(o)) for (c, i), o in seen.items() if len(o) > 1]
    assert spark_rows(crawls.crawl_duplicate_reviews(spark, data_dir("sf0.1"))) == canon(dups)


def test_export_cleans_like_python(spark):
    _, _, used = _used("sf0.1")
    devices = dict(pd.read_parquet(f"{data_dir('sf0.1')}/products.parquet")[["ProductId", "Device"]].values)

    def written(s):
        try:
            return dt.date.fromisoformat(s[:10]) if s and re.fullmatch(r"\d{4}-\d{2}-\d{2}", s[:10]) else None
        except ValueError:
            return None

    rows = []
    for crawl_id, offset, results in zip(used["crawl_id"], used["offset"], used["results"]):
        for pos, r in enumerate(results):
            title, text = r.get("Title"), r.get("ReviewText")
            rows.append((crawl_id, offset, pos, devices.get(r.get("ProductId")),
                         title.strip() if title is not None else None,
                         " ".join(text.split()) if text is not None else None,
                         written(r.get("SubmissionTime")), r.get("UserNickname"), _int(r.get("Rating"))))
    assert spark_rows(crawls.review_export(spark, data_dir("sf0.1"))) == canon(rows)


def test_pages_merge_latest_fetch_wins(spark):
    _, good, _ = _used("sf0.1")
    best, sightings, crawl_ids = {}, {}, {}
    for crawl_id, fetched_at, results in zip(good["crawl_id"], good["fetched_at"], good["results"]):
        for r in results:
            i = _int(r.get("Id"))
            sightings[i] = sightings.get(i, 0) + 1
            crawl_ids.setdefault(i, set()).add(crawl_id)
            if i not in best or fetched_at > best[i][0]:
                best[i] = (fetched_at, r)
    rows = [(i, r.get("ProductId"), _int(r.get("AuthorId")), r.get("Title"), r.get("ReviewText"),
             r.get("SubmissionTime"), r.get("UserNickname"), _int(r.get("Rating")), _ts(t), sightings[i],
             len(crawl_ids[i])) for i, (t, r) in best.items()]
    assert spark_rows(crawls.review_pages_merge(spark, data_dir("sf0.1"))) == canon(rows)


def test_crawl_plan_covers_each_total(spark):
    plan = crawls.review_crawl_plan(spark, data_dir("sf0.01")).toPandas()
    products = set(pd.read_parquet(f"{data_dir('sf0.01')}/products.parquet")["ProductId"])
    assert products <= set(plan["ProductId"])
    for pid, g in plan.groupby("ProductId"):
        total = g["total"].iloc[0]
        assert sorted(g["offset"]) == list(range(0, max(total, 1), 30))
        assert list(g.sort_values("offset")["page_no"]) == list(range(len(g)))
        assert all(f"productid%3Aeq%3A{pid}" in r and "contentlocale%3Aeq%3Aen_US" in r for r in g["request"])
