"""A strict export writes a crawl whole or not at all."""

import glob
import json

import pytest

from compare import data_dir
from revbuzz.plans import crawls
from revbuzz.sources.csv_sink import read_csv

GOOD = {"Id": "1", "ProductId": "dev1", "Title": "t", "ReviewText": "x", "SubmissionTime": "2025-06-07T23:30:00.000-05:00", "UserNickname": None, "Rating": "4"}
BROKEN = {"bad_rating": {"Rating": "n/a"}, "bad_time": {"SubmissionTime": "2025-02-30"}, "null_text": {"ReviewText": None},
          "null_title": {"Title": None}, "unknown_product": {"ProductId": "dev9"}}


def _store(spark, folder, crawl_reviews):
    """Store one made-up page per crawl."""
    pages = []
    for crawl, (total, reviews) in crawl_reviews.items():
        body = json.dumps({"BatchedResults": {"q0": {"TotalResults": total, "Results": reviews}}})
        pages.append((crawl, 0, crawl, 200, f"call({body});"))
    df = spark.createDataFrame(pages, "crawl_id string, offset long, at string, status int, body string")
    df.selectExpr("crawl_id", "offset", "timestamp_seconds(1) AS fetched_at", "status", "body").write.parquet(f"{folder}/review_pages.parquet")
    spark.createDataFrame([("dev1", "Nova")], "ProductId string, Device string").write.parquet(f"{folder}/products.parquet")


@pytest.mark.parametrize("rule", BROKEN)
def test_strict_table_fails_on_each_broken_rule(spark, tmp_path, rule):
    _store(spark, tmp_path, {"c": (2, [GOOD, GOOD | BROKEN[rule]])})
    assert crawls.review_export(spark, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match=rule):
        crawls.review_export(spark, str(tmp_path), strict=True).collect()


def test_held_back_crawls_leave_no_row(spark, tmp_path):
    stored = {"good": (1, [GOOD]), "empty": (0, []), "short": (5, [GOOD])} | {rule: (2, [GOOD, GOOD | change]) for rule, change in BROKEN.items()}
    stored["several"] = (9, [GOOD | BROKEN["null_text"] | BROKEN["bad_time"], GOOD | BROKEN["null_title"]])
    _store(spark, tmp_path, stored)
    out = crawls.write_strict_review_export(spark, str(tmp_path), f"{tmp_path}/out")
    verdicts = {r.crawl_id: (r.exported, r.reviews, r.bad_reviews, r.reasons) for r in spark.read.parquet(out["verdicts"]).collect()}
    assert verdicts == {"good": (True, 1, 0, []), "empty": (True, 0, 0, []), "short": (False, 1, 0, ["incomplete"]),
                        "several": (False, 2, 2, ["bad_time", "incomplete", "null_text", "null_title"]), **{rule: (False, 2, 1, [rule]) for rule in BROKEN}}
    assert {path.split("crawl_id=")[1].split("/")[0] for path in glob.glob(f"{out['reviews']}/*/*.csv")} == {"good"}


def test_all_good_crawls_are_written_whole(spark, tmp_path):
    out = crawls.write_strict_review_export(spark, data_dir("sf0.1"), str(tmp_path))
    passing = {r.crawl_id: r.reviews for r in spark.read.parquet(out["verdicts"]).where("exported and reviews > 0").collect()}
    assert passing and {r.crawl_id: r["count"] for r in read_csv(spark, out["reviews"]).groupBy("crawl_id").count().collect()} == passing
