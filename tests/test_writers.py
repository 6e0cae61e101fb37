"""Table and CSV writers: merges are idempotent, CSV output has the export header."""

import glob
import os
import tempfile

from compare import data_dir
from revbuzz.plans import crawls, html, reviews, widgets


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)


def _first_lines(root):
    files = sorted(glob.glob(os.path.join(root, "**", "*.csv"), recursive=True))
    assert files
    return {open(f, encoding="utf-8").readline().rstrip("\n") for f in files}


def test_csv_exports_carry_headers(spark):
    out = _tmp("exports")
    folders = crawls.write_review_export(spark, data_dir("sf0.01"), out, tag="20260101-000000")
    assert folders["reviews"].endswith("run_tag=20260101-000000")
    assert _first_lines(folders["reviews"]) == {"Device,Title,ReviewText,SubmissionTime,UserNickname,Rating"}
    path = html.write_latest_mentions(spark, data_dir("sf0.01"), out)
    assert _first_lines(path) == {"username,content,country,authority,time,date"}
    sent = widgets.write_sentiment_report(spark, data_dir("sf0.01"), out)
    assert _first_lines(sent["sentiment"]) == {"Sentiment,Positive,Neutral,Negative"}
    q = reviews.write_quarantine(spark, data_dir("sf0.01"), out)
    bad = spark.read.parquet(q["quarantine"])
    assert bad.count() == reviews.review_quarantine(spark, data_dir("sf0.01")).count()
    assert "reasons" in bad.columns


def test_daily_tables_as_csv_keep_their_rows_in_order(spark):
    out = _tmp("daily")
    table = widgets.daily_mentions(spark, data_dir("sf0.01"))
    path = widgets.write_daily_mentions(spark, data_dir("sf0.01"), out)
    days = [line.split(",")[0] for f in sorted(glob.glob(f"{path}/*.csv")) for line in open(f, encoding="utf-8").read().splitlines()[1:]]
    assert days == sorted(r.days for r in table.collect()) and _first_lines(path) == {",".join(table.columns)}
    path = widgets.write_activity_daily_table(spark, data_dir("sf0.01"), out)
    table = widgets.activity_daily_table(spark, data_dir("sf0.01"))
    assert _first_lines(path) == {",".join(table.columns[2:])}
    assert len(glob.glob(f"{path}/snapshot_id=*")) == table.select("snapshot_id").distinct().count()
