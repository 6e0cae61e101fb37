"""Review page decoding, planning and CSV output on made-up pages."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from revbuzz.sources import csv_sink
from revbuzz.sources.review_pages import decode_pages, expected_offsets, unnest_results, used_pages

RESULT = {"Id": "7", "ProductId": "dev0", "Title": " Good (mostly) ", "ReviewText": "fast\n\n and  light",
          "SubmissionTime": "2017-06-07T23:30:00.000-05:00", "UserNickname": None, "Rating": 5}


def _body(results, total=1, callback="cb", tail=")"):
    return callback + "(" + json.dumps({"BatchedResults": {"q0": {"TotalResults": total, "Results": results}}}) + tail


def _pages(spark, rows):
    return spark.createDataFrame(rows, "crawl_id string, offset bigint, fetched_at timestamp, status int, body string")


def test_decode_cases(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [
        ("c", 0, t, 200, _body([RESULT], tail=");\n")),
        ("c", 30, t, 200, "  " + _body([dict(RESULT, Title="a (b) c)", Rating="4.7")], callback="jQuery.cb_1")),
        ("c", 60, t, 503, "<html><body>Try later</body></html>"),
        ("c", 90, t, 200, "<html><body>oops</body></html>"),
        ("c", 120, t, 200, _body([RESULT])[:-40]),
        ("c", 150, t, 200, "cb({\"BatchedResults\": {\"q0\": {\"TotalResults\": 3}}})"),
    ]
    d = {r["offset"]: r for r in decode_pages(_pages(spark, rows)).collect()}
    assert d[0]["ok"] and d[0]["total_results"] == 1 and d[0]["n_results"] == 1 and d[0]["error"] is None
    assert d[30]["ok"]
    assert (d[60]["ok"], d[60]["error"]) == (False, "http_status")
    assert (d[90]["ok"], d[90]["error"]) == (False, "not_jsonp")
    assert d[120]["error"] in ("not_jsonp", "bad_json") and not d[120]["ok"]
    assert (d[150]["ok"], d[150]["error"]) == (False, "bad_json")
    unnested = {r["offset"]: r for r in unnest_results(used_pages(decode_pages(_pages(spark, rows)))).collect()}
    assert unnested[30]["Title"] == "a (b) c)" and unnested[30]["Rating"] == 4
    assert unnested[0]["Id"] == 7 and unnested[0]["UserNickname"] is None


def test_expected_offsets(spark):
    df = spark.createDataFrame([(0,), (30,), (31,), (None,)], "t bigint")
    got = [r[0] for r in df.select(expected_offsets(F.col("t"))).collect()]
    assert got == [[0], [0], [0, 30], [0]]


def test_csv_round_trip(spark):
    # Made-up values with the characters CSV must survive.
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", None, 1),
            ("", "x", "y", "z", "w", 2)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, n int")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_sink.write_csv(df, out, ["c1", "c2", "c3", "c4", "c5", "n"], order_by=["n"])
    back = csv_sink.read_csv(spark, out, "c1 string, c2 string, c3 string, c4 string, c5 string, n int")
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[-1])
    assert got[0] == ("a,b", 'say "hi"', "line1\nline2", "  padded  ", None, 1)
    assert got[1][1:] == ("x", "y", "z", "w", 2)
    # Like the original exports, an empty string and a null are both an empty field.
    assert got[1][0] is None
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith("c1,c2,c3,c4,c5,n\n")
    assert '"say ""hi"""' in text


def test_page_union_keeps_duplicates(spark):
    from revbuzz.sources.review_pages import page_union
    import datetime as dt
    a = _pages(spark, [("c", 0, dt.datetime(2026, 1, 1), 200, _body([RESULT]))])
    assert page_union(a, a, a).count() == 3


def test_strict_export_fails_on_bad_records(spark):
    import pytest
    from compare import data_dir
    from revbuzz.plans.crawls import review_export
    assert review_export(spark, data_dir("sf0.1")).where("Device IS NULL OR Title IS NULL").count() > 0
    with pytest.raises(Exception):
        review_export(spark, data_dir("sf0.1"), strict=True).collect()


def test_fetch_retries_only_retryable_failures():
    from revbuzz.sources.fetch import fetch_with_retries

    # A made-up flaky service for the test: answers come in the listed order.
    def service(answers):
        calls = iter(answers)

        def fetch(_request):
            status = next(calls)
            if status is None:
                raise ConnectionError("made-up network failure")
            return status, f"body {status}"

        return fetch

    assert fetch_with_retries(service([503, 429, 200]), "r", 4, 0.0) == (3, 200, "body 200")
    assert fetch_with_retries(service([404, 200]), "r", 4, 0.0) == (1, 404, "body 404")
    assert fetch_with_retries(service([None, 200]), "r", 4, 0.0) == (2, 200, "body 200")
    assert fetch_with_retries(service([500, 500, 500]), "r", 3, 0.0) == (3, 500, "body 500")


def test_fetch_pages_on_executors(spark):
    from revbuzz.sources.fetch import fetch_pages

    def make_fetch():
        seen = {}

        # Made-up service: every page fails once with 503, then answers.
        def fetch(request):
            seen[request] = seen.get(request, 0) + 1
            return (503, "") if seen[request] == 1 else (200, f"cb({request})")

        return fetch

    plan = spark.createDataFrame([("c", o, f"offset={o}") for o in range(0, 300, 30)],
                                 "crawl_id string, offset bigint, request string")
    got = fetch_pages(plan, make_fetch, max_attempts=3, backoff_seconds=0.0, concurrency=4).collect()
    assert len(got) == 10
    assert all(r["status"] == 200 and r["attempts"] == 2 and r["body"] == f"cb({r['request']})" for r in got)


def test_run_tag_format():
    import datetime as dt
    from revbuzz.sources.csv_sink import run_tag
    assert run_tag(dt.datetime(2026, 1, 2, 3, 4, 5)) == "20260102-030405"
