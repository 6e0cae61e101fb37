"""Widget reports against a plain-Python reading of the same JSON bodies."""

import datetime as dt
import json
import math
import zoneinfo

import pandas as pd

from compare import canon, data_dir, spark_rows
from revbuzz.plans import widgets


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) or math.isinf(f) else int(f)


def _day(ms, tz="UTC"):
    return dt.datetime.fromtimestamp(ms / 1000, zoneinfo.ZoneInfo(tz)).strftime("%Y-%m-%d")


def _sources(body):
    try:
        j = json.loads(body)
        s = j["query1"]["sources"]
        return s if isinstance(s, list) else None
    except (ValueError, TypeError, KeyError):
        return None


def _snapshots(name="activity_snapshots"):
    return pd.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet")


def test_activity_points(spark):
    want = []
    for sid, body in zip(*[_snapshots()[c] for c in ("snapshot_id", "body")]):
        for sp, s in enumerate(_sources(body) or []):
            for p, m in enumerate(s.get("mentions") or []):
                ms = _int(m.get("dateTime"))
                want.append((sid, sp, s.get("source"), p, ms, _day(ms) if ms is not None else None,
                             _int(m.get("mention"))))
    assert spark_rows(widgets.activity_points(spark, data_dir("sf0.01"))) == canon(want)


def test_activity_series_align(spark):
    want = []
    for sid, body in zip(*[_snapshots()[c] for c in ("snapshot_id", "body")]):
        src = _sources(body) or []
        if not src:
            continue
        first = src[0].get("mentions") or []
        for p, point in enumerate(first):
            for sp, s in enumerate(src):
                ms = s.get("mentions") or []
                want.append((sid, p, sp, s.get("source"), _day(point["dateTime"], "America/New_York"),
                             _int(ms[p].get("mention")) if p < len(ms) else None))
    got = widgets.activity_series_align(spark, data_dir("sf0.01"), tz="America/New_York")
    assert spark_rows(got) == canon(want)


def _status(src):
    if src is None:
        return "bad_json", None, None
    if not src:
        return "no_sources", 0, None
    names = [s.get("source") for s in src]
    n_points = len(src[0].get("mentions") or [])
    times = [[m.get("dateTime") for m in (s.get("mentions") or [])] for s in src]
    if len(set(names)) < len(names):
        return "repeated_source", len(src), n_points
    if any(t != times[0] for t in times):
        return "uneven", len(src), n_points
    if any(_int(m.get("mention")) is None for s in src for m in (s.get("mentions") or [])):
        return "bad_value", len(src), n_points
    return "ok", len(src), n_points


def test_activity_snapshot_check(spark):
    snaps = _snapshots()
    want = [(sid, *_status(_sources(b))) for sid, b in zip(snaps["snapshot_id"], snaps["body"])]
    assert spark_rows(widgets.activity_snapshot_check(spark, data_dir("sf0.01"))) == canon(want)


def test_latest_snapshot_per_keyword(spark):
    snaps = _snapshots()
    best = {}
    for sid, cap, kw, body in zip(snaps["snapshot_id"], snaps["captured_at"], snaps["keyword"], snaps["body"]):
        src = _sources(body)
        if _status(src)[0] not in ("ok", "uneven"):
            continue
        key = (-pd.Timestamp(cap).value, sid)
        if kw not in best or key < best[kw][0]:
            total = sum(_int(m["mention"]) for s in src for m in s["mentions"])
            best[kw] = (key, (kw, sid, pd.Timestamp(cap).tz_convert("UTC").tz_localize(None).to_pydatetime(),
                              len(src), total))
    want = [v[1] for v in best.values()]
    assert spark_rows(widgets.latest_snapshot_per_keyword(spark, data_dir("sf0.01"))) == canon(want)


def _rows(body):
    try:
        q = json.loads(body)["query1"]
        return q if isinstance(q, list) else None
    except (ValueError, TypeError, KeyError):
        return None


def _f(v):
    try:
        return None if v is None or isinstance(v, bool) else float(v)
    except (TypeError, ValueError):
        return None


def test_sentiment_report_and_stack(spark):
    snaps = _snapshots("sentiment_snapshots")
    report, stack = [], []
    for sid, body in zip(snaps["snapshot_id"], snaps["body"]):
        for pos, r in enumerate(_rows(body) or []):
            shares = [_f(r.get(k)) for k in ("posTotalPerDecimal", "neuTotalPerDecimal", "negTotalPerDecimal")]
            report.append((sid, pos, r.get("searchSource"), *shares))
            start = 0.0
            for seg, s in zip(["Positive", "Neutral", "Negative"], shares):
                end = None if start is None or s is None else start + s
                stack.append((sid, pos, seg, r.get("searchSource"), s, start, end))
                start = end
    assert spark_rows(widgets.sentiment_report(spark, data_dir("sf0.01"))) == canon(report)
    assert spark_rows(widgets.sentiment_stack(spark, data_dir("sf0.01"))) == canon(stack)


def test_daily_mentions_total_is_row_sum(spark):
    df = widgets.daily_mentions(spark, data_dir("sf0.001")).toPandas()
    sources = [c for c in df.columns if c not in ("days", "ALL SOURCES")]
    assert sources[:2] == ["TWITTER", "INSTAGRAM"]
    assert (df[sources].fillna(0).sum(axis=1).astype(int) == df["ALL SOURCES"]).all()
    assert df["days"].is_unique


def _made_up_snapshots(spark):
    # Made-up widget bodies for the test: even, longer, shorter and shifted
    # second series, a repeated source, a bad value, no sources, a cut-off body.
    d1, d2, d3 = 1496808000000, 1496894400000, 1496980800000

    def body(*series):
        return json.dumps({"query1": {"sources": [
            {"source": name, "mentions": [{"dateTime": t, "mention": v} for t, v in pts]} for name, pts in series]}})

    rows = [
        ("even", body(("TWITTER_GRID", [(d1, "7"), (d2, 2)]), ("BLOG", [(d1, 1), (d2, 4.7)]))),
        ("longer", body(("A", [(d1, 1), (d2, 2)]), ("B", [(d1, 1), (d2, 2), (d3, 3)]))),
        ("shorter", body(("A", [(d1, 1), (d2, 2)]), ("B", [(d1, 5)]))),
        ("shifted", body(("A", [(d1, 1), (d2, 2)]), ("B", [(d2, 8), (d3, 9)]))),
        ("repeated", body(("A", [(d1, 1)]), ("A", [(d1, 2)]))),
        ("bad_value", body(("A", [(d1, 1), (d2, "n/a")]))),
        ("empty", json.dumps({"query1": {"sources": []}})),
        ("cut", body(("A", [(d1, 1)]))[:-5]),
    ]
    return spark.createDataFrame(rows, "snapshot_id string, body string")


def test_alignment_by_position(spark):
    got = {(r["snapshot_id"], r["pos"], r["source"]): (r["days"], r["value"])
           for r in widgets.align(_made_up_snapshots(spark)).collect()}
    assert got[("even", 0, "TWITTER_GRID")] == ("2017-06-07", 7)
    assert got[("even", 1, "BLOG")] == ("2017-06-08", 4)
    assert ("longer", 2, "B") not in got
    assert got[("shorter", 1, "B")] == ("2017-06-08", None)
    assert got[("shifted", 0, "B")] == ("2017-06-07", 8)
    assert not any(k[0] in ("empty", "cut") for k in got)


def test_snapshot_statuses(spark):
    got = {r["snapshot_id"]: (r["status"], r["n_sources"], r["n_points"])
           for r in widgets.check(_made_up_snapshots(spark)).collect()}
    assert got == {"even": ("ok", 2, 2), "longer": ("uneven", 2, 2), "shorter": ("uneven", 2, 2),
                   "shifted": ("uneven", 2, 2), "repeated": ("repeated_source", 2, 1),
                   "bad_value": ("bad_value", 1, 2), "empty": ("no_sources", 0, None),
                   "cut": ("bad_json", None, None)}


def test_daily_table_has_uneven_snapshots(spark, tmp_path):
    _made_up_snapshots(spark).write.parquet(f"{tmp_path}/activity_snapshots.parquet")
    got = {(r["snapshot_id"], r["days"]): (r["A"], r["B"], r["ALL SOURCES"]) for r in widgets.activity_daily_table(spark, str(tmp_path)).collect()}
    assert {k[0] for k in got} == {"even", "longer", "shorter", "shifted"} and len(got) == 8
    assert got[("shorter", "2017-06-08")] == (2, None, 2)
    assert got[("shifted", "2017-06-07")] == (1, 8, 9)


def test_activity_daily_table(spark):
    def usable(src):
        return _status(src)[0] in ("ok", "uneven") and all(_int(m["mention"]) is not None for s in src for m in s["mentions"])

    snaps = _snapshots()
    want, names = [], set()
    for sid, body in zip(snaps["snapshot_id"], snaps["body"]):
        src = _sources(body)
        if not usable(src):
            continue
        names.update(s["source"] for s in src)
    order = sorted(names)
    for sid, body in zip(snaps["snapshot_id"], snaps["body"]):
        src = _sources(body)
        if not usable(src):
            continue
        for p, point in enumerate(src[0]["mentions"]):
            by_name = {s["source"]: _int(s["mentions"][p]["mention"]) if p < len(s["mentions"]) else None for s in src}
            cells = [by_name.get(n) for n in order]
            want.append((sid, p, _day(point["dateTime"]), *cells, sum(c or 0 for c in cells)))
    got = widgets.activity_daily_table(spark, data_dir("sf0.01"))
    renames = {"TWITTER_GRID": "TWITTER", "INSTAGRAM_GRID": "INSTAGRAM"}
    assert got.columns == ["snapshot_id", "pos", "days", *[renames.get(n, n) for n in order], "ALL SOURCES"]
    assert spark_rows(got) == canon(want)
