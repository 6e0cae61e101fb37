"""Reports for many keywords at once, on made-up mentions."""

import datetime as dt
import glob
import os

from revbuzz.plans import keywords

MENTION = ("mention_id long, ts timestamp, ingested_at timestamp, source string, username string, country string, "
           "language string, content string, authority int, sentiment string")


def _store(spark, folder, *rows):
    """Rows of id, day, arrival, source, country, text and sentiment."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, start + dt.timedelta(days=day), start + dt.timedelta(days=came), source, "u", country, "en", text, 1, sentiment)
            for i, day, came, source, country, text, sentiment in rows]
    spark.createDataFrame(rows, MENTION).write.parquet(f"{folder}/mentions.parquet")
    return str(folder)


def _sample(spark, folder):
    return _store(spark, folder,
                  (1, 0, 1, "BLOG", " us", "Red Kite, red sky", "positive"), (1, 0, 1, "BLOG", " us", "Red Kite, red sky", "positive"),
                  (2, 1, 1, "NEWS", "US", "red-kite over the sky", None), (3, 1, 1, "NEWS", "US", "A redkite, kites", "neutral"),
                  (4, 2, 2, "BLOG", "DE", "red kite", "negative"), (5, 3, 3, "BLOG", "US", "kite (+) sky", "negative"),
                  (6, 3, 4, "NEWS", "US", "a later text without it", None), (6, 3, 5, "NEWS", "US", "red kite", None))


def test_summary_has_a_row_for_every_keyword(spark, tmp_path):
    folder = _sample(spark, tmp_path)
    asked = ["red kite", "Red KITE", "kite", "(+)", "nothing like it", "kite (+)", "kite"]
    rows = {r.keyword: tuple(r)[1:8] for r in keywords.keyword_report(spark, folder, asked).collect()}
    assert rows == {"red kite": (1, 1, 1, 1, 0, 0, 3), "Red KITE": (1, 1, 1, 1, 0, 0, 3), "kite": (3, 3, 2, 1, 0, 1, 5),
                    "(+)": (0,) * 7, "nothing like it": (0,) * 7, "kite (+)": (1, 1, 1, 0, 0, 1, 2)}
    alone = keywords.keyword_report(spark, folder, ["kite"]).collect()
    assert tuple(alone[0])[1:8] == rows["kite"] and alone[0].newest_ts == dt.datetime(2026, 1, 4)
    assert keywords.keyword_report(spark, folder, []).count() == 0


def test_all_tables_are_written_under_one_tag(spark, tmp_path):
    folder = _sample(spark, tmp_path / "in")
    written = keywords.write_keyword_report(spark, folder, str(tmp_path / "out"), ["kite", "red kite", "(+)"], latest=2, tag="20260101-000000")

    def lines(table, keyword):
        files = sorted(glob.glob(f"{written[table]}/keyword={keyword}/*.csv"))
        return [line for f in files for line in open(f, encoding="utf-8").read().splitlines()[1:]]

    assert all(path.endswith("run_tag=20260101-000000") for path in written.values())
    assert lines("daily_mentions", "kite") == ["2026-01-01,1,,1", "2026-01-02,,1,1", "2026-01-04,1,,1"]
    assert lines("sentiment", "kite") == ["BLOG,2,0.5,0.0,0.5", "NEWS,1,0.0,0.0,0.0"]
    assert lines("top_terms", "red kite") == ["1,red,2", "2,kite,1", "3,sky,1"]
    assert [line.rsplit(",", 1)[1] for line in lines("latest_mentions", "kite")] == ["kite (+) sky", "red-kite over the sky"]
    assert sorted(os.listdir(written["top_terms"]))[-2:] == ["keyword=kite", "keyword=red kite"]


def test_graph_of_terms(spark, tmp_path):
    folder = _sample(spark, tmp_path)
    rows = {(r.term_a, r.term_b): (r.mentions, r.lift) for r in keywords.keyword_buzz_graph(spark, folder, "Kite", k=2).collect()}
    assert rows == {("red", "sky"): (2, 1.0)}
    assert keywords.keyword_buzz_graph(spark, folder, "Kite", stop_words=frozenset({"sky", "red"})).select("term_a", "term_b").collect() == [("over", "the")]
    assert keywords.keyword_buzz_graph(spark, folder, "absent").count() == 0
