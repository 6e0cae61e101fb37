"""Column functions on hand-written edge cases and against Python's own rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revbuzz.functions.numbers import to_int
from revbuzz.functions.text import (collapse_whitespace, contains_whole_word, contains_whole_word_col,
                                    strip_repost_prefix, strip_text, word_count)
from revbuzz.functions.time import epoch_ms_day, submission_instant, week_monday, written_date

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_class_equals_python_isspace(spark):
    every = "".join(chr(c) for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF)
    spaces = [c for c in every if c.isspace()]
    got = _one(spark, lambda c: F.regexp_replace(c, r"[^\t-\r\x1c-\x20\x85\p{Z}]", ""), every)
    assert list(got) == spaces


def test_strip_and_collapse_cases(spark):
    text = "\t Good  (mostly)\n\n　 and  light 　"
    assert _one(spark, strip_text, text) == "Good  (mostly)\n\n　 and  light"
    assert _one(spark, collapse_whitespace, text) == "Good (mostly) and light"
    assert _one(spark, collapse_whitespace, " \t　 ") == ""
    assert _one(spark, strip_text, None) is None


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab,é😀")), max_size=30))
def test_cleanup_equals_python(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(
        strip_text("v").alias("s"), collapse_whitespace("v").alias("c"), word_count("v").alias("n")).first()
    assert row["s"] == text.strip()
    assert row["c"] == " ".join(text.split())
    assert row["n"] == len(text.split())


def test_written_date_and_instant(spark):
    assert _one(spark, written_date, "2017-06-07T23:30:00.000-05:00") == dt.date(2017, 6, 7)
    assert _one(spark, written_date, "junk") is None
    assert _one(spark, written_date, "2017-02-30T00:00:00.000Z") is None
    assert _one(spark, written_date, "2017-6-7T00:00:00.000Z") is None
    got = _one(spark, submission_instant, "2017-06-07T23:30:00.000-05:00")
    assert got == dt.datetime(2017, 6, 8, 4, 30)
    assert _one(spark, submission_instant, "2017-06-07T23:30:00.000Z") == dt.datetime(2017, 6, 7, 23, 30)
    assert _one(spark, submission_instant, "2017-06-07 23:30") is None


def test_to_int_truncates_numbers_and_numeric_strings(spark):
    df = spark.createDataFrame([("5",), ("4.7",), ("-4.7",), ("x",), ("n/a",), (None,), ("12.7",)], "v string")
    assert [r[0] for r in df.select(to_int("v")).collect()] == [5, 4, -4, None, None, None, 12]


def test_epoch_day_in_time_zones(spark):
    ms = 1496808000000
    assert _one(spark, lambda c: epoch_ms_day(c, "UTC"), ms, "bigint") == "2017-06-07"
    assert _one(spark, lambda c: epoch_ms_day(c, "America/New_York"), ms, "bigint") == "2017-06-07"
    assert _one(spark, lambda c: epoch_ms_day(c, "America/Los_Angeles"), ms, "bigint") == "2017-06-06"


def test_week_monday(spark):
    assert _one(spark, week_monday, dt.date(2026, 1, 4), "date") == dt.date(2025, 12, 29)
    assert _one(spark, week_monday, dt.date(2026, 1, 5), "date") == dt.date(2026, 1, 5)


def test_keyword_whole_word(spark):
    rows = ["That, is it", "thatin", "#Telvora rocks", "Telvora-branded", "telvoras", "telvorafan",
            "TELVORA's", "x telvora", "telvora"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = [r[0] for r in df.select(contains_whole_word("v", "that")).collect()]
    assert got == [True, False, False, False, False, False, False, False, False]
    got = [r[0] for r in df.select(contains_whole_word("v", "Telvora")).collect()]
    assert got == [False, False, True, True, False, False, True, True, True]


def test_device_pattern_escapes_and_bounds(spark):
    df = spark.createDataFrame([("love my aero 7 pro!", "Aero 7"), ("aero 7x", "Aero 7"),
                                ("the (c+) model", "(C+)"), ("aero 77", "Aero 7")], "t string, d string")
    got = [r[0] for r in df.select(contains_whole_word_col(F.col("t"), F.col("d"))).collect()]
    assert got == [True, False, True, False]


def test_repost_prefix(spark):
    # Made-up repost texts for the test.
    df = spark.createDataFrame([("RT @a_1: RT @bé: hello",), ("RT @x:hello",), ("rt @x: hi",)], "v string")
    assert [r[0] for r in df.select(strip_repost_prefix("v")).collect()] == ["hello", "RT @x:hello", "rt @x: hi"]


def test_day_labels_ignore_session_time_zone(spark):
    from compare import data_dir, spark_rows
    from revbuzz.plans import mentions, widgets
    folder = data_dir("sf0.001")
    before = (spark_rows(mentions.source_daily_counts(spark, folder)),
              spark_rows(widgets.activity_points(spark, folder, tz="America/New_York")))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = (spark_rows(mentions.source_daily_counts(spark, folder)),
                 spark_rows(widgets.activity_points(spark, folder, tz="America/New_York")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
