"""Standard JSON only, clean snapshots only, totals over every source, streams in any file order."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbuzz.functions.payload import strict_json
from revbuzz.operators.mentions import device_mentions
from revbuzz.plans.widgets import latest_snapshot_per_keyword, pivot_daily
from revbuzz.sources.tables import read_table
from revbuzz.streaming import mentions as S


@pytest.mark.parametrize("text,value", [('{"a": 1}', "1"), (' {"a": 1} \n', "1"), ('{"a": 1} xyz', None), ('{"a": 1}, {"a": 2}', None),
                                        ("{'a': 1}", None), ('[{"a": 1}]', None), ("", None), (None, None), ('{"a": 1', None)])
def test_strict_json(spark, text, value):
    schema = T.StructType([T.StructField("a", T.StringType())])
    row = spark.createDataFrame([(text,)], "t string").select(strict_json(F.col("t"), schema)["a"].alias("a")).first()
    assert row.a == value


def test_total_counts_unnamed_sources(spark):
    counts = spark.createDataFrame([("d", "BLOG", 1), ("d", "PODCAST", 2)], "days string, source string, mentions long")
    row = pivot_daily(counts, ["BLOG"], "mentions").first()
    assert (row["BLOG"], row["ALL SOURCES"]) == (1, 3)


def test_uneven_snapshot_with_a_null_value_is_not_clean(spark, tmp_path):
    # Made-up snapshots: the newer one is uneven and also lacks a value.
    good = '{"query1":{"sources":[{"source":"A","mentions":[{"dateTime":1,"mention":3}]}]}}'
    bad = '{"query1":{"sources":[{"source":"A","mentions":[{"dateTime":1,"mention":null}]},{"source":"B","mentions":[]}]}}'
    rows = spark.createDataFrame([("old", good, "k", 1), ("new", bad, "k", 2)], "snapshot_id string, body string, keyword string, s int")
    rows.withColumn("captured_at", F.timestamp_seconds("s")).write.parquet(f"{tmp_path}/activity_snapshots.parquet")
    assert [r.snapshot_id for r in latest_snapshot_per_keyword(spark, str(tmp_path)).collect()] == ["old"]


def test_stream_counts_do_not_depend_on_files(spark, sf001, tmp_path):
    clean = (read_table(spark, sf001, "mentions").groupBy("mention_id").agg(F.min_by(F.struct("*"), "ingested_at").alias("m")).select("m.*"))
    clean = clean.withColumn("day", F.date_format("ts", "yyyy-MM-dd"))
    clean.repartition(8).select(*S.CLEAN_COLUMNS, "day").write.partitionBy("day").parquet(f"{tmp_path}/clean")
    S.start_hourly_volume(spark, f"{tmp_path}/clean", f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    expected = clean.where("ingested_at <= ts + INTERVAL 1 HOUR").count()
    assert S.hourly_volume(spark, f"{tmp_path}/out").agg(F.sum("mentions")).first()[0] == expected


def test_device_without_letters_is_found(spark):
    mentions = spark.createDataFrame([(1, "the ++ is good"), (2, "a Nova 5, new")], "mention_id long, content string")
    products = spark.createDataFrame([("++",), ("Nova 5",), ("Nova",)], "Device string")
    found = device_mentions(mentions, products).collect()
    assert sorted((r.mention_id, r.Device) for r in found) == [(1, "++"), (2, "Nova"), (2, "Nova 5")]
