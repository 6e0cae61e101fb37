"""Streaming jobs over arriving mention deliveries.

Deliveries land as Parquet files in a folder; the jobs read them as a
Structured Streaming file source with an explicit schema, in arrival order,
and keep their progress in a checkpoint folder, so a stopped job resumes
where it left off.

- ingest: the clean mention table, each mention_id once, from its first
  delivery. Ids grow with time, so a batch is compared only with known ids
  between its own least and greatest, which Parquet statistics find quickly.
- daily counts: a day is written once, when the watermark shows that no
  mention of it can still arrive in time. Late mentions are recorded apart.
- hourly volume: each micro-batch of the clean stream writes its counts per
  hour under its batch id (a replay overwrites the same folder), and readers
  add them up, so the order in which files are read does not matter.

In a quiet time, or at the end of a feed, `write_heartbeat` tells the jobs how late it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from revbuzz.functions.text import normalise_code
from revbuzz.functions.time import utc_day
from revbuzz.session import checkpoint_root

MENTION_SCHEMA = StructType([
    StructField("mention_id", LongType()), StructField("ts", TimestampType()),
    StructField("ingested_at", TimestampType()), StructField("source", StringType()),
    StructField("username", StringType()), StructField("country", StringType()),
    StructField("language", StringType()), StructField("content", StringType()),
    StructField("authority", IntegerType()), StructField("sentiment", StringType()),
])
CLEAN_COLUMNS = [f.name for f in MENTION_SCHEMA.fields]


def read_deliveries(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving delivery files as a stream (oldest files first)."""
    return (spark.readStream.schema(MENTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def _first_copies(batch: DataFrame) -> DataFrame:
    others = [c for c in CLEAN_COLUMNS if c not in ("mention_id", "ingested_at")]
    g = batch.groupBy("mention_id").agg(F.min_by(F.struct(*others), "ingested_at").alias("__m"),
                                        F.min("ingested_at").alias("ingested_at"))
    return g.select("mention_id", "ingested_at", *[F.col(f"__m.{c}").alias(c) for c in others])


def ingest_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    """Append the batch's new mentions (first copies) to the clean table."""
    checkpoint_root(spark)
    first = _first_copies(batch.where(F.col("mention_id").isNotNull()))
    first = (first.withColumn("country", normalise_code("country", True))
             .withColumn("language", normalise_code("language", False))
             .withColumn("day", utc_day("ts"))).checkpoint(eager=True)
    # Appending nothing makes sure that there is a table to read.
    first.limit(0).write.mode("append").partitionBy("day").parquet(table_dir)
    low, high = first.agg(F.min("mention_id"), F.max("mention_id")).first()
    known = spark.read.schema("mention_id long").parquet(table_dir).where(F.col("mention_id").between(low, high))
    new = first.join(known, "mention_id", "left_anti")
    new.select(*CLEAN_COLUMNS, "day").write.mode("append").partitionBy("day").parquet(table_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    writer = (read_deliveries(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(lambda df, _: ingest_batch(spark, df, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean(spark: SparkSession, table_dir: str, files_per_batch: int = 16) -> DataFrame:
    """The clean table as a stream: every mention once, as it is appended."""
    schema = StructType(MENTION_SCHEMA.fields + [StructField("day", StringType())])
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_dir).drop("day"))


def _on_time(lateness_hours: int):
    return F.col("ingested_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness_hours} HOURS")


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
           summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Write each micro-batch, summarised, under its batch id.

    The folder belongs to this job: a batch replayed after a failure replaces
    only what the same batch wrote before, which keeps the output exact.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _accounts_per_window(window: str) -> Callable[[DataFrame], DataFrame]:
    """Mentions per source, window and account; such counts of several batches add up."""
    return lambda batch: (batch.groupBy("source", F.window("ts", window).alias("w"), "username").count()
                          .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                  "username", F.col("count").alias("mentions")))


def start_hourly_volume(spark: SparkSession, table_dir: str, out_dir: str, checkpoint_dir: str,
                        lateness_hours: int = 1, available_now: bool = True):
    """Hourly volume per source of mentions that arrived in time; read it with `hourly_volume`."""
    counted = read_clean(spark, table_dir).where(_on_time(lateness_hours))
    return _start(counted, out_dir, checkpoint_dir, available_now, _accounts_per_window("1 hour"))


def write_heartbeat(spark: SparkSession, delivery_dir: str, at: dt.datetime) -> None:
    """Add a delivery without mentions, which says that nothing posted before `at` is on its way."""
    row = {"ts": at, "ingested_at": at}
    spark.createDataFrame([tuple(row.get(c) for c in CLEAN_COLUMNS)], MENTION_SCHEMA).write.parquet(delivery_dir)


def start_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, out_dir: str, checkpoint_dir: str,
                       lateness_hours: int = 24, files_per_batch: int = 1, available_now: bool = True):
    """Daily counts per source in two queries; read them with `daily_counts`.

    One counts the deliveries at `source_dir` that come in time. It knows a mention again for
    as long as a copy can still count, and writes a day once the day is closed.
    The other records the late mentions of the clean table at `table_dir`.
    """
    in_time = (read_deliveries(spark, source_dir, files_per_batch).where(_on_time(lateness_hours))
               .withWatermark("ts", f"{lateness_hours} hours").dropDuplicatesWithinWatermark(["mention_id"])
               .where(F.col("mention_id").isNotNull()))
    days = in_time.groupBy("source", F.window("ts", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("mentions"))
    writer = (days.select("source", utc_day("w.start").alias("day"), "mentions").writeStream.outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/counted"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    late = (read_clean(spark, table_dir).where(~_on_time(lateness_hours)).withColumn("day", utc_day("ts"))
            .select("source", "day", "mention_id"))
    return (writer.format("parquet").start(f"{out_dir}/counted"),
            _start(late, f"{out_dir}/late", f"{checkpoint_dir}/late", available_now))


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed days: mentions counted per source, and the late ones not counted so far."""
    counted = spark.read.schema("source string, day date, mentions long").parquet(f"{out_dir}/counted")
    late = (spark.read.schema("source string, day date, mention_id long").parquet(f"{out_dir}/late")
            .groupBy("source", "day").agg(F.count_distinct("mention_id").alias("dropped_late")))
    return counted.join(late, ["source", "day"], "left").select(
        "source", "day", "mentions", F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late"))


def hourly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mentions and distinct accounts of every source and hour."""
    accounts = (spark.read.parquet(out_dir).groupBy("source", "window_start", "window_end", "username")
                .agg(F.sum("mentions").alias("mentions")))
    return accounts.groupBy("source", "window_start", "window_end").agg(
        F.sum("mentions").alias("mentions"), F.count("username").alias("authors"))
