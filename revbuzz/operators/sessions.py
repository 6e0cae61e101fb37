"""Splitting each key's events into sessions separated by long gaps.

A Window.partitionBy(key) would sort all of a key's events in one task, and
one account may post a tenth of all mentions. Events are instead cut into
(key, time bucket) slices: gaps inside a slice come from a window over the
slice; the gap before a slice's first event comes from the previous slice's
last event, found on a small per-slice summary table, which also gives each
slice its running session offset. A session may span any number of slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str = "ts", tiebreak: str | None = None,
               gap_seconds: int = 1800, bucket_seconds: int = 3600,
               session_col: str = "session_no") -> DataFrame:
    """Add `session_col`: 1-based session number within `key`.

    A new session starts where the time since the key's previous event
    exceeds `gap_seconds`; a gap of exactly `gap_seconds` continues it.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [])
    x = events.withColumn("__b", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    in_slice = Window.partitionBy(key, "__b").orderBy(*order)
    x = x.withColumn("__prev", F.lag(ts).over(in_slice))
    x = x.withColumn("__inner_start", (F.col("__prev").isNotNull()
                                       & (micros - F.unix_micros("__prev") > gap)).cast("int"))
    slices = x.groupBy(key, "__b").agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"),
                                       F.sum("__inner_start").alias("__inner"))
    across = Window.partitionBy(key).orderBy("__b")
    prev_last = F.lag("__last").over(across)
    first_starts = (prev_last.isNull()
                    | (F.unix_micros("__first") - F.unix_micros(prev_last) > gap)).cast("int")
    slices = (slices.withColumn("__first_start", first_starts)
              .withColumn("__starts", F.col("__inner") + F.col("__first_start")))
    slices = slices.withColumn(
        "__offset", F.coalesce(F.sum("__starts").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)))
    joined = x.join(slices.select(key, "__b", "__first_start", "__offset"), [key, "__b"])
    is_start = F.when(F.col("__prev").isNull(), F.col("__first_start")).otherwise(F.col("__inner_start"))
    running = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn("__is_start", is_start).withColumn(
        session_col, (F.col("__offset") + F.sum("__is_start").over(running)).cast("bigint"))
    return out.drop("__b", "__prev", "__inner_start", "__first_start", "__offset", "__is_start")
