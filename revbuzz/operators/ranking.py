"""Ranking within groups without sending a whole group to one task.

A plain row_number over Window.partitionBy(key) sorts each key's rows in a
single task, so one hot key (a product with a third of all reviews) becomes
one giant task. Here rows are first cut into (key, bucket) slices, where the
bucket is a coarse value that orders the same way as the ranking (for
example the day of a timestamp ranked by that timestamp). Slice sizes are
counted with a partial aggregation, running offsets are computed on that
small table, and each slice is ranked on its own. The final rank is the
slice offset plus the rank inside the slice, exactly a row_number over the
whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, key: list[str], order: list[Column], bucket: Column,
                bucket_desc: bool, rank_col: str = "rank") -> DataFrame:
    """Add `rank_col`: 1-based row_number within `key` ordered by `order`.

    `bucket` must be monotone in `order`'s leading term: rows of a smaller
    bucket (larger when `bucket_desc`) rank before every row of a later
    bucket; null buckets rank last. `order` must be a total order (end it
    with a unique column) so ranks are deterministic.
    """
    b = "__bucket"
    sliced = df.withColumn(b, bucket)
    bucket_order = F.col(b).desc_nulls_last() if bucket_desc else F.col(b).asc_nulls_last()
    sizes = sliced.groupBy(*key, b).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*key).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(running), F.lit(0))).drop("__n")
    cond = [sliced[k].eqNullSafe(offsets[k]) for k in key] + [sliced[b].eqNullSafe(offsets[b])]
    joined = sliced.join(offsets, cond, "inner").select(sliced["*"], offsets["__before"])
    local = Window.partitionBy(*[F.col(k) for k in key], F.col(b)).orderBy(*order)
    return (joined.withColumn(rank_col, (F.row_number().over(local) + F.col("__before")).cast("int"))
            .drop(b, "__before"))
