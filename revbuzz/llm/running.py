"""Totals over all rows before a row, for tables of any size.

A window over a whole table would sort it in one task. Here the rows are dealt
into ranges of the order, every range is added up, and the few totals give each
range what lies before it. Rows then only add up what precedes them in their range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbuzz.session import stored


def with_running_totals(rows: DataFrame, order: list[str], sizes: list[str]) -> DataFrame:
    """Add `row_no`, the number of rows before each, and for every column of `sizes` the sum before it as `<name>_before`.

    Nulls come first. Rows equal in `order` are interchangeable: they get different numbers, in any order.
    `rows` should be narrow and stored, since finding the ranges reads it once more.
    """
    counted = {"row_no": F.lit(1), **{f"{name}_before": F.col(name) for name in sizes}}
    # The ranges are stored with the rows: computed anew after a loss, their edges might move.
    ranged = stored(rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("range_no").agg(*[F.sum(size).alias(name) for name, size in counted.items()])
              .select("range_no", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_range") for name in counted]))
    within = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = [(F.col(f"{name}_range") + F.coalesce(F.sum(size).over(within), F.lit(0))).alias(name) for name, size in counted.items()]
    return ranged.join(ranges, "range_no").select(*rows.columns, *totals)
