"""CSV output with the conventions of the original exports.

Header row, UTF-8, minimal quoting with doubled quotes, null and the empty
string both as an empty field, values written exactly (no trimming). Output is a folder of part
files written by the executors; rows keep the order given by `order_by`
inside each folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8"}


def run_tag(when: dt.datetime | None = None) -> str:
    """yyyyMMdd-HHmmss tag that keeps each run's output apart."""
    return (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d-%H%M%S")


def write_csv(df: DataFrame, path: str, columns: list[str], order_by: list[str] | None = None,
              partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write `columns` (plus partition columns) as CSV under `path`.

    With `partition_by`, each group gets its own folder, and rows are sorted
    by `order_by` inside it; without, rows are range-partitioned by
    `order_by`, so part files concatenate in order. An existing `path` is
    never replaced unless the caller passes mode='overwrite'.
    """
    parts = partition_by or []
    out = df.select(*parts, *columns, *[c for c in (order_by or []) if c not in columns + parts])
    if order_by and parts:
        # Ranges split a large group over tasks, and its part files still concatenate in order.
        out = out.repartitionByRange(*parts, *order_by).sortWithinPartitions(*parts, *order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out = out.select(*parts, *columns)
    writer = out.write.mode(mode).options(**CSV_OPTIONS)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)


def write_tagged_csv(df: DataFrame, root: str, columns: list[str], order_by: list[str] | None = None,
                     partition_by: list[str] | None = None, tag: str | None = None) -> str:
    """Write under `root/run_tag=<yyyyMMdd-HHmmss>`; returns the folder written."""
    path = f"{root.rstrip('/')}/run_tag={tag or run_tag()}"
    write_csv(df, path, columns, order_by, partition_by)
    return path


def read_csv(spark, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)

