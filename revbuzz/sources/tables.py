"""Reading the stored tables.

Every table is one Parquet dataset named after the table inside a data folder.
Readers select only the columns a job needs, so the scan reads only those
columns and filters placed after it are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table `name` from `data_dir`, keeping only `columns` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
