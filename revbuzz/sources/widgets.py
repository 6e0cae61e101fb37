"""Decoding stored dashboard widget snapshots (JSON bodies).

Daily activity: {"query1": {"sources": [{"source": S, "mentions":
[{"dateTime": epoch_ms, "mention": v}, ...]}, ...]}}.
Overall sentiment: {"query1": [{"searchSource": S, "posTotalPerDecimal": p,
"neuTotalPerDecimal": n, "negTotalPerDecimal": g}, ...]}.
Values that may be numbers or strings are read as strings and converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from revbuzz.functions.payload import strict_json

POINT = StructType([StructField("dateTime", StringType()), StructField("mention", StringType())])
SERIES = StructType([StructField("source", StringType()), StructField("mentions", ArrayType(POINT))])
ACTIVITY_SCHEMA = StructType([StructField("query1", StructType([
    StructField("sources", ArrayType(SERIES))]))])

SHARE_FIELDS = ["posTotalPerDecimal", "neuTotalPerDecimal", "negTotalPerDecimal"]
SENTIMENT_ROW = StructType([StructField("searchSource", StringType())]
                           + [StructField(f, StringType()) for f in SHARE_FIELDS])
SENTIMENT_SCHEMA = StructType([StructField("query1", ArrayType(SENTIMENT_ROW))])


def activity_sources(body: Column) -> Column:
    """query1.sources as an array of series; null unless the body is JSON with that array."""
    return strict_json(body, ACTIVITY_SCHEMA)["query1"]["sources"]


def sentiment_rows(body: Column) -> Column:
    """query1 as an array of sentiment rows; null unless the body is JSON with that array."""
    return strict_json(body, SENTIMENT_SCHEMA)["query1"]


def share(c: Column) -> Column:
    """A share as a double, exactly as given; null when missing or not numeric."""
    return c.try_cast("double")
