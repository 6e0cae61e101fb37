"""Records from saved HTML pages, extracted on the executors.

Each task parses its own pages (Arrow batches in, Arrow batches out), so the
work spreads with the pages and nothing passes through the Spark driver.
Filters and projections belong before this step: they cannot be pushed
through the Python boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from revbuzz.functions.html import records


def html_records(pages: DataFrame, key: str, html: str, record_tag: str, record_class: str,
                 fields: dict[str, str]) -> DataFrame:
    """One row per matching element: (key, pos, *fields), in document order.

    `fields` maps output column names to the class whose first descendant
    holds the value.
    """
    names, classes = list(fields), list(fields.values())
    key_type = pages.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("pos", IntegerType())]
                        + [StructField(n, StringType()) for n in names])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_key, doc in zip(batch[key], batch[html]):
                for pos, values in enumerate(records(doc if isinstance(doc, str) else None,
                                                     record_tag, record_class, classes)):
                    rows.append([page_key, pos, *values])
            out = pd.DataFrame(rows, columns=[key, "pos", *names])
            out["pos"] = out["pos"].astype("int32")
            yield out

    return pages.select(key, html).mapInPandas(extract, schema)

