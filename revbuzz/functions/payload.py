"""Reading stored JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def strict_json(text: Column, schema: StructType) -> Column:
    """`text` as a struct; null unless it is exactly one JSON object in standard notation.

    A plain from_json ignores what follows the first value. Inside brackets
    that text becomes a second element or a syntax error, and both are seen.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), options)
    return F.when(F.size(values) == 1, F.get(values, 0))
