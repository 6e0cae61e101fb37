"""Reading integers the way the crawler did: int() of a number or numeric string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int(c: Column | str, dtype: str = "bigint") -> Column:
    """Number or numeric string truncated toward zero; anything else is null.

    JSON numbers are read into string fields (from_json keeps their text), so
    7, '7', 4.7 and '4.7' all arrive here as strings. Going through a wide
    decimal keeps every digit of large integers; 'NaN', 'x' and overflow give
    null instead of failing under ANSI mode.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast("decimal(38,9)").try_cast(dtype)
