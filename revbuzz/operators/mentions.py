"""Operators over raw social-media mentions.

A mention may be delivered more than once; copies share mention_id and every
column except ingested_at. Most reports count each mention_id once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbuzz.functions.text import (contains_whole_word, contains_whole_word_col, first_term,
                                    normalise_code, terms)

MENTION_COLUMNS = ["mention_id", "ts", "ingested_at", "source", "username", "country",
                   "language", "content", "authority", "sentiment"]
SENTIMENTS = ["positive", "neutral", "negative"]


def distinct_mentions(mentions: DataFrame, *columns: str) -> DataFrame:
    """One row per mention_id with `columns`, taken from its first delivery.

    Copies should agree on every column but ingested_at; taking the copy with
    the least ingested_at keeps the result deterministic even when they do
    not. min_by aggregates partially in every map task, so repeated
    deliveries collapse before the shuffle.
    """
    cols = [c for c in dict.fromkeys(columns) if c not in ("mention_id", "ingested_at")]
    if not cols:
        return mentions.select("mention_id").distinct()
    agg = mentions.groupBy("mention_id").agg(F.min_by(F.struct(*cols), "ingested_at").alias("__m"))
    return agg.select("mention_id", *[F.col(f"__m.{c}").alias(c) for c in cols])


def first_deliveries_where(mentions: DataFrame, predicate: Column, *columns: str) -> DataFrame:
    """Mentions whose first delivery satisfies `predicate`, one row each.

    Equal to filtering distinct_mentions, but only matching rows are
    shuffled: the first-delivery time per mention_id comes from a small
    fixed-width aggregation, the predicate runs right after the scan, and a
    semi-join keeps only first deliveries.
    """
    return keep_first_deliveries(mentions.where(predicate), mentions, *columns)


def keep_first_deliveries(rows: DataFrame, mentions: DataFrame, *columns: str) -> DataFrame:
    """Those of `rows`, drawn from `mentions`, that stem from a mention's first delivery; one row per mention and `columns`."""
    cols = [c for c in dict.fromkeys(columns) if c not in ("mention_id", "ingested_at")]
    firsts = mentions.groupBy("mention_id").agg(F.min("ingested_at").alias("ingested_at"))
    # Copies collapse inside each map task (partial aggregation) before the
    # shuffle, so even a mention delivered millions of times sends one row
    # per task. A group whose earliest arrival is the mention's first
    # delivery is the first delivery.
    kept = (rows.groupBy("mention_id", *cols)
            .agg(F.min("ingested_at").alias("ingested_at")))
    return kept.join(firsts, ["mention_id", "ingested_at"], "left_semi").drop("ingested_at")


def first_deliveries(mentions: DataFrame) -> DataFrame:
    """One row per mention_id from its earliest delivery, with copy counts.

    Adds first_ingested_at (least ingested_at) and copies (rows delivered).
    """
    others = [c for c in mentions.columns if c not in ("mention_id", "ingested_at")]
    agg = mentions.groupBy("mention_id").agg(
        F.min_by(F.struct(*others), "ingested_at").alias("__m"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("mention_id", *[F.col(f"__m.{c}").alias(c) for c in others],
                      "first_ingested_at", "copies")


def normalise_facets(mentions: DataFrame) -> DataFrame:
    """country stripped and upper-cased, language stripped and lower-cased."""
    return (mentions.withColumn("country", normalise_code("country", upper=True))
            .withColumn("language", normalise_code("language", upper=False)))


def facet_predicate(country: str = "US", language: str = "en") -> Column:
    return ((normalise_code("country", True) == country.upper())
            & (normalise_code("language", False) == language.lower()))


def keyword_predicate(keyword: str) -> Column:
    return contains_whole_word("content", keyword)


def sentiment_share_columns(n: Column) -> list[Column]:
    return [(F.count(F.when(F.col("sentiment") == s, 1)) / n).alias(s) for s in SENTIMENTS]


def mention_terms(mentions: DataFrame) -> DataFrame:
    """(mention_id, term, occurrences) for every term of every mention, given one row per mention.

    Each text is counted by itself: its sorted terms hold equal ones side by
    side, and `last` has the place where each run ends. So no task keeps the
    terms of more than one mention.
    """
    texts = mentions.select("mention_id", F.sort_array(terms("content")).alias("words"))
    ends = F.transform("words", lambda word, i: F.when(~F.get("words", i + 1).eqNullSafe(word), i + 1))
    runs = texts.withColumn("last", F.filter(ends, lambda end: end.isNotNull()))
    counted = F.transform("last", lambda end, i: F.struct(
        F.get("words", end - 1).alias("term"),
        (end - F.coalesce(F.get("last", i - 1), F.lit(0))).cast("bigint").alias("occurrences")))
    return runs.select("mention_id", F.inline(counted))


def device_mentions(mentions: DataFrame, products: DataFrame, carry: tuple[str, ...] = (), name: str = "Device") -> DataFrame:
    """(mention_id, Device, *carry) for every catalogue device a mention names, or every other name in column `name`.

    A device is named where the lower-cased content holds the lower-cased
    name with no letter or digit on either side. Any such occurrence also
    holds the device's first term as a whole term of the content, so
    candidates come from an equi-join of each mention's distinct terms with
    the devices' first terms, and only those pairs are checked with the exact
    pattern; no mention is paired with every device.

    A device whose name holds no letter or digit has no term; such devices
    share an empty one that every mention has. The catalogue is joined without
    a hint: Spark broadcasts it while its measured size is small, and the check
    then runs in the same pass as the scan.
    """
    devices = products.select(name).distinct().withColumn("__key", F.coalesce(first_term(name), F.lit("")))
    texts = mentions.select(*dict.fromkeys(["mention_id", "content", *carry]))
    exact = contains_whole_word_col(F.col("content"), F.col(name))
    keyed = texts.withColumn("__key", F.explode(F.array_append(F.array_distinct(terms("content")), F.lit(""))))
    return keyed.join(devices, "__key").where(exact).select("mention_id", name, *carry)
