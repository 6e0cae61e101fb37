"""Decoding stored answers of the review service (JSONP review pages).

A stored fetch is one row (crawl_id, offset, fetched_at, status, body). A good
body is `callback(<json>)`, optionally followed by ';', with outer
whitespace; the JSON is {"BatchedResults": {"q0": {"TotalResults": t,
"Results": [...]}}}. Decoding is one regexp_extract and one from_json with an
explicit schema, both JVM-side. Numbers that may arrive as numbers or
numeric strings (Rating, TotalResults, Id) are declared as strings, which
from_json fills with the number's text, and converted afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from revbuzz.functions.payload import strict_json
from revbuzz.functions.numbers import to_int
from revbuzz.functions.text import WS

RESULT_FIELDS = ["Id", "ProductId", "AuthorId", "ContentLocale", "IsRatingsOnly", "Title",
                 "ReviewText", "SubmissionTime", "UserNickname", "Rating"]
RESULT_SCHEMA = StructType([StructField(f, StringType()) for f in RESULT_FIELDS])
PAGE_SCHEMA = StructType([StructField("BatchedResults", StructType([StructField("q0", StructType([
    StructField("Limit", StringType()),
    StructField("Offset", StringType()),
    StructField("TotalResults", StringType()),
    StructField("Results", ArrayType(RESULT_SCHEMA)),
]))]))])

# Group 1 is the JSON inside `callback( ... )`, with an optional ';'.
JSONP_PATTERN = rf"(?s)\A{WS}*[A-Za-z0-9_$.]+\((.*)\){WS}*;?{WS}*\z"


def jsonp_payload(body: Column) -> Column:
    """The JSON text inside a JSONP wrapper, null if the wrapper does not match."""
    return F.when(body.rlike(JSONP_PATTERN), F.regexp_extract(body, JSONP_PATTERN, 1))


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode every stored fetch; rows are kept, failures carry an `error`.

    Adds `ok` (status 200, wrapper matches, JSON has an array Results),
    `has_total` (TotalResults present as well), `total_results`,
    `n_results`, `results` (array of raw result structs) and `error`
    ('http_status', 'not_jsonp' or 'bad_json'; null when ok). The body
    column is dropped once decoded.
    """
    payload = jsonp_payload(F.col("body"))
    q0 = strict_json(payload, PAGE_SCHEMA)["BatchedResults"]["q0"]
    d = (pages.withColumn("__payload", payload)
         .withColumn("__q0", F.when(F.col("status") == 200, q0)))
    results = F.col("__q0.Results")
    ok = (F.col("status") == 200) & results.isNotNull()
    total = to_int(F.col("__q0.TotalResults"))
    error = (F.when(F.col("status") != 200, F.lit("http_status"))
             .when(F.col("__payload").isNull(), F.lit("not_jsonp"))
             .when(results.isNull(), F.lit("bad_json")))
    return (d.withColumn("ok", ok)
            .withColumn("total_results", F.when(ok, total))
            .withColumn("has_total", ok & total.isNotNull())
            .withColumn("results", F.when(ok, results))
            .withColumn("n_results", F.when(ok, F.size(results)))
            .withColumn("error", error)
            .drop("__payload", "__q0", "body"))


def used_pages(decoded: DataFrame, require_total: bool = False) -> DataFrame:
    """Per (crawl_id, offset), the good fetch with the latest fetched_at.

    Retries and stored copies collapse in one aggregation on (crawl_id,
    offset); a page group holds only the few fetches of one offset.
    """
    good = decoded.where(F.col("has_total") if require_total else F.col("ok"))
    best = good.groupBy("crawl_id", "offset").agg(
        F.max_by(F.struct("fetched_at", "total_results", "n_results", "results"), "fetched_at").alias("__p"))
    return best.select("crawl_id", "offset", "__p.*")


def unnest_results(pages: DataFrame) -> DataFrame:
    """One row per served result with its 0-based position `pos`; raw strings kept."""
    keep = [c for c in pages.columns if c not in ("results",)]
    exploded = pages.select(*keep, F.posexplode("results").alias("pos", "__r"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        to_int(F.col("__r.Id")).alias("Id"),
        *[F.col(f"__r.{f}").alias(f) for f in ("ProductId", "Title", "ReviewText", "SubmissionTime",
                                              "UserNickname")],
        to_int(F.col("__r.AuthorId")).alias("AuthorId"),
        to_int(F.col("__r.Rating"), "int").alias("Rating"))


def expected_offsets(total: Column, page_size: int = 30) -> Column:
    """Offsets 0, page_size, ... below `total`; just 0 when total is 0 or null."""
    last = F.greatest(F.coalesce(total, F.lit(0)) - 1, F.lit(0))
    return F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"), F.lit(page_size).cast("bigint"))


def page_union(*batches: DataFrame) -> DataFrame:
    """Stored pages from several batches or crawls, duplicates kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
