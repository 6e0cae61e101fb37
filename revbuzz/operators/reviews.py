"""Operators over the review change feed and the current-review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbuzz.functions.time import submission_instant, utc_day, written_date
from revbuzz.operators.ranking import rank_within

REVIEW_COLUMNS = ["Id", "ProductId", "AuthorId", "ContentLocale", "IsRatingsOnly", "Title",
                  "ReviewText", "SubmissionTime", "LastModificationTime", "UserNickname", "Rating"]

# The review service's three filters: products, locale en_US, not ratings-only.
SERVICE_LOCALE = "en_US"


def current_reviews(records: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per Id: the version with the greatest LastModificationTime.

    Runs as one hash aggregation on Id with map-side partial aggregation
    (max_by over a struct of the remaining columns). Rows equal in Id and
    LastModificationTime are copies, so ties cannot disagree. With
    `with_versions`, adds `versions`, the number of distinct modification times.
    """
    others = [c for c in records.columns if c != "Id"]
    if with_versions:
        # Copies collapse inside each map task before the shuffle, so even a
        # review stored a great many times sends one row per version.
        records = records.dropDuplicates(["Id", "LastModificationTime"])
    aggs = [F.max_by(F.struct(*others), "LastModificationTime").alias("__v")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = records.groupBy("Id").agg(*aggs)
    cols = ["Id"] + [F.col(f"__v.{c}").alias(c) for c in others]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def service_filter(reviews: DataFrame, product_ids: list[str] | None = None,
                   locale: str = SERVICE_LOCALE, ratings_only: bool = False) -> DataFrame:
    """Reviews passing the service filters (locale compared exactly)."""
    cond = (F.col("ContentLocale") == F.lit(locale)) & (F.col("IsRatingsOnly") == F.lit(ratings_only))
    if product_ids is not None:
        cond = cond & F.col("ProductId").isin(list(product_ids))
    return reviews.where(cond)


def is_rated(rating: Column | str = "Rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.between(1, 5)


def rated_mean(rating: str = "Rating", where: Column | None = None) -> Column:
    """Mean over ratings 1 to 5 (and `where`), null when there are none."""
    cond = is_rated(rating) if where is None else (is_rated(rating) & where)
    return F.avg(F.when(cond, F.col(rating)))


def newest_first_rank(reviews: DataFrame, key: list[str] | None = None,
                      rank_col: str = "rank") -> DataFrame:
    """Rank reviews newest first by submission instant (nulls last), ties by Id.

    Adds `submitted_at`. Ranks are per `key` (default per ProductId) and are
    computed slice by slice (one slice per UTC day), so a hot product does not
    land in one task.
    """
    key = ["ProductId"] if key is None else key
    df = reviews.withColumn("submitted_at", submission_instant("SubmissionTime"))
    return rank_within(df, key, [F.col("submitted_at").desc_nulls_last(), F.col("Id").asc()],
                       bucket=utc_day("submitted_at"), bucket_desc=True, rank_col=rank_col)


def page_slices(ranked: DataFrame, page_size: int = 30, rank_col: str = "rank") -> DataFrame:
    """Offset of the page and place on it for each ranked review."""
    r0 = F.col(rank_col) - 1
    return (ranked.withColumn("offset", (F.floor(r0 / page_size) * page_size).cast("bigint"))
            .withColumn("pos", F.pmod(r0, F.lit(page_size)).cast("int")))


def attach_devices(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join the catalogue's Device (and `known`) by exact ProductId.

    The catalogue is a dimension; Spark broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join if not.
    """
    dim = products.select("ProductId", "Device").withColumn("__known", F.lit(True))
    return (reviews.join(dim, "ProductId", "left")
            .withColumn("known", F.coalesce(F.col("__known"), F.lit(False))).drop("__known"))


QUARANTINE_REASONS = ["bad_rating", "bad_time", "null_text", "null_title", "unknown_product"]


def quarantine_reasons(reviews_with_known: DataFrame) -> DataFrame:
    """Add `reasons`: the export rules a current review breaks, sorted, no repeats."""
    checks = {
        "bad_rating": ~F.coalesce(is_rated(), F.lit(False)),
        "bad_time": written_date("SubmissionTime").isNull(),
        "null_text": F.col("ReviewText").isNull() & ~F.col("IsRatingsOnly"),
        "null_title": F.col("Title").isNull(),
        "unknown_product": ~F.col("known"),
    }
    arr = F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return reviews_with_known.withColumn("reasons", F.array_compact(arr))
