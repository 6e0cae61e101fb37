"""Review reports over the review change feed (review_records) and dimensions.

Each report is a function of (spark, data_dir) returning a DataFrame. The
current review of an Id is its version with the greatest LastModificationTime.
SQL constants beside a report state the same result in plain SQL over the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revbuzz.functions.text import collapse_whitespace, strip_text, terms, word_count
from revbuzz.functions.time import submission_instant, utc_day, written_date
from revbuzz.operators import reviews as R
from revbuzz.operators.ranking import rank_within
from revbuzz.sources.tables import read_table

CURRENT_SQL = """WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModificationTime DESC) = 1)
"""


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cols = list(dict.fromkeys(["Id", "LastModificationTime", *columns]))
    return R.current_reviews(read_table(spark, data_dir, "review_records", *cols))


def review_filter(spark: SparkSession, data_dir: str, product_ids: list[str] | None = None,
                  locale: str = "en_US", ratings_only: bool = False) -> DataFrame:
    """Current reviews passing the service filters (None means every product)."""
    cur = _current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly",
                   "SubmissionTime", "Rating")
    return (R.service_filter(cur, product_ids, locale, ratings_only)
            .select("Id", "ProductId", "ContentLocale", "SubmissionTime", "Rating"))


REVIEW_FILTER_SQL = CURRENT_SQL + """
SELECT Id, ProductId, ContentLocale, SubmissionTime, Rating FROM cur
WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly"""


def total_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the filtered review total a crawl announces before paging."""
    cur = _current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly")
    return R.service_filter(cur).groupBy("ProductId").agg(F.count(F.lit(1)).alias("total_results"))


TOTAL_RESULTS_SQL = CURRENT_SQL + """
SELECT ProductId, count(*)::BIGINT AS total_results FROM cur
WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly GROUP BY ProductId"""


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, rated, mean rating, 1-5 histogram, ratings-only count."""
    cur = _current(spark, data_dir, "ProductId", "IsRatingsOnly", "Rating")
    hist = [F.count(F.when(F.col("Rating") == i, 1)).alias(f"r{i}") for i in range(1, 6)]
    return cur.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(R.is_rated(), 1)).alias("rated"),
        R.rated_mean().alias("avg_rating"),
        *hist,
        F.count(F.when(F.col("IsRatingsOnly"), 1)).alias("ratings_only"),
    )


REVIEW_STATS_SQL = CURRENT_SQL + """
SELECT ProductId, count(*)::BIGINT reviews, count(*) FILTER (WHERE Rating BETWEEN 1 AND 5)::BIGINT rated,
  avg(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) avg_rating,
  count(*) FILTER (WHERE Rating = 1)::BIGINT r1, count(*) FILTER (WHERE Rating = 2)::BIGINT r2,
  count(*) FILTER (WHERE Rating = 3)::BIGINT r3, count(*) FILTER (WHERE Rating = 4)::BIGINT r4,
  count(*) FILTER (WHERE Rating = 5)::BIGINT r5, count(*) FILTER (WHERE IsRatingsOnly)::BIGINT ratings_only
FROM cur GROUP BY ProductId"""


def review_filtered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over all current reviews and over filtered ones, in one pass."""
    cur = _current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly", "Rating")
    passing = (F.col("ContentLocale") == "en_US") & ~F.col("IsRatingsOnly")
    rated_passing = passing & R.is_rated()
    return cur.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("all_reviews"),
        R.rated_mean().alias("all_avg"),
        F.count(F.when(passing, 1)).alias("filtered_reviews"),
        R.rated_mean(where=passing).alias("filtered_avg"),
        (F.count(F.when(rated_passing & (F.col("Rating") == 5), 1))
         / F.nullif(F.count(F.when(rated_passing, 1)), F.lit(0))).alias("filtered_r5_share"),
    )


REVIEW_FILTERED_STATS_SQL = CURRENT_SQL + """
SELECT ProductId, count(*)::BIGINT all_reviews, avg(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) all_avg,
  count(*) FILTER (WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly)::BIGINT filtered_reviews,
  avg(Rating) FILTER (WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly AND Rating BETWEEN 1 AND 5) filtered_avg,
  (count(*) FILTER (WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly AND Rating = 5))::DOUBLE
   / nullif(count(*) FILTER (WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly AND Rating BETWEEN 1 AND 5), 0)
   AS filtered_r5_share
FROM cur GROUP BY ProductId"""

# Instant of an ISO 8601 time with milliseconds and an offset or Z, in DuckDB.
_INSTANT_SQL = """CASE WHEN regexp_full_match(SubmissionTime,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
  THEN try_strptime(replace(SubmissionTime, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') END"""

_WRITTEN_DATE_SQL = """CASE WHEN regexp_full_match(substr(SubmissionTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN try_strptime(substr(SubmissionTime, 1, 10), '%Y-%m-%d')::DATE END"""


def _filtered_current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cur = _current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly",
                   "SubmissionTime", *columns)
    return R.service_filter(cur)


def newest_reviews_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's filtered current reviews ranked newest first."""
    ranked = R.newest_first_rank(_filtered_current(spark, data_dir))
    return ranked.select("ProductId", "Id", "submitted_at", "rank")


NEWEST_REVIEWS_RANKED_SQL = CURRENT_SQL + """, f AS (
  SELECT ProductId, Id, """ + _INSTANT_SQL + """ AS submitted_at FROM cur
  WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly)
SELECT ProductId, Id, submitted_at,
  row_number() OVER (PARTITION BY ProductId ORDER BY submitted_at DESC NULLS LAST, Id)::INTEGER AS rank FROM f"""


def review_page_slices(spark: SparkSession, data_dir: str, page_size: int = 30) -> DataFrame:
    """Every filtered review's page offset and place, all pages at once."""
    ranked = R.newest_first_rank(_filtered_current(spark, data_dir))
    return R.page_slices(ranked, page_size).select("ProductId", "Id", "offset", "pos")


REVIEW_PAGE_SLICES_SQL = NEWEST_REVIEWS_RANKED_SQL.replace(
    "SELECT ProductId, Id, submitted_at,\n  row_number()",
    "SELECT ProductId, Id, (30 * ((r - 1) // 30))::BIGINT AS offset, ((r - 1) % 30)::INTEGER AS pos FROM (\n"
    "SELECT ProductId, Id, row_number()").replace("AS rank FROM f", "AS r FROM f)")


def device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review's device name through the catalogue, null if unknown."""
    cur = _current(spark, data_dir, "ProductId")
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    return R.attach_devices(cur, products).select("Id", "ProductId", "Device", "known")


DEVICE_LOOKUP_SQL = CURRENT_SQL + """
SELECT c.Id, c.ProductId, p.Device, p.ProductId IS NOT NULL AS known
FROM cur c LEFT JOIN products p ON p.ProductId = c.ProductId"""


def submission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written date, instant and UTC date of each current review's submission time."""
    cur = _current(spark, data_dir, "SubmissionTime")
    out = cur.select("Id", "SubmissionTime",
                     written_date("SubmissionTime").alias("local_date"),
                     submission_instant("SubmissionTime").alias("submitted_at"))
    out = out.withColumn("utc_date", utc_day("submitted_at"))
    return out.withColumn("shifted", F.col("local_date") != F.col("utc_date"))


SUBMISSION_DATES_SQL = CURRENT_SQL + """, d AS (
  SELECT Id, SubmissionTime, """ + _WRITTEN_DATE_SQL + """ AS local_date, """ + _INSTANT_SQL + """ AS submitted_at FROM cur)
SELECT Id, SubmissionTime, local_date, submitted_at, (submitted_at AT TIME ZONE 'UTC')::DATE AS utc_date,
  local_date <> (submitted_at AT TIME ZONE 'UTC')::DATE AS shifted FROM d"""


def review_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles stripped; texts stripped with inner whitespace runs collapsed."""
    cur = _current(spark, data_dir, "Title", "ReviewText")
    return cur.select("Id", strip_text("Title").alias("title"),
                      collapse_whitespace("ReviewText").alias("text"))


_WS_RE2 = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]"

REVIEW_TEXT_CLEANUP_SQL = CURRENT_SQL + f"""
SELECT Id, regexp_replace(Title, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS title,
  regexp_replace(regexp_replace(ReviewText, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), '{_WS_RE2}+', ' ', 'g') AS text
FROM cur"""


def review_includes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current review with its author profile and catalogue entry."""
    cur = _current(spark, data_dir, "ProductId", "AuthorId", "UserNickname")
    authors = read_table(spark, data_dir, "authors", "AuthorId", "UserNickname", "ContributorRank",
                         "Location").withColumnRenamed("UserNickname", "author_nickname")
    products = read_table(spark, data_dir, "products", "ProductId", "Device", "Brand", "Category")
    # Reviews without an author skip the author join: null keys would all
    # hash to one partition and match nothing anyway.
    with_author = cur.where(F.col("AuthorId").isNotNull()).join(authors, "AuthorId", "left")
    no_author = cur.where(F.col("AuthorId").isNull()).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("author_nickname", "ContributorRank", "Location")])
    out = with_author.unionByName(no_author).join(products, "ProductId", "left")
    return out.select("Id", "ProductId", "AuthorId", "UserNickname", "author_nickname",
                      "ContributorRank", "Location", "Device", "Brand", "Category")


REVIEW_INCLUDES_SQL = CURRENT_SQL + """
SELECT c.Id, c.ProductId, c.AuthorId, c.UserNickname, a.UserNickname AS author_nickname, a.ContributorRank,
  a.Location, p.Device, p.Brand, p.Category
FROM cur c LEFT JOIN authors a ON a.AuthorId = c.AuthorId LEFT JOIN products p ON p.ProductId = c.ProductId"""


def review_comments_top3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each filtered current review with its en_US comment count and first three comments."""
    reviews = _filtered_current(spark, data_dir).select("Id")
    comments = (read_table(spark, data_dir, "review_comments", "CommentId", "ReviewId",
                           "ContentLocale", "SubmissionTime")
                .where(F.col("ContentLocale") == "en_US"))
    counts = comments.groupBy("ReviewId").agg(F.count(F.lit(1)).alias("en_comments"))
    first = Window.partitionBy("ReviewId").orderBy("SubmissionTime", "CommentId")
    # row_number() <= n lets Spark cut each review's comments to n inside
    # every map task (window group limit) before the shuffle.
    top = (comments.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= n)
           .groupBy("ReviewId")
           .agg(F.sort_array(F.collect_list(F.struct("__r", "CommentId"))).alias("__top")))
    per_review = counts.join(top, "ReviewId", "left").withColumnRenamed("ReviewId", "Id")
    out = reviews.join(per_review, "Id", "left")
    return out.select(
        "Id", F.coalesce(F.col("en_comments"), F.lit(0)).alias("en_comments"),
        F.coalesce(F.transform("__top", lambda s: s["CommentId"]),
                   F.array().cast("array<bigint>")).alias("top_comment_ids"))


REVIEW_COMMENTS_TOP3_SQL = CURRENT_SQL + """, r AS (SELECT Id FROM cur WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly),
c AS (SELECT ReviewId, CommentId, row_number() OVER (PARTITION BY ReviewId ORDER BY SubmissionTime, CommentId) AS k
      FROM review_comments WHERE ContentLocale = 'en_US')
SELECT r.Id, count(c.CommentId)::BIGINT AS en_comments,
  coalesce(list(c.CommentId ORDER BY c.k) FILTER (WHERE c.k <= 3), []::BIGINT[]) AS top_comment_ids
FROM r LEFT JOIN c ON c.ReviewId = r.Id GROUP BY r.Id"""


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per catalogue product."""
    cur = _current(spark, data_dir, "ProductId", "SubmissionTime", "Rating")
    comments = (read_table(spark, data_dir, "review_comments", "ReviewId")
                .groupBy("ReviewId").agg(F.count(F.lit(1)).alias("__comments")))
    per_review = cur.join(comments, cur["Id"] == comments["ReviewId"], "left")
    per_product = per_review.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("reviews"),
        R.rated_mean().alias("avg_rating"),
        (F.count(F.when(F.col("Rating") == 5, 1))
         / F.nullif(F.count(F.when(R.is_rated(), 1)), F.lit(0))).alias("five_star_share"),
        F.max(written_date("SubmissionTime")).alias("newest_date"),
        F.coalesce(F.sum("__comments"), F.lit(0)).cast("bigint").alias("comments"),
    )
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    out = products.join(per_product, "ProductId", "left")
    return out.select("ProductId", "Device", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                      "avg_rating", "five_star_share", "newest_date",
                      F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))


PRODUCT_REVIEW_SUMMARY_SQL = CURRENT_SQL + """, cc AS (SELECT ReviewId, count(*) n FROM review_comments GROUP BY ReviewId),
pp AS (SELECT c.ProductId, count(*) reviews, avg(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) avg_rating,
  (count(*) FILTER (WHERE Rating = 5))::DOUBLE / nullif(count(*) FILTER (WHERE Rating BETWEEN 1 AND 5), 0) five_star_share,
  max(""" + _WRITTEN_DATE_SQL + """) newest_date, coalesce(sum(cc.n), 0) comments
  FROM cur c LEFT JOIN cc ON cc.ReviewId = c.Id GROUP BY c.ProductId)
SELECT p.ProductId, p.Device, coalesce(pp.reviews, 0)::BIGINT reviews, pp.avg_rating, pp.five_star_share,
  pp.newest_date, coalesce(pp.comments, 0)::BIGINT comments
FROM products p LEFT JOIN pp ON pp.ProductId = p.ProductId"""


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review author: reviews, products, mean rating, first and last dates."""
    cur = _current(spark, data_dir, "ProductId", "AuthorId", "SubmissionTime", "Rating")
    d = written_date("SubmissionTime")
    per_author = (cur.where(F.col("AuthorId").isNotNull()).groupBy("AuthorId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("ProductId").alias("products"),
        R.rated_mean().alias("avg_rating"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date")))
    authors = (read_table(spark, data_dir, "authors", "AuthorId", "UserNickname", "ContributorRank")
               .withColumn("in_catalogue", F.lit(True)))
    out = per_author.join(authors, "AuthorId", "left")
    return out.select("AuthorId", "reviews", "products", "avg_rating", "first_date", "last_date",
                      F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
                      F.col("UserNickname").alias("nickname"), "ContributorRank")


AUTHOR_ACTIVITY_SQL = CURRENT_SQL + """, pa AS (
  SELECT AuthorId, count(*)::BIGINT reviews, count(DISTINCT ProductId)::BIGINT products,
    avg(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) avg_rating,
    min(""" + _WRITTEN_DATE_SQL + """) first_date, max(""" + _WRITTEN_DATE_SQL + """) last_date
  FROM cur WHERE AuthorId IS NOT NULL GROUP BY AuthorId)
SELECT pa.*, a.AuthorId IS NOT NULL AS in_catalogue, a.UserNickname AS nickname, a.ContributorRank
FROM pa LEFT JOIN authors a ON a.AuthorId = pa.AuthorId"""


def rating_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and mean rating per product, with the running mean."""
    cur = _current(spark, data_dir, "ProductId", "SubmissionTime", "Rating")
    d = written_date("SubmissionTime")
    monthly = (cur.withColumn("month", F.date_format(d, "yyyy-MM")).where(F.col("month").isNotNull())
               .groupBy("ProductId", "month").agg(
                   F.count(F.lit(1)).alias("reviews"),
                   F.count(F.when(R.is_rated(), 1)).alias("rated"),
                   F.sum(F.when(R.is_rated(), F.col("Rating"))).alias("__sum")))
    upto = Window.partitionBy("ProductId").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "ProductId", "month", "reviews", "rated",
        (F.col("__sum") / F.nullif(F.col("rated"), F.lit(0))).alias("avg_rating"),
        (F.sum("__sum").over(upto) / F.nullif(F.sum("rated").over(upto), F.lit(0))).alias("running_avg"))


RATING_TREND_MONTHLY_SQL = CURRENT_SQL + """, m AS (
  SELECT ProductId, strftime(""" + _WRITTEN_DATE_SQL + """, '%Y-%m') AS month, Rating FROM cur),
g AS (SELECT ProductId, month, count(*)::BIGINT reviews, count(*) FILTER (WHERE Rating BETWEEN 1 AND 5)::BIGINT rated,
  sum(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) s FROM m WHERE month IS NOT NULL GROUP BY ProductId, month)
SELECT ProductId, month, reviews, rated, s / nullif(rated, 0) AS avg_rating,
  sum(s) OVER (PARTITION BY ProductId ORDER BY month) / nullif(sum(rated) OVER (PARTITION BY ProductId ORDER BY month), 0)
  AS running_avg FROM g"""


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with two or more versions: rating and text movement."""
    rec = read_table(spark, data_dir, "review_records", "Id", "LastModificationTime", "Rating", "ReviewText")
    # Copies collapse inside each map task before the shuffle (partial aggregation).
    versions = rec.dropDuplicates(["Id", "LastModificationTime"])
    v = F.struct("LastModificationTime", "Rating", "ReviewText")
    agg = versions.groupBy("Id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(v, "LastModificationTime").alias("__first"),
        F.max_by(v, "LastModificationTime").alias("__last")).where(F.col("versions") >= 2)
    return agg.select(
        "Id", "versions",
        F.col("__first.Rating").alias("first_rating"), F.col("__last.Rating").alias("current_rating"),
        F.col("__first.LastModificationTime").alias("first_modified"),
        F.col("__last.LastModificationTime").alias("last_modified"),
        (~F.col("__first.ReviewText").eqNullSafe(F.col("__last.ReviewText"))).alias("text_changed"))


REVIEW_EDIT_HISTORY_SQL = """WITH v AS (SELECT DISTINCT Id, LastModificationTime, Rating, ReviewText FROM review_records)
SELECT Id, count(*)::BIGINT versions, arg_min_null(Rating, LastModificationTime) first_rating,
  arg_max_null(Rating, LastModificationTime) current_rating, min(LastModificationTime) first_modified,
  max(LastModificationTime) last_modified,
  arg_min_null(ReviewText, LastModificationTime) IS DISTINCT FROM arg_max_null(ReviewText, LastModificationTime) text_changed
FROM v GROUP BY Id HAVING count(*) >= 2"""


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews that would break the export, with every reason found."""
    cur = _current(spark, data_dir, "ProductId", "IsRatingsOnly", "Title", "ReviewText",
                   "SubmissionTime", "Rating")
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    checked = R.quarantine_reasons(R.attach_devices(cur, products))
    return checked.where(F.size("reasons") > 0).select("Id", "reasons")


def split_quarantine(current: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing, failing): failing rows keep every column plus `reasons`."""
    checked = R.quarantine_reasons(R.attach_devices(current, products))
    passing = checked.where(F.size("reasons") == 0).drop("reasons", "Device", "known")
    failing = checked.where(F.size("reasons") > 0).drop("Device", "known")
    return passing, failing


REVIEW_QUARANTINE_SQL = CURRENT_SQL + """, k AS (
  SELECT c.Id, list_filter([
    CASE WHEN Rating IS NULL OR Rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
    CASE WHEN """ + _WRITTEN_DATE_SQL.replace("SubmissionTime", "c.SubmissionTime") + """ IS NULL THEN 'bad_time' END,
    CASE WHEN ReviewText IS NULL AND NOT IsRatingsOnly THEN 'null_text' END,
    CASE WHEN Title IS NULL THEN 'null_title' END,
    CASE WHEN p.ProductId IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur c LEFT JOIN products p ON p.ProductId = c.ProductId)
SELECT Id, reasons FROM k WHERE len(reasons) > 0"""


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-review table: latest version per Id with its version count."""
    rec = read_table(spark, data_dir, "review_records", *R.REVIEW_COLUMNS)
    return R.current_reviews(rec, with_versions=True).select(*R.REVIEW_COLUMNS, "versions")


REVIEW_UPSERT_SQL = CURRENT_SQL + """, n AS (SELECT Id, count(DISTINCT LastModificationTime)::BIGINT versions FROM review_records GROUP BY Id)
SELECT cur.*, n.versions FROM cur JOIN n USING (Id)"""


def review_table_export(spark: SparkSession, data_dir: str, product_id: str | None = None) -> DataFrame:
    """One product's filtered current reviews, newest first, as the six-column table.

    Without `product_id`, the product with the most feed rows is exported.
    """
    if product_id is None:
        product_id = (read_table(spark, data_dir, "review_records", "ProductId")
                      .groupBy("ProductId").count()
                      .orderBy(F.desc("count"), "ProductId").first()["ProductId"])
    cur = _current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly", "Title",
                   "ReviewText", "SubmissionTime", "UserNickname", "Rating")
    kept = R.service_filter(cur, [product_id])
    ranked = R.newest_first_rank(kept)
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    with_dev = R.attach_devices(ranked, products)
    return with_dev.select(
        "Id", "rank", "Device", strip_text("Title").alias("Title"),
        collapse_whitespace("ReviewText").alias("ReviewText"),
        written_date("SubmissionTime").alias("SubmissionTime"), "UserNickname", "Rating")


def approx_review_length_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of review length in words, per product.

    percentile_approx keeps a mergeable sketch per product, so a product with
    many reviews is summarised in partial aggregates on every task; with
    accuracy 10000 the rank error is at most n/10000.
    """
    cur = _current(spark, data_dir, "ProductId", "ReviewText")
    words = cur.select("ProductId", word_count("ReviewText").alias("words")).where(F.col("words") > 0)
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], accuracy)
    agg = words.groupBy("ProductId").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("ProductId", "n", *[F.col("__q")[i].cast("int").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])])


REVIEW_TABLE_EXPORT_SQL = CURRENT_SQL + f""", top AS (
  SELECT ProductId FROM review_records GROUP BY ProductId ORDER BY count(*) DESC, ProductId LIMIT 1),
f AS (SELECT c.*, {_INSTANT_SQL} AS submitted_at FROM cur c
      WHERE ProductId = (SELECT ProductId FROM top) AND ContentLocale = 'en_US' AND NOT IsRatingsOnly)
SELECT f.Id, row_number() OVER (ORDER BY submitted_at DESC NULLS LAST, f.Id)::INTEGER AS rank, p.Device,
  regexp_replace(Title, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS Title,
  regexp_replace(regexp_replace(ReviewText, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), '{_WS_RE2}+', ' ', 'g') AS ReviewText,
  {_WRITTEN_DATE_SQL} AS SubmissionTime, UserNickname, Rating
FROM f LEFT JOIN products p ON p.ProductId = f.ProductId"""


def write_current_reviews(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Add the change feed in `data_dir` to the stored versions; read them with `read_current_reviews`.

    Loads are only appended, in any order; one that was stopped, or is added again, changes nothing for readers.
    """
    read_table(spark, data_dir, "review_records", *R.REVIEW_COLUMNS).write.mode("append").parquet(table_dir)


def read_current_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every review over all loads at `table_dir`, with its number of versions."""
    return R.current_reviews(spark.read.parquet(table_dir), with_versions=True).select(*R.REVIEW_COLUMNS, "versions")


def write_quarantine(spark: SparkSession, data_dir: str, out_root: str) -> dict:
    """Failing current reviews, unchanged plus reasons, to a quarantine table;
    passing ones to the export input table."""
    cur = _current(spark, data_dir, *[c for c in R.REVIEW_COLUMNS if c not in ("Id", "LastModificationTime")])
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    passing, failing = split_quarantine(cur, products)
    paths = {"passing": f"{out_root}/reviews_passing", "quarantine": f"{out_root}/reviews_quarantine"}
    passing.write.mode("errorifexists").parquet(paths["passing"])
    failing.write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def write_review_table_export(spark: SparkSession, data_dir: str, out_root: str,
                              product_id: str | None = None, tag: str | None = None) -> str:
    """The six-column CSV of one product's reviews, in rank order, under a run tag."""
    from revbuzz.sources import csv_sink
    table = review_table_export(spark, data_dir, product_id)
    return csv_sink.write_tagged_csv(table, f"{out_root}/review_table", [
        "Device", "Title", "ReviewText", "SubmissionTime", "UserNickname", "Rating"], order_by=["rank"], tag=tag)


def review_comment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how many current reviews get an en_US comment, and the median time to the first one.

    The median is exact. Response times are ranked in slices of a day's length, so a product
    with a large share of all reviews is spread over many tasks.
    """
    cur = _current(spark, data_dir, "ProductId", "SubmissionTime")
    comments = read_table(spark, data_dir, "review_comments", "ReviewId", "ContentLocale", F.col("SubmissionTime").alias("commented_at"))
    first = comments.where(F.col("ContentLocale") == R.SERVICE_LOCALE).groupBy(F.col("ReviewId").alias("Id")).agg(F.min("commented_at").alias("commented_at"))
    seconds = (F.unix_micros("commented_at") - F.unix_micros(submission_instant("SubmissionTime"))) / 1_000_000
    answered = cur.join(first, "Id", "left").select("Id", "ProductId", F.col("commented_at").isNotNull().alias("commented"), seconds.alias("seconds"))
    totals = answered.groupBy("ProductId").agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("commented"), 1)).alias("commented"),
                                               F.count("seconds").alias("timed"))
    ranked = rank_within(answered.where("seconds is not null").select("ProductId", "Id", "seconds"), ["ProductId"], [F.col("seconds").asc(), F.col("Id").asc()],
                         bucket=F.floor(F.col("seconds") / 86_400), bucket_desc=False)
    middle = (F.col("rank") == F.floor((F.col("timed") + 1) / 2)) | (F.col("rank") == F.floor(F.col("timed") / 2) + 1)
    medians = ranked.join(totals.select("ProductId", "timed"), "ProductId").where(middle).groupBy("ProductId").agg(F.avg("seconds").alias("median_seconds"))
    return totals.join(medians, "ProductId", "left").select("ProductId", "reviews", "commented", (F.col("commented") / F.col("reviews")).alias("commented_share"), "median_seconds")


REVIEW_COMMENT_RESPONSE_SQL = CURRENT_SQL + """, f AS (SELECT ReviewId AS Id, min(SubmissionTime) AS answered FROM review_comments WHERE ContentLocale = 'en_US' GROUP BY ReviewId),
t AS (SELECT ProductId, answered, CASE WHEN regexp_full_match(SubmissionTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
    THEN epoch_us(answered) - epoch_us(TRY_CAST(SubmissionTime AS TIMESTAMPTZ)) END / 1000000 AS seconds FROM cur LEFT JOIN f USING (Id))
SELECT ProductId, count(*)::BIGINT AS reviews, count(answered)::BIGINT AS commented, count(answered) / count(*) AS commented_share, median(seconds) AS median_seconds
FROM t GROUP BY ProductId"""


def review_complaint_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per product, the k terms whose share of low-rated reviews exceeds their share of the others most clearly.

    Within a product all differences have the same denominator, so integers order
    them: low * all_other - other * all_low. An empty side counts as one review without the term.
    """
    cur = R.service_filter(_current(spark, data_dir, "ProductId", "ContentLocale", "IsRatingsOnly", "ReviewText", "Rating"))
    rated = cur.where(F.col("ReviewText").isNotNull() & R.is_rated()).select("ProductId", "ReviewText", (F.col("Rating") <= 2).alias("low"))
    low, other = F.count(F.when(F.col("low"), 1)), F.count(F.when(~F.col("low"), 1))
    totals = rated.groupBy("ProductId").agg(F.greatest(low, F.lit(1)).alias("all_low"), F.greatest(other, F.lit(1)).alias("all_other"))
    held = (rated.select("ProductId", "low", F.explode(F.array_distinct(terms("ReviewText"))).alias("term")).groupBy("ProductId", "term")
            .agg(low.alias("low_reviews"), other.alias("other_reviews")).where("low_reviews > 0").join(totals, "ProductId"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("low_reviews", "other_reviews", "all_low", "all_other")}
    excess = wide["low_reviews"] * wide["all_other"] - wide["other_reviews"] * wide["all_low"]
    order = Window.partitionBy("ProductId").orderBy(F.desc("excess"), "term")
    top = held.withColumn("excess", excess).where("excess > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("ProductId", "rank", "term", "low_reviews", "other_reviews", (F.col("low_reviews") / F.col("all_low")).alias("low_share"),
                      (F.col("other_reviews") / F.col("all_other")).alias("other_share"))


REVIEW_COMPLAINT_TERMS_SQL = CURRENT_SQL + r""", v AS (
  SELECT Id, ProductId, Rating <= 2 AS low, ReviewText FROM cur
  WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly AND ReviewText IS NOT NULL AND Rating BETWEEN 1 AND 5),
a AS (SELECT ProductId, greatest(count(*) FILTER (WHERE low), 1) AS al, greatest(count(*) FILTER (WHERE NOT low), 1) AS ao FROM v GROUP BY ProductId),
t AS (SELECT DISTINCT Id, ProductId, low, unnest(regexp_extract_all(lower(ReviewText), '[\p{L}\p{N}]+')) AS term FROM v),
h AS (SELECT ProductId, term, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS o FROM t GROUP BY ALL)
SELECT ProductId, rank, term, l, o, l / al, o / ao FROM (
  SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY l * ao - o * al DESC, term)::INTEGER AS rank FROM h JOIN a USING (ProductId) WHERE l * ao > o * al)
WHERE rank <= 20"""


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review count and mean rating that each product showed at the end of a day, for days on which a version of a review of it begins.

    A version adds its review on the day it begins and takes it away on the day of
    the next one, so running sums over a product's days give every day's state.
    """
    versions = read_table(spark, data_dir, "review_records", "Id", "LastModificationTime", "ProductId", "Rating").dropDuplicates(["Id", "LastModificationTime"])
    order = Window.partitionBy("Id").orderBy("LastModificationTime")
    days = versions.select("ProductId", "Rating", utc_day("LastModificationTime").alias("day"), utc_day(F.lead("LastModificationTime").over(order)).alias("until"))
    steps = F.array(F.struct("day", F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))
    changes = days.select("ProductId", "Rating", F.inline(steps)).where("day is not null")
    rated = F.when(R.is_rated(), F.col("step"))
    daily = changes.groupBy("ProductId", "day").agg(F.max("step").alias("begins"), F.sum("step").alias("reviews"), F.coalesce(F.sum(rated), F.lit(0)).alias("rated"),
                                                    F.coalesce(F.sum(rated * F.col("Rating")), F.lit(0)).alias("stars"))
    upto = Window.partitionBy("ProductId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    shown = daily.select("ProductId", "day", "begins", *[F.sum(c).over(upto).alias(c) for c in ("reviews", "rated", "stars")])
    return shown.where("begins = 1").select("ProductId", "day", "reviews", "rated", (F.col("stars") / F.nullif("rated", F.lit(0))).alias("avg_rating"))


PRODUCT_RATING_HISTORY_SQL = """WITH v AS (SELECT DISTINCT Id, ProductId, Rating, LastModificationTime AS began, timezone('UTC', LastModificationTime)::DATE AS day FROM review_records),
d AS (SELECT DISTINCT ProductId, day FROM v),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY Id, day ORDER BY began DESC) = 1),
s AS (SELECT *, lead(day) OVER (PARTITION BY Id ORDER BY day) AS until FROM e)
SELECT d.ProductId, d.day, count(s.Id)::BIGINT AS reviews, (count(s.Id) FILTER (WHERE Rating BETWEEN 1 AND 5))::BIGINT AS rated,
  avg(Rating) FILTER (WHERE Rating BETWEEN 1 AND 5) AS avg_rating
FROM d LEFT JOIN s ON s.ProductId = d.ProductId AND s.day <= d.day AND (until IS NULL OR until > d.day) GROUP BY ALL"""
