"""Reports over stored review-service fetches (review_pages).

A crawl pages through one product's filtered reviews, 30 per page. Fetches
can fail (HTTP errors, cut-off bodies), be retried, be stored twice, and the
list can shift while it is paged. Pages are decoded once (JVM-side), the
latest good fetch of each (crawl, offset) is used, and everything else is
aggregation on crawl_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revbuzz.functions.text import collapse_whitespace, strip_text
from revbuzz.functions.time import whole_seconds_between, written_date
from revbuzz.operators.reviews import service_filter, current_reviews
from revbuzz.sources import csv_sink
from revbuzz.sources.review_pages import decode_pages, expected_offsets, unnest_results, used_pages
from revbuzz.sources.tables import read_table

PAGE_SIZE = 30
EXPORT_HEADER = ["Device", "Title", "ReviewText", "SubmissionTime", "UserNickname", "Rating"]


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "review_pages", "crawl_id", "offset", "fetched_at", "status", "body")
    return decode_pages(pages)


def review_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored fetch: decoded or not, announced total, result count, error."""
    return _decoded(spark, data_dir).select("crawl_id", "offset", "fetched_at", "status", "ok",
                                            "total_results", "n_results", "error")


def review_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per served review of the used pages, before cleaning."""
    rows = unnest_results(used_pages(_decoded(spark, data_dir)))
    return rows.select("crawl_id", "offset", "pos", "Id", "ProductId", "Title", "ReviewText",
                       "SubmissionTime", "UserNickname", "Rating")


def broken_rules() -> dict[str, Column]:
    """The rules that a served review must keep to be exported, by name, each true where it is broken.

    Reviews carry `known`, whether the catalogue has their product. A nickname may be missing.
    """
    return {
        "bad_rating": F.col("Rating").isNull(),
        "bad_time": written_date("SubmissionTime").isNull(),
        "null_text": F.col("ReviewText").isNull(),
        "null_title": F.col("Title").isNull(),
        "unknown_product": F.col("known").isNull(),
    }


def _with_devices(spark: SparkSession, data_dir: str, served: DataFrame) -> DataFrame:
    products = read_table(spark, data_dir, "products", "ProductId", "Device").withColumn("known", F.lit(True))
    return served.join(products, "ProductId", "left")


def _export_table(rows: DataFrame) -> DataFrame:
    return rows.select(
        "crawl_id", "offset", "pos", "Device", strip_text("Title").alias("Title"),
        collapse_whitespace("ReviewText").alias("ReviewText"),
        written_date("SubmissionTime").alias("SubmissionTime"), "UserNickname", "Rating")


def review_export(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The six-column review table of every crawl, one row per served review.

    Bad records give nulls; with `strict`, a record that breaks one of
    `broken_rules` fails the job instead, and the message says which.
    """
    rows = _with_devices(spark, data_dir, unnest_results(used_pages(_decoded(spark, data_dir))))
    if strict:
        broken = F.concat_ws(", ", *[F.when(is_broken, F.lit(rule)) for rule, is_broken in broken_rules().items()])
        message = F.concat(F.lit("review export: "), broken, F.lit(" in crawl "), F.col("crawl_id"),
                           F.lit(" at offset "), F.col("offset").cast("string"))
        rows = rows.withColumn("Device", F.when(broken != "", F.raise_error(message)).otherwise(F.col("Device")))
    return _export_table(rows)


def write_review_export(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None) -> dict:
    """Write the export as CSV, one folder per crawl in served order, and the
    fetches that failed to decode beside it. Returns the folders written."""
    export = review_export(spark, data_dir)
    folder = csv_sink.write_tagged_csv(export, f"{out_root}/reviews", EXPORT_HEADER,
                                       order_by=["offset", "pos"], partition_by=["crawl_id"], tag=tag)
    failures = review_page_decode(spark, data_dir).where(~F.col("ok"))
    failed = f"{out_root}/decode_failures/run_tag={tag or folder.rsplit('=', 1)[1]}"
    failures.write.mode("errorifexists").parquet(failed)
    return {"reviews": folder, "decode_failures": failed}


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per used page and the running total along each crawl."""
    pages = used_pages(_decoded(spark, data_dir))
    upto = Window.partitionBy("crawl_id").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return pages.select("crawl_id", "offset", F.col("n_results").alias("n"),
                        F.sum("n_results").over(upto).cast("bigint").alias("running"),
                        F.col("total_results").alias("announced"))


def _crawl_totals(decoded: DataFrame, good: str) -> DataFrame:
    """Per crawl: its fetches, and what its good ones (boolean column `good`) announced and served.

    Pages are read and decoded once: first each (crawl, offset) is reduced to
    the Ids of its latest good fetch, then the crawl is summed over these. The
    facts of a page count at its first Id only.
    """
    fetched_at = F.when(F.col(good), F.col("fetched_at"))
    pages = decoded.groupBy("crawl_id", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col(good), 1)).alias("bad"),
        F.min(F.when(F.col(good), F.struct("fetched_at", "offset", "total_results"))).alias("earliest"),
        F.max_by(F.col("results.Id"), fetched_at).alias("ids"))
    served = pages.select("*", F.posexplode_outer("ids").alias("pos", "Id"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return served.groupBy("crawl_id").agg(
        F.sum(F.when(first, F.col("rows"))).alias("fetches"), F.sum(F.when(first, F.col("bad"))).alias("failed"),
        F.count(F.when(first & (F.col("rows") > 1), 1)).alias("retried_offsets"),
        F.min("earliest")["total_results"].alias("announced"),
        F.collect_set(F.when(first & F.col("earliest").isNotNull(), F.col("offset"))).alias("good_offsets"),
        F.count("pos").alias("received"), F.count_distinct("Id").alias("distinct_ids"))


def _missing_offsets() -> Column:
    """The offsets below a crawl's announced total that have no good fetch."""
    return F.array_except(expected_offsets(F.col("announced"), PAGE_SIZE), F.col("good_offsets"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: announced total against reviews received, and completeness."""
    crawls = _crawl_totals(_decoded(spark, data_dir), "ok").withColumn("pages", F.size("good_offsets").cast("bigint"))
    return crawls.where("pages > 0").select("crawl_id", "announced", "received", "distinct_ids", "pages",
                                            (F.col("received") >= F.col("announced")).alias("complete"))


def crawl_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews sighted more than once within one crawl, with their page offsets."""
    rows = unnest_results(used_pages(_decoded(spark, data_dir)))
    g = rows.groupBy("crawl_id", "Id").agg(F.count(F.lit(1)).alias("times"),
                                           F.sort_array(F.collect_list("offset")).alias("offsets"))
    return g.where(F.col("times") > 1)


def crawl_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets each crawl still lacks a good stored answer for."""
    return _crawl_totals(_decoded(spark, data_dir), "has_total").select(
        "crawl_id", F.explode(_missing_offsets()).alias("offset"), F.col("announced").alias("announced_total"))


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per crawl: fetches, failures, retries, duplicates, gaps."""
    missing = F.when(F.col("announced").isNull(), F.lit(0)).otherwise(F.size(_missing_offsets()))
    return _crawl_totals(_decoded(spark, data_dir), "has_total").select(
        "crawl_id", "fetches", "failed", "retried_offsets", "announced", "received",
        (F.col("received") - F.col("distinct_ids")).alias("duplicate_sightings"), missing.cast("bigint").alias("missing_pages"),
        F.coalesce(F.col("received") >= F.col("announced"), F.lit(False)).alias("complete"))


def _good_pages(decoded: DataFrame) -> DataFrame:
    """Per crawl and offset: its last fetch, and its latest good answer with what the earliest one announced.

    A good answer announces a total and lists reviews. Pages without one keep their row.
    """
    good_at = F.when(F.col("has_total"), F.col("fetched_at"))
    return decoded.groupBy("crawl_id", "offset").agg(
        F.max("fetched_at").alias("last_fetched_at"), F.max_by("results", good_at).alias("results"),
        F.min(F.when(F.col("has_total"), F.struct("fetched_at", "offset", "total_results"))).alias("earliest"))


def _crawl_states(pages: DataFrame) -> DataFrame:
    """Per crawl of `_good_pages`: last_fetched_at, the reviews received, and whether they reach the announced total."""
    crawls = pages.groupBy("crawl_id").agg(F.max("last_fetched_at").alias("last_fetched_at"), F.min("earliest")["total_results"].alias("announced"),
                                           F.sum(F.coalesce(F.size("results"), F.lit(0))).alias("reviews"))
    return crawls.withColumn("complete", F.coalesce(F.col("reviews") >= F.col("announced"), F.lit(False)))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews added, edited or removed between each complete crawl of a product and the complete one before.

    Every review goes to at most two comparisons: as the new state of its own crawl and as
    the old state of the next one. So one grouping by comparison and Id finds all changes.
    """
    pages = _good_pages(_decoded(spark, data_dir))
    log = read_table(spark, data_dir, "review_crawls", "crawl_id", "ProductId", "requested_at")
    order = Window.partitionBy("ProductId").orderBy("requested_at", "crawl_id")
    complete = log.join(_crawl_states(pages).where("complete"), "crawl_id").select(
        "crawl_id", "ProductId", F.lag("crawl_id").over(order).alias("previous"), F.lead("crawl_id").over(order).alias("following"))
    served = unnest_results(pages.where("results is not null").select("crawl_id", "offset", "results"))
    last = served.groupBy("crawl_id", "Id").agg(F.max_by(F.struct("Title", "ReviewText", "Rating"), F.struct("offset", "pos")).alias("review"))
    sides = F.array(F.struct(F.when(F.col("previous").isNotNull(), F.col("crawl_id")).alias("crawl_id"), F.col("previous").alias("previous_crawl_id"), F.lit("new").alias("side")),
                    F.struct(F.col("following").alias("crawl_id"), F.col("crawl_id").alias("previous_crawl_id"), F.lit("old").alias("side")))
    compared = (last.join(complete, "crawl_id").select("ProductId", "Id", "review", F.inline(sides)).where("crawl_id is not null")
                .groupBy("crawl_id", "previous_crawl_id", "ProductId", "Id")
                .agg(*[F.first(F.when(F.col("side") == side, F.col("review")), ignorenulls=True).alias(side) for side in ("old", "new")]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "edited"))
    return compared.select("crawl_id", "Id", "previous_crawl_id", "ProductId", change.alias("change"), F.col("old.Rating").alias("old_rating"),
                           F.col("new.Rating").alias("new_rating")).where("change is not null")


def crawl_freshness(spark: SparkSession, data_dir: str, as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Per product: its newest stored crawl, the crawl's age at `as_of` (UTC) and whether it was complete."""
    states = _crawl_states(_good_pages(_decoded(spark, data_dir)))
    log = read_table(spark, data_dir, "review_crawls", "crawl_id", "ProductId")
    newest = log.join(states, "crawl_id").groupBy("ProductId").agg(
        F.min_by(F.struct("crawl_id", "last_fetched_at", "complete"), F.struct(-F.unix_micros("last_fetched_at"), F.col("crawl_id"))).alias("newest"))
    products = read_table(spark, data_dir, "products", "ProductId").union(log.select("ProductId")).distinct()
    age = whole_seconds_between("newest.last_fetched_at", F.to_timestamp(F.lit(f"{as_of}+00:00")))
    return products.join(newest, "ProductId", "left").select("ProductId", "newest.crawl_id", "newest.last_fetched_at", age.alias("age_seconds"), "newest.complete")


def strict_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict per crawl: exported only if no review is missing or breaks a rule, else every reason why not."""
    pages = _good_pages(_decoded(spark, data_dir))
    rules = broken_rules()
    served = _with_devices(spark, data_dir, unnest_results(pages.where("results is not null").select("crawl_id", "offset", "results")))
    flags = served.select("crawl_id", *[is_broken.alias(rule) for rule, is_broken in rules.items()])
    found = flags.groupBy("crawl_id").agg(F.count(F.when(F.greatest(*rules), 1)).alias("bad_reviews"), *[F.max(rule).alias(rule) for rule in rules])
    named = [F.when(F.col(rule), F.lit(rule)) for rule in rules] + [F.when(~F.col("complete"), F.lit("incomplete"))]
    verdicts = _crawl_states(pages).join(found, "crawl_id", "left").withColumn("reasons", F.array_sort(F.array_compact(F.array(*named))))
    return verdicts.select("crawl_id", (F.size("reasons") == 0).alias("exported"), "reviews", F.coalesce("bad_reviews", F.lit(0)).alias("bad_reviews"), "reasons")


def write_strict_review_export(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None) -> dict:
    """Write the crawls that pass as CSV, a folder each, and all verdicts beside them.

    Verdicts are stored before any review is written, and decide what is. Returns the folders written.
    """
    tag = tag or csv_sink.run_tag()
    verdicts = f"{out_root.rstrip('/')}/verdicts/run_tag={tag}"
    strict_review_export(spark, data_dir).write.mode("errorifexists").parquet(verdicts)
    passing = spark.read.parquet(verdicts).where("exported").select("crawl_id")
    pages = _good_pages(_decoded(spark, data_dir)).where("results is not null").select("crawl_id", "offset", "results")
    rows = _with_devices(spark, data_dir, unnest_results(pages.join(passing, "crawl_id", "left_semi")))
    folder = csv_sink.write_tagged_csv(_export_table(rows), f"{out_root.rstrip('/')}/reviews", EXPORT_HEADER,
                                       order_by=["offset", "pos"], partition_by=["crawl_id"], tag=tag)
    return {"reviews": folder, "verdicts": verdicts}


def review_pages_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews decoded from every good page, keyed by Id, latest fetch winning."""
    good = _decoded(spark, data_dir).where(F.col("ok"))
    rows = unnest_results(good)
    fields = ["ProductId", "AuthorId", "Title", "ReviewText", "SubmissionTime", "UserNickname", "Rating"]
    g = rows.groupBy("Id").agg(
        F.max_by(F.struct(*fields, "fetched_at"), "fetched_at").alias("__w"),
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("crawl_id").alias("crawls"))
    return g.select("Id", *[F.col(f"__w.{f}").alias(f) for f in fields],
                    F.col("__w.fetched_at").alias("last_fetched_at"), "sightings", "crawls")


def review_crawl_plan(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page requests per product covering its filtered review total."""
    cur = current_reviews(read_table(spark, data_dir, "review_records", "Id", "LastModificationTime",
                                     "ProductId", "ContentLocale", "IsRatingsOnly"))
    totals = service_filter(cur).groupBy("ProductId").agg(F.count(F.lit(1)).alias("total"))
    catalogue = read_table(spark, data_dir, "products", "ProductId")
    feed_products = cur.select("ProductId").distinct()
    products = catalogue.unionByName(feed_products).distinct()
    planned = (products.join(totals, "ProductId", "left")
               .withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))
               .withColumn("offset", F.explode(expected_offsets(F.col("total"), page_size))))
    return planned.select("ProductId", "total", (F.col("offset") / page_size).cast("int").alias("page_no"),
                          "offset", F.lit(page_size).alias("limit"),
                          page_request(F.col("ProductId"), F.lit(page_size), F.col("offset")).alias("request"))


def page_request(product_id, limit, offset, locale: str = "en_US"):
    """URL query string of one page request with percent-encoded filters."""
    return F.concat_ws(
        "&",
        F.lit("resource.q0=reviews"),
        F.concat(F.lit("filter.q0="), F.url_encode(F.lit("isratingsonly:eq:false"))),
        F.concat(F.lit("filter.q0="), F.url_encode(F.concat(F.lit("productid:eq:"), product_id))),
        F.concat(F.lit("filter.q0="), F.url_encode(F.lit(f"contentlocale:eq:{locale}"))),
        F.concat(F.lit("sort.q0="), F.url_encode(F.lit("submissiontime:desc"))),
        F.concat(F.lit("limit.q0="), limit.cast("string")),
        F.concat(F.lit("offset.q0="), offset.cast("string")))


_WS_RE2 = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]"
# Stored fetches decoded in DuckDB: JSONP payload, ok flag, total and count.
DECODED_SQL = f"""WITH d AS (
  SELECT crawl_id, "offset", fetched_at, status,
    CASE WHEN regexp_full_match(body, '(?s){_WS_RE2}*[A-Za-z0-9_$.]+\\((.*)\\){_WS_RE2}*;?{_WS_RE2}*')
      THEN regexp_extract(body, '(?s)^{_WS_RE2}*[A-Za-z0-9_$.]+\\((.*)\\){_WS_RE2}*;?{_WS_RE2}*$', 1) END AS payload
  FROM review_pages),
e AS (
  SELECT *, coalesce(status = 200 AND json_valid(payload)
      AND json_type(payload, '$.BatchedResults.q0.Results') = 'ARRAY', false) AS ok FROM d),
p AS (
  SELECT *, CASE WHEN ok THEN trunc(TRY_CAST(json_extract_string(payload, '$.BatchedResults.q0.TotalResults') AS DECIMAL(38, 9)))::BIGINT END AS total_results,
    CASE WHEN ok THEN json_array_length(payload, '$.BatchedResults.q0.Results')::INTEGER END AS n_results
  FROM e),
g AS (SELECT *, ok AND total_results IS NOT NULL AS has_total FROM p)
"""

REVIEW_PAGE_DECODE_SQL = DECODED_SQL + """
SELECT crawl_id, "offset", fetched_at, status, ok, total_results, n_results,
  CASE WHEN status <> 200 THEN 'http_status' WHEN payload IS NULL THEN 'not_jsonp' WHEN NOT ok THEN 'bad_json' END AS error
FROM g"""

_USED_SQL = """, u AS (SELECT * FROM g WHERE ok QUALIFY row_number() OVER (PARTITION BY crawl_id, "offset" ORDER BY fetched_at DESC) = 1)
"""

CRAWL_PROGRESS_SQL = DECODED_SQL + _USED_SQL + """
SELECT crawl_id, "offset", n_results AS n, sum(n_results) OVER (PARTITION BY crawl_id ORDER BY "offset")::BIGINT running,
  total_results AS announced FROM u"""

_IDS_SQL = """, ids AS (SELECT crawl_id, json_extract_string(payload, '$.BatchedResults.q0.Results[*].Id') AS ids FROM u),
rc AS (SELECT crawl_id, sum(len(ids))::BIGINT received, count(DISTINCT i)::BIGINT distinct_ids
       FROM ids LEFT JOIN LATERAL unnest(ids) t(i) ON true GROUP BY crawl_id)
"""

CRAWL_COMPLETENESS_SQL = DECODED_SQL + _USED_SQL + """, rc AS (
  SELECT crawl_id, count(*)::BIGINT pages, sum(n_results)::BIGINT received FROM u GROUP BY crawl_id),
di AS (SELECT crawl_id, count(DISTINCT i)::BIGINT distinct_ids FROM
       (SELECT crawl_id, unnest(json_extract_string(payload, '$.BatchedResults.q0.Results[*].Id')) i FROM u) GROUP BY crawl_id),
an AS (SELECT crawl_id, arg_min(total_results, fetched_at) announced FROM g WHERE ok GROUP BY crawl_id)
SELECT an.crawl_id, announced, received, coalesce(distinct_ids, 0) distinct_ids, pages, received >= announced complete
FROM an JOIN rc USING (crawl_id) LEFT JOIN di USING (crawl_id)"""

_MISSING_SQL = """, an AS (SELECT c.crawl_id, t.announced FROM (SELECT DISTINCT crawl_id FROM g) c LEFT JOIN
       (SELECT crawl_id, arg_min_null(total_results, fetched_at) announced FROM g WHERE has_total GROUP BY crawl_id) t USING (crawl_id)),
ex AS (SELECT crawl_id, announced, unnest(range(0, greatest(coalesce(announced, 0), 1), 30))::BIGINT AS "offset" FROM an),
mi AS (SELECT * FROM ex WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.crawl_id = ex.crawl_id AND g."offset" = ex."offset" AND g.has_total))
"""

CRAWL_RESUME_PLAN_SQL = DECODED_SQL + _MISSING_SQL + """
SELECT crawl_id, "offset", announced AS announced_total FROM mi"""

CRAWL_AUDIT_SQL = DECODED_SQL + _MISSING_SQL + """, u AS (SELECT * FROM g WHERE has_total
  QUALIFY row_number() OVER (PARTITION BY crawl_id, "offset" ORDER BY fetched_at DESC) = 1),
rc AS (SELECT crawl_id, sum(n_results) received FROM u GROUP BY crawl_id),
di AS (SELECT crawl_id, count(DISTINCT i) distinct_ids FROM
       (SELECT crawl_id, unnest(json_extract_string(payload, '$.BatchedResults.q0.Results[*].Id')) i FROM u) GROUP BY crawl_id),
fo AS (SELECT crawl_id, "offset", count(*) n, count(*) FILTER (WHERE NOT has_total) f FROM g GROUP BY ALL),
fe AS (SELECT crawl_id, sum(n)::BIGINT fetches, sum(f)::BIGINT failed, count(*) FILTER (WHERE n > 1)::BIGINT retried_offsets
       FROM fo GROUP BY crawl_id),
mc AS (SELECT crawl_id, count(*) m FROM mi GROUP BY crawl_id)
SELECT fe.crawl_id, fetches, failed, retried_offsets, an.announced, coalesce(rc.received, 0)::BIGINT received,
  (coalesce(rc.received, 0) - coalesce(di.distinct_ids, 0))::BIGINT duplicate_sightings,
  CASE WHEN an.announced IS NULL THEN 0 ELSE coalesce(mc.m, 0) END::BIGINT missing_pages,
  coalesce(coalesce(rc.received, 0) >= an.announced, false) complete
FROM fe JOIN an USING (crawl_id) LEFT JOIN rc USING (crawl_id) LEFT JOIN di USING (crawl_id) LEFT JOIN mc USING (crawl_id)"""


SERVED_FIELDS = ["ProductId", "AuthorId", "Title", "ReviewText", "SubmissionTime", "UserNickname", "Rating"]


def write_review_pages_merge(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Add the reviews on the good pages in `data_dir` to the stored ones; read them with `read_review_pages_merge`.

    Loads are only appended. Each row says how often one fetch served a review, so
    that a load that was stopped, or is added again, changes nothing for readers.
    """
    rows = unnest_results(_decoded(spark, data_dir).where(F.col("ok")))
    served = rows.groupBy("Id", "crawl_id", "offset", "fetched_at").agg(F.first(F.struct(*SERVED_FIELDS)).alias("review"), F.count(F.lit(1)).alias("times"))
    served.select("Id", "crawl_id", "offset", "fetched_at", "times", "review.*").write.mode("append").parquet(table_dir)


def read_review_pages_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reviews of all loads at `table_dir`, one row per Id from its latest fetch."""
    fetches = (spark.read.parquet(table_dir).groupBy("Id", "crawl_id", "offset", "fetched_at")
               .agg(F.first(F.struct(*SERVED_FIELDS)).alias("review"), F.max("times").alias("times")))
    newest = fetches.groupBy("Id").agg(F.max_by("review", "fetched_at").alias("review"), F.max("fetched_at").alias("last_fetched_at"),
                                       F.sum("times").alias("sightings"), F.count_distinct("crawl_id").alias("crawls"))
    return newest.select("Id", "review.*", "last_fetched_at", "sightings", "crawls")


# One row per served result of the used pages, with its position, in DuckDB.
_SERVED_SQL = """, x AS (SELECT crawl_id, "offset", fetched_at, json_extract(payload, '$.BatchedResults.q0.Results') AS rs FROM u),
y AS (SELECT crawl_id, "offset", fetched_at, rs, unnest(range(json_array_length(rs)::BIGINT)) AS i FROM x),
z AS (SELECT crawl_id, "offset", fetched_at, i, json_extract(rs, '$[' || i || ']') AS r FROM y),
s AS (SELECT crawl_id, "offset", fetched_at, i::INTEGER AS pos,
  TRY_CAST(trunc(TRY_CAST(r->>'Id' AS DECIMAL(38, 9))) AS BIGINT) AS Id, r->>'ProductId' AS ProductId,
  TRY_CAST(trunc(TRY_CAST(r->>'AuthorId' AS DECIMAL(38, 9))) AS BIGINT) AS AuthorId,
  r->>'Title' AS Title, r->>'ReviewText' AS ReviewText, r->>'SubmissionTime' AS SubmissionTime,
  r->>'UserNickname' AS UserNickname, TRY_CAST(trunc(TRY_CAST(r->>'Rating' AS DECIMAL(38, 9))) AS INTEGER) AS Rating
  FROM z)
"""

REVIEW_UNNEST_SQL = DECODED_SQL + _USED_SQL + _SERVED_SQL + """
SELECT crawl_id, "offset", pos, Id, ProductId, Title, ReviewText, SubmissionTime, UserNickname, Rating FROM s"""

CRAWL_DUPLICATE_REVIEWS_SQL = DECODED_SQL + _USED_SQL + _SERVED_SQL + """
SELECT crawl_id, Id, count(*)::BIGINT AS times, list("offset" ORDER BY "offset") AS offsets
FROM s GROUP BY crawl_id, Id HAVING count(*) > 1"""

REVIEW_EXPORT_SQL = DECODED_SQL + _USED_SQL + _SERVED_SQL + f"""
SELECT crawl_id, "offset", pos, p.Device,
  regexp_replace(Title, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS Title,
  regexp_replace(regexp_replace(ReviewText, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), '{_WS_RE2}+', ' ', 'g') AS ReviewText,
  CASE WHEN regexp_full_match(substr(SubmissionTime, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN try_strptime(substr(SubmissionTime, 1, 10), '%Y-%m-%d')::DATE END AS SubmissionTime,
  UserNickname, Rating
FROM s LEFT JOIN products p ON p.ProductId = s.ProductId"""

REVIEW_PAGES_MERGE_SQL = DECODED_SQL + """, u AS (SELECT * FROM g WHERE ok)
""" + _SERVED_SQL + """
SELECT Id, arg_max_null(ProductId, fetched_at) ProductId, arg_max_null(AuthorId, fetched_at) AuthorId,
  arg_max_null(Title, fetched_at) Title, arg_max_null(ReviewText, fetched_at) ReviewText,
  arg_max_null(SubmissionTime, fetched_at) SubmissionTime, arg_max_null(UserNickname, fetched_at) UserNickname,
  arg_max_null(Rating, fetched_at) Rating, max(fetched_at) last_fetched_at, count(*)::BIGINT sightings,
  count(DISTINCT crawl_id)::BIGINT crawls
FROM s GROUP BY Id"""


def _review_crawl_plan_sql() -> str:
    from revbuzz.plans.reviews import CURRENT_SQL
    return CURRENT_SQL + """, t AS (
  SELECT ProductId, count(*) AS total FROM cur WHERE ContentLocale = 'en_US' AND NOT IsRatingsOnly GROUP BY ProductId),
p AS (SELECT ProductId FROM products UNION SELECT ProductId FROM cur),
q AS (SELECT p.ProductId, coalesce(t.total, 0)::BIGINT AS total FROM p LEFT JOIN t USING (ProductId)),
o AS (SELECT ProductId, total, unnest(range(0, greatest(total, 1), 30))::BIGINT AS "offset" FROM q)
SELECT ProductId, total, ("offset" // 30)::INTEGER AS page_no, "offset", 30::INTEGER AS "limit",
  'resource.q0=reviews&filter.q0=' || url_encode('isratingsonly:eq:false')
  || '&filter.q0=' || url_encode('productid:eq:' || ProductId)
  || '&filter.q0=' || url_encode('contentlocale:eq:en_US')
  || '&sort.q0=' || url_encode('submissiontime:desc')
  || '&limit.q0=30&offset.q0=' || "offset" AS request
FROM o"""


# Page requests per product covering its filtered review total.
REVIEW_CRAWL_PLAN_SQL = _review_crawl_plan_sql()


# Per crawl over the latest good answer of every page: its last fetch, total, reviews and completeness.
_STATES_SQL = """, u AS (SELECT * FROM g WHERE has_total
  QUALIFY row_number() OVER (PARTITION BY crawl_id, "offset" ORDER BY fetched_at DESC) = 1),
an AS (SELECT crawl_id, total_results AS announced FROM g WHERE has_total
  QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY fetched_at, "offset") = 1),
cs AS (SELECT crawl_id, last_fetched_at, coalesce(reviews, 0)::BIGINT AS reviews, coalesce(coalesce(reviews, 0) >= announced, false) AS complete
  FROM (SELECT crawl_id, max(fetched_at) AS last_fetched_at FROM g GROUP BY crawl_id) LEFT JOIN an USING (crawl_id)
  LEFT JOIN (SELECT crawl_id, sum(n_results) AS reviews FROM u GROUP BY crawl_id) USING (crawl_id))
"""

CRAWL_FRESHNESS_SQL = DECODED_SQL + _STATES_SQL + """, n AS (
  SELECT ProductId, crawl_id, last_fetched_at, complete FROM review_crawls JOIN cs USING (crawl_id)
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY last_fetched_at DESC, crawl_id) = 1)
SELECT ProductId, crawl_id, last_fetched_at,
  floor((epoch_us(TIMESTAMPTZ '2026-04-02 00:00:00+00') - epoch_us(last_fetched_at)) / 1000000)::BIGINT AS age_seconds, complete
FROM (SELECT ProductId FROM products UNION SELECT ProductId FROM review_crawls) LEFT JOIN n USING (ProductId)"""

CRAWL_CHANGES_SQL = DECODED_SQL + _STATES_SQL + _SERVED_SQL + """, l AS (
  SELECT crawl_id, Id, Title, ReviewText, Rating FROM s QUALIFY row_number() OVER (PARTITION BY crawl_id, Id ORDER BY "offset" DESC, pos DESC) = 1),
o AS (SELECT crawl_id, ProductId, lag(crawl_id) OVER (PARTITION BY ProductId ORDER BY requested_at, crawl_id) AS previous_crawl_id
  FROM review_crawls JOIN cs USING (crawl_id) WHERE complete),
new AS (SELECT o.crawl_id, previous_crawl_id, o.ProductId, Id, Title, ReviewText, Rating, true AS here FROM o JOIN l USING (crawl_id) WHERE previous_crawl_id IS NOT NULL),
old AS (SELECT o.crawl_id, previous_crawl_id, o.ProductId, Id, Title, ReviewText, Rating, true AS here FROM o JOIN l ON l.crawl_id = previous_crawl_id)
SELECT crawl_id, Id, previous_crawl_id, ProductId,
  CASE WHEN old.here IS NULL THEN 'added' WHEN new.here IS NULL THEN 'removed' ELSE 'edited' END AS change, old.Rating, new.Rating
FROM new FULL JOIN old USING (crawl_id, previous_crawl_id, ProductId, Id)
WHERE (old.here, old.Title, old.ReviewText, old.Rating) IS DISTINCT FROM (new.here, new.Title, new.ReviewText, new.Rating)"""

STRICT_REVIEW_EXPORT_SQL = DECODED_SQL + _STATES_SQL + _SERVED_SQL + """, f AS (
  SELECT crawl_id, unnest([CASE WHEN Rating IS NULL THEN 'bad_rating' END, CASE WHEN NOT regexp_full_match(coalesce(SubmissionTime[:10], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(SubmissionTime[:10], '%Y-%m-%d') IS NULL THEN 'bad_time' END, CASE WHEN ReviewText IS NULL THEN 'null_text' END,
      CASE WHEN Title IS NULL THEN 'null_title' END, CASE WHEN ProductId IS NULL OR ProductId NOT IN (SELECT ProductId FROM products) THEN 'unknown_product' END]) AS reason,
    "offset", pos FROM s),
r AS (SELECT crawl_id, count(DISTINCT ("offset", pos)) AS bad, list(DISTINCT reason) AS found FROM f WHERE reason IS NOT NULL GROUP BY crawl_id),
v AS (SELECT crawl_id, reviews, coalesce(bad, 0)::BIGINT AS bad_reviews,
    list_sort(list_concat(coalesce(found, []), CASE WHEN complete THEN [] ELSE ['incomplete'] END)) AS reasons FROM cs LEFT JOIN r USING (crawl_id))
SELECT crawl_id, len(reasons) = 0 AS exported, reviews, bad_reviews, reasons FROM v"""
