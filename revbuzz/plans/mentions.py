"""Mention reports: the dashboard's facets, keyword search and widgets rebuilt
from raw mentions, plus feed-quality and skew reports.

Each mention_id counts once. Keyword reports default to the brand the
dashboard tracks ('telvora'); every report takes its parameters explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revbuzz.functions.text import strip_repost_prefix, terms
from revbuzz.functions.time import day_label, utc_day, week_monday, whole_seconds_between, written_date
from revbuzz.operators import mentions as M
from revbuzz.operators.reviews import current_reviews
from revbuzz.plans.reviews import _WRITTEN_DATE_SQL, CURRENT_SQL
from revbuzz.operators.sessions import sessionize
from revbuzz.sources.tables import read_table

DEFAULT_KEYWORD = "telvora"

DEDUP_SQL = """WITH m AS (
  SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at) = 1)
"""
_WS = "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]"
_US_EN_SQL = (f"upper(regexp_replace(country, '^{_WS}+|{_WS}+$', '', 'g')) = 'US' AND "
              f"lower(regexp_replace(language, '^{_WS}+|{_WS}+$', '', 'g')) = 'en'")
_KW_SQL = "regexp_matches(lower(content), '(^|[^\\p{L}\\p{N}])telvora($|[^\\p{L}\\p{N}])')"


def _mentions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", *columns)
    return M.distinct_mentions(m, *columns)


def us_english_mentions(spark: SparkSession, data_dir: str, country: str = "US",
                        language: str = "en") -> DataFrame:
    """Mentions from one country in one language (the dashboard's facets)."""
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "ts", "source", "country", "language")
    return M.first_deliveries_where(m, M.facet_predicate(country, language), "ts", "source")


US_ENGLISH_MENTIONS_SQL = DEDUP_SQL + f"SELECT mention_id, ts, source FROM m WHERE {_US_EN_SQL}"


def keyword_mentions(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Mentions whose content holds the keyword as a whole word, any case."""
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "ts", "source", "content")
    return M.first_deliveries_where(m, M.keyword_predicate(keyword), "ts", "source")


KEYWORD_MENTIONS_SQL = DEDUP_SQL + f"SELECT mention_id, ts, source FROM m WHERE {_KW_SQL}"


def _kept(spark: SparkSession, data_dir: str, keyword: str, *columns: str) -> DataFrame:
    """US English mentions of the keyword, one row per mention_id."""
    cols = list(dict.fromkeys(["country", "language", "content", *columns]))
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", *cols)
    return M.first_deliveries_where(m, M.facet_predicate() & M.keyword_predicate(keyword), *cols)


def source_daily_counts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Mentions and distinct authors per source and day in time zone `tz`."""
    m = _mentions(spark, data_dir, "ts", "source", "username")
    return (m.withColumn("day", day_label("ts", tz)).groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("username").alias("authors")))


SOURCE_DAILY_COUNTS_SQL = DEDUP_SQL + """
SELECT source, strftime(timezone('UTC', ts), '%Y-%m-%d') AS day, count(*)::BIGINT mentions,
  count(DISTINCT username)::BIGINT authors FROM m GROUP BY ALL"""


def daily_mention_counts(mentions: DataFrame, tz: str = "UTC") -> DataFrame:
    """(days, source, mentions) for one-row-per-mention input."""
    return (mentions.withColumn("days", day_label("ts", tz)).groupBy("days", "source")
            .agg(F.count(F.lit(1)).alias("mentions")))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall-sentiment widget rebuilt from labelled raw mentions."""
    m = _mentions(spark, data_dir, "source", "sentiment")
    n = F.count(F.lit(1))
    return m.groupBy("source").agg(n.alias("n"), F.count("sentiment").alias("labelled"),
                                   *M.sentiment_share_columns(n))


SENTIMENT_SHARES_SQL = DEDUP_SQL + """
SELECT source, count(*)::BIGINT n, count(sentiment)::BIGINT labelled,
  avg((sentiment = 'positive')::INT) FILTER (WHERE true) * 1.0 * count(*) / count(*) AS positive,
  (count(*) FILTER (WHERE sentiment = 'neutral'))::DOUBLE / count(*) AS neutral,
  (count(*) FILTER (WHERE sentiment = 'negative'))::DOUBLE / count(*) AS negative
FROM m GROUP BY source""".replace(
    "avg((sentiment = 'positive')::INT) FILTER (WHERE true) * 1.0 * count(*) / count(*)",
    "(count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE / count(*)")


def keyword_sentiment_shares(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sentiment shares of US English keyword mentions with stacked segment starts."""
    kept = _kept(spark, data_dir, keyword, "source", "sentiment")
    n = F.count(F.lit(1))
    shares = kept.groupBy("source").agg(n.alias("n"), *M.sentiment_share_columns(n))
    return (shares.withColumn("neutral_start", F.col("positive"))
            .withColumn("negative_start", F.col("positive") + F.col("neutral")))


KEYWORD_SENTIMENT_SHARES_SQL = DEDUP_SQL + f""", s AS (
SELECT source, count(*)::BIGINT n,
  (count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE / count(*) AS positive,
  (count(*) FILTER (WHERE sentiment = 'neutral'))::DOUBLE / count(*) AS neutral,
  (count(*) FILTER (WHERE sentiment = 'negative'))::DOUBLE / count(*) AS negative
FROM m WHERE {_US_EN_SQL} AND {_KW_SQL} GROUP BY source)
SELECT *, positive AS neutral_start, positive + neutral AS negative_start FROM s"""


def keyword_top_terms(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, k: int = 100,
                      stop_words: frozenset[str] = frozenset()) -> DataFrame:
    """Top-k terms of US English keyword mentions (the word-cloud table)."""
    kept = _kept(spark, data_dir, keyword)
    per_mention = M.mention_terms(kept)
    if stop_words:
        per_mention = per_mention.where(~F.col("term").isin(sorted(stop_words)))
    totals = per_mention.groupBy("term").agg(F.sum("occurrences").alias("occurrences"),
                                             F.count(F.lit(1)).alias("mentions"))
    top = totals.orderBy(F.desc("occurrences"), "term").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("occurrences"), "term")).alias("rank"),
                      "term", F.col("occurrences").cast("bigint"), "mentions")


KEYWORD_TOP_TERMS_SQL = DEDUP_SQL + f""", t AS (
  SELECT mention_id, unnest(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+')) AS term
  FROM m WHERE {_US_EN_SQL} AND {_KW_SQL}),
g AS (SELECT term, count(*)::BIGINT occurrences, count(DISTINCT mention_id)::BIGINT mentions FROM t GROUP BY term)
SELECT * FROM (SELECT row_number() OVER (ORDER BY occurrences DESC, term)::INTEGER AS rank, term, occurrences, mentions FROM g)
WHERE rank <= 100"""


def keyword_latest_mentions(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD,
                            k: int = 20) -> DataFrame:
    """The k newest US English keyword mentions, rank 1 the newest."""
    cols = ["ts", "source", "username", "country", "authority", "content"]
    kept = _kept(spark, data_dir, keyword, *cols)
    order = [F.desc("ts"), F.asc("mention_id")]
    top = kept.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "mention_id", *cols)


KEYWORD_LATEST_MENTIONS_SQL = DEDUP_SQL + f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY ts DESC, mention_id)::INTEGER AS rank, mention_id, ts, source,
  username, country, authority, content FROM m WHERE {_US_EN_SQL} AND {_KW_SQL}) WHERE rank <= 20"""


def mention_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per normalised (country, language) pair, as the filter panel lists them."""
    m = M.normalise_facets(_mentions(spark, data_dir, "country", "language", "username"))
    g = m.groupBy("country", "language").agg(F.count(F.lit(1)).alias("mentions"),
                                             F.count_distinct("username").alias("authors"))
    # The grouped table has one row per facet pair, so the overall total is a
    # window over that small table rather than a second pass over mentions.
    return g.withColumn("share", F.col("mentions") / F.sum("mentions").over(Window.partitionBy()))


MENTION_FACET_COUNTS_SQL = DEDUP_SQL + f""", n AS (
  SELECT upper(regexp_replace(country, '^{_WS}+|{_WS}+$', '', 'g')) country,
         lower(regexp_replace(language, '^{_WS}+|{_WS}+$', '', 'g')) language, username FROM m)
SELECT country, language, count(*)::BIGINT mentions, count(DISTINCT username)::BIGINT authors,
  count(*) / sum(count(*)) OVER () AS share FROM n GROUP BY ALL"""


def clean_mentions(deliveries: DataFrame) -> DataFrame:
    """One row per mention from any pile of deliveries: facets normalised, arrival and number of deliveries kept.

    Rows equal in mention_id and ingested_at are one delivery. So the result does not
    depend on how the rows were split into loads, or how often a load was added.
    """
    # Deliveries are counted on two narrow columns; the texts move only once.
    times = deliveries.select("mention_id", "ingested_at").distinct().groupBy("mention_id").agg(F.count(F.lit(1)).alias("deliveries"))
    clean = M.normalise_facets(M.first_deliveries(deliveries)).join(times, "mention_id")
    clean = clean.withColumn("delay_seconds", whole_seconds_between("ts", "first_ingested_at"))
    return clean.select("mention_id", "ts", "first_ingested_at", F.col("deliveries").alias("copies"), "delay_seconds", "source",
                        "username", "country", "language", "content", "authority", "sentiment")


def mention_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean mention table: one row per mention, facets normalised, arrival kept."""
    return clean_mentions(read_table(spark, data_dir, "mentions", *M.MENTION_COLUMNS))


MENTION_INGEST_SQL = f"""WITH f AS (
  SELECT *, min(ingested_at) OVER (PARTITION BY mention_id) first_ingested_at,
    count(DISTINCT ingested_at) OVER (PARTITION BY mention_id) copies FROM mentions
  QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at) = 1)
SELECT mention_id, ts, first_ingested_at, copies::BIGINT copies,
  floor((epoch_us(first_ingested_at) - epoch_us(ts)) / 1000000)::BIGINT delay_seconds, source, username,
  upper(regexp_replace(country, '^{_WS}+|{_WS}+$', '', 'g')) country,
  lower(regexp_replace(language, '^{_WS}+|{_WS}+$', '', 'g')) language, content, authority, sentiment FROM f"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late mentions arrive, per source and posting day."""
    m = read_table(spark, data_dir, "mentions", "mention_id", "ts", "ingested_at", "source")
    first = M.first_deliveries(m)
    delay = F.unix_micros("first_ingested_at") - F.unix_micros("ts")
    return (first.withColumn("day", utc_day("ts")).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(delay > 3_600_000_000, 1)).alias("late_1h"),
        F.count(F.when(delay > 86_400_000_000, 1)).alias("late_24h"),
        F.max(whole_seconds_between("ts", "first_ingested_at")).alias("max_delay_seconds"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered")))


LATE_ARRIVAL_PROFILE_SQL = """WITH f AS (
  SELECT mention_id, any_value(ts) ts, any_value(source) source, min(ingested_at) fi, count(*) copies
  FROM mentions GROUP BY mention_id)
SELECT source, timezone('UTC', ts)::DATE AS day, count(*)::BIGINT mentions,
  count(*) FILTER (WHERE fi - ts > INTERVAL 1 HOUR)::BIGINT late_1h,
  count(*) FILTER (WHERE fi - ts > INTERVAL 24 HOUR)::BIGINT late_24h,
  max(floor((epoch_us(fi) - epoch_us(ts)) / 1000000))::BIGINT max_delay_seconds,
  count(*) FILTER (WHERE copies > 1)::BIGINT redelivered FROM f GROUP BY ALL"""


def top_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with most mentions per source and their share of it."""
    m = _mentions(spark, data_dir, "source", "username")
    totals = m.groupBy("source").agg(F.count(F.lit(1)).alias("__total"))
    per_user = (m.where(F.col("username").isNotNull()).groupBy("source", "username")
                .agg(F.count(F.lit(1)).alias("mentions")))
    w = Window.partitionBy("source").orderBy(F.desc("mentions"), "username")
    # row_number() <= k is planned as a window group limit: each task keeps
    # only its k best rows per source before the shuffle.
    top = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "source")
            .select("source", "rank", "username", "mentions",
                    (F.col("mentions") / F.col("__total")).alias("share")))


TOP_ACCOUNTS_SQL = DEDUP_SQL + """, t AS (SELECT source, count(*) total FROM m GROUP BY source),
u AS (SELECT source, username, count(*) mentions FROM m WHERE username IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY mentions DESC, username) rank FROM u)
SELECT r.source, r.rank::INTEGER rank, username, mentions::BIGINT mentions, mentions / total AS share
FROM r JOIN t USING (source) WHERE rank <= 10"""


def duplicate_mention_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct mentions sharing one text once repost prefixes are removed."""
    m = _mentions(spark, data_dir, "ts", "username", "content")
    cored = m.withColumn("core", strip_repost_prefix("content"))
    g = cored.groupBy("core").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(F.col("content") != F.col("core"), 1)).alias("reposts"),
        F.count_distinct("username").alias("authors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return g.where(F.col("mentions") >= 2)


DUPLICATE_MENTION_CONTENT_SQL = DEDUP_SQL + """, c AS (
  SELECT *, regexp_replace(content, '^(RT @[\\p{L}\\p{N}_]+: )+', '') AS core FROM m)
SELECT core, count(*)::BIGINT mentions, count(*) FILTER (WHERE content <> core)::BIGINT reposts,
  count(DISTINCT username)::BIGINT authors, min(ts) first_ts, max(ts) last_ts FROM c GROUP BY core HAVING count(*) >= 2"""


def device_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue device: mentions naming it, their accounts and sentiment mix."""
    m = _mentions(spark, data_dir, "content", "username", "sentiment")
    products = read_table(spark, data_dir, "products", "Device")
    named = M.device_mentions(m, products, carry=("username", "sentiment"))
    n = F.count(F.lit(1))
    return named.groupBy("Device").agg(
        n.alias("mentions"), F.count_distinct("username").alias("authors"),
        (F.count(F.when(F.col("sentiment") == "positive", 1)) / n).alias("positive_share"),
        (F.count(F.when(F.col("sentiment") == "negative", 1)) / n).alias("negative_share"))


_DEVICE_PAIRS_SQL = """, d AS (SELECT DISTINCT Device FROM products),
cand AS MATERIALIZED (SELECT d.Device, m.* FROM m, d WHERE contains(lower(m.content), lower(d.Device))),
x AS (SELECT * FROM cand WHERE regexp_matches(lower(content),
  '(^|[^\\p{L}\\p{N}])' || regexp_escape(lower(Device)) || '($|[^\\p{L}\\p{N}])'))"""

DEVICE_MENTION_COUNTS_SQL = DEDUP_SQL + _DEVICE_PAIRS_SQL + """
SELECT Device, count(*)::BIGINT mentions, count(DISTINCT username)::BIGINT authors,
  (count(*) FILTER (WHERE sentiment = 'positive'))::DOUBLE / count(*) positive_share,
  (count(*) FILTER (WHERE sentiment = 'negative'))::DOUBLE / count(*) negative_share FROM x GROUP BY Device"""


def device_buzz_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and week: mentions naming it next to reviews submitted for it."""
    m = _mentions(spark, data_dir, "ts", "content")
    products = read_table(spark, data_dir, "products", "ProductId", "Device")
    buzz = (M.device_mentions(m, products, carry=("ts",))
            .withColumn("week", week_monday(utc_day("ts")))
            .groupBy("Device", "week").agg(F.count(F.lit(1)).alias("mentions")))
    cur = current_reviews(read_table(spark, data_dir, "review_records", "Id", "LastModificationTime",
                                     "ProductId", "SubmissionTime"))
    flow = (cur.join(products, "ProductId").withColumn("week", week_monday(written_date("SubmissionTime")))
            .where(F.col("week").isNotNull())
            .groupBy("Device", "week").agg(F.count(F.lit(1)).alias("reviews")))
    out = buzz.join(flow, ["Device", "week"], "full")
    return out.select("Device", "week", F.coalesce("mentions", F.lit(0)).alias("mentions"),
                      F.coalesce("reviews", F.lit(0)).alias("reviews"))


def approx_daily_unique_authors(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct accounts per source and UTC day.

    Uses a mergeable HLL sketch per group (DataSketches HLL, 2^14 buckets,
    about 0.8% standard error). Small groups stay in the sketch's exact
    coupon mode, so low counts do not suffer the register collisions of a
    dense estimator. Repeated rows do not change a distinct count, so no
    dedupe pass is needed. The exact mention count is an aggregation of its
    own: beside a distinct count, Spark would build a sketch per mention.
    """
    m = read_table(spark, data_dir, "mentions", "mention_id", "ts", "source", "username").withColumn("day", utc_day("ts"))
    counts = m.groupBy("source", "day").agg(F.count_distinct("mention_id").alias("mentions"))
    authors = m.groupBy("source", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_config_k)).cast("double").alias("authors_estimate"))
    return counts.join(authors, ["source", "day"])


APPROX_DAILY_UNIQUE_AUTHORS_SQL = """
SELECT source, timezone('UTC', ts)::DATE AS day, count(DISTINCT mention_id)::BIGINT mentions,
  count(DISTINCT username)::DOUBLE authors_estimate FROM mentions GROUP BY ALL"""


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Most frequent terms over the whole feed.

    Counted with a distributed aggregation whose map-side partial counts
    collapse hot terms before the shuffle and which spills to disk beyond
    memory, so task memory stays bounded; the counts are exact, well inside
    the allowed error.
    """
    m = _mentions(spark, data_dir, "content")
    totals = M.mention_terms(m).groupBy("term").agg(F.sum("occurrences").alias("n"))
    top = totals.orderBy(F.desc("n"), "term").limit(k)
    return top.select("term", F.col("n").cast("double").alias("count_estimate"))


def trending_terms(spark: SparkSession, data_dir: str, k: int = 20, weeks: int = 4) -> DataFrame:
    """Per week, the k terms whose share of mentions rose most clearly above that of the `weeks` weeks before.

    Terms are ranked by the z-score of the two shares. Each weekly count goes to its own week
    and to the weeks that look back at it, so one grouping per term compares them all.
    """
    dated = _mentions(spark, data_dir, "ts", "content").withColumn("week", week_monday(utc_day("ts")))

    def compared(counts: DataFrame, *keys: str) -> DataFrame:
        sides = [F.struct(F.date_add("week", 7 * later).alias("week"), (F.col("n") if later == 0 else F.lit(0)).cast("long").alias("now"),
                          (F.col("n") if later else F.lit(0)).cast("long").alias("earlier")) for later in range(weeks + 1)]
        return counts.select(*keys, F.inline(F.array(*sides))).groupBy("week", *keys).agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))

    totals = compared(dated.groupBy("week").agg(F.count(F.lit(1)).alias("n"))).where("now > 0 and earlier > 0").select(
        "week", F.col("now").alias("n"), F.col("earlier").alias("e"))
    held = dated.select("week", F.explode(F.array_distinct(terms("content"))).alias("term")).groupBy("week", "term").agg(F.count(F.lit(1)).alias("n"))
    both = compared(held, "term").join(totals, "week").where(F.col("now") * F.col("e") > F.col("earlier") * F.col("n"))
    p = (F.col("now") + F.col("earlier")) / (F.col("n") + F.col("e"))
    score = (F.col("now") / F.col("n") - F.col("earlier") / F.col("e")) / F.sqrt(p * (1 - p) * (1 / F.col("n") + 1 / F.col("e")))
    order = Window.partitionBy("week").orderBy(F.desc("score"), "term")
    top = both.withColumn("score", F.round(score, 9)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("week", "rank", "term", F.col("now").alias("mentions"), F.col("earlier").alias("earlier_mentions"), "score")


TRENDING_TERMS_SQL = DEDUP_SQL + r""", w AS (SELECT mention_id, content, date_trunc('week', timezone('UTC', ts))::DATE AS week FROM m),
a AS (SELECT week, count(*) AS n FROM w GROUP BY week),
b AS (SELECT x.week, x.n, sum(y.n) AS e FROM a x JOIN a y ON y.week < x.week AND y.week >= x.week - INTERVAL 28 DAY GROUP BY ALL),
t AS (SELECT week, term, count(*) AS c FROM (SELECT DISTINCT mention_id, week, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}]+')) AS term FROM w) GROUP BY ALL),
s AS (SELECT b.week, n, e, x.term, x.c, coalesce(sum(y.c), 0) AS d FROM b JOIN t x USING (week)
  LEFT JOIN t y ON y.term = x.term AND y.week < b.week AND y.week >= b.week - INTERVAL 28 DAY GROUP BY ALL),
z AS (SELECT *, round((c / n - d / e) / sqrt((c + d) / (n + e) * (1 - (c + d) / (n + e)) * (1 / n + 1 / e)), 9) AS score FROM s WHERE c * e > d * n)
SELECT week, rank, term, c::BIGINT, d::BIGINT, score FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY score DESC, term)::INTEGER AS rank FROM z) WHERE rank <= 20"""


def account_mention_sessions(spark: SparkSession, data_dir: str, lateness_hours: int = 24,
                             gap_minutes: int = 30) -> DataFrame:
    """Posting sessions per account: mentions separated by gaps over 30 minutes.

    Counted mentions are first deliveries with a username that arrived no
    later than `lateness_hours` after posting, as the stream would accept them.
    """
    m = read_table(spark, data_dir, "mentions", "mention_id", "ts", "ingested_at", "source", "username")
    on_time = F.col("ingested_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    counted = M.first_deliveries_where(m, F.col("username").isNotNull() & on_time, "ts", "source", "username")
    s = sessionize(counted, "username", "ts", tiebreak="mention_id", gap_seconds=gap_minutes * 60)
    return s.groupBy("username", "session_no").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("source").alias("sources")).drop("session_no")


ACCOUNT_MENTION_SESSIONS_SQL = DEDUP_SQL + """, c AS (
  SELECT * FROM m WHERE username IS NOT NULL AND ingested_at <= ts + INTERVAL 24 HOUR),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END s
      FROM c WINDOW w AS (PARTITION BY username ORDER BY ts, mention_id)),
h AS (SELECT *, sum(s) OVER (PARTITION BY username ORDER BY ts, mention_id ROWS UNBOUNDED PRECEDING) sid FROM g)
SELECT username, min(ts) first_ts, max(ts) last_ts, count(*)::BIGINT mentions, count(DISTINCT source)::BIGINT sources
FROM h GROUP BY username, sid"""


DEVICE_BUZZ_VS_REVIEWS_SQL = DEDUP_SQL + CURRENT_SQL.replace("WITH cur AS", ", cur AS") + _DEVICE_PAIRS_SQL + f""",
b AS (SELECT Device, date_trunc('week', timezone('UTC', ts))::DATE AS week, count(*) mentions FROM x GROUP BY ALL),
r AS (SELECT p.Device, date_trunc('week', {_WRITTEN_DATE_SQL})::DATE AS week, count(*) reviews
      FROM cur JOIN products p USING (ProductId) WHERE week IS NOT NULL GROUP BY ALL)
SELECT Device, week, coalesce(b.mentions, 0)::BIGINT mentions, coalesce(r.reviews, 0)::BIGINT reviews
FROM b FULL JOIN r USING (Device, week)"""


def write_mention_ingest(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Add the deliveries in `data_dir` to the stored ones, partitioned by the UTC date of posting.

    Loads are only appended, in any order; read the mentions with `read_mention_ingest`. A load
    that was stopped, or is added again, changes nothing there.
    """
    rows = read_table(spark, data_dir, "mentions", *M.MENTION_COLUMNS).withColumn("day", utc_day("ts"))
    rows.write.mode("append").partitionBy("day").parquet(table_dir)


def read_mention_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean mention table over all loads at `table_dir`."""
    return clean_mentions(spark.read.parquet(table_dir).select(*M.MENTION_COLUMNS))
