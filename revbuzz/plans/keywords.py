"""The dashboard's reports for many keywords in one run, and the graph of terms that occur together.

All mentions are read once for all keywords; a keyword's results do not depend on the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revbuzz.functions.text import first_term, terms
from revbuzz.functions.time import day_label
from revbuzz.operators import mentions as M
from revbuzz.plans.history import searched_keywords
from revbuzz.plans.mentions import _KW_SQL, _US_EN_SQL, DEDUP_SQL, DEFAULT_KEYWORD
from revbuzz.plans.widgets import pivot_daily
from revbuzz.session import stored
from revbuzz.sources import csv_sink
from revbuzz.sources.tables import read_table

LATEST_COLUMNS = ["ts", "source", "username", "country", "authority", "content"]


def keyword_hits(spark: SparkSession, data_dir: str, keywords: DataFrame, *columns: str) -> DataFrame:
    """(keyword, mention_id, *columns): every US English mention of each of `keywords`, once per keyword.

    A keyword without a letter or digit matches nothing.
    """
    cols = list(dict.fromkeys(["content", *columns]))
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "country", "language", *[c for c in cols if c != "country"])
    searchable = keywords.where(first_term("keyword").isNotNull())
    hits = M.device_mentions(m.where(M.facet_predicate()), searchable, carry=("ingested_at", *cols), name="keyword")
    return M.keep_first_deliveries(hits, m, "keyword", *cols).select("keyword", "mention_id", *columns)


def _table(spark: SparkSession, keywords: Iterable[str]) -> DataFrame:
    """The distinct keywords as rows of a size that Spark knows, so that they, not the mentions, are broadcast."""
    return spark.range(1).select(F.explode(F.lit(sorted(set(keywords))).cast("array<string>")).alias("keyword"))


def _given(spark: SparkSession, data_dir: str, keywords: Iterable[str] | None) -> DataFrame:
    return _table(spark, searched_keywords(spark, data_dir) if keywords is None else keywords)


def _summary(keywords: DataFrame, hits: DataFrame, tz: str) -> DataFrame:
    """One row per keyword, also for those without a hit."""
    def labelled(sentiment: str):
        return F.count(F.when(F.col("sentiment") == sentiment, 1)).alias(sentiment)

    # A row per keyword, day and source first: what is left to count distinct is small.
    daily = hits.groupBy("keyword", day_label("ts", tz).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("mentions"), *map(labelled, M.SENTIMENTS), F.max("ts").alias("newest_ts"))
    totals = daily.groupBy("keyword").agg(
        F.sum("mentions").alias("mentions"), F.count_distinct("day").alias("days"), F.count_distinct("source").alias("sources"),
        *[F.sum(s).alias(s) for s in M.SENTIMENTS], F.max("newest_ts").alias("newest_ts"))
    vocabulary = (hits.select("keyword", F.explode(terms("content")).alias("term")).distinct()
                  .groupBy("keyword").agg(F.count(F.lit(1)).alias("terms")))
    counts = ["mentions", "days", "sources", *M.SENTIMENTS, "terms"]
    return (keywords.join(totals, "keyword", "left").join(vocabulary, "keyword", "left")
            .select("keyword", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "newest_ts"))


def keyword_report(spark: SparkSession, data_dir: str, keywords: Iterable[str] | None = None, tz: str = "UTC") -> DataFrame:
    """What US English mentions say of each keyword, in one row; by default for all that the stored widgets were opened for."""
    given = _given(spark, data_dir, keywords)
    hits = stored(keyword_hits(spark, data_dir, given, "ts", "source", "sentiment", "content"), "keyword-report")
    return _summary(given, hits, tz)


KEYWORD_REPORT_SQL = DEDUP_SQL + rf""", k AS (SELECT DISTINCT keyword FROM activity_snapshots),
e AS MATERIALIZED (SELECT *, lower(content) AS text FROM m WHERE {_US_EN_SQL}),
h AS (SELECT k.keyword, e.* FROM e, k WHERE regexp_matches(keyword, '[\p{{L}}\p{{N}}]') AND contains(text, lower(keyword))
  AND regexp_matches(replace(text, lower(keyword), chr(1)), '(^|[^\p{{L}}\p{{N}}\x01])\x01($|[^\p{{L}}\p{{N}}\x01])')),
t AS (SELECT keyword, count(DISTINCT term) AS terms FROM
  (SELECT keyword, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}]+')) AS term FROM h) GROUP BY keyword)
SELECT keyword, count(mention_id)::BIGINT, count(DISTINCT timezone('UTC', ts)::DATE)::BIGINT, count(DISTINCT source)::BIGINT,
  (count(*) FILTER (WHERE sentiment = 'positive'))::BIGINT, (count(*) FILTER (WHERE sentiment = 'neutral'))::BIGINT,
  (count(*) FILTER (WHERE sentiment = 'negative'))::BIGINT, coalesce(any_value(terms), 0)::BIGINT, max(ts)
FROM k LEFT JOIN h USING (keyword) LEFT JOIN t USING (keyword) GROUP BY keyword"""


def write_keyword_report(spark: SparkSession, data_dir: str, out_root: str, keywords: Iterable[str] | None = None, tz: str = "UTC",
                         top_terms: int = 100, latest: int = 20, tag: str | None = None) -> dict[str, str]:
    """Write the dashboard's four tables for every keyword as CSV, a folder each, and the summary.

    The tables are mentions per day and source with their total, sentiment shares per source, the
    top terms, and the latest mentions. All carry one run tag. Returns the folders written.
    """
    tag = tag or csv_sink.run_tag()
    given = _given(spark, data_dir, keywords)
    hits = stored(keyword_hits(spark, data_dir, given, "sentiment", *LATEST_COLUMNS), "keyword-report")

    counts = hits.groupBy("keyword", day_label("ts", tz).alias("days"), "source").agg(F.count(F.lit(1)).alias("mentions"))
    # Names of sources, a handful, become columns.
    daily = pivot_daily(counts, sorted(r[0] for r in hits.select("source").distinct().collect() if r[0] is not None), "mentions", keys=["keyword"])
    n = F.count(F.lit(1))
    shares = hits.groupBy("keyword", "source").agg(n.alias("mentions"), *M.sentiment_share_columns(n))
    held = hits.select("keyword", F.explode(terms("content")).alias("term")).groupBy("keyword", "term").agg(n.alias("occurrences"))

    def ranked(table: DataFrame, k: int, *order) -> DataFrame:
        return table.withColumn("rank", F.row_number().over(Window.partitionBy("keyword").orderBy(*order))).where(F.col("rank") <= k)

    tables = {"daily_mentions": (daily, "days"), "sentiment": (shares, "source"),
              "top_terms": (ranked(held, top_terms, F.desc("occurrences"), "term").select("keyword", "rank", "term", "occurrences"), "rank"),
              "latest_mentions": (ranked(hits, latest, F.desc("ts"), "mention_id").select("keyword", "rank", *LATEST_COLUMNS), "rank")}
    written = {name: csv_sink.write_tagged_csv(table, f"{out_root.rstrip('/')}/{name}", [c for c in table.columns if c != "keyword"],
                                               order_by=[order], partition_by=["keyword"], tag=tag) for name, (table, order) in tables.items()}
    summary = _summary(given, hits, tz)
    return written | {"summary": csv_sink.write_tagged_csv(summary, f"{out_root.rstrip('/')}/summary", summary.columns, order_by=["keyword"], tag=tag)}


def keyword_buzz_graph(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, k: int = 100,
                       stop_words: frozenset[str] = frozenset()) -> DataFrame:
    """Which of the k leading terms of a keyword's US English mentions occur together, and how much more often than by chance.

    The keyword's own terms and `stop_words` are left out. Only the k leading terms and their
    counts reach the driver; pairs are counted within each task before they are shuffled.
    """
    left_out = F.array_union(terms(F.lit(keyword)), F.lit(sorted(stop_words)).cast("array<string>"))
    held = stored(keyword_hits(spark, data_dir, _table(spark, [keyword]), "content")
                  .select(F.array_except(terms("content"), left_out).alias("terms")), "buzz-graph")
    n = held.count()
    leading = (held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
               .orderBy(F.desc("held"), "term").limit(k).collect())
    sizes = F.broadcast(spark.createDataFrame(leading, "term string, held long"))
    shown = F.sort_array(F.array_intersect("terms", F.lit([r.term for r in leading]).cast("array<string>")))
    places = held.select(shown.alias("terms")).select("terms", F.posexplode("terms").alias("place", "term_a"))
    pairs = (places.select("term_a", F.explode(F.slice("terms", F.col("place") + 2, F.size("terms"))).alias("term_b"))
             .groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("mentions")))
    a, b = sizes.toDF("term_a", "a"), sizes.toDF("term_b", "b")
    lift = F.col("mentions").cast("double") * n / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(a, "term_a").join(b, "term_b").select("term_a", "term_b", "mentions", lift.alias("lift"))


KEYWORD_BUZZ_GRAPH_SQL = DEDUP_SQL + rf""", h AS (SELECT mention_id, content FROM m WHERE {_US_EN_SQL} AND {_KW_SQL}),
t AS (SELECT DISTINCT mention_id, term FROM (SELECT mention_id, unnest(regexp_extract_all(lower(content), '[\p{{L}}\p{{N}}]+')) AS term FROM h)
  WHERE term <> 'telvora'),
g AS (SELECT term, count(*) AS held FROM t GROUP BY term ORDER BY held DESC, term LIMIT 100),
x AS (SELECT * FROM t JOIN g USING (term))
SELECT x.term, y.term, count(*)::BIGINT, count(*)::DOUBLE * (SELECT count(*) FROM h) / (any_value(x.held) * any_value(y.held))
FROM x JOIN x y ON x.mention_id = y.mention_id AND x.term < y.term GROUP BY ALL"""
