"""Widget reports: daily-activity and overall-sentiment snapshots, and the
daily mentions table (a row per day, a column per source, and a total).

Snapshot work is nested-array work inside each row (generators, higher-order
functions); nothing shuffles except grouping by keyword or pivoting by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.functions.numbers import to_int
from revbuzz.functions.time import epoch_ms_day
from revbuzz.operators import mentions as M
from revbuzz.plans.mentions import DEFAULT_KEYWORD, daily_mention_counts
from revbuzz.session import stored
from revbuzz.sources import csv_sink
from revbuzz.sources.tables import read_table
from revbuzz.sources.widgets import SHARE_FIELDS, activity_sources, sentiment_rows, share

# Source columns renamed in the daily mentions table.
SOURCE_RENAMES = {"TWITTER_GRID": "TWITTER", "INSTAGRAM_GRID": "INSTAGRAM"}
TOTAL_COLUMN = "ALL SOURCES"
SEGMENTS = ["Positive", "Neutral", "Negative"]


def _activity(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "activity_snapshots", "snapshot_id", "body", *extra)
    return snaps.select("snapshot_id", *extra, activity_sources(F.col("body")).alias("sources"))


def points(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per source and point of snapshots (snapshot_id, body)."""
    a = snapshots.select("snapshot_id", activity_sources(F.col("body")).alias("sources"))
    s = a.select("snapshot_id", F.posexplode("sources").alias("source_pos", "series"))
    p = s.select("snapshot_id", "source_pos", F.col("series.source").alias("source"),
                 F.posexplode("series.mentions").alias("pos", "point"))
    ms = to_int(F.col("point.dateTime"))
    return p.select("snapshot_id", F.col("source_pos").cast("int"), "source", F.col("pos").cast("int"),
                    ms.alias("date_time"), epoch_ms_day(ms, tz).alias("day"),
                    to_int(F.col("point.mention")).alias("mention"))


def align(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every source's p-th value against the first source's p-th day, by position.

    A longer series is cut at the first series' length, a shorter one gives
    nulls, and a shifted one is labelled by position, as the widget did.
    """
    a = (snapshots.select("snapshot_id", activity_sources(F.col("body")).alias("sources"))
         .where(F.size("sources") > 0))
    first = F.get(F.col("sources"), 0)["mentions"]
    s = a.select("snapshot_id", first.alias("__first"), F.posexplode("sources").alias("source_pos", "series"))
    p = s.select("snapshot_id", "source_pos", "series", F.posexplode("__first").alias("pos", "__day_point"))
    return p.select(
        "snapshot_id", F.col("pos").cast("int"), F.col("source_pos").cast("int"),
        F.col("series.source").alias("source"),
        epoch_ms_day(to_int(F.col("__day_point.dateTime")), tz).alias("days"),
        to_int(F.get(F.col("series.mentions"), F.col("pos"))["mention"]).alias("value"))


def activity_points(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """One row per source and point of every decodable activity snapshot."""
    return points(read_table(spark, data_dir, "activity_snapshots", "snapshot_id", "body"), tz)


def activity_series_align(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Every source's p-th value against the first source's p-th day."""
    return align(read_table(spark, data_dir, "activity_snapshots", "snapshot_id", "body"), tz)


def has_bad_value(sources: Column) -> Column:
    """Whether a series lacks its points or a point's count is no number."""
    return F.exists(sources, lambda s: F.coalesce(
        F.exists(s["mentions"], lambda m: to_int(m["mention"]).isNull()), F.lit(True)))


def snapshot_status(sources: Column) -> Column:
    """First failing check of an activity snapshot, or 'ok'."""
    names = F.transform(sources, lambda s: s["source"])
    first_times = F.transform(F.get(sources, 0)["mentions"], lambda m: m["dateTime"])
    uneven = F.exists(sources, lambda s: ~F.transform(s["mentions"], lambda m: m["dateTime"])
                      .eqNullSafe(first_times))
    return (F.when(sources.isNull(), "bad_json")
            .when(F.size(sources) == 0, "no_sources")
            .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_source")
            .when(uneven, "uneven")
            .when(has_bad_value(sources), "bad_value")
            .otherwise("ok"))


def is_usable(sources: Column) -> Column:
    """Whether a snapshot can be lined up by position: its series may be uneven, but every count is a number."""
    return snapshot_status(sources).isin("ok", "uneven") & ~has_bad_value(sources)


def activity_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A status per activity snapshot so broken widget data is set apart."""
    return check(read_table(spark, data_dir, "activity_snapshots", "snapshot_id", "body"))


def check(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, status, n_sources, n_points) of snapshots (snapshot_id, body)."""
    a = snapshots.select("snapshot_id", activity_sources(F.col("body")).alias("sources"))
    return a.select("snapshot_id", snapshot_status(F.col("sources")).alias("status"),
                    F.size("sources").alias("n_sources"),
                    F.size(F.get(F.col("sources"), 0)["mentions"]).alias("n_points")) \
        .withColumn("n_sources", F.when(F.col("status") != "bad_json", F.col("n_sources")).cast("int")) \
        .withColumn("n_points", F.when(~F.col("status").isin("bad_json", "no_sources"), F.col("n_points"))
                    .cast("int"))


def split_activity_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok, quarantined) activity snapshots; quarantined rows keep their status."""
    checked = snapshots.withColumn("status", snapshot_status(activity_sources(F.col("body"))))
    return checked.where(F.col("status") == "ok").drop("status"), checked.where(F.col("status") != "ok")


def latest_snapshot_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the newest activity snapshot that decodes cleanly."""
    a = _activity(spark, data_dir, "keyword", "captured_at")
    status = snapshot_status(F.col("sources"))
    # The status names only the first fault found, so values are checked on their own.
    clean = a.where(status.isin("ok", "uneven") & ~has_bad_value(F.col("sources")))
    values = F.flatten(F.transform("sources", lambda s: F.transform(s["mentions"], lambda m: to_int(m["mention"]))))
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    row = F.struct("snapshot_id", "captured_at", F.size("sources").alias("n_sources"), total.alias("total"))
    newest_first = F.struct(-F.unix_micros("captured_at"), F.col("snapshot_id"))
    best = clean.groupBy("keyword").agg(F.min_by(row, newest_first).alias("__s"))
    return best.select("keyword", "__s.snapshot_id", "__s.captured_at",
                       F.col("__s.n_sources").cast("int").alias("n_sources"), "__s.total")


def _sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "sentiment_snapshots", "snapshot_id", "body")
    return snaps.select("snapshot_id", sentiment_rows(F.col("body")).alias("rows"))


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-column sentiment table of every snapshot (values as given)."""
    s = _sentiment(spark, data_dir).select("snapshot_id", F.posexplode("rows").alias("pos", "r"))
    return s.select("snapshot_id", F.col("pos").cast("int"), F.col("r.searchSource").alias("Sentiment"),
                    *[share(F.col(f"r.{f}")).alias(n) for f, n in zip(SHARE_FIELDS, SEGMENTS)])


def write_sentiment_report(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None) -> dict:
    """CSV per snapshot (payload order) under a run tag, plus undecodable snapshots."""
    tag = tag or csv_sink.run_tag()
    report = sentiment_report(spark, data_dir)
    folder = csv_sink.write_tagged_csv(report, f"{out_root}/sentiment", ["Sentiment", *SEGMENTS],
                                       order_by=["pos"], partition_by=["snapshot_id"], tag=tag)
    failed = _sentiment(spark, data_dir).where(F.col("rows").isNull()).select("snapshot_id")
    failed_path = f"{out_root}/sentiment_decode_failures/run_tag={tag}"
    failed.write.mode("errorifexists").parquet(failed_path)
    return {"sentiment": folder, "decode_failures": failed_path}


def sentiment_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of each stacked sentiment segment per source and snapshot."""
    s = _sentiment(spark, data_dir).select("snapshot_id", F.posexplode("rows").alias("pos", "r"))
    p, n, g = (share(F.col(f"r.{f}")) for f in SHARE_FIELDS)
    segs = F.array(
        F.struct(F.lit(0).alias("i"), F.lit("Positive").alias("segment"), p.alias("share"), F.lit(0.0).alias("start")),
        F.struct(F.lit(1).alias("i"), F.lit("Neutral").alias("segment"), n.alias("share"), p.alias("start")),
        F.struct(F.lit(2).alias("i"), F.lit("Negative").alias("segment"), g.alias("share"), (p + n).alias("start")))
    out = s.select("snapshot_id", F.col("pos").cast("int"), F.col("r.searchSource").alias("source"),
                   F.inline(segs))
    return out.select("snapshot_id", "pos", "segment", "source", "share", "start",
                      (F.col("start") + F.col("share")).alias("end"))


OTHER_SOURCES = "sources without a column"


def pivot_daily(counts: DataFrame, sources: list[str], value: str, day_col: str = "days",
                source_col: str = "source", keys: list[str] | None = None) -> DataFrame:
    """Long (day, source, value) to wide: a column per source plus the total.

    Missing cells are null. The total counts every source, also those that
    `sources` does not name and that so have no column. Sources shown under one name share its column.
    """
    keys = keys or []
    shown = F.coalesce(*[F.when(F.col(source_col) == old, new) for old, new in SOURCE_RENAMES.items()], source_col)
    counts = counts.withColumn(source_col, shown)
    sources = list(dict.fromkeys(SOURCE_RENAMES.get(s, s) for s in sources))
    named = F.when(F.col(source_col).isin(sources), F.col(source_col)).otherwise(OTHER_SOURCES)
    wide = (counts.withColumn(source_col, named).groupBy(*keys, day_col)
            .pivot(source_col, [*sources, OTHER_SOURCES]).agg(F.sum(value)))
    total = sum((F.coalesce(F.col(f"`{s}`"), F.lit(0)) for s in [*sources, OTHER_SOURCES]), F.lit(0))
    wide = wide.withColumn(TOTAL_COLUMN, total.cast("bigint"))
    return wide.select(*keys, day_col, *[F.col(f"`{s}`") for s in sources], F.col(f"`{TOTAL_COLUMN}`"))


MENTION_SOURCES = ["TWITTER_GRID", "INSTAGRAM_GRID", "FORUM", "BLOG", "NEWS", "VIDEO", "REVIEWS"]


def daily_mentions(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, tz: str = "UTC",
                   sources: list[str] | None = None) -> DataFrame:
    """US English mentions of a keyword per day and source, wide, with the total.

    The daily-activity widget's table rebuilt from raw mentions: facets,
    keyword search, counts per day and source, pivot, row total, renames.
    """
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "ts", "source",
                   "country", "language", "content")
    kept = M.first_deliveries_where(m, M.facet_predicate() & M.keyword_predicate(keyword), "ts", "source")
    counts = daily_mention_counts(kept, tz)
    if sources is None:
        # Names of sources, a handful, come from one narrow column; the usual ones keep their order.
        seen = {r.source for r in m.select("source").distinct().collect()} - {None}
        sources = MENTION_SOURCES + sorted(seen - set(MENTION_SOURCES))
    return pivot_daily(counts, sources, "mentions")


def write_daily_mentions(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None, **params) -> str:
    """Write `daily_mentions` as CSV under a run tag, a row per day in order."""
    table = daily_mentions(spark, data_dir, **params)
    return csv_sink.write_tagged_csv(table, f"{out_root.rstrip('/')}/daily_mentions", table.columns, order_by=["days"], tag=tag)


def activity_daily_table(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """The daily mentions table of every usable activity snapshot, from its JSON.

    Series are lined up by position against the first source's days, also where
    they differ in length or start; columns are the sources seen across
    snapshots (null where a snapshot lacks one). `pos` is a row's place in its snapshot.
    """
    snaps = read_table(spark, data_dir, "activity_snapshots", "snapshot_id", "body")
    usable = snaps.where(is_usable(activity_sources(F.col("body"))))
    # Bodies are decoded once. Only the distinct source names (a handful of pivot values) reach the driver.
    aligned = stored(align(usable, tz), "daily-table")
    names = sorted(r[0] for r in aligned.select("source").distinct().collect() if r[0] is not None)
    return pivot_daily(aligned, names, "value", keys=["snapshot_id", "pos"])


def write_activity_daily_table(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None) -> str:
    """Write every snapshot's daily table as CSV under a run tag, a folder each, rows in the widget's order."""
    table = activity_daily_table(spark, data_dir)
    return csv_sink.write_tagged_csv(table, f"{out_root.rstrip('/')}/activity_daily", table.columns[2:], order_by=["pos"], partition_by=["snapshot_id"], tag=tag)


def write_activity_quarantine(spark: SparkSession, data_dir: str, out_root: str) -> dict:
    """Set apart activity snapshots whose status is not ok, with their status."""
    snaps = read_table(spark, data_dir, "activity_snapshots")
    ok, bad = split_activity_snapshots(snaps)
    paths = {"ok": f"{out_root}/activity_ok", "quarantine": f"{out_root}/activity_quarantine"}
    ok.write.mode("errorifexists").parquet(paths["ok"])
    bad.write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


# The same widget readings in DuckDB's JSON functions.
_SENTIMENT_ROWS_SQL = """WITH x AS (
  SELECT snapshot_id, CASE WHEN json_valid(body) AND json_type(body, '$.query1') = 'ARRAY'
    THEN json_extract(body, '$.query1') END AS q FROM sentiment_snapshots),
y AS (SELECT snapshot_id, q, unnest(range(json_array_length(q)::BIGINT)) AS i FROM x WHERE q IS NOT NULL),
z AS (SELECT snapshot_id, i, json_extract(q, '$[' || i || ']') AS r FROM y),
w AS (SELECT snapshot_id, i::INTEGER AS pos, r->>'searchSource' AS src,
  TRY_CAST(r->>'posTotalPerDecimal' AS DOUBLE) AS p, TRY_CAST(r->>'neuTotalPerDecimal' AS DOUBLE) AS n,
  TRY_CAST(r->>'negTotalPerDecimal' AS DOUBLE) AS g FROM z)
"""

SENTIMENT_REPORT_SQL = _SENTIMENT_ROWS_SQL + """
SELECT snapshot_id, pos, src AS Sentiment, p AS Positive, n AS Neutral, g AS Negative FROM w"""

SENTIMENT_STACK_SQL = _SENTIMENT_ROWS_SQL + """
SELECT snapshot_id, pos, 'Positive' AS segment, src AS source, p AS share, 0.0 AS "start", p AS "end" FROM w
UNION ALL SELECT snapshot_id, pos, 'Neutral', src, n, p, p + n FROM w
UNION ALL SELECT snapshot_id, pos, 'Negative', src, g, p + n, p + n + g FROM w"""

ACTIVITY_POINTS_SQL = """WITH x AS (
  SELECT snapshot_id, CASE WHEN json_valid(body) AND json_type(body, '$.query1.sources') = 'ARRAY'
    THEN json_extract(body, '$.query1.sources') END AS src FROM activity_snapshots),
y AS (SELECT snapshot_id, src, unnest(range(json_array_length(src)::BIGINT)) AS sp FROM x WHERE src IS NOT NULL),
s AS (SELECT snapshot_id, sp, json_extract(src, '$[' || sp || ']') AS series FROM y),
p AS (SELECT snapshot_id, sp, series->>'source' AS source, json_extract(series, '$.mentions') AS ms,
  unnest(range(CASE WHEN json_type(series, '$.mentions') = 'ARRAY'
                    THEN json_array_length(series, '$.mentions') ELSE 0 END::BIGINT)) AS pos FROM s),
q AS (SELECT *, json_extract(ms, '$[' || pos || ']') AS pt FROM p),
r AS (SELECT snapshot_id, sp::INTEGER AS source_pos, source, pos::INTEGER AS pos,
  TRY_CAST(trunc(TRY_CAST(pt->>'dateTime' AS DECIMAL(38, 9))) AS BIGINT) AS date_time,
  TRY_CAST(trunc(TRY_CAST(pt->>'mention' AS DECIMAL(38, 9))) AS BIGINT) AS mention FROM q)
SELECT snapshot_id, source_pos, source, pos, date_time, strftime(epoch_ms(date_time), '%Y-%m-%d') AS day, mention FROM r"""


def _daily_mentions_sql() -> str:
    from revbuzz.plans.mentions import _KW_SQL, _US_EN_SQL, DEDUP_SQL
    cells = ",\n  ".join(f"nullif(count(*) FILTER (WHERE source = '{s}'), 0)::BIGINT AS \"{SOURCE_RENAMES.get(s, s)}\""
                         for s in MENTION_SOURCES)
    return DEDUP_SQL + f"""
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d') AS days,
  {cells},
  count(*) FILTER (WHERE source IN ({", ".join(f"'{s}'" for s in MENTION_SOURCES)}))::BIGINT AS "ALL SOURCES"
FROM m WHERE {_US_EN_SQL} AND {_KW_SQL} GROUP BY 1"""


# US English mentions of the brand per day and source, wide, with the total.
DAILY_MENTIONS_SQL = _daily_mentions_sql()


ACTIVITY_SERIES_ALIGN_SQL = """WITH x AS (
  SELECT snapshot_id, CASE WHEN json_valid(body) AND json_type(body, '$.query1.sources') = 'ARRAY'
    THEN json_extract(body, '$.query1.sources') END AS src FROM activity_snapshots),
f AS (SELECT snapshot_id, src, json_extract(src, '$[0].mentions') AS first FROM x
      WHERE src IS NOT NULL AND json_array_length(src) > 0),
y AS (SELECT snapshot_id, src, first, unnest(range(json_array_length(src)::BIGINT)) AS sp FROM f),
p AS (SELECT snapshot_id, sp, json_extract(src, '$[' || sp || ']') AS series, first,
  unnest(range(CASE WHEN json_type(first) = 'ARRAY' THEN json_array_length(first) ELSE 0 END::BIGINT)) AS pos FROM y)
SELECT snapshot_id, pos::INTEGER AS pos, sp::INTEGER AS source_pos, series->>'source' AS source,
  strftime(epoch_ms(TRY_CAST(trunc(TRY_CAST(json_extract(first, '$[' || pos || ']')->>'dateTime' AS DECIMAL(38, 9))) AS BIGINT)),
           '%Y-%m-%d') AS days,
  TRY_CAST(trunc(TRY_CAST(json_extract(series, '$.mentions[' || pos || ']')->>'mention' AS DECIMAL(38, 9))) AS BIGINT) AS value
FROM p"""


# Snapshot status in DuckDB's JSON and list functions.
_STATUS_SQL = """WITH x AS (
  SELECT snapshot_id, keyword, captured_at, CASE WHEN json_valid(body) AND json_type(body, '$.query1.sources') = 'ARRAY'
    THEN json_extract(body, '$.query1.sources') END AS src FROM activity_snapshots),
e AS (SELECT *, CASE WHEN src IS NOT NULL THEN json_extract(src, '$[*]') END AS series FROM x),
c AS (SELECT *,
  list_transform(series, lambda s: s->>'source') AS names,
  list_transform(series, lambda s: json_extract_string(s, '$.mentions[*].dateTime')) AS times,
  list_transform(series, lambda s: CASE WHEN json_type(s, '$.mentions') = 'ARRAY'
    THEN len(list_filter(json_extract_string(s, '$.mentions[*].mention'),
                         lambda v: TRY_CAST(v AS DECIMAL(38, 9)) IS NULL)) > 0 ELSE true END) AS bad
  FROM e),
st AS (SELECT *,
  CASE WHEN src IS NULL THEN 'bad_json' WHEN len(series) = 0 THEN 'no_sources'
       WHEN len(list_distinct(names)) < len(names) THEN 'repeated_source'
       WHEN list_bool_or(list_transform(times, lambda t: t IS DISTINCT FROM times[1])) THEN 'uneven'
       WHEN list_bool_or(bad) THEN 'bad_value' ELSE 'ok' END AS status FROM c)
"""

ACTIVITY_SNAPSHOT_CHECK_SQL = _STATUS_SQL + """
SELECT snapshot_id, status,
  CASE WHEN src IS NOT NULL THEN len(series) END::INTEGER AS n_sources,
  CASE WHEN src IS NOT NULL AND len(series) > 0 THEN json_array_length(series[1], '$.mentions') END::INTEGER AS n_points
FROM st"""

LATEST_SNAPSHOT_PER_KEYWORD_SQL = _STATUS_SQL + """, k AS (
  SELECT keyword, snapshot_id, captured_at, len(series)::INTEGER AS n_sources,
    list_sum(list_transform(flatten(list_transform(series, lambda s: json_extract_string(s, '$.mentions[*].mention'))),
             lambda v: TRY_CAST(trunc(TRY_CAST(v AS DECIMAL(38, 9))) AS BIGINT)))::BIGINT AS total
  FROM st WHERE status IN ('ok', 'uneven') AND NOT list_bool_or(bad)
  QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY captured_at DESC, snapshot_id) = 1)
SELECT * FROM k"""
