"""HTML jobs: the latest-mentions export and generic class-text extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbuzz.functions.html import html_class_text
from revbuzz.sources import csv_sink
from revbuzz.sources.html_records import html_records
from revbuzz.sources.tables import read_table

# Output column -> class of the element holding it, in export column order.
MENTION_FIELDS = {"username": "username", "content": "mentionContent", "country": "country",
                  "authority": "authority", "time": "time", "date": "date"}
RECORD_TAG, RECORD_CLASS = "div", "latestMention"


def latest_mentions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-mention records of every saved mention-list page, six text fields."""
    pages = read_table(spark, data_dir, "mention_pages", "page_id", "html")
    return html_records(pages, "page_id", "html", RECORD_TAG, RECORD_CLASS, MENTION_FIELDS)


def write_latest_mentions(spark: SparkSession, data_dir: str, out_root: str, tag: str | None = None) -> str:
    """One CSV dataset in page and document order under a yyyyMMdd-HHmmss run tag.

    Rows are range-partitioned by (page_id, pos), so the part files read in
    order; no folder per page is created, however many pages a run holds.
    """
    records = latest_mentions_export(spark, data_dir)
    return csv_sink.write_tagged_csv(records, f"{out_root}/latest_mentions", list(MENTION_FIELDS),
                                     order_by=["page_id", "pos"], tag=tag)


def page_class_text(spark: SparkSession, data_dir: str, cls: str = "ad") -> DataFrame:
    """Text of the first element with class `cls` in each saved web page."""
    pages = read_table(spark, data_dir, "pages", "page_id", "html")
    return pages.select("page_id", html_class_text("html", cls).alias("text"))


# Where pages carry a single plain <div class="ad">text</div>, a regular
# expression states the same result independently of the HTML parser.
PAGE_CLASS_TEXT_SQL = """
SELECT page_id, CASE WHEN regexp_matches(html, '<div class="ad">[^<]*</div>')
  THEN regexp_replace(regexp_extract(html, '<div class="ad">([^<]*)</div>', 1), '^\\s+|\\s+$', '', 'g') END AS text
FROM pages"""
