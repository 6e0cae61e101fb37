"""Each report against SQL stating the same result, on two data folders."""

import pytest

from compare import assert_same, data_dir
from revbuzz.plans import crawls, mentions, reviews


def test_crawl_reports_at_larger_scale(spark):
    folder = data_dir("sf0.1")
    for name in ["review_page_decode", "crawl_completeness", "crawl_resume_plan", "crawl_audit", "review_unnest",
                 "crawl_duplicate_reviews", "review_export", "review_pages_merge", "crawl_changes", "crawl_freshness", "strict_review_export"]:
        assert_same(getattr(crawls, name)(spark, folder), getattr(crawls, name.upper() + "_SQL"), folder)


def test_daily_counts_in_new_york(spark):
    folder = data_dir("sf0.01")
    sql = mentions.SOURCE_DAILY_COUNTS_SQL.replace("timezone('UTC', ts)", "timezone('America/New_York', ts)")
    assert_same(mentions.source_daily_counts(spark, folder, tz="America/New_York"), sql, folder)
