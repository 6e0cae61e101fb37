"""Physical plans: limits before shuffles, pushdown and pruning, Python only for HTML."""

import pytest

from compare import data_dir
from revbuzz.plans import crawls, html, mentions, reviews, widgets

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_cut_inside_tasks(spark):
    for fn in (mentions.top_accounts, reviews.review_comments_top3):
        assert "WindowGroupLimit" in _plan(fn(spark, data_dir("sf0.01")))


def test_scans_read_only_needed_columns_and_push_filters(spark):
    df = reviews.review_filter(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReviewText" not in plan and "Title" not in plan
    kw = _plan(mentions.keyword_mentions(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(content)" in kw
    assert "username" not in kw and "sentiment" not in kw


def test_python_runs_only_for_html(spark):
    folder = data_dir("sf0.001")
    for fn in (reviews.review_stats, mentions.keyword_top_terms, crawls.review_export,
               widgets.activity_series_align, mentions.device_mention_counts):
        assert not any(node in _plan(fn(spark, folder)) for node in PYTHON_NODES)
    assert any(node in _plan(html.latest_mentions_export(spark, folder)) for node in PYTHON_NODES)
    assert any(node in _plan(html.page_class_text(spark, folder)) for node in PYTHON_NODES)


def test_small_catalogue_is_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(reviews.device_lookup(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("report", [crawls.crawl_audit, crawls.crawl_completeness, crawls.crawl_resume_plan])
def test_crawl_reports_read_pages_once(spark, report):
    assert _plan(report(spark, data_dir("sf0.01"))).count("FileScan parquet") == 1
