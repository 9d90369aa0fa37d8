"""Organic and paid keyword analyses not covered by the standard reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import click_curve, intent_discovery, term_conversion
from tillwise.operators import ads, estimates, keywords, search, topics
from tillwise.plans.weekly.weeks import ReportingPeriods
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds

# Holdout period for model evaluation, in days before the run date. Models train on earlier data.
TEST_DAYS = 30


def classify_query_intent(spark: SparkSession, source: str) -> DataFrame:
    """Return each organic query with its keyword and intent, classified by the store's term lists."""
    feeds = Feeds(spark, source)
    return search.classify_queries(feeds["organic_search"], feeds["stores"])


def organic_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return unweighted and impression-weighted CTR and position per query and page."""
    return keywords.aggregate_organic_search(Feeds(spark, source)["organic_search"])


def search_segments(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate organic search metrics by country and device, with subtotals."""
    return keywords.aggregate_search_segments(Feeds(spark, source)["organic_search"])


def paid_term_efficiency(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return efficiency metrics per paid search term, flagging spend without conversions."""
    return ads.compute_paid_term_efficiency(Feeds(spark, source)["ad_terms"], rules)


def keyword_paid_organic_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each keyword's coverage (organic, paid or both) and ad cost."""
    feeds = Feeds(spark, source)
    return keywords.compute_paid_organic_overlap(
        feeds["organic_search"], feeds["ad_terms"]
    )


def keyword_rank_changes(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Compare each query's clicks and position week over week, including new and lost queries."""
    periods = ReportingPeriods.of(spark, source, run_date)
    return keywords.compute_rank_changes(
        periods.recent("organic_search"), periods.bounds
    )


def keyword_cannibalization(spark: SparkSession, source: str) -> DataFrame:
    """Return keywords for which multiple pages from the same store compete."""
    return keywords.find_keyword_cannibalization(Feeds(spark, source)["organic_search"])


def keyword_page_topics(spark: SparkSession, source: str) -> DataFrame:
    """Cluster each store's keywords into topics by shared pages, for content planning."""
    return topics.cluster_keywords(Feeds(spark, source)["organic_search"])


def approx_search_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of the stores' queries and pages, per week and overall."""
    return estimates.estimate_search_reach(Feeds(spark, source)["organic_search"])


def approx_top_keywords(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Return the top keywords by share of organic impressions across all stores."""
    return estimates.find_top_keywords(
        Feeds(spark, source)["organic_search"], min_share
    )


def expected_ctr_model(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Estimate recent missed clicks for each query and page from the expected CTR at its position."""
    test_start_date = run_date - timedelta(days=test_days)
    return click_curve.missed_clicks(
        Feeds(spark, source)["organic_search"], test_start_date
    )


def term_conversion_model(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Predict each keyword's conversions per click to identify organic keywords worth advertising."""
    feeds = Feeds(spark, source)
    test_start_date = run_date - timedelta(days=test_days)
    return term_conversion.score_keywords(
        feeds["ad_terms"], feeds["organic_search"], test_start_date
    )


def keyword_intent_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Cluster queries classified as generic and suggest additions to the intent term lists."""
    feeds = Feeds(spark, source)
    return intent_discovery.discover_intents(feeds["organic_search"], feeds["stores"])
