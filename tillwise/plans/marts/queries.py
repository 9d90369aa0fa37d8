"""Standalone queries for each mart and its underlying rollups."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import ads, pages, search, traffic
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds
from tillwise.sources.scratch import materialize_if_large


def channel_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return traffic channel metrics alongside store totals and paid search totals."""
    return traffic.channel_mart(Feeds(spark, source))


def landing_page_performance(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return visits, funnel events and ad spend per page, flagging high traffic with few add-to-carts."""
    return pages.build_landing_mart(Feeds(spark, source), rules)


def ads_diagnosis(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return totals and efficiency metrics per ad group, flagging high spend with poor returns."""
    return ads.build_ads_mart(Feeds(spark, source)["ad_group_days"], rules)


def search_opportunities(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return organic queries to optimize or advertise, and paid terms to target with SEO content."""
    feeds = Feeds(spark, source)
    return search.build_search_mart(feeds["organic_search"], feeds["ad_terms"], rules)


def traffic_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions, conversions, orders and revenue per channel, as reported by web analytics."""
    return traffic.traffic_by_channel(Feeds(spark, source)["channel_traffic"])


def store_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's orders and revenue from its most authoritative available sales feed."""
    return traffic.store_totals(Feeds(spark, source))


def ad_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return paid clicks, cost, conversions and conversion value per store."""
    return traffic.ad_totals(Feeds(spark, source)["ad_group_days"])


def landing_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate traffic and conversion metrics by normalized landing page URL."""
    return pages.aggregate_landing_traffic(Feeds(spark, source))


def funnel_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Return add-to-carts and checkouts per page, including pages whose events the mart excludes."""
    return pages.pivot_funnel_events(Feeds(spark, source))


def ad_landing_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate paid clicks and ad performance metrics by normalized landing page URL."""
    return pages.aggregate_ad_landing_pages(Feeds(spark, source))


def high_spend_threshold(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the per-store cost threshold that the ad group mart uses to flag high spend."""
    ad_groups_df = materialize_if_large(
        ads.aggregate_ads(Feeds(spark, source)["ad_group_days"], ads.AD_GROUP_COLUMNS)
    )
    return ads.compute_spend_thresholds(ad_groups_df, ads.AD_GROUP_COLUMNS, rules)


def paid_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return each organic query and page, indicating whether the store's ads cover its keyword."""
    feeds = Feeds(spark, source)
    term_totals_df = search.aggregate_paid_terms(feeds["ad_terms"])
    return search.with_paid_coverage(
        search.query_pages(feeds["organic_search"]), term_totals_df
    )


def organic_keyword_gap(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return queries that rank just below the top results and have no paid coverage."""
    return (
        paid_coverage(spark, source)
        .filter(search.ad_candidate_condition(rules))
        .drop("paid_coverage")
    )


def paid_terms_for_seo(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return paid terms that convert or have a high ROAS, with all their efficiency ratios."""
    return search.find_content_opportunities(
        search.aggregate_paid_terms(Feeds(spark, source)["ad_terms"]), rules
    )
