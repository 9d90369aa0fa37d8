"""Standalone queries for the diagnosis and dashboard sections, computed directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import quote
from tillwise.operators import ads, briefing, overview, search, traffic
from tillwise.operators.relational import with_columns
from tillwise.plans.marts.jobs import build_all_marts
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds
from tillwise.sources.scratch import materialize_all


def overall_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return all-time sales, traffic and ad metrics per store, without summing across sources."""
    feeds = Feeds(spark, source)
    return overview.build_overall_summary(traffic.channel_mart(feeds), feeds["stores"])


def diagnostic_priorities(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's finding types, numbered in priority order."""
    feeds = Feeds(spark, source)
    priorities_df = overview.priorities(build_all_marts(feeds, rules), feeds["stores"])
    exploded_df = priorities_df.selectExpr(
        "store_id", "posexplode(priorities) AS (ord, priority)"
    )
    return with_columns(exploded_df, ord="ord + 1")


def diagnostic_slices(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top mart rows for the seven tables in each store's diagnosis."""
    return overview.diagnostic_slices(
        build_all_marts(Feeds(spark, source), rules), rules
    )


def report_caveats(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the date coverage of each store's feeds and any findings caused by an empty feed."""
    feeds = Feeds(spark, source)
    return briefing.build_feed_caveats(feeds, build_all_marts(feeds, rules))


def owner_briefing(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's all-time assessment, main risk and next step, with supporting metrics."""
    feeds = Feeds(spark, source)
    marts = build_all_marts(feeds, rules)
    materialized_marts = dict(zip(marts, materialize_all(*marts.values())))
    return briefing.build_owner_briefing(materialized_marts, feeds["stores"], rules)


def top_channels(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's top traffic channels by revenue."""
    channels_df = traffic.traffic_by_channel(Feeds(spark, source)["channel_traffic"])
    return overview.top_channels(
        with_columns(channels_df, source=quote(traffic.ANALYTICS_SOURCE)), rules
    )


def top_ad_spend(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's top ad groups by all-time spend, with their diagnosis."""
    return overview.top_ad_spend(
        ads.build_ads_mart(Feeds(spark, source)["ad_group_days"], rules), rules
    )


def top_seo_queries(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's top low-CTR queries and ranking opportunities across all dates."""
    opportunities_df = search.find_organic_opportunities(
        Feeds(spark, source)["organic_search"], rules
    )
    return overview.top_seo_queries(opportunities_df, rules)
