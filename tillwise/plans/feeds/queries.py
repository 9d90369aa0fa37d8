"""Queries that conform, normalize and audit the raw feeds used by the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import pages, quality, traffic
from tillwise.sources.feeds import Feeds


def conform_channel_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Return the traffic feed with typed dates and measures, and an invalid value count per row."""
    return traffic.conform_traffic(Feeds(spark, source)["channel_traffic"])


def normalize_landing_urls(spark: SparkSession, source: str) -> DataFrame:
    """Map each landing page variant to the normalized URL used to join traffic, events and ads."""
    return pages.list_url_variants(Feeds(spark, source))


def feed_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the core feeds for undated, incomplete and duplicate rows per store."""
    return quality.audit_feed_quality(Feeds(spark, source))
