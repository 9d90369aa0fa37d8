"""Idempotent jobs that merge newly fetched data into stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import date_sequence
from tillwise.functions.numbers import total
from tillwise.operators import refresh
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    aggregate_by,
)
from tillwise.operators.sales import ORDER
from tillwise.operators.skew import lookup
from tillwise.plans.intake.ingestion import Fetch
from tillwise.sources.feeds import Feeds, Tables, cast_to_stored_schema
from tillwise.sources.merging import partition_by_week, upsert
from tillwise.sources.releases import Release, publishing
from tillwise.sources.scratch import run_concurrently
from tillwise.sources.stored_feeds import StoredFeed


class FeedUpdate(NamedTuple):
    """An incremental feed update: new ``rows``, date ``ranges`` to overwrite and stores to clear."""

    feed: str
    rows: DataFrame
    ranges: DataFrame
    emptied: DataFrame | None = None

    def applied_to(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows with this update applied."""
        if self.emptied is not None:
            stored_df = lookup(
                stored_df,
                self.emptied,
                STORE_KEY,
                spread_by=stored_df.columns,
                how="anti",
            )
        fetched_df = with_columns(
            cast_to_stored_schema(self.rows, self.feed), origin="'fetch'"
        )
        return refresh.overwrite_date_ranges(
            stored_df, fetched_df, self.ranges, self.feed
        )


def refresh_search_window(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite each store's fetched date ranges in the search feed and return daily totals.

    The first run initializes the feed from the source. Later runs rewrite only the affected
    weekly partitions.
    """
    feed_name = "organic_search"
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        fetch = Fetch.of(feeds, [feed_name])
        release.write("refreshed_ranges", fetch.ranges(feed_name))
        ranges_df = release.read("refreshed_ranges")
        base_feeds = (
            Feeds(spark, release.location) if feed_name in release.tables else feeds
        )
        write_refreshed_feed(
            release, base_feeds, FeedUpdate(feed_name, fetch.rows(feed_name), ranges_df)
        )
    daily_totals_df = aggregate_by(
        StoredFeed(release, feed_name).read(),
        STORE_DAY_KEY,
        row_count="count(*)",
        clicks=total("clicks"),
        impressions=total("impressions"),
    )
    return refresh.add_refreshed_flag(daily_totals_df, ranges_df)


def write_refreshed_feed(release: Release, earlier: Tables, update: FeedUpdate) -> None:
    """Apply an update to a ``StoredFeed``, initializing it from ``earlier`` if it does not exist.

    For an existing feed, only weekly partitions that overlap an updated range are rewritten. In
    the other partitions, rows for the stores in ``update.emptied`` are soft-deleted.
    """
    feed = StoredFeed(release, update.feed)
    if not feed.exists():
        feed.rewrite(
            update.applied_to(with_columns(earlier[update.feed], origin="'stored'"))
        )
        return
    days_df = project(
        update.ranges, day=f"explode({date_sequence('start_date', 'end_date')})"
    )
    affected_weeks = partition_by_week("day").labels(days_df)
    feed.rewrite(update.applied_to(feed.read(affected_weeks)), affected_weeks)
    if update.emptied is not None:
        feed.void(update.emptied)


def upsert_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert fetched orders into ``current_orders`` and return every order with its merge outcome.

    The first run initializes the table from the source's order feed. Each run also publishes the
    fetched orders with their outcomes as ``order_changes``.
    """
    table_name = "current_orders"
    feeds = Feeds(spark, source)
    partitioning = partition_by_week("order_date")
    with publishing(spark, output) as release:

        def initialize_table() -> None:
            if table_name not in release.tables:
                latest_df = refresh.get_latest_stored_orders(feeds["store_orders"])
                release.write_parts(table_name, latest_df, partitioning.label)

        fetch, _ = run_concurrently(
            spark, lambda: Fetch.of(feeds, ["store_orders"]), initialize_table
        )
        fetched_df = refresh.deduplicate_fetched_orders(fetch.rows("store_orders"))
        release.write(
            "order_changes", refresh.order_changes(release.read(table_name), fetched_df)
        )
        changes_df = release.read("order_changes")
        upsert(
            release,
            table_name,
            changes_df.filter("outcome <> 'unchanged'").drop("outcome"),
            ORDER,
            partitioning,
        )
    merged_df = release.read(table_name).join(
        project(changes_df, *ORDER, "outcome"), ORDER, "left"
    )
    return with_columns(merged_df, outcome="coalesce(outcome, 'kept')")


def ad_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily ad group rows that the new fetch would insert, delete or update."""
    feed_name = "ad_group_days"
    feeds = Feeds(spark, source)
    fetch = Fetch.of(feeds, [feed_name])
    return refresh.find_ad_restatements(
        feeds[feed_name], fetch.rows(feed_name), fetch.ranges(feed_name)
    )
