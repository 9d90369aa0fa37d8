"""Jobs that validate landed API responses and decode each provider's payloads into feeds."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import quote, quote_all
from tillwise.operators import acquisition, sales
from tillwise.operators.acquisition import MAX_ATTEMPTS, OPTIONAL_FEEDS, WEB_FEEDS
from tillwise.operators.decoding import extract_feed_records, explode_records
from tillwise.operators.pages import add_normalized_url
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.sources.feeds import Feeds
from tillwise.sources.releases import Release, publish_tables, publishing
from tillwise.sources.scratch import (
    coalesce_if_small,
    materialize,
    materialize_if_large,
)

log = logging.getLogger(__name__)

AD_FEEDS = ("ad_group_days", *OPTIONAL_FEEDS)


class Fetch:
    """The latest fetch attempts (see ``get_latest_attempts``) and the records of the accepted ones.

    Response bodies for all ``feed_names`` are parsed in one scan. With multiple feeds, the records
    are materialized and partitioned by feed, so each feed is cast and stored without a rescan. The
    attempts are then materialized too, to avoid recomputing them for each feed's date ranges.
    """

    def __init__(
        self,
        responses: DataFrame,
        validated_df: DataFrame,
        attempts_df: DataFrame,
        feed_names: Sequence[str],
    ):
        attempts_df = acquisition.add_accepted_flag(attempts_df)
        self.attempts = (
            materialize(attempts_df)
            if len(feed_names) > 1
            else materialize_if_large(attempts_df)
        )
        self.accepted = self.attempts.filter("accepted")
        accepted_responses_df = acquisition.filter_accepted_responses(
            _filter_by_feeds(responses, feed_names), validated_df, self.accepted
        )
        records_df = explode_records(accepted_responses_df, feed_names)
        self._records = (
            materialize(records_df, partition_by="feed")
            if len(feed_names) > 1
            else records_df
        )

    @classmethod
    def of(cls, feeds: Feeds, feed_names: Sequence[str]) -> "Fetch":
        """Create a ``Fetch`` for the given feeds, validating their responses once for all reads."""
        responses = feeds.placed("api_responses")
        validated_df = materialize(
            acquisition.validate_responses(_filter_by_feeds(responses, feed_names))
        )
        validated_df = coalesce_if_small(validated_df)
        return cls(
            responses,
            validated_df,
            acquisition.get_latest_attempts(validated_df),
            feed_names,
        )

    def failed(self, feed: str) -> DataFrame:
        """Return the stores whose latest attempt to fetch a feed failed."""
        return self.attempts.filter(
            f"feed = {quote(feed)} AND bad_responses > 0"
        ).select("store_id")

    def rows(self, feed: str) -> DataFrame:
        """Return a feed's decoded rows, excluding stores whose fetch failed."""
        return extract_feed_records(self._records, feed)

    def ranges(self, feed: str) -> DataFrame:
        """Return the date range requested by each store's accepted fetch of a feed."""
        accepted_df = self.accepted.filter(f"feed = {quote(feed)}")
        return project(accepted_df, "store_id", "start_date", "end_date")


def acquisition_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    attempt_limit: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Validate the latest fetch per store and feed, and publish which feeds block which stores."""
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        write_gate(
            release, feeds.placed("api_responses"), feeds["stores"], attempt_limit
        )
    return release.read("acquisition_gate")


def fetch_repair_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    attempt_limit: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Publish each failed fetch's cause, whether it blocks the store's report, and the next action.

    The cause comes from the attempt's first bad page. The action is ``fetch`` for a missing feed,
    ``authorize`` for denied access, ``retry`` for a transient error while attempts remain, and
    otherwise ``repair`` the request. Also publishes ``acquisition_gate`` and ``blocked_stores``.
    """
    feeds = Feeds(spark, source)
    responses = feeds.placed("api_responses")
    with publishing(spark, output) as release:
        statuses_df = write_gate(release, responses, feeds["stores"], attempt_limit)
        repair_plan_df = acquisition.build_repair_plan(
            release.read("judged_responses"), statuses_df
        )
        release.write("fetch_repair_plan", repair_plan_df)
    return release.read("fetch_repair_plan")


def write_gate(
    release: Release,
    responses: DataFrame,
    stores: DataFrame,
    attempt_limit: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Write ``judged_responses``, ``fetch_attempts``, ``acquisition_gate`` and ``blocked_stores``.

    Returns the ``compute_feed_statuses`` result from which the last two are derived.
    """
    release.write("judged_responses", acquisition.validate_responses(responses))
    validated_df = coalesce_if_small(release.read("judged_responses"))
    release.write("fetch_attempts", acquisition.get_latest_attempts(validated_df))
    statuses_df = acquisition.compute_feed_statuses(
        release.read("fetch_attempts"), stores, attempt_limit
    )
    gate_df = acquisition.acquisition_gate(statuses_df)
    blocked_df = acquisition.find_blocking_feeds(statuses_df)
    release.write_all({"acquisition_gate": gate_df, "blocked_stores": blocked_df})
    return statuses_df


def ingest_web_analytics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the channel, landing page and funnel feeds for stores that fetched all three."""
    feeds = Feeds(spark, source)
    fetch = Fetch.of(feeds, WEB_FEEDS)
    tables = {name: fetch.rows(name) for name in WEB_FEEDS}
    for name in ("landing_traffic", "funnel_events"):
        raw_urls_df = with_columns(
            tables[name], raw_url="landing_page", use_base="true"
        )
        normalized_df = add_normalized_url(raw_urls_df, feeds["stores"]).drop(
            "raw_url", "use_base"
        )
        tables[name] = normalized_df.withColumnRenamed("url", "landing_page_url")
    return project(
        _union_feeds(publish_tables(spark, output, tables), WEB_FEEDS),
        "store_id",
        "feed",
        "report_date",
        "channel",
        "landing_page",
        "landing_page_url",
        "event_name",
        "sessions",
        "engaged_sessions",
        "conversions",
        "ecommerce_purchases",
        "total_revenue",
        "event_count",
    )


def ingest_organic_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the organic search feed for stores whose latest fetch succeeded."""
    search_df = Fetch.of(Feeds(spark, source), ["organic_search"]).rows(
        "organic_search"
    )
    return publish_tables(spark, output, {"organic_search": search_df}).read(
        "organic_search"
    )


def ingest_ads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the three ad feeds. Terms and pages are optional, but both require ad groups."""
    fetch = Fetch.of(Feeds(spark, source), AD_FEEDS)
    warn_of_optional_feeds(fetch)
    release = publish_tables(
        spark, output, {name: fetch.rows(name) for name in AD_FEEDS}
    )
    return project(
        _union_feeds(release, AD_FEEDS),
        "store_id",
        "feed",
        "report_date",
        "campaign_id",
        "campaign_name",
        "ad_group_id",
        "ad_group_name",
        "search_term",
        "landing_page_url",
        "impressions",
        "clicks",
        "cost",
        "conversions",
        "conversion_value",
    )


def ingest_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the fetched orders, and their daily sales with a row for every fetched day."""
    with publishing(spark, output) as release:
        fetch = Fetch.of(Feeds(spark, source), ["store_orders"])
        release.write("store_orders", fetch.rows("store_orders"))
        orders_df = release.read("store_orders")
        release.write(
            "store_daily", sales.daily_sales(orders_df, fetch.ranges("store_orders"))
        )
    return orders_df.drop("landed_at")


def warn_of_optional_feeds(fetch: Fetch) -> None:
    """Log the number of stores for which each optional feed failed or was not fetched."""
    accepted_ads_df = fetch.accepted.filter("feed = 'ad_group_days'")
    attempts_df = fetch.attempts.join(
        accepted_ads_df.select("store_id"), "store_id", "semi"
    )
    counts_df = aggregate_by(
        attempts_df, ["feed"], tried="count(*)", failed="count_if(bad_responses > 0)"
    )
    counts_by_feed = defaultdict(
        lambda: (0, 0), {row.feed: row[1:] for row in counts_df.collect()}
    )
    for feed in OPTIONAL_FEEDS:
        attempted_count, failed_count = counts_by_feed[feed]
        if failed_count:
            log.warning(
                "Optional feed %s failed for %d stores and is left empty",
                feed,
                failed_count,
            )
        if missing_count := counts_by_feed["ad_group_days"][0] - attempted_count:
            log.warning(
                "Optional feed %s was not fetched for %d stores", feed, missing_count
            )


def _filter_by_feeds(responses: DataFrame, feed_names: Sequence[str]) -> DataFrame:
    return responses.filter(f"feed IN ({quote_all(feed_names)})")


def _union_feeds(release: Release, feed_names: Sequence[str]) -> DataFrame:
    return union_by_name(
        *(with_columns(release.read(name), feed=quote(name)) for name in feed_names)
    )
