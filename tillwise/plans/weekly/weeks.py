"""Aligned reporting periods and the shared inputs of the weekly report sections."""

from collections import defaultdict
from datetime import date, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import last_complete_day
from tillwise.functions.sql import day, quote
from tillwise.operators import ads, funnel, metrics, periods, search
from tillwise.operators.periods import DAYS_PER_WEEK
from tillwise.sources.feeds import Feeds, Tables
from tillwise.sources.schemas import CORE_FEEDS, FEEDS
from tillwise.sources.scratch import materialize

# Search data arrives up to three days late, so most stores' weeks end within this lag.
_TYPICAL_LAG = timedelta(days=3)
_MOST_NAMED_STORES = 5_000


class ReportingPeriods:
    """Each store's current and previous periods (weeks by default), computed once and reused.

    ``bounds`` is materialized eagerly so Spark knows whether it is small enough to broadcast. If
    it is, feeds are filtered to these periods before any shuffle.
    """

    def __init__(
        self,
        feeds: Tables,
        bits: DataFrame,
        run_date: date,
        period_days: int = DAYS_PER_WEEK,
    ):
        self.feeds = feeds
        self.bits = bits
        self.last_day = last_complete_day(run_date)
        self.bounds = materialize(
            periods.find_report_periods(bits, self.last_day, period_days)
        )
        self._period_days = period_days
        self._ends = _period_end_ranges_by_lag(self.bounds, self.last_day)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str,
        run_date: date,
        period_days: int = DAYS_PER_WEEK,
    ) -> Self:
        """Build the reporting periods from the feeds in a source directory."""
        feeds = Feeds(spark, source)
        return cls(feeds, periods.build_coverage_bitmaps(feeds), run_date, period_days)

    def recent(self, feed: str) -> DataFrame:
        """Filter a feed to each store's two periods via predicate pushdown; may keep extra days."""
        return self._last(feed, 2 * self._period_days)

    def current(self, feed: str) -> DataFrame:
        """Filter a feed like ``recent``, but for the current period only."""
        return self._last(feed, self._period_days)

    def _last(self, feed: str, days: int) -> DataFrame:
        def to_date_literal(bound: date) -> str:
            is_string_date = FEEDS[feed]["report_date"] == "string"
            return (
                quote(bound.isoformat().replace("-", ""))
                if is_string_date
                else day(bound)
            )

        lookback = timedelta(days=days - 1)
        predicates = (
            f"{store_predicate} AND report_date BETWEEN {to_date_literal(min_end - lookback)} AND {to_date_literal(max_end)}"
            for store_predicate, min_end, max_end in self._ends
        )
        return self.feeds[feed].filter(" OR ".join(predicates))

    @cached_property
    def compared(self) -> DataFrame:
        """Date bounds and metrics for the current and previous periods."""
        recent_feeds = {feed: self.recent(feed) for feed in CORE_FEEDS}
        return metrics.compare_periods(recent_feeds, self.bounds)

    @cached_property
    def ad_groups(self) -> DataFrame:
        """Ad group aggregates for the current period."""
        return ads.aggregate_current_ad_groups(
            self.current("ad_group_days"), self.bounds
        )

    @cached_property
    def query_pages(self) -> DataFrame:
        """Organic search aggregates by query and page for the current period."""
        return search.aggregate_current_query_pages(
            self.current("organic_search"), self.bounds
        )

    @cached_property
    def dated_funnels(self) -> DataFrame:
        """Stores with dated funnel events."""
        return materialize(funnel.dated_funnels(self.feeds["funnel_events"]))

    @cached_property
    def event_totals(self) -> DataFrame:
        """Cart and checkout totals in both periods for the stores in ``dated_funnels``."""
        return funnel.event_totals(
            self.recent("funnel_events"), self.dated_funnels, self.bounds
        )


def _period_end_ranges_by_lag(
    bounds: DataFrame, last_day: date
) -> list[tuple[str, date, date]]:
    """Return a (store predicate, earliest period end, latest period end) tuple per lag bucket.

    The stores with the most lag are listed by ID, so older dates are scanned only for them. If
    there are too many to list, the default range is widened to cover the remaining stores.
    """
    typical_end = last_day - _TYPICAL_LAG
    lagging_stores = bounds.filter(
        f"current_end < {day(typical_end)} AND store_id IS NOT NULL"
    )
    sort_columns = ["current_end", "store_id"]
    lagging_rows = (
        lagging_stores.select(*sort_columns)
        .orderBy(*sort_columns)
        .take(_MOST_NAMED_STORES)
    )
    lag_buckets = defaultdict(dict)
    for end_date, store_id in lagging_rows:
        lag_buckets[(last_day - end_date).days.bit_length()][store_id] = end_date
    bucket_ranges = [
        (
            f"store_id IN ({', '.join(map(str, end_by_store))})",
            min(end_by_store.values()),
            max(end_by_store.values()),
        )
        for end_by_store in lag_buckets.values()
    ]
    default_min_end = (
        lagging_rows[-1].current_end
        if len(lagging_rows) == _MOST_NAMED_STORES
        else typical_end
    )
    return [("true", default_min_end, last_day), *bucket_ranges]
