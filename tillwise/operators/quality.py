"""Data quality audits of the undated, incomplete, duplicate or stale rows that reports don't flag."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillwise.functions.daysets import day_bit, day_block
from tillwise.functions.numbers import nan_to_null, total
from tillwise.functions.sql import day, quote
from tillwise.operators.periods import add_report_date
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import detect_hot_keys
from tillwise.operators.traffic import TRAFFIC_MEASURES
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import FEED_DATE_EXPRS

# For each core feed, the columns that should identify a row within a store's day, and its measures.
_GRAIN_AND_MEASURES = {
    "channel_traffic": (["channel"], list(TRAFFIC_MEASURES.values())),
    "store_daily": ([], ["orders", "total_sales"]),
    "ad_group_days": (
        ["campaign_id", "ad_group_id"],
        ["impressions", "clicks", "cost", "conversions", "conversion_value"],
    ),
    "organic_search": (
        ["page", "query", "country", "device"],
        ["clicks", "impressions", nan_to_null("ctr"), nan_to_null("position")],
    ),
}


def audit_feed_quality(feeds: Tables) -> DataFrame:
    """Count undated, incomplete and duplicate rows per store and core feed."""
    return union_by_name(
        *(_audit_feed(feeds[name], name) for name in _GRAIN_AND_MEASURES)
    )


def filter_date_range(
    df: DataFrame, feed: str, first_day: date, last_day: date
) -> DataFrame:
    """Return a feed's rows dated from ``first_day`` to ``last_day`` inclusive, unmodified."""
    return df.filter(
        f"{FEED_DATE_EXPRS[feed]} BETWEEN {day(first_day)} AND {day(last_day)}"
    )


def filter_feeds_to_window(feeds: Tables, first_day: date, last_day: date) -> Tables:
    """Filter each feed to a date window, keeping undated rows and feeds with no date column."""
    between_clause = f"BETWEEN {day(first_day)} AND {day(last_day)}"
    return {
        name: (
            df.filter(f"({FEED_DATE_EXPRS[name]} {between_clause}) IS NOT FALSE")
            if name in FEED_DATE_EXPRS
            else df
        )
        for name, df in feeds.items()
    }


def count_rows_by_window(feeds: Tables, first_day: date, last_day: date) -> DataFrame:
    """Count undated rows and rows inside, before and after a window, per store and dated feed."""
    in_window = f"report_date BETWEEN {day(first_day)} AND {day(last_day)}"
    count_exprs = {
        "kept_rows": f"count_if({in_window})",
        "earlier_rows": f"count_if(report_date < {day(first_day)})",
        "later_rows": f"count_if(report_date > {day(last_day)})",
        "undated_rows": "count_if(report_date IS NULL)",
        "kept_days": f"bit_count(bit_or(if({in_window}, {day_bit('report_date')}, 0)))",
    }
    feed_dates = (
        project(add_report_date(feeds[name], name), *STORE_DAY_KEY, feed=quote(name))
        for name in FEED_DATE_EXPRS
    )
    keys = ["store_id", "feed"]
    with_block = with_columns(
        union_by_name(*feed_dates), block=day_block("report_date")
    )
    block_counts = aggregate_by(with_block, [*keys, "block"], **count_exprs)
    return aggregate_by(
        block_counts, keys, **{name: total(name) for name in count_exprs}
    )


def _audit_feed(df: DataFrame, feed: str) -> DataFrame:
    grain, measures = _GRAIN_AND_MEASURES[feed]
    keys = [*STORE_DAY_KEY, *grain]
    is_incomplete = " OR ".join(f"{measure} IS NULL" for measure in measures)
    # A key can only be hot if its (store, day) prefix is, and those two columns are cheap to read.
    if is_hot_key := detect_hot_keys(df, STORE_DAY_KEY):
        counts = union_by_name(
            _audit_counts_by_row(df.filter(f"NOT ({is_hot_key})"), keys, is_incomplete),
            _audit_counts_by_key(df.filter(is_hot_key), keys, is_incomplete),
        )
    else:
        counts = _audit_counts_by_row(df, keys, is_incomplete)
    return aggregate_by(
        add_report_date(counts, feed),
        STORE_KEY,
        feed=quote(feed),
        row_count="sum(row_count)",
        undated_rows=total("row_count", "report_date IS NULL"),
        incomplete_rows="sum(incomplete_rows)",
        repeated_rows="sum(repeated_rows)",
        repeated_keys="sum(repeated_keys)",
    )


def _audit_counts_by_row(
    df: DataFrame, keys: Sequence[str], is_incomplete: str
) -> DataFrame:
    """Compute audit counts per row in one shuffle, which sends all rows for a key to one task."""
    non_key_columns = [name for name in df.columns if name not in keys]
    window = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(non_key_columns)})"
    )
    return project(
        with_columns(
            df, place=f"row_number() {window}", first_equal=f"rank() {window}"
        ),
        *STORE_DAY_KEY,
        row_count="1L",
        incomplete_rows=f"bigint({is_incomplete})",
        repeated_rows="bigint(place > first_equal)",
        repeated_keys="bigint(place > 1)",
    )


def _audit_counts_by_key(
    df: DataFrame, keys: Sequence[str], is_incomplete: str
) -> DataFrame:
    """Compute audit counts per key in two shuffles, which stay balanced even with skewed keys."""
    distinct_rows = aggregate_by(df, df.columns, copies="count(*)")
    return aggregate_by(
        distinct_rows,
        keys,
        row_count="sum(copies)",
        incomplete_rows=total("copies", is_incomplete),
        repeated_rows="sum(copies) - count(*)",
        repeated_keys="sum(copies) - 1",
    )
