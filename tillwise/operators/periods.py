"""Date coverage of the core feeds and selection of two adjacent comparison periods.

A feed covers a day if it has any row for it. A day is complete if all core feeds cover it. Data can
arrive late, so the periods end on the last day of the latest sufficiently long run of complete days.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame

from tillwise.functions.daysets import (
    day_bit,
    day_block,
    first_set_day,
    latest_streak_end,
    mask_days_after,
)
from tillwise.functions.numbers import amount_total, total
from tillwise.functions.sql import all_matching_labels, day, quote, record
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup, top_n_per_key
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import CORE_FEEDS, FEED_DATE_EXPRS
from tillwise.sources.scratch import is_small

DAYS_PER_WEEK = 7
PERIOD_DATE_COLUMNS = ("previous_start", "previous_end", "current_start", "current_end")

_LAST_DAY_EXPRS = {
    feed: f"max({latest_streak_end('block', feed)})" for feed in CORE_FEEDS
}


def add_report_date(df: DataFrame, feed: str) -> DataFrame:
    """Ensure ``report_date`` is a date column, parsing the feed's own date format if needed."""
    date_expr = FEED_DATE_EXPRS[feed]
    return (
        df
        if date_expr == "report_date"
        else with_columns_no_pushdown(df, report_date=date_expr)
    )


def build_coverage_bitmaps(feeds: Tables) -> DataFrame:
    """Build a bitmap of the days each core feed covers, per store and block of days.

    Reads only two columns of each feed. Supports streaming DataFrames.
    """
    feed_day_bits = (
        project(
            add_report_date(feeds[name], name),
            "store_id",
            block=day_block("report_date"),
            **{
                feed: day_bit("report_date") if feed == name else "0L"
                for feed in CORE_FEEDS
            },
        )
        for name in CORE_FEEDS
    )
    bitmap_exprs = {feed: f"coalesce(bit_or({feed}), 0)" for feed in CORE_FEEDS}
    return aggregate_by(
        union_by_name(*feed_day_bits), ["store_id", "block"], **bitmap_exprs
    )


def find_aligned_periods(
    bitmaps: DataFrame, last_day: date, period_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find each store's latest two adjacent complete periods, if any, from its coverage bitmaps."""
    return find_report_periods(bitmaps, last_day, period_days).drop("last_search_date")


def find_report_periods(
    bitmaps: DataFrame, last_day: date, period_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the aligned periods with ``last_search_date``, since the search feed lags the others."""
    end_dates = aggregate_by(
        _add_period_ends(bitmaps, last_day, period_days),
        STORE_KEY,
        current_end="max(periods_end)",
        last_search_date=_LAST_DAY_EXPRS["organic_search"],
    )
    return project(
        end_dates.filter("current_end IS NOT NULL"),
        "store_id",
        previous_start=f"date_sub(current_end, {2 * period_days - 1})",
        previous_end=f"date_sub(current_end, {period_days})",
        current_start=f"date_sub(current_end, {period_days - 1})",
        current_end="current_end",
        last_search_date="last_search_date",
    )


def source_coverage(bitmaps: DataFrame) -> DataFrame:
    """Summarize coverage bitmaps as a date range and covered and missing days per store and feed."""
    first_date = f"min({first_set_day('block', 'days')})"
    last_date = f"max({latest_streak_end('block', 'days')})"
    return aggregate_by(
        _unpivot_feeds(bitmaps),
        ["store_id", "feed"],
        first_date=first_date,
        last_date=last_date,
        covered_days="sum(bit_count(days))",
        missing_days=f"coalesce(datediff({last_date}, {first_date}) + 1 - sum(bit_count(days)), 0)",
        usable="any(days <> 0)",
    )


def coverage_gaps(
    bitmaps: DataFrame,
    last_day: date,
    period_days: int = DAYS_PER_WEEK,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For stores without aligned periods, list the feeds with no dates, or else the missing dates."""
    unaligned_stores = aggregate_by(
        _add_period_ends(bitmaps, last_day, period_days),
        STORE_KEY,
        current_end="max(periods_end)",
        **_LAST_DAY_EXPRS,
    ).filter("current_end IS NULL")
    end_date = f"least({day(last_day)}, {', '.join(CORE_FEEDS)})"
    expected_dates = project(
        unaligned_stores,
        "store_id",
        dateless=all_matching_labels({feed: f"{feed} IS NULL" for feed in CORE_FEEDS}),
        wanted_date=f"explode(sequence(date_sub({end_date}, {2 * period_days - 1}), {end_date}))",
    )
    with_coverage = with_columns(expected_dates, block=day_block("wanted_date")).join(
        bitmaps, ["store_id", "block"], "left"
    )
    is_day_missing = f"coalesce(days & {day_bit('wanted_date')}, 0) = 0"
    is_gap = f"if(size(dateless) = 0, {is_day_missing}, array_contains(dateless, feed))"
    gaps = _unpivot_feeds(with_coverage).filter(is_gap)
    earliest_gaps = top_n_per_key(
        gaps, ["store_id", "feed"], ["wanted_date"], rules.gap_rows
    )
    return project(
        earliest_gaps.filter("size(dateless) = 0 OR ord = 1"),
        "store_id",
        "feed",
        "ord",
        reason="if(size(dateless) = 0, 'gap', 'no_dates')",
        missing_date="if(size(dateless) = 0, wanted_date, NULL)",
    )


def report_readiness(
    bitmaps: DataFrame, last_day: date, period_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return whether each store's report can run, its period end date and the feed that lags most."""
    masked = with_columns(
        bitmaps,
        **{feed: mask_days_after("block", feed, day(last_day)) for feed in CORE_FEEDS},
    )
    feed_last_dates = (
        record({"last": last_date, "feed": quote(feed)})
        for feed, last_date in _LAST_DAY_EXPRS.items()
    )
    return aggregate_by(
        _add_period_ends(
            masked.filter(f"{' | '.join(CORE_FEEDS)} <> 0"), last_day, period_days
        ),
        STORE_KEY,
        complete_days="sum(bit_count(complete))",
        current_end="max(periods_end)",
        ready="max(periods_end) IS NOT NULL",
        slowest_feed=f"least({', '.join(feed_last_dates)}).feed",
    )


def filter_current_period(
    df: DataFrame, periods: DataFrame, grain: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``report_date`` is in their store's current period.

    ``grain`` lists the columns that identify a row within a day, used to split skewed days.
    """
    return _filter_from_period_start(df, periods, "current_start", grain)


def filter_both_periods(
    df: DataFrame, periods: DataFrame, grain: Sequence[str] = ()
) -> DataFrame:
    """Return the rows in their store's current or previous period, with an ``is_current`` flag."""
    filtered = _filter_from_period_start(df, periods, "previous_start", grain)
    return with_columns(filtered, is_current="report_date >= current_start")


def aggregate_by_period(
    df: DataFrame, periods: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per store for the current period and, prefixed ``previous_``, the prior one.

    The result includes the period dates. Stores with no rows in either period are omitted.
    """
    decimal_columns = {name for name, dtype in df.dtypes if dtype.startswith("decimal")}
    if not is_small(periods):
        # The join will shuffle, so pre-aggregate by day to reduce the shuffle size.
        df = aggregate_by(df, STORE_DAY_KEY, **{name: total(name) for name in measures})
    sum_exprs = {
        prefix
        + name: (amount_total if name in decimal_columns else total)(
            name, where=condition
        )
        for name in measures
        for prefix, condition in (("", "is_current"), ("previous_", "NOT is_current"))
    }
    return aggregate_by(filter_both_periods(df, periods), periods.columns, **sum_exprs)


def _filter_from_period_start(
    df: DataFrame, periods: DataFrame, start_column: str, grain: Sequence[str]
) -> DataFrame:
    with_periods = lookup(
        df, periods, STORE_KEY, spread_by=["report_date", *grain], how="inner"
    )
    return with_periods.filter(f"report_date BETWEEN {start_column} AND current_end")


def _add_period_ends(bitmaps: DataFrame, last_day: date, period_days: int) -> DataFrame:
    """Add each block's ``complete`` bitmap and the latest ``periods_end`` looking back from it."""
    if period_days < 1:
        raise ValueError(f"A period must have at least one day, not {period_days}")
    streak_length = 2 * period_days
    window = "OVER (PARTITION BY store_id ORDER BY block)"
    previous_blocks = (
        f"if(lag(block, {offset}) {window} = block - {offset}, lag(complete, {offset}) {window}, 0L)"
        for offset in range(1, ceil((streak_length - 1) / 64) + 1)
    )
    with_complete_days = with_columns(
        bitmaps,
        complete=mask_days_after("block", f"({' & '.join(CORE_FEEDS)})", day(last_day)),
    )
    return with_columns(
        with_complete_days,
        periods_end=latest_streak_end(
            "block", "complete", *previous_blocks, length=streak_length
        ),
    )


def _unpivot_feeds(bitmaps: DataFrame) -> DataFrame:
    feed_structs = ", ".join(
        record({"feed": quote(feed), "days": feed}) for feed in CORE_FEEDS
    )
    return bitmaps.selectExpr("*", f"inline(array({feed_structs}))")
