"""Business metrics per store, by period and by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillwise.functions.numbers import (
    cast_to_total,
    snap_to_zero,
    nan_to_null,
    ratio,
    total,
)
from tillwise.functions.sql import day, quote, record
from tillwise.operators.periods import (
    DAYS_PER_WEEK,
    add_report_date,
    filter_both_periods,
    aggregate_by_period,
)
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.traffic import TRAFFIC_MEASURES
from tillwise.sources.feeds import Tables
from tillwise.sources.scratch import materialize_if_large

# Row-level expressions for the additive measures that each core feed contributes.
_FEED_MEASURES = {
    "channel_traffic": {"sessions": TRAFFIC_MEASURES["sessions"]},
    "store_daily": {"revenue": "total_sales", "orders": "orders"},
    "ad_group_days": {
        "ad_spend": "cost",
        "ad_clicks": "clicks",
        "ad_conversions": "conversions",
        "ad_value": "conversion_value",
    },
    "organic_search": {
        "seo_impressions": "impressions",
        "seo_clicks": "clicks",
        "seo_position_weight": f"{nan_to_null('position')} * impressions",
    },
}
_SUM_COLUMNS = [name for measures in _FEED_MEASURES.values() for name in measures]
_AMOUNT_COLUMNS = ("revenue", "ad_spend", "ad_conversions", "ad_value")
_PERIOD_KEY = ["store_id", "is_current"]

# Each rate's numerator and denominator.
_RATE_DEFINITIONS = {
    "conversion_rate": ("orders", "sessions"),
    "aov": ("revenue", "orders"),
    "site_roi": ("revenue", "ad_spend"),
    "roas": ("ad_value", "ad_spend"),
    "cpa": ("ad_spend", "ad_conversions"),
    "seo_ctr": ("seo_clicks", "seo_impressions"),
    "seo_position": ("seo_position_weight", "seo_impressions"),
}

METRICS = (
    "revenue",
    "orders",
    "sessions",
    "conversion_rate",
    "aov",
    "ad_spend",
    "site_roi",
    "ad_clicks",
    "ad_conversions",
    "ad_value",
    "roas",
    "cpa",
    "seo_impressions",
    "seo_clicks",
    "seo_ctr",
    "seo_position",
)

# Revenue = sessions * conversion rate * AOV. Its change is decomposed one factor at a time.
REVENUE_EFFECTS = {
    "traffic_effect": "(sessions - previous_sessions) * previous_conversion_rate * previous_aov",
    "conversion_effect": "sessions * (conversion_rate - previous_conversion_rate) * previous_aov",
    "aov_effect": "sessions * conversion_rate * (aov - previous_aov)",
}
MIN_AMOUNT = 1e-6


def compare_periods(feeds: Tables, periods: DataFrame) -> DataFrame:
    """Add both periods' metrics to each store's row from ``periods.find_aligned_periods``.

    Current-period metrics are unprefixed; previous-period metrics have the prefix ``previous_``.
    """
    measure_dfs = (
        project(add_report_date(feeds[feed], feed), *STORE_DAY_KEY, **measures)
        for feed, measures in _FEED_MEASURES.items()
    )
    period_totals = aggregate_by_period(
        union_by_name(*measure_dfs), periods, _SUM_COLUMNS
    )
    return with_columns(period_totals, **_rate_exprs())


def compare_periods_from_rollups(
    sales: DataFrame,
    channels: DataFrame,
    ad_days: DataFrame,
    query_pages: DataFrame,
    periods: DataFrame,
) -> DataFrame:
    """Compute ``compare_periods`` by reusing the three feed rollups that a full report builds.

    The rollups come from ``channel_sessions_by_period``, ``aggregate_period_ad_days`` and
    ``aggregate_period_query_pages``; ``sales`` is the raw feed.
    """
    search_measures = {
        **_FEED_MEASURES["organic_search"],
        "seo_position_weight": "position_weight",
    }
    unpivot_expr = "stack(2, true, current_sessions, false, previous_sessions)"
    combined = union_by_name(
        periods,
        project(
            filter_both_periods(sales, periods),
            *_PERIOD_KEY,
            **_FEED_MEASURES["store_daily"],
        ),
        project(channels, "store_id", f"{unpivot_expr} AS (is_current, sessions)"),
        project(ad_days, *_PERIOD_KEY, **_FEED_MEASURES["ad_group_days"]),
        project(query_pages, *_PERIOD_KEY, **search_measures),
    )
    date_aggs = {name: f"max({name})" for name in periods.columns if name != "store_id"}
    sum_aggs = {
        prefix + name: _cast_sum_sql(name, total(name, where=condition))
        for name in _SUM_COLUMNS
        for prefix, condition in (("", "is_current"), ("previous_", "NOT is_current"))
    }
    return with_columns(
        aggregate_by(combined, STORE_KEY, **date_aggs, **sum_aggs), **_rate_exprs()
    )


def build_period_summary(comparison: DataFrame) -> DataFrame:
    """Unpivot the output of ``compare_periods`` into one row per store and period."""
    period_structs = (
        record(
            {
                "period": quote(period),
                "start_date": f"{period}_start",
                "end_date": f"{period}_end",
                **{metric: prefix + metric for metric in METRICS},
            }
        )
        for period, prefix in (("current", ""), ("previous", "previous_"))
    )
    return comparison.selectExpr(
        "store_id", f"inline(array({', '.join(period_structs)}))"
    )


def build_period_history(
    feeds: Tables, last_day: date, period_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute the comparison and revenue effects for each day that ends two complete periods."""
    lookback_days = 2 * period_days - 1
    windows = {
        "": _trailing_window_sql(period_days - 1, 0),
        "previous_": _trailing_window_sql(lookback_days, period_days),
    }
    rolling_sums = {
        prefix + name: _cast_sum_sql(name, f"sum({name}) OVER ({window})")
        for prefix, window in windows.items()
        for name in _SUM_COLUMNS
    }
    daily_totals = _aggregate_daily_totals(
        _union_daily_feed_sums(feeds).filter(f"report_date <= {day(last_day)}")
    )
    period_ends = with_columns(
        daily_totals.filter(f"feeds_present = {len(_FEED_MEASURES)}"),
        opening=f"lag(report_date, {lookback_days}) OVER (PARTITION BY store_id ORDER BY report_date)",
        **rolling_sums,
    ).filter(f"datediff(report_date, opening) = {lookback_days}")
    return project(
        with_columns(period_ends, **_rate_exprs()),
        "store_id",
        "report_date AS current_end",
        *(
            prefix + name
            for name in ("revenue", "orders", "sessions")
            for prefix in windows
        ),
        "ad_spend",
        "seo_clicks",
        **{
            name: snap_to_zero(effect, MIN_AMOUNT)
            for name, effect in REVENUE_EFFECTS.items()
        },
    )


def compute_daily_growth(feeds: Tables, first_day: date, last_day: date) -> DataFrame:
    """Build a gap-filled daily series with trailing 7-day metrics for each store in the core feeds."""
    lookback_start = day(first_day - timedelta(days=DAYS_PER_WEEK - 1))
    daily_feed_sums = materialize_if_large(_union_daily_feed_sums(feeds))
    date_spine = project(
        daily_feed_sums.select(*STORE_KEY).distinct(),
        "store_id",
        report_date=f"explode(sequence({lookback_start}, {day(last_day)}))",
    )
    in_range = daily_feed_sums.filter(
        f"report_date BETWEEN {lookback_start} AND {day(last_day)}"
    )
    metric_cols = ("revenue", "orders", "sessions", "ad_spend", "seo_clicks")
    with_rolling_sums = with_columns(
        _aggregate_daily_totals(union_by_name(in_range, date_spine)),
        **{
            f"week_{name}": f"sum({name}) OVER ({_trailing_window_sql(DAYS_PER_WEEK - 1, 0)})"
            for name in metric_cols
        },
    )
    return project(
        with_rolling_sums.filter(f"report_date >= {day(first_day)}"),
        *STORE_DAY_KEY,
        "feeds_present",
        *metric_cols,
        revenue_7d=cast_to_total("coalesce(week_revenue, 0)"),
        conversion_rate_7d=ratio("week_orders", "week_sessions"),
        site_roi_7d=ratio("week_revenue", "week_ad_spend"),
    )


def _union_daily_feed_sums(feeds: Tables) -> DataFrame:
    """Aggregate each core feed by store and day, and union the results."""
    return union_by_name(
        *(
            aggregate_by(
                add_report_date(feeds[feed], feed),
                STORE_DAY_KEY,
                present="true",
                **{name: total(measure) for name, measure in measures.items()},
            )
            for feed, measures in _FEED_MEASURES.items()
        )
    )


def _aggregate_daily_totals(daily_feed_sums: DataFrame) -> DataFrame:
    """Merge the feed sums into one row per store and day, with nulls for feeds missing that day.

    The result is partitioned by store, so downstream window functions need no extra shuffle.
    """
    return aggregate_by(
        daily_feed_sums.repartition("store_id"),
        STORE_DAY_KEY,
        feeds_present="int(count(present))",
        **{name: f"max({name})" for name in _SUM_COLUMNS},
    )


def _trailing_window_sql(start_offset: int, end_offset: int) -> str:
    return (
        "PARTITION BY store_id ORDER BY report_date"
        f" ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
    )


def _cast_sum_sql(name: str, sum_expr: str) -> str:
    return cast_to_total(sum_expr) if name in _AMOUNT_COLUMNS else sum_expr


def _rate_exprs() -> dict[str, str]:
    return {
        prefix + name: ratio(prefix + numerator, prefix + denominator)
        for prefix in ("", "previous_")
        for name, (numerator, denominator) in _RATE_DEFINITIONS.items()
    }
