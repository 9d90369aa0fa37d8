"""Web traffic by channel, and the channel mart that combines it with shop and ad totals."""

from pyspark.sql import DataFrame

from tillwise.functions.changes import relative_change, tone
from tillwise.functions.numbers import ratio, read_amount, read_count, total
from tillwise.functions.sql import quote
from tillwise.operators.periods import add_report_date, filter_both_periods
from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import top_n_per_key
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import FEED_DATE_EXPRS, MARTS

# Values of the channel mart's source column.
ANALYTICS_SOURCE = "GA4"
SHOP_SOURCE = "Shopify"
ADS_SOURCE = "Google Ads"

# Expressions that parse the traffic feed's measures from strings; invalid values become null.
TRAFFIC_MEASURES = {
    "sessions": read_count("sessions"),
    "engaged_sessions": read_count("engaged_sessions"),
    "conversions": read_amount("conversions"),
    "ecommerce_purchases": read_count("ecommerce_purchases"),
    "total_revenue": read_amount("total_revenue"),
}

_MART_SUM_COLUMNS = (
    "sessions",
    "engaged_sessions",
    "clicks",
    "cost",
    "conversions",
    "orders",
    "revenue",
)


def conform_traffic(traffic_df: DataFrame) -> DataFrame:
    """Parse each traffic row and count its invalid values, which become 0 or a null date."""
    parse_exprs = {
        "report_date": FEED_DATE_EXPRS["channel_traffic"],
        **TRAFFIC_MEASURES,
    }
    return with_columns(
        with_columns(traffic_df, **parse_exprs),
        **{name: f"coalesce({name}, 0)" for name in TRAFFIC_MEASURES},
        unreadable=" + ".join(f"int({name} IS NULL)" for name in parse_exprs),
    )


def traffic_by_channel(traffic_df: DataFrame) -> DataFrame:
    """Aggregate traffic by store and channel. A null channel remains a separate group."""
    totals_df = aggregate_by(
        with_columns(traffic_df, **TRAFFIC_MEASURES),
        ["store_id", "channel"],
        sessions=total("sessions"),
        engaged_sessions=total("engaged_sessions"),
        conversions=total("conversions"),
        orders=total("ecommerce_purchases"),
        revenue=total("total_revenue"),
    )
    return with_columns(totals_df, channel="coalesce(channel, '(not set)')")


def store_totals(feeds: Tables) -> DataFrame:
    """Return each store's orders and revenue from the highest-priority sales feed it appears in."""
    feeds_by_priority = [
        ("store_daily", "orders", "total_sales"),
        ("connector_orders", "orders", "total_sales"),
        ("store_orders", "1", "total_price"),
    ]
    candidate_dfs = (
        aggregate_by(
            feeds[name],
            STORE_KEY,
            trust=str(priority),
            orders=total(orders_expr),
            revenue=total(revenue_expr),
        )
        for priority, (name, orders_expr, revenue_expr) in enumerate(feeds_by_priority)
    )
    return aggregate_by(
        union_by_name(*candidate_dfs),
        STORE_KEY,
        orders="min_by(orders, trust)",
        revenue="min_by(revenue, trust)",
    )


def ad_totals(ads_df: DataFrame) -> DataFrame:
    """Return each store's paid search totals, using conversion value as revenue."""
    return aggregate_by(
        ads_df,
        STORE_KEY,
        clicks=total("clicks"),
        cost=total("cost"),
        conversions=total("conversions"),
        revenue=total("conversion_value"),
    )


def channel_mart(feeds: Tables, ad_groups: DataFrame | None = None) -> DataFrame:
    """Build the channel mart. Its three sources overlap, so never sum rows across sources.

    Pass the ad group mart as ``ad_groups``, if available, to avoid a scan of the ad feed.
    """
    shop_columns = {
        "source": quote(SHOP_SOURCE),
        "channel": "'Store Orders'",
        "conversions": "orders",
    }
    ad_columns = {
        "source": quote(ADS_SOURCE),
        "channel": "'Paid Search'",
        "orders": "conversions",
    }
    combined_df = union_by_name(
        with_columns(
            traffic_by_channel(feeds["channel_traffic"]), source=quote(ANALYTICS_SOURCE)
        ),
        with_columns(store_totals(feeds), **shop_columns),
        with_columns(
            ad_totals(feeds["ad_group_days"] if ad_groups is None else ad_groups),
            **ad_columns,
        ),
    )
    column_types = MARTS["channel_performance"]
    return project(
        combined_df,
        "store_id",
        "source",
        "channel",
        **{
            name: f"cast(coalesce({name}, 0) AS {column_types[name]})"
            for name in _MART_SUM_COLUMNS
        },
        conversion_rate=ratio("orders", "if(sessions > 0, sessions, clicks)"),
        roas=ratio("revenue", "cost"),
        cpa=ratio("cost", "conversions"),
    )


def channel_sessions_by_period(
    traffic_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Sum each channel's sessions for the current and previous periods."""
    both_periods_df = filter_both_periods(
        add_report_date(traffic_df, "channel_traffic"), periods_df, ["channel"]
    )
    return aggregate_by(
        with_columns(both_periods_df, sessions=TRAFFIC_MEASURES["sessions"]),
        ["store_id", "channel"],
        current_sessions=total("sessions", where="is_current"),
        previous_sessions=total("sessions", where="NOT is_current"),
    )


def channel_change(sessions_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top channels from ``channel_sessions_by_period`` with their change in sessions."""
    changes_df = project(
        top_n_per_key(
            sessions_df,
            STORE_KEY,
            ["current_sessions DESC", "channel"],
            rules.weekly_rows,
        ),
        "store_id",
        "ord",
        "channel",
        "current_sessions",
        "previous_sessions",
        delta=relative_change("current_sessions", "previous_sessions"),
    )
    return with_columns(changes_df, tone=tone("delta", rules.flat_band))
