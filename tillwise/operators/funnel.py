"""Period-over-period conversion funnel: sessions, carts, checkouts and orders."""

from pyspark.sql import DataFrame

from tillwise.functions.numbers import ratio, total
from tillwise.functions.sql import quote
from tillwise.operators.pages import FUNNEL_EVENTS, build_landing_mart
from tillwise.operators.periods import add_report_date, aggregate_by_period
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    explode_numbered_rows,
    project,
    aggregate_by,
)
from tillwise.operators.skew import lookup
from tillwise.sources.feeds import Tables


def dated_funnels(events: DataFrame) -> DataFrame:
    """Return the stores that have dated funnel events, even if none of the events are recent."""
    with_date = add_report_date(events, "funnel_events")
    return with_date.filter("report_date IS NOT NULL").select(*STORE_KEY).distinct()


def event_totals(
    events: DataFrame, dated_stores: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sum carts and checkouts per period for stores in both ``dated_funnels`` and ``periods``."""
    count_exprs = {
        name: f"if(event_name = {quote(name)}, event_count, 0)"
        for name in FUNNEL_EVENTS
    }
    period_totals = aggregate_by_period(
        with_columns(add_report_date(events, "funnel_events"), **count_exprs),
        periods,
        FUNNEL_EVENTS,
    )
    stores = dated_stores.join(periods.select(*STORE_KEY), STORE_KEY)
    count_cols = (
        prefix + name for name in FUNNEL_EVENTS for prefix in ("", "previous_")
    )
    zero_filled = {name: f"coalesce({name}, 0)" for name in count_cols}
    return project(join_on_store(stores, period_totals), "store_id", **zero_filled)


def get_undated_landing_pages(feeds: Tables, dated_stores: DataFrame) -> DataFrame:
    """Build the landing mart subset for ``funnel_health``: visited pages of undated stores."""
    undated_feeds = {
        name: lookup(
            feeds[name], dated_stores, STORE_KEY, spread_by=["landing_page"], how="anti"
        )
        for name in ("landing_traffic", "funnel_events")
    }
    empty_ad_pages = feeds["ad_pages"].limit(0)
    return build_landing_mart(
        {**undated_feeds, "ad_pages": empty_ad_pages, "stores": feeds["stores"]}
    )


def funnel_health(
    comparison: DataFrame, totals: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the counts and current conversion rate of each funnel stage.

    Stores missing from ``event_totals`` cannot be compared by period. For them, the two event
    stages fall back to a single add-to-cart stage computed from the landing mart's ``pages``.
    """
    landing_totals = aggregate_by(
        pages,
        STORE_KEY,
        landing_carts=total("add_to_cart"),
        landing_sessions=total("sessions"),
    )

    def build_stage(name: str, rate: str, **extra_fields: str) -> dict[str, str]:
        counts = {"current_value": name, "previous_value": f"previous_{name}"}
        return {"stage": quote(name), **counts, "rate": rate, **extra_fields}

    has_dated_events = "add_to_cart IS NOT NULL"
    stages = [
        build_stage("sessions", "NULL"),
        build_stage(
            "add_to_cart", ratio("add_to_cart", "sessions"), when=has_dated_events
        ),
        build_stage(
            "begin_checkout",
            ratio("begin_checkout", "add_to_cart"),
            when=has_dated_events,
        ),
        {
            "when": f"NOT {has_dated_events}",
            "stage": "'landing_add_to_cart'",
            "current_value": "coalesce(landing_carts, 0)",
            "rate": ratio("landing_carts", "landing_sessions"),
        },
        build_stage("orders", "conversion_rate"),
        build_stage(
            "ad_clicks",
            ratio("ad_conversions", "ad_clicks"),
            current_conversions="ad_conversions",
            previous_conversions="previous_ad_conversions",
        ),
    ]
    return explode_numbered_rows(
        join_on_store(comparison, totals, landing_totals), STORE_KEY, stages
    )
