"""Incremental refresh: merge newly fetched data into the stored feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.functions.numbers import amount_total, cast_to_total, total
from tillwise.functions.sql import first_matching_label, quote, record
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.sales import ORDER, ORDER_STATE_COLUMNS, min_version_sql
from tillwise.operators.skew import lookup
from tillwise.operators.traffic import TRAFFIC_MEASURES
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import FEED_DATE_EXPRS

_ORDER_VALUE_COLUMNS = ("order_date", *ORDER_STATE_COLUMNS)
# Break ties between equally recent versions of an order by these columns, in ascending order.
_TIE_BREAKERS = (*ORDER_STATE_COLUMNS, "order_date")
# The measure used to summarize each feed.
_PRIMARY_MEASURES = {
    "channel_traffic": TRAFFIC_MEASURES["sessions"],
    "landing_traffic": "sessions",
    "funnel_events": "event_count",
    "organic_search": "clicks",
    **dict.fromkeys(["ad_group_days", "ad_terms", "ad_pages"], "cost"),
    "store_orders": "total_price",
    **dict.fromkeys(["store_daily", "connector_orders"], "total_sales"),
}


def add_refreshed_flag(
    df: DataFrame,
    ranges: DataFrame,
    date_expr: str = "report_date",
    grain: Sequence[str] = (),
) -> DataFrame:
    """Add a ``refreshed`` flag that is true for rows dated within their store's fetched range.

    ``grain`` lists the columns that identify a row within a day, used to split skewed days.
    """
    with_ranges = lookup(df, ranges, STORE_KEY, spread_by=[date_expr, *grain])
    flagged = with_columns(
        with_ranges, refreshed=f"({date_expr} BETWEEN start_date AND end_date) IS TRUE"
    )
    return flagged.drop("start_date", "end_date")


def overwrite_date_ranges(
    stored: DataFrame, fetched: DataFrame, ranges: DataFrame, feed: str
) -> DataFrame:
    """Replace the stored rows in each store's fetched date range, even if the fetch is empty."""
    unioned = union_by_name(
        with_columns(stored, is_new="false"), with_columns(fetched, is_new="true")
    )
    flagged = add_refreshed_flag(
        unioned, ranges, FEED_DATE_EXPRS[feed], grain=stored.columns
    )
    return flagged.filter("refreshed = is_new").drop("refreshed", "is_new")


def summarize_feed_lineage(feeds: Tables) -> DataFrame:
    """Summarize row count, primary measure and last arrival time per store, feed, day and origin."""
    lineage_dfs = (
        project(
            df,
            "store_id",
            "origin",
            feed=quote(name),
            report_date=FEED_DATE_EXPRS.get(name, "date(NULL)"),
            measure=cast_to_total(_PRIMARY_MEASURES[name]),
            landed_at="landed_at" if "landed_at" in df.columns else "timestamp(NULL)",
        )
        for name, df in feeds.items()
    )
    return aggregate_by(
        union_by_name(*lineage_dfs),
        ["store_id", "feed", "report_date", "origin"],
        row_count="count(*)",
        total=amount_total("measure"),
        last_landed_at="max(landed_at)",
    )


def find_ad_restatements(
    stored: DataFrame, fetched: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Find the daily ad group records that a fetch adds, removes or changes in its date ranges."""
    keys = [*STORE_DAY_KEY, "campaign_id", "ad_group_id"]
    measures = ("clicks", "cost", "conversions")

    def sum_measures(df: DataFrame, prefix: str) -> DataFrame:
        return aggregate_by(
            df, keys, **{f"{prefix}_{name}": total(name) for name in measures}
        )

    stored_in_range = add_refreshed_flag(stored, ranges, grain=["ad_group_id"]).filter(
        "refreshed"
    )
    outcome_conditions = {
        "added": "old_clicks IS NULL",
        "removed": "new_clicks IS NULL",
        "restated": " OR ".join(f"old_{name} <> new_{name}" for name in measures),
    }
    return project(
        sum_measures(stored_in_range, "old").join(
            sum_measures(fetched, "new"), keys, "full"
        ),
        *keys,
        f"{first_matching_label(outcome_conditions)} AS outcome",
        *(f"{prefix}_{name}" for name in measures for prefix in ("old", "new")),
    ).filter("outcome IS NOT NULL")


def get_latest_stored_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order in the raw feed, by ``landed_at``."""
    with_order_date = with_columns(orders, order_date=FEED_DATE_EXPRS["store_orders"])
    return _deduplicate_orders(with_order_date, first="-unix_micros(landed_at)")


def deduplicate_fetched_orders(fetched: DataFrame) -> DataFrame:
    """Deduplicate fetched orders, dropping rows with a null ``order_id``.

    All pages of a fetch are equally recent, so only the tie-breakers determine which row is kept.
    """
    return _deduplicate_orders(fetched.filter("order_id IS NOT NULL"), first="0")


def order_changes(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """Label each ``deduplicate_fetched_orders`` row with its upsert ``outcome`` against ``current``."""
    values_struct = record({name: name for name in _ORDER_VALUE_COLUMNS})
    joined = fetched.join(project(current, *ORDER, stored=values_struct), ORDER, "left")
    outcome_conditions = {
        "inserted": "stored IS NULL",
        "unchanged": f"stored <=> {values_struct}",
    }
    return with_columns(
        joined, outcome=first_matching_label(outcome_conditions, "updated")
    ).drop("stored")


def _deduplicate_orders(orders: DataFrame, first: str) -> DataFrame:
    deduplicated = aggregate_by(
        orders, ORDER, version=min_version_sql(_TIE_BREAKERS, first)
    )
    return project(
        deduplicated, *ORDER, *(f"version.{name}" for name in _ORDER_VALUE_COLUMNS)
    )
