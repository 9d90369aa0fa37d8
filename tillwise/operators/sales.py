"""Orders and daily sales: listings, attribution, latest versions and cross-feed reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.functions import urls
from tillwise.functions.dates import date_sequence
from tillwise.functions.numbers import (
    cast_to_total,
    snap_to_zero,
    ratio,
    ratio_or_null,
    total,
)
from tillwise.functions.sql import first_matching_label, record
from tillwise.operators.periods import add_report_date
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup
from tillwise.operators.traffic import TRAFFIC_MEASURES
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import FEED_DATE_EXPRS
from tillwise.sources.scratch import materialize_if_large

ORDER = ["store_id", "order_id"]
ORDER_STATE_COLUMNS = ("total_price", "financial_status", "fulfillment_status")


def order_listing(orders: DataFrame) -> DataFrame:
    """Select the date, name, total and statuses of every order row."""
    order_date_expr = f"{FEED_DATE_EXPRS['store_orders']} AS order_date"
    return project(
        orders, "store_id", order_date_expr, "order_name", *ORDER_STATE_COLUMNS
    )


def sales_per_day(orders: DataFrame) -> DataFrame:
    """Count orders with a non-null name and sum sales for each store and day that has rows.

    Rows are not deduplicated. Supports streaming DataFrames.
    """
    return aggregate_by(
        add_report_date(orders, "store_orders").filter("report_date IS NOT NULL"),
        STORE_DAY_KEY,
        orders="count(order_name)",
        total_sales=total("total_price"),
    )


def daily_sales(orders: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per day from each store's ``start_date`` to its ``end_date`` in ``ranges``.

    Days without orders are zero-filled so that reports can distinguish them from missing data.
    """
    dates_expr = f"explode({date_sequence('start_date', 'end_date')})"
    date_spine = project(ranges, "store_id", report_date=dates_expr)
    return with_columns(
        date_spine.join(sales_per_day(orders), STORE_DAY_KEY, "left"),
        orders="coalesce(orders, 0)",
        total_sales="coalesce(total_sales, 0)",
    )


def min_version_sql(columns: Sequence[str], priority_expr: str = "0") -> str:
    """Build a SQL aggregate that picks the first row ordered by ``priority_expr``, then ``columns``.

    Ordering is ascending, with nulls last for ``columns``. The aggregate returns a struct whose
    fields include ``columns``.
    """
    fields = {"first": priority_expr}
    for column in columns:
        fields |= {f"no_{column}": f"{column} IS NULL", column: column}
    return f"min({record(fields)})"


def order_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate to one version per order and ``landed_at`` timestamp."""
    keys = [*ORDER, "landed_at"]
    versions = aggregate_by(orders, keys, state=min_version_sql(ORDER_STATE_COLUMNS))
    return project(versions, *keys, *(f"state.{name}" for name in ORDER_STATE_COLUMNS))


def order_status(versions: DataFrame) -> DataFrame:
    """Reduce ``order_versions`` to each order's latest state, arrival times and version count."""
    return aggregate_by(
        versions,
        ORDER,
        **{name: f"max_by({name}, landed_at)" for name in ORDER_STATE_COLUMNS},
        first_landed_at="min(landed_at)",
        last_landed_at="max(landed_at)",
        versions="count(*)",
    )


def attribute_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the landing URL's ``utm_source`` and the referrer host."""
    with_source = with_columns(
        orders,
        utm_source=f"lower({urls.extract_query_param('landing_site', 'utm_source')})",
        referrer_host=urls.extract_host("referring_site"),
    )
    source_columns = ["utm_source", "referrer_host"]
    measures = {"orders": "count(*)", "revenue": total("total_price")}
    source_totals = materialize_if_large(
        aggregate_by(with_source, [*STORE_KEY, *source_columns], **measures)
    )
    store_totals = aggregate_by(
        source_totals, STORE_KEY, store_revenue=total("revenue")
    )
    return with_columns(
        lookup(source_totals, store_totals, STORE_KEY, spread_by=source_columns),
        aov=ratio("revenue", "orders"),
        revenue_share=ratio("revenue", "store_revenue"),
    ).drop("store_revenue")


def reconcile_revenue(feeds: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile daily store revenue against the amounts reported by orders, web analytics and ads."""
    revenue_sources = {
        "shop_revenue": ("store_daily", "total_sales"),
        "order_revenue": ("store_orders", "total_price"),
        "analytics_revenue": ("channel_traffic", TRAFFIC_MEASURES["total_revenue"]),
        "ad_value": ("ad_group_days", "conversion_value"),
    }
    feed_totals = (
        aggregate_by(
            add_report_date(feeds[feed], feed), STORE_DAY_KEY, **{name: total(amount)}
        )
        for name, (feed, amount) in revenue_sources.items()
    )
    daily_totals = union_by_name(*feed_totals).filter("report_date IS NOT NULL")
    discrepancies = with_columns(
        aggregate_by(
            daily_totals,
            STORE_DAY_KEY,
            **{name: f"max({name})" for name in revenue_sources},
        ),
        order_gap=cast_to_total("order_revenue - shop_revenue"),
        analytics_gap=cast_to_total("analytics_revenue - shop_revenue"),
        ad_gap=cast_to_total("ad_value - shop_revenue"),
    )
    max_discrepancy = "greatest(abs(order_gap), abs(analytics_gap), abs(ad_gap))"
    status_conditions = {
        "incomplete": "order_gap + analytics_gap + ad_gap IS NULL",
        "watch": f"{max_discrepancy} > {rules.revenue_tolerance}",
    }
    return with_columns(
        discrepancies, status=first_matching_label(status_conditions, "pass")
    )


def daily_site_roi(sales: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute daily revenue, ad spend, site ROI and ROAS. Supports streaming DataFrames.

    If an input has no row for a day, its measures and any ratios that depend on them are null.
    """
    unioned = union_by_name(
        project(sales, *STORE_DAY_KEY, revenue="coalesce(total_sales, 0)"),
        project(
            ads,
            *STORE_DAY_KEY,
            ad_spend="coalesce(cost, 0)",
            ad_value="coalesce(conversion_value, 0)",
        ),
    )
    sum_exprs = {name: f"sum({name})" for name in ("revenue", "ad_spend", "ad_value")}
    return with_columns(
        aggregate_by(
            unioned.filter("report_date IS NOT NULL"), STORE_DAY_KEY, **sum_exprs
        ),
        site_roi=f"if(revenue IS NULL OR ad_spend IS NULL, NULL, {ratio('revenue', 'ad_spend')})",
        roas=f"if(ad_spend IS NULL, NULL, {ratio('ad_value', 'ad_spend')})",
    )


def fit_spend_response(site_roi: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a least squares regression of daily revenue on ad spend (association, not causation)."""
    observations = with_columns(
        site_roi.filter("revenue IS NOT NULL AND ad_spend IS NOT NULL"),
        x="double(ad_spend)",
        y="double(revenue)",
    )
    # Detect constant variables from the exact decimals, since the variance has rounding error.
    moments = aggregate_by(
        observations,
        STORE_KEY,
        day_count="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        variance_x="if(min(ad_spend) < max(ad_spend), var_pop(x), NULL)",
        variance_y="if(min(revenue) < max(revenue), var_pop(y), NULL)",
        covariance="covar_pop(x, y)",
        site_roi=ratio("sum(revenue)", "sum(ad_spend)"),
    )
    slope = ratio_or_null("covariance", "variance_x")
    fit_exprs = {
        "slope": slope,
        "intercept": f"mean_y - {slope} * mean_x",
        "r_squared": ratio_or_null(
            "covariance * covariance", "variance_x * variance_y"
        ),
        "site_roi": "site_roi",
    }
    return project(
        moments.filter(f"day_count >= {min_days}"),
        "store_id",
        "day_count",
        **{name: snap_to_zero(expr, 1e-9) for name, expr in fit_exprs.items()},
    )
