"""Landing page URL normalization, the landing page mart and the reports derived from it."""

from pyspark.sql import DataFrame

from tillwise.functions import urls
from tillwise.functions.numbers import ratio, total
from tillwise.functions.sql import first_matching_label, quote, quote_all
from tillwise.functions.text import truncate_label, strip
from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup, top_n_per_key
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import MARTS
from tillwise.sources.scratch import materialize_if_large

FUNNEL_EVENTS = ("add_to_cart", "begin_checkout")
WEAK_PAGE = "high_click_low_add_to_cart"

# Measure traffic in ad clicks for pages that have them, and in sessions otherwise.
TRAFFIC_EXPR = "if(ad_clicks > 0, ad_clicks, sessions)"

_RAW_URL_KEY = ["store_id", "raw_url"]


def add_normalized_url(
    rows: DataFrame, stores: DataFrame, keep_query: bool = True
) -> DataFrame:
    """Add ``url``: ``raw_url`` without its fragment, made absolute where ``use_base`` is true."""
    base_urls = project(
        stores, "store_id", base=urls.strip_trailing_slashes("site_base_url")
    )
    with_base_url = with_columns(
        lookup(rows, base_urls, STORE_KEY, spread_by=["raw_url"]),
        base="if(use_base, coalesce(base, ''), '')",
        stripped=f"coalesce({strip('raw_url')}, '')",
    )
    url_without_fragment = urls.strip_fragment("stripped")
    url_parts = with_columns(
        with_base_url,
        address=urls.strip_query(url_without_fragment),
        parameters=(
            urls.extract_query_string(url_without_fragment) if keep_query else "''"
        ),
    )
    url_expr = (
        f"concat_ws('?', {urls.resolve_url('address', 'base')}, nullif(parameters, ''))"
    )
    normalized = with_columns(url_parts, url=f"if(stripped = '', '', {url_expr})")
    return normalized.drop("base", "stripped", "address", "parameters")


def list_url_variants(feeds: Tables) -> DataFrame:
    """List each distinct raw URL in the three landing page feeds with its normalized URL."""
    url_columns = {
        "landing_traffic": "landing_page",
        "funnel_events": "landing_page",
        "ad_pages": "landing_page_url",
    }
    variants = (
        _aggregate_by_raw_url(
            feeds[name], column, use_base=name != "ad_pages", feed=quote(name)
        )
        for name, column in url_columns.items()
    )
    normalized = add_normalized_url(union_by_name(*variants), feeds["stores"])
    return project(normalized, "store_id", "feed", "raw_url", "url")


def aggregate_landing_traffic(feeds: Tables) -> DataFrame:
    """Aggregate sessions, conversions, orders and revenue per page."""
    return _merge_by_normalized_url(feeds["stores"], _aggregate_visits(feeds))


def aggregate_ad_landing_pages(feeds: Tables) -> DataFrame:
    """Aggregate ad clicks, cost, conversions and conversion value per page."""
    return _merge_by_normalized_url(feeds["stores"], _aggregate_paid_visits(feeds))


def pivot_funnel_events(feeds: Tables) -> DataFrame:
    """Count add-to-cart and checkout events per page, including pages with no recorded traffic."""
    pages = _merge_by_normalized_url(
        feeds["stores"], _aggregate_events(feeds), _aggregate_visits(feeds)
    )
    return project(
        pages.filter("add_to_cart IS NOT NULL"),
        "store_id",
        "landing_page_url",
        *FUNNEL_EVENTS,
        cart_to_checkout_rate=ratio("begin_checkout", "add_to_cart"),
        has_traffic="sessions IS NOT NULL",
    )


def build_landing_mart(feeds: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per page with visits or ads. Funnel events count only for pages with visits."""
    schema = MARTS["landing_page_performance"]
    pages = _merge_by_normalized_url(
        feeds["stores"],
        _aggregate_visits(feeds),
        _aggregate_events(feeds),
        _aggregate_paid_visits(feeds),
    )
    fill_exprs = {name: f"coalesce({name}, 0)" for name in pages.columns[2:]}
    fill_exprs |= {
        name: f"if(sessions IS NULL, 0, {fill_exprs[name]})" for name in FUNNEL_EVENTS
    }
    with_rates = with_columns(
        with_columns(
            pages.filter("sessions IS NOT NULL OR ad_clicks IS NOT NULL"), **fill_exprs
        ),
        conversion_rate=ratio("orders", "sessions"),
        add_to_cart_rate=ratio("add_to_cart", TRAFFIC_EXPR),
        begin_checkout_rate=ratio("begin_checkout", TRAFFIC_EXPR),
        cart_to_checkout_rate=ratio("begin_checkout", "add_to_cart"),
    )
    is_weak = f"{TRAFFIC_EXPR} >= {rules.busy_page_traffic} AND add_to_cart_rate < {rules.low_cart_rate}"
    return project(
        with_columns(
            with_rates, diagnosis=first_matching_label({WEAK_PAGE: is_weak}, "")
        ),
        *schema,
    )


def weak_pages(mart: DataFrame, limit: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each store's top ``limit`` pages flagged as ``WEAK_PAGE``, ranked by ad cost."""
    label_width = rules.weak_page_label
    flagged = with_columns(
        mart.filter(f"diagnosis = {quote(WEAK_PAGE)}"), traffic=TRAFFIC_EXPR
    )
    return project(
        top_n_per_key(
            flagged,
            STORE_KEY,
            ["ad_cost DESC", "traffic DESC", "landing_page_url"],
            limit,
        ),
        "store_id",
        "ord",
        "landing_page_url",
        f"{truncate_label('landing_page_url', label_width)} AS page_label",
        f"{truncate_label('landing_page_url', label_width, keep=label_width - 4)} AS dashboard_label",
        "traffic",
        "ad_cost",
        "add_to_cart",
        "add_to_cart_rate",
        "orders",
        "revenue",
    )


def page_actions(
    mart: DataFrame, stores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lowest-converting pages with traffic, each with its first matching action."""
    lowest_converting = top_n_per_key(
        with_columns(mart, traffic=TRAFFIC_EXPR).filter("traffic > 0"),
        STORE_KEY,
        ["orders", "add_to_cart_rate", "traffic DESC", "landing_page_url"],
        rules.weekly_rows,
    )
    home_urls = project(
        stores.filter("site_base_url <> ''"),
        "store_id",
        home=urls.strip_trailing_slashes("lower(site_base_url)"),
    )
    url_expr = "lower(landing_page_url)"
    action_conditions = {
        "fix_first_screen": f"orders <= 0 AND add_to_cart_rate < {rules.broken_cart_rate}",
        "improve_collection": f"contains({url_expr}, 'collections')",
        "improve_product": f"contains({url_expr}, 'products')",
        "clarify_home": f"{urls.strip_trailing_slashes(url_expr)} = home",
    }
    return project(
        lowest_converting.join(home_urls, STORE_KEY, "left"),
        "store_id",
        "ord",
        "landing_page_url",
        f"{truncate_label('landing_page_url', rules.action_page_label)} AS page_label",
        "traffic",
        "add_to_cart_rate",
        "orders",
        action=first_matching_label(action_conditions, "check_intent"),
    )


def find_low_purchase_pages(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find high-traffic pages that convert below the store average and estimate missed orders."""
    measures = ("sessions", *FUNNEL_EVENTS, "orders", "ad_cost", "conversion_rate")
    pages = materialize_if_large(
        project(mart, "store_id", "landing_page_url", *measures)
    )
    store_rates = aggregate_by(
        pages, STORE_KEY, store_rate=ratio("sum(orders)", "sum(sessions)")
    )
    high_traffic = pages.filter(f"sessions >= {rules.busy_page_traffic}")
    with_store_rate = lookup(
        high_traffic, store_rates, STORE_KEY, spread_by=["landing_page_url"]
    )
    below_average = with_store_rate.filter("conversion_rate < store_rate")
    return with_columns(below_average, missed_orders="sessions * store_rate - orders")


def aggregate_cross_channel_pages(feeds: Tables) -> DataFrame:
    """Aggregate organic search, sessions, ads and store orders per page, ignoring query strings."""
    feed_aggregates = (
        _aggregate_by_raw_url(
            feeds["organic_search"],
            "page",
            seo_impressions=total("impressions"),
            seo_clicks=total("clicks"),
        ),
        _aggregate_by_raw_url(
            feeds["landing_traffic"], "landing_page", sessions=total("sessions")
        ),
        _aggregate_by_raw_url(
            feeds["ad_pages"],
            "landing_page_url",
            ad_clicks=total("clicks"),
            ad_cost=total("cost"),
        ),
        _aggregate_by_raw_url(
            feeds["store_orders"],
            "landing_site",
            orders="count(*)",
            revenue=total("total_price"),
        ),
    )
    pages = _merge_by_normalized_url(
        feeds["stores"], *feed_aggregates, keep_query=False
    )
    return project(
        pages,
        "store_id",
        page_url="landing_page_url",
        **{name: f"coalesce({name}, 0)" for name in pages.columns[2:]},
        page_roi=ratio("revenue", "ad_cost"),
    )


def _aggregate_visits(feeds: Tables) -> DataFrame:
    return _aggregate_by_raw_url(
        feeds["landing_traffic"],
        "landing_page",
        sessions=total("sessions"),
        engaged_sessions=total("engaged_sessions"),
        conversions=total("conversions"),
        orders=total("ecommerce_purchases"),
        revenue=total("total_revenue"),
    )


def _aggregate_events(feeds: Tables) -> DataFrame:
    return _aggregate_by_raw_url(
        feeds["funnel_events"].filter(f"event_name IN ({quote_all(FUNNEL_EVENTS)})"),
        "landing_page",
        **{
            name: total("event_count", f"event_name = {quote(name)}")
            for name in FUNNEL_EVENTS
        },
    )


def _aggregate_paid_visits(feeds: Tables) -> DataFrame:
    # An ad may link to any site, so its URL is not resolved against the store's base URL.
    return _aggregate_by_raw_url(
        feeds["ad_pages"],
        "landing_page_url",
        use_base=False,
        ad_clicks=total("clicks"),
        ad_cost=total("cost"),
        ad_conversions=total("conversions"),
        ad_conversion_value=total("conversion_value"),
    )


def _aggregate_by_raw_url(
    rows: DataFrame, url: str, use_base: bool = True, **measures: str
) -> DataFrame:
    """Pre-aggregate a feed by raw URL so that each variant is joined and normalized only once."""
    renamed = rows.withColumnRenamed(url, "raw_url")
    return aggregate_by(renamed, _RAW_URL_KEY, use_base=str(use_base), **measures)


def _merge_by_normalized_url(
    stores: DataFrame, *feed_aggregates: DataFrame, keep_query: bool = True
) -> DataFrame:
    """Merge ``_aggregate_by_raw_url`` results by normalized URL, in one shuffle instead of outer joins.

    An input's measures are null if and only if the page is absent from that input.
    """
    unioned = union_by_name(*feed_aggregates)
    sum_exprs = {
        name: f"cast(sum({name}) AS {dtype})"
        for name, dtype in unioned.dtypes
        if name not in (*_RAW_URL_KEY, "use_base")
    }
    pages = add_normalized_url(unioned, stores, keep_query).withColumnRenamed(
        "url", "landing_page_url"
    )
    return aggregate_by(pages, ["store_id", "landing_page_url"], **sum_exprs)
