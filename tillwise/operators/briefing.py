"""Owner briefing that precedes the report tables: overall assessment and data quality caveats."""

from pyspark.sql import DataFrame

from tillwise.functions.display import count, money, percent
from tillwise.functions.sql import (
    format_template,
    first_matching_label,
    quote,
    quote_all,
    case_by_value,
)
from tillwise.operators import overview
from tillwise.operators.ads import LOW_CONVERSION
from tillwise.operators.pages import WEAK_PAGE
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.search import AD_OPPORTUNITY
from tillwise.operators.traffic import ANALYTICS_SOURCE, SHOP_SOURCE
from tillwise.reports.wording import advice_expr
from tillwise.rules import Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import FEED_DATE_EXPRS, MEASURED_FEEDS

# Maps a feed to the finding it can falsely trigger when empty, and the warning to show.
_EMPTY_FEED_CAVEATS = {
    "ad_terms": (
        AD_OPPORTUNITY,
        "There are no paid search terms, so it is unknown which keywords have no ad yet.",
    ),
    "funnel_events": (
        WEAK_PAGE,
        "There are no cart events, so every busy page seems to get no carts.",
    ),
    "landing_traffic": (
        WEAK_PAGE,
        "There are no landing page visits, so carts cannot be matched to the advertised pages.",
    ),
}
_NO_ROWS_WARNING = "This feed has no rows, so whatever it measures counts as zero or comes from elsewhere."
_NO_DATES_WARNING = (
    "This feed has no dates, so its figures cover whatever span it was exported for."
)

_RISK_MESSAGES = {
    "no_sales_data": "Neither the shop nor web analytics reports any sales",
    "spend_above_revenue": "Ads cost more than the whole store earns",
    LOW_CONVERSION: "Some ad groups spend much without converting",
    WEAK_PAGE: "Some busy landing pages lose their visitors before the cart",
    "none": "No large risk stands out",
}


def build_feed_caveats(feeds: Tables, marts: Tables) -> DataFrame:
    """Return the date range per store and feed, with a warning if the feed is empty or undated."""
    feed_dates = (
        project(
            feeds[name],
            "store_id",
            feed=quote(name),
            day=FEED_DATE_EXPRS.get(name, "date(NULL)"),
        )
        for name in MEASURED_FEEDS
    )
    keys = ["store_id", "feed"]
    date_ranges = aggregate_by(
        union_by_name(*feed_dates),
        keys,
        first_date="min(day)",
        last_date="max(day)",
        has_rows="true",
    )
    finding_counts = {
        name: f"count_if(finding = {quote(name)})"
        for name, _ in _EMPTY_FEED_CAVEATS.values()
    }
    findings = overview.extract_findings(marts).filter(
        f"finding IN ({quote_all(finding_counts)})"
    )
    expected_feeds = with_columns(
        join_on_store(
            feeds["stores"].select(*STORE_KEY),
            aggregate_by(findings, STORE_KEY, **finding_counts),
        ),
        feed=f"explode(array({quote_all(MEASURED_FEEDS)}))",
    )
    caveat = first_matching_label(
        {"empty": "has_rows IS NULL", "undated": "first_date IS NULL"}
    )
    unsupported_count = case_by_value(
        "feed", {feed: finding for feed, (finding, _) in _EMPTY_FEED_CAVEATS.items()}
    )
    warnings = {feed: quote(note) for feed, (_, note) in _EMPTY_FEED_CAVEATS.items()}
    notes = {
        "empty": case_by_value("feed", warnings, quote(_NO_ROWS_WARNING)),
        "undated": quote(_NO_DATES_WARNING),
    }
    return project(
        with_columns(expected_feeds.join(date_ranges, keys, "left"), caveat=caveat),
        *keys,
        "first_date",
        "last_date",
        "caveat",
        unsupported_findings=f"coalesce(if(caveat = 'empty', {unsupported_count}, 0), 0)",
        note=case_by_value("caveat", notes),
    )


def build_owner_briefing(marts: Tables, stores: DataFrame, rules: Rules) -> DataFrame:
    """Return each store's performance, main risk and next step, as metrics and three sentences."""
    channels = marts["channel_performance"]
    finding_counts = {
        name: f"count_if(finding = {quote(name)})" for name in overview.PRIORITIES
    }
    has_sales = f"any(source IN ({quote_all([SHOP_SOURCE, ANALYTICS_SOURCE])}))"
    store_metrics = with_columns(
        join_on_store(
            overview.build_overall_summary(channels, stores),
            project(stores, "store_id", "currency"),
            aggregate_by(channels, STORE_KEY, has_sales=has_sales),
            aggregate_by(overview.extract_findings(marts), STORE_KEY, **finding_counts),
        ),
        section=first_matching_label(
            {name: f"{name} > 0" for name in finding_counts}, "collect_data"
        ),
    )
    top_findings = overview.diagnostic_slices(marts, rules).filter(
        "ord = 1 AND section <> 'channels'"
    )
    risk_conditions = {
        "no_sales_data": "has_sales IS NOT TRUE",
        "spend_above_revenue": "ad_spend > revenue",
        **{name: f"section = {quote(name)}" for name in (LOW_CONVERSION, WEAK_PAGE)},
    }
    with_risk = with_columns(
        store_metrics.join(top_findings, ["store_id", "section"], "left"),
        main_risk=first_matching_label(risk_conditions, "none"),
        finding_count=case_by_value(
            "section", {name: name for name in finding_counts}, "0"
        ),
    )
    return project(
        with_risk,
        "store_id",
        "sessions",
        "orders",
        "conversion_rate",
        "revenue",
        "ad_spend",
        "main_risk",
        "section AS next_step",
        "finding_count",
        "item AS target",
        "detail",
        briefing_lines=f"array({', '.join(_briefing_lines_sql())})",
    )


def thresholds(rules: Rules) -> str:
    """Return SQL for the sentences describing each finding's criteria, in the store's ``currency``."""
    high_spend_line = format_template(
        "An ad group spends without converting if its conversions are below"
        f" {rules.min_conversions:g}, and it costs at least {{}} and at least the store's median.",
        money(str(rules.high_spend_floor), "currency"),
    )
    other_lines = (
        f"A page is busy from {rules.busy_page_traffic:,} ad clicks, or sessions if it has no ads,"
        f" and gets few carts if fewer than {rules.low_cart_rate:.2%} of them add to the cart.",
        f"A query is often seen but rarely clicked from {rules.high_impressions:,} impressions,"
        f" at a mean click rate below {rules.low_ctr:.2%}.",
        "A query is close to the first results at a mean position from"
        f" {rules.best_near_position:g} to {rules.worst_near_position:g}, and worth advertising if"
        " no paid term matches it.",
        f"A paid term deserves content once its conversions reach {rules.min_conversions:g} or its"
        f" ROAS reaches {rules.content_roas:g}.",
    )
    return f"array({high_spend_line}, {quote_all(other_lines)})"


def _briefing_lines_sql() -> tuple[str, str, str]:
    target = "nullif(concat_ws(' / ', item, detail), '')"
    target_sentence = format_template(
        " Of {} found, start with {}.", count("finding_count"), target
    )
    return (
        format_template(
            "The store turned {} sessions into {} orders, a conversion rate of {}.",
            count("sessions"),
            count("orders"),
            percent("conversion_rate"),
        ),
        format_template(
            "{}: ad spend is {} against revenue of {}.",
            case_by_value(
                "main_risk",
                {risk: quote(text) for risk, text in _RISK_MESSAGES.items()},
            ),
            money("ad_spend", "currency"),
            money("revenue", "currency"),
        ),
        f"{advice_expr('section')} || coalesce({target_sentence}, '')",
    )
