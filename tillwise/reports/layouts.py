"""Section layouts for the weekly, diagnosis and dashboard reports."""

from functools import partial

from pyspark.sql import DataFrame

from tillwise.functions import display
from tillwise.functions.display import (
    format_change,
    count,
    format_fixed,
    percent,
    format_percent_change,
)
from tillwise.functions.sql import format_template, quote, quote_all, record
from tillwise.operators.search import (
    LOW_CTR,
    NEAR_TOP,
    AD_OPPORTUNITY,
    CONTENT_OPPORTUNITY,
)
from tillwise.reports.blocks import cards, page, steps, table
from tillwise.reports.wording import (
    advice_expr,
    display_name_expr,
    task_description_expr,
)

# Each document carries its store's currency in the `currency` column.
money = partial(display.money, currency="currency")
metric_text = partial(display.metric_text, currency="currency")

_AD_GROUP_COLUMNS = {
    "Campaign": "r.campaign_name",
    "Ad group": "r.ad_group_name",
    "Cost": money("r.cost"),
}
_AD_RESULT_COLUMNS = {
    "Conversions": format_fixed("r.conversions"),
    "ROAS": format_fixed("r.roas"),
}
_SALES_COLUMNS = {"Orders": count("r.orders"), "Revenue": money("r.revenue")}
_VOLUME_COLUMNS = {"Impressions": count("r.impressions"), "Clicks": count("r.clicks")}
_RANKING_COLUMNS = {
    **_VOLUME_COLUMNS,
    "Click rate": percent("r.ctr"),
    "Position": format_fixed("r.position", 1),
}
_CART_COLUMNS = {
    "Carts": count("r.add_to_cart"),
    "Cart rate": percent("r.add_to_cart_rate"),
}
_WEEK_COMPARISON_COLUMNS = {
    "Figure": display_name_expr("r.metric"),
    "This week": metric_text("r.metric", "r.current_value"),
    "Last week": metric_text("r.metric", "r.previous_value"),
}
_CHANGE_TEXT = format_change("r.kind", "r.delta", "r.current_value")

_METRIC_DEFINITIONS = (
    "Revenue and orders are the shop's own; sessions come from web analytics.",
    "The conversion rate is orders over sessions. Sitewide ROI is revenue over ad spend.",
    "Ad conversions and ROAS are what the ad platform claims, and need not match real orders.",
    "Landing pages carry no dates, so their figures cover the whole lookback.",
)
_DEFINITIONS_BLOCK = steps(
    "How to read this", f"array({quote_all(_METRIC_DEFINITIONS)})"
)
_DATA_WINDOW_TABLE = table(
    "The data behind this page",
    "caveats",
    {
        "Feed": display_name_expr("r.feed"),
        "From": "r.first_date",
        "To": "r.last_date",
        "Caveat": "coalesce(r.note, '')",
        "Findings in doubt": count("r.unsupported_findings"),
    },
)
_DATE_RANGE_TEXT = format_template(
    "Data from {} to {}. ",
    "array_min(caveats.first_date)",
    "array_max(caveats.last_date)",
)
_ALL_DATES_SUBTITLE = format_template(
    "{}Made on {}.", f"coalesce({_DATE_RANGE_TEXT}, '')", "run_date"
)


def weekly_pages(reports: DataFrame) -> DataFrame:
    """Build the weekly report pages: conclusions, supporting metrics, then data quality checks."""
    query_columns = {"Query": "r.query", "Page": "r.page_label", **_RANKING_COLUMNS}
    baseline_expr = f"nvl2(aim.baseline, ' from ' || {metric_text('aim.metric', 'aim.baseline')}, '')"
    goal_expr = format_template(
        "{} {}{}", display_name_expr("aim.metric"), "aim.direction", baseline_expr
    )
    alert_kind = "if(r.metric = 'seo_ctr', 'points', 'relative')"
    blocks = [
        steps("Summary", "summary_lines"),
        cards(
            "Headlines",
            "headline_kpis",
            display_name_expr("r.metric"),
            _WEEK_COMPARISON_COLUMNS["This week"],
            _CHANGE_TEXT,
        ),
        table(
            "Tasks for next week",
            "next_actions",
            {
                "Priority": "r.priority",
                "Owner": display_name_expr("r.owner"),
                "Task": display_name_expr(task_description_expr("r.task")),
                "Subject": "concat_ws(' / ', r.target, r.detail)",
                "Advice": advice_expr("r.task"),
                "Should move": f"array_join(transform(r.metrics, aim -> {goal_expr}), '; ')",
                "Done when": "r.done_when",
            },
        ),
        table(
            "Conclusions",
            "operator_conclusions",
            {
                "Area": display_name_expr("r.area"),
                "Status": display_name_expr("r.status"),
                "This week": _format_area_value("r.current_value"),
                "Last week": _format_area_value("r.previous_value"),
                "Advice": advice_expr("coalesce(r.finding, r.area)"),
            },
        ),
        table(
            "Alerts",
            "anomaly_alerts",
            {
                **_WEEK_COMPARISON_COLUMNS,
                "Change": format_change(alert_kind, "r.delta", "r.current_value"),
                "Status": display_name_expr("r.status"),
                "Advice": advice_expr("r.metric"),
            },
        ),
        table(
            "Core figures",
            "kpi_comparison",
            {**_WEEK_COMPARISON_COLUMNS, "Change": _CHANGE_TEXT},
        ),
        table(
            "Why revenue changed",
            "revenue_bridge",
            {"Step": display_name_expr("r.driver"), "Amount": money("r.amount")},
        ),
        table(
            "Funnel",
            "funnel_health",
            {
                "Stage": display_name_expr("r.stage"),
                "This week": _format_stage_count("current"),
                "Last week": _format_stage_count("previous"),
                "Rate": percent("r.rate"),
            },
        ),
        table(
            "Sessions by channel",
            "channel_change",
            {
                "Channel": "r.channel",
                "This week": count("r.current_sessions"),
                "Last week": count("r.previous_sessions"),
                "Change": format_percent_change("r.delta", "r.current_sessions"),
            },
        ),
        table(
            "Ad spend by day",
            "daily_ad_spend",
            {
                "Day": "date_format(r.report_date, 'EEE yyyy-MM-dd')",
                "Cost": money("r.cost"),
                "Whole week": money("r.week_cost"),
            },
        ),
        table(
            "Most expensive ad groups",
            "weekly_top_ad_groups",
            {
                **_AD_GROUP_COLUMNS,
                "Clicks": count("r.clicks"),
                **_AD_RESULT_COLUMNS,
                "CPA": money("r.cpa"),
            },
        ),
        table(
            "Budget advice",
            "budget_actions",
            {
                "Action": display_name_expr("r.action"),
                "Campaign": "r.campaign_label",
                "Ad group": "r.ad_group_label",
                "Cost": money("r.cost"),
                **_AD_RESULT_COLUMNS,
                "Advice": advice_expr("r.action"),
            },
        ),
        _low_cart_pages_table("weak_landing_pages", "r.page_label"),
        table(
            "Pages to fix",
            "page_actions",
            {
                "Page": "r.page_label",
                "Traffic": count("r.traffic"),
                "Cart rate": percent("r.add_to_cart_rate"),
                "Orders": count("r.orders"),
                "Advice": advice_expr("r.action"),
            },
        ),
        table(
            "Search by intent",
            "seo_intent_clusters",
            {
                "Intent": display_name_expr("r.intent"),
                **_RANKING_COLUMNS,
                "Advice": advice_expr("r.action"),
            },
        ),
        table("Often seen, rarely clicked", "weekly_low_ctr_queries", query_columns),
        table("Close to the first results", "weekly_rank_opportunities", query_columns),
        table(
            "Data checks",
            "data_health",
            {
                "Check": display_name_expr("r.check_name"),
                "Status": display_name_expr("r.status"),
                "Detail": f"""coalesce(
                    'Search data up to ' || r.last_search_date,
                    if(r.check_name = 'store_orders', {count('r.figure')}, {money('r.figure')}),
                    '')""",
            },
        ),
        table(
            "Feed coverage",
            "source_coverage",
            {
                "Feed": display_name_expr("r.feed"),
                "From": "r.first_date",
                "To": "r.last_date",
                "Days covered": "r.covered_days",
                "Days missing": "r.missing_days",
            },
        ),
        _DEFINITIONS_BLOCK,
    ]
    subtitle = format_template(
        "{} to {}, against {} to {}. Made on {}.",
        "current_start",
        "current_end",
        "previous_start",
        "previous_end",
        "run_date",
    )
    return page(reports, "weekly", "weekly report", subtitle, blocks)


def diagnosis_pages(diagnoses: DataFrame) -> DataFrame:
    """Build the diagnosis pages: priorities, totals and the detail rows for each finding."""
    query_columns = {"Query": "r.query", "Page": "r.page", **_RANKING_COLUMNS}
    conversion_columns = {
        "Conversions": format_fixed("r.conversions"),
        "Value": money("r.conversion_value"),
    }
    # If ad_terms is empty, every keyword appears to lack an ad, so show the caveat instead of that advice.
    empty_terms_notes = (
        "filter(caveats, it -> it.feed = 'ad_terms' AND it.caveat = 'empty').note"
    )
    advice_override = (
        f"if(r = {quote(AD_OPPORTUNITY)}, get({empty_terms_notes}, 0), NULL)"
    )
    heading = "Keywords to advertise"
    ad_opportunity_table = table(
        heading,
        _filter_by_opportunity_type("search_opportunities", AD_OPPORTUNITY),
        query_columns,
    )
    blocks = [
        steps(
            "Priorities",
            "priorities",
            f"coalesce({advice_override}, {advice_expr('r')})",
        ),
        steps("Marts without data", "empty_marts", display_name_expr("r")),
        _metric_cards(
            "Overall results",
            {
                "Revenue": money("revenue"),
                "Orders": count("orders"),
                "Sessions": count("sessions"),
                "Conversion rate": percent("conversion_rate"),
            },
        ),
        _ad_metric_cards(),
        table(
            "Channels, as each source sees them",
            "channel_performance",
            {
                "Source": "r.source",
                "Channel": "r.channel",
                "Sessions": count("r.sessions"),
                "Clicks": count("r.clicks"),
                "Cost": money("r.cost"),
                **_SALES_COLUMNS,
                "Conversion rate": percent("r.conversion_rate"),
                "ROAS": format_fixed("r.roas"),
            },
        ),
        table(
            "Ad groups that spend without converting",
            "ads_diagnosis",
            {**_AD_GROUP_COLUMNS, "Clicks": count("r.clicks"), **conversion_columns},
        ),
        table(
            "Busy pages with few carts",
            "landing_page_performance",
            {
                "Page": "r.landing_page_url",
                "Sessions": count("r.sessions"),
                "Ad clicks": count("r.ad_clicks"),
                "Ad cost": money("r.ad_cost"),
                **_CART_COLUMNS,
                **_SALES_COLUMNS,
            },
        ),
        table(
            "Often seen, rarely clicked",
            _filter_by_opportunity_type("search_opportunities", LOW_CTR),
            query_columns,
        ),
        table(
            "Close to the first results",
            _filter_by_opportunity_type("search_opportunities", NEAR_TOP),
            query_columns,
        ),
        f"if(size({empty_terms_notes}) > 0, {steps(heading, empty_terms_notes)}, {ad_opportunity_table})",
        table(
            "Paid terms to write content for",
            _filter_by_opportunity_type("search_opportunities", CONTENT_OPPORTUNITY),
            {
                "Term": "r.query",
                **_VOLUME_COLUMNS,
                "Cost": money("r.cost"),
                **conversion_columns,
            },
        ),
        _DATA_WINDOW_TABLE,
        steps("What counts as a finding", "thresholds"),
        _DEFINITIONS_BLOCK,
    ]
    return page(diagnoses, "diagnosis", "diagnosis", _ALL_DATES_SUBTITLE, blocks)


def dashboard_pages(snapshots: DataFrame) -> DataFrame:
    """Build the store owner's dashboard pages: headline metrics and top-N tables with data bars."""
    query_columns = {
        "Query": "r.query",
        "Page": "r.page",
        **_RANKING_COLUMNS,
        "Click rate": f"{format_fixed('r.ctr_pct')} || '%'",
    }
    blocks = [
        steps("Judgement, main risk and next step", "briefing_lines"),
        cards("Headlines", "cards", display_name_expr("r.metric"), "r.text"),
        _metric_cards(
            "Visits and orders",
            {
                "Sessions": count("sessions"),
                "Average order value": money("aov"),
                "Rows in the order listing": count("order_rows"),
            },
        ),
        _ad_metric_cards(),
        table(
            "Best earning channels",
            "top_channels",
            {
                "Channel": "r.channel",
                **_SALES_COLUMNS,
                "Conversion rate": f"{format_fixed('r.conversion_rate_pct')} || '%'",
                "Sessions": count("r.sessions"),
            },
            bar="r.share_of_leader",
        ),
        table(
            "Most expensive ad groups",
            "top_ad_spend",
            {
                "Diagnosis": display_name_expr("r.diagnosis"),
                "ROAS": format_fixed("r.roas"),
                **_AD_GROUP_COLUMNS,
            },
            bar="r.share_of_leader",
        ),
        _low_cart_pages_table(
            "weak_pages", "r.dashboard_label", bar="r.share_of_leader"
        ),
        table(
            "Close to the first results",
            _filter_by_opportunity_type("top_seo_queries", NEAR_TOP),
            query_columns,
        ),
        table(
            "Often seen, rarely clicked",
            _filter_by_opportunity_type("top_seo_queries", LOW_CTR),
            query_columns,
        ),
        _DATA_WINDOW_TABLE,
    ]
    return page(snapshots, "dashboard", "dashboard", _ALL_DATES_SUBTITLE, blocks)


def _format_area_value(value: str) -> str:
    return f"if(r.area = 'traffic', {count(value)} || ' sessions', {money(value)})"


def _metric_cards(title: str, metrics: dict[str, str]) -> str:
    metric_structs = (
        record({"name": quote(name), "value": value}) for name, value in metrics.items()
    )
    return cards(title, f"array({', '.join(metric_structs)})", "r.name", "r.value")


def _ad_metric_cards() -> str:
    return _metric_cards(
        "Ad results",
        {
            "Spend": money("ad_spend"),
            "Conversions": format_fixed("ad_conversions"),
            "Conversion value": money("ad_value"),
            "ROAS": format_fixed("roas"),
            "Cost per conversion": money("if(ad_conversions = 0, NULL, cpa)"),
        },
    )


def _low_cart_pages_table(records: str, label: str, bar: str | None = None) -> str:
    columns = {
        "Page": label,
        "Ad cost": money("r.ad_cost"),
        **_CART_COLUMNS,
        **_SALES_COLUMNS,
    }
    return table(
        "Busy pages with few carts",
        records,
        columns | {"Traffic": count("r.traffic")},
        bar,
    )


def _format_stage_count(week: str) -> str:
    conversions = format_template(
        " ({} conversions)", format_fixed(f"r.{week}_conversions")
    )
    return f"{count(f'r.{week}_value')} || coalesce({conversions}, '')"


def _filter_by_opportunity_type(records: str, opportunity_type: str) -> str:
    return f"filter({records}, found -> found.opportunity_type = {quote(opportunity_type)})"
