"""All-time overview built from the four marts: totals, priorities and top rows."""

from pyspark.sql import DataFrame

from tillwise.functions.numbers import amount_total, cast_to_total, ratio, total
from tillwise.functions.sql import (
    all_matching_labels,
    first_matching_label,
    quote,
    quote_all,
    case_by_value,
)
from tillwise.operators.ads import (
    AD_GROUP_COLUMNS,
    AD_GROUP_NAME_COLUMNS,
    LOW_CONVERSION,
)
from tillwise.operators.pages import WEAK_PAGE
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.search import LOW_CTR, NEAR_TOP, OPPORTUNITIES
from tillwise.operators.skew import top_n_per_key
from tillwise.operators.traffic import ADS_SOURCE, ANALYTICS_SOURCE, SHOP_SOURCE
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Tables
from tillwise.sources.schemas import MARTS

# Finding types, highest priority first.
PRIORITIES = (LOW_CONVERSION, WEAK_PAGE, *OPPORTUNITIES)

# Per mart: the measures to sort by (all descending) and the columns that identify a row.
MART_SORT_COLUMNS = {
    "channel_performance": (["revenue", "sessions", "clicks"], ["channel", "source"]),
    "landing_page_performance": (
        ["ad_clicks", "sessions", "revenue"],
        ["landing_page_url"],
    ),
    "ads_diagnosis": (
        ["cost", "clicks"],
        [*AD_GROUP_NAME_COLUMNS, "campaign_id", "ad_group_id"],
    ),
    "search_opportunities": (["impressions", "clicks"], ["query", "page"]),
}

# Per mart: the expressions for a row's finding ('' for none) and its cost.
_FINDING_AND_COST_EXPRS = {
    "channel_performance": ("''", "cost"),
    "landing_page_performance": ("diagnosis", "ad_cost"),
    "ads_diagnosis": ("diagnosis", "cost"),
    "search_opportunities": ("opportunity_type", "cost"),
}

# Per mart with findings: the metric for a finding's impact and the columns identifying its subject.
_METRIC_AND_SUBJECT_COLUMNS = {
    "landing_page_performance": ("ad_cost", {"item": "landing_page_url"}),
    "ads_diagnosis": (
        "cost",
        {
            "campaign_id": "campaign_id",
            "ad_group_id": "ad_group_id",
            "item": "campaign_name",
            "detail": "ad_group_name",
        },
    ),
    "search_opportunities": ("impressions", {"item": "query", "detail": "page"}),
}


def build_overall_summary(channel_mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's totals. Sales come from the shop source, falling back to analytics."""
    is_shop, is_analytics, is_ads = (
        f"source = {quote(source)}"
        for source in (SHOP_SOURCE, ANALYTICS_SOURCE, ADS_SOURCE)
    )

    def sales_total_sql(measure: str) -> str:
        return f"coalesce(sum({measure}) FILTER (WHERE {is_shop}), {total(measure, is_analytics)})"

    # Union the store list with the mart so that stores without data still get a row of zeros.
    store_totals = aggregate_by(
        union_by_name(channel_mart, project(stores, "store_id", listed="true")),
        STORE_KEY,
        listed="any(listed)",
        revenue=cast_to_total(sales_total_sql("revenue")),
        orders=f"bigint({sales_total_sql('orders')})",
        sessions=total("sessions", is_analytics),
        ad_spend=amount_total("cost", is_ads),
        ad_conversions=amount_total("conversions", is_ads),
        ad_value=amount_total("revenue", is_ads),
    )
    return with_columns(
        store_totals.filter("listed").drop("listed"),
        conversion_rate=ratio("orders", "sessions"),
        aov=ratio("revenue", "orders"),
        roas=ratio("ad_value", "ad_spend"),
        cpa=ratio("ad_spend", "ad_conversions"),
    )


def compute_mart_status(marts: Tables, stores: DataFrame) -> DataFrame:
    """Return the row count, flagged row count, total cost and status for each store and mart."""
    mart_stats = aggregate_by(
        extract_findings(marts),
        ["store_id", "mart"],
        row_count="count(*)",
        flagged_rows="count_if(finding <> '')",
        cost=amount_total("cost"),
    )
    store_marts = project(
        stores, "store_id", mart=f"explode(array({quote_all(MARTS)}))"
    )
    return with_columns(
        store_marts.join(mart_stats, ["store_id", "mart"], "left"),
        **{
            name: f"coalesce({name}, 0)"
            for name in ("row_count", "flagged_rows", "cost")
        },
        status="if(row_count > 0, 'ready', 'empty')",
    )


def priorities(marts: Tables, stores: DataFrame) -> DataFrame:
    """Return each store's ``empty_marts`` and ``priorities`` (its findings in priority order)."""
    # Both collected sets stay small because their labels come from short fixed lists.
    store_labels = aggregate_by(
        extract_findings(marts).select("store_id", "mart", "finding").distinct(),
        STORE_KEY,
        marts="collect_set(mart)",
        findings="collect_set(finding)",
    )
    empty_conditions = {
        mart: f"array_contains(marts, {quote(mart)}) IS NOT TRUE" for mart in MARTS
    }
    findings_expr = all_matching_labels(
        {name: f"array_contains(findings, {quote(name)})" for name in PRIORITIES}
    )
    return project(
        join_on_store(stores.select(*STORE_KEY), store_labels),
        "store_id",
        empty_marts=all_matching_labels(empty_conditions),
        priorities=f"if(size({findings_expr}) > 0, {findings_expr}, array('collect_data'))",
    )


def get_top_mart_rows(
    marts: Tables, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return each mart's top rows for the diagnosis, with all columns plus ``section`` and ``ord``."""
    flagged_limit = rules.diagnosis_flagged_rows
    section_specs = {
        "channel_performance": ("'channels'", "true", rules.diagnosis_channel_rows),
        "landing_page_performance": (
            "diagnosis",
            f"diagnosis = {quote(WEAK_PAGE)}",
            flagged_limit,
        ),
        "ads_diagnosis": (
            "diagnosis",
            f"diagnosis = {quote(LOW_CONVERSION)}",
            flagged_limit,
        ),
        "search_opportunities": (
            "opportunity_type",
            "true",
            rules.diagnosis_keyword_rows,
        ),
    }
    top_rows = {}
    for mart, (section, condition, limit) in section_specs.items():
        measures, key_cols = MART_SORT_COLUMNS[mart]
        candidates = with_columns(marts[mart].filter(condition), section=section)
        order_by = [*(f"{measure} DESC" for measure in measures), *key_cols]
        top_rows[mart] = top_n_per_key(
            candidates, ["store_id", "section"], order_by, limit
        )
    return top_rows


def diagnostic_slices(marts: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Union the ``get_top_mart_rows`` results, keeping each row's labels and main measures."""
    slices = []
    for mart, top_rows in get_top_mart_rows(marts, rules).items():
        measures, key_cols = MART_SORT_COLUMNS[mart]
        slices.append(
            project(
                top_rows,
                "store_id",
                "section",
                "ord",
                item=key_cols[0],
                detail=key_cols[1] if len(key_cols) > 1 else "string(NULL)",
                first_measure=cast_to_total(measures[0]),
                second_measure=cast_to_total(measures[1]),
            )
        )
    return union_by_name(*slices)


def top_channels(channel_mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each store's top traffic channels by revenue."""
    channels = channel_mart.filter(f"source = {quote(ANALYTICS_SOURCE)}")
    order_by = ["revenue DESC", "sessions DESC", "channel", "orders DESC"]
    return project(
        top_n_per_key(channels, STORE_KEY, order_by, rules.dashboard_rows),
        "store_id",
        "ord",
        "channel",
        "sessions",
        orders="bigint(orders)",
        revenue="revenue",
        conversion_rate_pct=f"{ratio('orders', 'greatest(sessions, 0)')} * 100",
        share_of_leader=share_of_leader("sessions"),
    )


def top_ad_spend(ads_mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each store's top ad groups by cost."""
    order_by = ["cost DESC", "campaign_id", "ad_group_id", *AD_GROUP_NAME_COLUMNS]
    return project(
        top_n_per_key(ads_mart, STORE_KEY, order_by, rules.dashboard_rows),
        "store_id",
        "ord",
        *AD_GROUP_COLUMNS,
        "cost",
        "clicks",
        "conversion_value",
        "roas",
        diagnosis="if(diagnosis = '', 'ok', diagnosis)",
        share_of_leader=share_of_leader("cost"),
    )


def top_seo_queries(
    opportunities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's top low-CTR and near-top-ranking queries by impressions."""
    limits = {
        LOW_CTR: rules.dashboard_low_ctr_rows,
        NEAR_TOP: rules.dashboard_rank_rows,
    }
    position_tiebreaker = f"if(opportunity_type = {quote(NEAR_TOP)}, position, 0)"
    top_queries = top_n_per_key(
        opportunities.filter(f"opportunity_type IN ({quote_all(limits)})"),
        ["store_id", "opportunity_type"],
        ["impressions DESC", position_tiebreaker, "query", "page"],
        max(limits.values()),
    )
    limit_expr = case_by_value(
        "opportunity_type", {name: str(limit) for name, limit in limits.items()}
    )
    return project(
        top_queries.filter(f"ord <= {limit_expr}"),
        "store_id",
        "opportunity_type",
        "ord",
        "query",
        "page",
        "impressions",
        "clicks",
        ctr_pct="ctr * 100",
        position="position",
    )


def extract_findings(marts: Tables) -> DataFrame:
    """Return the ``mart``, ``finding`` and ``cost`` of every mart row; '' means no finding."""
    return union_by_name(
        *(
            project(
                marts[mart], "store_id", mart=quote(mart), finding=finding, cost=cost
            )
            for mart, (finding, cost) in _FINDING_AND_COST_EXPRS.items()
        )
    )


def diff_findings(old_marts: Tables, new_marts: Tables) -> DataFrame:
    """Compare the findings of two versions of the marts, labeling each as new, kept or gone."""
    finding_dfs = (
        project(
            marts[mart],
            "store_id",
            finding=_FINDING_AND_COST_EXPRS[mart][0],
            **subject_cols,
            **{f"{version}_figure": cast_to_total(metric)},
        )
        for version, marts in (("old", old_marts), ("new", new_marts))
        for mart, (metric, subject_cols) in _METRIC_AND_SUBJECT_COLUMNS.items()
    )
    status_conditions = {
        "new": "count(old_figure) = 0",
        "gone": "count(new_figure) = 0",
    }
    return aggregate_by(
        union_by_name(*finding_dfs).filter("finding <> ''"),
        ["store_id", "finding", "campaign_id", "ad_group_id", "item", "detail"],
        status=first_matching_label(status_conditions, "kept"),
        old_figure="max(old_figure)",
        new_figure="max(new_figure)",
    )


def share_of_leader(measure: str) -> str:
    """Return SQL for a row's bar length: ``measure`` as a percentage of the store's top-N maximum."""
    return f"100 * double({measure}) / greatest(max({measure}) OVER (PARTITION BY store_id), 1)"
