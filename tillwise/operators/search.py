"""Organic search transformations: the keyword mart, intent classification and weekly rankings."""

from pyspark.sql import DataFrame

from tillwise.functions.numbers import (
    cast_to_total,
    nan_to_null,
    mean_missing_as_zero,
    ratio,
    ratio_or_null,
    total,
    weighted_sum,
)
from tillwise.functions.sql import all_matching_labels, first_matching_label, quote
from tillwise.functions.text import keyword, truncate_label
from tillwise.operators.ads import aggregate_ads
from tillwise.operators.periods import filter_both_periods, filter_current_period
from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup, top_n_per_key
from tillwise.operators.traffic import ADS_SOURCE
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.schemas import MARTS
from tillwise.sources.scratch import materialize_if_large

# The keyword mart's source label for organic rows, and its opportunity types.
ORGANIC_SOURCE = "GSC"
LOW_CTR = "high_impression_low_ctr"
NEAR_TOP = "rank_4_20"
AD_OPPORTUNITY = "seo_keyword_for_ads"
CONTENT_OPPORTUNITY = "ads_keyword_for_seo"
OPPORTUNITIES = (LOW_CTR, NEAR_TOP, AD_OPPORTUNITY, CONTENT_OPPORTUNITY)

# Intents in match priority order; each has an ``<intent>_terms`` list per store.
INTENTS = ("brand", "category_a", "category_b", "low_relevance")
GENERIC = "generic"

QUERY_PAGE_KEYS = ["store_id", "query", "page"]
STORE_KEYWORD_KEYS = ["store_id", "keyword"]

# Measures shared by most aggregations of the search feed.
VOLUME_AGGS = {"impressions": total("impressions"), "clicks": total("clicks")}
POOLED_CTR = ratio("clicks", "impressions")
NON_NULL_POSITION_AGGS = {
    "position_sum": f"sum({nan_to_null('position')})",
    "position_count": f"count({nan_to_null('position')})",
}


def near_top_condition(rules: Rules) -> str:
    """Return a SQL predicate for a ``position`` close enough to the top to be worth optimizing."""
    return (
        f"position BETWEEN {rules.best_near_position} AND {rules.worst_near_position}"
    )


def ad_candidate_condition(rules: Rules) -> str:
    """Return a SQL predicate for queries that rank near the top but have no paid coverage."""
    return f"{near_top_condition(rules)} AND NOT paid_coverage"


def query_pages(search_df: DataFrame) -> DataFrame:
    """Aggregate by query and page over all dates, with unweighted mean CTR and position."""
    return aggregate_by(
        search_df,
        QUERY_PAGE_KEYS,
        **VOLUME_AGGS,
        ctr=mean_missing_as_zero("ctr"),
        position=mean_missing_as_zero("position"),
    )


def aggregate_paid_terms(terms_df: DataFrame) -> DataFrame:
    """Compute totals and efficiency ratios per raw paid search term over all dates."""
    return aggregate_ads(terms_df, ["search_term"])


def with_paid_coverage(
    query_pages_df: DataFrame, term_totals_df: DataFrame
) -> DataFrame:
    """Add each query's ``keyword`` and flag whether it matches one of the store's paid terms."""
    raw_terms_df = project(term_totals_df, "store_id", "search_term")
    paid_keywords_df = with_columns_no_pushdown(
        raw_terms_df, keyword=keyword("search_term")
    )
    joined_df = lookup(
        with_columns(query_pages_df, keyword=keyword("query")),
        aggregate_by(paid_keywords_df, STORE_KEYWORD_KEYS, paid_coverage="true"),
        STORE_KEYWORD_KEYS,
        spread_by=["page"],
        salts=2,
    )
    return with_columns(joined_df, paid_coverage="paid_coverage IS NOT NULL")


def organic_opportunity_conditions(rules: Rules) -> dict[str, str]:
    """Map each opportunity type that needs no ad data to its predicate on ``query_pages`` rows."""
    return {
        LOW_CTR: f"impressions >= {rules.high_impressions} AND ctr < {rules.low_ctr}",
        NEAR_TOP: near_top_condition(rules),
    }


def find_organic_opportunities(
    search_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per query, page and matching type in ``organic_opportunity_conditions``."""
    labels_expr = all_matching_labels(organic_opportunity_conditions(rules))
    return with_columns(
        query_pages(search_df), opportunity_type=f"explode({labels_expr})"
    )


def find_content_opportunities(
    term_totals_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``aggregate_paid_terms`` rows whose conversions or ROAS justify new content."""
    demand_condition = (
        f"conversions >= {rules.min_conversions} OR roas >= {rules.content_roas}"
    )
    return with_columns(
        term_totals_df.filter(demand_condition), keyword=keyword("search_term")
    )


def build_search_mart(
    search_df: DataFrame, terms_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the keyword mart with one row per opportunity; a query-page pair can have several."""
    term_totals_df = materialize_if_large(aggregate_paid_terms(terms_df))
    conditions = organic_opportunity_conditions(rules)
    candidates_df = query_pages(search_df).filter(" OR ".join(conditions.values()))
    conditions[AD_OPPORTUNITY] = ad_candidate_condition(rules)
    organic_df = with_columns(
        with_paid_coverage(candidates_df, term_totals_df),
        source=quote(ORGANIC_SOURCE),
        opportunity_type=f"explode({all_matching_labels(conditions)})",
        **dict.fromkeys(
            ("cost", "conversions", "conversion_value"), cast_to_total("0")
        ),
    )
    paid_df = with_columns(
        find_content_opportunities(term_totals_df, rules),
        source=quote(ADS_SOURCE),
        opportunity_type=quote(CONTENT_OPPORTUNITY),
        query="search_term",
        page="''",
        position="0D",
        paid_coverage="true",
    )
    return project(union_by_name(organic_df, paid_df), *MARTS["search_opportunities"])


def with_intent(queries_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add ``intent`` from the store's first term list that has a substring match in ``query``."""
    term_list_exprs = {
        intent: f"transform(filter({intent}_terms, term -> term <> ''), term -> lower(term))"
        for intent in INTENTS
    }
    joined_df = lookup(
        queries_df,
        project(stores_df, "store_id", **term_list_exprs),
        STORE_KEY,
        spread_by=["query"],
    )
    conditions = {
        intent: f"exists({intent}, term -> contains(lowered, term))"
        for intent in INTENTS
    }
    labelled_df = with_columns(
        with_columns(joined_df, lowered="lower(query)"),
        intent=first_matching_label(conditions, GENERIC),
    )
    return labelled_df.drop("lowered", *INTENTS)


def classify_queries(search_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return each store's distinct queries with their keyword and intent."""
    queries_df = project(search_df, "store_id", "query").distinct()
    return with_intent(with_columns(queries_df, keyword=keyword("query")), stores_df)


def aggregate_current_query_pages(
    search_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Aggregate the current period by query and page.

    Unlike in the mart, CTR is computed from the totals, and missing positions are ignored.
    """
    current_df = filter_current_period(search_df, periods_df, ["query", "page"])
    return with_weekly_rates(
        aggregate_by(
            current_df, QUERY_PAGE_KEYS, **VOLUME_AGGS, **NON_NULL_POSITION_AGGS
        )
    )


def aggregate_period_query_pages(
    search_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Aggregate the current period by query and page, and the previous period by store only."""
    both_periods_df = with_columns(
        filter_both_periods(search_df, periods_df, ["query", "page"]),
        query="if(is_current, query, NULL)",
        page="if(is_current, page, NULL)",
    )
    weighted_position_expr = weighted_sum("position", "impressions")
    return aggregate_by(
        both_periods_df,
        [*QUERY_PAGE_KEYS, "is_current"],
        **VOLUME_AGGS,
        **NON_NULL_POSITION_AGGS,
        position_weight=weighted_position_expr,
    )


def with_weekly_rates(totals_df: DataFrame) -> DataFrame:
    """Add CTR and mean position to a period's query-page totals."""
    return with_columns(
        totals_df,
        ctr=POOLED_CTR,
        position=ratio_or_null("position_sum", "position_count"),
    )


def low_ctr_queries(current_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top low-CTR rows of ``aggregate_current_query_pages`` by impressions."""
    low_ctr_condition = (
        f"impressions >= {rules.weekly_high_impressions} AND ctr < {rules.low_ctr}"
    )
    return _top_queries(
        current_df.filter(low_ctr_condition), ["impressions DESC"], rules
    )


def top_ranking_opportunities(
    current_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest-impression ``aggregate_current_query_pages`` rows in near-top positions."""
    return _top_queries(
        current_df.filter(near_top_condition(rules)),
        ["impressions DESC", "position"],
        rules,
    )


def aggregate_by_intent(current_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_current_query_pages`` by intent; mean position weights queries equally."""
    query_totals_df = aggregate_by(
        current_df,
        ["store_id", "query"],
        **VOLUME_AGGS,
        position=ratio_or_null("sum(position_sum)", "sum(position_count)"),
    )
    intent_totals_df = aggregate_by(
        with_intent(query_totals_df, stores_df),
        ["store_id", "intent"],
        **VOLUME_AGGS,
        position="avg(position)",
    )
    action_conditions = {
        "defend_brand": "intent = 'brand'",
        "build_content": "intent IN ('category_a', 'category_b')",
    }
    return project(
        top_n_per_key(
            intent_totals_df,
            STORE_KEY,
            ["impressions DESC", "intent"],
            len(INTENTS) + 1,
        ),
        "store_id",
        "ord",
        "intent",
        *VOLUME_AGGS,
        ctr=POOLED_CTR,
        position="position",
        action=first_matching_label(action_conditions, "screen_relevance"),
    )


def _top_queries(df: DataFrame, order_by: list[str], rules: Rules) -> DataFrame:
    return project(
        top_n_per_key(df, STORE_KEY, [*order_by, "query", "page"], rules.weekly_rows),
        "store_id",
        "ord",
        "query",
        "page",
        f"{truncate_label('page', rules.search_page_label)} AS page_label",
        *VOLUME_AGGS,
        "ctr",
        "position",
    )
