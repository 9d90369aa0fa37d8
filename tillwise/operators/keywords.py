"""Query and keyword analysis: rank changes, averages, segments, overlap and cannibalization."""

from pyspark.sql import DataFrame

from tillwise.functions.daysets import day_bit, day_block
from tillwise.functions.numbers import (
    amount_total,
    snap_to_zero,
    nan_to_null,
    mean_skip_missing,
    ratio,
    ratio_or_null,
    total,
    weighted_sum,
)
from tillwise.functions.sql import first_matching_label, case_by_value
from tillwise.functions.text import keyword
from tillwise.functions.urls import strip_fragment
from tillwise.operators.periods import filter_both_periods
from tillwise.operators.relational import (
    STORE_KEY,
    to_agg_columns,
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.search import (
    NON_NULL_POSITION_AGGS,
    POOLED_CTR,
    QUERY_PAGE_KEYS,
    STORE_KEYWORD_KEYS,
    VOLUME_AGGS,
)
from tillwise.operators.skew import top_n_per_key

_POSITION_WEIGHT = {"position_weight": weighted_sum("position", "impressions")}


def compute_rank_changes(search: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare each query's volume and position between periods, flagging new and lost queries."""
    period_filters = {"current": "is_current", "previous": "NOT is_current"}
    queries = aggregate_by(
        filter_both_periods(search.filter("query IS NOT NULL"), periods, ["query"]),
        ["store_id", "query"],
        status=first_matching_label(
            {"new": "every(is_current)", "lost": "NOT any(is_current)"}, "kept"
        ),
        **{
            f"{period}_{measure}": total(measure, where=condition)
            for measure in ("clicks", "impressions")
            for period, condition in period_filters.items()
        },
        **{
            f"{period}_position": mean_skip_missing("position", condition)
            for period, condition in period_filters.items()
        },
    )
    return with_columns(
        queries,
        positions_gained=snap_to_zero("previous_position - current_position", 1e-6),
    )


def aggregate_organic_search(search: DataFrame) -> DataFrame:
    """Aggregate by query and page, with each variant of average CTR and average position."""
    aggs = {
        **VOLUME_AGGS,
        **_POSITION_WEIGHT,
        **NON_NULL_POSITION_AGGS,
        "ctr_sum": f"sum({nan_to_null('ctr')})",
        "row_count": "count(*)",
    }
    block_totals = aggregate_by(
        with_columns(search, block=day_block("report_date")),
        [*QUERY_PAGE_KEYS, "block"],
        **aggs,
        days=f"bit_count(bit_or({day_bit('report_date')}))",
    )
    return project(
        aggregate_by(
            block_totals,
            QUERY_PAGE_KEYS,
            **{name: total(name) for name in (*aggs, "days")},
        ),
        *QUERY_PAGE_KEYS,
        "clicks",
        "impressions",
        mean_ctr=ratio("ctr_sum", "row_count"),
        pooled_ctr=POOLED_CTR,
        mean_position=ratio("position_sum", "row_count"),
        weighted_position=ratio("position_weight", "impressions"),
        known_position=ratio_or_null("position_sum", "position_count"),
        active_days="days",
    )


def aggregate_search_segments(search: DataFrame) -> DataFrame:
    """Aggregate search by country and device, by each alone and overall, with exact query counts."""
    queries = aggregate_by(
        search,
        ["store_id", "country", "device", "query"],
        **VOLUME_AGGS,
        **_POSITION_WEIGHT,
    )
    levels = {
        "country_device": ["country", "device"],
        "country": ["country"],
        "device": ["device"],
        "store": [],
    }
    # Each query now has one row per country and device. Flagging its first row in each coarser
    # segment turns the distinct counts into plain counts, with one shuffle for all levels.
    first_row_flags = {
        "first_in_country_device": "true",
        "first_in_country": _is_first_occurrence_sql("country"),
        "first_in_device": _is_first_occurrence_sql("device"),
        "first_in_store": f"row_number() {_query_window_sql('country')} = 1",
    }
    level_expr = first_matching_label(
        {name: f"grouping_id() = {index}" for index, name in enumerate(levels)}
    )
    count_exprs = {name: f"count_if(is_named AND first_in_{name})" for name in levels}
    measures = {
        "segment_level": level_expr,
        **VOLUME_AGGS,
        "position": ratio("sum(position_weight)", "sum(impressions)"),
        "query_count": case_by_value(level_expr, count_exprs),
    }
    queries = with_columns(queries, is_named="query IS NOT NULL", **first_row_flags)
    grouping_sets = [[*STORE_KEY, *columns] for columns in levels.values()]
    return project(
        queries.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            *to_agg_columns(measures)
        ),
        "store_id",
        "segment_level",
        "country",
        "device",
        *VOLUME_AGGS,
        ctr=POOLED_CTR,
        position="position",
        query_count="query_count",
    )


def compute_paid_organic_overlap(
    search: DataFrame, search_terms: DataFrame
) -> DataFrame:
    """Classify each keyword's coverage as organic, paid or both, and report its ad cost."""
    organic_aggs = {
        "seo_impressions": total("impressions"),
        "seo_clicks": total("clicks"),
        **_POSITION_WEIGHT,
    }
    paid_aggs = {
        "ad_clicks": total("clicks"),
        "ad_cost": total("cost"),
        "ad_conversions": total("conversions"),
    }
    query_totals = union_by_name(
        aggregate_by(search, ["store_id", "query"], **organic_aggs),
        aggregate_by(
            search_terms.withColumnRenamed("search_term", "query"),
            ["store_id", "query"],
            **paid_aggs,
        ),
    )
    coverage_conditions = {
        "organic_only": "count(ad_clicks) = 0",
        "paid_only": "count(seo_clicks) = 0",
    }
    keyword_totals = aggregate_by(
        add_keyword(query_totals),
        STORE_KEYWORD_KEYS,
        coverage=first_matching_label(coverage_conditions, "both"),
        seo_impressions=total("seo_impressions"),
        seo_clicks=total("seo_clicks"),
        seo_position=ratio("sum(position_weight)", "sum(seo_impressions)"),
        ad_clicks=total("ad_clicks"),
        ad_cost=amount_total("ad_cost"),
        ad_conversions=amount_total("ad_conversions"),
    )
    return with_columns(
        keyword_totals, paid_click_share=ratio("ad_clicks", "ad_clicks + seo_clicks")
    )


def aggregate_keyword_pages(search: DataFrame) -> DataFrame:
    """Sum volume by keyword and page, ignoring URL fragments and rows missing either value."""
    query_pages = with_columns(
        aggregate_by(search, QUERY_PAGE_KEYS, **VOLUME_AGGS),
        page=strip_fragment("page"),
    )
    with_keyword = add_keyword(query_pages.filter("page <> ''"))
    return aggregate_by(with_keyword, [*STORE_KEYWORD_KEYS, "page"], **VOLUME_AGGS)


def find_keyword_cannibalization(search: DataFrame) -> DataFrame:
    """Find keywords with impressions on multiple pages of one store, with the top two pages."""
    pages = aggregate_keyword_pages(search).filter("impressions > 0")
    keyword_totals = aggregate_by(
        pages, STORE_KEYWORD_KEYS, page_count="count(*)", **VOLUME_AGGS
    )
    # Clicks never affect the order. Including them makes both join sides read the same columns, so
    # Spark scans and shuffles the feed only once.
    top_pages = top_n_per_key(
        pages, STORE_KEYWORD_KEYS, ["impressions DESC", "page", "clicks"], 2
    )
    window = "OVER (PARTITION BY store_id, keyword ORDER BY ord)"
    page_pairs = project(
        top_pages,
        *STORE_KEYWORD_KEYS,
        lead_page=f"lag(page) {window}",
        second_page="page",
        lead_seen=f"lag(impressions) {window}",
    ).filter("lead_page IS NOT NULL")
    cannibalized = keyword_totals.filter("page_count >= 2").join(
        page_pairs, STORE_KEYWORD_KEYS
    )
    return with_columns(
        cannibalized, lead_share=ratio("lead_seen", "impressions")
    ).drop("lead_seen")


def add_keyword(df: DataFrame, text_col: str = "query") -> DataFrame:
    """Derive ``keyword`` from a text column and drop the rows where it is null or empty."""
    return with_columns_no_pushdown(df, keyword=keyword(text_col)).filter(
        "keyword <> ''"
    )


def _is_first_occurrence_sql(column: str) -> str:
    window = _query_window_sql(column)
    return f"row_number() {window} = 1 OR NOT {column} <=> lag({column}) {window}"


def _query_window_sql(order_by: str) -> str:
    return f"OVER (PARTITION BY store_id, query ORDER BY {order_by})"
