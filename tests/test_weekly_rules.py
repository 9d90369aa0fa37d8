"""Tests for weekly statuses and rankings, hand-calculated for ties, nulls and boundary values."""

from datetime import date

import pytest

from tests.support import (
    assert_values,
    make_core_feed_rows,
    days,
    merge_feeds,
    records,
    write_feeds,
)
from tillwise.plans.growth.queries import portfolio_benchmarks
from tillwise.plans.search.queries import keyword_rank_changes
from tillwise.plans.weekly import queries

TWO_WEEKS = days("2025-09-17", 14)
LAST_WEEK, THIS_WEEK = TWO_WEEKS[6], TWO_WEEKS[7]
NAN = float("nan")

# Previous and current week per store: (revenue, orders, sessions, spend, conversion value, clicks).
WEEKLY_METRICS_BY_STORE = {
    1: [(1000, 10, 100, 50, 100, 10), (990, 10, 100, 50, 75, 10)],
    2: [(1000, 10, 200, 1000, 0, 0), (1000, 10, 199, 1001, 0, 0)],
    3: [(1000, 10, 100, 0, 0, 10), (1005, 15, 50, 20, 10, 11)],
    4: [(-100, 0, 10, 10, 0, 0), (-200, 0, 9, 0, 0, 0)],
}


def make_week_feeds(
    store_id, day, revenue, orders, sessions, spend, conversion_value, clicks
):
    keys = {"store_id": store_id, "report_date": day}
    return {
        "store_daily": [{**keys, "total_sales": revenue, "orders": orders}],
        "channel_traffic": [
            {**keys, "report_date": f"{day:%Y%m%d}", "sessions": str(sessions)}
        ],
        "ad_group_days": [
            {**keys, "cost": spend, "conversion_value": conversion_value}
        ],
        "organic_search": [{**keys, "clicks": clicks, "impressions": 1000}],
    }


@pytest.fixture(scope="module")
def four_stores(tmp_path_factory):
    metric_feeds = [
        make_week_feeds(store_id, day, *metrics)
        for store_id, weekly_metrics in WEEKLY_METRICS_BY_STORE.items()
        for day, metrics in zip((LAST_WEEK, THIS_WEEK), weekly_metrics)
    ]
    feeds = merge_feeds(
        *metric_feeds,
        *(
            make_core_feed_rows(TWO_WEEKS, store_id)
            for store_id in WEEKLY_METRICS_BY_STORE
        ),
    )
    return write_feeds(tmp_path_factory.mktemp("stores"), **feeds)


def write_aligned_store(source_dir, **feeds):
    """Write one store's feeds, padded so that its reporting weeks align across feeds.

    The padding rows have no dimension or measure values.
    """
    return write_feeds(source_dir, **merge_feeds(make_core_feed_rows(TWO_WEEKS), feeds))


def test_headline_kpis(spark, four_stores):
    assert_values(
        queries.headline_kpis(spark, four_stores).filter("store_id IN (1, 3)"),
        "store_id ord metric current_value previous_value delta kind",
        [
            (1, 1, "revenue", 990, 1000, -0.01, "relative"),
            (1, 2, "orders", 10, 10, 0, "relative"),
            (1, 3, "conversion_rate", 0.1, 0.1, 0, "points"),
            (1, 4, "site_roi", 19.8, 20, -0.01, "relative"),
            (1, 5, "roas", 1.5, 2, -0.25, "relative"),
            (3, 1, "revenue", 1005, 1000, 0.005, "relative"),
            (3, 2, "orders", 15, 10, 0.5, "relative"),
            (3, 3, "conversion_rate", 0.3, 0.1, 20, "points"),
            (3, 4, "site_roi", 50.25, 0, None, "from_zero"),
            (3, 5, "roas", 0.5, 0, None, "from_zero"),
        ],
    )


def test_conclusions_apply_flat_threshold_to_statuses_but_not_findings(
    spark, four_stores
):
    expected_by_store = {
        1: ("traffic_not_converting", "pressured flat pressured watch"),
        2: ("growth_with_higher_spend", "flat pressured flat pressured"),
        3: ("growth_with_higher_spend", "improved pressured pressured watch"),
        4: ("review_trend", "pressured pressured flat watch"),
    }
    areas = dict(enumerate(["business", "traffic", "aov", "ads"], 1))
    assert_values(
        queries.operator_conclusions(spark, four_stores),
        "store_id ord area status finding",
        [
            (
                store_id,
                ordinal,
                areas[ordinal],
                status,
                finding if ordinal == 1 else None,
            )
            for store_id, (finding, statuses) in expected_by_store.items()
            for ordinal, status in enumerate(statuses.split(), 1)
        ],
    )


def test_alerts_exclude_flat_metrics_and_treat_higher_spend_as_unfavorable(
    spark, four_stores
):
    assert_values(
        queries.anomaly_alerts(spark, four_stores),
        "store_id ord metric status current_value previous_value delta",
        [
            (1, 1, "revenue", "pressured", 990, 1000, -0.01),
            (1, 2, "aov", "pressured", 99, 100, -0.01),
            (3, 1, "revenue", "improved", 1005, 1000, 0.005),
            (3, 2, "aov", "pressured", 67, 100, -0.33),
            (3, 3, "ad_spend", "pressured", 20, 0, None),
            (3, 4, "seo_ctr", "improved", 0.011, 0.01, 0.1),
            (4, 1, "revenue", "pressured", -200, -100, -1),
            (4, 2, "ad_spend", "improved", 0, 10, -1),
        ],
    )


def test_benchmarks_assign_same_rank_to_tied_stores(spark, four_stores):
    assert_values(
        portfolio_benchmarks(spark, four_stores).filter("metric = 'roas'"),
        "store_id store_value median_value store_count store_rank percentile",
        [
            (1, 1.5, 0.25, 4, 1, 1),
            (2, 0, 0.25, 4, 3, 0),
            (3, 0.5, 0.25, 4, 2, 2 / 3),
            (4, 0, 0.25, 4, 3, 0),
        ],
    )


def test_top_ad_groups_sort_by_cost_then_lowest_roas_then_name(spark, tmp_path):
    ad_groups = [
        ("a", "x", 60, 30, 2, 1),
        ("a", "x", 40, 20, 2, 2),
        ("z", "x", 100, 10, None, 3),
    ]
    ad_groups += [(name, "x", 5) for name in (None, "b", "B", "c", "d")]
    ad_groups += [("b", None, 5), ("a", "ninth", 4)]
    columns = (
        "campaign_name ad_group_name cost conversion_value conversions ad_group_id"
    )
    rows = records(columns, ad_groups, report_date=THIS_WEEK)
    rows += records(columns, [("old", "x", 999)], report_date=LAST_WEEK)
    tied_groups = [
        ("B", "x"),
        ("b", "x"),
        ("b", None),
        ("c", "x"),
        ("d", "x"),
        (None, "x"),
    ]
    assert_values(
        queries.weekly_top_ad_groups(
            spark, write_aligned_store(tmp_path, ad_group_days=rows)
        ),
        "ord campaign_name ad_group_name cost roas cpa",
        [(1, "z", "x", 100, 0.1, None), (2, "a", "x", 100, 0.5, 25)]
        + [(rank, *group, 5, 0, None) for rank, group in enumerate(tied_groups, 3)],
    )


def test_daily_spend_covers_exactly_the_current_week(spark, tmp_path):
    costs = [(LAST_WEEK, 99), (THIS_WEEK, 2), (THIS_WEEK, 2), (TWO_WEEKS[-1], 3)]
    rows = records("report_date cost", [*costs, (date(2025, 10, 1), 99)])
    assert_values(
        queries.daily_ad_spend(
            spark, write_aligned_store(tmp_path, ad_group_days=rows)
        ),
        "ord report_date weekday cost week_cost",
        zip(
            range(1, 8),
            TWO_WEEKS[7:],
            [2, 3, 4, 5, 6, 0, 1],
            [4, 0, 0, 0, 0, 0, 3],
            [7] * 7,
        ),
    )


def test_channel_changes(spark, tmp_path):
    sessions_by_channel = {
        "a": (200, 201),
        "b": (1000, 996),
        None: (0, 201),
        "c": (9, 3),
        "gone": (7, 0),
    }
    sessions_by_channel |= {"d": (2, 2), "e": (2, 2), "f": (0, 0), "ninth": (5, 0)}
    rows = [
        {
            "channel": channel,
            "report_date": f"{day:%Y%m%d}",
            "sessions": f"{sessions}.0",
        }
        for channel, weekly_sessions in sessions_by_channel.items()
        for day, sessions in zip((LAST_WEEK, THIS_WEEK), weekly_sessions)
    ]
    assert_values(
        queries.channel_change(
            spark, write_aligned_store(tmp_path, channel_traffic=rows)
        ),
        "ord channel current_sessions delta tone",
        [
            (1, "b", 996, -0.004, "flat"),
            (2, "a", 201, 0.005, "up"),
            (3, None, 201, None, "up"),
            (4, "c", 3, -2 / 3, "down"),
            (5, "d", 2, 0, "flat"),
            (6, "e", 2, 0, "flat"),
            (7, "f", 0, 0, "flat"),
            (8, "gone", 0, -1, "down"),
        ],
    )


def test_low_ctr_queries_use_summed_clicks_and_impressions(spark, tmp_path):
    query_stats = [
        ("pooled", 1, 1),
        ("pooled", 99, 0),
        ("at the rate", 100, 2),
        ("too rare", 49, 0),
    ]
    query_stats += [(query, 50, None) for query in (None, *"abcdefg")]
    rows = records(
        "query impressions clicks", query_stats, report_date=THIS_WEEK, page="p" * 69
    )
    assert_values(
        queries.weekly_low_ctr_queries(
            spark, write_aligned_store(tmp_path, organic_search=rows)
        ),
        "ord query impressions ctr page_label",
        [(1, "pooled", 100, 0.01, "p" * 65 + "...")]
        + [
            (rank, query, 50, 0, "p" * 65 + "...")
            for rank, query in enumerate("abcdefg", 2)
        ],
    )


def test_rank_opportunities_use_inclusive_bounds_and_skip_missing_positions(
    spark, tmp_path
):
    query_stats = [
        ("a", 9, 20.0),
        ("b", 9, 4.0),
        ("high", 99, 3.9),
        ("low", 99, 20.1),
        ("no", 99, NAN),
    ]
    query_stats += [
        ("mean", 90, 6.0),
        ("mean", 1, 2.0),
        ("mean", 0, NAN),
        ("mean", 0, None),
    ]
    query_stats += [(query, 1, 10.0) for query in "cdefgh"]
    rows = records("query impressions position", query_stats, report_date=THIS_WEEK)
    assert_values(
        queries.weekly_rank_opportunities(
            spark, write_aligned_store(tmp_path, organic_search=rows)
        ),
        "ord query position",
        [(1, "mean", 4), (2, "b", 4), (3, "a", 20)]
        + [(rank, query, 10) for rank, query in enumerate("cdefg", 4)],
    )


def test_intent_clusters_weight_queries_equally(spark, tmp_path):
    query_stats = [
        ("acme tent", 90, 9, 1.0),
        ("acme tent", 5, 0, 3.0),
        ("ACME", 5, 1, 10.0),
    ]
    query_stats += [("tent", 100, 1, None), ("jobs", 3, 0, 7.0), ("stove", 200, 0, 5.0)]
    intent_terms = dict(
        brand_terms=["Acme"], category_a_terms=["tent"], category_b_terms=["stove"]
    )
    source = write_aligned_store(
        tmp_path,
        organic_search=records(
            "query impressions clicks position", query_stats, report_date=THIS_WEEK
        ),
        stores=[{**intent_terms, "low_relevance_terms": ["job"]}],
    )
    assert_values(
        queries.seo_intent_clusters(spark, source),
        "ord intent impressions ctr position action",
        [
            (1, "category_b", 200, 0, 5, "build_content"),
            (2, "brand", 100, 0.1, 6, "defend_brand"),
            (3, "category_a", 100, 0.01, None, "build_content"),
            (4, "low_relevance", 3, 0, 7, "screen_relevance"),
            (5, "generic", 0, 0, None, "screen_relevance"),
        ],
    )


def test_rank_changes(spark, tmp_path):
    query_stats = [
        ("up", LAST_WEEK, 9.0, 1),
        ("up", THIS_WEEK, 3.0, 2),
        ("up", THIS_WEEK, 5.0, 2),
    ]
    query_stats += [
        ("new", THIS_WEEK, 2.0),
        ("lost", TWO_WEEKS[0], 2.0),
        ("older", date(2025, 9, 16)),
    ]
    query_stats += [("unranked", LAST_WEEK, NAN), ("unranked", THIS_WEEK, 1.0)]
    source = write_aligned_store(
        tmp_path,
        organic_search=records("query report_date position clicks", query_stats),
    )
    assert_values(
        keyword_rank_changes(spark, source),
        "query status current_clicks previous_clicks current_position positions_gained",
        [
            ("up", "kept", 4, 1, 4, 5),
            ("new", "new", 0, 0, 2, None),
            ("lost", "lost", 0, 0, None, None),
            ("unranked", "kept", 0, 0, 1, None),
        ],
    )


def test_task_targets_take_baselines_from_source_rows(spark, tmp_path):
    ad_groups = [("c", "pays", 200, 4, 600), ("c", "wastes", 90, 0.5, 45)]
    columns = "campaign_name ad_group_name cost conversions conversion_value"
    source = write_aligned_store(
        tmp_path,
        ad_group_days=records(columns, ad_groups, report_date=THIS_WEEK),
        organic_search=[
            dict(report_date=THIS_WEEK, impressions=40, clicks=2, position=7.5)
        ],
        landing_traffic=[
            dict(landing_page="/products/a", sessions=50, ecommerce_purchases=3)
        ],
        funnel_events=[
            dict(landing_page="/products/a", event_name="add_to_cart", event_count=10)
        ],
    )
    targets_df = queries.task_targets(spark, source).filter("done_when <> ''")
    assert_values(
        targets_df,
        "ord task target detail metric baseline direction review_after_days",
        [
            (1, "reduce", "c", "wastes", "cpa", 180, "down", 3),
            (1, "reduce", "c", "wastes", "roas", 0.5, "up", 3),
            (
                2,
                "improve_product",
                "/products/a",
                None,
                "add_to_cart_rate",
                0.2,
                "up",
                None,
            ),
            (2, "improve_product", "/products/a", None, "orders", 3, "up", None),
            (3, "screen_relevance", "generic", None, "ctr", 0.05, "up", None),
            (3, "screen_relevance", "generic", None, "position", 7.5, "down", None),
            (4, "add_funnel_dates", None, None, "dated_funnel", None, "up", None),
        ],
    )
