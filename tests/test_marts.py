"""Tests for mart business rules at their thresholds, with hand-computed expected results."""

import pytest

from tests.support import column, make_feed_df, make_feed_dfs
from tillwise import Rules
from tillwise.operators import ads, keywords, pages, search, traffic


def test_store_totals_use_highest_priority_sales_feed_even_if_zero(spark):
    feeds = make_feed_dfs(
        spark,
        store_daily=[{"store_id": 1, "orders": 0, "total_sales": 0}],
        connector_orders=[
            {"store_id": store_id, "orders": 1, "total_sales": 20}
            for store_id in (1, 2)
        ],
        store_orders=[
            {"store_id": store_id, "total_price": 7} for store_id in (1, 2, 3, 3)
        ],
    )
    assert sorted(traffic.store_totals(feeds).collect()) == [
        (1, 0, 0),
        (2, 1, 20),
        (3, 2, 14),
    ]


def test_null_channel_is_grouped_separately_from_not_set_label(spark):
    rows = [
        {"channel": None, "sessions": "1"},
        {"channel": "(not set)", "sessions": "2.0"},
    ]
    mart_df = traffic.channel_mart(make_feed_dfs(spark, channel_traffic=rows))
    assert column(mart_df, "channel") == ["(not set)"] * 2
    assert column(mart_df, "sessions") == [1, 2]


def test_page_diagnosis_uses_paid_clicks_and_falls_back_to_sessions(spark):
    cases = {
        "/a": (100, 0, 1),
        "/b": (100, 0, 2),
        "/c": (5, 1000, 0),
        "/d": (0, 100, 0),
    }
    cart_adds = {url: cart_count for url, (_, _, cart_count) in cases.items()} | {
        "/ads-only": 50
    }
    clicks = {url: click_count for url, (click_count, _, _) in cases.items()} | {
        "/ads-only": 100
    }
    feeds = make_feed_dfs(
        spark,
        landing_traffic=[
            {"landing_page": url, "sessions": n} for url, (_, n, _) in cases.items()
        ],
        ad_pages=[{"landing_page_url": url, "clicks": n} for url, n in clicks.items()],
        funnel_events=[
            {"landing_page": url, "event_name": "add_to_cart", "event_count": n}
            for url, n in {**cart_adds, "/events-only": 9}.items()
        ],
    )
    mart_df = pages.build_landing_mart(feeds)
    assert column(mart_df, "landing_page_url") == ["/a", "/ads-only", "/b", "/c", "/d"]
    assert column(mart_df.filter("diagnosis <> ''"), "landing_page_url") == [
        "/a",
        "/ads-only",
        "/d",
    ]


def test_page_action_uses_first_matching_rule(spark):
    orders = {
        "/products/dead": 0,
        "/Collections/products": 1,
        "/PRODUCTS/x": 2,
        "/": 3,
        "/faq": 4,
    }
    feeds = make_feed_dfs(
        spark,
        stores=[{"site_base_url": "https://S.example"}],
        landing_traffic=[
            {"landing_page": url, "sessions": 10, "ecommerce_purchases": n}
            for url, n in orders.items()
        ],
    )
    actions_df = pages.page_actions(pages.build_landing_mart(feeds), feeds["stores"])
    assert column(actions_df, "action", "ord") == [
        "fix_first_screen",
        "improve_collection",
        "improve_product",
        "clarify_home",
        "check_intent",
    ]


def ad_groups(spark, *groups, store_id=1):
    measures = ("cost", "conversions", "conversion_value")
    rows = [
        {"store_id": store_id, "ad_group_id": index, "ad_group_name": f"{index:03}"}
        | dict(zip(measures, group))
        for index, group in enumerate(groups)
    ]
    return make_feed_df(spark, "ad_group_days", rows)


@pytest.mark.parametrize(
    ("costs", "expected"), [((10, 60, 100, 200), 80), ((1, 2, 3), 50)]
)
def test_high_spend_threshold_is_max_of_median_and_floor(spark, costs, expected):
    groups_df = ads.aggregate_ads(ad_groups(spark, *zip(costs)), ads.AD_GROUP_COLUMNS)
    assert (
        ads.compute_spend_thresholds(groups_df, ads.AD_GROUP_COLUMNS).first().threshold
        == expected
    )


def test_ad_group_diagnosis_at_threshold_boundaries(spark):
    ads_df = ad_groups(
        spark, (100, 0.5, 300), (100, 1, 99), (100, 1, 100), (99.999999, 0, 0)
    )
    expected = ["high_spend_low_conversion", "high_spend_low_roas", "", ""]
    assert column(ads.build_ads_mart(ads_df), "diagnosis", "ad_group_id") == expected
    assert set(
        column(ads.build_ads_mart(ads_df, Rules(high_spend_floor=101)), "diagnosis")
    ) == {""}


@pytest.mark.parametrize(
    ("wasted", "expected"),
    [
        (100, [80, 44, 108, 108, 10]),
        (275, [220, 50, 122.5, 122.5, 10]),
        (1000, [800, 50, 125, 125, 10]),
    ],
)
def test_budget_above_group_cap_is_reallocated_to_other_groups(spark, wasted, expected):
    ads_df = ad_groups(
        spark, (wasted, 0, 0), (40, 1, 100), (100, 1, 200), (100, 1, 200), (10, 0, 0)
    )
    budgets_df = ads.reallocate_budget(
        ads.aggregate_ads(ads_df, ads.AD_GROUP_NAME_COLUMNS)
    )
    assert column(budgets_df, "new_budget", "ad_group_name") == pytest.approx(expected)


def test_query_matches_all_three_opportunity_types_unless_advertised(spark):
    row = {"query": " Sink", "impressions": 500, "ctr": 0.01, "position": 4.0}
    organic_df = make_feed_df(spark, "organic_search", [row, {**row, "store_id": 2}])
    terms_df = make_feed_df(
        spark, "ad_terms", [{"store_id": 2, "search_term": "SINK\u00a0"}]
    )
    mart_df = search.build_search_mart(organic_df, terms_df)
    common_types = ["high_impression_low_ctr", "rank_4_20"]
    assert column(mart_df.filter("store_id = 1"), "opportunity_type") == [
        *common_types,
        "seo_keyword_for_ads",
    ]
    assert column(mart_df.filter("store_id = 2"), "opportunity_type") == common_types


def test_computes_simple_pooled_and_weighted_means(spark):
    rows = [
        {"clicks": 1, "impressions": 10, "ctr": 0.1, "position": 8.0},
        {"clicks": 0, "impressions": 990, "ctr": 0.0, "position": float("nan")},
    ]
    means = keywords.aggregate_organic_search(
        make_feed_df(spark, "organic_search", rows)
    ).first()
    assert (means.mean_ctr, means.pooled_ctr) == (0.05, 0.001)
    assert (means.mean_position, means.weighted_position, means.known_position) == (
        4,
        0.08,
        8,
    )
