"""Tests for growth and keyword analyses, with hand-computed results for ties, nulls and boundaries."""

from datetime import date

from tests.support import (
    assert_values,
    make_core_feed_rows,
    days,
    merge_feeds,
    records,
    write_feeds,
)
from tillwise.plans.feeds.queries import feed_quality_audit
from tillwise.plans.growth import queries as growth
from tillwise.plans.search import queries as search

NAN = float("nan")


def write_steady_store(folder, dates):
    """Write feeds for a store with 2 orders and 10 sessions a day, and revenue of 1, 2, 3, ..."""
    sales_rows = [
        dict(report_date=day, orders=2, total_sales=n) for n, day in enumerate(dates, 1)
    ]
    traffic_rows = [dict(report_date=f"{day:%Y%m%d}", sessions="10") for day in dates]
    feeds = merge_feeds(
        make_core_feed_rows(dates),
        {"store_daily": sales_rows, "channel_traffic": traffic_rows},
    )
    return write_feeds(folder, **feeds)


def test_audit_counts_each_data_quality_issue(spark, tmp_path):
    day = date(2025, 9, 1)
    sales = [(day, 1, 5), (day, 1, 5), (day, 2, 5), (None, None, 5), (None, None, 5)]
    valid_fields = dict(report_date=day, clicks=1, impressions=1, ctr=1.0)
    source = write_feeds(
        tmp_path,
        store_daily=records("report_date orders total_sales", sales),
        organic_search=records(
            "query position", [("a", NAN), ("a", NAN), (None, 1.0)], **valid_fields
        ),
    )
    assert_values(
        feed_quality_audit(spark, source),
        "feed row_count undated_rows incomplete_rows repeated_rows repeated_keys",
        [("store_daily", 5, 2, 2, 2, 3), ("organic_search", 3, 0, 2, 1, 1)],
    )


def test_rolling_metrics_include_days_before_series_start_and_span_gaps(
    spark, tmp_path
):
    sales = [
        (date(2025, 6, 26), 9, 999),
        (date(2025, 6, 27), 1, 30),
        (date(2025, 7, 3), 2, None),
    ]
    source = write_feeds(
        tmp_path,
        store_daily=records("report_date orders total_sales", sales),
        channel_traffic=[dict(report_date="20250703", sessions="60")],
        ad_group_days=[dict(report_date=date(2025, 7, 2), cost=12), dict(store_id=2)],
    )
    metrics_df = growth.daily_growth_metrics(spark, source)
    assert_values(
        metrics_df.groupBy("store_id").count(), "store_id count", [(1, 90), (2, 90)]
    )
    assert_values(
        metrics_df.filter("store_id = 1 AND report_date <= '2025-07-04'"),
        "report_date feeds_present revenue ad_spend revenue_7d conversion_rate_7d site_roi_7d",
        [
            (date(2025, 7, 3), 2, 0, None, 30, 0.05, 2.5),
            (date(2025, 7, 4), 0, None, None, 0, 2 / 60, 0),
        ],
    )


def test_backfill_emits_one_row_per_complete_14_day_window(spark, tmp_path):
    source = write_steady_store(tmp_path, days("2025-09-16", 16))
    assert_values(
        growth.weekly_history_backfill(spark, source),
        "current_end revenue previous_revenue orders traffic_effect conversion_effect aov_effect",
        [
            (date(2025, 9, 29), 77, 28, 14, 0, 0, 49),
            (date(2025, 9, 30), 84, 35, 14, 0, 0, 49),
        ],
    )


def test_custom_period_comparison_requires_two_full_periods(spark, tmp_path):
    dates = days("2025-08-01", 56)
    assert growth.custom_period_comparison(
        spark, write_steady_store(tmp_path / "a", dates[1:])
    ).isEmpty()
    comparison_df = growth.custom_period_comparison(
        spark, write_steady_store(tmp_path / "b", dates)
    )
    assert_values(
        comparison_df.filter("current_end = '2025-09-25'"),
        "metric current_value previous_value delta",
        [
            ("revenue", 1190, 406, 784 / 406),
            ("orders", 56, 56, 0),
            ("sessions", 280, 280, 0),
            ("conversion_rate", 0.2, 0.2, 0),
            ("aov", 21.25, 7.25, 14 / 7.25),
            *((metric, 0, 0, 0) for metric in ("ad_spend", "roas", "seo_clicks")),
        ],
    )


def test_reconciliation_tolerates_gap_of_one(spark, tmp_path):
    dates = days("2025-09-01", 3)
    source = write_feeds(
        tmp_path,
        store_daily=[dict(report_date=day, total_sales=10) for day in [*dates, None]],
        store_orders=[
            dict(created_at=f"{day}T23:00:00-05:00", total_price=11) for day in dates
        ],
        channel_traffic=[
            dict(report_date=f"{day:%Y%m%d}", total_revenue="9") for day in dates
        ],
        ad_group_days=records("report_date conversion_value", zip(dates, [10, 8.5])),
    )
    assert_values(
        growth.revenue_reconciliation(spark, source),
        "report_date order_gap analytics_gap ad_gap status",
        zip(dates, [1] * 3, [-1] * 3, [0, -1.5, None], ["pass", "watch", "incomplete"]),
    )


def test_attribution_extracts_first_utm_source_and_referrer_host(spark, tmp_path):
    orders = [
        ("/a?x=1&utm_source=News&utm_source=other", "https://Mail.example:8080/in", 50),
        ("/b?utm_source=news#top", "http://mail.example?q", None),
        ("/c#?utm_source=hidden", "mail.example", 10),
        ("/d?my_utm_source=no&utm_source=", "https://", 20),
    ]
    rows = records("landing_site referring_site total_price", orders)
    assert_values(
        growth.order_attribution(spark, write_feeds(tmp_path, store_orders=rows)),
        "utm_source referrer_host orders revenue aov revenue_share",
        [("news", "mail.example", 2, 50, 25, 0.625), (None, None, 2, 30, 15, 0.375)],
    )


def test_spend_regression_requires_14_days_and_varying_spend(spark, tmp_path):
    series_by_store = {
        1: [(spend, 5 + 3 * spend) for spend in range(14)],
        2: [(4, revenue) for revenue in range(14)],
        3: [(spend, 7) for spend in range(14)],
        4: [(spend, spend) for spend in range(13)],
    }
    points = [
        (store_id, day, *point)
        for store_id, series in series_by_store.items()
        for day, point in zip(days("2025-09-01", 14), series)
    ]
    source = write_feeds(
        tmp_path,
        ad_group_days=records("store_id report_date cost", points),
        store_daily=records(
            "store_id report_date total_sales", [(*p[:2], p[3]) for p in points]
        ),
    )
    assert_values(
        growth.spend_response_fit(spark, source),
        "store_id slope intercept r_squared site_roi",
        [
            (1, 3, 5, 1, 343 / 91),
            (2, None, None, None, 91 / 56),
            (3, 0, 7, None, 98 / 91),
        ],
    )


def test_campaigns_use_latest_name_and_cost_shares_sum_to_one(spark, tmp_path):
    day1, day2 = days("2025-09-01", 2)
    rows = [
        (7, "old", day1, 1, 20, 2),
        (7, "new b", day2, 2, 20, 2),
        (7, "new a", day2, 2, 10),
    ]
    rows += [(7, "undated", None, 1), (5, None, day2, 1, 25), (3, None, day2, 1, 25)]
    rows += [(3, "only", None, 1)]
    columns = "campaign_id campaign_name report_date ad_group_id cost conversions"
    source = write_feeds(tmp_path, ad_group_days=records(columns, rows))
    assert_values(
        growth.campaign_efficiency(spark, source),
        "ord campaign_id campaign_name ad_groups cpa cost_share cumulative_share",
        [
            (1, 7, "new a", 2, 12.5, 0.5, 0.5),
            (2, 3, "only", 1, None, 0.25, 0.75),
            (3, 5, None, 1, None, 0.25, 1),
        ],
    )


def test_low_purchase_pages_require_min_sessions_and_rate_below_store_average(
    spark, tmp_path
):
    page_traffic = [
        ("/low", 100, 5),
        ("/level", 100, 25),
        ("/quiet", 99, 0),
        ("/high", 101, 70),
    ]
    rows = records("landing_page sessions ecommerce_purchases", page_traffic)
    assert_values(
        growth.low_purchase_pages(spark, write_feeds(tmp_path, landing_traffic=rows)),
        "landing_page_url conversion_rate store_rate missed_orders",
        [("/low", 0.05, 0.25, 20)],
    )


def test_cross_channel_feeds_join_on_url_without_query_string(spark, tmp_path):
    page_url = "https://s.example/a"
    source = write_feeds(
        tmp_path,
        stores=[dict(site_base_url="https://s.example/")],
        organic_search=[dict(page=f"{page_url}#top", impressions=70, clicks=7)],
        landing_traffic=records(
            "landing_page sessions", [("/a?x=1", 5), ("a", 1), ("/a/", 2)]
        ),
        ad_pages=[dict(landing_page_url=" /a?gclid=1", clicks=3, cost=8)],
        store_orders=records(
            "landing_site total_price", [(page_url, 20), ("/a", None), (None, 9)]
        ),
    )
    assert_values(
        growth.page_cross_channel(spark, source),
        "page_url seo_impressions sessions ad_clicks orders revenue page_roi",
        [
            (page_url, 70, 6, 3, 2, 20, 2.5),
            (f"{page_url}/", 0, 2, 0, 0, 0, 0),
            ("", 0, 0, 0, 1, 9, 0),
        ],
    )


def test_intent_uses_first_term_list_with_substring_match(spark, tmp_path):
    term_lists = dict(
        brand_terms=["ACME", "", None],
        category_a_terms=["cot"],
        category_b_terms=["a.b"],
    )
    expected = [
        ("\tAcme  Cot\xa0", "acme  cot", "brand"),
        ("cotton a.b", "cotton a.b", "category_a"),
        ("A.B", "a.b", "category_b"),
        ("axb", "axb", "generic"),
        (None, None, "generic"),
    ]
    source = write_feeds(
        tmp_path, stores=[term_lists], organic_search=records("query", expected * 2)
    )
    assert_values(
        search.classify_query_intent(spark, source), "query keyword intent", expected
    )


def test_term_is_wasteful_at_or_above_median_cost_with_under_one_conversion(
    spark, tmp_path
):
    terms = [("Tent", 1, 40, 0.5), ("Tent", 2, 40, 0.25), ("tent", 1, 79, 0)]
    terms += [("sold", 1, 500, 1), (None, 1, 81), ("cheap", 1, 1)]
    rows = records("search_term ad_group_id cost conversions", terms)
    assert_values(
        search.paid_term_efficiency(spark, write_feeds(tmp_path, ad_terms=rows)),
        "search_term keyword ad_groups cost wasteful",
        [
            ("Tent", "tent", 2, 80, True),
            ("tent", "tent", 1, 79, False),
            ("sold", "sold", 1, 500, False),
            (None, None, 1, 81, True),
            ("cheap", "cheap", 1, 1, False),
        ],
    )


def test_segments_distinguish_null_country_from_subtotal(spark, tmp_path):
    search_rows = [
        ("usa", "a", 30, 3, 2.0),
        ("usa", "b", 10, 1, 6.0),
        (None, "a", 40, 0, NAN),
    ]
    rows = records(
        "country query impressions clicks position", search_rows, device="MOBILE"
    )
    assert_values(
        search.search_segments(spark, write_feeds(tmp_path, organic_search=rows)),
        "segment_level country device impressions ctr position query_count",
        [
            ("country_device", "usa", "MOBILE", 40, 0.1, 3, 2),
            ("country_device", None, "MOBILE", 40, 0, 0, 1),
            ("country", "usa", None, 40, 0.1, 3, 2),
            ("country", None, None, 40, 0, 0, 1),
            ("device", None, "MOBILE", 80, 0.05, 1.5, 2),
            ("store", None, None, 80, 0.05, 1.5, 2),
        ],
    )


def test_paid_and_organic_keywords_join_case_insensitively(spark, tmp_path):
    search_rows = [
        ("Tent ", 3, 30, 2.0),
        ("tent", 0, 10, 6.0),
        ("stove",),
        (" ", 9),
        (None, 9),
    ]
    source = write_feeds(
        tmp_path,
        organic_search=records("query clicks impressions position", search_rows),
        ad_terms=records(
            "search_term clicks", [("\tTENT", 1), ("big  tent", 2), ("", 9)]
        ),
    )
    assert_values(
        search.keyword_paid_organic_overlap(spark, source),
        "keyword coverage seo_position paid_click_share",
        [
            ("tent", "both", 3, 0.25),
            ("stove", "organic_only", 0, 0),
            ("big  tent", "paid_only", 0, 1),
        ],
    )


def test_cannibalization_counts_only_pages_with_impressions(spark, tmp_path):
    search_rows = [
        ("Tent", "/b#x", 20),
        ("tent", "/b", 20),
        ("tent", "/a", 40),
        ("tent", "/c", 20),
    ]
    search_rows += [
        ("tent", None, 99),
        ("stove", "/a", 5),
        ("stove", "/b", 0),
        ("stove", "#x", 5),
    ]
    rows = records("query page impressions", search_rows)
    assert_values(
        search.keyword_cannibalization(
            spark, write_feeds(tmp_path, organic_search=rows)
        ),
        "keyword page_count impressions lead_page second_page lead_share",
        [("tent", 3, 100, "/a", "/b", 0.4)],
    )
