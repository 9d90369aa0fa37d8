"""Tests for all-time aggregates and rankings, hand-computed for ties, nulls and boundary values."""

from datetime import date

from tests.support import assert_values, column, records, write_feeds
from tillwise.plans.feeds.jobs import order_listing
from tillwise.plans.marts import queries as marts
from tillwise.plans.overview import queries as overview
from tillwise.plans.weekly.queries import weak_landing_pages

WEAK_PAGE = "high_click_low_add_to_cart"
WASTE = "high_spend_low_conversion"


def test_ad_ratios_and_totals(spark, tmp_path):
    columns = "ad_group_id impressions clicks cost conversions conversion_value"
    rows = records(
        columns, [(1, 150, 8, 10, 1, 45), (1, 50, 2, 10, 1.5, 5), (2, None, 0, 0, 0, 7)]
    )
    source = write_feeds(tmp_path, ad_group_days=rows)
    assert_values(
        marts.ads_diagnosis(spark, source),
        "ad_group_id ctr cvr roas cpa",
        [(1, 0.05, 0.25, 2.5, 8), (2, 0, 0, 0, 0)],
    )
    totals_df = marts.ad_totals(spark, source)
    assert_values(totals_df, "clicks cost conversions revenue", [(10, 20, 2.5, 57)])


def test_page_funnel_rates_use_ad_clicks_as_denominator_when_present(spark, tmp_path):
    traffic = [("/paid", 200, 4), ("/free", 50, 1)]
    events = [("/paid#top", "add_to_cart", 6), ("/paid", "add_to_cart", 4)]
    events += [("/paid", "begin_checkout", 5), ("/free", "add_to_cart", 5)]
    events += [
        ("/free", "Add_To_Cart", 99),
        ("/unseen", "begin_checkout", 3),
        ("/x", "view", 1),
    ]
    ads = [(" /paid ", 30, 2, 0.5, 9), ("/paid#a", 10, None, 1, 1), (None, 1, 1)]
    source = write_feeds(
        tmp_path,
        landing_traffic=records("landing_page sessions ecommerce_purchases", traffic),
        funnel_events=records("landing_page event_name event_count", events),
        ad_pages=records(
            "landing_page_url clicks cost conversions conversion_value", ads
        ),
    )
    assert_values(
        marts.landing_page_performance(spark, source),
        "landing_page_url conversion_rate add_to_cart_rate begin_checkout_rate",
        [("/paid", 0.02, 0.25, 0.125), ("/free", 0.02, 0.1, 0), ("", 0, 0, 0)],
    )
    assert_values(
        marts.funnel_pivot(spark, source),
        "landing_page_url add_to_cart begin_checkout cart_to_checkout_rate has_traffic",
        [
            ("/paid", 10, 5, 0.5, True),
            ("/free", 5, 0, 0, True),
            ("/unseen", 0, 3, 0, False),
        ],
    )
    assert_values(
        marts.ad_landing_rollup(spark, source),
        "landing_page_url ad_clicks ad_cost ad_conversions ad_conversion_value",
        [("/paid", 40, 2, 1.5, 10), ("", 1, 1, 0, 0)],
    )


def test_paid_term_qualifies_for_seo_at_one_conversion_or_roas_of_two(spark, tmp_path):
    terms = [(" Tent", 10, 0.5, 0), (" Tent", 10, 0.5, 0), ("tent", 10, 0.99, 19.99)]
    terms += [("pays", 10, 0, 20), ("free", 0, 0, 50)]
    rows = records("search_term cost conversions conversion_value", terms)
    assert_values(
        marts.paid_terms_for_seo(spark, write_feeds(tmp_path, ad_terms=rows)),
        "search_term keyword",
        [(" Tent", "tent"), ("pays", "pays")],
    )


def test_order_listing_preserves_all_rows_and_local_dates(spark, tmp_path):
    orders = [("2025-09-01T23:30:00-05:00", "#1", 5, "PAID")] * 2 + [
        ("2025-02-30T00:00:00Z",)
    ]
    rows = records("created_at order_name total_price financial_status", orders)
    assert_values(
        order_listing(spark, write_feeds(tmp_path, store_orders=rows)),
        "order_date order_name total_price financial_status",
        [(date(2025, 9, 1), "#1", 5, "PAID")] * 2 + [(None, None, None, None)],
    )


def test_weak_pages_are_ranked_by_cost_then_traffic_then_url(spark, tmp_path):
    long_url = "/" + "p" * 86
    ads = [
        ("/b", 100, 9),
        ("/c", 101, 9),
        ("/a", 100, 9),
        (long_url, 100, 10),
        ("/quiet", 99, 50),
    ]
    traffic = [(f"/{name}", 100) for name in "carts d e f g h".split()]
    source = write_feeds(
        tmp_path,
        ad_pages=records("landing_page_url clicks cost", ads),
        landing_traffic=records("landing_page sessions", traffic),
        funnel_events=[
            dict(landing_page="/carts", event_name="add_to_cart", event_count=2)
        ],
    )
    assert_values(
        weak_landing_pages(spark, source),
        "ord page_label dashboard_label",
        [(1, long_url[:83] + "...", long_url[:82] + "...")]
        + [(rank, f"/{name}", f"/{name}") for rank, name in enumerate("cabdefg", 2)],
    )


def test_channel_share_of_leader_is_computed_over_top_rows_only(spark, tmp_path):
    channels = [
        ("few", "10", "90", "5"),
        (None, "40", "90", "1"),
        ("ninth", "999", "0"),
    ]
    channels += [(name, "20", "5") for name in "fedcba"]
    rows = records("channel sessions total_revenue ecommerce_purchases", channels)
    assert_values(
        overview.top_channels(spark, write_feeds(tmp_path, channel_traffic=rows)),
        "ord channel conversion_rate_pct share_of_leader",
        [(1, "(not set)", 2.5, 100), (2, "few", 50, 25)]
        + [(rank, name, 0, 50) for rank, name in enumerate("abcdef", 3)],
    )


def test_top_ad_spend_diagnoses_over_all_groups_and_floors_share_denominator_at_one(
    spark, tmp_path
):
    costs = [60, 60, 60, 60, 70, 80, 80, 80, 200]
    rows = records("ad_group_id cost", enumerate(costs)) + [dict(store_id=2, cost=0.25)]
    assert_values(
        overview.top_ad_spend(spark, write_feeds(tmp_path, ad_group_days=rows)),
        "ord ad_group_id diagnosis share_of_leader",
        [(1, 8, WASTE, 100), (2, 5, WASTE, 40), (3, 6, WASTE, 40), (4, 7, WASTE, 40)]
        + [(5, 4, WASTE, 35), (6, 0, "ok", 30), (7, 1, "ok", 30), (8, 2, "ok", 30)]
        + [(1, None, "ok", 25)],
    )


def test_top_seo_queries_are_sorted_and_limited_per_opportunity_type(spark, tmp_path):
    queries = [(f"q{n:02}", 500, 0.019, 20.0 - n) for n in range(13)]
    queries += [
        ("mean", 900, 0.0, 1.0),
        ("mean", 1, 0.04, 1.0),
        ("rare", 499, 0.0, 1.0),
    ]
    queries += [("seen", 501, 0.01, 20.0)]
    rows = records("query impressions ctr position", queries)
    top_queries_df = overview.top_seo_queries(
        spark, write_feeds(tmp_path, organic_search=rows)
    )
    assert_values(
        top_queries_df,
        "opportunity_type ord query ctr_pct",
        [(kind, 1, "seen", 1) for kind in ("high_impression_low_ctr", "rank_4_20")]
        + [("high_impression_low_ctr", n + 2, f"q{n:02}", 1.9) for n in range(9)]
        + [("rank_4_20", n + 2, f"q{12 - n:02}", 1.9) for n in range(11)],
    )


def test_diagnostic_slices_are_sorted_and_limited_per_section(spark, tmp_path):
    def make_ranked_rows(count, *fixed_values):
        return [(f"n{n:02}", *fixed_values, count - n) for n in reversed(range(count))]

    channels = [
        (name, revenue, str(sessions))
        for name, revenue, sessions in make_ranked_rows(21, "5")
    ]
    source = write_feeds(
        tmp_path,
        channel_traffic=records("channel total_revenue sessions", channels),
        ad_group_days=records("campaign_name cost clicks", make_ranked_rows(11, 60))
        + [dict(campaign_name="low return", cost=99, conversions=1)],
        landing_traffic=records(
            "landing_page sessions total_revenue", make_ranked_rows(11, 100)
        ),
        ad_terms=records(
            "search_term conversions impressions clicks", make_ranked_rows(16, 1, 7)
        ),
    )
    limits = {"channels": 20, WASTE: 10, WEAK_PAGE: 10, "ads_keyword_for_seo": 15}
    assert_values(
        overview.diagnostic_slices(spark, source),
        "section ord item",
        [
            (section, n + 1, f"n{n:02}")
            for section, limit in limits.items()
            for n in range(limit)
        ],
    )


def test_caveats_count_findings_that_depend_on_empty_feeds(spark, tmp_path):
    queries = [("a", date(2025, 9, 3)), ("b", date(2025, 8, 1)), ("b", None)]
    source = write_feeds(
        tmp_path,
        stores=[{}],
        organic_search=records("query report_date", queries, position=5.0)
        + [dict(store_id=2)],
        channel_traffic=records("report_date", [("2025-09-01",), ("20250931",)]),
        store_orders=[dict(created_at="2025-07-04T23:00:00-05:00")],
        landing_traffic=[dict(sessions=100)],
    )
    caveats_df = overview.report_caveats(spark, source)
    empty_feeds = ("store_daily", "connector_orders", "ad_group_days", "ad_pages")
    assert_values(
        caveats_df.filter("(note IS NULL) = (caveat IS NULL)"),
        "feed first_date last_date caveat unsupported_findings",
        [
            ("organic_search", date(2025, 8, 1), date(2025, 9, 3), None, 0),
            ("store_orders", date(2025, 7, 4), date(2025, 7, 4), None, 0),
            ("channel_traffic", None, None, "undated", 0),
            ("landing_traffic", None, None, "undated", 0),
            ("ad_terms", None, None, "empty", 2),
            ("funnel_events", None, None, "empty", 1),
            *((feed, None, None, "empty", 0) for feed in empty_feeds),
        ],
    )


def test_owner_briefing_reports_first_matching_risk(spark, tmp_path):
    ad_groups = [(1, "a", 60), (2, "a", 60), *((3, f"g{n:02}", 60) for n in range(12))]
    source = write_feeds(
        tmp_path,
        stores=records("store_id currency", [(1,), (2, "EUR"), (3,), (4,), (5,)]),
        ad_group_days=records(
            "store_id ad_group_name cost", ad_groups, campaign_name="c"
        ),
        store_daily=records(
            "store_id orders total_sales", [(2, 1, 59), (3, 9, 720), (5, 0, 0)]
        ),
        channel_traffic=records("store_id sessions", [(2, "40"), (4, "1")]),
        organic_search=[dict(store_id=4, query="tent", page="/t", position=4.0)],
    )
    briefing_df = overview.owner_briefing(spark, source)
    assert_values(
        briefing_df,
        "store_id main_risk next_step finding_count target detail",
        [
            (1, "no_sales_data", WASTE, 1, "c", "a"),
            (2, "spend_above_revenue", WASTE, 1, "c", "a"),
            (3, WASTE, WASTE, 12, "c", "g00"),
            (4, "none", "rank_4_20", 1, "tent", "/t"),
            (5, "none", "collect_data", 0, None, None),
        ],
    )
    briefings = column(briefing_df, "briefing_lines", "store_id")
    assert all(len(lines) == 3 and all(lines) for lines in briefings)
    summary, risk, next_step = briefings[1]
    assert all(metric in summary for metric in ("40 sessions", "1 order", "2.50%"))
    assert "EUR 60.00" in risk and "EUR 59.00" in risk and "c / a" in next_step
