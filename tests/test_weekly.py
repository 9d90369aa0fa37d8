"""Tests for the weekly report, using hand-calculated expected values for a few stores."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    column,
    make_core_feed_rows,
    days,
    merge_feeds,
    write_feeds,
)
from tillwise.plans.weekly.jobs import CoverageError, weekly_report
from tillwise.plans.weekly.queries import executive_summary, kpi_display
from tillwise.sources.releases import Release

RUN_DATE = date(2026, 7, 14)
TWO_WEEKS = days("2026-06-30", 14)
DATED, UNDATED, STALE, NO_VISITS, TOO_YOUNG = range(1, 6)


def store(store_id, events, previous_sessions="80"):
    previous_date = TWO_WEEKS[0]
    current_date = TWO_WEEKS[-1]
    feeds = {
        "channel_traffic": [
            {"report_date": "20260630", "sessions": previous_sessions},
            {"report_date": "20260713", "sessions": "100.0"},
        ],
        "store_daily": [
            {"report_date": previous_date, "orders": 1, "total_sales": 100},
            {"report_date": current_date, "orders": 2, "total_sales": 300},
        ],
        "ad_group_days": [
            {"report_date": previous_date, "clicks": 10},
            {"report_date": current_date, "clicks": 25, "cost": 100},
            {"report_date": current_date, "conversions": 1, "conversion_value": 120},
        ],
        "organic_search": [
            {
                "report_date": current_date,
                "clicks": 12,
                "impressions": 600,
                "position": 8.0,
            }
        ],
        "landing_traffic": [{"sessions": 400}],
        "funnel_events": [
            {"report_date": day, "event_name": name, "event_count": count}
            for day, name, count in events
        ],
    }
    store_feeds = {
        name: [{**row, "store_id": store_id} for row in rows]
        for name, rows in feeds.items()
    }
    return merge_feeds(make_core_feed_rows(TWO_WEEKS, store_id), store_feeds)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    events = [
        ("20260701", "add_to_cart", 4),
        ("20260702", "begin_checkout", 2),
        ("20260708", "add_to_cart", 10),
        ("20260709", "begin_checkout", 5),
    ]
    feeds = merge_feeds(
        store(DATED, events),
        store(UNDATED, [(None, "add_to_cart", 20)]),
        store(STALE, [("20200101", "add_to_cart", 20)]),
        store(NO_VISITS, events, previous_sessions="0"),
        make_core_feed_rows(TWO_WEEKS[1:], TOO_YOUNG),
    )
    return write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)


@pytest.fixture(scope="module")
def release(spark, source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("reports"))
    weekly_report(spark, source, output, RUN_DATE)
    return Release(spark, output)


@pytest.fixture(scope="module")
def reports(release):
    files = Path(release.paths("weekly_reports")[0]).glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(documents) == 4
    return {document["store_id"]: document for document in documents}


def fields(section, *names):
    return [tuple(row[name] for name in names) for row in section]


def test_report_includes_week_ranges_and_metrics(reports):
    report = reports[DATED]
    assert (report["previous_start"], report["previous_end"]) == (
        "2026-06-30",
        "2026-07-06",
    )
    assert (report["current_start"], report["current_end"]) == (
        "2026-07-07",
        "2026-07-13",
    )
    expected = {
        "site_roi": 3.0,
        "conversion_rate": 0.02,
        "aov": 150,
        "roas": 1.2,
        "cpa": 100,
    }
    expected |= {"seo_ctr": 0.02, "seo_position": 8}
    assert {name: report["current_week"][name] for name in expected} == expected
    assert report["previous_week"]["site_roi"] == 0
    assert fields(report["source_coverage"], "covered_days") == [(14,)] * 4
    assert report["weekly_low_ctr_queries"] == []
    assert [row["ord"] for row in report["kpi_comparison"]] == list(range(1, 12))


def test_dated_events_are_compared_week_over_week(reports):
    report = reports[DATED]
    assert fields(
        report["funnel_health"], "stage", "current_value", "previous_value", "rate"
    ) == [
        ("sessions", 100, 80, None),
        ("add_to_cart", 10, 4, 0.1),
        ("begin_checkout", 5, 2, 0.5),
        ("orders", 2, 1, 0.02),
        ("ad_clicks", 25, 10, 0.04),
    ]
    assert ("dated_funnel", "pass") in fields(
        report["data_health"], "check_name", "status"
    )
    assert fields(report["next_actions"], "owner") == [("ads",), ("site",), ("seo",)]


def test_undated_events_produce_fallback_stage_and_follow_up_task(reports):
    report = reports[UNDATED]
    stages = fields(
        report["funnel_health"], "stage", "current_value", "previous_value", "rate"
    )
    assert len(stages) == 4 and stages[1] == ("landing_add_to_cart", 20, None, 0.05)
    assert ("dated_funnel", "needs_fix") in fields(
        report["data_health"], "check_name", "status"
    )
    assert report["next_actions"][-1]["task"] == "add_funnel_dates"


def test_stale_events_count_as_dated(reports):
    stages = fields(reports[STALE]["funnel_health"], "stage", "current_value")
    assert stages[1:3] == [("add_to_cart", 0), ("begin_checkout", 0)]


@pytest.mark.parametrize(
    ("store_id", "expected"),
    [(DATED, [100, 25, 75, 100, 0, 300]), (NO_VISITS, [100, 0, 200, 100, -100, 300])],
)
def test_revenue_bridge_reconciles_previous_and_current_week(
    reports, store_id, expected
):
    assert [
        row["amount"] for row in reports[store_id]["revenue_bridge"]
    ] == pytest.approx(expected)


def test_store_with_insufficient_history_gets_coverage_gaps_instead_of_report(
    release, reports
):
    assert TOO_YOUNG not in reports
    gaps_df = release.read("coverage_gaps")
    assert column(gaps_df, "store_id") == [TOO_YOUNG] * 4
    assert column(gaps_df, "missing_date") == [TWO_WEEKS[0]] * 4


def test_require_all_fails_on_coverage_gap_without_publishing(spark, source, tmp_path):
    with pytest.raises(CoverageError, match="2026-06-30"):
        weekly_report(spark, source, str(tmp_path), RUN_DATE, require_all=True)
    assert not Release(spark, str(tmp_path)).tables


def test_kpis_are_formatted_for_display(spark, source):
    rows = kpi_display(spark, source, RUN_DATE).filter(f"store_id = {DATED}").collect()
    formatted = {row.metric: row[3:] for row in rows}
    assert formatted["revenue"] == ("$300.00", "$100.00", "+200.0%")
    assert formatted["conversion_rate"] == ("2.00%", "1.25%", "+0.75 pp")
    assert formatted["cpa"] == ("$100.00", "n/a", "from 0 to 100")
    assert formatted["seo_clicks"] == ("12", "0", "from 0 to 12")


def test_summary_lines_include_formatted_metrics(reports):
    sales, ads, search, task = reports[DATED]["summary_lines"]
    assert all(
        value in sales for value in ("$300.00", "+200.0%", "2 orders", "2.00%", "+0.75")
    )
    assert all(value in ads for value in ("$100.00", "$120.00", "1.20"))
    assert all(value in search for value in ("600", "12", "2.00%", "+2.00 pp"))
    assert "increase" in task


def test_summary_matches_reference_sql_on_edge_cases(spark, odd_source):
    summary_df = executive_summary(spark, odd_source)
    rows = summary_df.collect()
    assert all(len(row.summary_lines) == 4 and all(row.summary_lines) for row in rows)
    metrics_df = spark.createDataFrame(rows, summary_df.schema).drop("summary_lines")
    assert_matches_sql(metrics_df, odd_source, "summary_figures")
