"""Tests for auditing weekly report files that were corrupted after being written."""

import json
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import make_core_feed_rows, days, merge_feeds, write_feeds
from tillwise.plans.rendering import audit_weekly_reports
from tillwise.sources.releases import Release

JSON_CHECKS = {
    "aligned_days",
    "revenue",
    "orders",
    "ad_spend",
    "site_roi",
    "seo_clicks",
}
JSON_CHECKS |= {"add_to_cart", "begin_checkout"}
MARKDOWN_CHECKS = {"conversion_rate", "seo_ctr"}
OPEN_ENDED_WEEK = {"current_start": "2025-09-26", "current_end": "9999-12-31"}


def override_fields(**fields):
    return lambda text: json.dumps(json.loads(text) | fields, indent=2)


def override_metrics(**metrics):
    return lambda text: override_fields(
        current_week=json.loads(text)["current_week"] | metrics
    )(text)


# Synthetic corruption cases: store ID -> (file extension, corruption function, failed checks).
CORRUPTION_CASES = {
    1: ("html", lambda _: None, {"documents": 2}),
    2: ("md", lambda _: "", {"documents": 2, **dict.fromkeys(MARKDOWN_CHECKS)}),
    3: ("json", lambda text: text[:-20], dict.fromkeys(JSON_CHECKS)),
    4: (
        "json",
        override_metrics(ad_spend=21e6, orders="many"),
        {"ad_spend": 21e6, "orders": None},
    ),
    5: ("json", override_fields(**OPEN_ENDED_WEEK), {"aligned_days": 12}),
    6: (
        "json",
        override_fields(funnel_health=[]),
        {"add_to_cart": None, "begin_checkout": None},
    ),
    7: ("md", lambda text: text.replace("6.67%", "0.0667"), {"conversion_rate": None}),
    8: (
        "md",
        lambda text: text.replace("| 6.67%", "| 6.69%", 1),
        {"conversion_rate": 6.69},
    ),
    9: ("json", override_metrics(revenue=70.0000001), {}),
}
UNDATED_FUNNEL_STORE_ID = 10


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    store_ids = [*CORRUPTION_CASES, UNDATED_FUNNEL_STORE_ID]
    feeds = merge_feeds(
        *(
            make_core_feed_rows(days("2025-09-17", 15), store_id)
            for store_id in store_ids
        )
    )
    metrics_by_feed = {
        "channel_traffic": {"sessions": "30"},
        "store_daily": {"orders": 2, "total_sales": 10},
        "ad_group_days": {"cost": 3},
        "organic_search": {"clicks": 1, "impressions": 7},
    }
    for feed, metrics in metrics_by_feed.items():
        feeds[feed] = [row | metrics for row in feeds[feed]]
    cart_event = {
        "event_name": "add_to_cart",
        "event_count": 4,
        "report_date": "20250930",
    }
    feeds["funnel_events"] = [
        {"store_id": store_id, **cart_event} for store_id in CORRUPTION_CASES
    ]
    return write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)


@pytest.fixture(scope="module")
def written(spark, source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("reports"))
    audit_weekly_reports(spark, source, output)
    return Release(spark, output)


def get_failed_checks(release):
    failed_checks = defaultdict(dict)
    for row in release.read("failed_checks").collect():
        failed_checks[row.store_id][row.check_name] = row.reported
    return failed_checks


def read_report_files(directory):
    return {file: file.read_bytes() for file in Path(directory).rglob("weekly.*")}


def test_intact_reports_fail_only_for_undated_funnel(written):
    assert get_failed_checks(written) == {
        UNDATED_FUNNEL_STORE_ID: {"add_to_cart": None, "begin_checkout": None}
    }
    checks_df = written.read("report_audit").filter("store_id = 1 AND store_passed")
    assert dict(checks_df.select("check_name", "reported").collect()) == {
        "documents": 3,
        "aligned_days": 14,
        "revenue": 70,
        "orders": 14,
        "ad_spend": 21,
        "site_roi": 70 / 21,
        "seo_clicks": 7,
        "add_to_cart": 4,
        "begin_checkout": 0,
        "conversion_rate": 6.67,
        "seo_ctr": 14.29,
    }


def test_corruption_fails_only_affected_checks(spark, source, written, tmp_path):
    output = shutil.copytree(written.location, f"{tmp_path}/reports")
    pages_dir = Release(spark, output).paths("pages")[0]
    for store_id, (extension, corrupt, _) in CORRUPTION_CASES.items():
        file = Path(pages_dir, f"{store_id}/weekly.{extension}")
        if (text := corrupt(file.read_text())) is None:
            file.unlink()
        else:
            file.write_text(text)
    Path(pages_dir, "9/weekly.html").write_bytes(b"\xff no UTF-8")
    files_before_audit = read_report_files(pages_dir)

    result_df = audit_weekly_reports(spark, source, output, reports=output)
    expected = {
        store_id: failures
        for store_id, (*_, failures) in CORRUPTION_CASES.items()
        if failures
    }
    assert (
        get_failed_checks(Release(spark, output))
        == get_failed_checks(written) | expected
    )
    assert result_df.count() == 110 and result_df.filter("store_passed").count() == 11
    assert (
        read_report_files(Release(spark, output).paths("pages")[0])
        == files_before_audit
    )


def test_missing_reports_fail_every_check(spark, source, tmp_path):
    result_df = audit_weekly_reports(spark, source, reports=f"{tmp_path}/nowhere")
    assert result_df.filter("NOT passed").count() == 110
