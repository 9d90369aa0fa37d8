"""Tests for the published JSON documents and the pages rendered from them."""

import json
import re
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    assert_values,
    run_reference_sql,
    column,
    days,
    make_feed_df,
    records,
    write_feeds,
)
from tillwise.operators.ads import build_ads_mart
from tillwise.plans.overview.jobs import diagnosis_report
from tillwise.plans.rendering import dashboard_manifest, render_store_reports
from tillwise.reports.documents import build_documents
from tillwise.rules import Rules
from tillwise.sources.releases import Release, publish_tables
from tillwise.sources.schemas import MARTS

ALLOWED_TAGS = {
    "html",
    "head",
    "meta",
    "title",
    "style",
    "body",
    "h1",
    "h2",
    "p",
    "section",
    "div",
}
ALLOWED_TAGS |= {
    "table",
    "thead",
    "tbody",
    "tr",
    "th",
    "td",
    "dl",
    "dt",
    "dd",
    "ol",
    "li",
}


class Page(HTMLParser):
    def __init__(self, content):
        super().__init__()
        self.opened = Counter()
        self.closed = Counter()
        self.texts = []
        self.feed(content)

    def handle_starttag(self, tag, attrs):
        self.opened[tag] += 1

    def handle_endtag(self, tag):
        self.closed[tag] += 1

    def handle_data(self, data):
        self.texts.append(data)


@pytest.fixture(scope="module")
def release(spark, odd_source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("reports") / "with a space")
    render_store_reports(spark, odd_source, output)
    return Release(spark, output)


@pytest.fixture(scope="module")
def files(release):
    pages_dir = Path(release.paths("pages")[0])
    paths = (path for path in pages_dir.rglob("*") if path.is_file())
    return {
        str(path.relative_to(pages_dir)): path.read_bytes().decode() for path in paths
    }


def documents(release, table_name):
    part_files = Path(release.paths(table_name)[0]).glob("*.json")
    lines = (line for path in part_files for line in path.read_bytes().splitlines())
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def test_writes_expected_files_for_every_store(release, files, odd_source):
    aligned_store_ids = [
        row[0] for row in run_reference_sql(odd_source, "aligned_period")[1]
    ]
    stores_by_report = {
        "weekly": aligned_store_ids,
        "diagnosis": range(1, 10),
        "dashboard": range(1, 10),
    }
    assert files.keys() == {
        f"{store_id}/{report}.{extension}"
        for report, store_ids in stores_by_report.items()
        for store_id in store_ids
        for extension in ("md", "html", *["json"] * (report == "weekly"))
    }
    pages = {
        name: content for name, content in files.items() if not name.endswith(".json")
    }
    assert (
        dict(release.read("rendered_files").select("file_name", "content").collect())
        == pages
    )
    for report in documents(release, "weekly_reports"):
        assert json.loads(files[f"{report['store_id']}/weekly.json"]) == report


def test_data_values_are_escaped_in_html(files):
    for page in (
        Page(content) for name, content in files.items() if name.endswith(".html")
    ):
        assert page.opened.keys() <= ALLOWED_TAGS
        assert page.opened - page.closed == {"meta": 2}
    texts = Page(files["1/diagnosis.html"]).texts
    assert {"Shop <1> & Co.: diagnosis", "|<b>&"} <= set(texts)


def test_data_values_are_escaped_in_markdown_tables(files):
    for content in (content for name, content in files.items() if name.endswith(".md")):
        unescaped = re.sub(r"\\.", "", content)
        assert "<" not in unescaped
        for table in (
            block for block in unescaped.split("\n\n") if block.startswith("|")
        ):
            assert len({line.count("|") for line in table.splitlines()}) == 1


def test_rates_are_formatted_as_percentages(release, files):
    report = next(
        doc for doc in documents(release, "weekly_reports") if doc["store_id"] == 1
    )
    rate = report["current_week"]["seo_ctr"]
    assert f"| Search click rate | {rate * 100:.2f}% |" in files["1/weekly.md"]


def test_weekly_page_includes_metrics_targets_and_completion_criteria(files):
    page = files["1/weekly.md"]
    assert "| Area | Status | This week | Last week | Advice |" in page
    assert "| Figure | This week | Last week | Change | Status | Advice |" in page
    assert re.search(
        r"ROAS up from [\d.]+ \| The budget action .* after 3 days\. \|", page
    )
    assert re.search(r"4\. The first task is to [a-z]+ .*ad group", page)


def test_pages_include_date_range_caveats_thresholds_and_currency(spark, tmp_path):
    search_rows = [
        dict(report_date=day, query="tent", position=5.0)
        for day in days("2025-08-01", 3)
    ]
    source = write_feeds(
        tmp_path,
        stores=[dict(currency="EUR")],
        store_daily=[dict(orders=2, total_sales=1234.5)],
        organic_search=search_rows,
    )
    rendered_df = render_store_reports(spark, source, rules=Rules(high_spend_floor=75))
    pages = dict(rendered_df.select("file_name", "content").collect())
    assert len(pages) == 4
    for page in pages.values():
        assert "Data from 2025-08-01 to 2025-08-03." in page
        assert "There are no paid search terms" in page
        assert "EUR 1,234.50" in page and "$" not in page
    diagnosis = pages["1/diagnosis.md"]
    dashboard = pages["1/dashboard.md"]
    assert "## Keywords to advertise\n\n1. There are no paid search terms" in diagnosis
    assert "Test ads" not in diagnosis and "costs at least EUR 75.00" in diagnosis
    assert (
        "2. No large risk stands out" in dashboard and "start with tent." in dashboard
    )


def test_diagnosis_contains_slices_in_sorted_order(release, odd_source):
    actual_keys = []
    for document in documents(release, "diagnoses"):
        for mart in MARTS:
            sort_keys = [
                (document["store_id"], row["section"], row["ord"])
                for row in document[mart]
            ]
            assert sort_keys == sorted(sort_keys)
            actual_keys += sort_keys
    # Store 10 has feeds but is not in the stores table, so it gets no diagnosis.
    _, slices = run_reference_sql(odd_source, "diagnostic_slices")
    assert_same_rows(actual_keys, [row[:3] for row in slices if row[0] != 10])


def test_store_without_data_has_zero_filled_snapshot(release, odd_source):
    snapshot = next(
        doc for doc in documents(release, "dashboards") if doc["store_id"] == 9
    )
    assert [card["text"] for card in snapshot["cards"]] == [
        "$0.00",
        "0",
        "0.00%",
        "0.00",
    ]
    assert (snapshot["currency"], snapshot["top_channels"]) == (None, [])
    _, orders = run_reference_sql(odd_source, "order_listing")
    assert_same_rows(release.read("order_listing").collect(), orders)


def test_manifest_binds_every_widget_to_snapshot_dataset(spark, tmp_path):
    traffic = records(
        "landing_page sessions", [("/a?<b>", 400), ("/c", 100), ("/quiet", 9)]
    )
    source = write_feeds(
        tmp_path / "in", stores=[{}, {"store_id": 2}], landing_traffic=traffic
    )
    widgets_df = dashboard_manifest(spark, source, f"{tmp_path}/out")
    assert_values(
        widgets_df.filter("kind = 'chart'"),
        "store_id widget ord label figure bar_pct",
        [(1, "weak_pages", 1, "/a?<b>", 400, 100), (1, "weak_pages", 2, "/c", 100, 25)],
    )

    release = Release(spark, f"{tmp_path}/out")
    manifest_docs = documents(release, "dashboard_manifests")
    assert sorted(document["store_id"] for document in manifest_docs) == [1, 2]
    for manifest, snapshot in (
        (doc["manifest"], doc["snapshot"]) for doc in manifest_docs
    ):
        widgets, sources = manifest["widgets"], manifest["sources"]
        assert [widget["kind"] for widget in widgets] == ["card"] * 4 + [
            "chart"
        ] * 3 + ["table"] * 2
        assert {
            name for source in sources for name in source["datasets"]
        } == snapshot.keys()
        for widget in widgets:
            field_names = {field["field"] for field in widget["fields"]}
            assert all(field_names <= row.keys() for row in snapshot[widget["dataset"]])
        formats = {
            field["field"]: field["format"]
            for card in widgets[:4]
            for field in card["fields"]
        }
        assert formats == {
            **dict.fromkeys(["revenue", "aov", "ads_spend"], "currency"),
            **dict.fromkeys(["orders", "sessions", "ads_roas"], "number"),
            "store_cvr": "percent",
        }
    page = Path(release.paths("pages")[0], "1/dashboard.html").read_text()
    assert re.findall(r'<div style="width:([\d.]+)%', page) == ["100.0", "25.0"]


def test_non_finite_doubles_become_null(spark):
    rows = [(1, 10, float("inf")), (1, 9, float("nan")), (1, 2, 0.1), (2, 1, 5.0)]
    section_df = spark.createDataFrame(rows, "store_id bigint, ord int, rate double")
    document = build_documents(
        section_df.filter("ord = 9").drop("ord"), {"rates": section_df}
    ).collect()
    assert document == [(1, None, [(2, 0.1), (9, None), (10, None)])]


def test_diagnosis_reads_published_marts_and_treats_missing_marts_as_empty(
    spark, tmp_path, caplog
):
    mart_df = build_ads_mart(
        make_feed_df(spark, "ad_group_days", [{"cost": 60}, {"ad_group_id": 2}])
    )
    marts_path = publish_tables(
        spark, f"{tmp_path}/marts", {"ads_diagnosis": mart_df}, "csv"
    ).location
    source = write_feeds(tmp_path / "in", stores=[{"store_id": 1}, {"store_id": 2}])
    result_df = diagnosis_report(spark, source, marts=marts_path)
    priorities = column(result_df, "priorities", "store_id")
    assert priorities == [["high_spend_low_conversion"], ["collect_data"]]
    assert list(map(len, column(result_df, "empty_marts", "store_id"))) == [3, 4]
    assert len(caplog.records) == 3
