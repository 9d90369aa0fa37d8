"""End-to-end CLI tests, from importing a store's CSV exports to publishing results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.support import column
from tillwise.catalog import discover_jobs
from tillwise.cli import main
from tillwise.sources.feeds import Feeds


def run(capsys, *args):
    main(list(map(str, args)))
    return capsys.readouterr().out


def test_every_command_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--source" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["weekly_report", "--source", "feeds"],
        ["ads_diagnosis", "--source", "feeds", "--rules", "no_such_rule=1"],
        ["aligned_period", "--source", "feeds", "--run-date", "yesterday"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_imports_provider_csv_exports_and_builds_mart(spark, tmp_path, capsys):
    (tmp_path / "visits.csv").write_text(
        "landingPagePlusQueryString,sessions,ecommercePurchases,totalRevenue\n/a#x,40.0,2.0,9.5\n"
    )
    settings_csv = 'site_base_url,brand_terms\nhttps://s.example,"[""acme""]"\n'
    (tmp_path / "shop.csv").write_text(settings_csv)
    feeds_dir = tmp_path / "feeds"
    files = ["landing_traffic=visits.csv", "stores=shop.csv"]
    for store_id in (7, 8, 7):
        options = [
            "--source",
            tmp_path,
            "--output",
            feeds_dir,
            "--store-id",
            store_id,
            "--files",
            *files,
        ]
        run(capsys, "import_csv_files", *options)
    assert (
        column(Feeds(spark, str(feeds_dir))["stores"], "brand_terms") == [["acme"]] * 2
    )

    options = ["--output", tmp_path / "out", "--file-format", "csv"]
    options += ["--rules", "busy_page_traffic=40"]
    table_name, table_dir = run(
        capsys, "landing_page_performance", "--source", feeds_dir, *options
    ).split()
    parts = (part.read_text().splitlines() for part in Path(table_dir).glob("*.csv"))
    rows = [row for lines in parts for row in csv.DictReader(lines)]
    assert table_name == "landing_page_performance"
    assert sorted(row["store_id"] for row in rows) == ["7", "8"]
    actual = [rows[0][name] for name in ("landing_page_url", "orders", "diagnosis")]
    assert actual == ["https://s.example/a", "2", "high_click_low_add_to_cart"]


def test_job_applies_date_options(spark, three_stores, tmp_path, capsys):
    date_options = [
        "--run-date",
        "2025-08-10",
        "--lookback-days",
        2,
        "--start-date",
        "2025-07-01",
    ]
    run(
        capsys,
        "lookback_window",
        "--source",
        three_stores,
        "--output",
        tmp_path,
        *date_options
    )
    filtered_feeds = Feeds(spark, str(tmp_path))
    assert set(column(filtered_feeds["store_daily"], "report_date")) == {
        date(2025, 8, 8),
        date(2025, 8, 9),
    }
    assert set(column(filtered_feeds["channel_traffic"], "report_date")) == {
        "20250808",
        "20250809",
    }
    assert len(run(capsys, "tables", "--output", tmp_path).splitlines()) == 8


def test_query_without_output_option_prints_rows(spark, three_stores, capsys):
    assert "revenue" in run(capsys, "store_totals", "--source", three_stores)
