"""Tests for parsing CSV exports stored as table rows and merging them into the feeds."""

import csv
import io
import os
import random
from datetime import UTC, date, datetime
from decimal import Decimal

from tests.support import (
    assert_values,
    make_feed_df,
    count_body_scans_and_shuffles,
    records,
    write_feeds,
)
from tillwise.operators.exports import parse_feed_exports, explode_exports
from tillwise.plans.feeds.jobs import import_csv_files, import_store_exports
from tillwise.sources.feeds import Feeds


def parse_export_bodies(spark, feed, *bodies):
    exports_df = make_feed_df(
        spark, "store_exports", [{"feed": feed, "body": body} for body in bodies]
    )
    return parse_feed_exports(explode_exports(exports_df), feed)


def test_parser_round_trips_csv_writer_output(spark):
    # Synthetic text covering every character with special meaning in CSV.
    rng = random.Random(0)
    tokens = [",", '"', "\\", "\n", "\r", "\r\n", "\n\n", " ", "é🎁", "null", "\ufeff"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(900)]
    rows = [
        *zip(texts[::3], texts[1::3], texts[2::3]),
        ('x"' * 100_000, "y" * 100_000, ""),
    ]

    def to_csv(**dialect):
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows([("device", "query", "page"), *rows])
        return buffer.getvalue()

    bodies = (
        to_csv(),
        "\ufeff" + to_csv(quoting=csv.QUOTE_ALL, lineterminator="\n")[:-1],
    )
    expected = [tuple(text or None for text in row) for row in rows] * 2
    assert_values(
        parse_export_bodies(spark, "organic_search", *bodies),
        "device query page",
        expected,
    )


def test_missing_or_unparseable_values_are_null(spark):
    lines = [
        "",
        "note,totalRevenue,date,sessions",
        "a,1.2345675,20250901,12.9,extra",
        "",
    ]
    lines += ['b,"1,204",2025-09-01, 1e1 ', "c,NaN", ","]
    assert_values(
        parse_export_bodies(
            spark, "channel_traffic", "\r\n".join(lines), None, "", "date\n"
        ),
        "report_date total_revenue sessions channel",
        [(date(2025, 9, 1), Decimal("1.234568"), 12, None), (None, None, 10, None)]
        + [(None, None, None, None)] * 2,
    )
    body = "date,campaign_id,clicks\n2025-09-01,9007199254740993,1e12"
    parsed_df = parse_export_bodies(spark, "ad_terms", body)
    assert_values(
        parsed_df,
        "report_date campaign_id clicks",
        [(date(2025, 9, 1), 2**53 + 1, None)],
    )
    body = "ctr,position\n0.12345678901,inf\n1e12,2.5d"
    expected = [(0.12345678901, None), (None, None)]
    assert_values(
        parse_export_bodies(spark, "organic_search", body), "ctr position", expected
    )


def test_imports_each_sample_record_exactly_once(spark, thirty_stores, written_plans):
    files = {
        file.file_id: file
        for file in Feeds(spark, thirty_stores)["store_exports"].collect()
    }
    expected = [
        (
            file.store_id,
            file.feed,
            row.get("query") or None,
            row.get("order_name") or None,
        )
        for file in files.values()
        if file.feed != "product_sales"
        for row in csv.DictReader(
            io.StringIO((file.body or "").lstrip("\ufeff"), newline="")
        )
    ]
    imported_df = import_store_exports(spark, thirty_stores)
    assert_values(imported_df, "store_id feed query order_name", expected)
    assert count_body_scans_and_shuffles(written_plans) == (2, 0)


def test_import_overwrites_only_the_exporting_stores_rows(spark, tmp_path, caplog):
    def run_import(folder, *files):
        rows = records("file_id store_id body", files, feed="store_daily")
        source = write_feeds(tmp_path / folder, store_exports=rows)
        return import_store_exports(spark, source, f"{tmp_path}/feeds")

    run_import(
        "first", *((store_id, store_id, "orders\n1") for store_id in (1, 2, 3, 4))
    )
    duplicated_files = [(5, 1, "orders\n7\n7"), (6, 1, "total_sales,orders\n,8")] * 2
    imported_df = run_import(
        "second", *duplicated_files, (7, 2, None), (8, 3, "orders\n"), (9, 4, " \n \n")
    )
    assert_values(imported_df, "store_id orders", [(1, 7), (1, 7), (1, 8)])
    stored_df = Feeds(spark, f"{tmp_path}/feeds")["store_daily"]
    assert_values(
        stored_df, "store_id orders", [(1, 7), (1, 7), (1, 8), (2, 1), (4, 1)]
    )
    assert (
        "2 exported files are empty" in caplog.text and "ad_terms from 4" in caplog.text
    )


def test_amount_near_limit_is_null_only_if_rounding_overflows(spark):
    max_amount = "999999999999.999999"
    body = (
        f"sessions,conversions,totalRevenue\n{max_amount}5,{max_amount}5,-{max_amount}4"
    )
    expected = [(999_999_999_999, None, -Decimal(max_amount))]
    parsed_df = parse_export_bodies(spark, "channel_traffic", body)
    assert_values(parsed_df, "sessions conversions total_revenue", expected)


def test_imported_order_uses_file_mtime_as_landed_at(spark, tmp_path):
    exported_at = datetime(2025, 9, 5, 12, tzinfo=UTC)
    (tmp_path / "orders.csv").write_text("order_id\na\n")
    os.utime(tmp_path / "orders.csv", (0, exported_at.timestamp()))
    import_csv_files(
        spark, str(tmp_path), f"{tmp_path}/feeds", 7, {"store_orders": "orders.csv"}
    )
    orders_df = Feeds(spark, f"{tmp_path}/feeds")["store_orders"]
    assert_values(orders_df, "store_id order_id landed_at", [(7, "a", exported_at)])
