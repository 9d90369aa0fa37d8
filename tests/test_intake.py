"""Tests for validating and decoding API responses and merging them into stored tables."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_values,
    column,
    days,
    make_feed_df,
    make_feed_table,
    make_fetch_responses,
    count_body_scans_and_shuffles,
    records,
    response,
    write_feeds,
)
from tillwise.operators.acquisition import add_failure_reason
from tillwise.operators.decoding import decode
from tillwise.operators.refresh import get_latest_stored_orders
from tillwise.plans.intake import ingestion, merges
from tillwise.sources.feeds import Feeds
from tillwise.sources.releases import Release, publish_tables
from tillwise.sources.schemas import FEEDS
from tillwise.sources.stored_feeds import StoredFeed


def make_search_page(*dates, clicks=1):
    return {"rows": [{"keys": [str(day)], "clicks": clicks} for day in dates]}


def make_order_page(*orders):
    edges = [
        {
            "node": {
                "id": order_id,
                "name": order_id,
                "createdAt": f"{day}T10:00:00Z",
                "currentTotalPriceSet": {"shopMoney": {"amount": total}},
            }
        }
        for order_id, day, total in orders
    ]
    return {"data": {"orders": {"edges": edges}}}


def test_valid_body_is_a_single_json_object_without_errors(spark):
    # These bodies are synthetic; the malformed ones are intentional.
    valid = [
        "{}",
        ' {"rows": []}\n',
        '{"errors": []}',
        '{"errors": "[x]"}',
        '{"a":{"errors":[1]}}',
    ]
    malformed = [
        None,
        "",
        "null",
        "5",
        '""',
        "[]",
        "[{}]",
        "<html>",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        '{}],"x":[1',
        '{"a":{"b":1}',
        '{"rows":[{"a":"',
    ]
    valid += ['{"errors":"[1]"}', '{"errors":{"count":[1]}}']
    malformed += ['{},{"errors":"end"}]}', '{},{"errors":"0"}]}']
    expected = {
        **dict.fromkeys(['{"errors":[null]}', '{"errors":[[]]}'], "provider_error"),
        **dict.fromkeys(valid),
        **dict.fromkeys(malformed, "broken_body"),
        '{"data": {}, "errors": [{"message": "throttled"}]}': "provider_error",
    }
    rows = [response(0, "store_orders", body) for body in expected]
    validated_df = add_failure_reason(make_feed_df(spark, "api_responses", rows))
    assert dict(validated_df.select("body", "problem").collect()) == expected


def test_every_truncated_body_is_malformed(spark):
    body = '{"rows":[{"keys":["a\\"]},{"],"clicks":1},{"keys":[]}],"x":{"y":[{}]}}'
    rows = [response(0, "organic_search", body[:length]) for length in range(len(body))]
    validated_df = add_failure_reason(make_feed_df(spark, "api_responses", rows))
    assert set(column(validated_df, "problem")) == {"broken_body"}


def test_record_with_schema_mismatch_does_not_affect_rest_of_page(spark):
    raw_records = [
        {"clicks": 1},
        7,
        None,
        {"keys": "abc", "clicks": 2},
        [],
        {"clicks": 3},
    ]
    page_df = make_feed_df(
        spark, "api_responses", [response(1, "organic_search", {"rows": raw_records})]
    )
    decoded_df = decode(page_df, "organic_search", carry=["record_no"])
    assert column(decoded_df, "clicks", "record_no") == [1, 0, 0, 2, 0, 3]


def test_acquisition_gate_publishes_blocking_feeds_per_store(
    spark, odd_source, tmp_path
):
    ingestion.acquisition_gate(spark, odd_source, str(tmp_path))
    blocked_df = Release(spark, str(tmp_path)).read("blocked_stores")
    fetched_df = blocked_df.filter("store_id <> 9").select("store_id", "feed", "status")
    assert sorted(fetched_df.collect()) == [
        (4, "funnel_events", "failed"),
        (6, "store_orders", "failed"),
        (8, "ad_group_days", "failed"),
        (11, "organic_search", "failed"),
        (11, "store_orders", "missing"),
    ]
    assert column(blocked_df.filter("store_id = 9"), "status") == ["missing"] * 6


def test_repair_plan_assigns_reason_and_action_to_each_failure(spark, tmp_path):
    # Synthetic responses: (HTTP status, body, attempt, expected reason, expected action).
    cases = [
        (None, None, 2, "no_response", "retry"),
        (401, "{", 3, "authentication", "authorize"),
        (403, "{}", 1, "permission", "authorize"),
        (429, "{}", 1, "quota", "retry"),
        (429, "{}", 3, "quota", "repair"),
        (599, "{}", 1, "server_error", "retry"),
        (600, "{}", 1, "http_error", "repair"),
        (204, None, 1, "http_error", "repair"),
        (200, None, 2, "broken_body", "retry"),
        (200, '{"errors":[1]}', 1, "provider_error", "repair"),
    ]
    responses = [
        response(
            store_id,
            "store_orders",
            body,
            store_id=store_id,
            http_status=status,
            attempt=attempt,
        )
        for store_id, (status, body, attempt, *_) in enumerate(cases)
    ]
    source = write_feeds(tmp_path / "in", api_responses=responses * 2)
    output = f"{tmp_path}/out"
    plan_df = ingestion.fetch_repair_plan(spark, source, output)
    expected = [(store_id, case[0], *case[2:]) for store_id, case in enumerate(cases)]
    for df in (plan_df, Release(spark, output).read("blocked_stores")):
        order_failures_df = df.filter("feed = 'store_orders'")
        assert_values(
            order_failures_df, "store_id http_status attempt reason action", expected
        )

    ingestion.fetch_repair_plan(spark, source, output, attempt_limit=2)
    retry_df = Release(spark, output).read("blocked_stores").filter("action = 'retry'")
    assert column(retry_df, "store_id") == [3, 5]


def test_only_unresolved_failures_of_required_feeds_block_report(spark, tmp_path):
    responses = [
        *make_fetch_responses(1, ad_terms="<html>")[1:],
        response(9, "store_orders", {}, attempt=0, page_no=2, http_status=500),
        response(8, "store_orders", {}, attempt=0, page_no=2, http_status=429),
        response(7, "store_orders", {}, attempt=0, page_no=3, http_status=401),
        response(6, "store_orders", {}, attempt=0, page_no=1),
        response(5, "product_sales", None),
    ]
    assert_values(
        ingestion.fetch_repair_plan(
            spark, write_feeds(tmp_path, api_responses=responses)
        ),
        "feed attempt response_id reason action blocks_report",
        [
            ("channel_traffic", None, None, "not_fetched", "fetch", True),
            ("store_orders", 0, 8, "quota", "none", False),
            ("ad_terms", 1, 106, "broken_body", "retry", False),
            ("ad_pages", None, None, "not_fetched", "fetch", False),
        ],
    )


@pytest.mark.parametrize("feeds", ["web_analytics", "organic_search", "ads", "orders"])
def test_bodies_are_scanned_once_to_validate_and_once_to_decode(
    spark, thirty_stores, written_plans, feeds
):
    getattr(ingestion, f"ingest_{feeds}")(spark, thirty_stores)
    assert count_body_scans_and_shuffles(written_plans) == (2, 0)


@pytest.mark.parametrize("stored_as", ["files", "csv"])
def test_deduplicates_responses_across_files_and_splits(
    spark, tmp_path, configure, stored_as
):
    pages = [
        response(
            n,
            "organic_search",
            make_search_page("2025-10-01", clicks=n),
            attempt=attempt,
        )
        for attempt, response_ids in ((1, range(200, 230)), (2, range(-70, 130)))
        for n in response_ids
    ]
    batches = [pages + pages[::3], pages[::-2]]
    if stored_as == "files":
        # Force each file to be read in multiple splits.
        configure({"spark.sql.files.maxPartitionBytes": "8k"})
        (folder := tmp_path / "api_responses.parquet").mkdir()
        for index, rows in enumerate(batches):
            pq.write_table(
                make_feed_table("api_responses", rows), folder / f"{index}.parquet", 25
            )
    else:
        responses_df = make_feed_df(spark, "api_responses", sum(batches, []))
        publish_tables(spark, str(tmp_path), {"api_responses": responses_df}, "csv")
    rows = ingestion.ingest_organic_search(spark, str(tmp_path))
    assert column(rows, "clicks") == list(range(-70, 130))


def test_rerun_after_failed_attempt_leaves_no_stale_rows(spark, tmp_path):
    succeeded = response(1, "organic_search", make_search_page("2025-10-01"))
    failed = response(2, "organic_search", None, attempt=2, http_status=None)
    output = f"{tmp_path}/feeds"
    for name, responses, expected_count in (
        ("a", [succeeded, succeeded], 1),
        ("b", [succeeded, failed], 0),
    ):
        source = write_feeds(tmp_path / name, api_responses=responses)
        ingestion.ingest_organic_search(spark, source, output)
        assert Feeds(spark, output)["organic_search"].count() == expected_count


def test_ingested_feeds_are_readable_with_declared_schemas(spark, tmp_path, caplog):
    traffic_record = {
        "dimension_values": [{"value": "20251001"}],
        "metric_values": [{"value": "12.0"}],
    }
    ad_record = {
        "segments": {"date": "2025-10-01"},
        "metrics": {"cost_micros": 1_500_000},
    }
    bodies = {
        "channel_traffic": {"rows": [traffic_record]},
        "landing_traffic": {},
        "funnel_events": {},
        "ad_group_days": {"results": [ad_record]},
        "ad_terms": "<html>",
        "ad_pages": {"results": [ad_record]},
        "store_orders": make_order_page(("a", "2025-09-30", "9.5")),
    }
    responses = [
        response(response_id, *feed_and_body)
        for response_id, feed_and_body in enumerate(bodies.items())
    ]
    source = write_feeds(tmp_path / "in", api_responses=responses)
    output = f"{tmp_path}/out"
    for job in (
        ingestion.ingest_web_analytics,
        ingestion.ingest_ads,
        ingestion.ingest_orders,
    ):
        job(spark, source, output)
    assert (
        "ad_terms failed for 1 stores" in caplog.text and "ad_pages" not in caplog.text
    )

    feeds = Feeds(spark, output)
    assert all(feeds[name].dtypes == list(FEEDS[name].items()) for name in bodies)
    assert [feeds[name].count() for name in bodies] == [1, 0, 0, 1, 0, 1, 1]
    assert feeds["channel_traffic"].select("report_date", "sessions").first() == (
        "20251001",
        "12",
    )
    assert column(feeds["ad_group_days"], "cost") == [1.5]
    assert column(feeds["store_daily"], "total_sales", "report_date") == [0, 9.5, 0]


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, odd_source, tmp_path
):
    output = str(tmp_path)
    merges.refresh_search_window(spark, odd_source, output)
    before = Release(spark, output)
    rerun_df = merges.refresh_search_window(spark, odd_source, output)
    after = Release(spark, output)
    assert_matches_sql(rerun_df, odd_source, "refresh_search_window")
    assert_same_rows(
        *(
            StoredFeed(release, "organic_search").read().collect()
            for release in (before, after)
        )
    )
    old_parts, new_parts = (
        release.tables["organic_search"].parts for release in (before, after)
    )
    assert {week for week in new_parts if new_parts[week] != old_parts[week]} == {
        "2025-09-22",
        "2025-09-29",
    }


def test_empty_fetch_deletes_rows_in_its_date_range(spark, tmp_path):
    stored_rows = [{"report_date": day} for day in [None, *days("2025-09-28", 3)]]
    output = f"{tmp_path}/out"
    merges.refresh_search_window(
        spark, write_feeds(tmp_path / "a", organic_search=stored_rows), output
    )
    source = write_feeds(
        tmp_path / "b", api_responses=[response(1, "organic_search", {})]
    )
    refreshed_df = merges.refresh_search_window(spark, source, output)
    assert column(refreshed_df, "report_date") == [None, date(2025, 9, 28)]


def test_order_upsert_merges_by_id_and_is_idempotent(spark, tmp_path):
    def make_stored_order(order_id, created_at, total, landed_day=1):
        landed_at = datetime(2025, 9, landed_day, tzinfo=UTC)
        values = {
            "created_at": created_at,
            "total_price": total,
            "landed_at": landed_at,
        }
        return {"order_id": order_id, **values}

    orders = [
        make_stored_order("kept", "2025-08-01", 1, 2),
        make_stored_order("kept", "2025-08-01", 0),
    ]
    orders += [
        make_stored_order("unchanged", "2025-09-30", 2),
        make_stored_order("updated", None, 3),
    ]
    totals = {"inserted": "4", "unchanged": "2", "updated": "3"}
    page = make_order_page(
        *((order_id, "2025-09-30", total) for order_id, total in totals.items())
    )
    responses = [response(1, "store_orders", page)]
    source = write_feeds(tmp_path / "in", store_orders=orders, api_responses=responses)

    first_df = merges.upsert_orders(spark, source, f"{tmp_path}/out")
    assert column(first_df, "outcome", "order_id") == [
        "inserted",
        "kept",
        "unchanged",
        "updated",
    ]
    assert column(first_df, "total_price", "order_id") == [4, 1, 2, 3]
    second_df = merges.upsert_orders(spark, source, f"{tmp_path}/out")
    assert column(second_df, "outcome") == ["kept", *["unchanged"] * 3]
    assert_same_rows(*(df.drop("outcome").collect() for df in (first_df, second_df)))


def test_latest_order_breaks_ties_by_total_before_date(spark):
    versions = [("2025-09-01", None), ("2025-09-02", 5), (None, 4)]
    rows = [
        {"order_id": "a", "created_at": day, "total_price": total}
        for day, total in versions
    ]
    latest = get_latest_stored_orders(make_feed_df(spark, "store_orders", rows)).first()
    assert (latest.order_date, latest.total_price) == (None, 4)


def test_web_analytics_decodes_by_position_and_filters_to_funnel_events(
    spark, tmp_path
):
    def make_web_page(*rows):
        def wrap_values(items):
            return [{"value": item} for item in items]

        api_rows = (
            {"dimension_values": wrap_values(d), "metric_values": wrap_values(m)}
            for d, m in rows
        )
        return {"rows": list(api_rows)}

    bodies = {
        "channel_traffic": {},
        "landing_traffic": make_web_page(
            (["/a?x=1#top"], ["12.0", "", "n/a", "2"]), ([], [])
        ),
        "funnel_events": make_web_page(
            (["20251001", "b", "add_to_cart"], ["3.9"]),
            (["(other)", "", "begin_checkout"], []),
            (["20251001", "b", "Add_To_Cart"], ["1"]),
        ),
    }
    source = write_feeds(
        tmp_path,
        stores=[{"site_base_url": "https://s.example/"}],
        api_responses=[
            response(response_id, *feed_and_body)
            for response_id, feed_and_body in enumerate(bodies.items())
        ],
    )
    assert_values(
        ingestion.ingest_web_analytics(spark, source),
        "report_date landing_page landing_page_url sessions ecommerce_purchases event_count",
        [
            (None, "/a?x=1#top", "https://s.example/a?x=1", 12, 2, None),
            (None, None, "", 0, 0, None),
            (date(2025, 10, 1), "b", "https://s.example/b", None, None, 3),
            (None, "", "", None, None, 0),
        ],
    )


def make_ad_page(*results):
    """Build an ads response body from ``(date, ad_group_id, clicks, *extra_fields)`` tuples."""
    return {
        "results": [
            {
                "segments": {"date": day},
                "ad_group": {"id": ad_group_id},
                "metrics": {"clicks": clicks},
            }
            | dict(extra_fields)
            for day, ad_group_id, clicks, *extra_fields in results
        ]
    }


def test_ad_terms_and_pages_keep_raw_text_and_filter_to_fetched_dates(spark, tmp_path):
    term_field = "search_term_view", {"search_term": " Tent"}
    url_field = "expanded_landing_page_view", {
        "expanded_final_url": "HTTP://s.example/#a "
    }
    results = [
        ("2025-09-29", 1, 5, term_field, url_field),
        ("2025-10-01", 1, "n/a"),
        ("2025-09-28", 1, 9),
    ]
    bodies = {
        "ad_group_days": {},
        "ad_terms": make_ad_page(*results),
        "ad_pages": make_ad_page(*results),
    }
    responses = [
        response(response_id, *feed_and_body)
        for response_id, feed_and_body in enumerate(bodies.items())
    ]
    assert_values(
        ingestion.ingest_ads(
            spark, write_feeds(tmp_path, api_responses=responses + responses[:2])
        ),
        "feed search_term landing_page_url clicks",
        [
            ("ad_terms", " Tent", None, 5),
            ("ad_terms", "", None, 0),
            ("ad_pages", None, "HTTP://s.example/#a ", 5),
            ("ad_pages", None, "", 0),
        ],
    )


def test_unfetched_feed_is_not_logged_as_failed(spark, tmp_path, caplog):
    source = write_feeds(tmp_path, api_responses=[response(1, "ad_group_days", {})])
    ingestion.ingest_ads(spark, source)
    assert (
        "ad_terms was not fetched for 1 stores" in caplog.text
        and "failed" not in caplog.text
    )


def test_restatements_compare_totals_within_fetched_dates(spark, tmp_path):
    fetched_page = make_ad_page(
        *(("2025-09-29", *group) for group in [(1, 5), (2, 6), (4, 0)])
    )
    stored_rows = records(
        "ad_group_id clicks", [(1, 2), (1, 3), (2, 5), (3,)], campaign_id=0
    )
    rows = [
        {**row, "report_date": day}
        for row in stored_rows
        for day in days("2025-09-28", 2)
    ]
    responses = [response(1, "ad_group_days", fetched_page)]
    source = write_feeds(tmp_path, ad_group_days=rows, api_responses=responses)
    assert_values(
        merges.ad_restatements(spark, source),
        "ad_group_id outcome old_clicks new_clicks",
        [(2, "restated", 5, 6), (3, "removed", 0, None), (4, "added", None, 0)],
    )
