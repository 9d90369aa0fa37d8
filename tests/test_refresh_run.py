"""Tests for the weekly refresh: interruption, resumption, and subsequent incremental runs."""

import re
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_values,
    run_reference_sql,
    column,
    make_fetch_responses,
    count_body_scans_and_shuffles,
    records,
    response,
    write_feeds,
)
from tillwise.operators.acquisition import REQUIRED_FEEDS
from tillwise.plans import refresh_run
from tillwise.plans.marts.jobs import build_all_marts
from tillwise.plans.refresh_run import (
    REQUIRED_OUTPUTS,
    roll_marts_forward,
    weekly_refresh_run,
)
from tillwise.sources.feeds import Feeds
from tillwise.sources.releases import Release
from tillwise.sources.schemas import MARTS

MAX_METADATA_LENGTH_CONF = "spark.sql.maxMetadataStringLength"


def stop(*_, **__):
    raise InterruptedError


def run_until(step, *args):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh_run, step, stop)
        weekly_refresh_run(*args)


def count_table_scans(table, plans):
    """Count the scans of a job's output table in the given query plans."""
    return len(re.findall(rf"Location: .*/{table}/run-", "".join(plans)))


@pytest.fixture(scope="module")
def resumed(spark, odd_source, tmp_path_factory):
    """Return the release of a run that was interrupted before writing marts, then resumed."""
    output = str(tmp_path_factory.mktemp("run"))
    run_until("write_marts", spark, odd_source, output)
    assert not Release(spark, output).tables
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(refresh_run, "write_gate", stop)
        weekly_refresh_run(spark, odd_source, output)
    return Release(spark, output)


def test_resumed_run_matches_uninterrupted_run(resumed, odd_source):
    assert set(REQUIRED_OUTPUTS) <= resumed.tables.keys()
    assert_matches_sql(resumed.read("run_status"), odd_source, "weekly_refresh_run")


def test_every_store_has_report_or_skip_reason(resumed):
    def get_store_ids(table_name, condition="true"):
        return set(column(resumed.read(table_name).filter(condition), "store_id"))

    table_by_status = {
        "published": "weekly_reports",
        "blocked": "blocked_stores",
        "no_window": "coverage_gaps",
    }
    for status, table in table_by_status.items():
        assert (
            get_store_ids(table)
            == get_store_ids("run_status", f"status = '{status}'")
            != set()
        )
    assert all(
        not get_store_ids(mart) & get_store_ids("blocked_stores") for mart in MARTS
    )


def test_blocked_stores_are_listed_with_remediation_steps(resumed, odd_source):
    columns, repair_plan = run_reference_sql(odd_source, "fetch_repair_plan")
    blocking_rows = [row[:-1] for row in repair_plan if row[-1]]
    assert_values(resumed.read("blocked_stores"), " ".join(columns[:-1]), blocking_rows)


def test_blocked_stores_keep_rows_and_failed_optional_feeds_are_cleared(
    spark, resumed, odd_source
):
    stored_df, refreshed_df = (
        Feeds(spark, path)["ad_terms"] for path in (odd_source, resumed.location)
    )
    assert_same_rows(
        *(df.filter("store_id = 4").collect() for df in (stored_df, refreshed_df))
    )
    assert (
        stored_df.filter("store_id = 2").count()
        > 0
        == refreshed_df.filter("store_id = 2").count()
    )


def test_unfetched_optional_feed_keeps_existing_rows(spark, resumed, odd_source):
    stored_df, refreshed_df = (
        Feeds(spark, path)["ad_pages"] for path in (odd_source, resumed.location)
    )
    before, after = (
        df.filter("store_id = 3").collect() for df in (stored_df, refreshed_df)
    )
    assert before
    assert_same_rows(after, before)


def test_fetched_dates_overwrite_stored_rows_in_string_typed_feeds(resumed, odd_source):
    columns, rows = run_reference_sql(odd_source, "ingest_web_analytics")
    fetched_rows = [dict(zip(columns, row)) for row in rows]
    expected = [
        (row["landing_page"], row["event_name"], row["event_count"])
        for row in fetched_rows
        if (row["feed"], row["report_date"]) == ("funnel_events", date(2025, 9, 30))
        and row["store_id"] in (1, 2, 3)
    ]
    events_df = resumed.read("funnel_events").filter(
        "store_id <= 3 AND report_date = '20250930'"
    )
    assert expected
    assert_values(events_df, "landing_page event_name event_count", expected)


def test_rolled_marts_match_refreshed_feeds_in_lookback_window(
    spark, resumed, odd_source, tmp_path
):
    refreshed_feeds = Feeds(spark, resumed.location)

    def in_window(row):
        raw_date = str(row.get("report_date") or row.get("created_at"))
        try:
            day = date.fromisoformat(raw_date[:10])
        except ValueError:
            return True
        is_undated = isinstance(row.get("report_date"), str) and not raw_date.isdigit()
        return is_undated or date(2025, 9, 12) <= day <= date(2025, 10, 1)

    blocked_df = resumed.read("blocked_stores")
    rows_by_feed = {
        name: refreshed_feeds[name]
        .join(blocked_df, "store_id", "anti")
        .toArrow()
        .to_pylist()
        for name in refresh_run.STORED_FEEDS
    }
    trimmed_feeds = {
        name: list(filter(in_window, rows)) for name, rows in rows_by_feed.items()
    }
    assert len(trimmed_feeds["organic_search"]) < len(rows_by_feed["organic_search"])
    expected_source = write_feeds(tmp_path / "trimmed", **trimmed_feeds)
    roll_marts_forward(spark, odd_source, f"{tmp_path}/out", lookback_days=20)
    for mart in MARTS:
        assert_matches_sql(
            Release(spark, f"{tmp_path}/out").read(mart), expected_source, mart
        )


def test_run_reuses_aggregates_and_does_not_copy_marts(
    spark, odd_source, tmp_path, configure, written_plans
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_METADATA_LENGTH_CONF: "1000"}
    )
    status_df = weekly_refresh_run(spark, odd_source, str(tmp_path))
    # Ad groups are scanned once each for the marts, date coverage and the two-week comparison.
    assert count_table_scans("ad_group_days", written_plans) == 3
    assert count_table_scans("ad_terms", written_plans) == 1
    # Three report sections read the mart directly.
    assert count_table_scans("landing_page_performance", written_plans) == 3
    assert_matches_sql(status_df, odd_source, "weekly_refresh_run")
    release = Release(spark, str(tmp_path))
    for name, mart_df in build_all_marts(Feeds(spark, release.location)).items():
        unblocked_df = mart_df.join(release.read("blocked_stores"), "store_id", "anti")
        assert_same_rows(release.read(name).collect(), unblocked_df.collect())


def test_small_fetch_reuses_accepted_attempts_across_feeds(
    spark, odd_source, tmp_path, configure, written_plans
):
    configure({MAX_METADATA_LENGTH_CONF: "1000"})
    run_until("write_marts", spark, odd_source, str(tmp_path))
    assert count_table_scans("blocked_stores", written_plans) == 1


def test_run_restarts_when_input_changes(spark, tmp_path):
    source = write_feeds(tmp_path / "in")
    output = f"{tmp_path}/out"
    run_until("_refresh_feeds", spark, source, output)
    write_feeds(source, api_responses=[response(1, "store_orders", {})])
    run_until("write_gate", spark, source, output)


def test_incremental_run_builds_on_previous_output_and_drops_stale_reports(
    spark, resumed, tmp_path
):
    date_range = {"start_date": date(2025, 10, 2), "end_date": date(2025, 10, 8)}
    responses = [
        response(i, feed, {}, **date_range) for i, feed in enumerate(REQUIRED_FEEDS)
    ]
    responses_path = write_feeds(tmp_path, api_responses=responses)
    status_df = weekly_refresh_run(
        spark, resumed.location, resumed.location, date(2025, 10, 9), responses_path
    )
    latest = Release(spark, resumed.location)
    assert column(status_df.filter("status <> 'blocked'"), "store_id") == [1]
    assert column(latest.read("weekly_reports"), "store_id") == [1]
    assert latest.read("store_daily").filter("report_date > '2025-10-01'").count() == 7
    assert latest.read("pages").count() == 3
    old_partitions, new_partitions = (
        release.tables["organic_search"].parts for release in (resumed, latest)
    )
    assert {
        week for week in new_partitions if new_partitions[week] != old_partitions[week]
    } == {"2025-09-29"}
    assert (
        latest.read("organic_search").count() == resumed.read("organic_search").count()
    )
    assert (
        Feeds(spark, latest.location)["ad_terms"].count()
        == resumed.read("ad_terms").count()
    )


def test_failed_optional_feed_is_cleared_without_rewriting_old_partitions(
    spark, tmp_path
):
    dates = [
        None,
        date(2025, 7, 3),
        date(2025, 7, 4),
        date(2025, 8, 20),
        date(2025, 9, 30),
    ]
    terms = [(store_id, day, 1) for store_id in (1, 2) for day in dates]
    rows = records("store_id report_date conversions", terms, search_term="")
    source = write_feeds(
        tmp_path / "in",
        ad_terms=rows,
        api_responses=make_fetch_responses(1) + make_fetch_responses(2),
    )
    output = f"{tmp_path}/out"
    weekly_refresh_run(spark, source, output)
    old_partitions = Release(spark, output).tables["ad_terms"].parts

    def make_body(day, conversions):
        return {
            "results": [
                {"segments": {"date": day}, "metrics": {"conversions": conversions}}
            ]
        }

    def rerun(name, terms_body, **options):
        responses = make_fetch_responses(1, ad_terms=terms_body) + make_fetch_responses(
            2, ad_terms=make_body("2025-09-30", 1)
        )
        responses_path = write_feeds(tmp_path / name, api_responses=responses)
        weekly_refresh_run(spark, output, output, responses=responses_path, **options)
        return Release(spark, output), Feeds(spark, output)["ad_terms"]

    release, terms_df = rerun("failed", "<html>")
    new_partitions = release.tables["ad_terms"].parts
    assert {
        week for week in old_partitions if new_partitions[week] != old_partitions[week]
    } == {"2025-09-29"}
    assert_values(terms_df, "store_id report_date", [(2, day) for day in dates])
    assert_values(
        release.read("search_opportunities"), "store_id conversions", [(2, 5)]
    )

    release, terms_df = rerun("recovered", make_body("2025-10-01", 7), lookback_days=90)
    assert_values(terms_df, "store_id conversions", [(1, 7)] + [(2, 1)] * 5)
    assert_values(
        release.read("search_opportunities"), "store_id conversions", [(1, 7), (2, 4)]
    )


def test_roll_marts_forward_reports_added_and_removed_findings(
    spark, tmp_path, written_plans
):
    expired_day = date(2025, 7, 3)
    in_window_day = date(2025, 7, 4)
    fetched_day = date(2025, 9, 30)
    queries = [
        ("aged", expired_day, 1),
        ("restated", fetched_day, 2),
        (None, expired_day, 4),
        (None, in_window_day, 8),
    ]
    stored_rows = records(
        "query report_date impressions", [*queries, (None, None, 16)], position=5.0
    )
    search_body = {
        "rows": [
            {"keys": ["2025-10-01", "/p", "fresh"], "impressions": 32, "position": 4}
        ]
    }
    source = write_feeds(
        tmp_path / "in",
        organic_search=[*stored_rows, {**stored_rows[0], "store_id": 2}],
        ad_group_days=[
            dict(report_date=in_window_day, campaign_id=7, campaign_name="c", cost=60)
        ],
        ad_terms=[
            dict(
                report_date=in_window_day,
                search_term="paid",
                conversions=1,
                impressions=64,
            )
        ],
        ad_pages=[
            dict(
                report_date=in_window_day, landing_page_url="/weak", clicks=100, cost=9
            )
        ],
        api_responses=make_fetch_responses(
            1, organic_search=search_body, ad_pages="<html>"
        )
        + make_fetch_responses(2)[1:],
    )
    changes_df = roll_marts_forward(spark, source, f"{tmp_path}/out")
    assert_values(
        changes_df.filter("finding <> 'seo_keyword_for_ads'"),
        "store_id finding campaign_id item status old_figure new_figure",
        [
            (1, "rank_4_20", None, "aged", "gone", 1, None),
            (1, "rank_4_20", None, "restated", "gone", 2, None),
            (1, "rank_4_20", None, None, "kept", 28, 24),
            (1, "rank_4_20", None, "fresh", "new", None, 32),
            (1, "high_spend_low_conversion", 7, "c", "kept", 60, 60),
            (1, "ads_keyword_for_seo", None, "paid", "kept", 64, 64),
            (1, "high_click_low_add_to_cart", None, "/weak", "gone", 9, None),
        ],
    )
    assert MARTS.keys() <= Release(spark, f"{tmp_path}/out").tables.keys()
    assert count_body_scans_and_shuffles(written_plans) == (2, 0)
