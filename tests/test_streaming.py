"""Streams fed shuffled files, with stops and repeated batches, must end like the batch result."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_feeds import generate_edge_case_feeds
from tests.support import (
    get_table_paths,
    assert_matches_sql,
    assert_values,
    column,
    make_core_feed_rows,
    days,
    make_feed_table,
    merge_feeds,
    records,
    response,
    count_parquet_rows,
    write_feeds,
)
from tillwise.session import ROCKSDB_PROVIDER, STATE_STORE_SETTING
from tillwise.sources.releases import Release
from tillwise.sources.schemas import CORE_FEEDS
from tillwise.streaming import jobs
from tillwise.streaming.runner import Pace

INPUTS = {
    jobs.stream_search_ingest: ["api_responses"],
    jobs.stream_daily_sales: ["store_orders"],
    jobs.stream_order_status: ["store_orders"],
    jobs.stream_ads_diagnosis: ["ad_group_days"],
    jobs.stream_daily_site_roi: ["store_daily", "ad_group_days"],
    jobs.stream_report_readiness: CORE_FEEDS,
}


def append_feed_file(source, feed, rows):
    folder = source / f"{feed}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    # A running stream must never see half a file.
    pq.write_table(make_feed_table(feed, rows), source / "next")
    (source / "next").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("job", INPUTS, ids=lambda job: job.__name__)
def test_stops_around_publishing_neither_lose_nor_double_rows(
    spark, odd_source, tmp_path, job
):
    feeds = generate_edge_case_feeds(seed=1)
    for rows in feeds.values():
        random.Random(0).shuffle(rows)
    source = tmp_path / "arrivals"
    output = f"{tmp_path}/tables"
    publish = Release.publish

    def stop_before(_):
        raise InterruptedError

    def stop_after(release):
        publish(release)
        raise InterruptedError

    # The first third is applied at the second try, and then offered again with the second third.
    for third, stops in enumerate([(stop_before, stop_after), (), ()]):
        for feed in INPUTS[job]:
            append_feed_file(source, feed, feeds[feed][third::3])
        for stop in stops:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(Release, "publish", stop)
                job(spark, str(source), output)
    result = job(spark, str(source), output, pace=Pace(files_per_batch=1))
    assert Release(spark, output).number == 3
    assert_matches_sql(result, odd_source, job.__name__)


def test_bad_responses_are_quarantined_once_with_their_reason(spark, tmp_path):
    landed = [
        (None, None),
        (503, "{}"),
        (200, "{"),
        (200, '{"errors":[1]}'),
        (200, "{}"),
    ]
    responses = [
        response(number, "organic_search", body, http_status=status)
        for number, (status, body) in enumerate(landed)
    ]
    source = write_feeds(tmp_path / "in", api_responses=responses * 2)
    jobs.stream_search_ingest(spark, source, f"{tmp_path}/out")
    quarantine = Release(spark, f"{tmp_path}/out").read("search_quarantine")
    reasons = ["no_response", "server_error", "broken_body", "provider_error"]
    assert column(quarantine, "problem", "response_id") == reasons


def test_other_groups_spend_can_clear_a_flag(spark, tmp_path):
    def diagnoses(*costs):
        rows = [{"ad_group_id": cost, "cost": cost} for cost in costs]
        append_feed_file(tmp_path, "ad_group_days", rows)
        result = jobs.stream_ads_diagnosis(spark, str(tmp_path), f"{tmp_path}/out")
        return column(result, "diagnosis", "cost")

    assert diagnoses(60) == ["high_spend_low_conversion"]
    assert diagnoses(500) == ["", "high_spend_low_conversion"]


def test_a_later_run_date_counts_days_that_had_already_arrived(spark, tmp_path):
    source = write_feeds(tmp_path / "in", **make_core_feed_rows(days("2025-09-18", 14)))

    def ready(run_date):
        readiness = jobs.stream_report_readiness(
            spark, source, f"{tmp_path}/out", run_date
        )
        return readiness.first().ready

    assert [ready(date(2025, 10, 1)), ready(date(2025, 10, 2))] == [False, True]


def test_a_stream_that_keeps_running_publishes_each_arrival(spark, tmp_path):
    output = f"{tmp_path}/out"

    def orders_after_release(number):
        deadline = time.monotonic() + 300
        while (release := Release(spark, output)).number < number:
            assert not running.done() and time.monotonic() < deadline
            time.sleep(0.5)
        return column(release.read("sales_per_day"), "orders")

    order = {"created_at": "2025-09-01T10:00:00Z", "order_name": "#1"}
    append_feed_file(tmp_path, "store_orders", [order])
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(every_seconds=1)
        running = pool.submit(
            jobs.stream_daily_sales, spark, str(tmp_path), output, pace
        )
        try:
            assert orders_after_release(1) == [1]
            append_feed_file(tmp_path, "store_orders", [order])
            assert orders_after_release(2) == [2]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_an_order_has_the_state_that_landed_last(spark, tmp_path):
    first, last = (datetime(2025, 9, day, tzinfo=UTC) for day in (1, 20))
    names = "order_id landed_at total_price financial_status"
    newest = [
        ("a", last, None, "A"),
        ("a", last, 5, "VOIDED"),
        ("b", first, None, None),
    ]
    append_feed_file(tmp_path, "store_orders", records(names, newest))
    late = [
        ("a", first, 1, "PAID"),
        ("a", last, 5, "REFUNDED"),
        ("b", first, None, None),
    ]
    append_feed_file(tmp_path, "store_orders", records(names, late))
    assert_values(
        jobs.stream_order_status(spark, str(tmp_path), pace=Pace(files_per_batch=1)),
        "order_id total_price financial_status first_landed_at last_landed_at versions",
        [("a", 5, "REFUNDED", first, last, 2), ("b", None, None, first, first, 1)],
    )


def test_a_day_without_one_side_differs_from_a_day_of_zeros(spark, tmp_path):
    both, free, unsold, no_ads = days("2025-09-01", 4)
    sales = [(both, 15), (both, 15), (free, 9), (no_ads, None), (None, 1)]
    ads = [(both, 10, 5), (free, None, 3), (unsold, 4, 2)]
    source = write_feeds(
        tmp_path,
        store_daily=records("report_date total_sales", sales),
        ad_group_days=records("report_date cost conversion_value", ads),
    )
    assert_values(
        jobs.stream_daily_site_roi(spark, source),
        "report_date revenue ad_spend site_roi roas",
        [
            (both, 30, 10, 3, 0.5),
            (free, 9, 0, 0, 0),
            (unsold, None, 4, None, 0.5),
            (no_ads, 0, None, None, None),
        ],
    )


def test_a_batch_of_orders_writes_only_its_own_rows(spark, tmp_path):
    source = tmp_path / "arrivals"
    output = f"{tmp_path}/tables"
    delivered = []

    def arrive(numbers, day):
        state = {"landed_at": datetime(2025, 9, day, tzinfo=UTC), "total_price": day}
        delivered.extend(orders := records("order_id", zip(map(str, numbers)), **state))
        append_feed_file(source, "store_orders", orders)
        return jobs.stream_order_status(spark, str(source), output)

    arrive(range(40_000), day=1)
    before = get_table_paths(Release(spark, output))
    result = arrive(range(39_900, 40_400), day=2)
    after = get_table_paths(Release(spark, output))
    assert before < after and count_parquet_rows(after - before) == 500
    everything = write_feeds(tmp_path / "all", store_orders=delivered)
    assert_matches_sql(result, everything, "stream_order_status")


def test_repeated_versions_leave_the_disk_when_layers_are_merged(spark, tmp_path):
    for batch in range(8):
        version = {
            "landed_at": datetime(2025, 9, 2 - batch % 2, tzinfo=UTC),
            "total_price": batch,
        }
        append_feed_file(tmp_path, "store_orders", [{"order_id": "a", **version}])
    jobs.stream_order_status(
        spark, str(tmp_path), f"{tmp_path}/out", Pace(files_per_batch=1)
    )
    release = Release(spark, f"{tmp_path}/out")
    assert count_parquet_rows(get_table_paths(release)) == 2
    assert_values(jobs.read_order_status(release), "total_price versions", [(0, 2)])


@pytest.mark.parametrize(
    "job",
    [jobs.stream_ads_diagnosis, jobs.stream_report_readiness],
    ids=lambda job: job.__name__,
)
def test_a_batch_for_a_few_stores_reads_and_rewrites_a_small_share(
    spark, tmp_path, job
):
    source = tmp_path / "arrivals"
    output = f"{tmp_path}/tables"
    delivered = []

    def arrive(stores, day):
        feeds = merge_feeds(*(make_core_feed_rows([day], store) for store in stores))
        delivered.append({feed: feeds[feed] for feed in INPUTS[job]})
        for feed in INPUTS[job]:
            append_feed_file(source, feed, feeds[feed])
        return job(spark, str(source), output)

    arrive(range(3000), date(2025, 9, 1))
    before = get_table_paths(Release(spark, output))
    read = []
    paths = Release.paths
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Release, "paths", lambda *asked: read.append(paths(*asked)) or read[-1]
        )
        result = arrive([5, 1500, 9999], date(2025, 9, 2))
    *while_merging, _ = read

    assert (
        0
        < count_parquet_rows(sum(while_merging, []))
        < 0.1 * count_parquet_rows(before)
    )
    assert (
        0
        < count_parquet_rows(get_table_paths(Release(spark, output)) - before)
        < 0.06 * count_parquet_rows(before)
    )
    assert_matches_sql(
        result, write_feeds(tmp_path / "all", **merge_feeds(*delivered)), job.__name__
    )


def test_state_goes_to_rocksdb_in_a_session_that_names_no_store(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    append_feed_file(tmp_path, "store_orders", [{"created_at": "2025-09-01T10:00:00Z"}])
    jobs.stream_daily_sales(session, str(tmp_path), f"{tmp_path}/out")
    assert (
        ROCKSDB_PROVIDER
        in (tmp_path / "out/_checkpoints/sales_per_day/offsets/0").read_text()
    )
    assert session.conf.get(STATE_STORE_SETTING, None) is None
