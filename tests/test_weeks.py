"""A store whose feeds lag by months must not cause other stores' old rows to be shuffled."""

from datetime import date

import pytest

from tests.support import (
    assert_values,
    make_core_feed_rows,
    days,
    merge_feeds,
    write_feeds,
)
from tillwise.plans.weekly import weeks
from tillwise.plans.weekly.weeks import ReportingPeriods

RUN_DATE = date(2025, 10, 1)
HISTORY = days("2025-06-03", 120)
# Number of days each store's feeds lag behind the last date in HISTORY.
LAG_DAYS_BY_STORE = {**dict.fromkeys(range(20), 0), 20: 3, 21: 4, 22: 70, 23: 100}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    feeds = merge_feeds(
        *(
            make_core_feed_rows(HISTORY[: 120 - lag], store_id)
            for store_id, lag in LAG_DAYS_BY_STORE.items()
        )
    )
    for row in feeds["organic_search"]:
        row["impressions"] = (HISTORY[-1] - row["report_date"]).days
    return write_feeds(tmp_path_factory.mktemp("lagging"), **feeds)


def assert_per_store_week_alignment(periods):
    expected = [
        (store_id, sum(range(lag, lag + 7)))
        for store_id, lag in LAG_DAYS_BY_STORE.items()
    ]
    assert_values(periods.query_pages, "store_id impressions", expected)


def test_scan_returns_old_dates_only_for_lagging_stores(
    spark, source, without_broadcasts
):
    periods = ReportingPeriods.of(spark, source, RUN_DATE)
    scanned_df = periods.current("organic_search")
    assert "Exchange" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    assert scanned_df.filter("store_id <= 20").count() == 20 * 10 + 7
    assert (
        periods.recent("channel_traffic").filter("store_id <= 20").count()
        == 20 * 17 + 14
    )
    assert_per_store_week_alignment(periods)


@pytest.mark.parametrize("named", [1, 2, 3])
def test_keeps_all_stores_when_lagging_stores_exceed_filter_limit(
    spark, source, monkeypatch, named
):
    monkeypatch.setattr(weeks, "_MOST_NAMED_STORES", named)
    assert_per_store_week_alignment(ReportingPeriods.of(spark, source, RUN_DATE))
