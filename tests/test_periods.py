"""Tests for aligning reporting periods to the dates covered by all core feeds."""

import random
from datetime import date, timedelta

import pytest

from tests.support import column, make_core_feed_rows, days, make_feed_dfs, merge_feeds
from tillwise.operators import periods

JANUARY = days("2025-01-01", 30)


def coverage(spark, *feed_sets):
    return periods.build_coverage_bitmaps(
        make_feed_dfs(spark, **merge_feeds(*feed_sets))
    )


def feeds_with_search_gaps(store_id, *missing_days):
    feeds = make_core_feed_rows(JANUARY, store_id)
    search_rows = [
        row
        for row in feeds["organic_search"]
        if row["report_date"].day not in missing_days
    ]
    return {**feeds, "organic_search": search_rows}


def test_periods_shift_back_until_all_feeds_cover_them(spark):
    missing_days = {1: (), 2: (29, 30), 3: (20,), 4: (10, 20), 5: range(31)}
    bitmaps_df = coverage(
        spark,
        *(
            feeds_with_search_gaps(store_id, *gaps)
            for store_id, gaps in missing_days.items()
        )
    )
    aligned_df = periods.find_aligned_periods(bitmaps_df, date(2025, 2, 28))
    assert {row.store_id: row.current_end.day for row in aligned_df.collect()} == {
        1: 30,
        2: 28,
        3: 19,
    }
    assert [day.day for day in aligned_df.filter("store_id = 1").first()[1:]] == [
        17,
        23,
        24,
        30,
    ]
    assert sorted(periods.coverage_gaps(bitmaps_df, date(2025, 2, 28)).collect()) == [
        (4, "organic_search", 1, "gap", date(2025, 1, 20)),
        (5, "organic_search", 1, "no_dates", None),
    ]


def test_only_earliest_gaps_are_listed(spark):
    gaps_df = periods.coverage_gaps(
        coverage(spark, feeds_with_search_gaps(1, *range(30))), JANUARY[-1]
    )
    assert column(gaps_df, "missing_date", "ord") == JANUARY[16:26]


@pytest.mark.parametrize("period_days", [1, 7, 32, 33, 70])
def test_aligned_periods_match_brute_force_search(spark, period_days):
    rng = random.Random(period_days)
    calendar = days("1969-06-01", 420)
    last_day = calendar[-rng.randrange(1, 70)]
    dates_by_store = {
        store_id: (
            {
                day
                for day in calendar
                if rng.random() > rng.choice([0, 0.003, 0.02, 0.5])
            }
            if store_id % 4 == 0
            else set(calendar) - set(rng.sample(calendar, store_id % 7))
        )
        for store_id in range(24)
    }
    # Date ranges on either side of a missing bitmap block must not be treated as contiguous.
    dates_by_store[24] = set(days("1969-12-25", 7) + days("1970-03-06", 7))
    bitmaps_df = coverage(
        spark,
        *(
            make_core_feed_rows(dates, store_id)
            for store_id, dates in dates_by_store.items()
        )
    )

    expected = {}
    for store_id, dates in dates_by_store.items():
        for end in sorted(day for day in dates if day <= last_day):
            if all(
                end - timedelta(days=offset) in dates
                for offset in range(2 * period_days)
            ):
                expected[store_id] = end
    aligned_df = periods.find_aligned_periods(bitmaps_df, last_day, period_days)
    assert {row.store_id: row.current_end for row in aligned_df.collect()} == expected


def test_rejects_zero_length_period(spark):
    with pytest.raises(ValueError):
        periods.find_aligned_periods(coverage(spark), JANUARY[0], period_days=0)
