"""Tests for the feed quality audit: counts against a Python reference, and shuffle behavior."""

import random
from datetime import date

import pytest

from tests.support import assert_values, records, write_feeds
from tests.test_skew import get_final_plan
from tillwise.operators.skew import detect_hot_keys
from tillwise.plans.feeds.queries import feed_quality_audit

NAN = float("nan")
DAYS = [date(2025, 9, day) for day in range(1, 31)]


def make_search_rows(hot_key_rows):
    """Generate rows with nulls, NaN, signed zeros and duplicates, plus ``hot_key_rows`` on one null key."""
    rng = random.Random(0)
    keys = [
        (
            rng.randrange(1, 4),
            rng.choice([*DAYS, None]),
            rng.choice(["a", "A", "", None]),
        )
        for _ in range(3000)
    ]
    return [
        (*key, rng.choice([1, 2, None]), rng.choice([0.0, -0.0, 1.5, NAN, None]))
        for key in keys + [(1, None, None)] * hot_key_rows
    ]


def run_search_audit(spark, folder, rows):
    feed_rows = records(
        "store_id report_date query clicks position", rows, impressions=1, ctr=1.0
    )
    return feed_quality_audit(spark, write_feeds(folder, organic_search=feed_rows))


def get_search_shuffles(audit_df):
    lines = get_final_plan(audit_df).splitlines()
    return [
        line
        for line in lines
        if "Exchange hashpartitioning" in line and "query#" in line
    ]


@pytest.mark.parametrize("crowd", [0, 6000])
def test_audit_matches_python_reference_counts(
    spark, tmp_path, without_broadcasts, crowd
):
    rows = make_search_rows(crowd)

    def compute_expected_counts(store_id):
        store_rows = [row for row in rows if row[0] == store_id]
        undated_count = sum(row[1] is None for row in store_rows)
        incomplete_count = sum(
            row[3] is None or row[4] in (None, NAN) for row in store_rows
        )
        duplicate_counts = len(store_rows) - len(set(store_rows)), len(
            store_rows
        ) - len({row[:3] for row in store_rows})
        return (
            store_id,
            len(store_rows),
            undated_count,
            incomplete_count,
            *duplicate_counts,
        )

    assert_values(
        run_search_audit(spark, tmp_path, rows),
        "store_id row_count undated_rows incomplete_rows repeated_rows repeated_keys",
        [compute_expected_counts(store_id) for store_id in (1, 2, 3)],
    )


def test_audit_shuffles_feed_once(spark, tmp_path, without_broadcasts):
    assert (
        len(get_search_shuffles(run_search_audit(spark, tmp_path, make_search_rows(0))))
        == 1
    )


def test_hot_key_is_partitioned_by_measure_columns(spark, tmp_path, without_broadcasts):
    shuffles = get_search_shuffles(
        run_search_audit(spark, tmp_path, make_search_rows(6000))
    )
    assert any("clicks#" in shuffle for shuffle in shuffles)


def test_hot_key_detection_has_few_false_positives(spark, without_broadcasts):
    df = spark.range(100_000).selectExpr("id", "if(id % 5 > 0, id, NULL) AS key")
    hot_key_df = df.filter(detect_hot_keys(df, ["key"]))
    assert hot_key_df.filter("key IS NULL").count() == 20_000
    assert hot_key_df.count() < 22_000
    assert detect_hot_keys(df, ["id"]) is None


def test_empty_feeds_produce_no_audit_rows(spark, tmp_path, without_broadcasts):
    assert run_search_audit(spark, tmp_path, []).collect() == []
