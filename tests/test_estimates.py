"""Tests comparing sketch-based estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import mean

import pytest

from tests.support import days, make_feed_df
from tillwise.operators import estimates


def test_search_reach_is_within_tolerance_at_every_aggregation_level(spark):
    rng = random.Random(0)
    dates = [None, *days("2025-09-01", 20)]
    rows = [
        {
            "store_id": rng.choice([1] * 20 + [2]),
            "report_date": rng.choice(dates),
            "query": str(rng.randrange(40_000)),
            "page": rng.choice([None, "", "/a", "/A"]),
            "impressions": rng.choice([None, 3]),
        }
        for _ in range(60_000)
    ] + [{"store_id": 3, "report_date": dates[1]}]
    groups = defaultdict(list)
    for row in (row for row in rows if row["report_date"]):
        week_start = row["report_date"] - timedelta(days=row["report_date"].weekday())
        for store_id in (row["store_id"], None):
            groups[store_id, week_start].append(row)
            groups[store_id, None].append(row)

    result = estimates.estimate_search_reach(
        make_feed_df(spark, "organic_search", rows)
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for store_id, week, impressions, query_count, page_count in result:
        group = groups[store_id, week]
        assert impressions == sum(row.get("impressions") or 0 for row in group)
        assert page_count == len({row.get("page") for row in group} - {None})
        assert query_count == pytest.approx(
            len({row.get("query") for row in group} - {None}), 0.04
        )

    with_duplicates_df = estimates.estimate_search_reach(
        make_feed_df(spark, "organic_search", rows[::-1] + rows[::2])
    )
    expected_counts = {row[:2] + row[3:] for row in result}
    assert {
        row[:2] + row[3:] for row in with_duplicates_df.collect()
    } == expected_counts


def test_quantiles_are_observed_totals_within_rank_tolerance(spark):
    rng = random.Random(0)
    rows = [
        {
            "store_id": rng.choice([1] * 500 + [2]),
            "currency": rng.choice([None, "USD"]),
            "total_price": rng.choice(
                [None, 0, -1, *[round(rng.expovariate(0.01), 6)] * 9]
            ),
        }
        for _ in range(50_000)
    ] + [{"store_id": 3, "currency": "JPY", "total_price": 0.29}]
    groups = defaultdict(list)
    for row in (row for row in rows if (row["total_price"] or 0) > 0):
        for store_id in (row["store_id"], None):
            groups[store_id, row["currency"]].append(Decimal(str(row["total_price"])))

    result = estimates.estimate_order_value_quantiles(
        make_feed_df(spark, "store_orders", rows)
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for row in result:
        totals = sorted(groups[row.store_id, row.currency])
        assert (row.orders, row.aov) == (
            len(totals),
            pytest.approx(float(mean(totals))),
        )
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(totals)), 1)
            assert (
                row[name]
                in totals[min_rank - 1 : math.ceil((quantile + 0.005) * len(totals))]
            )


def test_top_keywords_aggregate_normalized_queries_across_stores(spark):
    query_impressions = [
        ("Tent", 4),
        ("tent\t", 6),
        ("rare", 9),
        ("big", 9981),
        ("big", -5),
    ]
    query_impressions += [(" ", 9), (None, 9)]
    rows = [
        {"store_id": store_id, "query": query, "impressions": impressions}
        for store_id, (query, impressions) in enumerate(query_impressions)
    ]
    result_df = estimates.find_top_keywords(make_feed_df(spark, "organic_search", rows))
    assert sorted(result_df.collect()) == [("big", 9981, 10_000), ("tent", 10, 10_000)]
