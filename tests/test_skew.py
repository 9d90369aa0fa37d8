"""Tests for the skew-handling operators: results against brute force, and physical plans."""

import random
from itertools import accumulate, groupby
from statistics import median

import pytest

from tillwise.operators.relational import aggregate_by
from tillwise.operators.skew import (
    exact_median,
    lookup,
    with_running_totals,
    top_n_per_key,
)
from tillwise.plans.weekly import queries as weekly
from tillwise.sources.scratch import materialize


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_median_is_exact_for_every_group(spark, without_broadcasts):
    rng = random.Random(0)
    groups = {
        1: [10.0, 60.0, 100.0, 200.0],
        2: [7.0],
        3: [0.0] * 30_000 + [1e9] * 30_000,
        4: [rng.lognormvariate(0, 3) for _ in range(120_000)],
        5: [float(rng.randrange(-50, 50)) for _ in range(70_001)],
        **{size + 10: [rng.random() for _ in range(size)] for size in range(1, 40)},
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, value double")
    medians = dict(exact_median(df, ["key"], "value", spread_by=["value"]).collect())
    assert medians == {key: median(values) for key, values in groups.items()}


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = sorted(
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(3), n) for n in range(3000)
    )
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key int, tier int, n int")
    result_df = with_running_totals(df, ["key"], ["tier", "n"], so_far="n")
    expected = {}
    for _, group in groupby(rows, key=lambda row: row[0]):
        values = [n for _, _, n in group]
        expected |= {
            n: (running_total, sum(values))
            for n, running_total in zip(values, accumulate(values))
        }
    assert {
        row.n: (row.so_far, row.total_so_far) for row in result_df.collect()
    } == expected


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "nullif(id, 0) AS n")
    top_df = top_n_per_key(df, ["key"], ["n"], 2)
    assert sorted(top_df.collect()) == [(0, 2, 1), (0, 4, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in get_final_plan(top_df).partition("Exchange")[2]


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows share the same store and day."""
    columns = (
        "if(id % 2 = 0, 0, id % 999) AS store_id",
        "id % 2 * id AS day",
        "md5(string(id)) t",
    )
    return materialize(spark.range(0, 200_000, 1, 8).selectExpr(*columns))


def test_small_lookup_table_is_broadcast(lopsided):
    sizes_df = aggregate_by(lopsided, ["store_id"], size="count(*)")
    plan = get_final_plan(
        lookup(lopsided, sizes_df, ["store_id"], ["day"]).selectExpr("sum(size)")
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_aqe_splits_hot_key_when_salting_is_ineffective(
    lopsided, without_broadcasts, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )
    sizes_df = aggregate_by(lopsided, ["store_id"], size="count(*)")
    joined_df = lookup(lopsided, sizes_df, ["store_id"], ["day"])
    result_df = aggregate_by(
        joined_df, ["store_id"], size="max(size)", found="count(t)"
    )
    assert "skew=true" in get_final_plan(result_df)
    assert all(row.size == row.found for row in result_df.collect())


def test_weekly_scans_push_down_date_filter_and_prune_columns(
    spark, thirty_stores, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(weekly.period_summary(spark, thirty_stores))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and thirty_stores in line
    ]
    assert len(scans) == 4
    assert all("GreaterThanOrEqual(report_date," in scan for scan in scans)
    assert not any("query" in scan or "campaign" in scan for scan in scans)
    assert plan.count("Exchange hashpartitioning") == 1
