"""Test jump consistent hashing against the published algorithm, and slot assignment per shard."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import has_same_rows, table
from tillwise.llm.sharding import (
    assign_shards,
    jump_hash_sql,
    assign_slots,
    write_shards,
)


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def keys_by_slot(df):
    shards = defaultdict(list)
    for row in df.orderBy("slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.doc_id)
    return shards


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    shards = table(spark, [(key, "") for key in keys]).selectExpr(
        "doc_id", *(jump_hash_sql("doc_id", count) for count in shard_counts)
    )
    assert has_same_rows(
        shards,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


@pytest.mark.parametrize("key", ["id", "concat('name ', id)"])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark, key):
    df = spark.range(9000).selectExpr(f"{key} AS `the.key`")
    assignments = assign_shards(
        assign_shards(df, "the.key", 8), "the.key", 9, into="grown"
    ).collect()
    assert all(row.grown in (row.shard, 8) for row in assignments)
    sizes = Counter(row.grown for row in assignments)
    assert len(sizes) == 9 and all(880 < size < 1120 for size in sizes.values())


def test_slots_follow_key_order_without_python_udfs(spark):
    sharded = assign_shards(spark.range(500).toDF("doc_id").repartition(5), "doc_id", 3)
    with_slots = assign_slots(sharded, "doc_id")
    assert keys_by_slot(with_slots) == {
        shard: [key for key in range(500) if reference_jump_hash(key, 3) == shard]
        for shard in range(3)
    }
    for df in (sharded, with_slots):
        assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_get_contiguous_slots(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded = assign_shards(spark.range(900).selectExpr("5L AS doc_id"), "doc_id", 8)
    assert keys_by_slot(assign_slots(sharded, "doc_id")) == {
        reference_jump_hash(5, 8): [5] * 900
    }


def test_edge_case_rows(spark, odd_documents, no_documents, tmp_path):
    stale = odd_documents.selectExpr("*", "'stale' AS shard", "'stale' AS slot")
    with_slots = assign_slots(assign_shards(stale, "doc_id", 4), "doc_id")
    expected = [
        (*row, reference_jump_hash(row.doc_id or 0, 4))
        for row in odd_documents.collect()
    ]
    assert has_same_rows(with_slots.drop("slot"), expected)
    assert keys_by_slot(with_slots)[0][:2] == [None, None]
    assert (
        assign_slots(assign_shards(no_documents, "doc_id", 4), "doc_id").collect() == []
    )

    written = write_shards(odd_documents, "doc_id", 4, str(tmp_path / "shards"))
    assert has_same_rows(spark.read.parquet(str(tmp_path / "shards")), expected)
    assert has_same_rows(written, expected)
    assert (
        write_shards(no_documents, "doc_id", 4, str(tmp_path / "none")).collect() == []
    )
