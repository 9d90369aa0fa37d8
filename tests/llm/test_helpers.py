"""Test the shared corpus helpers: materialization, salted joins, Bloom filters and varints."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tillwise.llm import documents
from tillwise.llm.batches import decode_varints, encode_varints
from tillwise.llm.documents import KEY_COLUMNS, salted_join, select_with_key, settle
from tillwise.llm.key_filter import broadcast_bloom_filter

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_restore_shuffle_cleanup_conf(spark, monkeypatch):
    first_df = spark.range(1)
    second_df = spark.range(2)
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    write_started, can_finish = (
        {id(df): Event() for df in (first_df, second_df)} for _ in range(2)
    )

    def fake_materialize(df, **_):
        write_started[id(df)].set()
        assert can_finish[id(df)].wait(60)
        return spark.conf.get(SHUFFLE_CLEANUP_CONF)

    monkeypatch.setattr(documents, "materialize", fake_materialize)
    with ThreadPoolExecutor(2) as pool:
        futures = {}
        for df in (first_df, second_df):
            futures[id(df)] = pool.submit(settle, df)
            assert write_started[id(df)].wait(60)
        for key, future in futures.items():
            can_finish[key].set()
            assert future.result() == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"


@pytest.mark.parametrize(
    ("bytes_per_task", "join"), [(1 << 20, "ShuffledHash"), (1, "SortMerge")]
)
def test_salted_join_spreads_skewed_key_across_tasks(
    spark, configure, monkeypatch, bytes_per_task, join
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(documents, "_HASHED_BYTES_PER_TASK", bytes_per_task)
    docs_df = settle(
        table(spark, [(None, "crowd")] * 2000 + [(1, "a"), (2, "b")]).repartition(8)
    )
    keyed_df = select_with_key(docs_df, text="text")
    findings_df = settle(
        keyed_df.filter("text <> 'b'").distinct().toDF(*KEY_COLUMNS, "finding")
    )
    joined_df = salted_join(keyed_df, findings_df, "left", rows_per_salt=100)
    assert f"{join}Join" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert dict(joined_df.groupBy("finding").count().collect()) == {
        "crowd": 2000,
        "a": 1,
        None: 1,
    }
    by_task = joined_df.selectExpr("spark_partition_id() AS task", "finding").groupBy(
        "task", "finding"
    )
    assert max(row["count"] for row in by_task.count().collect()) <= 1000


@pytest.mark.parametrize(
    ("max_bytes", "false_hits"), [(1 << 20, 0.03), (4000, 0.5), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, false_hits
):
    present, absent = np.arange(-10_000, 10_000).reshape(-1, 2).T << 40
    keys_df = spark.createDataFrame(pa.table({"key": present}))
    bloom_filter = broadcast_bloom_filter(
        keys_df, "key", len(present), 12, max_bytes
    ).value
    assert bloom_filter.cells.nbytes <= max(max_bytes, 8)
    assert len(bloom_filter.passing(present)) == len(present)
    assert len(bloom_filter.passing(absent)) <= false_hits * len(absent)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip_per_row(rows):
    values = np.array(sum(rows, []), np.int64)
    encoded = encode_varints(values, np.cumsum([0, *map(len, rows)]))
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows
    assert decode_varints(encoded).tolist() == values.tolist()
