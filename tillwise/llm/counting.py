"""Distributed counting of 64-bit keys that returns to each sender the global totals of its keys.

Keys are sent in binary messages, one per sender and shard, where a shard is a key range. Senders
are assigned to combiner groups. Each group pre-aggregates its counts per shard, and the partial
sums are re-sharded for the final reduce. Totals return along the same route. This keeps messages
large and limits each aggregation to about one sender's number of keys, even if all senders share
a hot key.

A group is normally a few senders in the same task, so combining needs no shuffle. If that would
create so many groups that messages become too small, n senders instead form sqrt(n) groups, which
are combined through a shuffle.

The key space is processed in waves. Each wave's scratch and shuffle files are freed before the
next starts. Only its responses are retained, which take just over one byte per key.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.batches import (
    from_binary_array,
    decode_varints,
    to_binary_array,
    encode_varints,
)
from tillwise.llm.documents import settle, materialize_result
from tillwise.operators.relational import with_columns, union_by_name

NUM_WAVES = 4
MESSAGE_SCHEMA = "topic bigint, sender bigint, shard bigint, keys binary, counts binary"

Batches = Iterator[pa.RecordBatch]

# While buffering a group, a task holds as many keys as this many senders have across all waves.
_MAX_BUFFERED_SENDERS = 2
# A combined message holds about one sender's keys divided by the number of groups.
_MAX_COMBINER_GROUPS = 8192
_ROUTING_COLUMNS = ["topic", "sender", "shard"]
_COMBINED_SCHEMA = f"{MESSAGE_SCHEMA}, members array<bigint>, receipt binary"
_RESPONSE_SCHEMA = (
    "topic bigint, sender bigint, shard bigint, totals binary, kinds bigint"
)


class Wave(NamedTuple):
    """One of ``count`` equal key ranges. ``shards`` is the number of shards across all waves."""

    number: int
    count: int
    shards: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that belong to this wave."""
        return _key_range_index(keys, self.count) == self.number

    def parcels(
        self, topic: int, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Encode a sender's keys and counts as ``MESSAGE_SCHEMA`` rows, one per shard.

        The keys must be sorted, distinct and within this wave.
        """
        return _build_messages(topic, sender, keys, counts, self.shards)


def exchange_counts(
    spark: SparkSession,
    build_input: Callable[[Wave], DataFrame],
    senders: int,
    waves: int = NUM_WAVES,
    encode: Callable[[Wave, Batches], Batches] = lambda wave, parcels: parcels,
) -> DataFrame:
    """Return a response with ``totals`` for every message ``build_input`` produces in each wave.

    To build messages in Python, have ``build_input`` return the source rows and ``encode`` convert
    them to messages. The same Python worker then builds and combines them.

    Each ``topic`` is counted separately. Summing ``kinds`` over a topic's responses gives the
    number of distinct keys with a nonzero total.
    """
    if waves < 1:
        raise ValueError("waves must be positive")
    group_size = max(ceil(sqrt(senders)), 1)
    map_side_combine = senders <= _MAX_COMBINER_GROUPS * _MAX_BUFFERED_SENDERS * waves
    if map_side_combine:
        group_size = min(group_size, _MAX_BUFFERED_SENDERS * waves)
    num_groups = max(ceil(senders / group_size), 1)
    num_shards = waves * ceil(group_size / waves)

    def combine(parcels: pa.Table) -> pa.Table:
        return _combine_messages(parcels, num_shards * num_groups)

    def encode_and_combine(wave: Wave, batches: Batches) -> Batches:
        for messages in _group_messages(encode(wave, batches), group_size):
            yield from combine(messages).to_batches()

    def combine_wave(wave: Wave) -> DataFrame:
        if map_side_combine:
            return build_input(wave).mapInArrow(
                partial(encode_and_combine, wave), _COMBINED_SCHEMA
            )
        messages = build_input(wave).mapInArrow(partial(encode, wave), MESSAGE_SCHEMA)
        assigned = with_columns(messages, team=f"pmod(xxhash64(sender), {num_groups})")
        return assigned.groupBy("topic", "team", "shard").applyInArrow(
            combine, _COMBINED_SCHEMA
        )

    def run_wave(wave_index: int) -> DataFrame:
        combined = settle(
            combine_wave(Wave(wave_index, waves, num_shards)), "uncompressed"
        )
        partial_sums = combined.filter("keys IS NOT NULL").drop("members", "receipt")
        reduced = partial_sums.groupBy("topic", "shard").applyInArrow(
            _reduce_counts, _RESPONSE_SCHEMA
        )
        # A group's responses arrive in any order, so they retain their own shard as a sort key.
        responses = with_columns(reduced, pool=f"shard div {num_groups}").groupBy(
            "topic", "sender", "pool"
        )
        receipts = (
            combined.filter("receipt IS NOT NULL")
            .drop("keys", "counts")
            .groupBy(*_ROUTING_COLUMNS)
        )
        return receipts.cogroup(responses).applyInArrow(
            _distribute_totals, _RESPONSE_SCHEMA
        )

    return union_by_name(
        *(materialize_result(spark, partial(run_wave, i)) for i in range(waves))
    )


def read_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals from all responses for one sender and topic, in key order."""
    return decode_varints(answers.sort_by("shard")["totals"])


def _key_range_index(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    return ((keys >> 32) * num_ranges >> 32).view(np.int64)


def _build_messages(
    topic: int, sender: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    shard_ids = _key_range_index(keys, num_shards)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {
            "topic": np.full(len(shard_starts), topic),
            "sender": np.full(len(shard_starts), sender),
            "shard": shard_ids[shard_starts],
            "keys": to_binary_array(keys, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _group_messages(batches: Batches, group_size: int) -> Iterator[pa.Table]:
    """Yield a task's messages grouped by topic and shard, at most ``group_size`` at a time."""
    buffers = defaultdict(list)
    for batch in batches:
        for row, group_key in enumerate(
            zip(batch["topic"].to_pylist(), batch["shard"].to_pylist())
        ):
            buffers[group_key].append(batch.slice(row, 1))
            if len(buffers[group_key]) == group_size:
                yield pa.Table.from_batches(buffers.pop(group_key))
    yield from map(pa.Table.from_batches, buffers.values())


def _combine_messages(parcels: pa.Table, num_shards: int) -> pa.Table:
    """Return a group's partial sums as messages, plus a receipt of the keys each member sent."""
    # The first member serves as the group id; it is in no other group for this topic and shard.
    topic, group_id, shard = (parcels[name][0].as_py() for name in _ROUTING_COLUMNS)
    keys, offsets = from_binary_array(parcels["keys"], "<u8")
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.bincount(key_indices, decode_varints(parcels["counts"])).astype(np.int64)
    # Offsetting the indices per member makes them increase in small steps, for delta encoding.
    positions = key_indices + np.repeat(
        np.arange(len(parcels)) * len(distinct_keys), np.diff(offsets)
    )
    receipt = {
        "topic": [topic],
        "sender": [group_id],
        "shard": [shard],
        "members": [parcels["sender"].to_numpy()],
        "receipt": encode_varints(
            np.diff(positions, prepend=0), np.array([0, len(positions)])
        ),
    }
    messages = pa.table(
        _build_messages(topic, group_id, distinct_keys, sums, num_shards)
    )
    return pa.concat_tables([messages, pa.table(receipt)], promote_options="default")


def _reduce_counts(parcels: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(parcels["keys"], "<u8")
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, decode_varints(parcels["counts"])).astype(
        np.int64
    )
    return _build_responses(
        parcels.select(_ROUTING_COLUMNS),
        totals[key_indices],
        offsets,
        np.count_nonzero(totals),
    )


def _distribute_totals(receipt: pa.Table, answers: pa.Table) -> pa.Table:
    totals = read_totals(answers)
    members = receipt["members"][0].values
    positions = np.cumsum(decode_varints(receipt["receipt"]))
    offsets = np.searchsorted(positions, np.arange(len(members) + 1) * len(totals))
    routing = (
        receipt.select(_ROUTING_COLUMNS)
        .take([0] * len(members))
        .set_column(1, "sender", members)
    )
    num_distinct = answers["kinds"].to_numpy().sum()
    return _build_responses(
        routing, totals[positions % len(totals)], offsets, num_distinct
    )


def _build_responses(
    routing: pa.Table, totals: np.ndarray, offsets: np.ndarray, num_distinct: int
) -> pa.Table:
    responses = routing.append_column("totals", encode_varints(totals, offsets))
    return responses.append_column(
        "kinds", pa.array(np.pad([num_distinct], (0, len(routing) - 1)))
    )
