"""Word-level longest common prefixes (LCP) between passages of the same family.

Sorting makes passages with a common prefix adjacent, so comparing neighbours is sufficient. The
sorted rows are split into ranges at arbitrary boundaries, and a task processes one range at a time.
A passage shares no more with a passage outside its range than with the range's first or last one.
That boundary prefix is its ``stub``. A range has few distinct stubs; they are compared recursively,
and the results are joined back to the passages.

A passage has a ``family``, the ``POSITION_KEY`` columns, and a ``text`` in which every word is
followed by a space.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.documents import KEY_COLUMNS, PARTITION_ID_EXPR, settle
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup

POSITION_KEY = [*KEY_COLUMNS, "start"]
RANGE_SIZE = 1 << 15

_RANGES_PER_TASK = 2
_BRANCH_POINTS_TYPE = "array<struct<length int, source struct<doc_key bigint, variant bigint, start int>>>"


def with_branch_points(passages: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Replace each passage's ``text`` with a ``forks`` array of its branch points.

    There is a branch point for each prefix ``length``, in words, at which the passage diverges from
    another. Among those of a given length, one has as its ``source`` the minimum position of all
    passages that share the prefix.
    """
    return _compute_branch_points(passages, range_size, longest_only=False)


def find_longest_matches(
    passages: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Find each passage's longest common prefix ``length`` with any that has a smaller ``doc_key``.

    ``source`` is the minimum position that shares the prefix. Unmatched passages are dropped.
    """
    earlier_matches = "filter(forks, fork -> fork.source.doc_key < doc_key)"
    longest_match = f"array_min(transform({earlier_matches}, fork -> struct(-fork.length AS shortness, fork))).fork"
    branch_points_df = _compute_branch_points(passages, range_size, longest_only=True)
    return project(
        branch_points_df,
        *POSITION_KEY,
        f"inline(array_compact(array({longest_match})))",
    )


def _compute_branch_points(
    passages: DataFrame, range_size: int, longest_only: bool
) -> DataFrame:
    row_count = passages.count()
    sort_keys = ["family", "text", *POSITION_KEY]
    is_cut = row_count > range_size
    if is_cut:
        max_partitions = int(
            passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            ceil(row_count / (_RANGES_PER_TASK * range_size)), max_partitions
        )
        partitioned_df = (
            with_columns(passages, part=PARTITION_ID_EXPR)
            .repartitionByRange(num_partitions, *sort_keys, "part")
            .drop("part")
        )
    else:
        partitioned_df = passages.repartition(1)
    schema = f"{passages.drop('text').schema.toDDL()}, forks {_BRANCH_POINTS_TYPE}, stub string"
    compare_partition = partial(
        _compare_sorted_passages, range_size, longest_only, is_cut
    )
    compared_df = settle(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            compare_partition, schema
        ),
        "snappy",
    )
    if not is_cut:
        return compared_df.drop("stub")

    boundary_df = compared_df.filter("stub IS NOT NULL")
    join_keys = ["family", "stub"]
    prefixes_df = aggregate_by(
        boundary_df, join_keys, source=f"min(struct({', '.join(POSITION_KEY)}))"
    )
    prefixes_df = settle(
        project(prefixes_df, "family", "source", "source.*", text="stub", words="stub")
    )
    self_match = "struct(size(split(words, ' ')) - 1 AS length, source)"
    # Doubling the range size at each level guarantees that the recursion ends with a single range.
    cross_range_df = project(
        _compute_branch_points(prefixes_df, 2 * range_size, longest_only=False),
        "family",
        stub="words",
        inherited=f"array_append(forks, {self_match})",
    )
    joined_df = lookup(boundary_df, settle(cross_range_df), join_keys, POSITION_KEY)
    merged_df = with_columns(joined_df, forks="forks || inherited").drop("inherited")
    return union_by_name(compared_df.filter("stub IS NULL"), merged_df).drop("stub")


def _compare_sorted_passages(
    range_size: int, longest_only: bool, is_cut: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_ranges(batches, range_size):
        texts, families = (
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["family"].to_numpy(),
        )
        # LCP array: the prefix length in words shared with the previous row; -1 at a family's start.
        lcp = np.full(len(batch), -1, np.int32)
        same_family_rows = np.flatnonzero(families[1:] == families[:-1]).tolist()
        lcp[1:][same_family_rows] = [
            _common_prefix_length(texts[row], texts[row + 1])
            for row in same_family_rows
        ]
        prefixes = (
            _boundary_prefixes(texts, lcp)
            if is_cut
            else pa.nulls(len(batch), pa.string())
        )
        branch_points = _range_branch_points(
            batch.select(POSITION_KEY), lcp, longest_only
        )
        yield batch.drop_columns("text").append_column(
            "forks", branch_points
        ).append_column("stub", prefixes)


def _iter_ranges(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        remaining = pa.concat_batches([*buffered, batch])
        while len(remaining) > size:
            yield remaining[:size]
            remaining = remaining[size:]
        buffered = [remaining]
    yield from buffered


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def _range_branch_points(
    positions: pa.RecordBatch, lcp: np.ndarray, longest_only: bool
) -> pa.Array:
    """Return each row's branch points in its range, or only the longest with an earlier document."""
    position_order = np.lexsort(
        [column.to_numpy() for column in reversed(positions.columns)]
    )
    ranks = np.argsort(position_order)
    doc_keys = positions["doc_key"].to_numpy()
    is_pending = np.ones(len(positions), bool)
    matches = [np.empty((3, 0), np.int32)]
    for length in np.unique(lcp[lcp >= 0])[::-1]:
        group_starts = np.flatnonzero(lcp < length)
        group_ids = np.cumsum(lcp < length) - 1
        has_branch = np.logical_or.reduceat(lcp == length, group_starts)
        rows = np.flatnonzero(has_branch[group_ids] & is_pending)
        sources = position_order[
            np.minimum.reduceat(ranks, group_starts)[group_ids[rows]]
        ]
        if longest_only:
            is_earlier = doc_keys[sources] < doc_keys[rows]
            rows = rows[is_earlier]
            sources = sources[is_earlier]
            is_pending[rows] = False
        matches.append(
            np.stack([rows, np.full(len(rows), length), sources], dtype=np.int32)
        )
    rows, lengths, sources = np.hstack(matches)
    row_order = np.argsort(rows, kind="stable")
    fields = [lengths[row_order], positions.take(sources[row_order]).to_struct_array()]
    branch_points = pa.StructArray.from_arrays(fields, ["length", "source"])
    return pa.ListArray.from_arrays(
        rows[row_order].searchsorted(np.arange(len(positions) + 1)), branch_points
    )


def _boundary_prefixes(texts: list[bytes], lcp: np.ndarray) -> pa.Array:
    """Return each row's longest prefix shared with the first or last row; null if in neither's family."""
    lcp_with_first = np.minimum.accumulate(np.append(texts[0].count(b" "), lcp[1:]))
    lcp_with_last = np.minimum.accumulate(np.append(texts[-1].count(b" "), lcp[:0:-1]))[
        ::-1
    ]
    lengths = np.maximum(lcp_with_first, lcp_with_last)
    prefixes = [None] * len(texts)
    for row in np.flatnonzero(lengths >= 0):
        prefixes[row] = texts[row].removesuffix(
            texts[row].split(b" ", lengths[row])[-1]
        )
    return pa.array(prefixes, pa.string())
