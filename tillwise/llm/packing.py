"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows plus a remainder. The
pieces are hash-partitioned into pools of bounded size. A single task packs each pool, placing the
longest piece first into the open sequence with the least remaining capacity that still fits it.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import (
    split_batches,
    from_binary_array,
    make_row_udf,
    run_indices_and_offsets,
    to_binary_array,
)
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    PARTITION_ID_EXPR,
    TEXT_BYTES_EXPR,
    select_with_key,
    settle,
)
from tillwise.llm.tokens import MAX_BATCH_TEXT_BYTES, TextEncoder
from tillwise.operators.relational import with_columns, project, aggregate_by
from tillwise.operators.skew import lookup

CONTEXT_WINDOW = 2048
DOCUMENTS_PER_POOL = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    window: int = CONTEXT_WINDOW,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences of up to ``window`` tokens.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ``ids`` as little-endian uint32 values, its ``sequence_id``,
    and its ``offset`` in that sequence (pieces are contiguous from 0). The result is independent of
    input partitioning unless more than ``documents_per_pool`` rows share an ID.

    Null or empty text is encoded as just the end token. Pieces of equal length are ordered by
    ``doc_id``, nulls last. Duplicate rows are each packed, other columns are ignored, and empty
    input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    pools = max(ceil(documents.count() / documents_per_pool), 1)
    salted_df = _salt_hot_keys(
        select_with_key(documents, doc_id=DOC_ID_EXPR, text=TEXT_BYTES_EXPR),
        documents_per_pool,
    )
    pieces = salted_df.mapInArrow(
        partial(_tokenize_and_split, encoder, window),
        f"{_PIECE_SCHEMA}, variant bigint",
    )
    pooled_df = with_columns(
        pieces, pool=f"pmod(xxhash64(doc_id, variant, start), {pools})"
    )
    sorted_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool",
        pooled_df["length"].desc(),
        pooled_df["doc_id"].asc_nulls_last(),
        "variant",
        "start",
    )
    return sorted_df.drop("variant").mapInArrow(
        partial(_pack_best_fit, window, pools, encoder.dtype),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``input_ids`` and piece ``lengths``.

    Each sequence is padded to ``window`` unless its length is already a power of two. Empty input
    produces empty output.
    """
    grouped_df = aggregate_by(
        pieces,
        ["sequence_id"],
        parts="array_sort(collect_list(struct(offset, length, ids)))",
    )
    concat_and_pad_udf = make_row_udf(
        partial(_concat_and_pad, pad_id, window), "array<int>"
    )
    sequences_df = grouped_df.withColumn("input_ids", concat_and_pad_udf("parts.ids"))
    return project(sequences_df, "sequence_id", "input_ids", lengths="parts.length")


class OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._window = window
        self._count = 0
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._first_leaf = 1 << window.bit_length()
        # Leaf i stores i if some sequence has that remaining capacity, otherwise 0.
        # Each internal node stores the maximum of its children.
        self._tree = [0] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence or a new one, and return (sequence, offset)."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._by_room[capacity].pop()
            self._update(capacity)
        else:
            capacity = self._window
            sequence_index = self._count
            self._count += 1
        if capacity > length:
            self._by_room[capacity - length].append(sequence_index)
            self._update(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _update(self, capacity: int) -> None:
        tree = self._tree
        node = self._first_leaf + capacity
        tree[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _salt_hot_keys(texts_df: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Salt ``variant`` with the partition ID for keys with more than ``max_rows_per_key`` rows.

    Without salting, any number of identical rows would hash to the same pool and cause skew.
    """
    hot_keys_df = settle(
        aggregate_by(
            texts_df, ["doc_key"], crowded=f"count(*) > {max_rows_per_key}"
        ).filter("crowded")
    )
    flagged_df = lookup(
        with_columns(texts_df, part=PARTITION_ID_EXPR),
        hot_keys_df,
        ["doc_key"],
        ["variant", "part"],
    )
    variant_expr = "if(crowded, xxhash64(variant, part), variant)"
    return project(flagged_df, "doc_id", "text", variant=variant_expr)


def _tokenize_and_split(
    encoder: TextEncoder, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_TEXT_BYTES):
        token_ids, doc_bounds = encoder.encode(batch["text"])
        token_counts = np.diff(doc_bounds)
        row_indices, piece_indices = run_indices_and_offsets(-(-token_counts // window))
        piece_bounds = np.append(
            doc_bounds[row_indices] + piece_indices * window, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": piece_indices * window,
                "length": np.diff(piece_bounds),
                "doc_tokens": token_counts[row_indices],
                "ids": to_binary_array(token_ids, piece_bounds),
                "variant": batch["variant"].take(row_indices),
            }
        )


def _pack_best_fit(
    window: int, pools: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a sorted stream of pieces, keeping only the current pool's open sequences in memory."""
    current_pool = open_sequences = None
    for batch in split_batches(batches, "ids", MAX_BATCH_TEXT_BYTES):
        placements = []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool = pool
                open_sequences = OpenSequences(window)
            sequence_index, offset = open_sequences.place(length)
            placements.append((sequence_index * pools + pool, offset))
        sequence_ids, offsets = zip(*placements)
        token_ids, piece_bounds = from_binary_array(batch["ids"], dtype)
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                },
                "ids": to_binary_array(token_ids.astype("<u4"), piece_bounds),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )


def _concat_and_pad(pad_id: int, window: int, parts: list[bytes]) -> np.ndarray:
    token_ids = np.frombuffer(b"".join(parts), "<i4")
    pad_length = 0 if len(token_ids).bit_count() == 1 else window - len(token_ids)
    return np.pad(token_ids, (0, pad_length), constant_values=pad_id)
