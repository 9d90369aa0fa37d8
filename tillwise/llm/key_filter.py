"""A blocked Bloom filter over a table's 64-bit keys, to avoid shuffling rows that cannot match.

Each key sets a few bits in one 64-bit cell (Putze, Sanders and Singler, 2007). The filter's size is
capped. Overfilling it raises the false positive rate but never causes false negatives, so results
do not depend on its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwise.operators.relational import aggregate_by

MAX_FILTER_BYTES = 64 << 20

_MAX_BITS_SET = 8
# The multipliers of SplitMix64's finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets up to ``bits_set`` bits in one 64-bit cell."""

    cells: np.ndarray
    bits_set: int

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be present."""
        cells = self.cells[_cell_indices(keys, len(self.cells))]
        candidates = np.flatnonzero(cells)
        return candidates[
            _bit_masks(keys[candidates], self.bits_set) & ~cells[candidates] == 0
        ]


def broadcast_bloom_filter(
    df: DataFrame,
    column: str,
    num_keys: int,
    bits_per_key: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Broadcast:
    """Build and broadcast a ``BloomFilter`` of a column, collecting at most one row per cell."""
    num_cells = max(min(num_keys * bits_per_key // 64, max_bytes // 8), 1)
    bits_set = min(max(round(28 * num_cells / max(num_keys, 1)), 1), _MAX_BITS_SET)
    entries = df.select(column).mapInArrow(
        partial(_compute_filter_entries, num_cells, bits_set), "cell int, bits bigint"
    )
    cell_masks = aggregate_by(entries, ["cell"], bits="bit_or(bits)").toArrow()
    cells = np.zeros(num_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(BloomFilter(cells, bits_set))


def _compute_filter_entries(
    size: int, bits_set: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cell_indices = _cell_indices(keys, size)
        masks = _bit_masks(keys, bits_set)
        yield pa.record_batch(
            {"cell": cell_indices.astype(np.int32), "bits": masks.view(np.int64)}
        )


def _cell_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (_mix_hash(keys.view(np.uint64)) >> 32) * size >> 32


def _bit_masks(keys: np.ndarray, bits_set: int) -> np.ndarray:
    hashes = _mix_hash(~keys.view(np.uint64))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(bits_set):
        masks |= 1 << (hashes >> 6 * i & 63)
    return masks


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        keys = (keys ^ keys >> 29) * multiplier
    return keys ^ keys >> 32
