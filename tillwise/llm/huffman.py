"""Length-limited canonical Huffman codes, with vectorized encoding and decoding of id arrays."""

from functools import cached_property

import numpy as np

# A code plus the preceding bits in its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, at most ``max_bits``, or 0 if its count is zero.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). On tied counts, the lower id is
    treated as less frequent. If only one id is used, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in {max_bits} bits (at most {MAX_CODE_LENGTH})"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)

    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id lengths. Codes ascend by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Decode table entries per code: the number of maximum-length bit patterns it is a prefix of.
        self._shares = 1 << (self._bits - lengths[self._ranked].astype(np.int64))

    def encode(self, ids: np.ndarray, stride: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded ids, MSB first, and the bit offset of every ``stride``-th id."""
        bit_lengths = self.lengths.take(ids)
        if not bit_lengths.all():
            raise ValueError("An id has no code")
        ends = np.cumsum(bit_lengths, dtype=np.uint64)
        starts = ends - bit_lengths
        if not len(ids):
            return b"", starts
        # A code starts in one 32-bit word and may extend into the next.
        shifted = self._codes.take(ids) >> (starts & 31)
        word_indices = starts >> 5
        group_starts = np.flatnonzero(
            np.concatenate([[True], word_indices[1:] != word_indices[:-1]])
        )
        word_pairs = np.bitwise_or.reduceat(shifted, group_starts)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8],
            starts[::stride],
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, stride: int, count: int
    ) -> np.ndarray:
        """Decode ``count`` ids, starting at the first of the given consecutive checkpoints.

        All checkpoints are decoded in lockstep, with one table lookup per id.
        """
        table_ids, table_lengths = self._table
        # The last checkpoint may have fewer ids than the others, so it reads into the padding.
        padded = data + bytes(stride * self._bits // 8 + 5)
        words_by_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        offsets = checkpoints.astype(np.int64)
        ids = np.empty((min(stride, count), len(offsets)), table_ids.dtype)
        for row in ids:
            lookahead = words_by_byte.take(offsets >> 3) << (offsets & 7).astype(
                np.uint32
            )
            table_indices = (lookahead >> (32 - self._bits)).astype(np.int64)
            row[:] = table_ids.take(table_indices)
            offsets += table_lengths.take(table_indices)
        return ids.T.reshape(-1)[:count]

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ranked] = np.cumsum(self._shares) - self._shares
        return codes << (64 - self._bits)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decode table, mapping each lookahead bit pattern to an id and its code length."""
        ids = np.resize(np.repeat(self._ranked, self._shares), 1 << self._bits)
        return ids.astype(np.min_scalar_type(len(self.lengths))), self.lengths[ids]
