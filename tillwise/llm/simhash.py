"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each
segment therefore gets an index, which is probed with a small Hamming ball around each of its
values, and the candidates are verified on all 64 bits. Most values in a ball are not in the index,
so probes pass through a size-bounded Bloom filter and only possible hits are shuffled.

To limit skew, no task processes a large group in full: equal fingerprints are indexed once, hot
index keys are split into tiles, and each task emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwise.llm.batches import make_row_udf, chunk_by_size, run_indices_and_offsets
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    KEY_COLUMNS,
    PARTITION_ID_EXPR,
    TEXT_BYTES_EXPR,
    salted_join,
    select_with_key,
    settle,
)
from tillwise.llm.forests import spanning_forest
from tillwise.llm.key_filter import MAX_FILTER_BYTES, broadcast_bloom_filter
from tillwise.operators.components import connected_components
from tillwise.operators.relational import with_columns, project, aggregate_by
from tillwise.operators.skew import lookup, top_n_per_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 512

_SEED = 42
_MAX_SHINGLES_PER_CHUNK = 1 << 15
_MAX_PAIRS_PER_CHUNK = 1 << 19
_FILTER_BITS_PER_ENTRY = 12
_INDEX_KEY = ["segment", "value"]
_PROBE_SCHEMA = (
    "segment int, own_value bigint, own_tile int, seekers array<bigint>, value bigint"
)


class Segment(NamedTuple):
    """A range of fingerprint bits and the Hamming radius used to probe its index."""

    bits: range
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most ``radius`` of the segment's bits."""
        distances = range(self.radius + 1)
        return [
            _build_bitmask(flipped)
            for distance in distances
            for flipped in combinations(self.bits, distance)
        ]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component
    is labelled with its smallest id. Null texts and texts without words have fingerprint 0 and are
    matched like any other. ``component_id`` is null only if all ids in the component are null.

    Duplicate rows each get an output row, and different texts with the same id are grouped
    independently. Other columns are not read. Empty input gives an empty result.
    """
    grouped_df = _add_representatives(documents, shingle_words, max_distance, tile_size)
    return project(grouped_df, "doc_id", "fingerprint", component_id="leader.doc_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns.

    Ties on id are broken by hashes of the text and of the other columns.
    """
    grouped_df = _add_representatives(documents, shingle_words, max_distance, tile_size)
    representatives_df = grouped_df.filter(
        "doc_key = leader.doc_key AND variant = leader.variant"
    )
    representative_keys_df = settle(
        aggregate_by(representatives_df, KEY_COLUMNS, copies="count(*)")
    )
    # Tie-breaking sorts rows with their texts, so apply it only to duplicated representative keys.
    duplicate_keys_df = settle(representative_keys_df.filter("copies > 1"))
    keyed_df = with_columns(
        select_with_key(documents, row="struct(*)"), part=PARTITION_ID_EXPR
    )
    untied_df, tied_df = (
        lookup(keyed_df, duplicate_keys_df, KEY_COLUMNS, ["part"], how)
        for how in ("anti", "semi")
    )
    deduplicated_df = top_n_per_key(tied_df, KEY_COLUMNS, ["xxhash64(string(row))"], 1)
    return (
        salted_join(untied_df, representative_keys_df, "semi")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def plan_segments(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Split the 64 bits into the segments that minimize probes plus expected false positives.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so every candidate split
    finds all pairs within that distance.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def build_segments(num_segments: int) -> list[Segment]:
        bit_ranges = pairwise(64 * i // num_segments for i in range(num_segments + 1))
        distance_ranges = pairwise(
            (max_distance + 1) * i // num_segments for i in range(num_segments + 1)
        )
        return [
            Segment(range(*bounds), end - start - 1)
            for bounds, (start, end) in zip(bit_ranges, distance_ranges)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            comb(len(bits), distance) * (1 + num_fingerprints / 2 ** len(bits))
            for bits, radius in segments
            for distance in range(radius + 1)
        )

    return min(map(build_segments, range(1, max_distance // 2 + 2)), key=estimate_cost)


def build_fingerprint_edges(
    distinct: DataFrame,
    segments: list[Segment],
    max_distance: int,
    tile_size: int = TILE_SIZE,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all near-duplicate pairs."""
    masks_expr = _long_array_sql(_build_bitmask(segment.bits) for segment in segments)
    entries_df = project(
        distinct.selectExpr(
            "fingerprint", f"posexplode({masks_expr}) AS (segment, mask)"
        ),
        "fingerprint",
        "segment",
        value="fingerprint & mask",
    )
    tile_counts_df = aggregate_by(
        entries_df, _INDEX_KEY, tiles=f"int(ceil(count(*) / {tile_size}))"
    )
    hot_keys_df = settle(tile_counts_df.filter("tiles > 1"))
    tiled_df = with_columns(
        lookup(entries_df, hot_keys_df, _INDEX_KEY, ["fingerprint"]),
        tile="pmod(hash(fingerprint), nvl(tiles, 1))",
    )
    index_df = settle(
        aggregate_by(
            tiled_df, [*_INDEX_KEY, "tile"], members="collect_list(fingerprint)"
        )
    )

    bloom_filter = broadcast_bloom_filter(
        index_df, "value", index_df.count(), _FILTER_BITS_PER_ENTRY, filter_bytes
    )
    probes_df = index_df.mapInArrow(
        partial(_generate_probes, segments, bloom_filter), _PROBE_SCHEMA
    )
    tiled_probes_df = with_columns(
        lookup(probes_df, hot_keys_df, _INDEX_KEY, ["own_value", "own_tile"]),
        tile="explode(sequence(0, if(value = own_value, own_tile, nvl(tiles, 1) - 1)))",
    ).filter("value < own_value OR tile < own_tile OR size(seekers) > 1")
    candidates_df = tiled_probes_df.join(index_df, [*_INDEX_KEY, "tile"]).select(
        "seekers", "members"
    )
    verify_fn = partial(_verify_candidates, max_distance)
    return candidates_df.mapInArrow(verify_fn, "node bigint, other bigint").distinct()


def _add_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    fingerprint_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    texts_df = select_with_key(documents, doc_id=DOC_ID_EXPR, text=TEXT_BYTES_EXPR)
    fingerprints_df = settle(
        texts_df.select(
            *KEY_COLUMNS, "doc_id", fingerprint_udf("text").alias("fingerprint")
        )
    )
    doc_ref_expr = "struct(doc_key, variant, doc_id)"
    distinct_df = settle(
        aggregate_by(
            fingerprints_df,
            ["fingerprint"],
            least=f"min({doc_ref_expr})",
            copies="count(*)",
        )
    )

    segments = plan_segments(max_distance, distinct_df.count())
    edges_df = build_fingerprint_edges(distinct_df, segments, max_distance, tile_size)
    # Connected components are computed per store_id, so use one constant id for the whole corpus.
    components_df = connected_components(with_columns(edges_df, store_id="0L"))
    labelled_df = settle(
        distinct_df.join(
            project(components_df, "component", fingerprint="node"),
            "fingerprint",
            "left",
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "least", "nvl(component, fingerprint) AS component")
    )
    representatives_df = aggregate_by(labelled_df, ["component"], leader="min(least)")
    mapping_df = lookup(
        labelled_df, representatives_df, ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    grouped_df = lookup(
        fingerprints_df, settle(mapping_df), ["fingerprint"], KEY_COLUMNS
    )
    return with_columns(grouped_df, leader=f"nvl(leader, {doc_ref_expr})")


def _generate_probes(
    segments: list[Segment], occupied: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each tile once per value in its Hamming ball that passes the Bloom filter."""
    masks_by_segment = [np.array(segment.ball(), np.int64) for segment in segments]
    for batch in batches:
        tiles = batch.rename_columns(["segment", "own_value", "own_tile", "seekers"])
        segment_ids = batch["segment"].to_numpy()
        values = batch["value"].to_numpy()
        for segment_id, masks in enumerate(masks_by_segment):
            row_indices = np.flatnonzero(segment_ids == segment_id)
            for chunk in chunk_by_size(
                np.full(len(row_indices), len(masks)), _MAX_PAIRS_PER_CHUNK
            ):
                source_values = values[row_indices[chunk], None]
                probe_values = source_values ^ masks
                # Matching is symmetric, so probe only from the greater value to avoid duplicates.
                probe_indices = np.flatnonzero(probe_values <= source_values)
                probe_indices = probe_indices[
                    occupied.value.passing(probe_values.take(probe_indices))
                ]
                source_tiles = tiles.take(
                    row_indices[chunk][probe_indices // len(masks)]
                )
                yield source_tiles.append_column(
                    "value", pa.array(probe_values.take(probe_indices))
                )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_columns = batch["seekers"], batch["members"]
        queries, members = (column.values.to_numpy() for column in list_columns)
        query_offsets, member_offsets = (
            column.offsets.to_numpy().astype(np.int64) for column in list_columns
        )
        member_counts = np.diff(member_offsets)
        pair_counts = np.diff(query_offsets) * member_counts
        forest = np.empty((2, 0), np.int64)
        for chunk in chunk_by_size(pair_counts, _MAX_PAIRS_PER_CHUNK):
            row_indices, pair_indices = run_indices_and_offsets(pair_counts[chunk])
            query_indices, member_indices = np.divmod(
                pair_indices, member_counts[chunk][row_indices]
            )
            left = queries[query_offsets[chunk][row_indices] + query_indices]
            right = members[member_offsets[chunk][row_indices] + member_indices]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            forest = spanning_forest(
                np.hstack([forest, [left[is_match], right[is_match]]])
            )
        yield pa.record_batch({"node": forest[0], "other": forest[1]})


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _long_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
