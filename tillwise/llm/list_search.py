"""Similarity self-join over the inverted lists of a vector index.

Every vector is a member of its nearest list and a query (``seeker`` in column names) against its
few nearest lists. The full vector is shuffled only to its own list; a probe carries just the
quantized code. Each member builds lookup tables that give its distance to every query's code. A
pair is a candidate if that distance is within the code's ``reach`` bound, so quantization loses no
pairs; only the choice of probed lists affects recall. Full vectors are then fetched for the few
nodes that have a candidate, and pairs are verified by double-precision cosine similarity.

Oversized lists are split into tiles, and each task emits link counts and a spanning forest instead
of the individual links. Vectors within half the threshold angle of the same hub are guaranteed to
link with each other. They are searched against all other vectors, but links among them are only
counted, so the cost of a cluster of near-duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import from_binary_array, to_binary_array
from tillwise.llm.documents import settle
from tillwise.llm.forests import union_components
from tillwise.llm.quantizers import InvertedIndex, compute_asymmetric_distances
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup

_TILE_KEY = ["list", "member_tile", "seeker_tile"]
_SHORTLIST_KEY = ["first_member", "first_seeker"]
_ENCODED_SCHEMA = "vector binary, lists array<bigint>, code binary, hub bigint"
_SHORTLIST_SCHEMA = (
    "first_member bigint, first_seeker bigint, node bigint, is_member boolean"
)
_LINK_SCHEMA = "node bigint, other bigint, links bigint"
# Lists are searched in waves, each shuffling about this multiple of the total vector size.
_COPIES_PER_WAVE = 2
_ADDRESS_BYTES = 16
_QUERIES_PER_MEMBER = 32
_SHORTLISTED_PER_MEMBER = 4
_MAX_VALUES_PER_CHUNK = 1 << 20
# Chunk sizes that keep the members' lookup tables and their distances to the codes in CPU cache.
_TABLES_AT_ONCE, _CODES_AT_ONCE = 256, 512


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalized rows."""
    return _normalize_rows(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def index_vectors(vectors: DataFrame, index: InvertedIndex) -> DataFrame:
    """Assign each row a node ID, its nearest lists, a code and a hub, and materialize the result.

    The ``vector`` column is converted to binary, which Spark moves much faster than an array.
    """
    schema = f"{vectors.drop('vector').schema.toDDL()}, {_ENCODED_SCHEMA}"
    encoded = vectors.mapInArrow(partial(_encode_vectors, index), schema)
    return settle(with_columns(encoded, node="monotonically_increasing_id()"), "snappy")


def search_lists(nodes: DataFrame, index: InvertedIndex, tile_size: int) -> DataFrame:
    """Return rows with a ``node``, a partial count of its ``links``, and a connected ``other`` node.

    A link to a node that represents several ``copies`` is counted once per copy.
    """
    vectors_per_wave = _COPIES_PER_WAVE * nodes.count()
    shortlists = _build_shortlists(nodes, index, tile_size, vectors_per_wave)
    vectors = nodes.select("node", "copies", "vector", "hub", "lists")

    def verify_group(rows: pa.Table) -> pa.Table:
        is_member = pc.field("is_member")
        return _verify_shortlist(index, rows.filter(is_member), rows.filter(~is_member))

    def rerank_wave(wave_filter: str) -> DataFrame:
        with_vectors = shortlists.filter(wave_filter).join(vectors, "node")
        return with_vectors.groupBy(*_SHORTLIST_KEY).applyInArrow(
            verify_group, _LINK_SCHEMA
        )

    links = _run_in_waves(
        rerank_wave, _SHORTLIST_KEY, ceil(shortlists.count() / vectors_per_wave)
    )
    return union_by_name(*links, _link_within_hubs(nodes))


def _build_shortlists(
    nodes: DataFrame, index: InvertedIndex, tile_size: int, vectors_per_wave: int
) -> DataFrame:
    """Return the members and queries that have at least one candidate in each tile."""
    oversized_lists = settle(_find_oversized_lists(nodes, tile_size))
    member_rows = project(nodes, "node", "hub", "vector", list="lists[0]")
    query_rows = project(nodes, "node", "hub", "code", list="explode(lists)")
    members = _assign_tiles(member_rows, oversized_lists, "member", "seeker").drop(
        "hub"
    )
    queries = _assign_tiles(query_rows, oversized_lists, "seeker", "member").drop("hub")
    code_bytes = index.code_type.itemsize
    vector_bytes = 4 * index.coarse.dimensions
    code_size_ratio = (code_bytes + _ADDRESS_BYTES) / (vector_bytes + _ADDRESS_BYTES)

    def shortlist_group(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _shortlist_tile(
            index, _SHORTLISTED_PER_MEMBER * tile_size, members, queries
        )

    def search_wave(wave_filter: str) -> DataFrame:
        member_groups, query_groups = (
            df.filter(wave_filter).groupBy(*_TILE_KEY) for df in (members, queries)
        )
        return member_groups.cogroup(query_groups).applyInArrow(
            shortlist_group, _SHORTLIST_SCHEMA
        )

    num_waves = ceil(
        (members.count() + code_size_ratio * queries.count()) / vectors_per_wave
    )
    return union_by_name(*_run_in_waves(search_wave, _TILE_KEY, num_waves))


def _run_in_waves(
    run_wave: Callable[[str], DataFrame], keys: Sequence[str], num_waves: int
) -> list[DataFrame]:
    """Call ``run_wave`` with a predicate for each hash bucket of ``keys``, materializing each result."""
    wave_expr = f"pmod(xxhash64({', '.join(keys)}), {num_waves})"
    return [settle(run_wave(f"{wave_expr} = {wave}")) for wave in range(num_waves)]


def _find_oversized_lists(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return the lists exceeding one tile, with tile counts for the core (largest hub) and the rest."""
    probes = nodes.selectExpr("hub", "posexplode(lists) AS (probe, list)")
    sizes = aggregate_by(
        aggregate_by(
            probes, ["list", "hub"], members="count_if(probe = 0)", seekers="count(*)"
        ),
        ["list"],
        members="sum(members)",
        seekers="sum(seekers)",
        core="max(struct(seekers, members, hub)) FILTER (WHERE hub >= 0)",
    )
    limits = {"member": tile_size, "seeker": _QUERIES_PER_MEMBER * tile_size}
    tile_exprs = {}
    for side, limit in limits.items():
        core_size = f"nvl(core.{side}s, 0)"
        tile_exprs[f"core_{side}_tiles"] = f"int(ceil({core_size} / {limit}))"
        tile_exprs[f"{side}_tiles"] = (
            f"greatest(int(ceil(({side}s - {core_size}) / {limit})), 1)"
        )
    is_oversized = " OR ".join(f"{side}s > {limit}" for side, limit in limits.items())
    return project(
        sizes.filter(is_oversized), "list", core_hub="core.hub", **tile_exprs
    )


def _assign_tiles(
    df: DataFrame, oversized_lists: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row to one tile on its own side and replicate it across the other side's tiles.

    The tiles of a list's core have negative IDs and are never paired with each other.
    """
    # Safe to broadcast: the index's sample size bounds the list count, to four million by default.
    joined = with_columns(
        df.join(F.broadcast(oversized_lists), "list", "left"),
        in_core="hub <=> core_hub",
    )
    first_tile = f"if(in_core, 0, -nvl(core_{other_side}_tiles, 0))"
    tile_exprs = {
        f"{side}_tile": f"""if(in_core,
            -1 - pmod(hash(node), core_{side}_tiles), pmod(hash(node), nvl({side}_tiles, 1)))""",
        f"{other_side}_tile": f"explode(sequence({first_tile}, nvl({other_side}_tiles, 1) - 1))",
    }
    tiled = project(joined, *df.columns, **tile_exprs)
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
    return tiled.toDF(*tiled.columns)


def _link_within_hubs(nodes: DataFrame) -> DataFrame:
    hub_nodes = nodes.filter("hub >= 0").select("node", "copies", "hub")
    hub_stats = aggregate_by(hub_nodes, ["hub"], other="min(node)", size="sum(copies)")
    joined = lookup(hub_nodes, hub_stats, ["hub"], spread_by=["node"])
    return project(joined, "node", "other", links="size - copies")


def _encode_vectors(
    index: InvertedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_MAX_VALUES_PER_CHUNK // max(index.hubs.shape), 1)
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = to_unit_vectors(chunk["vector"])
            lists = index.nearest_lists(unit_vectors, index.probes)
            values = pc.list_flatten(chunk["vector"]).to_numpy()
            offsets = np.arange(len(chunk) + 1)
            encoded_columns = {
                "vector": to_binary_array(values, offsets * unit_vectors.shape[1]),
                "lists": pa.ListArray.from_arrays(
                    offsets * lists.shape[1], lists.ravel()
                ),
                "code": to_binary_array(
                    index.encode(unit_vectors, lists[:, 0]), offsets
                ),
                "hub": index.hub_of(unit_vectors),
            }
            passthrough = chunk.drop_columns("vector")
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.schema.names, passthrough.columns)),
                    **encoded_columns,
                }
            )


def _decode_unit_vectors(index: InvertedIndex, column: pa.ChunkedArray) -> np.ndarray:
    data, offsets = from_binary_array(column, "u1")
    values = data.view(f"<f{offsets[1] // index.coarse.dimensions}")
    return _normalize_rows(values.reshape(len(column), -1))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling it first so that squaring cannot overflow."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _shortlist_tile(
    index: InvertedIndex, max_queries: int, members: pa.Table, queries: pa.Table
) -> pa.Table:
    """Split a tile's candidates into shortlists of at most ``max_queries`` queries each."""
    member_nodes, query_nodes = _find_candidates(index, members, queries)
    shortlists = [np.empty((4, 0), np.int64)]
    for start in range(0, len(query_nodes), max_queries):
        nodes = np.append(member_nodes, query_nodes[start : start + max_queries])
        is_member = np.arange(len(nodes)) < len(member_nodes)
        shortlists.append(
            np.stack(
                np.broadcast_arrays(
                    member_nodes[0], query_nodes[start], nodes, is_member
                )
            )
        )
    *columns, is_member = np.hstack(shortlists)
    return pa.table([*columns, is_member > 0], [*_SHORTLIST_KEY, "node", "is_member"])


def _find_candidates(
    index: InvertedIndex, members: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query node IDs of pairs within the code's ``reach``, excluding self-pairs."""
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    member_mask = np.zeros(len(members), bool)
    query_mask = np.zeros(len(queries), bool)
    if not len(members) or not len(queries):
        return member_nodes[member_mask], query_nodes[query_mask]
    codes, _ = from_binary_array(queries["code"], index.code_type)
    for member_slice in _chunk_slices(
        len(members), min(_TABLES_AT_ONCE, index.fine.rows_at_once)
    ):
        tables = index.tables(
            _decode_unit_vectors(index, members["vector"][member_slice])
        )
        for query_slice in _chunk_slices(len(queries), _CODES_AT_ONCE):
            distances = compute_asymmetric_distances(codes[query_slice], tables)
            bounds = codes["reach"][query_slice]
            in_range = np.flatnonzero(distances.min(axis=1) <= bounds)
            candidates = distances[in_range] <= bounds[in_range, None]
            candidates &= (
                query_nodes[query_slice][in_range, None] != member_nodes[member_slice]
            )
            member_mask[member_slice] |= candidates.any(axis=0)
            query_mask[query_slice][in_range] |= candidates.any(axis=1)
    return member_nodes[member_mask], query_nodes[query_mask]


def _chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _verify_shortlist(
    index: InvertedIndex, members: pa.Table, queries: pa.Table
) -> pa.Table:
    nodes, local_ids = np.unique(
        np.append(members["node"], queries["node"]), return_inverse=True
    )
    copies = np.zeros_like(nodes)
    link_counts = np.zeros_like(nodes)
    roots = np.arange(len(nodes))
    copies[local_ids] = np.append(members["copies"], queries["copies"])
    for member_rows, query_rows, adjacency in _iter_links(index, members, queries):
        member_ids = local_ids[member_rows]
        query_ids = local_ids[len(members) + query_rows]
        link_counts[member_ids] += np.einsum("ij,j->i", adjacency, copies[query_ids])
        link_counts[query_ids] += np.einsum("ij,i->j", adjacency, copies[member_ids])
        # Union one link per node first: in a dense cluster, few links between components remain.
        for rows, columns, matrix in (
            (member_ids, query_ids, adjacency),
            (query_ids, member_ids, adjacency.T),
        ):
            has_link = matrix.any(axis=1)
            roots = union_components(
                roots, rows[has_link], columns[matrix.argmax(axis=1)[has_link]]
            )
        src, dst = np.nonzero(adjacency & (roots[member_ids, None] != roots[query_ids]))
        roots = union_components(roots, member_ids[src], query_ids[dst])
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_links(
    index: InvertedIndex, members: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield member rows, query rows and their adjacency matrix. Each pair occurs once across tiles."""
    member_vectors = _decode_unit_vectors(index, members["vector"])
    primary_lists, primary_list_index = np.unique(
        pc.list_element(queries["lists"], 0), return_inverse=True
    )
    probed_lists = (
        pc.list_flatten(members["lists"]).to_numpy().reshape(len(members), -1)
    )
    not_probed = np.stack(
        [(probed_lists != list_id).all(axis=1) for list_id in primary_lists], axis=1
    )
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    member_hubs = members["hub"].to_numpy()
    query_hubs = queries["hub"].to_numpy()

    def deduplicate_pairs(
        member_rows: np.ndarray, query_rows: np.ndarray
    ) -> np.ndarray:
        # If a pair is found in both directions, keep the one where the query has the smaller node ID.
        keep = query_nodes[query_rows] < member_nodes[member_rows, None]
        keep |= not_probed[member_rows].take(primary_list_index[query_rows], axis=1)
        hubs = query_hubs[query_rows]
        return keep & ((hubs < 0) | (hubs != member_hubs[member_rows, None]))

    for query_slice in _chunk_slices(
        len(queries), max(_MAX_VALUES_PER_CHUNK // max(member_vectors.shape), 1)
    ):
        is_similar = (
            member_vectors
            @ _decode_unit_vectors(index, queries["vector"][query_slice]).T
            >= index.min_cosine
        )
        member_rows, query_rows = np.flatnonzero(
            is_similar.any(axis=1)
        ), np.flatnonzero(is_similar.any(axis=0))
        if len(member_rows):
            pair_mask = deduplicate_pairs(member_rows, query_slice.start + query_rows)
            yield member_rows, query_slice.start + query_rows, is_similar[
                member_rows
            ].take(query_rows, axis=1) & pair_mask
