"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from math import inf

import pytest

from tests.llm.corpus import (
    find_pairs_within_distance,
    odd_rows,
    reference_connected_components,
    reference_simhash,
    generate_text,
    has_same_rows,
    table,
)
from tillwise.llm import simhash
from tillwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    build_fingerprint_edges,
    plan_segments,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash_groups(rows):
    fingerprints = [to_signed_int64(reference_simhash(text)) for _, text in rows]
    groups = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )

    def get_component_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value]
        ]
        return min(ids, key=lambda doc_id: inf if doc_id is None else doc_id)

    return [
        (doc_id, value, get_component_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert fingerprint(b" Ab\tCD ") == spark.sql("SELECT xxhash64('ab cd')").first()[0]


def test_fingerprint_bit_requires_strict_majority_of_shingles():
    assert fingerprint(b"a b c d e") == fingerprint(b"a b c d") & fingerprint(
        b"b c d e"
    )


def test_larger_corpora_use_longer_segments_and_larger_hamming_radii():
    assert [radius for _, radius in plan_segments(4, 10**5)] == [0, 1, 1]
    assert [radius for _, radius in plan_segments(4, 10**10)] == [1, 2]


@pytest.mark.parametrize(
    ("distance", "planned_for", "tile_size"),
    [(4, 1, 512), (4, 10**10, 7), (0, 1, 9), (7, 1, 30)],
)
def test_index_components_match_all_pairs_reference(
    spark, without_broadcasts, distance, planned_for, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    values = [to_signed_int64(rng.getrandbits(64)) for _ in range(60)]
    for _ in range(400):
        values.append(flip_bits(rng.choice(values), distance + rng.randrange(2)))
    values = sorted(
        {*values, *(flip_bits(values[0], rng.randint(1, 5)) for _ in range(250))}
    )

    fingerprints = table(spark, [(value, "") for value in values], key="fingerprint")
    segments = plan_segments(distance, planned_for)
    edges = build_fingerprint_edges(
        fingerprints, segments, distance, tile_size
    ).collect()
    expected = reference_connected_components(
        values, find_pairs_within_distance(values, distance)
    )
    assert reference_connected_components(values, edges) == expected
    assert len(edges) < 4 * len(values)


def test_probes_of_empty_buckets_are_filtered_before_shuffle(spark, monkeypatch):
    rng = random.Random(1)
    values = [to_signed_int64(rng.getrandbits(64)) for _ in range(500)]
    values += [to_signed_int64(value ^ 0b11 << 31) for value in values[:100]]
    fingerprints = table(spark, [(value, "") for value in values], key="fingerprint")
    original_lookup, probe_dfs = simhash.lookup, []
    monkeypatch.setattr(
        simhash,
        "lookup",
        lambda *args: probe_dfs.append(args[0]) or original_lookup(*args),
    )

    def get_components_and_probe_count(filter_bytes):
        edges = build_fingerprint_edges(
            fingerprints, plan_segments(4, 10**10), 4, filter_bytes=filter_bytes
        )
        return (
            reference_connected_components(values, edges.collect()),
            probe_dfs[-1].count(),
        )

    (filtered, filtered_probes), (unfiltered, unfiltered_probes) = map(
        get_components_and_probe_count, [1 << 20, 8]
    )
    assert (
        filtered
        == unfiltered
        == reference_connected_components(values, find_pairs_within_distance(values, 4))
    )
    assert filtered_probes < unfiltered_probes / 20


def test_chains_of_small_edits_are_grouped_transitively(spark):
    tokens = generate_text(900, 1).split()
    rows = [(100 + seed, generate_text(200, seed)) for seed in range(2, 20)]
    for step in range(40):
        tokens[step * 20] = "edit"
        rows.append((50 - step, " ".join(tokens)))
    expected = reference_simhash_groups(rows)
    assert max(Counter(component_id for *_, component_id in expected).values()) > 10
    assert has_same_rows(group_near_duplicates(table(spark, rows)), expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_dedup_keeps_one_row_when_representative_id_is_duplicated(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    duplicate_text = generate_text(50, 1)
    unique_text = generate_text(50, 2)
    rows = [(1 + n % 2, duplicate_text, f"site {n % 7}") for n in range(300)] + [
        (3, unique_text, None)
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    deduplicated = sorted(drop_near_duplicates(documents).collect())
    assert [row.doc_id for row in deduplicated] == [1, 3] and set(deduplicated) <= set(
        rows
    )
    assert has_same_rows(
        drop_near_duplicates(documents.repartition(2, "source")), deduplicated
    )


def test_edge_case_rows(odd_documents):
    assert has_same_rows(
        group_near_duplicates(odd_documents), reference_simhash_groups(odd_rows())
    )
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 2, 5, 6, 7, 8, 8, 10, -(2**40), None]
    )


def test_empty_input(no_documents):
    assert group_near_duplicates(no_documents).collect() == []
