"""Test best-fit packing against a linear search and check that packing preserves token IDs."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import odd_rows, generate_text, has_same_rows, table, unpack_ids
from tillwise.llm.packing import OpenSequences, assemble_sequences, pack_documents
from tillwise.llm.queries import load_default_encoder


def validate_sequence_lengths(pieces, rows, library_ids, window):
    """Return the token count of each sequence after validating the packing.

    Every token must appear in exactly one piece, and sequences must have no gaps and fit the window.
    """
    documents = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, *unpack_ids(piece.ids))
        for piece in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + window])
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
    )
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, 4 * piece.length) == (
            seq_lengths[piece.sequence_id],
            len(piece.ids),
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= window
    return list(seq_lengths.values())


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 7, 16, 33]))
def test_place_selects_best_fit_sequence(data, window):
    sequences = OpenSequences(window)
    remaining = defaultdict(lambda: window)
    for length in data.draw(st.lists(st.integers(1, window), max_size=60)):
        best_fit = min(
            (space for space in remaining.values() if space >= length), default=window
        )
        sequence, offset = sequences.place(length)
        assert remaining[sequence] == best_fit == window - offset
        remaining[sequence] -= length


def test_packing_matches_hand_computed_example(spark, library_ids):
    (token_id,) = library_ids(" a")
    sizes = {1: 2, 2: 16, 3: 7, 4: 3, 5: 8, 6: 8}
    documents = table(
        spark, [(doc_id, " a" * (size - 1)) for doc_id, size in sizes.items()]
    )
    pieces = pack_documents(documents, load_default_encoder(spark, end_id=1), window=10)
    assert has_same_rows(
        pieces.select("sequence_id", "offset", "doc_id", "start", "length"),
        [
            (0, 0, 2, 0, 10),
            (1, 0, 5, 0, 8),
            (2, 0, 6, 0, 8),
            (2, 8, 1, 0, 2),
            (3, 0, 3, 0, 7),
            (3, 7, 4, 0, 3),
            (4, 0, 2, 10, 6),
        ],
    )
    sequences = (
        assemble_sequences(pieces, pad_id=0, window=10).orderBy("sequence_id").collect()
    )
    assert [sequence.lengths for sequence in sequences] == [
        [10],
        [8],
        [8, 2],
        [7, 3],
        [6],
    ]
    assert sequences[1].input_ids == [token_id] * 7 + [1]
    assert sequences[3].input_ids == [token_id] * 6 + [1, token_id, token_id, 1]
    assert sequences[4].input_ids == [token_id] * 5 + [1, 0, 0, 0, 0]


def test_single_pool_matches_reference_best_fit_decreasing(spark, library_ids):
    rng = random.Random(2)
    rows = [(n, generate_text(int(rng.expovariate(1 / 50)), n)) for n in range(400)]
    sizes = [len(library_ids(text)) + 1 for _, text in rows]
    bin_loads = []
    lengths = [
        min(size - start, 256) for size in sizes for start in range(0, size, 256)
    ]
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 256), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    pieces = pack_documents(
        table(spark, rows), load_default_encoder(spark, end_id=1), 256
    ).collect()
    assert sorted(validate_sequence_lengths(pieces, rows, library_ids, 256)) == sorted(
        bin_loads
    )


def test_multi_pool_packing_is_dense_and_independent_of_partitioning(
    spark, library_ids, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(1)
    tokens = generate_text(400, 1).split()
    rows = [(n, " ".join(tokens[: int(rng.expovariate(1 / 40))])) for n in range(900)]
    encoder = load_default_encoder(spark, end_id=1)
    documents = table(spark, rows)
    pieces = pack_documents(documents, encoder, 256, documents_per_pool=300).collect()
    seq_lengths = validate_sequence_lengths(pieces, rows, library_ids, 256)
    assert sum(seq_lengths) / (256 * len(seq_lengths)) > 0.98
    assert has_same_rows(
        pack_documents(documents.repartition(2), encoder, 256, 300), pieces
    )


def test_duplicate_rows_do_not_skew_pools(spark, library_ids):
    rows = [(None, None) if n % 3 == 0 else (n, " a" * (n % 50)) for n in range(3000)]
    documents = table(spark, rows).repartition(20)
    encoder = load_default_encoder(spark, end_id=1)
    num_pools = 30
    pieces = pack_documents(documents, encoder, 64, len(rows) // num_pools).collect()
    validate_sequence_lengths(pieces, rows, library_ids, 64)
    assert (
        max(Counter(piece.sequence_id % num_pools for piece in pieces).values())
        < len(rows) / 9
    )


def test_edge_case_rows(spark, odd_documents, no_documents, library_ids):
    encoder = load_default_encoder(spark, end_id=1)
    pieces = pack_documents(odd_documents, encoder).collect()
    assert (
        validate_sequence_lengths(pieces, odd_rows(), library_ids, 2048).count(2048)
        > 40
    )
    empty_pieces = pack_documents(no_documents, encoder)
    assert (
        empty_pieces.collect()
        == assemble_sequences(empty_pieces, pad_id=0).collect()
        == []
    )
