"""Tests for Huffman code optimality (by exhaustive search) and lossless token file round trips."""

from itertools import product
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import odd_rows, generate_text, table, unpack_ids
from tillwise.llm.huffman import HuffmanCode, code_lengths
from tillwise.llm.queries import load_default_encoder
from tillwise.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)


def assert_round_trip(spark, directory, rows, library_ids, end_id=0):
    documents = sorted(
        read_token_files(spark, str(directory)).collect(), key=lambda row: row.start
    )
    token_counts = [len(row.ids) // 4 for row in documents]
    assert [row.n_tokens for row in documents] == token_counts
    assert [row.start for row in documents] == np.cumsum([0, *token_counts])[
        :-1
    ].tolist()

    def sort_key(doc_id):
        return inf if doc_id is None else doc_id

    actual = [(sort_key(row.doc_id), unpack_ids(row.ids)) for row in documents]
    expected = sorted(
        (sort_key(doc_id), [*library_ids(text), end_id]) for doc_id, text in rows
    )
    assert [key for key, _ in actual] == [key for key, _ in expected]
    assert sorted(actual) == expected


def test_huffman_code_matches_hand_computed_example():
    counts = np.array([1, 0, 8, 1, 2, 4])
    assert code_lengths(counts, 9).tolist() == [4, 0, 1, 4, 3, 2]
    assert code_lengths(counts, 3).tolist() == [3, 0, 1, 3, 3, 3]
    data, checkpoints = HuffmanCode(code_lengths(counts, 9)).encode(
        np.array([2, 5, 4, 0, 3]), 2
    )
    assert (data, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b10_1111_00]),
        [0, 3, 10],
    )
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidate_lengths = np.array(
        list(product(range(1, max_bits + 1), repeat=len(counts)))
    )
    valid_lengths = candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1]
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    assert lengths in valid_lengths.tolist()
    assert np.dot(lengths, counts) == (valid_lengths @ counts).min()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=99),
    st.integers(1, 9),
    st.integers(5, 19),
)
def test_decoding_can_start_at_any_checkpoint(ids, stride, max_bits):
    counts = np.array([2**token_id * (token_id in ids) for token_id in range(31)])
    code = HuffmanCode(code_lengths(counts, max_bits))
    data, checkpoints = code.encode(np.array(ids), stride)
    for first_checkpoint in (0, len(checkpoints) // 2):
        expected = ids[first_checkpoint * stride :]
        assert (
            code.decode(
                data, checkpoints[first_checkpoint:], stride, len(expected)
            ).tolist()
            == expected
        )


def test_round_trip_with_multiple_files_and_blocks(
    spark, tmp_path, library_ids, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    rows = [(n * 37 % 101, generate_text(n * 9, n)) for n in range(101)]
    encoder = load_default_encoder(spark, end_id=70_000)
    layout = TokenFileLayout(
        max_bits=12, stride=16, block_tokens=2000, file_tokens=12_000
    )
    write_token_files(table(spark, rows), encoder, str(tmp_path), layout)

    files = sorted(tmp_path.glob("*.huff"))
    total_tokens = sum(len(library_ids(text)) + 1 for _, text in rows)
    bits_per_token = 8 * sum(file.stat().st_size for file in files) / total_tokens
    assert len(files) > 8 and bits_per_token - 64 / layout.stride < 9
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "tokens-0000000000000000-lost.huff").write_bytes(
        files[0].read_bytes()[:99]
    )
    assert_round_trip(spark, tmp_path, rows, library_ids, end_id=70_000)
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), encoder, str(tmp_path))


def test_skewed_duplicate_rows_are_distributed_across_tasks(
    spark, tmp_path, library_ids, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(600, "the same") if n % 3 == 0 else (n, f"text {n}") for n in range(1200)]
    documents_df = table(spark, rows).repartition(12)
    write_token_files(
        documents_df, load_default_encoder(spark, end_id=0), str(tmp_path)
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest.parquet")).collect()
    assert max(entry.documents for entry in manifest) < len(rows) / 5
    assert_round_trip(spark, tmp_path, rows, library_ids)


def test_edge_case_rows_round_trip_and_corrupt_file_raises(
    spark, odd_documents, tmp_path, library_ids
):
    write_token_files(
        odd_documents, load_default_encoder(spark, end_id=0), str(tmp_path)
    )
    assert_round_trip(spark, tmp_path, odd_rows(), library_ids)

    # Corrupt the file by flipping one bit.
    file = next(tmp_path.glob("*.huff"))
    *content, last_byte = file.read_bytes()
    file.write_bytes(bytes([*content, last_byte ^ 1]))
    with pytest.raises(PythonException, match="damaged block"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, no_documents, tmp_path):
    write_token_files(
        no_documents, load_default_encoder(spark, end_id=0), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
