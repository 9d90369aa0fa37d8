"""Test periodic run detection against a brute-force search over every lag and position."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    odd_rows,
    reference_collapse_runs,
    reference_periodic_runs,
    generate_text,
    has_same_rows,
    table,
    words,
)
from tillwise.llm import periodic_runs
from tillwise.llm.periodic_runs import collapse_runs, find_runs

PERIODIC_SEGMENTS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 14)
)


def find_runs_in_list(numbers, min_length=12):
    return find_runs(np.array(numbers, np.uint64), min_length)


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_runs_match_hand_computed_examples():
    assert (
        find_runs_in_list([1] * 11)
        == find_runs_in_list([*range(7), *range(6)])
        == find_runs_in_list([])
        == []
    )
    assert find_runs_in_list([0, *[1] * 12, 0]) == [(1, 12, 1)]
    assert find_runs_in_list([*range(6)] * 2) == [(0, 12, 6)]
    assert find_runs_in_list([9, *[1, 2] * 8, 1, 9]) == [(1, 17, 2)]
    assert find_runs_in_list([*[1] * 12, 2] * 2) == [
        (0, 12, 1),
        (0, 26, 13),
        (13, 12, 1),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_SEGMENTS, max_size=4),
    st.integers(1, 4),
    st.integers(0, 40),
    st.integers(2, 13),
)
def test_nested_runs_match_reference(segments, repeats, offset, min_length):
    numbers = (
        [word for pattern, count in segments for word in pattern * count] * repeats
    )[offset:]
    assert find_runs_in_list(numbers, min_length) == reference_periodic_runs(
        numbers, min_length
    )


@pytest.mark.parametrize(
    "numbers",
    [
        fibonacci_word(1500),
        # The Thue-Morse sequence has long, distinct substrings whose polynomial hashes collide.
        [i.bit_count() % 2 for i in range(7000)],
        random.Random(1).choices([0, 1], weights=[5, 1], k=1500),
    ],
    ids=["fibonacci", "thue_morse", "random"],
)
def test_highly_repetitive_sequences_match_reference(numbers):
    assert find_runs_in_list(numbers) == reference_periodic_runs(numbers)


@pytest.mark.parametrize(
    ("numbers", "runs"),
    [
        ([1] * 200_000, 1),
        ([*[1] * 99, 2] * 2000, 2001),
        ([*[1] * 100_000, 2, *[1] * 90_000], 2),
        (
            [
                word
                for unique_word in range(9, 20_009)
                for word in (*range(9), unique_word)
            ],
            0,
        ),
    ],
    ids=["one_word", "nested", "interrupted", "one_phrase"],
)
def test_extension_cost_is_linear_for_frequent_seeds(monkeypatch, numbers, runs):
    original_extend = periodic_runs._extend
    comparison_counts = []

    def counting_extend(text, position, lag):
        comparison_counts.append(
            (end := original_extend(text, position, lag)) - position + 1
        )
        return end

    monkeypatch.setattr(periodic_runs, "_extend", counting_extend)
    assert len(find_runs_in_list(numbers)) == runs
    assert sum(comparison_counts) < 20 * len(numbers)


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    text = " Ähm\n\n" + "buy  now\t" * 7 + "BUY now\n"
    collapsed = collapse_runs(table(spark, [(1, text)]))
    assert collapsed.collect() == [(1, [(1, 14, 2)], 12, " Ähm\n\nbuy  now\tBUY now\n")]


def test_collapse_drops_run_words_after_first_period(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(60):
        parts = (generate_text(rng.randint(1, 30), rng.randrange(4)) for _ in range(4))
        rows.append(
            (doc_id, "\n".join(f"{part} " * rng.randint(1, 5) for part in parts))
        )
    collapsed = collapse_runs(table(spark, rows)).orderBy("doc_id").collect()
    for (_, text), row in zip(rows, collapsed, strict=True):
        assert row.runs == reference_periodic_runs(words(text))
        assert words(row.text) == reference_collapse_runs(words(text), row.runs)
        assert row.n_dropped == len(words(text)) - len(words(row.text))


def test_edge_case_rows(odd_documents, no_documents):
    truncated = odd_documents.withColumn("text", odd_documents.text.substr(0, 900))
    collapsed = collapse_runs(
        truncated.selectExpr("doc_id", "repeat(text || ' ', 2) AS text")
    )
    expected = [
        (doc_id, len(reference_periodic_runs(words(text and text[:900]) * 2)))
        for doc_id, text in odd_rows()
    ]
    assert has_same_rows(collapsed.selectExpr("doc_id", "size(runs)"), expected)
    unchanged = collapse_runs(odd_documents).selectExpr("doc_id", "text", "n_dropped")
    assert has_same_rows(unchanged, [(*row, 0) for row in odd_rows()])
    assert collapse_runs(no_documents).collect() == []
