"""Tests for Lempel-Ziv factorization and substring deduplication against a brute-force reference."""

import random
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    odd_rows,
    reference_deduplicated_words,
    generate_text,
    has_same_rows,
    table,
    words,
)
from tillwise.llm.common_prefixes import find_longest_matches, with_branch_points
from tillwise.llm.documents import split_words
from tillwise.llm.substrings import (
    Match,
    factorize,
    find_duplicate_substrings,
    remove_duplicate_substrings,
)


def test_factorize_selects_longest_match():
    matches = [Match(5, 30, 1, 0), Match(5, 60, 2, 10), Match(70, 119, 3, -70)]
    assert factorize(matches, 50) == ([(5, 55, 2, 15), (70, 49, 3, 0)], [(5, 60)])


def test_factorize_finds_duplicate_spanning_short_factors():
    matches = [Match(0, 30, 1, 0), Match(20, 72, 2, 0), Match(28, 75, 3, 0)]
    assert factorize(matches, 50) == ([(0, 30, 1, 0), (30, 45, 3, 30)], [(20, 72)])


def test_removal_preserves_whitespace_and_updates_n_chars_for_changed_rows(spark):
    passage = [f"w{i}" for i in range(60)]
    rows = [
        (1, " ".join(passage)),
        (2, " head\n\n" + "\t".join(passage[5:55]) + "  tail\n"),
        (3, "other " + " ".join(passage[5:54])),
        (4, "\n".join(passage)),
        (5, " ".join(passage).upper()),
        (6, f"{generate_text(60, 1)} {generate_text(60, 1)}"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        table(spark, rows).selectExpr("*", "-1 AS n_chars")
    )
    unchanged_rows = [(*rows[i], -1) for i in (0, 2, 4, 5)]
    assert has_same_rows(deduplicated_df, [*unchanged_rows, (2, " head\n\ntail\n", 12)])


@pytest.mark.parametrize(
    ("letters", "width", "range_size"),
    [("ab", 14, 10**6), ("abcdefghij", 50, 64), ("abc", 9, 32)],
)
def test_spans_cover_exactly_the_duplicate_windows(
    spark, without_broadcasts, letters, width, range_size
):
    rng = random.Random(width)
    texts = [["a"] * 130, ["a", "b"] * 60, ["a"] * 70]
    while len(texts) < 70:
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            offset = rng.randrange(len(source))
            text += source[offset : offset + rng.randint(width - 3, 2 * width)]
            text += rng.choices(letters, k=rng.choice([0, 1, width]))
        texts.append(text)
    doc_ids = rng.sample(range(1000), len(texts))
    rows = list(zip(doc_ids, map(" ".join, texts)))

    actual = find_duplicate_substrings(table(spark, rows), width, range_size).collect()
    expected = dict(zip(doc_ids, reference_deduplicated_words(rows, width)))
    assert {row.doc_id: words(row.text) for row in actual} == expected
    original = dict(zip(doc_ids, texts))
    assert sum(0 < row.n_removed < len(original[row.doc_id]) for row in actual) > 15
    for row in actual:
        assert row.n_removed == len(original[row.doc_id]) - len(expected[row.doc_id])
        for start, length, source_id, source_start in row.factors:
            assert source_id < row.doc_id
            source_words = original[source_id][source_start : source_start + length]
            assert original[row.doc_id][start : start + length] == source_words


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(55, "shared")
    rows = [
        (n, f"{generate_text(40, n)} u{n} {passage} v{n} {generate_text(40, -n - 1)}")
        for n in range(120)
    ]
    actual = find_duplicate_substrings(table(spark, rows)).orderBy("doc_id").collect()
    assert [words(row.text) for row in actual] == reference_deduplicated_words(rows)
    assert [row.n_removed for row in actual] == [0] + [55] * 119


@pytest.mark.parametrize("sharers", [32, 33, 5000])
def test_match_shorter_than_window_is_factored_regardless_of_document_count(
    spark, sharers
):
    passage = " ".join(f"w{i}" for i in range(3000, 3048))
    rows = [(n, f"u{n} {passage} v{n}") for n in range(sharers)]
    actual = (
        find_duplicate_substrings(table(spark, rows), range_size=500)
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.n_removed for row in actual)
    # Some documents may have no factor: the anchor of their only window can fall at an edge,
    # on words unique to that document.
    factored_rows = [row for row in actual if row.factors]
    assert len(factored_rows) > 0.8 * sharers
    assert {tuple(row.factors) for row in factored_rows} == {
        ((1, 48, factored_rows[0].factors[0][2], 1),)
    }


@pytest.mark.parametrize("range_size", [10**6, 40])
def test_longest_matches_are_independent_of_range_boundaries(spark, range_size):
    rng, rows = random.Random(1), []
    for start in range(900):
        tokens = rng.choices(
            ["a", "ab", "é", "a\x01"], [9, 1, 1, 1], k=rng.randrange(14)
        )
        rows.append(
            (rng.choice([0, 0, 0, 1, start]), rng.randrange(200), 0, start, tokens)
        )
    schema = "family bigint, doc_key bigint, variant bigint, start int, text string"
    text_rows = [(*row[:4], "".join(f"{word} " for word in row[4])) for row in rows]
    passages_df = spark.createDataFrame(text_rows, schema)

    expected_branch_points = set()
    expected_matches = []
    for family, *location, tokens in rows:
        candidates = [row for row in rows if row[0] == family and row[3] != location[2]]
        matches = [
            (-len(commonprefix([tokens, row[4]])), row[1:4]) for row in candidates
        ]
        expected_branch_points.update(
            (location[2], -neg_length) for neg_length, _ in matches
        )
        if best := min(
            (match for match in matches if match[1][0] < location[0]), default=None
        ):
            expected_matches.append((*location, -best[0], best[1]))
    assert has_same_rows(
        find_longest_matches(passages_df, range_size), expected_matches
    )
    actual = (
        with_branch_points(passages_df, range_size)
        .selectExpr("start", "explode(forks.length)")
        .collect()
    )
    assert (
        expected_branch_points
        <= set(actual)
        <= expected_branch_points | {(row[3], len(row[4])) for row in rows}
    )


def test_edge_case_rows(odd_documents):
    expected = [
        (doc_id, None if text is None else " ".join(remaining_words))
        for (doc_id, text), remaining_words in zip(
            odd_rows(), reference_deduplicated_words(odd_rows())
        )
    ]
    deduplicated_df = remove_duplicate_substrings(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    for result_df in (find_duplicate_substrings(odd_documents), deduplicated_df):
        normalized_df = result_df.selectExpr(
            "doc_id", f"array_join({split_words('text')}, ' ')"
        )
        assert has_same_rows(normalized_df, expected)


def test_empty_input(no_documents):
    assert find_duplicate_substrings(no_documents).collect() == []
