"""Test pigeonhole matching against brute-force edit distances for all item-document pairs."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import odd_rows, generate_text, has_same_rows, table
from tillwise.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    edit_distances,
    find_contamination,
)

TOKEN_LISTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=90)


def reference_edit_distances(pattern, words):
    column = list(range(len(pattern) + 1))
    for word in words:
        next_column = [0]
        for i, pattern_word in enumerate(pattern):
            substitution_cost = column[i] + (word != pattern_word)
            next_column.append(
                min(substitution_cost, column[i + 1] + 1, next_column[i] + 1)
            )
        column = next_column
        yield column[-1]


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = rng.choice([[], ["x"], ["x", tokens[pos]]])
    return tokens


def benchmark(spark, rows):
    return table(spark, rows, key="item_id")


@settings(deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS)
def test_bit_parallel_edit_distances_match_reference(pattern, words):
    assert list(edit_distances(pattern, words)) == list(
        reference_edit_distances(pattern, words)
    )


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(filter_bytes=8), MatchRules(9)]
)
def test_finds_all_matches_within_edit_budget(spark, without_broadcasts, rules):
    rng = random.Random(1)
    items = [rng.choices("abcdef", k=rng.randint(8, 30)) for _ in range(12)]
    documents = [
        rng.choices("abcdef", k=rng.randrange(15))
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        + rng.choices("abcdef", k=rng.randrange(15))
        for _ in range(150)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, tokens in enumerate(documents)
        for item_id, item in enumerate(items)
        if (distance := min(reference_edit_distances(item, tokens)))
        <= len(item) * rules.edit_percent // 100
    ]
    result_df = find_contamination(
        table(spark, enumerate(map(" ".join, documents))),
        benchmark(spark, enumerate(map(" ".join, items))),
        rules,
    )
    assert 2.5 * rules.edit_percent < len(expected) < 140
    assert has_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("start", "end"), expected
    )


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(8), MatchRules(45)])
def test_matches_at_full_edit_budget_regardless_of_edit_positions(spark, rules):
    rng = random.Random(2)
    items = [[f"i{length}w{pos}" for pos in range(length)] for length in range(1, 45)]
    source_items = [item for item in items for _ in range(60)]
    texts = (
        " ".join(apply_random_edits(item, rules.budget(len(item)), rng))
        for item in source_items
    )
    benchmark_df = benchmark(spark, [(len(item), " ".join(item)) for item in items])
    result_df = find_contamination(table(spark, enumerate(texts)), benchmark_df, rules)
    expected = [(doc_id, len(item)) for doc_id, item in enumerate(source_items)]
    assert has_same_rows(
        result_df.selectExpr("doc_id", "explode(matches.item_id)"), expected
    )


def test_ignores_case_and_punctuation_and_reports_closest_match(spark):
    # Synthetic benchmark question.
    item = "Which river flows through the old town of Quillby?"
    closest = "WHICH river -- flows through\nthe old town of quillby"
    text = f"é {item.replace('old', 'new')} {generate_text(50, 1)} {closest}!"
    (row,) = find_contamination(
        table(spark, [(1, text)]), benchmark(spark, [(7, item)])
    ).collect()
    ((item_id, distance, start, end),) = row.matches
    assert (row.contaminated, item_id, distance, text[start:end]) == (
        True,
        7,
        0,
        closest,
    )


def test_scripts_without_spaces_are_matched_by_character(spark):
    docs_df = table(spark, [(1, "前文一二三四五六七八九十后文"), (2, "一二三四")])
    benchmark_df = benchmark(spark, [(1, "一二三四五大七八九十")])
    result_df = find_contamination(docs_df, benchmark_df)
    assert has_same_rows(
        result_df.select("doc_id", "contaminated"), [(1, True), (2, False)]
    )


def test_items_with_zero_edit_budget_require_exact_match(spark):
    benchmark_df = benchmark(spark, [(1, "Quillby"), (4, "the old town hall")])
    texts = [
        "Near QUILLBY.",
        "in the old town-hall",
        "Quillbys",
        "the new town hall",
        "the old",
    ]
    result_df = find_contamination(
        table(spark, enumerate([*texts, "town hall"])), benchmark_df
    )
    assert has_same_rows(
        result_df.selectExpr("doc_id", "explode(matches.item_id)"), [(0, 1), (1, 4)]
    )


def test_large_benchmark_does_not_increase_scan_count_or_broadcast_size(
    spark, monkeypatch
):
    items = [f"which of these is q{n} {generate_text(12, n)}" for n in range(20_000)]
    texts = [
        f"{generate_text(30, -n)} {items[n * 97] if n % 2 else 'none of these'}"
        for n in range(200)
    ]
    sc = spark.sparkContext
    rows_scanned = sc.accumulator(0)
    broadcast_values = []
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs_df = table(spark, enumerate(texts)).mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    benchmark_df = benchmark(spark, enumerate(items))
    rules = MatchRules(filter_bytes=4096)
    result_df = find_contamination(docs_df, benchmark_df, rules)
    expected = [(n, n * 97) for n in range(1, 200, 2)]
    assert has_same_rows(
        result_df.selectExpr("doc_id", "explode(matches.item_id)"), expected
    )
    assert (rows_scanned.value, [bloom.cells.nbytes for bloom in broadcast_values]) == (
        len(texts),
        [4096],
    )
    assert len(drop_contaminated(docs_df, benchmark_df, rules).collect()) == 100
    assert rows_scanned.value == 3 * len(texts)


def test_finds_matches_when_batch_is_scanned_in_chunks(spark):
    filler = generate_text(5000, 1)
    item = generate_text(20, "item")
    rows = [(n, f"{filler} {item if n % 7 == 0 else n}") for n in range(150)]
    docs_df = table(spark, rows).coalesce(1)
    result_df = find_contamination(docs_df, benchmark(spark, [(1, item)]))
    assert has_same_rows(
        result_df.select("doc_id", "contaminated"), [(n, n % 7 == 0) for n, _ in rows]
    )


def test_handles_edge_case_rows(spark, odd_documents):
    passage = generate_text(80, "passage")
    short_item = " ".join(generate_text(60, 8).split()[:4])
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, "?"),
        (5, short_item),
    ]
    benchmark_df = benchmark(spark, rows)

    def expected_item_ids(text):
        return (
            "[null, 1]"
            if passage in str(text)
            else "[5]" if short_item in str(text) else "[]"
        )

    result_df = find_contamination(odd_documents, benchmark_df).selectExpr(
        "doc_id", "string(matches.item_id)"
    )
    assert has_same_rows(
        result_df, [(doc_id, expected_item_ids(text)) for doc_id, text in odd_rows()]
    )

    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns
    assert has_same_rows(
        clean_df,
        [row for row in odd_documents.collect() if expected_item_ids(row.text) == "[]"],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_documents, no_documents):
    assert drop_contaminated(odd_documents, benchmark(spark, [])).count() == len(
        odd_rows()
    )
    assert (
        find_contamination(
            no_documents, benchmark(spark, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )
