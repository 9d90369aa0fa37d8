"""Test the distributed automaton's scores against the smoothing formula applied word by word."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import lowered, odd_rows, generate_text, table, words
from tests.support import assert_same_rows
from tillwise.llm.automaton import BackoffAutomaton, NgramTable, Smoothing
from tillwise.llm.counting import exchange_counts, read_totals
from tillwise.llm.language_model import score_documents


def reference_scores(rows, is_training, order):
    sequences = [(" begin", *words(lowered(text)), " end") for _, text in rows]
    ngram_counts = Counter(
        tokens[start : start + length]
        for (doc_id, _), tokens in zip(rows, sequences)
        if is_training(doc_id)
        for length in range(1, order + 1)
        for start in range(len(tokens) - length + 1)
    )
    unigram_counts = {
        gram[0]: n
        for gram, n in ngram_counts.items()
        if len(gram) == 1 and gram != (" begin",)
    }
    total_tokens = sum(unigram_counts.values())

    def probability(history, word):
        if not history:
            return (unigram_counts.get(word, 0) + 1) / (
                total_tokens + len(unigram_counts) + 1
            )
        backoff_prob = probability(history[1:], word)
        smoothed_prob = (ngram_counts[(*history, word)] + 10 * backoff_prob) / (
            ngram_counts[history] + 10
        )
        return 0.7 * smoothed_prob + 0.3 * backoff_prob

    def score(tokens, context_size):
        positions = range(1, len(tokens))
        return sum(
            log10(probability(tokens[max(i - context_size, 0) : i], tokens[i]))
            for i in positions
        )

    return [
        (
            doc_id,
            not is_training(doc_id),
            len(tokens) - 1,
            sum(word in unigram_counts for word in tokens),
            total_tokens,
        )
        + (score(tokens, 0), score(tokens, order - 1))
        for (doc_id, _), tokens in zip(rows, sequences)
    ]


def test_scores_match_hand_computed_values(spark):
    docs_df = table(spark, [(1, "a A b"), (2, "a c")])
    scores_df = score_documents(
        docs_df, "doc_id = 1", order=2, smoothing=Smoothing(1, 0.5)
    )
    # Training has 4 tokens (3 distinct), so the unigram probabilities of a, c and end are 3/8, 1/8 and 2/8.
    bigram_likelihood = (1 / 4 + 3 / 4 * 3 / 8) * (2 / 3 * 1 / 8) * (2 / 8)
    assert_same_rows(
        scores_df.filter("held_out").collect(),
        [
            (
                2,
                True,
                3,
                2,
                4,
                log10(6 / 512),
                log10(bigram_likelihood),
                bigram_likelihood ** (-1 / 3),
            )
        ],
    )


def test_transition_probabilities_sum_to_one_for_every_state():
    # N-grams from one period of the cyclic text "0 0 1 0 0 1 ...". Word 2 is out of vocabulary.
    bigrams = NgramTable(*np.array([[0, 0, 1], [0, 1, 0], [0, 1, 0], [1, 1, 1]]))
    trigrams = NgramTable(*np.array([[0, 1, 2], [1, 2, 0], [1, 0, 0], [1, 1, 1]]))
    counts = np.array([2, 1, 0])
    automaton = BackoffAutomaton(
        counts, (counts + 1) / 6, [bigrams, trigrams], Smoothing()
    )
    for state in range(7):
        _, log_probs = automaton.step(np.full(3, state), np.arange(3))
        assert (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "block_bytes", "waves"),
    [(1, 10**6, 1), (3, 900, 4), (4, 4000, 1), (2, 300, 3)],
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, order, block_bytes, waves
):
    rng = random.Random(order)
    sizes = [0, 1, 126, 127, 128, 129, 256, *(rng.randrange(400) for _ in range(40))]
    rows = [
        (doc_id, " ".join(rng.choices([*"aAbcdéÉ", f"own{doc_id}"], k=size)))
        for doc_id, size in enumerate(sizes)
    ]
    partition_options = {"block_bytes": block_bytes, "waves": waves}
    scores_df = score_documents(
        table(spark, rows), "doc_id % 3 > 0", order, **partition_options
    )
    expected = reference_scores(rows, lambda doc_id: doc_id % 3 > 0, order)
    assert_same_rows(scores_df.drop("perplexity").collect(), expected)


def test_scores_match_reference_when_totals_come_from_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(doc_id, generate_text(60, doc_id)) for doc_id in range(24)]
    scores_df = score_documents(
        table(spark, rows), "doc_id % 3 > 0", block_bytes=900, waves=1
    )
    expected = reference_scores(rows, lambda doc_id: doc_id % 3 > 0, 3)
    assert_same_rows(scores_df.drop("perplexity").collect(), expected)


def test_each_wave_retains_only_its_output_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillwise.sources.scratch._shared_root", lambda _: str(tmp_path)
    )
    table_counts = []
    keys = np.arange(1, 9, dtype=np.uint64) * (2**61 - 1)

    def emit_counts(wave):
        table_counts.append(len(list(tmp_path.rglob("_SUCCESS"))))
        wave_keys = keys[wave.has(keys)]
        batches = [
            wave.parcels(0, n, wave_keys, np.full(len(wave_keys), n * 10**9))
            for n in range(30)
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches))

    totals_df = exchange_counts(spark, emit_counts, senders=30, waves=3)
    assert table_counts == [0, 1, 2]
    assert (
        read_totals(totals_df.filter("sender = 7").toArrow()).tolist()
        == [435 * 10**9] * 8
    )
    assert totals_df.selectExpr("sum(kinds)").first() == (8,)


def test_counts_are_computed_and_pre_aggregated_in_one_step_without_shuffle(
    spark, written_plans
):
    score_documents(table(spark, [(1, "a b c"), (2, "b c d")]), waves=1)
    _, aggregation_plan, _ = written_plans
    operators = re.findall(r"^\(\d+\) (\w+)", aggregation_plan, re.MULTILINE)
    assert "Exchange" not in operators
    assert [op for op in operators if "Arrow" in op] == ["MapInArrow"]


def test_handles_edge_case_rows_with_multiple_sender_groups_per_task(spark, configure):
    configure({"spark.sql.files.minPartitionNum": "1"})
    rows = [(doc_id % 20, generate_text(60, doc_id % 25)) for doc_id in range(31)]
    rows += [(None, "a b"), (3, None), (4, ""), (None, None)] * 2
    scores_df = score_documents(
        table(spark, rows), "doc_id <> 6", block_bytes=300, waves=1
    )
    expected = reference_scores(rows, lambda doc_id: doc_id not in (6, None), 3)
    assert_same_rows(scores_df.drop("perplexity").collect(), expected)


@pytest.mark.parametrize("senders", [30, 10**4, 10**6])
def test_totals_are_independent_of_sender_grouping(spark, senders):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=200, dtype=np.uint64)
    # Every sender has the first key, and some have few others.
    keys_by_sender = [
        np.unique([keys[0], *rng.choice(keys, 3 * sender)]) for sender in range(30)
    ]
    expected_totals = Counter(np.concatenate(keys_by_sender))

    def emit_counts(wave):
        wave_keys = [
            sender_keys[wave.has(sender_keys)] for sender_keys in keys_by_sender
        ]
        batches = [
            wave.parcels(0, n, sender_keys, np.full(len(sender_keys), 1))
            for n, sender_keys in enumerate(wave_keys)
        ]
        return spark.createDataFrame(
            pa.Table.from_batches(batches).combine_chunks()
        ).coalesce(2)

    totals_table = exchange_counts(spark, emit_counts, senders, waves=2).toArrow()
    for sender, sender_keys in enumerate(keys_by_sender):
        actual = read_totals(
            totals_table.filter(totals_table["sender"].to_numpy() == sender)
        )
        assert actual.tolist() == [expected_totals[key] for key in sender_keys]
    assert totals_table["kinds"].to_numpy().sum() == len(expected_totals)


def test_held_out_text_has_lower_perplexity_than_shuffled_copy(spark):
    rng = random.Random(1)

    def generate_random_walk():
        return [f"w{pos % 40}" for pos in np.cumsum(rng.choices([1, 2, 5], k=200))]

    texts = [generate_random_walk() for _ in range(101)]
    texts.append(rng.sample(texts[-1], 200))
    scores_df = score_documents(
        table(spark, enumerate(map(" ".join, texts))), "doc_id < 100"
    )
    original, shuffled = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.perplexity < 4 and shuffled.perplexity > 100


def test_handles_edge_case_rows(odd_documents):
    scores_df = score_documents(odd_documents, "doc_id <> 6", block_bytes=2000)
    expected = reference_scores(odd_rows(), lambda doc_id: doc_id not in (6, None), 3)
    assert_same_rows(scores_df.drop("perplexity").collect(), expected)


def test_handles_empty_training_set_and_empty_corpus(spark, no_documents):
    scores = score_documents(table(spark, [(1, None)]), "false").collect()
    assert_same_rows(scores, [(1, True, 1, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(no_documents).collect() == []
