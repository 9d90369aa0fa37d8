"""Test importance resampling against a per-document reference implementation."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, inf, log
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lowered, odd_rows, generate_text, has_same_rows, table
from tillwise.llm.queries import importance_ranks, read_table
from tillwise.llm.resampling import (
    ResamplingRules,
    extract_batch_features,
    rank_by_importance,
    resample,
)


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def reference_ngram_buckets(text, rules):
    tokens = reference_tokenize(text)
    return [
        crc32(" ".join(tokens[i : i + length]).encode()) % rules.buckets
        for length in range(1, rules.max_words + 1)
        for i in range(len(tokens) - length + 1)
    ]


def reference_ranks(rows, target, rules=ResamplingRules()):
    source_counts, target_counts = (
        Counter(
            bucket for text in texts for bucket in reference_ngram_buckets(text, rules)
        )
        for texts in ([text for _, text in rows], target)
    )
    source_total = source_counts.total() + rules.buckets
    target_total = target_counts.total() + rules.buckets

    def log_ratio(bucket):
        ratio = (
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
        )
        return floor(1000 * log(ratio))

    scored = []
    for doc_id, text in rows:
        buckets = reference_ngram_buckets(text, rules)
        weight = sum(map(log_ratio, buckets)) // max(len(buckets), 1)
        hash_key = f"{rules.seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append(
            [doc_id, len(buckets), weight, weight + floor(-1000 * log(-log(uniform)))]
        )
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(reference_tokenize(text)) >= rules.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: rules.percent * len(eligible) // 100], 1):
        row.append(rank)
    return [(*row, None)[:5] for row in scored]


@settings(deadline=None)
@given(st.lists(st.text("aB1 _\x00\nÉ語", max_size=12), min_size=1), st.integers(1, 3))
def test_batch_features_do_not_cross_document_boundaries(texts, max_words):
    rules = ResamplingRules(max_words)
    actual = [[] for _ in texts]
    for doc_indices, buckets in extract_batch_features(
        [text.encode() for text in texts], rules
    ):
        for doc_index, bucket in zip(doc_indices, buckets):
            actual[doc_index].append(bucket)
    assert actual == [reference_ngram_buckets(text, rules) for text in texts]


def test_weights_match_hand_computed_example(spark):
    # With two buckets, "a" and "d" hash to different buckets.
    documents = table(spark, [(1, "a-A"), (2, "d a"), (3, "d d")])
    target = table(spark, [(1, "a")])
    ranked = rank_by_importance(documents, target, ResamplingRules(buckets=2))
    weight_a = floor(1000 * log(4 / 3))
    weight_d = floor(1000 * log(2 / 3))
    expected = [(1, 2, weight_a), (2, 2, (weight_a + weight_d) // 2), (3, 2, weight_d)]
    assert has_same_rows(ranked.select("doc_id", "n_features", "weight"), expected)


@pytest.mark.parametrize("rules", [ResamplingRules(), ResamplingRules(3, 97, 5, 35, 7)])
def test_ranks_match_reference(spark, without_broadcasts, rules):
    rng = random.Random(1)
    # Use many duplicate texts to produce tied scores.
    rows = [
        (n, generate_text(rng.choice([4, 5, 19, 20, 45]), n % 3))
        for n in range(-500, 2500)
    ]
    target = [generate_text(30, 0), generate_text(200, "target")]
    expected = reference_ranks(rows, target, rules)
    assert len({score for *_, score, rank in expected if rank}) < sum(
        bool(r[4]) for r in expected
    )
    ranked = rank_by_importance(
        table(spark, rows), table(spark, enumerate(target)), rules
    )
    assert has_same_rows(ranked, expected)


def test_query_matches_reference_on_sample_tables(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rows = read_table(spark, source, "documents").select("doc_id", "text").collect()
    target = [row.text for row in read_table(spark, source, "benchmark").collect()]
    assert has_same_rows(importance_ranks(spark, source), reference_ranks(rows, target))


def test_resample_favours_target_distribution(spark):
    def generate_target_text(n_words, seed):
        return generate_text(n_words, seed).replace(" ", "x ")

    rows = [
        (n, generate_text(40, n) if n % 5 else generate_target_text(40, n))
        for n in range(1000)
    ]
    sampled = resample(
        table(spark, rows), table(spark, [(1, generate_target_text(30_000, -1))])
    ).collect()
    assert len(sampled) == 100 and set(sampled) <= set(rows)
    assert sum(row.doc_id % 5 == 0 for row in sampled) > 70


def test_sample_size_is_exact_with_duplicate_rows(spark):
    rows = [(7, generate_text(20, 1))] * 300
    ranked = rank_by_importance(
        table(spark, rows).repartition(5), table(spark, rows[:1])
    )
    assert has_same_rows(ranked, reference_ranks(rows, [rows[0][1]]))


@pytest.mark.parametrize("percent", [0, 100])
def test_edge_case_rows(odd_documents, percent):
    rules = ResamplingRules(percent=percent)
    texts = [text for _, text in odd_rows()]
    target = odd_documents.filter("doc_id IS DISTINCT FROM 5")
    expected = reference_ranks(odd_rows(), texts[:4] + texts[5:], rules)
    assert has_same_rows(rank_by_importance(odd_documents, target, rules), expected)
    sampled = resample(odd_documents, target, rules)
    assert sampled.dtypes == odd_documents.dtypes
    assert has_same_rows(
        sampled.select("doc_id"), [row[:1] for row in expected if row[4]]
    )


def test_empty_source_or_target(odd_documents, no_documents):
    assert has_same_rows(
        rank_by_importance(odd_documents, no_documents), reference_ranks(odd_rows(), [])
    )
    assert rank_by_importance(no_documents, odd_documents).collect() == []
