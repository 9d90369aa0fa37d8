"""Importance resampling towards a target distribution (Xie, Santurkar, Ma and Liang, 2023).

The corpus and the target are each modelled by their word n-gram counts over a fixed number of hash
buckets. A document's weight measures how much more likely its features are under the target. Adding
Gumbel noise to the weights makes top-k selection equivalent to sampling without replacement.

Features are extracted one batch at a time: the texts are joined with a separator, a single regex
pass finds all words, and the word offsets map each word back to its text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import split_batches
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    KEY_COLUMNS,
    PARTITION_ID_EXPR,
    TEXT_BYTES_EXPR,
    select_with_key,
    settle,
)
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup, with_running_totals

MAX_BUCKETS = 1 << 22

_MAX_BATCH_TEXT_BYTES = 1 << 20
_SEPARATOR = b"\x00"
# Matches digits, a-z and all bytes of non-ASCII characters.
_WORD_PATTERN = re.compile(rb"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)")
_WEIGHT_SCHEMA = """
    doc_key bigint, variant bigint, doc_id bigint, n_words bigint, n_features bigint, weight bigint
"""


@dataclass(frozen=True)
class ResamplingRules:
    """Configuration for feature extraction and sampling.

    Features are n-grams of 1 to ``max_words`` words, counting repeats. The sample is ``percent``
    percent, rounded down, of the documents with at least ``min_words`` words, and varies by
    ``seed``. One value per bucket is collected to the driver and sent to every task, so ``buckets``
    is capped at ``MAX_BUCKETS``.
    """

    max_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and buckets from 1 to {MAX_BUCKETS}"
            )
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def rank_by_importance(
    documents: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    Words are sequences of digits, a-z and non-ASCII characters, after lowercasing A-Z. ``weight``
    is the mean log ratio of the features' smoothed frequencies in the ``text`` of ``target`` and of
    ``documents``. ``score`` adds Gumbel noise derived from the id. Both are in thousandths, rounded
    down. Ranks start at 1 in descending score order; ties go to the smaller id.

    A null text or one without words has no features and weight 0, in either input. A null id gets
    the same noise as an empty id and loses ties. Duplicate rows are counted and ranked separately.
    Other columns are not read. An empty target is treated as a uniform distribution, and empty
    ``documents`` give an empty result.
    """
    ranked_df = _ranked(documents, target, rules)
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    documents: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all their columns.

    Rows with the same id and text are kept together, even if only some of them were ranked.
    """
    sampled_keys_df = (
        _ranked(documents, target, rules)
        .filter("rank IS NOT NULL")
        .select(*KEY_COLUMNS)
    )
    keyed_df = with_columns(
        select_with_key(documents, row="struct(*)"), part=PARTITION_ID_EXPR
    )
    return lookup(
        keyed_df, settle(sampled_keys_df.distinct()), KEY_COLUMNS, ["part"], "semi"
    ).select("row.*")


def compute_bucket_log_ratios(
    documents: DataFrame, target: DataFrame, rules: ResamplingRules
) -> np.ndarray:
    """Return each bucket's log ratio of target frequency to corpus frequency, in thousandths."""
    target_counts, corpus_counts = (
        _count_features_per_bucket(df, rules) + 1.0 for df in (target, documents)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.array([floor(1000 * log(ratio)) for ratio in ratios])


def extract_batch_features(
    texts: Sequence[bytes], rules: ResamplingRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the features' text indices and hash buckets for each n-gram length, starting at 1."""
    segments = _WORD_PATTERN.split(_SEPARATOR.join(texts).lower())
    words = segments[1::2]
    word_starts = np.fromiter(map(len, segments), np.int64, len(segments)).cumsum()[
        :-1:2
    ]
    text_ends = np.cumsum([len(text) + len(_SEPARATOR) for text in texts])
    text_indices = np.searchsorted(text_ends, word_starts, side="right")

    checksums = list(map(crc32, words))
    for offset in range(rules.max_words):
        if offset:
            # Compute each n-gram's CRC incrementally from the CRC of its (n-1)-gram prefix.
            checksums = list(
                map(crc32, (b" " + word for word in words[offset:]), checksums)
            )
        within_one_text = text_indices[: len(checksums)] == text_indices[offset:]
        buckets = np.array(checksums, np.int64) % rules.buckets
        yield text_indices[offset:][within_one_text], buckets[within_one_text]


def _ranked(
    documents: DataFrame, target: DataFrame, rules: ResamplingRules
) -> DataFrame:
    weight_fn = partial(
        _compute_importance_weights,
        rules,
        compute_bucket_log_ratios(documents, target, rules),
    )
    weighted_df = select_with_key(
        documents, doc_id=DOC_ID_EXPR, text=TEXT_BYTES_EXPR
    ).mapInArrow(weight_fn, _WEIGHT_SCHEMA)
    digest_expr = f"sha2(concat('{rules.seed}:', nvl(string(doc_id), '')), 256)"
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}D"
    scored_df = settle(
        with_columns(
            weighted_df, score=f"weight + floor(-1000 * ln(-ln({uniform_expr})))"
        )
    )

    is_eligible = f"n_words >= {rules.min_words}"
    sample_size, min_score = _compute_score_cutoff(
        scored_df.filter(is_eligible), rules.percent
    )
    is_candidate = f"{is_eligible} AND score >= {min_score}"
    candidates_df = with_columns(
        scored_df.filter(is_candidate), corpus="0", part=PARTITION_ID_EXPR
    )
    numbered_df = with_running_totals(
        candidates_df, ["corpus"], ["-score", *KEY_COLUMNS, "part"], place="1L"
    )
    ranked_df = with_columns(
        numbered_df, rank=f"if(place <= {sample_size}, place, NULL)"
    )
    return union_by_name(
        ranked_df.select(*scored_df.columns, "rank"),
        scored_df.filter(f"NOT ({is_candidate})"),
    )


def _compute_score_cutoff(eligible_df: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and minimum sampled score. Rows below that score need no sorting.

    Collects one row per distinct score to the driver. Scores are logarithms of 64-bit counts in
    thousandths, so there are fewer than 120,000 distinct values.
    """
    histogram = sorted(
        aggregate_by(eligible_df, ["score"], rows="count(*)").collect(), reverse=True
    )
    if not histogram:
        return 0, 0
    cumulative_counts = np.cumsum([count for _, count in histogram])
    sample_size = percent * int(cumulative_counts[-1]) // 100
    return sample_size, histogram[np.searchsorted(cumulative_counts, sample_size)].score


def _count_features_per_bucket(
    texts_df: DataFrame, rules: ResamplingRules
) -> np.ndarray:
    partial_counts_df = project(texts_df, text=TEXT_BYTES_EXPR).mapInArrow(
        partial(_count, rules), "bucket long, n long"
    )
    totals = aggregate_by(partial_counts_df, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(rules.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count(
    rules: ResamplingRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(rules.buckets, np.int64)
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        for _, buckets in extract_batch_features(batch["text"].to_pylist(), rules):
            counts += np.bincount(buckets, minlength=rules.buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _compute_importance_weights(
    rules: ResamplingRules, gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        ngram_counts = []
        log_ratio_sums = np.zeros(len(batch), np.int64)
        for text_indices, buckets in extract_batch_features(
            batch["text"].to_pylist(), rules
        ):
            ngram_counts.append(np.bincount(text_indices, minlength=len(batch)))
            log_ratio_sums += np.bincount(
                text_indices, gains[buckets], len(batch)
            ).astype(np.int64)
        feature_counts = sum(ngram_counts)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
                "n_words": ngram_counts[0],
                "n_features": feature_counts,
                "weight": log_ratio_sums // np.maximum(feature_counts, 1),
            }
        )
