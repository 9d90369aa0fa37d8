"""Detect and collapse periodic runs (tandem repeats): consecutive repetitions of a word sequence.

A run with period ``q`` is a diagonal along which the text matches itself at a lag of ``q`` words,
for at least ``max(q, min_length - q)`` words. Detection uses seed-and-extend, with n-grams of that
guaranteed overlap as seeds. Two occurrences of a seed identify a diagonal, which is then extended
word by word. A per-lag coverage table prevents later seeds from extending the same diagonal again.

Longer lags guarantee longer overlaps, so lags are processed in doubling ranges, each with its own
seeds. This keeps the number of pairs near linear, even for one word repeated a million times.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import make_row_udf, chunk_by_size, run_indices_and_offsets
from tillwise.llm.documents import DOC_ID_EXPR, TEXT_EXPR
from tillwise.llm.words import RollingHash, remove_spans, merge_spans
from tillwise.operators.relational import project

MIN_RUN_LENGTH = 12

_PAIRS_PER_CHUNK = 1 << 12
_RESULT_SCHEMA = """
    runs array<struct<start bigint, length bigint, period bigint>>, n_dropped bigint,
    collapsed string
"""


class PeriodicRun(NamedTuple):
    """A span of ``length`` words, beginning at ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def collapse_runs(documents: DataFrame, min_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, ``runs``, and ``text`` with each run collapsed to one period.

    A run is a maximal span of at least ``min_length`` words and two full periods, reported with its
    smallest period. Runs may overlap and are sorted by start, then period. Words are split on ASCII
    whitespace, compared without normalization and indexed from 0. ``n_dropped`` counts the words
    after the first period of any run, which are removed along with their trailing whitespace.

    Null text stays null, and neither null nor empty text has runs. Rows are processed independently
    without a shuffle, so null IDs, duplicate rows and other columns have no effect. Empty input
    produces empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    result_col = make_row_udf(partial(_collapse_runs, min_length), _RESULT_SCHEMA)(
        F.expr(TEXT_EXPR)
    )
    return project(
        documents.select(
            F.expr(DOC_ID_EXPR).alias("doc_id"), "text", result_col.alias("found")
        ),
        "doc_id",
        "found.runs",
        "found.n_dropped",
        text="coalesce(found.collapsed, text)",
    )


def find_runs(words: np.ndarray, min_length: int = MIN_RUN_LENGTH) -> list[PeriodicRun]:
    """Find all periodic runs in a sequence of words encoded as uint64 values."""
    hashes, period_by_span = RollingHash(words), {}
    lags = range(1, min_length)
    seed_length = (min_length + 1) // 2
    while lags.start + seed_length <= len(words):
        seeds = hashes.sliding(seed_length)
        sorted_seeds = np.sort(seeds)
        if (sorted_seeds[1:] != sorted_seeds[:-1]).all():
            break
        is_interior = np.zeros(len(seeds), bool)
        for (start, end), period in period_by_span.items():
            if 2 * period <= seed_length < end - start:
                is_interior[start + 1 : end - seed_length + 1] = True

        covered_until = np.zeros(lags.stop, np.int64)
        for starts, pair_lags in _iter_seed_pairs(
            np.searchsorted(sorted_seeds, seeds), is_interior, lags
        ):
            # A diagonal with a mismatch in its first period cannot form a run.
            second_period = starts + pair_lags, np.minimum(
                starts + 2 * pair_lags, len(words)
            )
            is_repeat = hashes.between(starts, starts + pair_lags) == hashes.between(
                *second_period
            )
            is_candidate = is_repeat & (covered_until[pair_lags] <= starts)
            for start, lag in zip(
                starts[is_candidate].tolist(), pair_lags[is_candidate].tolist()
            ):
                if covered_until[lag] > start:
                    continue
                # Pairs are ordered by start, so this is the first seed on its diagonal.
                end = _extend(words, start + lag, lag)
                covered_until[lag] = end - lag
                if end - start >= max(min_length, 2 * lag):
                    # Mark multiples of the period as covered, since they would find the same run.
                    period = period_by_span.setdefault((start, end), lag)
                    multiples = np.arange(lag, lags.stop, period)
                    covered_until[multiples] = np.maximum(
                        covered_until[multiples], end - multiples
                    )
        lags, seed_length = range(lags.stop, 2 * lags.stop), lags.stop
    runs = (
        PeriodicRun(start, end - start, period)
        for (start, end), period in period_by_span.items()
    )
    return sorted(runs, key=lambda run: (run.start, run.period))


def _iter_seed_pairs(
    seeds: np.ndarray, is_interior: np.ndarray, lags: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (earlier start, lag) for pairs of equal seeds, ordered by start, then lag.

    An interior seed continues a short-period run that began before it. Two equal interior seeds
    also match one word earlier, so they cannot start a diagonal and are not paired.
    """
    stride = len(seeds) + lags.stop
    # The index has two posting lists per seed: all occurrences, and non-interior occurrences only.
    occurrence_keys = 2 * seeds * stride + np.arange(len(seeds))
    index = np.sort(np.append(occurrence_keys, occurrence_keys[~is_interior] + stride))
    lookup_keys = occurrence_keys + is_interior * stride
    match_starts, match_ends = np.searchsorted(
        index, [lookup_keys + lags.start, lookup_keys + lags.stop]
    )
    matched_positions = np.flatnonzero(match_ends > match_starts)
    match_counts = (match_ends - match_starts)[matched_positions]
    for chunk in chunk_by_size(match_counts, _PAIRS_PER_CHUNK):
        seed_indices, match_offsets = run_indices_and_offsets(match_counts[chunk])
        starts = matched_positions[chunk][seed_indices]
        yield starts, index[match_starts[starts] + match_offsets] - lookup_keys[starts]


def _extend(words: np.ndarray, place: int, lag: int) -> int:
    """Return the first ``i >= place`` where ``words[i] != words[i - lag]``, or ``len(words)``."""
    block_size = 64
    while len(block := words[place : place + block_size]):
        mismatches = block != words[place - lag : place - lag + len(block)]
        if mismatches.any():
            return place + int(mismatches.argmax())
        place = place + block_size
        block_size = 2 * block_size
    return len(words)


def _collapse_runs(
    min_length: int, text: str
) -> tuple[list[PeriodicRun], int, str | None]:
    words = text.encode().split()
    # Use the index of each word's first occurrence as its ID, so IDs never collide.
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.uint64, len(words))
    runs = find_runs(word_ids, min_length)
    spans = merge_spans(
        (start + period, start + length) for start, length, period in runs
    )
    num_dropped = sum(end - start for start, end in spans)
    return runs, num_dropped, remove_spans(text, spans) if spans else None
