"""Index the corpus as reference blocks and find each document's matches in earlier documents.

The anchor of a word window is its minimizer: the n-gram, a third of the window long, with the
smallest hash. Consecutive windows with the same anchor form a block. Equal windows have equal
anchors, so an index lookup by anchor is equivalent to a comparison with every block in the corpus.

The first stage shuffles only hashes; blocks with the same anchor and digest are equal. Words are
fetched for the few blocks that differ from another block with the same anchor, then sorted twice.
Sorting by the reversed words before the anchor finds the positions where a match can start. Sorting
the suffixes from those positions finds the longest match. This works for any size of anchor group.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import split_batches, run_indices_and_offsets
from tillwise.llm.common_prefixes import (
    POSITION_KEY,
    RANGE_SIZE,
    find_longest_matches,
    with_branch_points,
)
from tillwise.llm.documents import KEY_COLUMNS, salted_join, settle, split_words
from tillwise.llm.words import RollingHash, hash_words
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup

_MAX_BATCH_TEXT_BYTES = 1 << 20
_BLOCK_SCHEMA = """
    doc_key bigint, variant bigint, start int, length int, anchor_at int, anchor bigint,
    digest bigint
"""


def find_reference_matches(
    texts_df: DataFrame, window: int, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Find spans of ``length`` words from ``start`` that occur at ``source`` in an earlier document.

    ``texts_df`` must have the ``KEY_COLUMNS`` and ``text``. The matches cover every span a block
    shares with an earlier block around its anchor, and every window found in an earlier document.
    A task holds the words of ``range_size`` blocks at a time, however many share an anchor.
    """
    shared_df = _find_shared_blocks(texts_df, window)
    # A block duplicated from an earlier document is a single match and is redundant as a source.
    duplicates_df = shared_df.filter("source.doc_key < doc_key")
    originals_df = shared_df.filter("source.doc_key = doc_key")
    candidates_df = _salted_join_blocks(
        originals_df, _filter_shared_anchors(originals_df), ["anchor"], "semi"
    )
    branch_points_df = with_branch_points(
        settle(_attach_block_words(texts_df, candidates_df), "snappy"), range_size
    )
    match_dfs = duplicates_df, find_longest_matches(
        _expand_suffixes(branch_points_df), range_size
    )
    return union_by_name(
        *(df.select(*POSITION_KEY, "length", "source") for df in match_dfs)
    )


def _find_shared_blocks(texts_df: DataFrame, window: int) -> DataFrame:
    """Return blocks that share an anchor with another document, each with its first occurrence."""
    split_fn = partial(_split_into_blocks, window, max(window // 3, 1))
    blocks_df = settle(
        project(texts_df, *KEY_COLUMNS, text="binary(text)").mapInArrow(
            split_fn, _BLOCK_SCHEMA
        ),
        "snappy",
    )
    anchors_df = settle(_filter_shared_anchors(blocks_df))
    shared_df = settle(_salted_join_blocks(blocks_df, anchors_df, ["anchor"], "semi"))
    content_keys = ["anchor", "digest"]
    sources_df = aggregate_by(
        shared_df, content_keys, source="min(struct(doc_key, variant, start))"
    )
    return settle(
        _salted_join_blocks(shared_df, sources_df, content_keys, "inner").drop("digest")
    )


def _filter_shared_anchors(blocks_df: DataFrame) -> DataFrame:
    anchors_df = aggregate_by(
        blocks_df, ["anchor"], several="min(doc_key) < max(doc_key)"
    )
    return anchors_df.filter("several").drop("several")


def _salted_join_blocks(
    blocks_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    return lookup(blocks_df, lookup_df, join_keys, ["doc_key", "start"], how, salts=4)


def _split_into_blocks(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        word_hashes = [hash_words(text) for text in batch["text"].to_pylist()]
        word_counts = np.array([len(hashes) for hashes in word_hashes])
        row_indices, word_offsets = run_indices_and_offsets(
            np.maximum(word_counts - window + 1, 0)
        )
        if not len(row_indices):
            continue
        rolling_hash = RollingHash(np.concatenate(word_hashes))
        anchor_hashes = rolling_hash.sliding(anchor_words)
        window_starts = (np.cumsum(word_counts) - word_counts)[
            row_indices
        ] + word_offsets
        anchor_starts = _sliding_window_argmin(
            anchor_hashes, window - anchor_words + 1
        )[window_starts]

        first_windows = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
        block_lengths = np.diff(first_windows, append=len(row_indices)) + window - 1
        block_rows, block_starts, anchor_starts = (
            row_indices[first_windows],
            window_starts[first_windows],
            anchor_starts[first_windows],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(block_rows) for name in KEY_COLUMNS},
                "start": word_offsets[first_windows].astype(np.int32),
                "length": block_lengths.astype(np.int32),
                "anchor_at": (anchor_starts - block_starts).astype(np.int32),
                "anchor": anchor_hashes[anchor_starts].view(np.int64),
                "digest": rolling_hash.between(
                    block_starts, block_starts + block_lengths
                ).view(np.int64),
            }
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each window's argmin, comparing the upper 32 bits. Ties go to the first index."""
    packed_minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & 0xFFFFFFFF).astype(np.int64)


def _attach_block_words(texts_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add each block's words as ``block``, and the words before its anchor, reversed, as ``text``.

    Each document is tokenized once for all its blocks.
    """
    block_expr = "struct(start, length, anchor_at, anchor AS family)"
    doc_blocks_df = settle(
        aggregate_by(blocks_df, KEY_COLUMNS, blocks=f"collect_set({block_expr})")
    )
    tokenized_df = project(
        salted_join(texts_df, doc_blocks_df, "inner"),
        *KEY_COLUMNS,
        "blocks",
        words=split_words("text"),
    )

    def join_words_sql(words_expr: str) -> str:
        return f"array_join(array_append({words_expr}, ''), ' ')"

    return with_columns(
        tokenized_df.selectExpr(*KEY_COLUMNS, "words", "inline(blocks)"),
        block=join_words_sql("slice(words, start + 1, length)"),
        text=join_words_sql("reverse(slice(words, start + 1, anchor_at))"),
    ).drop("words")


def _expand_suffixes(branch_points_df: DataFrame) -> DataFrame:
    """Explode each block into one suffix per position where a match with another block starts."""
    match_starts_df = project(
        branch_points_df,
        "* EXCEPT (forks)",
        back="explode(array_distinct(forks.length))",
    )
    suffixes_df = with_columns(
        match_starts_df,
        text="substring_index(block, ' ', anchor_at - back - length - 1)",
    )
    return project(
        suffixes_df,
        *KEY_COLUMNS,
        "text",
        start="start + anchor_at - back",
        family="xxhash64(family, substring_index(text, ' ', back))",
    )
