"""Score documents with a distributed n-gram language model trained on the corpus.

The corpus is split into blocks. Each block counts its own n-grams, keyed by 64-bit hashes, and
exchanges these local counts for the corpus-wide totals. It then builds the part of the backoff
automaton that its texts can reach and uses it to score them. No machine holds the full model, and
nothing is pruned or broadcast.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillwise.llm.automaton import BackoffAutomaton, NgramTable, Smoothing
from tillwise.llm.batches import split_batches, run_indices_and_offsets
from tillwise.llm.counting import NUM_WAVES, Wave, exchange_counts, read_totals
from tillwise.llm.documents import DOC_ID_EXPR, TEXT_BYTES_EXPR, settle
from tillwise.llm.words import hash_words
from tillwise.operators.relational import with_columns, project

ORDER = 3
BLOCK_BYTES = 3 << 20

_BEGIN = np.array([0], np.uint64)
_END = np.array([1], np.uint64)
# Multiplier for the polynomial n-gram hash: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_SCHEMA = """
    doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, vocabulary binary,
    symbols binary, train_tokens bigint
"""
_SCORE_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double
"""


def score_documents(
    documents: DataFrame,
    training: str = "true",
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    waves: int = NUM_WAVES,
) -> DataFrame:
    """Score every row with a model trained on the rows matching the SQL predicate ``training``.

    Each text is tokenized into ASCII-lowercased words plus one end marker. ``score`` is the log10
    probability of these tokens. ``base_score`` is the same under the base unigram distribution
    alone, where a token with count c has probability (c + 1) / (N + V + 1), given N
    ``train_tokens`` and vocabulary size V. ``n_known`` is how many of the ``n_tokens`` occur in the
    training data, and ``perplexity`` normalizes for document length.

    A null or empty text consists of the end marker only. Rows where the predicate is null are
    ``held_out``; with no training rows, every score is 0. IDs are passed through, including nulls.
    Duplicate rows are each counted and scored, other columns are only used by the predicate, and
    empty input gives empty output.

    Regardless of corpus size, a task needs memory of about 60 times ``block_bytes`` or 60 times its
    longest text, whichever is larger. More ``waves`` reduce disk usage but take slightly longer.
    """
    if order < 1:
        raise ValueError("order must be positive")
    texts = project(
        documents,
        doc_id=DOC_ID_EXPR,
        trains=f"({training}) IS TRUE",
        text=TEXT_BYTES_EXPR,
    )
    encoded = texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks = settle(
        with_columns(encoded, block="monotonically_increasing_id()"), "uncompressed"
    )
    num_blocks, train_tokens = blocks.selectExpr(
        "count(*)", "nvl(sum(train_tokens), 0)"
    ).first()

    # The `topic` column holds the n-gram length.
    totals = exchange_counts(
        blocks.sparkSession,
        lambda _: blocks.drop("doc_ids"),
        num_blocks,
        waves,
        partial(_count, order),
    )
    # Exclude the begin marker, which is counted as context but is not a token.
    (vocab_size,) = (
        totals.filter("topic = 1").selectExpr("greatest(sum(kinds) - 1, 0)").first()
    )

    def score_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score(block, block_totals, order, smoothing, train_tokens, vocab_size)

    cogrouped = blocks.groupBy("block").cogroup(totals.drop("kinds").groupBy("sender"))
    return with_columns(
        cogrouped.applyInArrow(score_block, _SCORE_SCHEMA),
        perplexity="pow(10, -score / n_tokens)",
    )


class _Block(NamedTuple):
    """Concatenated texts, each wrapped in begin and end markers, as indices into sorted word hashes."""

    trains: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    symbols: np.ndarray

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 2 to ``order``, yield a mask of n-gram end positions and the hashes."""
        _, offsets = run_indices_and_offsets(self.lengths)
        hashes = word_hashes = self.vocabulary[self.symbols]
        for length in range(2, order + 1):
            hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER + word_hashes
            yield offsets >= length - 1, hashes


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(
        split_batches(batches, "text", block_bytes), block_bytes
    ):
        hashed_texts = [hash_words(text.lower()) for text in batch["text"].to_pylist()]
        tokens = np.concatenate(
            [part for words in hashed_texts for part in (_BEGIN, words, _END)]
        )
        vocabulary, symbols = np.unique(tokens, return_inverse=True)
        lengths = np.array([len(words) + 2 for words in hashed_texts])
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "trains": [is_training],
                "lengths": [lengths],
                "vocabulary": [_compress_array(vocabulary.astype("<u8"))],
                "symbols": [_compress_array(symbols.astype("<u4"))],
                "train_tokens": [(lengths[is_training] - 1).sum()],
            }
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches up to ``max_bytes``, so that a block can exceed Spark's batch size."""
    pending = []
    for batch in batches:
        if pending and sum(part.nbytes for part in [*pending, batch]) > max_bytes:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _read_block(rows: pa.RecordBatch | pa.Table, row_index: int) -> _Block:
    return _Block(
        rows["trains"][row_index].values.to_numpy(zero_copy_only=False),
        rows["lengths"][row_index].values.to_numpy(),
        _decompress_array(rows["vocabulary"][row_index].as_py(), "<u8"),
        _decompress_array(rows["symbols"][row_index].as_py(), "<u4").astype(np.int64),
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, byte-shuffling it first to improve the compression ratio."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _decompress_array(data: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )


def _count(
    order: int, wave: Wave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = _read_block(batch, row_index)
            is_training = np.repeat(block.trains, block.lengths)
            words = block.vocabulary
            counts = np.bincount(block.symbols[is_training], minlength=len(words))
            in_wave = wave.has(words)
            yield wave.parcels(1, block_id, words[in_wave], counts[in_wave])
            for length, (is_complete, hashes) in enumerate(block.grams(order), 2):
                ends = np.flatnonzero(is_complete & wave.has(hashes))
                keys, ngram_ids = np.unique(hashes[ends], return_inverse=True)
                counts = np.bincount(ngram_ids[is_training[ends]], minlength=len(keys))
                yield wave.parcels(length, block_id, keys, counts)


def _score(
    rows: pa.Table,
    block_totals: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    def get_totals(length: int) -> np.ndarray:
        return read_totals(block_totals.filter(pc.equal(block_totals["topic"], length)))

    block = _read_block(rows, 0)
    ngram_tables, prev_ids = [], block.symbols
    for length, (is_complete, hashes) in enumerate(block.grams(order), 2):
        ends = np.flatnonzero(is_complete)
        keys, ngram_ids = np.unique(hashes[ends], return_inverse=True)
        end_by_id = np.empty(len(keys), np.int64)
        end_by_id[ngram_ids] = ends
        ngram_tables.append(
            NgramTable(
                prev_ids[end_by_id - 1],
                prev_ids[end_by_id],
                block.symbols[end_by_id],
                get_totals(length),
            )
        )
        prev_ids = np.zeros_like(prev_ids)
        prev_ids[ends] = ngram_ids

    counts = get_totals(1)
    probabilities = (counts + 1) / (train_tokens + vocab_size + 1)
    automaton = BackoffAutomaton(counts, probabilities, ngram_tables, smoothing)
    offsets = np.append(0, np.cumsum(block.lengths))

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        values = word_values[block.symbols]
        values[offsets[:-1]] = 0
        return np.add.reduceat(values, offsets[:-1])

    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "held_out": ~block.trains,
            "n_tokens": block.lengths - 1,
            "n_known": sum_per_document(np.sign(counts)),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": sum_per_document(np.log10(probabilities)),
            "score": automaton.score(block.symbols, offsets),
        }
    )
