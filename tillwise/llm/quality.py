"""Compression-based quality filtering: prose has a predictable compression ratio for its length.

Text that compresses much better is repetitive, and text that barely compresses is noise or encoded
data. Chunks are checked as well as the full text, because a repetitive half and a random half
would average out.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import make_row_udf
from tillwise.llm.documents import DOC_ID_EXPR, TEXT_BYTES_EXPR, sample_by_min_hash
from tillwise.llm.key_filter import broadcast_bloom_filter
from tillwise.llm.words import RollingHash, hash_words
from tillwise.operators.relational import with_columns, project, aggregate_by

_FILTER_BITS_PER_ID = 12


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-raw ratios for sizes from ``from_bytes`` to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Wide enough for prose in scripts with one to three bytes per character, at zstandard level 3.
PROSE_BANDS = (
    CompressionBand(0, 0.50, float("inf")),
    CompressionBand(128, 0.42, 1.02),
    CompressionBand(256, 0.36, 0.88),
    CompressionBand(512, 0.31, 0.79),
    CompressionBand(1024, 0.27, 0.74),
    CompressionBand(2048, 0.24, 0.70),
    CompressionBand(4096, 0.20, 0.66),
    CompressionBand(16384, 0.16, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and compression bands. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_stray_share: float = 0.25

    def __post_init__(self):
        band_starts = [band.from_bytes for band in self.bands]
        if band_starts[:1] != [0] or band_starts != sorted(band_starts):
            raise ValueError("Bands must start at 0 bytes and ascend")

    def band(self, size: int) -> CompressionBand:
        """Return the compression band for a document or chunk of ``size`` bytes."""
        return self.bands[
            bisect_right(self.bands, size, key=lambda band: band.from_bytes) - 1
        ]


_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_ASSESSMENT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, ratio double, repetitive_share double,
    incompressible_share double
"""


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``kept`` flag and first rejection ``reason``.

    ``base_failed`` flags documents with too few words, or too many words in repeated n-grams.
    ``ratio`` is the compression ratio of the full text. ``repetitive_share`` and
    ``incompressible_share`` are the fractions of bytes in chunks below and above their band, and
    their sum must not exceed ``max_stray_share``. The last chunk uses the band for its own length.

    Null or empty text has no words, a null ratio and shares of 0. Rows are assessed independently
    without a shuffle, so null IDs, duplicate rows and other columns have no effect.
    """
    assessed_df = documents.select(
        F.expr(DOC_ID_EXPR).alias("doc_id"),
        _build_assessment_column(rules).alias("found"),
    )
    return assessed_df.select("doc_id", "found.*")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return documents.filter(_build_assessment_column(rules)["kept"])


def filter_labelled_good(
    df: DataFrame, labels: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Return the rows whose ``doc_id`` has a label with ``quality`` 1.

    Null IDs and null labels never match, and duplicate labels count once. For quick exploration,
    set ``sample_size`` to use a deterministic sample of that many IDs instead.
    """
    good_ids_df = _get_good_doc_ids(labels)
    if sample_size is not None:
        good_ids_df = sample_by_min_hash(
            with_columns(good_ids_df, draw="xxhash64(doc_id)"),
            "draw",
            good_ids_df.count(),
            sample_size,
        )
    # Use an inner join: Spark would push a semi join below the step that narrowed the rows,
    # which would shuffle their text.
    return with_columns(df, doc_id=DOC_ID_EXPR).join(
        good_ids_df.select("doc_id"), "doc_id"
    )


def fit_compression_bands(
    trusted_df: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.02,
    margin: float = 0.05,
    min_texts: int = 50,
    labels: DataFrame | None = None,
) -> QualityRules:
    """Return ``rules`` with the bands' lower bounds raised to fit known-good documents.

    Documents are bucketed by size, with four buckets per doubling. In a bucket with at least
    ``min_texts`` distinct texts, the lower bound is raised to the ``tail`` quantile of the ratios
    times ``1 - margin``. This also rejects menus and symbol spam, but writing systems compress
    differently, so ``trusted_df`` must cover every language that should be retained.

    If ``labels`` is given, only the documents selected by ``filter_labelled_good`` are used. They
    are joined on ``doc_id`` after their metrics are computed, so no text is shuffled.

    Otherwise only ``text`` is read. Duplicate texts count once, and texts rejected by ``rules``,
    such as null and empty ones, are ignored. Empty input leaves the rules unchanged. One row per
    bucket is collected to the driver, at most 124 in total.
    """
    if labels is None:
        metrics_df = _measure_documents(trusted_df, rules)
    else:
        good_ids_df = _get_good_doc_ids(labels)
        id_filter = broadcast_bloom_filter(
            good_ids_df, "doc_id", good_ids_df.count(), _FILTER_BITS_PER_ID
        )
        metrics_df = filter_labelled_good(
            _measure_documents(trusted_df, rules, id_filter), labels
        ).drop("doc_id")
    with_step_df = with_columns(
        metrics_df.distinct(), step="shiftleft(1L, greatest(length(bin(size)) - 3, 0))"
    )
    buckets_df = aggregate_by(
        with_columns(with_step_df, start="size - size % step"),
        ["start", "step"],
        lowest=f"if(count(ratio) >= {min_texts}, percentile(ratio, {tail}) * {1 - margin}D, NULL)",
    )
    min_ratio_by_bucket = {
        range(start, start + step): min_ratio
        for start, step, min_ratio in buckets_df.dropna().collect()
    }

    def build_band(size: int) -> CompressionBand:
        _, min_ratio, max_ratio = rules.band(size)
        fitted_ratios = (
            ratio for bucket, ratio in min_ratio_by_bucket.items() if size in bucket
        )
        return CompressionBand(size, max([min_ratio, *fitted_ratios]), max_ratio)

    edges = {
        edge for bucket in min_ratio_by_bucket for edge in (bucket.start, bucket.stop)
    }
    edges.update(band.from_bytes for band in rules.bands)
    return replace(rules, bands=tuple(map(build_band, sorted(edges))))


def _get_good_doc_ids(labels: DataFrame) -> DataFrame:
    return project(labels.filter("quality = 1"), doc_id=DOC_ID_EXPR).dropna().distinct()


def _measure_documents(
    documents: DataFrame, rules: QualityRules, id_filter: Broadcast | None = None
) -> DataFrame:
    """Compute each text's ``content`` hash, ``size`` and ``ratio`` (null if it fails the rules).

    If a Bloom filter is given, only rows whose ``doc_id`` passes it are measured, and ``doc_id`` is
    included in the output. Filtering and measuring share one Python step. Separate steps would need
    two workers per task, and Spark retains all workers for later jobs, where each one grows to the
    same memory footprint as the others.
    """
    columns = {
        "text": TEXT_BYTES_EXPR,
        "content": f"xxhash64({TEXT_BYTES_EXPR})",
        "size": f"length({TEXT_BYTES_EXPR})",
    }
    if id_filter is None:
        texts_df = project(documents, **columns)
    else:
        texts_df = project(documents, doc_id=DOC_ID_EXPR, **columns).filter(
            "doc_id IS NOT NULL"
        )
    schema = f"{texts_df.drop('text').schema.toDDL()}, ratio double"
    metrics_df = texts_df.mapInArrow(
        partial(_measure_batches, rules, id_filter), schema
    )
    # Rounding bounds the number of distinct values the exact percentile must store per bucket.
    return with_columns(metrics_df, ratio="round(ratio, 3)")


def _measure_batches(
    rules: QualityRules, id_filter: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, row_indices = batch["text"], np.arange(len(batch))
        if id_filter is not None:
            row_indices = id_filter.value.passing(batch["doc_id"].to_numpy())
        assessments = (_assess_text(rules, texts[i].as_py()) for i in row_indices)
        ratios = pa.array(
            [result["ratio"] if result["kept"] else None for result in assessments],
            "f8",
        )
        yield batch.drop_columns("text").take(row_indices).append_column(
            "ratio", ratios
        )


def _build_assessment_column(rules: QualityRules) -> Column:
    return make_row_udf(partial(_assess_text, rules), _ASSESSMENT_SCHEMA)(
        F.expr(TEXT_BYTES_EXPR)
    )


def _assess_text(rules: QualityRules, text: bytes) -> dict:
    word_hashes = hash_words(text)
    num_repeated = _count_repeated_words(word_hashes, rules.repeat_window)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio, repetitive_share, incompressible_share = (
        _compute_compression_ratios(text, rules) if text else (None, 0.0, 0.0)
    )
    band = rules.band(len(text))
    violations = {
        "too_short": len(word_hashes) < rules.min_words,
        "repeated_words": 100 * num_repeated
        > rules.max_repeat_percent * len(word_hashes),
        "repetitive": ratio is not None and ratio < band.lowest,
        "incompressible": ratio is not None and ratio > band.highest,
        "stray_chunks": repetitive_share + incompressible_share > rules.max_stray_share,
    }
    return {
        "n_words": len(word_hashes),
        "word_chars": len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": violations["too_short"] or violations["repeated_words"],
        "kept": not any(violations.values()),
        "reason": next(
            (name for name, violated in violations.items() if violated), None
        ),
        "ratio": ratio,
        "repetitive_share": repetitive_share,
        "incompressible_share": incompressible_share,
    }


def _compute_compression_ratios(
    text: bytes, rules: QualityRules
) -> tuple[float, float, float]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    repetitive_bytes = incompressible_bytes = 0
    for start in range(0, len(text), rules.chunk_bytes):
        chunk = text[start : start + rules.chunk_bytes]
        ratio = len(compress(chunk)) / len(chunk)
        band = rules.band(len(chunk))
        repetitive_bytes += len(chunk) * (ratio < band.lowest)
        incompressible_bytes += len(chunk) * (ratio > band.highest)
    return (
        len(compress(text)) / len(text),
        repetitive_bytes / len(text),
        incompressible_bytes / len(text),
    )


def _count_repeated_words(word_hashes: np.ndarray, ngram_size: int) -> int:
    ngram_hashes = RollingHash(word_hashes).sliding(ngram_size)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), ngram_size).sum()) + ngram_size
