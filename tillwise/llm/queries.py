"""Queries that run each corpus operator over full source tables with production parameters.

The source directory contains the Parquet tables ``documents``, ``embeddings``, ``pages``,
``benchmark`` and, optionally, ``labels``. For operators that output text or files, the query
reports sizes and checksums so that runs can be compared.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import find_contamination
from tillwise.llm.documents import DOC_ID_EXPR, TEXT_EXPR, TEXT_BYTES_EXPR, split_words
from tillwise.llm.embeddings import group_near_vectors
from tillwise.llm.language_model import score_documents
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.packing import assemble_sequences, pack_documents
from tillwise.llm.quality import QualityRules, assess_quality, fit_compression_bands
from tillwise.llm.resampling import rank_by_importance
from tillwise.llm.sharding import assign_shards, assign_slots, write_shards
from tillwise.llm.simhash import group_near_duplicates
from tillwise.llm.substrings import find_duplicate_substrings
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.llm.tokens import TextEncoder
from tillwise.llm.warc import index_pages, read_warc, write_warc
from tillwise.operators.relational import with_columns, project
from tillwise.sources.scratch import scratch_folder
from tillwise.sources.storage import StoragePath

TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_END_ID = 1
PAD_ID = 0
FILE_END_ID = 0
NUM_SHARDS = 8
TRAINING_FOLDS_FILTER = "crc32(string(doc_id)) % 7 IS DISTINCT FROM 2"
# Pages have no capture timestamp, so use a fixed value to keep results deterministic.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet file or directory from ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_default_encoder(
    spark: SparkSession, end_id: int, folder: str | None = None
) -> TextEncoder:
    """Load the byte-level tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return TextEncoder(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", end_id
    )


def build_default_quality_rules(
    spark: SparkSession, source: str, documents: DataFrame
) -> QualityRules:
    """Return the default rules, with bands fitted to all documents labelled good if labels exist."""
    if not StoragePath(spark, f"{source}/labels.parquet").exists():
        return QualityRules()
    return fit_compression_bands(documents, labels=read_table(spark, source, "labels"))


def add_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token IDs and move ``ids`` to the last column."""
    return with_columns(pieces, ids_crc32="crc32(ids)").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and span of every match."""
    return scan_licenses(read_table(spark, source, "documents"))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    encoder = load_default_encoder(spark, PACKING_END_ID)
    pieces = pack_documents(read_table(spark, source, "documents"), encoder)
    return add_piece_checksums(pieces).drop("ids")


def training_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into training sequences, with padded token IDs and piece lengths."""
    encoder = load_default_encoder(spark, PACKING_END_ID)
    pieces = pack_documents(read_table(spark, source, "documents"), encoder)
    return assemble_sequences(pieces, PAD_ID)


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a digest."""
    deduplicated_df = with_columns(
        find_duplicate_substrings(read_table(spark, source, "documents")),
        words=split_words(TEXT_EXPR),
    )
    return project(
        deduplicated_df,
        "doc_id",
        n_words="size(words) + n_removed",
        n_removed="n_removed",
        kept_sha256="sha2(array_join(words, ' '), 256)",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    documents = read_table(spark, source, "documents")
    return assess_quality(
        documents, build_default_quality_rules(spark, source, documents)
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, source, "documents"), TRAINING_FOLDS_FILTER
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, source, "documents"))
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each page's record."""
    folder = output or scratch_folder(spark)
    write_warc(read_table(spark, source, "pages"), folder, UNKNOWN_CAPTURE_TIME)
    return project(
        index_pages(read_warc(spark, folder)),
        "page_id",
        "payload_bytes",
        payload_digest="substring_index(payload_digest, ':', -1)",
        record_type="record_type",
        refers_to="refers_to",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def shard_assignment(
    spark: SparkSession, source: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    sizes_df = project(
        read_table(spark, source, "documents"),
        doc_id=DOC_ID_EXPR,
        size=f"length({TEXT_BYTES_EXPR}) + 1L",
        text_crc32=f"crc32({TEXT_BYTES_EXPR})",
        law="'key'",
    )
    assigned_df = assign_slots(assign_shards(sizes_df, "doc_id", shards), "doc_id")
    return assign_shards(assigned_df, "doc_id", shards + 1, into="grown_shard")


def shard_file_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write all documents to shard directories, read them back, and report checksums and shards."""
    folder = output or f"{scratch_folder(spark)}/shards"
    written_df = write_shards(
        read_table(spark, source, "documents"), "doc_id", shards, folder
    )
    return project(
        written_df,
        doc_id=DOC_ID_EXPR,
        text_crc32=f"crc32({TEXT_BYTES_EXPR})",
        shard="shard",
    )


def token_file_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token IDs, read them back, and report checksums."""
    folder = output or scratch_folder(spark)
    encoder = load_default_encoder(spark, FILE_END_ID)
    write_token_files(read_table(spark, source, "documents"), encoder, folder)
    documents = read_token_files(spark, folder)
    return project(documents, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its group's first vector."""
    return group_near_vectors(read_table(spark, source, "embeddings"))


def importance_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's similarity to the benchmark and its rank in a 10% sample."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(documents, benchmark)
