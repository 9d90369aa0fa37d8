"""Read and write a tokenized corpus as binary files that share one corpus-wide Huffman code.

File names sort in document order. All integers are little-endian:

    file    "TWHUFF01", checkpoint stride u32, table size u32, table, blocks until EOF
    table   zlib-compressed code lengths, one byte per token ID
    block   document count u32, body size u64, CRC-32 of the body u32, body
    body    per document: ID i64, null flag u8, token count u64; then the bit offset u64 of every
            stride-th token; then the Huffman codes, most significant bit first

Each file is self-contained, a block depends only on the table, and decoding can start at any
checkpoint. The manifest has one row per file with its name, first and last document ID, document
and token counts, and starting token offset.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.batches import split_batches, from_binary_array, to_binary_array
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    KEY_COLUMNS,
    PARTITION_ID_EXPR,
    TEXT_BYTES_EXPR,
    select_with_key,
    settle,
)
from tillwise.llm.folders import (
    MANIFEST,
    create_file,
    create_output_folder,
    open_file,
    repartition_by_file,
)
from tillwise.llm.huffman import HuffmanCode, code_lengths
from tillwise.llm.tokens import MAX_BATCH_TEXT_BYTES, TextEncoder
from tillwise.operators.relational import with_columns, project, aggregate_by
from tillwise.operators.skew import with_running_totals
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.storage import StoragePath

_MAGIC = b"TWHUFF01"
_FILE_HEADER_FORMAT = "<8sII"
_BLOCK_HEADER_FORMAT = "<IQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("tokens", "<u8")])
_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Maximum code length, checkpoint interval, and token limits per block and per file.

    Documents are never split, so a long document can push its block or file over the limit.
    """

    max_bits: int = 18
    stride: int = 256
    block_tokens: int = 1 << 19
    file_tokens: int = 1 << 27


def write_token_files(
    documents_df: DataFrame,
    encoder: TextEncoder,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize documents and write the token IDs to a new folder in ascending ``doc_id`` order.

    Null or empty text encodes to just the end-of-text token. Null document IDs sort last, and ties
    are broken by text hash. Duplicate rows are preserved and other columns are ignored. Empty input
    produces an empty manifest and no token files.
    """
    spark = documents_df.sparkSession
    uri = create_output_folder(spark, folder)
    with scratch_scope(spark):
        texts_df = with_columns(
            select_with_key(documents_df, doc_id=DOC_ID_EXPR, text=TEXT_BYTES_EXPR),
            part=PARTITION_ID_EXPR,
        )
        partitioned_df = texts_df.repartitionByRange(*KEY_COLUMNS, "part")
        sorted_df = partitioned_df.sortWithinPartitions(*KEY_COLUMNS).select(
            "doc_id", "text"
        )
        encoded_df = sorted_df.mapInArrow(
            partial(_tokenize_batches, encoder), "doc_id bigint, ids binary"
        )
        tokens_df = settle(
            with_columns(encoded_df, place="monotonically_increasing_id()"), "snappy"
        )

        code = HuffmanCode(
            code_lengths(_count_token_ids(tokens_df, encoder), layout.max_bits)
        )
        files_df = settle(
            tokens_df.mapInArrow(
                partial(_write_partition, uri, code, encoder.dtype, layout),
                _MANIFEST_SCHEMA,
            )
        )
        running_totals_df = with_running_totals(
            with_columns(files_df, corpus="0"), ["corpus"], ["file"], so_far="tokens"
        )
        manifest_df = project(
            running_totals_df, *files_df.columns, start="so_far - tokens"
        )
        manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian uint32
    token IDs. A corrupt or truncated file raises an error.
    """
    files_df = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "file", "start", "tokens"
    )
    return repartition_by_file(files_df).mapInArrow(
        partial(_read_partition, StoragePath(spark, folder).for_tasks()),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize_batches(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_TEXT_BYTES):
        token_ids = to_binary_array(*encoder.encode(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})


def _count_token_ids(tokens_df: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Count occurrences of each token ID. Partial and final results have at most one row per ID."""
    dtype, id_limit = encoder.dtype, encoder.id_limit

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(id_limit, np.int64)
        for batch in split_batches(batches, "ids", MAX_BATCH_TEXT_BYTES):
            partition_counts += np.bincount(
                from_binary_array(batch["ids"], dtype)[0], minlength=id_limit
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partition_counts),
                "seen": partition_counts[partition_counts > 0],
            }
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id bigint, seen bigint"
    )
    totals = aggregate_by(partial_counts_df, ["id"], seen="sum(seen)").toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _write_partition(
    uri: str,
    code: HuffmanCode,
    dtype: str,
    layout: TokenFileLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code_table = zlib.compress(code.lengths.tobytes())
    for first_row_id, blocks in groupby(
        _iter_blocks(batches, dtype, layout), key=itemgetter(0)
    ):
        file_name, stream = create_file(uri, f"tokens-{first_row_id:016x}", ".huff")
        doc_id_ranges = []
        num_documents = 0
        num_tokens = 0
        with stream:
            stream.write(
                struct.pack(_FILE_HEADER_FORMAT, _MAGIC, layout.stride, len(code_table))
                + code_table
            )
            for _, block in blocks:
                token_ids, offsets = from_binary_array(block["ids"], dtype)
                stream.write(
                    _encode_block(
                        block["doc_id"], token_ids, offsets, code, layout.stride
                    )
                )
                doc_id_ranges.append(block["doc_id"].take([0, len(block) - 1]))
                num_documents += len(block)
                num_tokens += len(token_ids)
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_id": doc_id_ranges[0][:1],
                "last_id": doc_id_ranges[-1][1:],
                "documents": [num_documents],
                "tokens": [num_tokens],
            }
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dtype: str, layout: TokenFileLayout
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield blocks of documents, each keyed by the row ID (``place``) of its file's first document.

    A task may receive non-contiguous ranges of the corpus, so every gap starts a new file.
    """
    first_row_id = next_row_id = None
    num_tokens = 0
    for batch in split_batches(
        batches, "ids", layout.block_tokens * np.dtype(dtype).itemsize
    ):
        row_ids = batch["place"].to_numpy()
        gap_indices = np.flatnonzero(np.diff(row_ids) != 1) + 1
        for start, end in pairwise([0, *gap_indices.tolist(), len(row_ids)]):
            if row_ids[start] != next_row_id or num_tokens >= layout.file_tokens:
                first_row_id, num_tokens = int(row_ids[start]), 0
            block = batch[start:end]
            next_row_id = row_ids[end - 1] + 1
            num_tokens += len(from_binary_array(block["ids"], dtype)[0])
            yield first_row_id, block


def _encode_block(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    code: HuffmanCode,
    stride: int,
) -> bytes:
    doc_metadata = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    doc_metadata["doc_id"] = doc_ids.fill_null(0).to_numpy()
    doc_metadata["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    doc_metadata["tokens"] = np.diff(offsets)
    bitstream, checkpoints = code.encode(token_ids, stride)
    body = doc_metadata.tobytes() + checkpoints.astype("<u8").tobytes() + bitstream
    return (
        struct.pack(
            _BLOCK_HEADER_FORMAT, len(doc_metadata), len(body), zlib.crc32(body)
        )
        + body
    )


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        corpus_offset = entry["start"]
        with open_file(uri, entry["file"]) as stream:
            for doc_ids, token_ids, offsets in _decode_blocks(stream, entry["file"]):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": corpus_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(token_ids.astype("<u4"), offsets),
                    }
                )
                corpus_offset += len(token_ids)
        if corpus_offset != entry["start"] + entry["tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the tokens that the manifest lists"
            )


def _decode_blocks(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    magic, stride, size = struct.unpack(
        _FILE_HEADER_FORMAT, stream.read(struct.calcsize(_FILE_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError(f"{file_name} is not a token file")
    code = HuffmanCode(np.frombuffer(zlib.decompress(stream.read(size)), np.uint8))
    while header := stream.read(struct.calcsize(_BLOCK_HEADER_FORMAT)):
        num_documents, size, checksum = struct.unpack(_BLOCK_HEADER_FORMAT, header)
        body = stream.read(size)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"{file_name} has a damaged block")
        doc_metadata = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents)
        offsets = np.append(0, np.cumsum(doc_metadata["tokens"], dtype=np.int64))
        checkpoints = np.frombuffer(
            body, "<u8", -(-offsets[-1] // stride), doc_metadata.nbytes
        )
        bitstream = body[doc_metadata.nbytes + checkpoints.nbytes :]
        doc_ids = pa.array(
            doc_metadata["doc_id"].copy(), mask=doc_metadata["is_null"].copy()
        )
        yield doc_ids, code.decode(bitstream, checkpoints, stride, offsets[-1]), offsets
