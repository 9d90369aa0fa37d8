"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm.batches import from_binary_array, to_binary_array

MAX_BATCH_TEXT_BYTES = 4 << 20

_MAX_CACHED_WORDS = 600_000
# In scripts without spaces a whole paragraph is one word, and caching it would only waste memory.
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64


class TextEncoder:
    """Tokenizes text on executors, appending ``end_id`` instead of the tokenizer's special tokens.

    The tokenizer file is read once on the driver and broadcast, so executors don't need a copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_limit = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs as ``dtype`` and the offsets that delimit each text."""
        # Workers reuse broadcast values across tasks, so storing the tokenizer here keeps its cache.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(
                worker_state["definition"], self.dtype
            )
        end_token_bytes = np.array([self.end_id], self.dtype).tobytes()
        token_ids = worker_state["tokenizer"].encode(texts)
        return from_binary_array(
            pc.binary_join_element_wise(token_ids, end_token_bytes, b""), self.dtype
        )

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype that fits every token ID."""
        return "<u2" if self.id_limit <= 1 << 16 else "<u4"


class CachingTokenizer:
    """Tokenizer wrapper that caches encodings per word and produces identical token IDs.

    Byte-level tokens never span a word and the whitespace, comma or period after it, so text can
    safely be split there. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str, dtype: str, capacity: int = _MAX_CACHED_WORDS):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._capacity = capacity
        self._known = self._known_cells = pa.array([], pa.binary())
        self._token_bytes = _get_token_byte_lengths(json.loads(definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token IDs per text. Texts must not be null."""
        if self._token_bytes is None:
            return pa.array(
                map(self._cell, texts.cast(pa.large_string()).to_pylist()), pa.binary()
            )
        text_bytes, text_offsets = from_binary_array(texts, "u1")
        is_boundary = _find_word_boundaries(text_bytes)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(text_bytes, word_offsets).dictionary_encode()
        token_ids, token_offsets = from_binary_array(
            self._cells(words.dictionary).take(words.indices), self._dtype
        )
        return to_binary_array(
            token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _cells(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's words, since there are fewer of them than cached words.
        match_indices = pc.index_in(self._known, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        new_encodings = self._encode_new(uncached_words)
        encodings = pa.concat_arrays(
            [self._known_cells.filter(match_indices.is_valid()), new_encodings]
        )
        self._remember(uncached_words, new_encodings)
        input_order = np.empty(len(words), np.int64)
        input_order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return encodings.take(input_order)

    def _remember(self, words: pa.Array, encodings: pa.Array) -> None:
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        # Frequent words tend to be cached first, so evict only from the newest quarter of the cache.
        num_retained = min(
            len(self._known),
            max(self._capacity - len(cacheable_indices), self._capacity * 3 // 4),
        )
        cacheable_indices = cacheable_indices[: self._capacity - num_retained]
        self._known = pa.concat_arrays(
            [self._known[:num_retained], words.take(cacheable_indices)]
        )
        self._known_cells = pa.concat_arrays(
            [self._known_cells[:num_retained], encodings.take(cacheable_indices)]
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, concatenating them where safe to reduce per-call overhead."""
        word_bytes, word_offsets = from_binary_array(words, "u1")
        is_chunk_start = ~_find_word_boundaries(word_bytes)[word_offsets]
        is_chunk_start[::_WORDS_PER_CALL] = is_chunk_start[-1] = True
        chunks = (
            to_binary_array(word_bytes, word_offsets[is_chunk_start])
            .cast(pa.string())
            .to_pylist()
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._ids, chunks)), self._dtype
        )
        token_end_offsets = np.cumsum(self._token_bytes[token_ids])
        return to_binary_array(
            token_ids, np.searchsorted(token_end_offsets, word_offsets, side="right")
        )

    def _cell(self, text: str) -> bytes:
        return np.array(self._ids(text), self._dtype).tobytes()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by ID, or None if splitting is unsafe for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_splittable = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(set(token["content"]).isdisjoint(" \n,.") for token in added_tokens)
    )
    if not is_splittable:
        return None
    lengths_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [lengths_by_id.get(token_id, 0) for token_id in range(max(lengths_by_id) + 1)]
    )


def _find_word_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points over the byte offsets of UTF-8 text, including its end."""
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    # Mark offsets after visible ASCII, or after two- and three-byte characters that are never whitespace.
    is_boundary[1:] = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_boundary[2:] |= (text_bytes[:-1] >= 0xC3) & (text_bytes[:-1] <= 0xDF)
    is_boundary[3:] |= (text_bytes[:-2] >= 0xE4) & (text_bytes[:-2] <= 0xEF) | (
        text_bytes[:-2] == 0xE0
    )
    is_boundary[:-1] &= (text_bytes == ord(" ")) | (text_bytes == ord("\n"))
    follows_lowercase = (text_bytes[:-1] >= ord("a")) & (text_bytes[:-1] <= ord("z"))
    is_boundary[1:-1] |= follows_lowercase & (
        (text_bytes[1:] == ord(",")) | (text_bytes[1:] == ord("."))
    )
    return is_boundary
