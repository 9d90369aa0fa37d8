"""Tests that per-word caching yields the same token IDs as the library's whole-text encoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillwise.llm.queries import TOKENIZER_FILE
from tillwise.llm.tokens import CachingTokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2009\u3000,.'!aesté語अ1",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_tokenizers(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return CachingTokenizer(tokenizer_json, "<u2", capacity=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_token_ids_match_reference_tokenizer(both_tokenizers, texts):
    caching_tokenizer, reference_tokenizer = both_tokenizers
    encoded = caching_tokenizer.encode(
        pa.array([text.encode() for text in ["-", *texts]])[1:]
    )
    assert [
        np.frombuffer(packed_ids, "<u2").tolist() for packed_ids in encoded.to_pylist()
    ] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_limits_entry_count_and_word_length(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, TOKENIZER_FILE).read_text(encoding="utf-8")
    caching_tokenizer = CachingTokenizer(tokenizer_json, "<u2", capacity=50)
    for i in range(200):
        caching_tokenizer.encode(pa.array([f"word{i} {'語' * (40 + i)}"]))
    cached_words = caching_tokenizer._known.to_pylist()
    assert 30 < len(cached_words) <= 50 and max(map(len, cached_words)) < 10
