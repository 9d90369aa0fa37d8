"""Fixtures for the tokenizer and a small table of edge-case documents."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import odd_rows, with_clashing_columns
from tillwise.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that gets a full text's token ids directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    df = spark.createDataFrame(odd_rows(), "doc_id bigint, text string")
    with_clashing_columns(df).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id = -404")
