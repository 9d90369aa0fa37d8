"""Test every operator on a text that is larger than any batch and has its matches at the end."""

import re
import zlib

import pytest

from tests.llm.corpus import generate_text, has_same_rows, table
from tillwise.llm import queries
from tillwise.llm.periodic_runs import collapse_runs
from tillwise.llm.simhash import fingerprint

PASSAGE = generate_text(60, "passage")
ITEM = generate_text(20, "item")
TEXT_SUFFIX = f"own {PASSAGE} own {ITEM} All rights reserved. {'again ' * 12}"
LONG_TEXT = f"{generate_text(600_000, 1)} {TEXT_SUFFIX}"
WORD_COUNT = len(LONG_TEXT.split())
# Query name -> (SQL expression evaluated on the long text's row, expected value).
EXPECTED_METRICS = {
    "license_scan": ("matches[0].start", LONG_TEXT.index("All rights")),
    "substring_dedup": ("struct(n_words, n_removed)", (WORD_COUNT, 60)),
    "quality_verdicts": ("struct(n_words, kept)", (WORD_COUNT, True)),
    "language_model_scores": ("n_tokens", WORD_COUNT + 1),
    "near_duplicate_groups": (
        "fingerprint",
        f"{fingerprint(LONG_TEXT.encode()) % 2**64:016x}",
    ),
    "warc_round_trip": ("payload_bytes", len(LONG_TEXT)),
    "benchmark_contamination": (
        "matches[0]",
        (7, 0, *re.search(ITEM, LONG_TEXT).span()),
    ),
    "shard_assignment": ("text_crc32", zlib.crc32(LONG_TEXT.encode())),
    "importance_ranks": ("n_features", WORD_COUNT),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    assert len(LONG_TEXT) > 4 << 20
    source_dir = tmp_path_factory.mktemp("long")
    docs_df = table(spark, [(1, PASSAGE), (2, LONG_TEXT)])
    docs_df.coalesce(1).write.parquet(f"{source_dir}/documents.parquet")
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "'https://s.example' AS url", "text AS html"
    )
    pages_df.write.parquet(f"{source_dir}/pages.parquet")
    table(spark, [(7, ITEM)], key="item_id").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


@pytest.mark.parametrize("name", EXPECTED_METRICS)
def test_query_processes_full_text(spark, source, name):
    (metric_expr, expected), result_df = EXPECTED_METRICS[name], getattr(queries, name)(
        spark, source
    )
    assert has_same_rows(
        result_df.filter(f"{result_df.columns[0]} = 2").selectExpr(metric_expr),
        [(expected,)],
    )


def test_all_tokens_are_packed_and_written(spark, source, library_ids):
    expected_counts = [(len(library_ids(LONG_TEXT)) + 1,)]
    pieces_df = queries.packed_pieces(spark, source)
    round_trip_df = queries.token_file_round_trip(spark, source)
    assert has_same_rows(
        pieces_df.filter("doc_id = 2").selectExpr("sum(length)"), expected_counts
    )
    assert has_same_rows(
        round_trip_df.filter("doc_id = 2").select("n_tokens"), expected_counts
    )


def test_collapses_periodic_run_at_end_of_text(spark, source):
    row = (
        collapse_runs(queries.read_table(spark, source, "documents"))
        .filter("doc_id = 2")
        .first()
    )
    assert (row.runs, row.text) == (
        [(WORD_COUNT - 12, 12, 1)],
        LONG_TEXT.removesuffix("again " * 11),
    )
