"""Test the pipeline stages, in order, on synthetic cases and edge-case tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    odd_rows,
    generate_text,
    table,
    unpack_ids,
    write_large_labelled_corpus,
)
from tillwise.sources.scratch import materialize


def write_source_tables(spark, directory, documents, benchmark_items):
    documents.write.parquet(f"{directory}/documents.parquet")
    table(spark, enumerate(benchmark_items), key="item_id").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library_ids):
    original = generate_text(3000, 1)
    passage = generate_text(60, 2)
    benchmark_item = generate_text(30, 3)
    texts = {
        1: f"{passage} " * 5,
        2: original,
        3: original.upper(),
        4: f"{original} more",
        5: f"{generate_text(200, 4)} {passage}",
        6: f"{generate_text(200, 5)} own\n{passage}",
        7: f"{generate_text(200, 6)} {benchmark_item}",
        8: passage,
    }
    documents = table(spark, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    source = write_source_tables(spark, tmp_path, documents, [benchmark_item])

    docs, ids_by_stage = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, source))
        assert docs.dtypes == documents.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 8],
        [2, 5, 6, 7, 8],
        [2, 5, 6, 7],
        [2, 5, 6],
    ]

    expected_texts = {2: texts[2], 5: texts[5], 6: texts[6].removesuffix(passage)}
    assert sorted(docs.collect()) == [
        (key, text, len(text)) for key, text in expected_texts.items()
    ]
    _, packing_stage = corpus_pipeline.STAGES[-1]
    pieces = sorted(packing_stage(spark, docs, source).collect())
    for doc_id, text in expected_texts.items():
        ids = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert unpack_ids(ids) == [*library_ids(text), 1]


def test_quality_stage_fits_on_all_good_documents(spark, tmp_path):
    filtered = corpus_pipeline.quality_rules(
        spark, write_large_labelled_corpus(spark, tmp_path), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(50))


def test_only_previous_stage_scratch_table_is_retained(spark, tmp_path, monkeypatch):
    source = write_source_tables(spark, tmp_path, table(spark, [(0, "text")]), [])
    scratch_root = tmp_path / "shared"
    table_counts = []
    monkeypatch.setattr(
        "tillwise.sources.scratch._shared_root", lambda _: str(scratch_root)
    )

    def increment_id(spark, docs, sf_dir):
        table_counts.append(len(list(scratch_root.rglob("_SUCCESS"))))
        return docs.selectExpr("doc_id + 1 AS doc_id", "text")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("next_id", increment_id)] * 4)
    assert corpus_pipeline.run(spark, source).collect() == [(4, "text")]
    assert table_counts == [0, 1, 1, 1]


def test_decontamination_detects_one_word_and_four_word_items(spark, tmp_path):
    texts = [
        f"{generate_text(99, 1)} Quillby",
        f"the old town hall {generate_text(99, 2)}",
        generate_text(99, 3),
    ]
    source = write_source_tables(
        spark, tmp_path, table(spark, []), ["quillby", "The old town hall"]
    )
    decontaminated = corpus_pipeline.decontamination(
        spark, table(spark, enumerate(texts)), source
    )
    assert decontaminated.collect() == [(2, texts[2])]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [2, 3, 4, 10, None]),
        ("near_dedup", [3, 4, 7, 9, None]),
        ("substring_dedup", []),
        ("decontamination", [8]),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_documents, tmp_path, name, dropped
):
    source = write_source_tables(
        spark, tmp_path, odd_documents, [None, generate_text(300, 10)]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, source)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == odd_documents.dtypes
    retained_ids = Counter(row.doc_id for row in result.collect())
    assert retained_ids + Counter(dropped) == Counter(
        doc_id for doc_id, _ in odd_rows()
    )


def test_edge_case_rows(spark, odd_documents, tmp_path):
    source = write_source_tables(
        spark, tmp_path, odd_documents, [None, generate_text(300, 10)]
    )
    first_pieces = corpus_pipeline.run(spark, source).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        [1, 5, 6, 7, 8, -(2**40), None]
    )


def test_empty_input(spark, no_documents, tmp_path):
    source = write_source_tables(spark, tmp_path, no_documents, [])
    assert corpus_pipeline.run(spark, source).collect() == []
