"""Test base quality metrics against a Python reference, and compression bands on varied texts."""

import base64
import random
import re
import textwrap
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import (
    odd_rows,
    generate_text,
    has_same_rows,
    table,
    write_large_labelled_corpus,
    words,
)
from tillwise.llm.quality import (
    CompressionBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_compression_bands,
    filter_labelled_good,
)
from tillwise.llm.queries import quality_verdicts, read_table

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({i + offset for i in starts for offset in range(8)})
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
    )


def reference_verdict(doc_id, text, bands):
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)

    def compare_to_band(data):
        _, min_ratio, max_ratio = [
            band for band in bands if band.from_bytes <= len(data)
        ][-1]
        ratio = len(compressor.compress(data)) / len(data)
        return ratio, (ratio > max_ratio) - (ratio < min_ratio)

    if not (data := (text or "").encode()):
        return doc_id, None, 0, 0, False
    chunks = [data[i : i + 1024] for i in range(0, len(data), 1024)]
    below, above = (
        sum(len(c) for c in chunks if compare_to_band(c)[1] == sign) / len(data)
        for sign in (-1, 1)
    )
    ratio, out_of_band = compare_to_band(data)
    rejected = (
        reference_base_metrics(doc_id, text)[-1] or out_of_band or below + above > 0.25
    )
    return doc_id, ratio, below, above, not rejected


def random_base64_text(size):
    """Return synthetic random bytes, base64-encoded and split into words."""
    return textwrap.fill(
        base64.b64encode(random.Random(size).randbytes(size)).decode(), 30
    )


def repetitive_text(count):
    """Return text that repeats each word seven times but has no duplicate 8-grams."""
    return " ".join(f"stammering{i} " * 7 for i in range(count))


def get_rejection_reasons(spark, texts, rules=QualityRules()):
    assessed = (
        assess_quality(table(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept == (row.reason is None) for row in assessed)
    return [row.reason for row in assessed]


def test_base_metrics_match_hand_computed_example(spark):
    text = "a b c d e f g h\n \n \né #1 <x>\na b c d e f g h\na b c d e f g h\r"
    assessed = assess_quality(table(spark, [(1, text)])).select(BASE_COLUMNS)
    assert has_same_rows(assessed, [(1, 27, 30, 3, 1, 24, True)])


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "\n", "é& "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(200)
    ]
    assessed = assess_quality(table(spark, rows)).select(BASE_COLUMNS)
    assert has_same_rows(assessed, [reference_base_metrics(*row) for row in rows])


def test_compression_metrics_and_verdicts_match_reference(spark):
    rng, rows = random.Random(2), list(odd_rows())
    for doc_id in range(100, 300):
        sizes = [
            int(rng.expovariate(1 / mean)) * rng.randrange(2) for mean in (600, 9, 900)
        ]
        parts = (
            generate_text(sizes[0], doc_id),
            repetitive_text(sizes[1]),
            random_base64_text(sizes[2]),
        )
        rows.append((doc_id, " ".join(rng.sample(parts, 3))))
    trusted = table(spark, enumerate(generate_text(20 + 9 * n, n) for n in range(99)))
    for rules in (QualityRules(), fit_compression_bands(trusted, min_texts=2)):
        assessed = assess_quality(table(spark, rows), rules)
        columns = [
            "doc_id",
            "ratio",
            "repetitive_share",
            "incompressible_share",
            "kept",
        ]
        assert has_same_rows(
            assessed.select(columns),
            [reference_verdict(*row, rules.bands) for row in rows],
        )
        assert assessed.select("reason").distinct().count() >= 5


def test_base_thresholds_are_inclusive(spark):
    repeated = generate_text(15, "twice")
    texts = [
        generate_text(19, 1),
        generate_text(20, 1),
        *(f"{repeated} {generate_text(n, 2)} {repeated}" for n in (70, 69)),
    ]
    assert get_rejection_reasons(spark, texts) == [
        "too_short",
        None,
        None,
        "repeated_words",
    ]


def test_prose_of_any_length_is_kept(spark):
    assert set(
        get_rejection_reasons(
            spark, [generate_text(20 * 2**power, power) for power in range(12)]
        )
    ) == {None}


def test_bands_reject_texts_that_pass_base_rules(spark):
    texts = [
        repetitive_text(40),
        random_base64_text(900),
        f"{repetitive_text(30)} {random_base64_text(2400)}",
    ]
    assert get_rejection_reasons(spark, texts) == [
        "repetitive",
        "incompressible",
        "stray_chunks",
    ]


def test_repetitive_suffix_rejects_long_text_only_above_share_threshold(spark):
    texts = [
        f"{generate_text(9000, 1)} {repetitive_text(count)}" for count in (40, 400)
    ]
    assert get_rejection_reasons(spark, texts) == [None, "stray_chunks"]


def test_band_is_selected_by_text_length(spark):
    text = generate_text(100, 1)
    bands = (CompressionBand(0, 0.0, 2.0), CompressionBand(len(text), 0.0, 0.1))
    assert get_rejection_reasons(
        spark, [text[:-1], text], QualityRules(bands=bands)
    ) == [None, "incompressible"]
    with pytest.raises(ValueError):
        QualityRules(bands=bands[1:])


def test_fitted_threshold_applies_only_to_lengths_with_enough_distinct_texts(spark):
    texts = [generate_text(300, seed)[:1100] for seed in range(3)]
    duplicates = [texts[0]] * 20 + [generate_text(900, 9)] * 20
    ratios = [
        row.ratio for row in assess_quality(table(spark, enumerate(texts))).collect()
    ]
    fitted = fit_compression_bands(
        table(spark, enumerate(texts + duplicates)), tail=0.5, margin=0.1, min_texts=3
    )
    min_ratio = pytest.approx(0.9 * round(sorted(ratios)[1], 3))
    assert fitted.band(1024) == fitted.band(1279) == (1024, min_ratio, 0.74)
    for size in (0, 1023, 1280, len(duplicates[-1]), 10**9):
        assert fitted.band(size)[1:] == QualityRules().band(size)[1:]


def test_query_generalizes_to_held_out_labels(spark, data_dir, tmp_path):
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "sf0.1/documents.parquet")
    verdicts = quality_verdicts(spark, str(tmp_path)).where(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    labelled_verdicts = verdicts.join(labels, "doc_id").select("quality", "kept")
    counts = Counter(map(tuple, labelled_verdicts.collect()))
    assert counts[1, False] < 0.005 * counts[1, True]
    assert counts[0, False] > counts[0, True]


def test_query_fits_bands_on_all_good_documents(spark, tmp_path):
    write_large_labelled_corpus(spark, tmp_path)
    verdicts = quality_verdicts(spark, str(tmp_path)).where("NOT base_failed")
    expected = [(-1, "repetitive"), *((doc_id, None) for doc_id in range(50))]
    assert has_same_rows(verdicts.select("doc_id", "reason"), expected)


def test_fit_uses_only_good_documents_despite_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.llm.quality._FILTER_BITS_PER_ID", 0)
    documents = table(
        spark, [(n or None, generate_text(40 + n % 90, n)) for n in range(900)]
    )
    labels = documents.selectExpr("doc_id", "nullif(nvl(doc_id, 1) % 3, 2) AS quality")
    fitted = fit_compression_bands(documents, min_texts=5, labels=labels.union(labels))
    assert (
        fitted
        == fit_compression_bands(documents.where("doc_id % 3 = 1"), min_texts=5)
        != QualityRules()
    )
    assert (
        fit_compression_bands(documents, min_texts=5, labels=labels.limit(0))
        == QualityRules()
    )


def test_fit_with_labels_uses_one_python_worker_per_task(spark, monkeypatch):
    documents = table(spark, [(n, generate_text(60, n)) for n in range(20)])
    plans = []
    original_collect = type(documents).collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(documents), "collect", record_plan_and_collect)
    labels = documents.selectExpr("doc_id", "doc_id % 2 AS quality")
    assert (
        fit_compression_bands(documents, min_texts=2, labels=labels) != QualityRules()
    )
    assert [
        len(re.findall("MapInArrow|MapInPandas|EvalPython", plan)) for plan in plans
    ] == [1]


def test_trusted_sample_is_bounded_and_contains_only_good_documents(spark):
    documents = table(spark, [(None, "none"), *((n, "text") for n in range(3000))])
    labels = documents.selectExpr("doc_id", "nullif(nvl(doc_id, 1) % 3, 2) AS quality")
    sample = filter_labelled_good(
        documents, labels.union(labels), sample_size=40
    ).collect()
    assert len(set(sample)) == len(sample) == 40 and {
        row.doc_id % 3 for row in sample
    } == {1}


def test_fit_returns_default_bands_with_too_few_texts(odd_documents, no_documents):
    assert (
        fit_compression_bands(odd_documents)
        == fit_compression_bands(no_documents)
        == QualityRules()
    )


def test_edge_case_rows(odd_documents):
    expected = [reference_base_metrics(*row) for row in odd_rows()]
    assert has_same_rows(assess_quality(odd_documents).select(BASE_COLUMNS), expected)
    filtered = drop_low_quality(odd_documents)
    assert filtered.columns == odd_documents.columns
    assert has_same_rows(
        filtered, [row for row in odd_documents.collect() if len(words(row.text)) >= 20]
    )


def test_empty_input(no_documents):
    assert (
        assess_quality(no_documents).collect()
        == drop_low_quality(no_documents).collect()
        == []
    )
