"""Test license scanning: the winnowing guarantee, local alignment and reported matches."""

import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    odd_rows,
    generate_text,
    has_same_rows,
    table,
    with_clashing_columns,
)
from tillwise.llm.license_templates import TEMPLATES, Template, load_full_texts
from tillwise.llm.licenses import LicenseIndex, align, scan_licenses, winnow
from tillwise.llm.words import NormalizedText

INDEX = LicenseIndex(TEMPLATES)
TEMPLATE_WORDS = [NormalizedText(template.text).words for template in TEMPLATES]
GRANT_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if template.kind == "grant"
}
TOKEN_LISTS = st.lists(st.sampled_from("abc"), max_size=12)


def licenses(text):
    return [match[0] for match in INDEX.scan(text)]


def full_alignment_score(template, words):
    best_score, prev_row = 0, [0] * (len(words) + 1)
    for template_word in template:
        row = [0]
        for i, word in enumerate(words):
            diagonal = prev_row[i] + (2 if word == template_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def reference_license_scan(text):
    """Align every template with the full text and yield the best non-overlapping licenses."""
    words = NormalizedText(text).words
    candidates = []
    covered_positions = set()
    for template_idx, (template, template_words) in enumerate(
        zip(TEMPLATES, TEMPLATE_WORDS)
    ):
        if len(words) >= 0.8 * len(template_words):
            diagonal = (len(words) - len(template_words)) // 2
            band = (len(words) + len(template_words)) // 2 + 1
            score, start, end, matched, inserted = align(
                template_words, words, diagonal, band
            )
            has_required_words = set(NormalizedText(template.required).words) <= set(
                matched
            )
            if (
                has_required_words
                and len(matched) >= 0.8 * len(template_words)
                and inserted <= 0.15 * (end - start)
            ):
                candidates.append(
                    (
                        -score,
                        -len(matched) / len(template_words),
                        template_idx,
                        range(start, end),
                    )
                )
    for *_, template_idx, span in sorted(candidates):
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            yield TEMPLATES[template_idx].license


def apply_random_edits(text, edit_rate, rng):
    """Replace, delete or insert a dummy word after each word with probability ``edit_rate``."""
    edited_words = (
        rng.choice(["x", "", f"{word} x"]) if rng.random() < edit_rate else word
        for word in NormalizedText(text).words
    )
    return " ".join(edited_words)


def test_winnowing_matches_paper_example():
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    assert winnow(hashes, 4) == [3, 6, 8, 11, 15]


@settings(deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS)
def test_wide_band_alignment_matches_full_alignment(template, words):
    alignment = align(template, words, diagonal=0, band=12)
    assert alignment.score == full_alignment_score(template, words)
    assert alignment.score == full_alignment_score(
        template, words[alignment.first : alignment.end]
    )
    span_words = iter(words[alignment.first : alignment.end])
    assert all(word in span_words for word in alignment.matched)


def test_band_limits_alignment_offset_from_diagonal():
    template = list("abcdefgh")
    words = list("abcdxyefgh")
    assert align(template, words, diagonal=0, band=2) == (14, 0, 10, template, 2)
    assert align(template, words, diagonal=0, band=1) == (8, 0, 4, list("abcd"), 0)


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_itself(template):
    text = f"{generate_text(30, 1)}\n{template.text.upper()}\n{generate_text(30, 2)}"
    assert [match[:3] for match in INDEX.scan(text)] == [
        (template.license, template.kind, 1.0)
    ]


def test_ignores_other_versions_and_incidental_keywords():
    assert licenses("Licensed under CC BY-NC 3.0.") == []
    assert licenses("Released under the Artistic License.") == []
    assert (
        licenses("He studied at MIT under the new license, and reserved all rights.")
        == []
    )


@pytest.mark.parametrize(
    ("written", "names", "expression"),
    [
        ("GPL-2.0-only\nOR MIT", ["GPL-2.0-only"], "GPL-2.0-only"),
        ("Apache-2.0 AND GPL-3.0-only", ["Apache-2.0", "GPL-3.0-only"], None),
        ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"], None),
        ("MIT-0", ["MIT-0"], None),
        ("CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"], None),
        ("BSD-3-Clause-No-Nuclear-License", ["BSD-3-Clause-No-Nuclear-License"], None),
        (
            "((GPL-2.0+ WITH Linux-syscall-note) OR curl) AND X11",
            ["GPL-2.0+", "curl", "X11"],
            None,
        ),
        ("DocumentRef-a:LicenseRef-b", ["DocumentRef-a:LicenseRef-b"], None),
        ("( mit  or\tZlib */", ["MIT", "Zlib"], "(MIT OR Zlib)"),
        ('"ISC")-->', ["ISC"], "ISC"),
        ("MIT and nothing else.", ["MIT"], "MIT"),
        ("MIT with thanks", ["MIT"], "MIT"),
        ("MIT OR", ["MIT"], "MIT"),
        ("MIT ORACLE", ["MIT"], "MIT"),
        ("<identifier>", [], None),
    ],
)
def test_reports_full_identifier_of_each_license_in_spdx_tag(
    written, names, expression
):
    text = f"é // SPDX-License-Identifier: {written}\n#include <a.h>"
    matches = INDEX.scan(text)
    assert [match.license for match in matches] == names
    for match in matches:
        assert text[match.start : match.end].lower() == match.license.lower()
        assert (match.kind, match.expression) == ("tag", expression or written)


@pytest.mark.parametrize("name", load_full_texts())
def test_full_license_text_matches_only_its_own_license(name):
    matches = INDEX.scan(load_full_texts()[name])
    assert {match.license for match in matches} == {name}
    assert (matches[0].kind, matches[0].coverage, matches[0].inserted) == ("text", 1, 0)


def test_detects_each_of_several_concatenated_licenses():
    texts = load_full_texts()
    names = ["LGPL-3.0", "GPL-3.0", "LGPL-2.1", "GPL-2.0", "GPL-2.0"]
    matches = INDEX.scan("\n".join(texts[name] for name in names))
    assert [match.license for match in matches if match.kind == "text"] == names


def test_peak_memory_is_bounded_for_longest_license():
    text = load_full_texts()["GPL-3.0"]
    tracemalloc.start()
    try:
        INDEX.scan(text)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_distinguishes_licenses_that_differ_by_one_clause():
    owner = "the University of California, Berkeley and its contributors"
    bsd4_text = GRANT_TEXTS["BSD-4-Clause"].replace("the organization", owner)
    assert licenses(bsd4_text) == ["BSD-4-Clause"]
    bsd3_templates = [Template("BSD-3-Clause", "grant", GRANT_TEXTS["BSD-3-Clause"])]
    assert LicenseIndex(bsd3_templates).scan(bsd4_text) == []
    for name in ("MIT", "ISC"):
        assert licenses(f'{GRANT_TEXTS[name]} THE SOFTWARE IS PROVIDED "AS IS"') == [
            name
        ]


def test_index_scan_closely_matches_brute_force_alignment():
    rng = random.Random(1)
    expected = set()
    actual = set()
    short_templates = [template for template in TEMPLATES if len(template.text) < 8000]
    cases = [
        *short_templates,
        *(template for template in short_templates * 2 if template.kind != "mention"),
    ]
    for case_id, template in enumerate(cases):
        edited_text = apply_random_edits(template.text, rng.uniform(0.05, 0.25), rng)
        text = f"{generate_text(20, case_id)} {edited_text} {generate_text(20, -case_id - 1)}"
        expected.update((case_id, name) for name in reference_license_scan(text))
        actual.update((case_id, name) for name in licenses(text))
    assert len(expected) > 90
    assert (
        len(actual & expected) >= 0.95 * len(expected) and len(actual - expected) <= 2
    )


def test_breaks_ties_by_coverage_then_template_order():
    base_text = " ".join(f"w{i}" for i in range(10))
    longer, first, second = (
        Template(name, "grant", text)
        for name, text in {
            "Longer": f"{base_text} more",
            "First": base_text,
            "Second": base_text,
        }.items()
    )
    assert [
        match.license for match in LicenseIndex([longer, first, second]).scan(base_text)
    ] == ["First"]


def test_every_occurrence_is_reported():
    assert (
        licenses("All rights reserved. " * 50)
        == ["LicenseRef-All-Rights-Reserved"] * 50
    )


def test_coverage_is_fraction_of_template_words_matched():
    template_words = [f"w{i}" for i in range(40)]
    index = LicenseIndex([Template("Mine", "grant", " ".join(template_words))])

    def scan_with_edits(replaced_positions):
        edited_words = [
            "x" if i in replaced_positions else word
            for i, word in enumerate(template_words)
        ]
        return index.scan(
            " ".join([*edited_words[:30], "put", "in", *edited_words[30:]])
        )

    (match,) = scan_with_edits(range(2, 18, 2))
    assert (match.coverage, match.inserted) == (32 / 40, 2 / 42)
    assert scan_with_edits(range(2, 20, 2)) == []


def test_spans_are_code_point_offsets_into_full_text(spark):
    notices = ["Released under\n * the MIT License", "Licensed under CC BY-NC 4.0"]
    text = f"\U0001f600 İ {generate_text(20_000, 1)} {notices[0]}. {generate_text(9, 2)} ({notices[1]})"
    (row,) = scan_licenses(table(spark, [(1, text)])).collect()
    assert row.licenses == ["CC-BY-NC-4.0", "MIT"]
    assert [text[match.start : match.end] for match in row.matches] == notices


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError):
        LicenseIndex([Template("Mine", "notice", "too short")])


def test_handles_edge_case_rows(odd_documents, no_documents):
    sizes_df = scan_licenses(odd_documents).selectExpr(
        "doc_id", "size(licenses)", "size(matches)"
    )
    assert has_same_rows(sizes_df, [(doc_id, 0, 0) for doc_id, _ in odd_rows()])
    assert scan_licenses(no_documents).collect() == []


def test_detects_licenses_in_edge_case_rows(spark):
    text = "All rights reserved.\nSPDX-License-Identifier: MIT OR MIT"
    rows = [(None, text), (None, text), (1, text), (1, None)]
    result_df = scan_licenses(with_clashing_columns(table(spark, rows)))
    both_licenses = "[LicenseRef-All-Rights-Reserved, MIT]"
    expected = [
        (None, both_licenses, 3),
        (None, both_licenses, 3),
        (1, both_licenses, 3),
        (1, "[]", 0),
    ]
    assert has_same_rows(
        result_df.selectExpr("doc_id", "string(licenses)", "size(matches)"), expected
    )
