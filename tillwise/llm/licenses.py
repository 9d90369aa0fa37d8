"""License detection: find candidates by winnowed fingerprints and verify them by banded alignment.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each sliding window of a
template's word trigrams. A document that shares six consecutive words with the template is
guaranteed to hit a fingerprint. SPDX tags need no alignment and are parsed by ``license_tags``.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count
from math import ceil
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import make_row_udf
from tillwise.llm.documents import DOC_ID_EXPR, TEXT_EXPR
from tillwise.llm.license_tags import parse_spdx_tags
from tillwise.llm.license_templates import TEMPLATES, Template
from tillwise.llm.words import NormalizedText
from tillwise.operators.relational import project

MAX_TEMPLATE_CHARACTERS = 16 << 20
MAX_TEMPLATE_WORDS = 16_000

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
# An edit changes at most three trigrams, so 10% of fingerprints survive edits to 30% of the words.
_FINGERPRINTS_PER_HIT = 10
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_STOP, _PAIRED, _DELETED, _INSERTED = range(4)
_MATCHES_TYPE = """array<struct<license string, kind string, coverage double, start bigint, end bigint,
    inserted double, expression string>>"""


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum template coverage of a match, and maximum fraction of inserted words in its span.

    Insertions are limited because they may add a condition, which would make it a different license.
    """

    min_coverage: float = 0.8
    max_inserted: float = 0.15

    def __post_init__(self):
        if not (0.5 <= self.min_coverage <= 1 and 0 <= self.max_inserted <= 1 / 3):
            raise ValueError(
                "min_coverage must be from 1/2 to 1, and max_inserted from 0 to 1/3"
            )

    def band(self, num_words: int) -> int:
        """Return how far a match can drift from any of its diagonals, given the template length."""
        drift = max(1 - self.min_coverage, self.max_inserted / (1 - self.max_inserted))
        return 2 + ceil(num_words * drift)


class Alignment(NamedTuple):
    """An aligned span of document words, its matched template words in order, and its insertion count."""

    score: int
    first: int
    end: int
    matched: list[str]
    inserted: int


class LicenseMatch(NamedTuple):
    """A license found in a text, with its span and the ``kind`` of template or tag that matched."""

    license: str
    kind: str
    coverage: float
    start: int
    end: int
    inserted: float
    expression: str | None = None


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    tolerance: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, its sorted ``licenses``, and their ``matches`` in text order.

    A match reports the fraction of template words found, its span in code points (zero-based, end
    exclusive), and the fraction of the span's words that are ``inserted``. Case, punctuation and
    layout are ignored. Overlapping matches are resolved by alignment score, then coverage, then
    template order. Each identifier in an SPDX tag is a separate match, whose ``expression``
    indicates whether all of the tag's licenses apply or one may be chosen.

    A null, empty or unlicensed text yields two empty arrays. Rows are scanned independently without
    a shuffle, so null IDs, duplicate rows and other columns have no effect. The index is shipped to
    every task, so the templates are limited to ``MAX_TEMPLATE_CHARACTERS`` in total. Each is limited
    to ``MAX_TEMPLATE_WORDS``, which takes about 100 MB to align at the default tolerance.
    """
    index = LicenseIndex(templates, tolerance)
    matches = make_row_udf(index.scan, _MATCHES_TYPE)(F.expr(TEXT_EXPR))
    return project(
        documents.select(F.expr(DOC_ID_EXPR).alias("doc_id"), matches.alias("matches")),
        "doc_id",
        licenses="array_sort(array_distinct(matches.license))",
        matches="matches",
    )


class LicenseIndex:
    """An inverted index from winnowed word trigrams to their positions in the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        tolerance: MatchThresholds = MatchThresholds(),
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "The templates are too large for one index; scan for them in parts"
            )
        self._tolerance = tolerance
        self._names = [(template.license, template.kind) for template in templates]
        self._spellings = {name.lower(): name for name, _ in self._names}
        self._words = [NormalizedText(template.text).words for template in templates]
        self._required = [
            set(NormalizedText(template.required).words) for template in templates
        ]
        self._hits_needed: list[int] = []
        self._postings: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for template_id, words in enumerate(self._words):
            if not _NGRAM_SIZE <= len(words) <= MAX_TEMPLATE_WORDS:
                allowed_range = f"{_NGRAM_SIZE} to {MAX_TEMPLATE_WORDS} words"
                raise ValueError(
                    f"A template must have {allowed_range}: {self._names[template_id]}"
                )
            ngrams = list(_ngrams(words))
            hashes = [
                xxhash.xxh3_64_intdigest(" ".join(ngram).encode()) for ngram in ngrams
            ]
            # Use a smaller window for short templates, where one edit changes most of the trigrams.
            offsets = winnow(hashes, min(_WINNOW_WINDOW, 1 + len(ngrams) // 12))
            self._hits_needed.append(len(offsets) // _FINGERPRINTS_PER_HIT)
            for offset in offsets:
                self._postings.setdefault(ngrams[offset], []).append(
                    (template_id, offset)
                )

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return all license matches in ``text``, ordered by position."""
        normalized = NormalizedText(text)
        ranked = sorted(
            (
                -score,
                -len(matched) / len(self._words[template_id]),
                template_id,
                first,
                end,
                inserted,
            )
            for template_id, diagonals in self._hits(normalized.words).items()
            for score, first, end, matched, inserted in self._verified(
                template_id, diagonals, normalized
            )
        )
        matches = [
            LicenseMatch(name, "tag", 1.0, start, end, 0.0, expression)
            for name, start, end, expression in parse_spdx_tags(text, self._spellings)
        ]
        used_positions = set()
        for _, neg_coverage, template_id, first, end, inserted in ranked:
            if used_positions.isdisjoint(range(first, end)):
                used_positions.update(range(first, end))
                span = normalized.characters(first, end)
                inserted_ratio = inserted / (end - first)
                matches.append(
                    LicenseMatch(
                        *self._names[template_id], -neg_coverage, *span, inserted_ratio
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _hits(self, words: list[str]) -> dict[int, list[int]]:
        """Map each candidate template to the start position (diagonal) implied by each of its hits."""
        hits = defaultdict(list)
        for position in compress(
            count(), map(self._postings.__contains__, _ngrams(words))
        ):
            for template_id, offset in self._postings[
                tuple(words[position : position + _NGRAM_SIZE])
            ]:
                hits[template_id].append(position - offset)
        return {
            template_id: starts
            for template_id, starts in hits.items()
            if len(starts) >= self._hits_needed[template_id]
        }

    def _verified(
        self, template_id: int, hits: list[int], text: NormalizedText
    ) -> Iterator[Alignment]:
        """Yield a template's verified alignments, trying the diagonals with the most hits first."""
        template = self._words[template_id]
        required = self._required[template_id]
        words = text.words
        band = self._tolerance.band(len(template))
        pending = sorted(hits)
        template_counts = Counter(template)

        def covers_template(matched: list[str]) -> bool:
            meets_coverage = (
                len(matched) / len(template) >= self._tolerance.min_coverage
            )
            return meets_coverage and required <= set(matched)

        for diagonal, _ in Counter(hits).most_common():
            low, high = (
                bisect_left(pending, diagonal + offset) for offset in (-band, band + 1)
            )
            if high - low < self._hits_needed[template_id]:
                continue
            del pending[low:high]
            window_counts = Counter(
                words[max(diagonal - band, 0) : diagonal + len(template) + band]
            )
            if not covers_template(list((template_counts & window_counts).elements())):
                continue
            alignment = align(template, words, diagonal, band)
            length = alignment.end - alignment.first
            if (
                covers_template(alignment.matched)
                and alignment.inserted / length <= self._tolerance.max_inserted
            ):
                # Mask the aligned span so that later occurrences cannot reuse its words.
                words = list(words) if words is text.words else words
                words[alignment.first : alignment.end] = [""] * length
                yield alignment


def winnow(hashes: Sequence[int], window: int) -> list[int]:
    """Return the position of the minimum hash in each sliding window, taking the rightmost on ties."""
    starts = range(len(hashes) - window + 1)
    return sorted(
        {min(reversed(range(i, i + window)), key=hashes.__getitem__) for i in starts}
    )


def align(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment that keeps template word ``i`` near ``words[diagonal + i]``.

    Runs Smith-Waterman on the cells within ``band`` of the diagonal, storing only one row of scores
    and one byte per cell for the traceback. Ties go to the alignment that ends earliest in the
    template.
    """
    word_ids = dict(zip(template, count()))
    low = diagonal - band
    width = 2 * band + 1
    positions = range(low, low + len(template) + width - 1)
    window = np.array(
        [word_ids.get(words[i], -1) if 0 <= i < len(words) else -1 for i in positions]
    )

    moves = np.empty((len(template), width), np.uint8)
    prev_scores = np.zeros(width + 1, np.int64)
    gap_penalties = np.arange(width) * _GAP
    best_score = best_row = best_col = 0
    for row, word in enumerate(template):
        match_scores = np.where(
            window[row : row + width] == word_ids[word], _MATCH, _MISMATCH
        )
        paired = prev_scores[:-1] + match_scores
        deleted = prev_scores[1:] + _GAP
        # The gap penalty is linear, so a running maximum evaluates all insertion lengths at once.
        scores = (
            np.maximum.accumulate(
                np.maximum(np.maximum(paired, deleted), 0) - gap_penalties
            )
            + gap_penalties
        )
        gap_moves = np.where(scores == deleted, _DELETED, _INSERTED)
        moves[row] = np.where(
            scores == 0, _STOP, np.where(scores == paired, _PAIRED, gap_moves)
        )
        if scores[col := int(scores.argmax())] > best_score:
            best_score = int(scores[col])
            best_row = row
            best_col = col
        prev_scores[:-1] = scores
    if not best_score:
        return Alignment(0, 0, 0, [], 0)

    row = best_row
    col = best_col
    matched = []
    inserted = 0
    while row >= 0 and (move := moves[row, col]) != _STOP:
        if move == _INSERTED:
            col, inserted = col - 1, inserted + 1
        elif move == _DELETED:
            row, col = row - 1, col + 1
        else:
            if window[row + col] == word_ids[template[row]]:
                matched.append(template[row])
            row -= 1
    first = low + row + col + 1
    end = low + best_row + best_col + 1
    return Alignment(best_score, first, end, matched[::-1], inserted)


def _ngrams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[shift:] for shift in range(_NGRAM_SIZE)))
