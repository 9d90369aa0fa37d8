"""Executor-side helpers for hashing words verbatim and normalizing them for loose matching."""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_NORMALIZED_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Remove word spans and their trailing whitespace from the text. Spans must already be merged."""
    word_offsets = [
        *(match.start() for match in _WORD_PATTERN.finditer(text)),
        len(text),
    ]
    segment_starts = [0, *(word_offsets[end] for _, end in spans)]
    segment_ends = [*(word_offsets[start] for start, _ in spans), len(text)]
    return "".join(
        text[segment_start:segment_end]
        for segment_start, segment_end in zip(segment_starts, segment_ends)
    )


class RollingHash:
    """Polynomial rolling hash over word hashes that hashes any span in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(
            len(word_hashes), _HASH_BASE_INVERSE, np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open word span ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._scales[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``window_size`` words, indexed by its start."""
        num_windows = max(len(self._sums) - window_size, 0)
        return (self._sums[window_size:] - self._sums[:num_windows]) * self._scales[
            :num_windows
        ]


class NormalizedText:
    """Text normalized to lowercase alphanumeric words, ignoring whitespace and punctuation."""

    def __init__(self, text: str):
        self._text = text
        self.joined = " ".join(_NORMALIZED_WORD_PATTERN.findall(text)).lower()

    @cached_property
    def words(self) -> list[str]:
        """The normalized words, in order."""
        return self.joined.split()

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Return the zero-based, half-open code point span of ``words[start:end]`` in the original text."""
        return self._places[start][0], self._places[end - 1][1]

    @cached_property
    def _places(self) -> list[tuple[int, int]]:
        return [match.span() for match in _NORMALIZED_WORD_PATTERN.finditer(self._text)]
