"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is parsed left to right against the reference blocks of all earlier documents: the
longest match in the index becomes a factor, and parsing resumes after it. Long factors are
duplicate spans. Greedy parsing can split a long duplicate into two short factors, so every factor
boundary is also checked for a duplicate that crosses it.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import make_row_udf
from tillwise.llm.common_prefixes import RANGE_SIZE
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    KEY_COLUMNS,
    TEXT_EXPR,
    salted_join,
    select_with_key,
    materialize_result,
    split_words,
)
from tillwise.llm.reference_blocks import find_reference_matches
from tillwise.llm.words import remove_spans, merge_spans
from tillwise.operators.relational import project, aggregate_by

MIN_WORDS = 50

_FACTORIZATION_SCHEMA = """
    factors array<struct<start bigint, length bigint, source_id bigint, source_start bigint>>,
    spans array<struct<start bigint, end bigint>>
"""


class Match(NamedTuple):
    """A word span ``[start, end)`` that also occurs in ``source_id`` at ``start + shift``."""

    start: int
    end: int
    source_id: int
    shift: int


def find_duplicate_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, removed ``spans`` and ``factors``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization.
    Positions are zero-based word offsets with exclusive ends. Each span is removed with its trailing
    whitespace; the rest of the text is unchanged. ``n_removed`` is the number of words removed.

    A null text stays null. Duplicate substrings are kept within a document and between rows with
    the same id, including duplicate rows. Null ids sort last. Other columns are not read. Empty
    input gives an empty result.
    """
    keyed_df = select_with_key(documents, doc_id=DOC_ID_EXPR, text="string(text)")
    return project(
        _strip_duplicate_spans(_add_factorization(keyed_df, min_words, range_size)),
        "doc_id",
        "text",
        n_removed="nvl(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0)",
        spans="nvl(spans, array())",
        factors="nvl(factors, array())",
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    range_size: int = RANGE_SIZE,
    length_column: str = "n_chars",
) -> DataFrame:
    """Return the rows with all columns and ``text`` deduplicated by ``find_duplicate_substrings``.

    A row is dropped if all its words are removed. If only some are removed, ``length_column`` is
    updated to the new character count, provided it exists as an int or bigint column.
    """
    keyed_df = select_with_key(documents, row="struct(*)", text="string(text)")
    # The text has its own column, so clear it in the struct to avoid carrying it twice.
    keyed_df = keyed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    is_fully_duplicated = (
        f"get(spans, 0).start <=> 0 AND get(spans, 0).end = size({split_words('text')})"
    )
    retained_df = _add_factorization(keyed_df, min_words, range_size).filter(
        f"NOT ({is_fully_duplicated})"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if (length_dtype := dict(documents.dtypes).get(length_column)) in ("int", "bigint"):
        new_length = F.when(F.size("spans") > 0, F.length("text").cast(length_dtype))
        updated_row = updated_row.withField(
            length_column, new_length.otherwise(F.col("row")[length_column])
        )
    return (
        _strip_duplicate_spans(retained_df)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _add_factorization(
    keyed_df: DataFrame, min_words: int, range_size: int
) -> DataFrame:
    """Add the ``factors`` and ``spans`` columns, which are null for rows with no matches."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    factorized_df = materialize_result(
        keyed_df.sparkSession,
        lambda: _factorize_documents(keyed_df, min_words, range_size),
    )
    return salted_join(keyed_df, factorized_df, "left")


def _factorize_documents(
    keyed_df: DataFrame, min_words: int, range_size: int
) -> DataFrame:
    matches_df = find_reference_matches(
        project(keyed_df, *KEY_COLUMNS, text=TEXT_EXPR), min_words, range_size
    )
    doc_matches_df = aggregate_by(
        matches_df, KEY_COLUMNS, matches="collect_set(struct(start, length, source))"
    )
    factorize_udf = make_row_udf(
        lambda block_matches: factorize(
            _merge_adjacent_matches(block_matches), min_words
        ),
        _FACTORIZATION_SCHEMA,
    )
    return doc_matches_df.select(
        *KEY_COLUMNS, factorize_udf("matches").alias("parse")
    ).select(*KEY_COLUMNS, "parse.*")


def _strip_duplicate_spans(factorized_df: DataFrame) -> DataFrame:
    stripped_text = make_row_udf(_remove_text_spans, "string")(
        F.expr("if(size(spans) > 0, text, NULL)"), "spans"
    )
    return factorized_df.withColumn("text", F.coalesce(stripped_text, "text"))


def factorize(
    matches: Iterable[Match], min_words: int
) -> tuple[list[tuple], list[tuple]]:
    """Greedily parse a document's matches and return its factors and merged duplicate spans."""
    matches = sorted(matches)
    factors, spans = [], []
    position = match_index = 0
    while match_index < len(matches):
        # Skip literals, i.e. words not covered by any match.
        position = max(position, matches[match_index].start)
        next_index = bisect_right(
            matches, position, match_index, key=lambda match: match.start
        )
        active_matches = [
            match for match in matches[match_index:next_index] if match.end > position
        ]
        match_index = next_index
        if not active_matches:
            continue
        _, end, source_id, shift = max(
            active_matches, key=lambda match: (match.end, -match.source_id)
        )
        factors.append((position, end - position, source_id, position + shift))
        if end - position >= min_words:
            spans.append((position, end))
        boundary_matches = (match for match in active_matches if match.start < position)
        spans += [
            match[:2]
            for match in boundary_matches
            if match.end - match.start >= min_words
        ]
        position = end
    return factors, merge_spans(spans)


def _merge_adjacent_matches(block_matches: list[dict]) -> Iterator[Match]:
    """Merge matches that continue from one reference block into the next."""

    def get_alignment_key(match: dict) -> tuple[int, int, int]:
        source = match["source"]
        return source["doc_key"], source["variant"], source["start"] - match["start"]

    for (source_id, _, shift), group in groupby(
        sorted(block_matches, key=get_alignment_key), key=get_alignment_key
    ):
        merged_spans = merge_spans(
            (match["start"], match["start"] + match["length"]) for match in group
        )
        yield from (Match(start, end, source_id, shift) for start, end in merged_spans)


def _remove_text_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    return remove_spans(text, [(span["start"], span["end"]) for span in spans])
