"""Benchmark decontamination: find test items in documents, allowing for a few word edits.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle
at least one piece matches exactly. The table of pieces is joined to their occurrences in the
documents, and Myers' bit-parallel edit distance (1999) verifies the words around each hit. No
occurrence within the budget is missed.

By the same argument, when the pieces are paired up, some pair has at most one edit. A hit is
therefore a candidate only if at most one word of its paired piece is missing from its context. The
join checks this with bitmasks, which removes nearly all false positives, such as hits on a prefix
that many items share.

The corpus is scanned once, regardless of benchmark size. Only a Bloom filter of bounded size is
broadcast to the scan. It keeps n-grams that match no piece, and texts with no hits, out of the
joins.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import split_batches, make_row_udf
from tillwise.llm.documents import (
    DOC_ID_EXPR,
    KEY_COLUMNS,
    PARTITION_ID_EXPR,
    TEXT_EXPR,
    select_with_key,
    settle,
    materialize_result,
)
from tillwise.llm.key_filter import (
    MAX_FILTER_BYTES,
    BloomFilter,
    broadcast_bloom_filter,
)
from tillwise.llm.words import NormalizedText, RollingHash, hash_words
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup

# Longer pieces, which only occur with a small edit budget, are indexed by a prefix of this length.
_MAX_INDEXED_WORDS = 8
_CONTEXT_WORDS = 5
# Every n-gram in the corpus is tested, so the false positive rate must be very low.
_FILTER_BITS_PER_PIECE = 256
_MAX_BATCH_TEXT_BYTES = 1 << 20
_PIECES_TYPE = """array<struct<piece bigint, words int, begins_at bigint, wanted_before bigint,
    wanted_after bigint>>"""
_SCAN_SCHEMA = """
    doc_key bigint, variant bigint, doc_id bigint, text string,
    hits array<struct<piece bigint, found_at bigint, before bigint, after bigint>>
"""
_MATCH_SCHEMA = "doc_key bigint, variant bigint, item_id bigint, distance int, start bigint, end bigint"


@dataclass(frozen=True)
class MatchRules:
    """The fuzzy match threshold and the size limit of the broadcast Bloom filter.

    Words may be inserted, deleted or substituted, up to ``edit_percent`` of the item's word count,
    rounded down. By default, an item with fewer than five words must therefore match exactly. A
    smaller filter lets more false positives into the join but does not affect the results.
    """

    edit_percent: int = 20
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if not 0 <= self.edit_percent < 100:
            raise ValueError("edit_percent must be from 0 to 99")

    def budget(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return num_words * self.edit_percent // 100


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``matches`` sorted by ``item_id``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Every item with at least one word is
    searched for, so exclude items that are common phrases. A match is an item's closest occurrence,
    or the first one on ties. It holds the word-level edit distance and the span as zero-based,
    end-exclusive code point offsets. Case, punctuation and whitespace are ignored.

    Null texts and texts without words never match, in either input. Null ids are reported as null.
    Duplicate items count once, duplicate documents each get a result row, and other columns are not
    read. With an empty benchmark, no document is contaminated.
    """
    scanned, matches = _find_matches(documents, benchmark, rules)
    match_expr = "struct(item_id, distance, start, end)"
    matches_by_doc = settle(
        aggregate_by(
            matches, KEY_COLUMNS, matches=f"array_sort(collect_set({match_expr}))"
        )
    )
    return project(
        lookup(
            with_columns(scanned, part=PARTITION_ID_EXPR),
            matches_by_doc,
            KEY_COLUMNS,
            ["part"],
        ),
        "doc_id",
        contaminated="matches IS NOT NULL",
        matches="nvl(matches, array())",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with all their columns."""

    def find_contaminated_keys() -> DataFrame:
        _, matches = _find_matches(documents, benchmark, rules)
        return matches.select(*KEY_COLUMNS).distinct()

    keyed_docs = with_columns(
        select_with_key(documents, row="struct(*)"), part=PARTITION_ID_EXPR
    )
    contaminated_keys = materialize_result(
        documents.sparkSession, find_contaminated_keys
    )
    return lookup(keyed_docs, contaminated_keys, KEY_COLUMNS, ["part"], "anti").select(
        "row.*"
    )


def index_items(benchmark: DataFrame, rules: MatchRules) -> tuple[DataFrame, DataFrame]:
    """Return the items and their pieces.

    Each item has a surrogate key and a normalized ``pattern``; each piece has a hash and an offset.
    """
    normalize_udf = make_row_udf(lambda text: NormalizedText(text).joined, "string")
    raw_items = project(benchmark, item_id="bigint(item_id)", pattern=TEXT_EXPR)
    distinct_items = raw_items.withColumn(
        "pattern", normalize_udf("pattern")
    ).distinct()
    items = settle(
        with_columns(distinct_items, item="monotonically_increasing_id()")
    ).filter("pattern <> ''")
    split_udf = make_row_udf(partial(_split_pattern, rules), _PIECES_TYPE)
    return items, settle(items.select("item", F.inline(split_udf("pattern"))))


def find_closest_occurrence(
    pattern: Sequence[str], words: Sequence[str], starts: Iterable[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance and word span of the best match near ``starts``, or None."""
    distance, end = max_edits + 1, 0
    for low, high in _candidate_regions(starts, len(pattern), max_edits):
        # Each word missing from the region costs an edit. This bound prunes most false positives.
        num_present = sum(map(set(region := words[low:high]).__contains__, pattern))
        if len(pattern) - num_present < distance:
            scored_ends = zip(edit_distances(pattern, region), range(low + 1, high + 1))
            distance, end = min((distance, end), min(scored_ends))
    if distance > max_edits:
        return None
    window = words[max(end - len(pattern) - max_edits, 0) : end]
    length = list(edit_distances(pattern[::-1], window[::-1])).index(distance) + 1
    return distance, end - length, end


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return one materialized row per document, and one row per document key and matched item."""
    items, pieces = index_items(benchmark, rules)
    num_pieces, lengths = pieces.selectExpr("count(*)", "collect_set(words)").first()
    bloom_filter = broadcast_bloom_filter(
        pieces, "piece", num_pieces, _FILTER_BITS_PER_PIECE, rules.filter_bytes
    )
    texts = select_with_key(documents, doc_id=DOC_ID_EXPR, text=TEXT_EXPR)
    scanned = settle(
        texts.mapInArrow(
            partial(_scan_for_candidates, bloom_filter, lengths), _SCAN_SCHEMA
        )
    )

    hits = scanned.selectExpr(*KEY_COLUMNS, "inline(hits)")
    missing_words_expr = (
        "bit_count(wanted_before & ~before) + bit_count(wanted_after & ~after)"
    )
    item_hits = lookup(hits, pieces, ["piece"], KEY_COLUMNS, "inner").filter(
        f"{missing_words_expr} <= 1"
    )
    candidates = aggregate_by(
        item_hits, [*KEY_COLUMNS, "item"], starts="collect_set(found_at - begins_at)"
    )
    candidate_items = lookup(candidates, items, ["item"], KEY_COLUMNS, "inner").drop(
        "item"
    )
    # Sort each text ahead of its candidate items, so it is shuffled once rather than once per item.
    combined = union_by_name(
        scanned.filter("text IS NOT NULL").select(*KEY_COLUMNS, "text"), candidate_items
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = combined.repartition(num_partitions, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS, F.isnull("text")
    )
    return scanned.select(*KEY_COLUMNS, "doc_id"), sorted_df.mapInArrow(
        partial(_verify_candidates, rules), _MATCH_SCHEMA
    )


def _split_pattern(rules: MatchRules, pattern: str) -> list[tuple[int, ...]]:
    word_hashes = hash_words(pattern.encode())
    num_pieces = rules.budget(len(word_hashes)) + 1
    piece_ids = np.arange(num_pieces)
    offsets = len(word_hashes) * np.arange(num_pieces + 1) // num_pieces
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _MAX_INDEXED_WORDS)
    ends = starts + lengths
    # An odd count leaves one piece unpaired. Choose it from the middle, where items differ most.
    unpaired = num_pieces // 4 * 2 if num_pieces % 2 else num_pieces
    is_pair_start = ((piece_ids - (piece_ids > unpaired)) % 2 == 0) & (
        piece_ids != unpaired
    )
    is_pair_end = np.roll(is_pair_start, 1)
    before = _word_set_bitmasks(
        word_hashes,
        np.maximum(offsets[piece_ids - is_pair_end], starts - _CONTEXT_WORDS),
        starts,
    )
    after = _word_set_bitmasks(
        word_hashes,
        ends,
        np.minimum(offsets[piece_ids + is_pair_start + 1], ends + _CONTEXT_WORDS),
    )
    piece_hashes = RollingHash(word_hashes).between(starts, ends).view(np.int64)
    return list(zip(*np.stack([piece_hashes, lengths, starts, before, after]).tolist()))


def _word_set_bitmasks(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit mask for each short span of word hashes, in which every word sets one bit."""
    positions = starts[:, None] + np.arange(_CONTEXT_WORDS + 1)
    bits = 1 << (word_hashes.take(positions, mode="clip") & 63)
    return np.bitwise_or.reduce(bits, axis=1, where=positions < ends[:, None]).view(
        np.int64
    )


def _scan_for_candidates(
    known: Broadcast, lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every row with its hits against the broadcast Bloom filter ``known``.

    Only rows with hits keep their text. A task emits the text and hits once per document key.
    """
    seen_keys = set()
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        hits = _hits(batch["text"].to_pylist(), known.value, lengths)
        keys = list(zip(*(batch[name].to_pylist() for name in KEY_COLUMNS)))
        skip_mask = np.ones(len(batch), bool)
        for row in np.unique(hits[0]):
            skip_mask[row] = keys[row] in seen_keys
            seen_keys.add(keys[row])
        row_indices, *fields = hits.compress(~skip_mask[hits[0]], axis=1)
        hit_structs = pa.StructArray.from_arrays(
            fields, ["piece", "found_at", "before", "after"]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
                "text": batch["text"].take(
                    pa.array(np.arange(len(batch)), mask=skip_mask)
                ),
                "hits": pa.ListArray.from_arrays(
                    row_indices.searchsorted(range(len(batch) + 1)), hit_structs
                ),
            }
        )


def _hits(
    texts: Sequence[str], known: BloomFilter, lengths: Sequence[int]
) -> np.ndarray:
    """Return the text index, hash, offset and context masks of each n-gram that passes the filter.

    Hits are sorted by text index.
    """
    hashes_by_text = [
        hash_words(NormalizedText(text).joined.encode()) for text in texts
    ]
    word_hashes = np.concatenate(hashes_by_text)
    offsets = np.cumsum([0, *map(len, hashes_by_text)])
    rolling_hash = RollingHash(word_hashes)
    hits = np.empty((5, 0), np.int64)
    context_size = _CONTEXT_WORDS + 1
    for length in lengths:
        ngram_hashes = rolling_hash.sliding(length).view(np.int64)
        starts = known.passing(ngram_hashes)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        ends = starts + length
        context_masks = _word_set_bitmasks(
            word_hashes, starts - context_size, starts
        ), _word_set_bitmasks(word_hashes, ends, ends + context_size)
        new_hits = np.stack(
            [
                text_indices,
                ngram_hashes[starts],
                starts - offsets[text_indices],
                *context_masks,
            ]
        )
        hits = np.hstack([hits, new_hits[:, ends <= offsets[text_indices + 1]]])
    return hits[:, np.argsort(hits[0])]


def _verify_candidates(
    rules: MatchRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalized = None
    for batch in batches:
        row_indices, matches = [], []
        columns = (
            batch[name].to_numpy(False) for name in ("text", "pattern", "starts")
        )
        for row, (text, pattern, starts) in enumerate(zip(*columns)):
            if text is not None:
                normalized = NormalizedText(text)
                continue
            pattern_words = pattern.split()
            max_edits = rules.budget(len(pattern_words))
            if occurrence := find_closest_occurrence(
                pattern_words, normalized.words, starts.tolist(), max_edits
            ):
                distance, start, end = occurrence
                row_indices.append(row)
                matches.append((distance, *normalized.characters(start, end)))
        if matches:
            distances, starts, ends = zip(*matches)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in (*KEY_COLUMNS, "item_id")
                    },
                    "distance": pa.array(distances, pa.int32()),
                    "start": starts,
                    "end": ends,
                }
            )


def _candidate_regions(
    starts: Iterable[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the disjoint word ranges that could contain an item starting near ``starts``."""
    regions = []
    for start in sorted(starts):
        low = max(start - max_edits, 0)
        high = start + length + max_edits
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions


def edit_distances(pattern: Sequence[str], words: Iterable[str]) -> Iterator[int]:
    """Yield, for each word, the minimum edit distance from the pattern to a span ending there.

    A column of the distance matrix is stored as two bit vectors: its +1 and -1 vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & all_rows_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
        yield distance
