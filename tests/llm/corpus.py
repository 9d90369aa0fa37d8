"""Synthetic data for the corpus tests, and naive reference implementations of the operators."""

import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

_SYLLABLES = "an ber co da el fi gor hu in jo ka lem mi nor op pra qui ros sta tu ul ven wi".split()
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, 5002)))
_INTERNAL_COLUMN_NAMES = """
    doc_key variant row content ord salt start length spans factors matches fingerprint kept ids
    pool block place slice_no rank copy found leader anchor trains page payload original a.b
""".split()


def generate_text(num_words, seed):
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            _build_vocabulary(), cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


@cache
def _build_vocabulary():
    rng = random.Random(0)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in _ZIPF_CUM_WEIGHTS
    ]


@cache
def odd_rows():
    """Return edge cases: null, empty, blank and long texts; null and negative ids; duplicate ids and rows."""
    passage = generate_text(80, "passage")
    return [
        (1, generate_text(120, 1)),
        (2, None),
        (3, ""),
        (4, " \t\n\v\f\r "),
        (5, f"{generate_text(40_000, 5)}\n{passage}"),
        (6, f"  {generate_text(30, 6)}\r\n{passage}\t{generate_text(30, 7)} "),
        (7, generate_text(60, 8)),
        (7, generate_text(60, 8)),
        (8, generate_text(70, 9)),
        (8, f"{generate_text(70, 9)} {generate_text(300, 10)}"),
        (9, generate_text(120, 1).upper()),
        (
            10,
            "Ünï\u00a0cödé\u2003ΣΑΣ İ 語 \U0001f600 \x00 a\x1cb <|endoftext|>, it's 'll.",
        ),
        (-(2**40), generate_text(25, 11)),
        (None, f"{generate_text(200, 12)} {passage}"),
        (None, None),
    ]


def table(spark, rows, key="doc_id"):
    """Create a DataFrame from ``(id, text)`` rows."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    columns = {key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def write_large_labelled_corpus(spark, output_dir):
    """Write 80,000 documents labelled good, with just enough non-null texts to fit one band.

    Document -1 is labelled bad, and is repetitive enough that only the fitted band rejects it.
    """
    good_rows = [(doc_id, generate_text(300, doc_id)[:1100]) for doc_id in range(50)]
    repetitive_text = " ".join(
        random.Random(0).choices(words(generate_text(30, "menu")), k=400)
    )[:1100]
    docs_df = table(
        spark,
        [(-1, repetitive_text), *good_rows, *((n, None) for n in range(50, 80_000))],
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    docs_df = spark.read.parquet(f"{output_dir}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id >= 0) AS quality")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return docs_df


def with_clashing_columns(df):
    """Add a null column and columns whose names collide with the operators' internal columns."""
    clashing_columns = [F.lit("mine").alias(name) for name in _INTERNAL_COLUMN_NAMES]
    return df.select(
        "*", F.lit(None).cast("bigint").alias("n_chars"), *clashing_columns
    )


def has_same_rows(df, expected):
    """Return whether the DataFrame contains exactly the expected rows, ignoring order."""
    return Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def words(text):
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def unpack_ids(packed_ids):
    """Decode a buffer of little-endian 32-bit token ids into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_simhash(text, shingle_words=4):
    """Compute the unsigned SimHash of a text one bit at a time."""
    tokens = words(lowered(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    shingles = (
        " ".join(tokens[start : start + shingle_words]).encode() for start in starts
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    """Return all pairs of 64-bit fingerprints with a Hamming distance up to ``max_distance``."""
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_deduplicated_words(rows, window_size=50):
    """Return each row's words, excluding any window that also occurs under a smaller id."""
    tokenized_rows = [
        (inf if doc_id is None else doc_id, words(text)) for doc_id, text in rows
    ]

    def enumerate_windows(tokens):
        return enumerate(zip(*(tokens[shift:] for shift in range(window_size))))

    min_id_by_window = {}
    for sort_id, tokens in tokenized_rows:
        for _, window in enumerate_windows(tokens):
            min_id_by_window[window] = min(sort_id, min_id_by_window.get(window, inf))
    deduplicated = []
    for sort_id, tokens in tokenized_rows:
        starts = [
            start
            for start, window in enumerate_windows(tokens)
            if min_id_by_window[window] < sort_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
    return deduplicated


def reference_periodic_runs(tokens, min_length=12):
    """Return ``(start, length, period)`` for each periodic run, checking every lag and position."""
    tokens = np.unique(tokens, return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(tokens) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(tokens[lag:] == tokens[:-lag], prepend=0, append=0)
        )
        spans = boundaries.reshape(-1, 2) + [0, lag]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, 2 * lag)
        ].tolist():
            periods.setdefault((start, end), lag)
    runs = [(start, end - start, period) for (start, end), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(tokens, runs):
    """Return the tokens with everything after the first period of each run removed."""
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(tokens) if pos not in removed_positions]
