"""Incremental table updates that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import week_start
from tillwise.functions.sql import quote
from tillwise.sources.releases import Release
from tillwise.sources.scratch import materialize_if_large

NUM_BUCKETS = 256
UNDATED_PARTITION = "1970-01-01"

_LAYERS_PER_MERGE = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the source columns and the SQL expression for a row's partition label."""

    columns: tuple[str, ...]
    label: str

    def splits(self, release: Release, name: str) -> bool:
        """Return whether the table uses this partitioning. If not, it needs a full rewrite."""
        return name in release.tables and release.tables[name].split_by == self.label

    def labels(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition labels. These are weeks or buckets, so there are few."""
        labels_df = df.selectExpr(f"{self.label} AS label").distinct()
        return {row[0] for row in labels_df.selectExpr("string(label)").collect()}


def partition_by_week(column: str) -> Partitioning:
    """Partition by the week of a date column, so old weeks stay untouched as new rows arrive.

    Each week is labelled by its Monday. Null dates go to ``UNDATED_PARTITION``, which is not a
    Monday and so cannot collide with a real week.
    """
    return Partitioning(
        (column,), f"coalesce({week_start(column)}, DATE '{UNDATED_PARTITION}')"
    )


def partition_by_bucket(
    columns: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> Partitioning:
    """Partition by hash bucket, so the changed keys identify the partitions to rewrite."""
    return Partitioning(
        tuple(columns), f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"
    )


def merge_partitions(
    release: Release,
    name: str,
    updates_df: DataFrame,
    parts: Partitioning,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> set[str] | None:
    """Rewrite the partitions affected by ``updates_df`` by applying ``merge_fn`` to their rows.

    No other partition is read. For a new table, ``merge_fn`` receives an empty DataFrame with the
    schema of ``updates_df``. Returns the labels of the replaced partitions, or None if the whole
    table was written.
    """
    affected = parts.labels(updates_df) if parts.splits(release, name) else None
    existing_df = (
        release.read(name, affected) if name in release.tables else updates_df.limit(0)
    )
    release.write_parts(
        name, merge_fn(existing_df), parts.label, replacing=affected, gather=True
    )
    return affected


def upsert(
    release: Release,
    name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    parts: Partitioning,
) -> None:
    """Upsert ``updates_df`` into the table, matching on ``keys``. The operation is idempotent."""
    if name not in release.tables:
        release.write_parts(name, updates_df, parts.label)
        return
    updates_df = materialize_if_large(updates_df)
    affected = parts.labels(updates_df) if parts.splits(release, name) else None
    if affected and not set(parts.columns) <= set(keys):
        # An update may move a row to another partition, so rewrite its current one too.
        affected |= parts.labels(
            null_safe_semi_join(release.read(name), updates_df, keys)
        )
    unchanged_df = null_safe_anti_join(release.read(name, affected), updates_df, keys)
    release.write_parts(
        name, unchanged_df.unionByName(updates_df), parts.label, replacing=affected
    )


def append(
    release: Release,
    name: str,
    rows: DataFrame,
    parts: Partitioning | None = None,
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append rows as a new layer, using tiered compaction to keep the layer count logarithmic.

    Every eighth layer of a level is merged with the previous seven and promoted to the next level,
    at which point ``compact`` may drop obsolete rows. A layer is a single partition or, if
    ``parts`` is given, several partitions whose labels are suffixed with those of ``parts``.
    """
    labels = release.tables[name].parts if name in release.tables else {}
    level, labels_to_compact = 0, []
    while True:
        level_labels = [label for label in labels if label.startswith(f"{level}_")]
        if len({label.split("_")[1] for label in level_labels}) < _LAYERS_PER_MERGE - 1:
            break
        level, labels_to_compact = level + 1, labels_to_compact + level_labels
    if labels_to_compact:
        rows = compact(release.read(name, labels_to_compact).unionByName(rows))
    layer_literal = quote(f"{level}_{release.next_revision(name)}")
    partition_expr = (
        f"concat({layer_literal}, '_', {parts.label})" if parts else layer_literal
    )
    release.write_parts(name, rows, partition_expr, replacing=labels_to_compact)


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in ``other_df``, treating nulls as equal."""
    return _null_safe_join(rows, other_df, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other_df``, treating nulls as equal."""
    return _null_safe_join(rows, other_df, keys, "left_anti")


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.selectExpr(*(f"{key} AS other_{key}" for key in keys)).distinct()
    return rows.join(
        keys_df, F.expr(" AND ".join(f"{key} <=> other_{key}" for key in keys)), how
    )
