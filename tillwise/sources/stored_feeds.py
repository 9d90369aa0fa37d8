"""Shared storage layout for the feeds that are updated by both fetches and imports.

A fetch replaces a few days for all stores, while an import replaces all days for a few stores.
Feeds are partitioned by week, so a fetch rewrites only the affected weeks. An import rewrites
nothing: it appends its rows, partitioned by week, and records a tombstone for each of its stores in
the ``<feed>_voided`` table. Every row carries the table ``revision`` that wrote it, and a store's
rows are valid only from its tombstone's revision onward. Soft-deleted rows are dropped when their
week is next rewritten or the feed is compacted.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup
from tillwise.sources.merging import append, partition_by_week
from tillwise.sources.releases import Release
from tillwise.sources.schemas import FEED_DATE_EXPRS


def voided_stores(feed: str) -> str:
    """Return the name of the feed's tombstone table, which lists stores with soft-deleted rows."""
    return f"{feed}_voided"


class StoredFeed:
    """A feed stored in a release, with the feed's columns plus an ``origin`` column."""

    def __init__(self, release: Release, name: str):
        self._release = release
        self._name = name
        self._voided = voided_stores(name)
        self._by_week = partition_by_week(FEED_DATE_EXPRS.get(name, "date(NULL)"))

    def exists(self) -> bool:
        """Return whether the release has the feed in this layout, rather than as a plain table."""
        table = self._release.tables.get(self._name)
        return table is not None and "revision" in table.schema

    def weeks(self) -> set[str]:
        """Return the labels of the weeks that have data files."""
        return set(map(_partition_week, self._release.tables[self._name].parts))

    def read(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read the feed without soft-deleted rows, optionally limited to the given weeks."""
        return self._valid(self._release.read(self._name, self._parts(weeks))).drop(
            "revision"
        )

    def take_over(self, df: DataFrame) -> None:
        """Initialize the feed with rows migrated from another storage layout."""
        self.rewrite(with_columns(df, origin="'stored'"))

    def rewrite(self, df: DataFrame, weeks: Collection[str] | None = None) -> None:
        """Overwrite the whole feed or only ``weeks``, which must cover every row in ``df``."""
        partition_expr = self._by_week.label
        replaced_labels = self._parts(weeks)
        self._release.write_parts(
            self._name, self._stamped(df), partition_expr, replaced_labels
        )
        if weeks is None:
            self._release.tables.pop(self._voided, None)

    def compact(self) -> None:
        """Rewrite the feed as one partition per week, dropping soft-deleted rows and tombstones."""
        self.rewrite(self.read())

    def replace_stores(self, stores_df: DataFrame, df: DataFrame) -> None:
        """Replace all existing rows for the given stores with ``df``."""
        self.void(stores_df)
        append(
            self._release,
            self._name,
            self._stamped(df),
            self._by_week,
            compact=self._valid,
        )

    def void(self, stores_df: DataFrame) -> None:
        """Soft-delete all existing rows for the given stores."""
        tombstones_df = project(
            self._stamped(stores_df), "store_id", valid_from="revision"
        )
        if self._voided in self._release.tables:
            tombstones_df = union_by_name(
                tombstones_df, self._release.read(self._voided)
            )
        self._release.write(
            self._voided,
            aggregate_by(tombstones_df, STORE_KEY, valid_from="max(valid_from)"),
        )

    def _parts(self, weeks: Collection[str] | None) -> list[str] | None:
        if weeks is None:
            return None
        return [
            part
            for part in self._release.tables[self._name].parts
            if _partition_week(part) in weeks
        ]

    def _stamped(self, df: DataFrame) -> DataFrame:
        return with_columns(df, revision=str(self._release.next_revision(self._name)))

    def _valid(self, df: DataFrame) -> DataFrame:
        if self._voided not in self._release.tables:
            return df
        # Spread skewed stores by the column after store_id: the date, or else the page or order.
        joined_df = lookup(
            df, self._release.read(self._voided), STORE_KEY, spread_by=df.columns[1:2]
        )
        return joined_df.filter("revision >= nvl(valid_from, 0)").drop("valid_from")


def _partition_week(part: str) -> str:
    return part.rpartition("_")[2]
