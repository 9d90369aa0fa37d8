"""Batch and streaming readers for the raw feeds in a source directory."""

import logging
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import compact_date, iso_date
from tillwise.functions.numbers import (
    AMOUNT_TYPE,
    read_amount,
    read_bigint,
    read_count,
    read_rate,
)
from tillwise.functions.sql import record
from tillwise.sources.files import empty_table, load_feed_csv, read_files
from tillwise.sources.releases import Release, Table
from tillwise.sources.schemas import FEEDS, TEXT_COLUMN_TYPES, to_ddl
from tillwise.sources.storage import StoragePath
from tillwise.sources.stored_feeds import StoredFeed, voided_stores

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

_LANDING_ID_COLUMNS = {"api_responses": "response_id", "store_exports": "file_id"}


class Feeds(Mapping[str, DataFrame]):
    """Lazy mapping of a directory's feeds by name, each read with its declared schema.

    A feed resolves to the first of these that exists: the file or directory ``<name>.parquet``,
    ``<name>.csv``, or a table of that name published there by a job. A missing feed logs a warning
    and returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self._folder = StoragePath(spark, source)
        self._loaded: dict[str, DataFrame] = {}
        if not self._folder.exists():
            raise FileNotFoundError(f"The source folder {source} does not exist")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)

    def has(self, name: str) -> bool:
        """Return whether the feed exists as raw files or as a published table."""
        return bool(self._plain(name)) or name in self._published.tables

    def placed(self, name: str) -> DataFrame:
        """Return landed responses or files with a unique row ID, ``place``, stable across scans.

        For Parquet files, the ID is the file path hash and row index. Other sources have no row
        index, so they use their ID column and are deduplicated on it, which requires a shuffle.
        """
        df, path = self[name], self._plain(name)
        if path and path.uri.endswith(".parquet"):
            row_id_fields = {
                "file_no": "xxhash64(_metadata.file_path)",
                "row_no": "_metadata.row_index",
            }
        else:
            row_id_fields = {"file_no": "0L", "row_no": _LANDING_ID_COLUMNS[name]}
            df = df.dropDuplicates([_LANDING_ID_COLUMNS[name]])
        return df.selectExpr("*", f"{record(row_id_fields)} AS place")

    def signature(self) -> list[str]:
        """Return a fingerprint of all feeds, used to distinguish a resumed run from a new one."""
        file_signatures = [path.signature() for path in map(self._plain, FEEDS) if path]
        return [*file_signatures, f"{self._folder.uri} {self._published.number}"]

    def tables_at(self, location: str) -> dict[str, Table]:
        """Return the tables published at ``location`` that back these feeds."""
        if StoragePath(self.spark, location).qualified() != self._folder.qualified():
            return {}
        tables = self._published.tables
        feed_names = [name for name in FEEDS if not self._plain(name)]
        return {
            name: tables[name]
            for name in tables.keys() & {*feed_names, *map(voided_stores, feed_names)}
        }

    @cached_property
    def _published(self) -> Release:
        return Release(self.spark, self._folder.uri)

    def _plain(self, name: str) -> StoragePath | None:
        paths = (self._folder / f"{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next((path for path in paths if path.exists()), None)

    def _load(self, name: str) -> DataFrame:
        schema = FEEDS[name]
        if path := self._plain(name):
            if path.uri.endswith(".csv"):
                return load_feed_csv(self.spark, path.uri, schema)
            return read_files(self.spark, [path.uri], "parquet", schema)
        if name in self._published.tables:
            stored_feed = StoredFeed(self._published, name)
            return cast_to_stored_schema(
                (
                    stored_feed.read()
                    if stored_feed.exists()
                    else self._published.read(name)
                ),
                name,
            )
        log.warning("%s has no feed %s; treating it as empty", self._folder.uri, name)
        return empty_table(self.spark, schema)


def parse_text_columns(df: DataFrame, name: str) -> DataFrame:
    """Parse a feed's string-encoded dates and numbers. Unparseable values become null."""
    input_types = dict(df.dtypes)
    has_compact_dates = FEEDS[name].get("report_date") == "string"
    parsers = {
        "date": compact_date if has_compact_dates else iso_date,
        "double": read_rate,
    }
    parsers |= {"bigint": read_count, AMOUNT_TYPE: read_amount}

    def parse_column(column: str, data_type: str) -> str:
        data_type = TEXT_COLUMN_TYPES.get(column, data_type)
        if input_types[column] != "string" or data_type not in parsers:
            return f"cast({column} AS {data_type}) AS {column}"
        parser = read_bigint if column.endswith("_id") else parsers[data_type]
        return f"{parser(column)} AS {column}"

    return df.selectExpr(
        *(parse_column(column, data_type) for column, data_type in FEEDS[name].items())
    )


def cast_to_stored_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast decoded rows to the feed's stored schema, which keeps some columns as strings."""
    input_types = dict(df.dtypes)

    def cast_column(column: str, data_type: str) -> str:
        if input_types[column] == "date" and data_type == "string":
            return f"date_format({column}, 'yyyyMMdd') AS {column}"
        return f"cast({column} AS {data_type}) AS {column}"

    return df.selectExpr(
        *(cast_column(column, data_type) for column, data_type in FEEDS[name].items())
    )


def stream_feed(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a directory of incoming files, as a stream."""
    reader = spark.readStream.schema(to_ddl(FEEDS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source needs a glob to accept a single file or a directory that doesn't exist yet.
    return reader.parquet(f"{source}/{{{name}.parquet}}")
