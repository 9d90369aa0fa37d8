"""Read and write tables as Parquet, CSV or JSON files. Reads always use a declared schema."""

import logging
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numbers import AMOUNT_TYPE, read_amount, read_bigint
from tillwise.sources.schemas import PROVIDER_HEADERS, Schema, to_ddl
from tillwise.sources.scratch import materialize
from tillwise.sources.storage import StoragePath
from tillwise.sources.writing import save

log = logging.getLogger(__name__)

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
_READ_OPTIONS = {
    "parquet": {},
    # With a sentinel nullValue that matches no data, unquoted empty fields are null and "" is an empty string.
    "csv": {
        **_CSV_READ_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "mode": "FAILFAST",
        "nullValue": "\uffff",
    },
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "text": {"wholetext": True, "recursiveFileLookup": True},
}
FORMATS = tuple(_WRITE_OPTIONS)

_NUMBER_PARSERS = {"bigint": read_bigint, AMOUNT_TYPE: read_amount}
_HEADER_ALIASES = {header: column for column, header in PROVIDER_HEADERS.items()}


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = (
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write a DataFrame to a new directory."""
    save(df, path, file_format, partition_by, **_WRITE_OPTIONS[file_format])


def read_files(
    spark: SparkSession, paths: list[str], file_format: str, schema: Schema
) -> DataFrame:
    """Read files written by ``write_files``, preserving all values exactly."""
    if not paths:
        return empty_table(spark, schema)
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(to_ddl(schema)).load(paths)


def load_feed_csv(
    spark: SparkSession, path: str, schema: Schema, one_header: bool = False
) -> DataFrame:
    """Load a CSV export, matching its columns to the schema by their header names.

    Missing columns, empty strings and unparseable values become null. Counts may be formatted like
    ``12.0``. A missing path returns an empty DataFrame. Files in a directory may have different
    headers, which takes an extra scan to detect; set ``one_header`` to skip it if they all match.
    """
    location = StoragePath(spark, path)
    if not location.exists():
        log.warning("%s does not exist; treating it as empty", path)
        return empty_table(spark, schema)
    if not (one_header or location.is_file()):
        return _read_mixed_header_csv(spark, path, schema)
    raw_df = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    return _cast_to_schema(
        raw_df,
        {_normalize_header(header): f"`{header}`" for header in raw_df.columns},
        schema,
    )


def _read_mixed_header_csv(
    spark: SparkSession, directory: str, schema: Schema
) -> DataFrame:
    """Read a directory of CSV files whose headers may differ.

    Spark applies one file's header to all files, so fields are read by position and mapped to
    column names per file. Only one file path per distinct header is collected to the driver.
    """
    first_blocks_df = spark.read.text(directory).filter(
        "_metadata.file_block_start = 0 AND trim(value) <> ''"
    )
    line_hashes_df = first_blocks_df.selectExpr(
        "_metadata.file_path",
        "xxhash64(value) AS line",
        "monotonically_increasing_id() AS place",
    )
    file_headers_df = materialize(
        line_hashes_df.groupBy("file_path").agg(
            F.min_by("line", "place").alias("header")
        )
    )
    columns_by_header = {}
    for header_hash, sample_path in (
        file_headers_df.groupBy("header").agg(F.min("file_path")).collect()
    ):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(sample_path))
        column_names = spark.read.options(**_CSV_OPTIONS).csv(escaped_path).columns
        columns_by_header[header_hash] = list(map(_normalize_header, column_names))
    if not columns_by_header:
        return empty_table(spark, schema)

    positional_schema = {
        f"field_{index}": "string"
        for index in range(max(map(len, columns_by_header.values())))
    }
    reader = spark.read.options(**{**_CSV_READ_OPTIONS, "enforceSchema": True}).schema(
        to_ddl(positional_schema)
    )
    raw_df = (
        reader.csv(directory)
        .select("*", "_metadata.file_path")
        .join(file_headers_df, "file_path")
    )
    when_clauses = {
        name: " ".join(
            f"WHEN {header_hash}L THEN field_{column_names.index(name)}"
            for header_hash, column_names in columns_by_header.items()
            if name in column_names
        )
        for name in schema
    }
    source_exprs = {
        name: f"CASE header {clauses} END"
        for name, clauses in when_clauses.items()
        if clauses
    }
    return _cast_to_schema(raw_df, source_exprs, schema)


def _normalize_header(header: str) -> str:
    header = header.lstrip("\ufeff").strip()
    return (
        _HEADER_ALIASES.get(header)
        or re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header).lower()
    )


def _cast_to_schema(
    df: DataFrame, source_exprs: Mapping[str, str], schema: Schema
) -> DataFrame:
    def parse_column(source_expr: str | None, data_type: str) -> str:
        if source_expr is None:
            return f"cast(NULL AS {data_type})"
        if data_type in _NUMBER_PARSERS:
            return _NUMBER_PARSERS[data_type](source_expr)
        if data_type.startswith("array"):
            return f"from_json({source_expr}, '{data_type}')"
        return f"try_cast({source_expr} AS {data_type})"

    columns = (
        f"{parse_column(source_exprs.get(name), data_type)} AS `{name}`"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*columns)
