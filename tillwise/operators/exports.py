"""Parse CSV exports, stored as one file per row, into records and fields using Spark SQL."""

from pyspark.sql import DataFrame

from tillwise.functions.sql import quote, quote_all, case_by_value
from tillwise.operators.relational import (
    with_columns_no_pushdown,
    project,
    aggregate_by,
)
from tillwise.sources.feeds import parse_text_columns
from tillwise.sources.schemas import FEEDS, MEASURED_FEEDS, PROVIDER_HEADERS

# Possessive quantifiers prevent backtracking, so matching is linear and cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = quote(
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_FIELD_AND_COMMA_PATTERN = quote(f"({_FIELD_PATTERN}),")
_HAS_HEADER_EXPR = "(body RLIKE " + quote(r"[^\s\x{FEFF}]") + ") IS TRUE"
_EXPORT_KEY = ["store_id", "feed", "exported_at"]
# Columns that can appear in an export file, by feed.
_FEED_COLUMNS = {
    feed: [name for name in FEEDS[feed] if name not in ("store_id", "landed_at")]
    for feed in MEASURED_FEEDS
}


def list_exports(files: DataFrame) -> DataFrame:
    """Return deduplicated file metadata, with a ``readable`` flag and the ``place`` of one copy."""
    metadata = project(
        files, "file_id", "store_id", "feed", "place", readable=_HAS_HEADER_EXPR
    )
    return aggregate_by(
        metadata, ["file_id", "store_id", "feed", "readable"], place="min(place)"
    )


def explode_exports(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per record, with ``fields`` in feed schema order.

    Fields are matched by header name and kept as untrimmed strings. Empty lines are skipped.
    """
    records_expr = f"array_remove(regexp_extract_all(body, {_RECORD_PATTERN}, 1), '')"
    with_records = with_columns_no_pushdown(
        project(files, *_EXPORT_KEY, "body"), records=records_expr
    ).drop("body")
    with_header = with_columns_no_pushdown(
        with_records, header=_split_fields_sql("get(records, 0)")
    )
    expected_headers = {
        feed: f"array({quote_all(PROVIDER_HEADERS.get(name, name) for name in columns)})"
        for feed, columns in _FEED_COLUMNS.items()
    }
    indices_expr = f"transform({case_by_value('feed', expected_headers)}, name -> int(array_position(header, name)) - 1)"
    with_indices = project(with_header, *_EXPORT_KEY, "records", places=indices_expr)
    exploded = project(
        with_indices, *_EXPORT_KEY, "places", "posexplode(records) AS (line, record)"
    )
    with_fields = with_columns_no_pushdown(
        exploded.filter("line > 0"), given=_split_fields_sql("record")
    )
    return project(
        with_fields,
        *_EXPORT_KEY,
        fields="transform(places, place -> get(given, place))",
    )


def parse_feed_exports(records: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's typed rows from the output of ``explode_exports``.

    Empty, missing and unparseable values become null. An order's ``landed_at`` is the export time.
    """
    field_exprs = {
        name: f"nullif(fields[{index}], '')"
        for index, name in enumerate(_FEED_COLUMNS[feed])
    }
    feed_records = records.filter(f"feed = {quote(feed)}")
    return parse_text_columns(
        project(feed_records, "store_id", **field_exprs, landed_at="exported_at"), feed
    )


def _split_fields_sql(record: str) -> str:
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    raw_fields = f"regexp_extract_all({record} || ',', {_FIELD_AND_COMMA_PATTERN}, 1)"
    return f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"
