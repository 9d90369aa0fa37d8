"""Test helpers for building small feeds and comparing results."""

import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.operators.acquisition import REQUIRED_FEEDS
from tillwise.plans.statements import build_sql
from tillwise.sources.schemas import CORE_FEEDS, FEEDS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
}


def make_feed_table(name, rows):
    """Build a feed's Arrow table from dicts. ``store_id`` defaults to 1, other columns to null."""
    columns = {}
    for column_name, data_type in FEEDS[name].items():
        values = [{"store_id": 1, **row}.get(column_name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column_name] = pa.array(values, ARROW_TYPES[data_type])
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.table(columns)


def write_feeds(folder, **feeds):
    """Write every feed as Parquet and return the folder path. Omitted feeds are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in FEEDS:
        pq.write_table(
            make_feed_table(name, feeds.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_feed_df(spark, name, rows):
    """Return the result of ``make_feed_table`` as a DataFrame."""
    return spark.createDataFrame(make_feed_table(name, rows))


def make_feed_dfs(spark, **feeds):
    """Return a DataFrame for every feed, keyed by name. Omitted feeds are empty."""
    return {name: make_feed_df(spark, name, feeds.get(name, [])) for name in FEEDS}


def make_core_feed_rows(dates, store_id=1):
    """Build one row per date for each core feed, with no metrics set."""
    rows = {
        name: [{"store_id": store_id, "report_date": day} for day in dates]
        for name in CORE_FEEDS
    }
    for row in rows["channel_traffic"]:
        row["report_date"] = row["report_date"].isoformat().replace("-", "")
    return rows


def merge_feeds(*feed_sets):
    """Concatenate the rows of several feed sets by feed name."""
    return {
        name: [row for feed_set in feed_sets for row in feed_set.get(name, [])]
        for name in FEEDS
    }


def response(response_id, feed, body, **fields):
    """Build a successful API response row for a three-day fetch. ``fields`` override defaults."""
    return {
        "response_id": response_id,
        "feed": feed,
        "attempt": 1,
        "page_no": 1,
        "start_date": date(2025, 9, 29),
        "end_date": date(2025, 10, 1),
        "fetched_at": datetime(2025, 10, 2, tzinfo=UTC),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def make_fetch_responses(store_id, **bodies):
    """Build a valid, empty response for each required feed. ``bodies`` override or add feeds."""
    bodies_by_feed = {**dict.fromkeys(REQUIRED_FEEDS, {}), **bodies}
    indexed_bodies = enumerate(bodies_by_feed.items(), 100 * store_id)
    return [
        response(response_id, feed, body, store_id=store_id)
        for response_id, (feed, body) in indexed_bodies
    ]


def count_body_scans_and_shuffles(plans):
    """Count the scans and shuffles in the query plans that include the response ``body`` column."""
    patterns = r"ReadSchema: .*\bbody:string", r"\) Exchange\nInput .*\bbody#"
    return tuple(len(re.findall(pattern, "".join(plans))) for pattern in patterns)


def count_parquet_rows(paths):
    """Count the rows in the Parquet files in the given directories."""
    files = {file for path in paths for file in Path(path).glob("*.parquet")}
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_table_paths(release):
    """Return the directory paths of all tables in a release."""
    return {path for name in release.tables for path in release.paths(name)}


def column(df, name, order_by=None):
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(order_by or name).collect()]


def days(start_date, count):
    """Return ``count`` consecutive dates beginning at the ISO date ``start_date``."""
    return [
        date.fromisoformat(start_date) + timedelta(days=offset)
        for offset in range(count)
    ]


def run_reference_sql(source, name):
    """Run the named query in DuckDB on the feeds in ``source``; return column names and rows."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(source, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed} AS FROM read_parquet('{files}')")
        result = connection.sql(build_sql(name))
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, source, name):
    """Assert that ``df`` has the reference query's columns and rows, ignoring row order."""
    columns, expected = run_reference_sql(source, name)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_values(df, column_names, expected):
    """Assert that selecting the space-separated columns yields exactly the expected rows."""
    assert_same_rows(df.select(column_names.split()).collect(), expected)


def records(column_names, rows, **defaults):
    """Build feed rows from value tuples and space-separated column names.

    Columns missing from a short tuple are null in the feed unless set in ``defaults``.
    """
    return [{**defaults, **dict(zip(column_names.split(), row))} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets. Only doubles are compared with a tolerance."""
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _plain(row):
    return tuple(
        value.timestamp() if isinstance(value, datetime) else value for value in row
    )


def _sort_key(row):
    def format_number(value):
        return (
            f"{round(float(value), 6) + 0.0:.9g}"
            if not isinstance(value, int)
            else str(value)
        )

    numeric_types = (int, float, Decimal)
    return [
        format_number(value) if isinstance(value, numeric_types) else repr(value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
