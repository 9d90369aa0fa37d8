"""Decode API response pages into feed rows: first into raw records, then into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.functions.sql import quote, quote_all
from tillwise.operators.relational import STORE_KEY, with_columns_no_pushdown, project
from tillwise.sources.payloads import PAYLOADS, Payload, parse_json

# Response columns referenced by the payload expressions.
_CONTEXT_COLUMNS = ("feed", "start_date", "end_date", "fetched_at")


def decode(
    responses: DataFrame, feed: str, carry: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Decode a feed's valid responses into one row per record.

    ``carry`` lists the response columns to pass through. It may include ``record_no``, the
    1-based index of a record within its response.
    """
    return extract_feed_records(explode_records(responses, [feed], carry), feed, carry)


def explode_records(
    responses: DataFrame, feeds: Sequence[str], carry: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Explode the valid responses of the given feeds into one row per record, in a single pass.

    Each provider's records go in a separate column, which is null in other providers' rows.
    """
    payloads = {PAYLOADS[feed].provider: PAYLOADS[feed] for feed in feeds}

    def parse_body_sql(payload: Payload) -> str:
        provider_feeds = [
            feed for feed in feeds if PAYLOADS[feed].provider == payload.provider
        ]
        body = parse_json("body", payload.body_fields(payload.record_type))
        return f"if(feed IN ({quote_all(provider_feeds)}), {body}, NULL)"

    def record_array_sql(page_col: str, payload: Payload) -> str:
        # One schema mismatch corrupts the whole array, so fall back to parsing record by record.
        raw_records = (
            f"{parse_json('body', payload.body_fields('string'))}.{payload.path}"
        )
        fallback = f"transform({raw_records}, text -> from_json(text, {quote(payload.record_type)}))"
        return f"nvl(if({page_col}.corrupt IS NULL, {page_col}.{payload.path}, {fallback}), array())"

    carry_cols = [name for name in (*carry, *_CONTEXT_COLUMNS) if name != "record_no"]
    pages = with_columns_no_pushdown(
        responses,
        **{name: parse_body_sql(payload) for name, payload in payloads.items()},
    )
    arrays = project(
        pages,
        *carry_cols,
        **{name: record_array_sql(name, payload) for name, payload in payloads.items()},
    )
    explode_expr = f"posexplode(arrays_zip({', '.join(payloads)})) AS (place, record)"
    return project(
        project(arrays, *carry_cols, explode_expr),
        *carry_cols,
        "record.*",
        record_no="place + 1",
    )


def extract_feed_records(
    records: DataFrame, feed: str, carry: Sequence[str] = STORE_KEY
) -> DataFrame:
    """Extract one feed's typed rows from the output of ``explode_records``."""
    payload = PAYLOADS[feed]
    feed_records = records.filter(f"feed = {quote(feed)}")
    rows = with_columns_no_pushdown(
        project(feed_records, *carry, *_CONTEXT_COLUMNS, record=payload.provider),
        **payload.columns,
    )
    return project(rows.filter(payload.keep), *carry, *payload.columns)
