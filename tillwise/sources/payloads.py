"""Provider response payloads: the path to the records, their schema and the output columns.

Every leaf field is declared as a string and cast separately, so a malformed value affects only that
field. In the column expressions, ``record`` is one element of the body's array of records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tillwise.functions.dates import compact_date, iso_date, parse_order_date
from tillwise.functions.numbers import (
    read_amount,
    read_bigint,
    read_count,
    parse_double,
    read_micros,
)
from tillwise.functions.sql import quote

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_json(json_expr: str, fields: str) -> str:
    """Build SQL that parses JSON into a struct of ``fields`` plus ``corrupt``, set on bad input."""
    return f"from_json({json_expr}, {quote(f'{fields}, corrupt string')}, {_STRICT_JSON_OPTIONS})"


@dataclass(frozen=True)
class Payload:
    """Decoding spec for a feed's response bodies. All feeds of a provider share one body schema."""

    provider: str
    path: str
    record_fields: str
    columns: Mapping[str, str]
    keep: str = "true"

    @property
    def record_type(self) -> str:
        """The DDL type of a single record."""
        return f"struct<{self.record_fields}>"

    def body_fields(self, record_type: str) -> str:
        """Return the DDL schema of a response body whose records have the given type."""
        *parent_fields, array_field = self.path.split(".")
        fields = f"{array_field} array<{record_type}>"
        for name in reversed(parent_fields):
            fields = f"{name} struct<{fields}>"
        return fields


def _or_zero(expr: str) -> str:
    return f"coalesce({expr}, 0)"


def _or_empty(expr: str) -> str:
    return f"coalesce({expr}, '')"


def _analytics_payload(
    dimensions: Sequence[str], metrics: Mapping, keep: str = "true"
) -> Payload:
    """Build a web analytics payload spec. Values are positional and follow the request order."""
    columns = {}
    for index, name in enumerate(dimensions):
        value_expr = f"get(record.dimension_values, {index}).value"
        columns[name] = (
            compact_date(value_expr) if name == "report_date" else value_expr
        )
    for index, (name, parse_fn) in enumerate(metrics.items()):
        columns[name] = _or_zero(parse_fn(f"get(record.metric_values, {index}).value"))
    values_type = "array<struct<value string>>"
    fields = f"dimension_values {values_type}, metric_values {values_type}"
    return Payload("analytics", "rows", fields, columns, keep)


_VISIT_METRICS = {
    "sessions": read_count,
    "engaged_sessions": read_count,
    "conversions": read_amount,
    "ecommerce_purchases": read_count,
    "total_revenue": read_amount,
}

_SEARCH_PAYLOAD = Payload(
    "search",
    "rows",
    "keys array<string>, clicks string, impressions string, ctr string, position string",
    {
        "report_date": iso_date("get(record.keys, 0)"),
        "page": _or_empty("get(record.keys, 1)"),
        "query": _or_empty("get(record.keys, 2)"),
        "country": _or_empty("get(record.keys, 3)"),
        "device": _or_empty("get(record.keys, 4)"),
        "clicks": _or_zero(read_bigint("record.clicks")),
        "impressions": _or_zero(read_bigint("record.impressions")),
        "ctr": _or_zero(parse_double("record.ctr")),
        "position": _or_zero(parse_double("record.position")),
    },
)


def _ad_payload(**extra_columns: str) -> Payload:
    """Build an ads payload spec that keeps only records within the requested date range."""
    fields = """segments struct<date string>,
        campaign struct<id string, name string>,
        ad_group struct<id string, name string>,
        search_term_view struct<search_term string>,
        expanded_landing_page_view struct<expanded_final_url string>,
        metrics struct<impressions string, clicks string, cost_micros string,
            conversions string, conversions_value string>"""
    columns = {
        "report_date": iso_date("record.segments.date"),
        "campaign_id": _or_zero(read_bigint("record.campaign.id")),
        "campaign_name": _or_empty("record.campaign.name"),
        "ad_group_id": _or_zero(read_bigint("record.ad_group.id")),
        "ad_group_name": _or_empty("record.ad_group.name"),
        **{name: _or_empty(f"record.{path}") for name, path in extra_columns.items()},
        "impressions": _or_zero(read_bigint("record.metrics.impressions")),
        "clicks": _or_zero(read_bigint("record.metrics.clicks")),
        "cost": _or_zero(read_micros("record.metrics.cost_micros")),
        "conversions": _or_zero(read_amount("record.metrics.conversions")),
        "conversion_value": _or_zero(read_amount("record.metrics.conversions_value")),
    }
    return Payload(
        "ads", "results", fields, columns, "report_date BETWEEN start_date AND end_date"
    )


def _order_text(path: str) -> str:
    return f"nullif(record.node.{path}, '')"


def _order_amount(price_set: str) -> str:
    return _or_zero(read_amount(f"record.node.{price_set}.shopMoney.amount"))


_PRICE_SET_SCHEMA = "struct<shopMoney struct<amount string, currencyCode string>>"
_ORDERS_PAYLOAD = Payload(
    "shop",
    "data.orders.edges",
    f"""node struct<id string, name string, createdAt string,
        displayFinancialStatus string, displayFulfillmentStatus string,
        sourceName string, landingPageUrl string, referrerUrl string,
        currentSubtotalPriceSet {_PRICE_SET_SCHEMA},
        currentTotalPriceSet {_PRICE_SET_SCHEMA},
        currentTotalTaxSet {_PRICE_SET_SCHEMA}>""",
    {
        "created_at": _order_text("createdAt"),
        "order_date": parse_order_date("record.node.createdAt"),
        "order_id": _order_text("id"),
        "order_name": _order_text("name"),
        "currency": _order_text("currentTotalPriceSet.shopMoney.currencyCode"),
        "subtotal_price": _order_amount("currentSubtotalPriceSet"),
        "total_price": _order_amount("currentTotalPriceSet"),
        "total_tax": _order_amount("currentTotalTaxSet"),
        "financial_status": _order_text("displayFinancialStatus"),
        "fulfillment_status": _order_text("displayFulfillmentStatus"),
        "source_name": _order_text("sourceName"),
        "landing_site": _order_text("landingPageUrl"),
        "referring_site": _order_text("referrerUrl"),
        "landed_at": "fetched_at",
    },
)

PAYLOADS = {
    "channel_traffic": _analytics_payload(["report_date", "channel"], _VISIT_METRICS),
    "landing_traffic": _analytics_payload(["landing_page"], _VISIT_METRICS),
    "funnel_events": _analytics_payload(
        ["report_date", "landing_page", "event_name"],
        {"event_count": read_count},
        keep="event_name IN ('add_to_cart', 'begin_checkout')",
    ),
    "organic_search": _SEARCH_PAYLOAD,
    "ad_group_days": _ad_payload(),
    "ad_terms": _ad_payload(search_term="search_term_view.search_term"),
    "ad_pages": _ad_payload(
        landing_page_url="expanded_landing_page_view.expanded_final_url"
    ),
    "store_orders": _ORDERS_PAYLOAD,
}
