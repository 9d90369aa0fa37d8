"""Explicit schemas for every feed and mart. Schemas are never inferred from files."""

from collections.abc import Mapping

from tillwise.functions.dates import compact_date, parse_order_date
from tillwise.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE

Schema = Mapping[str, str]

_AD_GROUP_FIELDS = {
    "campaign_id": "bigint",
    "campaign_name": "string",
    "ad_group_id": "bigint",
    "ad_group_name": "string",
}
_AD_DAY_FIELDS = {"store_id": "bigint", "report_date": "date", **_AD_GROUP_FIELDS}
_AD_MEASURE_FIELDS = {
    "impressions": "bigint",
    "clicks": "bigint",
    "cost": AMOUNT_TYPE,
    "conversions": AMOUNT_TYPE,
    "conversion_value": AMOUNT_TYPE,
}

FEEDS: Mapping[str, Schema] = {
    "stores": {
        "store_id": "bigint",
        "store_name": "string",
        "site_base_url": "string",
        "currency": "string",
        "brand_terms": "array<string>",
        "category_a_terms": "array<string>",
        "category_b_terms": "array<string>",
        "low_relevance_terms": "array<string>",
    },
    "channel_traffic": {
        "store_id": "bigint",
        "report_date": "string",
        "channel": "string",
        "sessions": "string",
        "engaged_sessions": "string",
        "conversions": "string",
        "ecommerce_purchases": "string",
        "total_revenue": "string",
    },
    "landing_traffic": {
        "store_id": "bigint",
        "landing_page": "string",
        "sessions": "bigint",
        "engaged_sessions": "bigint",
        "conversions": AMOUNT_TYPE,
        "ecommerce_purchases": "bigint",
        "total_revenue": AMOUNT_TYPE,
    },
    "funnel_events": {
        "store_id": "bigint",
        "report_date": "string",
        "landing_page": "string",
        "event_name": "string",
        "event_count": "bigint",
    },
    "organic_search": {
        "store_id": "bigint",
        "report_date": "date",
        "page": "string",
        "query": "string",
        "country": "string",
        "device": "string",
        "clicks": "bigint",
        "impressions": "bigint",
        "ctr": "double",
        "position": "double",
    },
    "ad_group_days": {**_AD_DAY_FIELDS, **_AD_MEASURE_FIELDS},
    "ad_terms": {**_AD_DAY_FIELDS, "search_term": "string", **_AD_MEASURE_FIELDS},
    "ad_pages": {**_AD_DAY_FIELDS, "landing_page_url": "string", **_AD_MEASURE_FIELDS},
    "store_orders": {
        "store_id": "bigint",
        "created_at": "string",
        "order_id": "string",
        "order_name": "string",
        "currency": "string",
        "subtotal_price": AMOUNT_TYPE,
        "total_price": AMOUNT_TYPE,
        "total_tax": AMOUNT_TYPE,
        "financial_status": "string",
        "fulfillment_status": "string",
        "source_name": "string",
        "landing_site": "string",
        "referring_site": "string",
        "landed_at": "timestamp",
    },
    "store_daily": {
        "store_id": "bigint",
        "report_date": "date",
        "orders": "bigint",
        "total_sales": AMOUNT_TYPE,
    },
    "connector_orders": {
        "store_id": "bigint",
        "order_name": "string",
        "orders": "bigint",
        "total_sales": AMOUNT_TYPE,
    },
    "api_responses": {
        "response_id": "bigint",
        "store_id": "bigint",
        "feed": "string",
        "attempt": "int",
        "page_no": "int",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "store_exports": {
        "file_id": "bigint",
        "store_id": "bigint",
        "feed": "string",
        "exported_at": "timestamp",
        "body": "string",
    },
}

# Feeds that contain metrics. The others hold store settings or raw, undecoded payloads.
MEASURED_FEEDS = tuple(
    name for name in FEEDS if name not in ("stores", "api_responses", "store_exports")
)

# Target types for the columns that web analytics delivers as strings.
TEXT_COLUMN_TYPES = {
    "report_date": "date",
    "sessions": "bigint",
    "engaged_sessions": "bigint",
    "conversions": AMOUNT_TYPE,
    "ecommerce_purchases": "bigint",
    "total_revenue": AMOUNT_TYPE,
}

# Maps column names to the headers in the providers' CSV exports, where they differ.
PROVIDER_HEADERS = {
    "report_date": "date",
    "channel": "sessionDefaultChannelGroup",
    "landing_page": "landingPagePlusQueryString",
    "engaged_sessions": "engagedSessions",
    "ecommerce_purchases": "ecommercePurchases",
    "total_revenue": "totalRevenue",
    "event_name": "eventName",
    "event_count": "eventCount",
}

# Maps each dated feed to the SQL expression that extracts the date from a stored row.
FEED_DATE_EXPRS = {
    "channel_traffic": compact_date("report_date"),
    "funnel_events": compact_date("report_date"),
    "organic_search": "report_date",
    "ad_group_days": "report_date",
    "ad_terms": "report_date",
    "ad_pages": "report_date",
    "store_orders": parse_order_date("created_at"),
    "store_daily": "report_date",
}

# A period is reported only if all of these feeds cover every day in it.
CORE_FEEDS = ("channel_traffic", "store_daily", "ad_group_days", "organic_search")

MARTS: Mapping[str, Schema] = {
    "channel_performance": {
        "store_id": "bigint",
        "source": "string",
        "channel": "string",
        "sessions": "bigint",
        "engaged_sessions": "bigint",
        "clicks": "bigint",
        "cost": TOTAL_TYPE,
        "conversions": TOTAL_TYPE,
        "orders": TOTAL_TYPE,
        "revenue": TOTAL_TYPE,
        "conversion_rate": "double",
        "roas": "double",
        "cpa": "double",
    },
    "landing_page_performance": {
        "store_id": "bigint",
        "landing_page_url": "string",
        "sessions": "bigint",
        "engaged_sessions": "bigint",
        "conversions": TOTAL_TYPE,
        "orders": "bigint",
        "revenue": TOTAL_TYPE,
        "add_to_cart": "bigint",
        "begin_checkout": "bigint",
        "ad_clicks": "bigint",
        "ad_cost": TOTAL_TYPE,
        "ad_conversions": TOTAL_TYPE,
        "ad_conversion_value": TOTAL_TYPE,
        "conversion_rate": "double",
        "add_to_cart_rate": "double",
        "begin_checkout_rate": "double",
        "cart_to_checkout_rate": "double",
        "diagnosis": "string",
    },
    "ads_diagnosis": {
        "store_id": "bigint",
        **_AD_GROUP_FIELDS,
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": TOTAL_TYPE,
        "conversions": TOTAL_TYPE,
        "conversion_value": TOTAL_TYPE,
        "ctr": "double",
        "cvr": "double",
        "roas": "double",
        "cpa": "double",
        "diagnosis": "string",
    },
    "search_opportunities": {
        "store_id": "bigint",
        "source": "string",
        "opportunity_type": "string",
        "keyword": "string",
        "query": "string",
        "page": "string",
        "clicks": "bigint",
        "impressions": "bigint",
        "ctr": "double",
        "position": "double",
        "paid_coverage": "boolean",
        "cost": TOTAL_TYPE,
        "conversions": TOTAL_TYPE,
        "conversion_value": TOTAL_TYPE,
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
