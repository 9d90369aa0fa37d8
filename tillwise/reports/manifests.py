"""Dashboard manifests that bind each widget to a dataset in the store's snapshot.

Each document is self-contained, so a front end can render the dashboard from it alone.
"""

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.functions.sql import quote, quote_all, record
from tillwise.operators.relational import with_columns_no_pushdown, project
from tillwise.operators.search import LOW_CTR, NEAR_TOP
from tillwise.reports.wording import get_display_name
from tillwise.sources.schemas import MARTS

# Maps each dashboard summary metric to a SQL expression over the snapshot's columns.
SUMMARY_FIELDS = {
    "revenue": "revenue",
    "orders": "orders",
    "sessions": "sessions",
    "store_cvr": "conversion_rate",
    "aov": "aov",
    "ads_spend": "ad_spend",
    "ads_value": "ad_value",
    "ads_roas": "roas",
    "ads_events": "ad_conversions",
    "ads_cpa": "cpa",
    "channel_rows": "bigint(size(top_channels))",
    "ad_rows": "bigint(size(top_ad_spend))",
    "weak_page_rows": "bigint(size(weak_pages))",
    "seo_rows": "bigint(size(top_seo_queries))",
    "order_rows": "order_rows",
}


class Widget(NamedTuple):
    """A dashboard widget definition.

    Cards display all their ``fields``. Charts and tables use the first field as the row label and
    the second as its value.
    """

    id: str
    kind: str
    title: str
    dataset: str
    fields: str


WIDGETS = (
    Widget("revenue", "card", "Revenue", "summary", "revenue orders"),
    Widget("orders", "card", "Orders", "summary", "orders aov"),
    Widget("store_cvr", "card", "Conversion rate", "summary", "store_cvr sessions"),
    Widget("ads_roas", "card", "ROAS", "summary", "ads_roas ads_spend"),
    Widget(
        "channel_sessions",
        "chart",
        "Best earning channels",
        "channels",
        "channel sessions",
    ),
    Widget(
        "ads_cost_roas",
        "chart",
        "Most expensive ad groups",
        "ads",
        "ad_group_name cost roas",
    ),
    Widget(
        "weak_pages",
        "chart",
        "Busy pages with few carts",
        "pages",
        "dashboard_label traffic",
    ),
    Widget(
        "actions",
        "table",
        "Judgement, main risk and next step",
        "briefing",
        "topic line",
    ),
    Widget(
        "seo_rank",
        "table",
        "Close to the first results",
        "near_top_queries",
        "query impressions clicks ctr_pct position",
    ),
)

# Display formats for fields that aren't plain numbers. Percentages are stored as fractions.
_FIELD_FORMATS = {
    **dict.fromkeys("revenue aov ads_spend cost".split(), "currency"),
    **dict.fromkeys(
        "channel ad_group_name dashboard_label query topic line".split(), "text"
    ),
    "store_cvr": "percent",
}
_BRIEFING_TOPICS = f"array({quote_all(['judgement', 'main_risk', 'next_step'])})"
_BRIEFING_RECORD = record(
    {"ord": "place + 1", "topic": f"{_BRIEFING_TOPICS}[place]", "line": "line"}
)
_QUERY_FILTER_TEMPLATE = (
    "filter(top_seo_queries, found -> found.opportunity_type = '{}')"
)
# Dataset name -> (SQL expression for its rows, source tables).
_DATASETS = {
    "summary": (f"array({record(SUMMARY_FIELDS)})", [*MARTS, "store_orders"]),
    "channels": ("top_channels", ["channel_performance"]),
    "ads": ("top_ad_spend", ["ads_diagnosis"]),
    "pages": ("weak_pages", ["landing_page_performance"]),
    "briefing": (
        f"transform(briefing_lines, (line, place) -> {_BRIEFING_RECORD})",
        [*MARTS],
    ),
    "near_top_queries": (
        _QUERY_FILTER_TEMPLATE.format(NEAR_TOP),
        ["search_opportunities"],
    ),
    "low_ctr_queries": (
        _QUERY_FILTER_TEMPLATE.format(LOW_CTR),
        ["search_opportunities"],
    ),
}
_SOURCE_SCHEMA = "name string, datasets array<string>"
_WIDGET_SCHEMA = """id string, kind string, title string, dataset string, bar_field string,
    fields array<struct<field string, label string, format string>>"""


def dashboard_manifests(snapshots: DataFrame) -> DataFrame:
    """Build one document per store with a ``manifest`` and a ``snapshot`` of the referenced datasets.

    The manifest lists every widget in display order, even if its dataset is empty.
    """
    datasets_by_table = defaultdict(list)
    for dataset, (_, tables) in _DATASETS.items():
        for table in tables:
            datasets_by_table[table].append(dataset)
    sources = [
        {"name": table, "datasets": datasets}
        for table, datasets in datasets_by_table.items()
    ]
    manifest = {
        **{name: name for name in ("store_name", "currency", "run_date")},
        "first_date": "array_min(caveats.first_date)",
        "last_date": "array_max(caveats.last_date)",
        "sources": _struct_array_literal(sources, _SOURCE_SCHEMA),
        "widgets": _struct_array_literal(
            list(map(_widget_to_dict, WIDGETS)), _WIDGET_SCHEMA
        ),
    }
    datasets = {name: rows_expr for name, (rows_expr, _) in _DATASETS.items()}
    return project(
        snapshots, "store_id", manifest=record(manifest), snapshot=record(datasets)
    )


def resolve_widget_entries(documents: DataFrame) -> DataFrame:
    """Return one row per widget entry, resolving manifest references by name as a front end would."""
    snapshot_map_expr = (
        "from_json(to_json(snapshot), 'map<string, array<map<string, string>>>')"
    )
    parsed_df = with_columns_no_pushdown(
        project(documents, "store_id", "manifest", "snapshot"),
        snapshot=snapshot_map_expr,
    )
    widgets_df = project(parsed_df, "store_id", "snapshot", "inline(manifest.widgets)")

    def build_entry(label: str, value: str, bar_pct: str) -> str:
        return record(
            {
                "label": label,
                "figure": f"double({value})",
                "bar_pct": f"double({bar_pct})",
            }
        )

    card_entry = build_entry("shown.field", "snapshot[dataset][0][shown.field]", "NULL")
    value_expr = "if(fields[1].format = 'text', NULL, row[fields[1].field])"
    row_entry = build_entry("row[fields[0].field]", value_expr, "row[bar_field]")
    entries_expr = f"""if(kind = 'card',
        transform(fields, shown -> {card_entry}), transform(snapshot[dataset], row -> {row_entry}))"""
    exploded_df = project(
        widgets_df,
        "store_id",
        "id",
        "kind",
        f"posexplode({entries_expr}) AS (place, entry)",
    )
    return project(
        exploded_df, "store_id", "id AS widget", "kind", "place + 1 AS ord", "entry.*"
    )


def _widget_to_dict(widget: Widget) -> dict:
    fields = [
        {
            "field": name,
            "label": get_display_name(name),
            "format": _FIELD_FORMATS.get(name, "number"),
        }
        for name in widget.fields.split()
    ]
    bar_field = "share_of_leader" if widget.kind == "chart" else None
    return {**widget._asdict(), "bar_field": bar_field, "fields": fields}


def _struct_array_literal(records: list[dict], fields_ddl: str) -> str:
    return f"from_json({quote(json.dumps(records))}, {quote(f'array<struct<{fields_ddl}>>')})"
