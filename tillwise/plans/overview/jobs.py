"""Jobs that publish the diagnosis and the dashboard, each as one nested JSON document per store.

Both read materialized marts from the ``marts`` location. If it is omitted, the marts are first
built from the source.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.display import metric_text
from tillwise.functions.sql import day, quote
from tillwise.operators import briefing, overview, pages, sales
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    explode_numbered_rows,
    project,
    aggregate_by,
)
from tillwise.plans.marts.jobs import read_marts, write_marts
from tillwise.reports import manifests
from tillwise.reports.documents import build_documents
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds, Tables
from tillwise.sources.releases import Release, publishing
from tillwise.sources.scratch import run_concurrently

_CARD_METRICS = ("revenue", "orders", "conversion_rate", "roas")


def diagnosis_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    marts: str | None = None,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each store's diagnosis and return its totals, empty marts and priorities."""
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        mart_tables = load_or_build_marts(feeds, marts, rules)
        write_caveats(release, mart_tables, feeds)
        write_diagnoses(release, mart_tables, feeds, run_date, rules)
    return project(
        release.read("diagnoses"),
        "store_id",
        "revenue",
        "orders",
        "sessions",
        "conversion_rate",
        "ad_spend",
        "ad_conversions",
        "ad_value",
        "roas",
        "cpa",
        "empty_marts",
        "priorities",
    )


def owner_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    marts: str | None = None,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each store's dashboard snapshot and order list, and return the dashboard summaries."""
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        mart_tables = load_or_build_marts(feeds, marts, rules)
        write_caveats(release, mart_tables, feeds)
        write_dashboards(release, mart_tables, feeds, run_date, rules)
    return release.read("dashboard_summaries")


def write_caveats(release: Release, marts: Tables, feeds: Tables) -> None:
    """Write ``report_caveats``. Must run before the diagnoses and dashboards are written."""
    release.write("report_caveats", briefing.build_feed_caveats(feeds, marts))


def write_diagnoses(
    release: Release,
    marts: Tables,
    feeds: Tables,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write ``diagnoses``: totals, priorities, caveats and each mart's top rows."""
    stores_df = feeds["stores"]
    header_df = with_columns(
        join_on_store(
            _build_store_totals(marts, stores_df, run_date),
            overview.priorities(marts, stores_df),
        ),
        thresholds=briefing.thresholds(rules),
    )
    sections = {
        mart_name: project(top_rows_df, "section", "ord", "* EXCEPT (section, ord)")
        for mart_name, top_rows_df in overview.get_top_mart_rows(marts, rules).items()
    }
    sections["caveats"] = release.read("report_caveats")
    release.write("diagnoses", build_documents(header_df, sections), "json")


def write_dashboards(
    release: Release,
    marts: Tables,
    feeds: Tables,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write ``dashboards``, ``dashboard_summaries`` and ``order_listing``.

    The number of orders per store is unbounded, so snapshots embed only the order count.
    """
    orders_df = feeds["store_orders"]
    landing_mart_df = marts["landing_page_performance"]
    totals_df = _build_store_totals(marts, feeds["stores"], run_date)
    briefing_df = briefing.build_owner_briefing(marts, feeds["stores"], rules)
    header_df = join_on_store(
        totals_df,
        aggregate_by(orders_df, STORE_KEY, order_rows="count(*)"),
        project(briefing_df, "store_id", "main_risk", "next_step", "briefing_lines"),
    )
    card_exprs = [
        {"metric": quote(metric), "value": f"double({metric})"}
        for metric in _CARD_METRICS
    ]
    sections = {
        "cards": with_columns(
            explode_numbered_rows(totals_df, ["store_id", "currency"], card_exprs),
            text=metric_text("metric", "value", "currency"),
        ).drop("currency"),
        "top_channels": overview.top_channels(marts["channel_performance"], rules),
        "top_ad_spend": overview.top_ad_spend(marts["ads_diagnosis"], rules),
        "weak_pages": with_columns(
            pages.weak_pages(landing_mart_df, rules.dashboard_rows, rules),
            share_of_leader=overview.share_of_leader("traffic"),
        ),
        "top_seo_queries": overview.top_seo_queries(
            marts["search_opportunities"], rules
        ),
        "caveats": release.read("report_caveats"),
    }
    snapshots_df = build_documents(
        with_columns(header_df, order_rows="coalesce(order_rows, 0)"), sections
    )
    run_concurrently(
        release.spark,
        partial(release.write, "dashboards", snapshots_df, "json"),
        partial(release.write, "order_listing", sales.order_listing(orders_df)),
    )
    summaries_df = project(
        release.read("dashboards"), "store_id", **manifests.SUMMARY_FIELDS
    )
    release.write("dashboard_summaries", summaries_df)


def load_or_build_marts(feeds: Feeds, location: str | None, rules: Rules) -> Tables:
    """Load the marts published at ``location``, or build them from the feeds if it is None."""
    release = Release(feeds.spark, location)
    if location is None:
        write_marts(release, feeds, rules=rules)
    return read_marts(release)


def _build_store_totals(
    marts: Tables, stores_df: DataFrame, run_date: date
) -> DataFrame:
    store_info_df = project(
        stores_df, "store_id", "store_name", "currency", run_date=day(run_date)
    )
    return join_on_store(
        store_info_df,
        overview.build_overall_summary(marts["channel_performance"], stores_df),
    )
