"""Jobs that build the full weekly report as one nested JSON document per store."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.sql import day, quote, record
from tillwise.operators import (
    ads,
    comparison,
    decisions,
    funnel,
    metrics,
    pages,
    periods,
    search,
    traffic,
)
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    project,
)
from tillwise.plans.weekly.weeks import ReportingPeriods
from tillwise.reports.documents import SectionEntries, build_documents
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds, Tables
from tillwise.sources.releases import Release, publishing
from tillwise.sources.scratch import (
    run_concurrently,
    materialize,
    materialize_all,
    materialize_if_large,
)

# Maps each section to the (label field, main value field) used in the report index.
_INDEX_FIELDS = {
    "operator_conclusions": ("status", None),
    "kpi_comparison": ("metric", "current_value"),
    "headline_kpis": ("metric", "current_value"),
    "revenue_bridge": ("driver", "amount"),
    "funnel_health": ("stage", "current_value"),
    "daily_ad_spend": ("report_date", "cost"),
    "channel_change": ("channel", "current_sessions"),
    "weekly_top_ad_groups": ("ad_group_name", "cost"),
    "budget_actions": ("action", "cost"),
    "weak_landing_pages": ("landing_page_url", "traffic"),
    "page_actions": ("action", "traffic"),
    "seo_intent_clusters": ("intent", "impressions"),
    "weekly_low_ctr_queries": ("query", "impressions"),
    "weekly_rank_opportunities": ("query", "impressions"),
    "anomaly_alerts": ("metric", "delta"),
    "next_actions": ("task", None),
    "data_health": ("status", None),
}


class CoverageError(RuntimeError):
    """Raised when a required store lacks two weeks covered by all core feeds."""


def weekly_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    require_all: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each store's weekly report and return an index of the section rows.

    Stores without aligned weeks are skipped and their gaps are written to ``coverage_gaps``. With
    ``require_all``, any such store raises ``CoverageError`` and nothing is published.
    """
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        write_weekly_reports(
            release, feeds, pages.build_landing_mart(feeds, rules), run_date, rules
        )
        if require_all and (gaps := release.read("coverage_gaps").take(rules.gap_rows)):
            gap_details = (
                f"{gap.store_id} {gap.feed} {gap.missing_date or gap.reason}"
                for gap in gaps
            )
            raise CoverageError(
                f"Some stores lack days, such as: {'; '.join(gap_details)}"
            )
    return _build_report_index(release.read("weekly_reports"))


def write_weekly_reports(
    release: Release,
    feeds: Tables,
    landing_mart: DataFrame,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    only: DataFrame | None = None,
    mart_is_written: bool = False,
) -> None:
    """Write ``weekly_reports``, plus ``coverage_gaps`` for stores without a report.

    ``only`` restricts the run to the given stores (default: all). Several sections read the landing
    mart, so a large one is materialized first, unless ``mart_is_written`` indicates it already is.
    """
    spark, stores = release.spark, feeds["stores"]

    def build_page_sections() -> tuple[DataFrame, SectionEntries]:
        mart = landing_mart if mart_is_written else materialize_if_large(landing_mart)
        return mart, SectionEntries.written(
            weak_landing_pages=pages.weak_pages(mart, rules.weekly_rows, rules),
            page_actions=pages.page_actions(mart, stores, rules),
        )

    def write_coverage_gaps() -> None:
        gaps = periods.coverage_gaps(
            rollups.weeks.bits, rollups.weeks.last_day, rules=rules
        )
        release.write("coverage_gaps", gaps, "json")

    rollups, (mart, page_sections) = run_concurrently(
        spark, partial(_build_rollups, feeds, run_date, only), build_page_sections
    )
    (header, metric_sections), (tasks, recommendation_sections), _ = run_concurrently(
        spark,
        partial(_build_metric_sections, rollups, mart, run_date, rules),
        partial(_build_recommendation_sections, rollups, page_sections, rules),
        write_coverage_gaps,
    )
    reports = build_documents(
        header,
        {"next_actions": tasks},
        *metric_sections,
        *recommendation_sections,
        page_sections,
    )
    top_task_expr = decisions.task_line_sql(
        "get(next_actions, 0).task", "get(next_actions, 0).target"
    )
    summary_expr = f"array_append(summary_lines, {top_task_expr})"
    release.write(
        "weekly_reports", with_columns(reports, summary_lines=summary_expr), "json"
    )


class _Rollups(NamedTuple):
    """Per-feed aggregates over both weeks, shared by the sections to avoid rescanning the feeds."""

    weeks: ReportingPeriods
    channels: DataFrame
    ad_days: DataFrame
    searches: DataFrame
    events: DataFrame


def _build_rollups(feeds: Tables, run_date: date, only: DataFrame | None) -> _Rollups:
    coverage_bitmaps = periods.build_coverage_bitmaps(feeds)
    coverage_bitmaps, dated_funnels = materialize_all(
        (
            coverage_bitmaps
            if only is None
            else coverage_bitmaps.join(only, STORE_KEY, "semi")
        ),
        funnel.dated_funnels(feeds["funnel_events"]),
    )
    weeks = ReportingPeriods(feeds, coverage_bitmaps, run_date)
    bounds, read_recent = weeks.bounds, weeks.recent
    aggregates = materialize_all(
        traffic.channel_sessions_by_period(read_recent("channel_traffic"), bounds),
        ads.aggregate_period_ad_days(
            read_recent("ad_group_days"), bounds, ads.AD_GROUP_NAME_COLUMNS
        ),
        search.aggregate_period_query_pages(read_recent("organic_search"), bounds),
        funnel.event_totals(read_recent("funnel_events"), dated_funnels, bounds),
    )
    return _Rollups(weeks, *aggregates)


def _build_metric_sections(
    rollups: _Rollups, mart: DataFrame, run_date: date, rules: Rules
) -> tuple[DataFrame, list[SectionEntries]]:
    """Build the report header and the week-over-week metric sections."""
    weeks, channels, ad_days, searches, events = rollups
    sales = weeks.recent("store_daily")
    bounds = weeks.bounds
    period_metrics = materialize(
        metrics.compare_periods_from_rollups(sales, channels, ad_days, searches, bounds)
    )

    def build_header() -> DataFrame:
        stores = project(weeks.feeds["stores"], "store_id", "store_name", "currency")
        return project(
            join_on_store(period_metrics, stores),
            *stores.columns,
            f"{day(run_date)} AS run_date",
            *periods.PERIOD_DATE_COLUMNS,
            summary_lines=decisions.kpi_lines_sql(),
            current_week=record({name: name for name in metrics.METRICS}),
            previous_week=record(
                {name: f"previous_{name}" for name in metrics.METRICS}
            ),
        )

    header, *sections = run_concurrently(
        period_metrics.sparkSession,
        build_header,
        lambda: SectionEntries.written(
            operator_conclusions=comparison.operator_conclusions(period_metrics, rules),
            anomaly_alerts=comparison.anomaly_alerts(period_metrics, rules),
            revenue_bridge=comparison.revenue_bridge(period_metrics),
        ),
        lambda: SectionEntries.written(
            headline_kpis=comparison.headline_kpis(period_metrics),
            kpi_comparison=comparison.kpi_comparison(period_metrics, rules),
        ),
        lambda: SectionEntries.written(
            funnel_health=funnel.funnel_health(period_metrics, events, mart),
            data_health=comparison.data_health(period_metrics, events, rules),
        ),
    )
    return header, sections


def _build_recommendation_sections(
    rollups: _Rollups, site: SectionEntries, rules: Rules
) -> tuple[DataFrame, list[SectionEntries]]:
    """Build the recommended tasks and the supporting ad, search and traffic sections."""
    weeks, channels, ad_days, searches, events = rollups

    def build_ad_sections() -> SectionEntries:
        ad_groups = ads.aggregate_ads(
            ad_days.filter("is_current"), ads.AD_GROUP_NAME_COLUMNS
        )
        return SectionEntries.written(
            daily_ad_spend=ads.daily_ad_spend(ad_days),
            weekly_top_ad_groups=ads.get_top_ad_groups(ad_groups, rules),
            budget_actions=ads.budget_actions(ad_groups, rules),
        )

    def build_search_sections() -> SectionEntries:
        queries = search.with_weekly_rates(searches.filter("is_current"))
        return SectionEntries.written(
            seo_intent_clusters=search.aggregate_by_intent(
                queries, weeks.feeds["stores"]
            ),
            weekly_low_ctr_queries=search.low_ctr_queries(queries, rules),
            weekly_rank_opportunities=search.top_ranking_opportunities(queries, rules),
        )

    def build_traffic_sections() -> SectionEntries:
        return SectionEntries.written(
            channel_change=traffic.channel_change(channels, rules),
            source_coverage=periods.source_coverage(weeks.bits),
        )

    ad_sections, search_sections, traffic_sections = run_concurrently(
        events.sparkSession,
        build_ad_sections,
        build_search_sections,
        build_traffic_sections,
    )
    tasks = decisions.plan_tasks(
        weeks.bounds,
        ad_sections.section("budget_actions"),
        site.section("page_actions"),
        search_sections.section("seo_intent_clusters"),
        events,
    )
    return tasks, [ad_sections, search_sections, traffic_sections]


def _build_report_index(reports: DataFrame) -> DataFrame:
    def index_entries_sql(
        section: str, label_field: str, value_field: str | None
    ) -> str:
        fields = {
            "section": quote(section),
            "ord": "entry.ord",
            "item": f"string(entry.{label_field})",
            "figure": f"double({f'entry.{value_field}' if value_field else 'NULL'})",
        }
        return f"transform({section}, entry -> {record(fields)})"

    section_arrays = ", ".join(
        index_entries_sql(section, *fields) for section, fields in _INDEX_FIELDS.items()
    )
    return project(
        reports, "store_id", "current_end", f"inline(concat({section_arrays}))"
    )
