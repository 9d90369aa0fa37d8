"""Jobs that render store reports to files for readers and front ends, and audit those files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.pages import build_landing_mart
from tillwise.operators.relational import union_by_name
from tillwise.plans.marts.jobs import read_marts, write_marts
from tillwise.plans.overview.jobs import (
    write_caveats,
    write_dashboards,
    write_diagnoses,
    load_or_build_marts,
)
from tillwise.plans.weekly.jobs import write_weekly_reports
from tillwise.plans.weekly.weeks import ReportingPeriods
from tillwise.reports import audit, layouts, manifests, markup
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds
from tillwise.sources.releases import Release, publishing
from tillwise.sources.scratch import run_concurrently, materialize
from tillwise.sources.storage import StoragePath

_LAYOUTS = {
    "weekly_reports": layouts.weekly_pages,
    "diagnoses": layouts.diagnosis_pages,
    "dashboards": layouts.dashboard_pages,
}


def render_store_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each store's weekly report, diagnosis and dashboard as Markdown and HTML files.

    Files are written to ``<store_id>/<report>.<md or html>`` in the ``pages`` directory. The
    underlying marts and JSON documents are also published. Returns one row per page, with its
    content.
    """
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        validate_page_folder(release)
        write_marts(release, feeds, rules=rules)
        marts = read_marts(release)
        landing_mart_df = marts["landing_page_performance"]

        def write_overviews() -> None:
            write_caveats(release, marts, feeds)
            run_concurrently(
                spark,
                partial(write_diagnoses, release, marts, feeds, run_date, rules),
                partial(write_dashboards, release, marts, feeds, run_date, rules),
            )

        write_weekly = partial(
            write_weekly_reports, release, feeds, landing_mart_df, run_date, rules
        )
        run_concurrently(spark, write_weekly, write_overviews)
        write_pages(release)
    return release.read("rendered_files")


def dashboard_manifest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    marts: str | None = None,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each store's dashboard as a manifest of data-bound cards, bar charts and tables.

    ``dashboard_manifests`` holds one JSON document per store for front ends, and ``pages`` holds
    the same dashboard as Markdown and HTML. Returns the written manifests' resolved widget entries.
    """
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        validate_page_folder(release)
        mart_tables = load_or_build_marts(feeds, marts, rules)
        write_caveats(release, mart_tables, feeds)
        write_dashboards(release, mart_tables, feeds, run_date, rules)
        manifests_df = manifests.dashboard_manifests(release.read("dashboards"))
        write_manifests = partial(
            release.write, "dashboard_manifests", manifests_df, "json"
        )
        run_concurrently(spark, write_manifests, partial(write_pages, release))
    return manifests.resolve_widget_entries(release.read("dashboard_manifests"))


def audit_weekly_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    reports: str | None = None,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each store's rendered weekly report with the feeds and publish ``failed_checks``.

    A report passes if all three files exist, its weeks have full data coverage, its metrics and
    funnel counts match the feeds, and its rates are formatted as percentages. A store whose
    funnel events have no dates therefore fails.

    ``reports`` is the output of a previous job that wrote pages, or a copy of its ``pages``
    directory, and is never modified. If omitted, the reports are first written to the output.
    """
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        if reports is None:
            validate_page_folder(release)
            write_weekly_reports(
                release, feeds, build_landing_mart(feeds, rules), run_date, rules
            )
            write_pages(release)
        report_release = Release(spark, reports) if reports else release
        pages_dir = (
            report_release.paths("pages")[0]
            if "pages" in report_release.tables
            else report_release.location
        )

        periods = ReportingPeriods.of(spark, source, run_date)
        reported_df = materialize(audit.read_reported_values(periods.bounds, pages_dir))
        expected = (
            periods.compared,
            periods.event_totals,
            periods.bits,
            periods.last_day,
        )
        release.write("report_audit", audit.audit_reports(reported_df, *expected))
        release.write(
            "failed_checks", release.read("report_audit").filter("NOT passed")
        )
    return release.read("report_audit")


def validate_page_folder(release: Release) -> None:
    """Fail fast if Spark tasks cannot write pages to the release location."""
    StoragePath(release.spark, release.location).for_tasks()


def write_pages(release: Release) -> None:
    """Render the release's JSON documents and write ``pages`` and ``rendered_files``.

    Weekly reports are delivered with their underlying data, so their JSON is saved next to the pages.
    """
    page_dfs = (
        layout_fn(release.read(name))
        for name, layout_fn in _LAYOUTS.items()
        if name in release.tables
    )
    files_df = markup.render(union_by_name(*page_dfs))
    if "weekly_reports" in release.tables:
        files_df = union_by_name(
            files_df, markup.as_json_files(release.read("weekly_reports"), "weekly")
        )
    saved_files_df = markup.save_files(files_df, release.reserve_folder("pages"))
    release.write("rendered_files", saved_files_df.filter("file_format <> 'json'"))
