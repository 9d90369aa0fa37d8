"""Reconcile generated weekly reports against the source feeds before delivery.

File contents are untrusted: unparseable values become null and fail only their own checks.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillwise.functions.dates import iso_date
from tillwise.functions.daysets import mask_days_after
from tillwise.functions.numbers import parse_double
from tillwise.functions.sql import day, format_template, quote, quote_all
from tillwise.operators.pages import FUNNEL_EVENTS
from tillwise.operators.periods import PERIOD_DATE_COLUMNS
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    with_columns_no_pushdown,
    explode_numbered_rows,
    project,
    aggregate_by,
)
from tillwise.reports.markup import load_files
from tillwise.reports.wording import get_display_name
from tillwise.sources.payloads import parse_json
from tillwise.sources.schemas import CORE_FEEDS

FILE_FORMATS = ("json", "md", "html")

_AUDITED_METRICS = ("revenue", "orders", "ad_spend", "site_roi", "seo_clicks")
_PERCENT_METRICS = ("conversion_rate", "seo_ctr")
_TOLERANCE = f"if(check_name IN ({quote_all(_PERCENT_METRICS)}), 0.01D, 0.000001D)"
_REPORT_SCHEMA = f"""{", ".join(f"{name} string" for name in PERIOD_DATE_COLUMNS)},
    current_week struct<{", ".join(f"{name} string" for name in _AUDITED_METRICS)}>,
    funnel_health array<struct<stage string, current_value string>>"""
# Matches the Markdown tables whose rows start with a metric name and its current-week value.
_METRIC_TABLE_PATTERN = quote(
    r"(?m)^## (?:Headlines|Alerts|Core figures)\s+((?:\|.*\R)*+)"
)


def read_reported_values(stores: DataFrame, report_dir: str) -> DataFrame:
    """Extract the reported values from each store's three weekly report files in ``report_dir``.

    Files are opened by path on the executors, so only the extracted values are shuffled.
    """
    num_partitions = int(stores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    formats_expr = f"explode(array({quote_all(FILE_FORMATS)}))"
    expected_files = project(
        stores.repartition(num_partitions, *STORE_KEY),
        "store_id",
        file_format=formats_expr,
    )
    files = load_files(
        with_columns(
            expected_files,
            file_name=format_template("{}/weekly.{}", *expected_files.columns),
        ),
        report_dir,
    )
    document_expr = parse_json(
        "if(file_format = 'json', content, NULL)", _REPORT_SCHEMA
    )
    tables_expr = f"regexp_extract_all(if(file_format = 'md', content, NULL), {_METRIC_TABLE_PATTERN})"
    parsed_files = with_columns_no_pushdown(
        files, parsed=document_expr, tables=f"array_join({tables_expr}, '')"
    )

    def stage_value_sql(stage: str) -> str:
        return f"get(filter(report.funnel_health, it -> it.stage = '{stage}'), 0).current_value"

    def percentages_sql(metric: str) -> str:
        row_pattern = quote(rf"(?m)^\| {get_display_name(metric)} \| (.*?) \|")
        number_expr = parse_double("regexp_extract(cell, '^(.*)%$')")
        return f"transform(regexp_extract_all(tables, {row_pattern}), cell -> {number_expr})"

    value_exprs = {
        **{name: iso_date(f"report.{name}") for name in PERIOD_DATE_COLUMNS},
        **{
            name: parse_double(f"report.current_week.{name}")
            for name in _AUDITED_METRICS
        },
        **{name: parse_double(stage_value_sql(name)) for name in FUNNEL_EVENTS},
        **{name: percentages_sql(name) for name in _PERCENT_METRICS},
    }
    return aggregate_by(
        with_columns(parsed_files, report="if(parsed.corrupt IS NULL, parsed, NULL)"),
        STORE_KEY,
        documents="count_if(content <> '')",
        **{name: f"max({expr})" for name, expr in value_exprs.items()},
    )


def audit_reports(
    reported: DataFrame,
    period_metrics: DataFrame,
    events: DataFrame,
    coverage_bitmaps: DataFrame,
    last_day: date,
) -> DataFrame:
    """Run eleven reconciliation checks for each store in ``period_metrics``.

    ``period_metrics`` holds the expected metrics computed from the feeds, ``events`` the output of
    ``funnel.event_totals``, and ``coverage_bitmaps`` the feeds' date coverage. A percentage can
    appear up to three times on a page; the occurrence with the largest error is checked.
    """
    stores = join_on_store(
        period_metrics,
        events,
        project(reported, "store_id", said="struct(*)"),
        _count_complete_days(reported, coverage_bitmaps, last_day),
    )

    def max_error_value_sql(metric: str) -> str:
        error_expr = f"nvl(abs(shown - 100 * {metric}), double('inf')) AS error"
        return f"array_max(transform(said.{metric}, shown -> struct({error_expr}, shown AS it))).it"

    checks = {
        "documents": ("said.documents", len(FILE_FORMATS)),
        "aligned_days": ("complete_days", "datediff(current_end, previous_start) + 1"),
        **{
            name: (f"said.{name}", name) for name in (*_AUDITED_METRICS, *FUNNEL_EVENTS)
        },
        **{
            name: (max_error_value_sql(name), f"100 * {name}")
            for name in _PERCENT_METRICS
        },
    }
    check_rows = [
        {
            "check_name": quote(name),
            "reported": f"double({actual})",
            "expected": f"double({expected})",
        }
        for name, (actual, expected) in checks.items()
    ]
    check_results = with_columns(
        explode_numbered_rows(stores, STORE_KEY, check_rows).drop("ord"),
        passed=f"(abs(reported - expected) <= {_TOLERANCE}) IS TRUE",
    )
    return with_columns(
        check_results, store_passed="every(passed) OVER (PARTITION BY store_id)"
    )


def _count_complete_days(
    reported: DataFrame, coverage_bitmaps: DataFrame, last_day: date
) -> DataFrame:
    """Count the days in each report's two stated weeks that are covered by all core feeds."""

    def week_mask_sql(week: str) -> str:
        cutoffs = f"{week}_end", f"date_sub({week}_start, 1)"
        return "({} & ~{})".format(
            *(mask_days_after("block", "-1L", cutoff) for cutoff in cutoffs)
        )

    reported_periods = reported.select(*STORE_KEY, *PERIOD_DATE_COLUMNS).dropna()
    coverage_mask = mask_days_after(
        "block", f"({' & '.join(CORE_FEEDS)})", day(last_day)
    )
    day_count_expr = f"sum(bit_count({coverage_mask} & ({week_mask_sql('previous')} | {week_mask_sql('current')})))"
    return aggregate_by(
        coverage_bitmaps.join(reported_periods, STORE_KEY),
        STORE_KEY,
        complete_days=day_count_expr,
    )
