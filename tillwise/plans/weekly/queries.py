"""Standalone queries for each section of the weekly report.

A store's aligned weeks are the latest 14 consecutive days before the run date that are covered by
all core feeds. Unless noted otherwise, stores without aligned weeks are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import last_complete_day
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
from tillwise.plans.weekly.weeks import ReportingPeriods
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds


def source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return each core feed's date coverage for every store present in any core feed."""
    return periods.source_coverage(periods.build_coverage_bitmaps(Feeds(spark, source)))


def aligned_period(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the start and end dates of each store's current and previous weeks."""
    coverage_bitmaps = periods.build_coverage_bitmaps(Feeds(spark, source))
    return periods.find_aligned_periods(coverage_bitmaps, last_complete_day(run_date))


def coverage_gaps(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the missing feeds and dates for each store without aligned weeks."""
    coverage_bitmaps = periods.build_coverage_bitmaps(Feeds(spark, source))
    return periods.coverage_gaps(
        coverage_bitmaps, last_complete_day(run_date), rules=rules
    )


def period_summary(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the sixteen business metrics for the current and previous weeks."""
    return metrics.build_period_summary(
        ReportingPeriods.of(spark, source, run_date).compared
    )


def kpi_comparison(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the eleven core KPIs with their week-over-week change and direction."""
    return comparison.kpi_comparison(
        ReportingPeriods.of(spark, source, run_date).compared, rules
    )


def kpi_display(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Format the eleven core KPIs as currency, counts, percentages and signed changes."""
    return comparison.format_kpis(kpi_comparison(spark, source, run_date))


def headline_kpis(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the five headline KPIs, including store revenue over ad spend, with their changes."""
    return comparison.headline_kpis(
        ReportingPeriods.of(spark, source, run_date).compared
    )


def revenue_bridge(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Decompose the revenue change into traffic, conversion rate and order value effects."""
    return comparison.revenue_bridge(
        ReportingPeriods.of(spark, source, run_date).compared
    )


def operator_conclusions(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a weekly status for the overall business, traffic, order value and ads."""
    return comparison.operator_conclusions(
        ReportingPeriods.of(spark, source, run_date).compared, rules
    )


def anomaly_alerts(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag anomalous changes in revenue, order value, ad spend and search CTR."""
    return comparison.anomaly_alerts(
        ReportingPeriods.of(spark, source, run_date).compared, rules
    )


def data_health(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the four data quality checks on each report's source data."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    return comparison.data_health(weeks.compared, weeks.dated_funnels, rules)


def funnel_event_totals(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return both weeks' cart and checkout totals for stores with dated funnel events."""
    return ReportingPeriods.of(spark, source, run_date).event_totals


def funnel_health(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Compare the session-to-order funnel week over week, including ad click efficiency."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    landing_pages = funnel.get_undated_landing_pages(weeks.feeds, weeks.dated_funnels)
    return funnel.funnel_health(weeks.compared, weeks.event_totals, landing_pages)


def channel_change(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top traffic channels with their week-over-week change in sessions."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    channels = traffic.channel_sessions_by_period(
        weeks.recent("channel_traffic"), weeks.bounds
    )
    return traffic.channel_change(channels, rules)


def daily_ad_spend(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return daily ad spend for the current week."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    return ads.daily_ad_spend(
        ads.aggregate_period_ad_days(weeks.current("ad_group_days"), weeks.bounds)
    )


def weekly_top_ad_groups(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the current week's top ad groups by spend, with their ROAS and CPA."""
    return ads.get_top_ad_groups(
        ReportingPeriods.of(spark, source, run_date).ad_groups, rules
    )


def budget_actions(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend a budget action (increase, reduce or observe) for the top ad groups by spend."""
    return ads.budget_actions(
        ReportingPeriods.of(spark, source, run_date).ad_groups, rules
    )


def weekly_search_rollup(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the current week's search volume, CTR and position by query and page."""
    return ReportingPeriods.of(spark, source, run_date).query_pages.drop(
        "position_sum", "position_count"
    )


def weekly_low_ctr_queries(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the current week's low-CTR queries with the most impressions."""
    return search.low_ctr_queries(
        ReportingPeriods.of(spark, source, run_date).query_pages, rules
    )


def weekly_rank_opportunities(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the current week's highest-impression queries ranking just below the top results."""
    return search.top_ranking_opportunities(
        ReportingPeriods.of(spark, source, run_date).query_pages, rules
    )


def seo_intent_clusters(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Aggregate the current week's organic search by intent and recommend an action for each."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    return search.aggregate_by_intent(weeks.query_pages, weeks.feeds["stores"])


def weak_landing_pages(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the costliest high-traffic, low-cart pages. Undated, so needs no aligned weeks."""
    mart = pages.build_landing_mart(Feeds(spark, source), rules)
    return pages.weak_pages(mart, rules.weekly_rows, rules)


def page_actions(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend fixes for the lowest-converting pages. Undated, so needs no aligned weeks."""
    feeds = Feeds(spark, source)
    return pages.page_actions(
        pages.build_landing_mart(feeds, rules), feeds["stores"], rules
    )


def next_actions(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return up to four prioritised tasks for the coming week, each with an owner."""
    return decisions.next_actions(
        _plan_tasks(ReportingPeriods.of(spark, source, run_date), rules)
    )


def task_targets(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each task's target metrics, their current values and its completion criteria."""
    return decisions.explode_task_targets(
        _plan_tasks(ReportingPeriods.of(spark, source, run_date), rules)
    )


def executive_summary(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise the week in four sentences: sales, ads, search and the top-priority task."""
    weeks = ReportingPeriods.of(spark, source, run_date)
    return decisions.build_executive_summary(
        weeks.compared, _plan_tasks(weeks, rules), weeks.feeds["stores"]
    )


def _plan_tasks(weeks: ReportingPeriods, rules: Rules) -> DataFrame:
    feeds = weeks.feeds
    return decisions.plan_tasks(
        weeks.bounds,
        ads.budget_actions(weeks.ad_groups, rules),
        pages.page_actions(
            pages.build_landing_mart(feeds, rules), feeds["stores"], rules
        ),
        search.aggregate_by_intent(weeks.query_pages, feeds["stores"]),
        weeks.dated_funnels,
    )
