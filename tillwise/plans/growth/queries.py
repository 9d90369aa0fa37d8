"""Analytical queries on sales, ads and pages that supplement the standard reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import last_complete_day, lookback_range
from tillwise.models import forecast
from tillwise.operators import ads, comparison, estimates, metrics, pages, sales
from tillwise.plans.feeds.jobs import LOOKBACK_DAYS
from tillwise.plans.weekly.weeks import ReportingPeriods
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds


def daily_growth_metrics(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute daily and seven-day sales, traffic, ad and search metrics for the lookback window."""
    return metrics.compute_daily_growth(
        Feeds(spark, source), *lookback_range(run_date, lookback_days)
    )


def weekly_history_backfill(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Backfill the weekly comparison and revenue effects for every eligible past report date."""
    return metrics.build_period_history(
        Feeds(spark, source), last_complete_day(run_date)
    )


def custom_period_comparison(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    period_days: int = 28,
) -> DataFrame:
    """Compute growth between the latest two adjacent, fully covered periods of a given length."""
    return comparison.build_growth_comparison(
        ReportingPeriods.of(spark, source, run_date, period_days).compared
    )


def portfolio_benchmarks(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Rank each store's current-week rates against all stores."""
    return comparison.compute_portfolio_benchmarks(
        ReportingPeriods.of(spark, source, run_date).compared
    )


def revenue_reconciliation(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile daily shop revenue against orders, analytics and ads, and flag mismatches."""
    return sales.reconcile_revenue(Feeds(spark, source), rules)


def order_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute actual orders and revenue to their tagged source and referring host."""
    return sales.attribute_orders(Feeds(spark, source)["store_orders"])


def spend_response_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit each store's daily revenue against its ad spend, and report its average return."""
    feeds = Feeds(spark, source)
    return sales.fit_spend_response(
        sales.daily_site_roi(feeds["store_daily"], feeds["ad_group_days"])
    )


def campaign_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Rank each store's campaigns by spend, with their return and budget share."""
    return ads.compute_campaign_efficiency(Feeds(spark, source)["ad_group_days"])


def budget_reallocation(
    spark: SparkSession,
    source: str,
    run_date: date = EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reallocate next week's budget from non-converting to converting ad groups."""
    return ads.reallocate_budget(
        ReportingPeriods.of(spark, source, run_date).ad_groups, rules
    )


def low_purchase_pages(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find high-traffic landing pages converting below the store average, with missed orders."""
    return pages.find_low_purchase_pages(
        pages.build_landing_mart(Feeds(spark, source), rules), rules
    )


def page_cross_channel(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate organic clicks, sessions, ad spend and actual orders by page."""
    return pages.aggregate_cross_channel_pages(Feeds(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order value quantiles per store and overall, to show the spread the mean hides."""
    return estimates.estimate_order_value_quantiles(
        Feeds(spark, source)["store_orders"]
    )


def revenue_forecast(
    spark: SparkSession, source: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Backtest the revenue forecast against actuals for the seven days before the run date."""
    training_end_date = last_complete_day(run_date) - timedelta(weeks=1)
    return forecast.forecast_revenue(
        Feeds(spark, source)["store_daily"], training_end_date
    )
