"""Period-over-period report sections.

All are derived from the output of ``metrics.compare_periods``, which has one row per store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.functions.changes import point_change, relative_change, tone
from tillwise.functions.display import format_change, metric_text
from tillwise.functions.numbers import cast_to_total, snap_to_zero, ratio
from tillwise.functions.sql import first_matching_label, quote, quote_all, case_by_value
from tillwise.operators.metrics import REVENUE_EFFECTS, MIN_AMOUNT
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    with_columns,
    explode_numbered_rows,
    project,
    aggregate_by,
)
from tillwise.operators.skew import exact_median, lookup, with_running_totals
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.scratch import materialize

KPIS = (
    "revenue",
    "orders",
    "sessions",
    "conversion_rate",
    "aov",
    "ad_spend",
    "roas",
    "cpa",
    "seo_impressions",
    "seo_clicks",
    "seo_ctr",
)
HEADLINE_METRICS = ("revenue", "orders", "conversion_rate", "site_roi", "roas")
GROWTH_METRICS = (*KPIS[:7], "seo_clicks")
ALERT_METRICS = ("revenue", "aov", "ad_spend", "seo_ctr")
BENCHMARK_METRICS = ("conversion_rate", "site_roi", "roas", "seo_ctr")

# Rates that are compared in percentage points.
_PERCENTAGE_POINT_METRICS = ("conversion_rate", "seo_ctr")
_CHANGE_COLUMNS = ("metric", "current_value", "previous_value", "delta")


def metric_delta_sql(metric: str) -> str:
    """Return SQL for a metric's change: in percentage points for rates, otherwise relative."""
    change_fn = point_change if metric in _PERCENTAGE_POINT_METRICS else relative_change
    return change_fn(metric, f"previous_{metric}")


def compute_metric_changes(
    period_metrics: DataFrame, metrics: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per store and metric with both values, ``delta``, ``kind`` and ``tone``."""
    changes = explode_numbered_rows(
        period_metrics,
        ["store_id", "current_end"],
        [
            {"metric": quote(metric), **_period_value_exprs(metric)}
            for metric in metrics
        ],
    )
    is_point_metric = f"metric IN ({quote_all(_PERCENTAGE_POINT_METRICS)})"
    value_columns = ("current_value", "previous_value")
    delta = f"if({is_point_metric}, {point_change(*value_columns)}, {relative_change(*value_columns)})"
    changes = with_columns(changes, delta=delta)
    kind_conditions = {
        "points": is_point_metric,
        "no_conversions": "current_value IS NULL",
        "from_zero": "delta IS NULL",
    }
    return with_columns(
        changes,
        kind=first_matching_label(kind_conditions, "relative"),
        tone=f"if(current_value IS NULL, 'flat', {tone('delta', rules.flat_band)})",
    )


def kpi_comparison(
    period_metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the eleven core KPIs with their period-over-period changes."""
    changes = compute_metric_changes(period_metrics, KPIS, rules)
    return project(changes, "store_id", "ord", *_CHANGE_COLUMNS, "kind", "tone")


def headline_kpis(period_metrics: DataFrame) -> DataFrame:
    """Return the five KPIs shown as cards at the top of the report."""
    return project(
        compute_metric_changes(period_metrics, HEADLINE_METRICS),
        "store_id",
        "ord",
        *_CHANGE_COLUMNS,
        "kind",
    )


def build_growth_comparison(period_metrics: DataFrame) -> DataFrame:
    """Return changes in the growth metrics, which apply to periods of any length."""
    return project(
        compute_metric_changes(period_metrics, GROWTH_METRICS),
        "store_id",
        "current_end",
        *_CHANGE_COLUMNS,
    )


def format_kpis(changes: DataFrame) -> DataFrame:
    """Format the output of ``kpi_comparison`` or ``headline_kpis`` for display."""
    return project(
        changes,
        "store_id",
        "ord",
        "metric",
        current_text=metric_text("metric", "current_value"),
        previous_text=metric_text("metric", "previous_value"),
        delta_text=format_change("kind", "delta", "current_value"),
    )


def revenue_bridge(period_metrics: DataFrame) -> DataFrame:
    """Build the waterfall from previous to current revenue. The first five steps sum to the last."""
    steps = {
        "previous_revenue": "double(previous_revenue)",
        **{effect: effect for effect in REVENUE_EFFECTS},
        # When a period has sessions and orders, its factors multiply exactly to its revenue. The
        # residual can thus be computed directly, avoiding rounding error even for large stores.
        "residual": f"double({_unexplained_revenue_sql('')} - {_unexplained_revenue_sql('previous_')})",
        "current_revenue": "double(revenue)",
    }
    bridge = explode_numbered_rows(
        with_columns(period_metrics, **REVENUE_EFFECTS),
        STORE_KEY,
        [{"driver": quote(step), "amount": amount} for step, amount in steps.items()],
    )
    return with_columns(bridge, amount=snap_to_zero("amount", MIN_AMOUNT))


def operator_conclusions(
    period_metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a status for the overall business, traffic, average order value and ads."""
    finding_conditions = {
        "traffic_not_converting": "revenue < previous_revenue AND sessions >= previous_sessions",
        "growth_with_higher_spend": "revenue >= previous_revenue AND ad_spend > previous_ad_spend",
    }
    ads_status_conditions = {
        "pressured": "ad_spend > previous_ad_spend AND orders <= previous_orders"
    }
    return explode_numbered_rows(
        period_metrics,
        STORE_KEY,
        [
            {
                "area": "'business'",
                "status": _status("revenue", rules),
                "finding": first_matching_label(finding_conditions, "review_trend"),
                **_period_value_exprs("revenue"),
            },
            {
                "area": "'traffic'",
                "status": _status("sessions", rules),
                **_period_value_exprs("sessions"),
            },
            {
                "area": "'aov'",
                "status": _status("aov", rules),
                **_period_value_exprs("aov"),
            },
            {
                "area": "'ads'",
                "status": first_matching_label(ads_status_conditions, "watch"),
                **_period_value_exprs("ad_spend"),
            },
        ],
    )


def anomaly_alerts(
    period_metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monitored metrics whose change falls outside ``rules.flat_band``.

    This is a threshold rule, not a statistical test.
    """
    statuses = {f"{metric}_status": _status(metric, rules) for metric in ALERT_METRICS}
    alerts = [
        {
            "when": f"{metric}_status <> 'flat'",
            "metric": quote(metric),
            "status": f"{metric}_status",
            **_period_value_exprs(metric),
            "delta": metric_delta_sql(metric),
        }
        for metric in ALERT_METRICS
    ]
    return explode_numbered_rows(
        with_columns(period_metrics, **statuses), STORE_KEY, alerts
    )


def data_health(
    period_metrics: DataFrame, dated_funnels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the data quality checks that indicate how reliable each store's report is."""
    store_metrics = join_on_store(
        period_metrics, project(dated_funnels, "store_id", funnel_status="'pass'")
    )
    ad_value_gap = "ad_value - revenue"
    checks = [
        {
            "check_name": "'coverage'",
            "status": "'pass'",
            "figure": "NULL",
            "last_search_date": "last_search_date",
        },
        {
            "check_name": "'store_orders'",
            "status": "if(orders >= 0, 'pass', 'abnormal')",
            "figure": cast_to_total("orders"),
        },
        {
            "check_name": "'dated_funnel'",
            "status": "coalesce(funnel_status, 'needs_fix')",
        },
        {
            "check_name": "'ad_value_gap'",
            "status": f"if(abs({ad_value_gap}) > {rules.revenue_tolerance}, 'watch', 'pass')",
            "figure": cast_to_total(ad_value_gap),
        },
    ]
    return explode_numbered_rows(store_metrics, STORE_KEY, checks)


def compute_portfolio_benchmarks(period_metrics: DataFrame) -> DataFrame:
    """Rank each store against all stores on the currency-independent rate metrics."""
    row_exprs = [
        {"metric": quote(metric), "store_value": metric} for metric in BENCHMARK_METRICS
    ]
    # Round so that rates differing only by floating-point error rank as ties.
    rounded_value = "round(store_value, 10)"
    metric_values = materialize(
        with_columns(
            explode_numbered_rows(period_metrics, STORE_KEY, row_exprs),
            level=rounded_value,
        )
    )
    tie_counts = aggregate_by(metric_values, ["metric", "level"], tied="count(*)")
    cumulative_counts = with_running_totals(
        tie_counts, ["metric"], ["level"], stores="tied"
    )
    ranked = lookup(
        metric_values,
        cumulative_counts,
        ["metric", "level"],
        spread_by=STORE_KEY,
        salts=2,
    )
    medians = exact_median(
        metric_values, ["metric"], "store_value", spread_by=STORE_KEY
    )
    return project(
        # Safe to broadcast: there is only one median per benchmark metric.
        ranked.join(medians.hint("broadcast"), "metric"),
        "store_id",
        "metric",
        "store_value",
        median_value="median",
        store_count="total_stores",
        store_rank="total_stores - stores + 1",
        percentile=ratio("stores - tied", "total_stores - 1"),
    )


def _period_value_exprs(metric: str) -> dict[str, str]:
    def value_sql(prefix: str) -> str:
        if metric == "cpa":
            return f"if({prefix}ad_conversions = 0, NULL, {prefix}cpa)"
        return f"double({prefix}{metric})"

    return {"current_value": value_sql(""), "previous_value": value_sql("previous_")}


def _status(metric: str, rules: Rules) -> str:
    """Return SQL that classifies a metric's change. Higher is better, except for ad spend."""
    better, worse = ("down", "up") if metric == "ad_spend" else ("up", "down")
    direction = tone(metric_delta_sql(metric), rules.flat_band)
    return case_by_value(
        direction, {better: "'improved'", worse: "'pressured'"}, "'flat'"
    )


def _unexplained_revenue_sql(prefix: str) -> str:
    return f"if({prefix}sessions = 0 OR {prefix}orders = 0, {prefix}revenue, 0)"
