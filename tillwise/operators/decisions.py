"""Prioritized tasks and a four-line executive summary, derived from the weekly findings."""

from pyspark.sql import DataFrame

from tillwise.functions import display
from tillwise.functions.numbers import ratio_or_null
from tillwise.functions.sql import format_template, quote, record
from tillwise.operators.comparison import metric_delta_sql
from tillwise.operators.relational import (
    STORE_KEY,
    join_on_store,
    explode_numbered_rows,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.reports.wording import task_description_expr

_BUDGET_REVIEW_DAYS = 3
_LOWER_IS_BETTER = ("cpa", "position")
_COMPLETION_CRITERIA = {
    "ads": f"The budget action is taken, and has been reviewed after {_BUDGET_REVIEW_DAYS} days.",
    "site": "The changes to the page are live.",
    "seo": "The content for these searches is updated.",
    "data": "The weekly report shows the whole funnel.",
}
_FALLBACK_TASK = "find_biggest_lever"


def plan_tasks(
    periods: DataFrame,
    budget_actions: DataFrame,
    page_actions: DataFrame,
    intent_clusters: DataFrame,
    dated_funnels: DataFrame,
) -> DataFrame:
    """Return at most one task each for the ads, site, SEO and data teams, in priority order.

    Each task has its target ``metrics`` with their baseline values, and completion criteria.
    """
    cpa = ratio_or_null("cost", "conversions")
    ads_finding = _finding_struct_sql(
        "action", "campaign_name", "ad_group_name", cpa=cpa, roas="roas"
    )
    site_finding = _finding_struct_sql(
        "action",
        "landing_page_url",
        add_to_cart_rate="add_to_cart_rate",
        orders="orders",
    )
    seo_finding = _finding_struct_sql(
        "action", "intent", ctr="ctr", position="position"
    )
    data_finding = _finding_struct_sql("'add_funnel_dates'", dated_funnel="NULL")
    # Reducing wasted spend takes priority over all other budget actions.
    urgency = "struct(action <> 'reduce' AS can_wait, ord)"
    candidates = union_by_name(
        project(periods, "store_id", reported="true"),
        project(budget_actions, "store_id", ads=ads_finding, urgency=urgency),
        project(page_actions.filter("ord = 1"), "store_id", site=site_finding),
        project(intent_clusters.filter("ord = 1"), "store_id", seo=seo_finding),
        project(dated_funnels, "store_id", dated="true"),
    )
    findings = aggregate_by(
        candidates,
        STORE_KEY,
        reported="any(reported)",
        ads="min_by(ads, urgency)",
        site="max(site)",
        seo="max(seo)",
        data=f"if(any(dated), NULL, {data_finding})",
    )
    tasks = [
        {
            "when": f"{owner} IS NOT NULL",
            "priority": quote(priority),
            "owner": quote(owner),
            **{
                field: f"{owner}.{field}"
                for field in ("task", "target", "detail", "metrics")
            },
            "review_after_days": str(_BUDGET_REVIEW_DAYS) if owner == "ads" else "NULL",
            "done_when": quote(_COMPLETION_CRITERIA[owner]),
        }
        for priority, owner in (
            ("P0", "ads"),
            ("P1", "site"),
            ("P2", "seo"),
            ("P2", "data"),
        )
    ]
    return explode_numbered_rows(findings.filter("reported"), STORE_KEY, tasks)


def next_actions(tasks: DataFrame) -> DataFrame:
    """Drop the target metrics, review period and completion criteria from ``plan_tasks`` output."""
    return tasks.drop("metrics", "review_after_days", "done_when")


def explode_task_targets(tasks: DataFrame) -> DataFrame:
    """Explode the output of ``plan_tasks`` into one row per task and target metric."""
    task_columns = ("store_id", "ord", "owner", "task", "target", "detail")
    return project(
        tasks, *task_columns, "inline(metrics)", "review_after_days", "done_when"
    )


def build_executive_summary(
    period_metrics: DataFrame, tasks: DataFrame, stores: DataFrame
) -> DataFrame:
    """Summarize each store's sales, ads, search and first task, as metrics and four sentences."""
    first_tasks = project(tasks.filter("ord = 1"), "store_id", "task", "target")
    return project(
        join_on_store(
            period_metrics, first_tasks, project(stores, "store_id", "currency")
        ),
        "store_id",
        *_metric_and_delta_exprs("revenue"),
        "orders",
        *_metric_and_delta_exprs("conversion_rate"),
        "ad_spend",
        *_metric_and_delta_exprs("roas"),
        "ad_value",
        "seo_impressions",
        "seo_clicks",
        *_metric_and_delta_exprs("seo_ctr"),
        first_task=f"coalesce(task, {quote(_FALLBACK_TASK)})",
        first_target="target",
        summary_lines=f"array_append({kpi_lines_sql()}, {task_line_sql('task', 'target')})",
    )


def kpi_lines_sql() -> str:
    """Return SQL for the array of sales, ads and search sentences.

    Requires the ``compare_periods`` output columns and ``currency``.
    """
    lines = (
        format_template(
            "Revenue was {} ({}) from {} orders, at a conversion rate of {} ({}).",
            display.money("revenue", "currency"),
            display.format_percent_change(metric_delta_sql("revenue"), "revenue"),
            display.count("orders"),
            display.percent("conversion_rate"),
            display.format_point_change(metric_delta_sql("conversion_rate")),
        ),
        format_template(
            "Ads cost {} and reported a value of {}, a ROAS of {} ({}).",
            display.money("ad_spend", "currency"),
            display.money("ad_value", "currency"),
            display.format_fixed("roas"),
            display.format_percent_change(metric_delta_sql("roas"), "roas"),
        ),
        format_template(
            "Organic search had {} impressions and {} clicks, a click rate of {} ({}).",
            display.count("seo_impressions"),
            display.count("seo_clicks"),
            display.percent("seo_ctr"),
            display.format_point_change(metric_delta_sql("seo_ctr")),
        ),
    )
    return f"array({', '.join(lines)})"


def task_line_sql(task: str, target: str) -> str:
    """Return SQL for the sentence describing the first task. Its code and target may be null."""
    description = task_description_expr(f"coalesce({task}, {quote(_FALLBACK_TASK)})")
    return format_template(
        "The first task is to {}{}.", description, f"coalesce(': ' || {target}, '')"
    )


def _finding_struct_sql(
    task: str, target: str = "NULL", detail: str = "NULL", /, **baselines: str
) -> str:
    metric_structs = (
        record(
            {
                "metric": quote(metric),
                "baseline": f"double({value})",
                "direction": quote("down" if metric in _LOWER_IS_BETTER else "up"),
            }
        )
        for metric, value in baselines.items()
    )
    task_fields = {
        "task": task,
        "target": f"string({target})",
        "detail": f"string({detail})",
    }
    return record({**task_fields, "metrics": f"array({', '.join(metric_structs)})"})


def _metric_and_delta_exprs(metric: str) -> tuple[str, str]:
    return metric, f"{metric_delta_sql(metric)} AS {metric}_delta"
