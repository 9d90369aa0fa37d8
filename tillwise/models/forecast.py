"""Forecast daily revenue one week ahead as each store's recent level times its weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from tillwise.functions.numbers import ratio, total
from tillwise.functions.sql import day
from tillwise.operators.periods import DAYS_PER_WEEK
from tillwise.operators.relational import (
    STORE_DAY_KEY,
    with_columns,
    project,
    aggregate_by,
)

_MIN_HISTORY_DAYS = 14
_HALF_LIFE_DAYS = 14
# Each store's weekday factors are shrunk toward the all-store average, weighted as this many days.
_PRIOR_DAYS = 30


def forecast_revenue(sales_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Forecast revenue for the seven days after ``cutoff_date`` for each store with enough history.

    ``actual`` and ``last_week`` are included for comparison with ``forecast``. Days without rows
    are treated as missing rather than zero.
    """
    dated_sales_df = sales_df.filter("report_date IS NOT NULL")
    daily_revenue_df = aggregate_by(
        dated_sales_df, STORE_DAY_KEY, revenue=total("total_sales")
    )
    # Each store now has only one row per day, so it is safe to partition by store.
    day_offsets_df = with_columns(
        daily_revenue_df.repartition("store_id"),
        age=f"datediff({day(cutoff_date)}, report_date)",
        step=f"pmod(datediff(report_date, {day(cutoff_date)}) - 1, {DAYS_PER_WEEK})",
    )
    history_df = with_columns(
        day_offsets_df, known="if(age >= 0, double(revenue), NULL)"
    )
    avg_revenue_expr = "avg(known) OVER (PARTITION BY store_id)"
    min_age_expr = "min(if(age >= 0, age, NULL)) OVER (PARTITION BY store_id)"
    weighted_df = with_columns(
        history_df,
        relative=f"if(age >= 0 AND {avg_revenue_expr} > 0, least(greatest(known / {avg_revenue_expr}, 0), {DAYS_PER_WEEK}), NULL)",
        weight=f"if(age >= 0, pow(0.5, (age - {min_age_expr}) / {_HALF_LIFE_DAYS}), NULL)",
    )
    pooled_factors = project(
        weighted_df,
        _per_weekday_array_sql("coalesce(avg(relative) FILTER (WHERE {}), 1D)"),
    ).scalar()
    store_stats_df = aggregate_by(
        weighted_df,
        ["store_id"],
        known_days="count(known)",
        recent_revenue="sum(known * weight)",
        weights=_per_weekday_array_sql(total("weight", "{}")),
        relative_sums=_per_weekday_array_sql(total("relative", "{}")),
        relative_counts=_per_weekday_array_sql("count(relative) FILTER (WHERE {})"),
        actuals=_per_weekday_array_sql(
            f"max(revenue) FILTER (WHERE {{}} AND age BETWEEN -{DAYS_PER_WEEK} AND -1)"
        ),
        last_weeks=_per_weekday_array_sql(
            f"max(revenue) FILTER (WHERE {{}} AND age BETWEEN 0 AND {DAYS_PER_WEEK - 1})"
        ),
    )
    horizon_df = with_columns(
        store_stats_df.filter(f"known_days >= {_MIN_HISTORY_DAYS}").withColumn(
            "pooled", pooled_factors
        ),
        step=f"explode(sequence(0, {DAYS_PER_WEEK - 1}))",
    )
    seasonal_factor_expr = ratio(
        f"relative_sums[step] + {_PRIOR_DAYS} * pooled[step]",
        f"relative_counts[step] + {_PRIOR_DAYS}",
    )
    level_expr = ratio(
        "recent_revenue", "sum(factor * weights[step]) OVER (PARTITION BY store_id)"
    )
    return project(
        with_columns(horizon_df, factor=seasonal_factor_expr),
        "store_id",
        report_date=f"date_add({day(cutoff_date)}, step + 1)",
        actual="actuals[step]",
        last_week="last_weeks[step]",
        forecast=f"greatest({level_expr} * factor, 0D)",
    )


def _per_weekday_array_sql(agg_template: str) -> str:
    """Build a SQL array with one aggregate per weekday, replacing ``{}`` with the weekday predicate."""
    return f"array({', '.join(agg_template.format(f'step = {step}') for step in range(DAYS_PER_WEEK))})"
