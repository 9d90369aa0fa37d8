"""Cross-store summaries: approximate distinct counts and quantiles, and top keywords."""

from pyspark.sql import DataFrame

from tillwise.functions.dates import week_start
from tillwise.functions.numbers import ratio, total
from tillwise.operators.keywords import add_keyword
from tillwise.operators.relational import (
    to_agg_columns,
    with_columns,
    project,
    aggregate_by,
)

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_search_reach(search: DataFrame, log2_size: int = 13) -> DataFrame:
    """Estimate distinct queries and pages per store and week, per store, per week and overall.

    The input is scanned once to build theta sketches per store and week, which are unioned for the
    totals. Unlike Spark's HyperLogLog sketches, their estimates do not depend on row order. At the
    default size they are exact up to 8,192 values, with a standard error of 1.1% beyond that.
    """
    distinct_cols = {"query_count": "query", "page_count": "page"}
    # Hash the values first, because the sketch ignores empty strings.
    sketches = {
        name: f"theta_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {log2_size})"
        for name, column in distinct_cols.items()
    }
    with_week = with_columns(
        search.filter("report_date IS NOT NULL"), week_start=week_start("report_date")
    )
    keys = ["store_id", "week_start"]
    weekly_sketches = aggregate_by(
        with_week, keys, impressions=total("impressions"), **sketches
    )
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {log2_size}))"
        for name in distinct_cols
    }
    measures = to_agg_columns({"impressions": total("impressions"), **estimates})
    return weekly_sketches.cube(*keys).agg(*measures)


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of positive order totals per currency, for each store and across stores.

    Each quantile is an actual order total, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    measures = {
        "orders": "count(*)",
        "aov": ratio("sum(total_price)", "count(*)"),
        "quantiles": f"percentile_approx(total_price, array({probabilities}), {accuracy})",
    }
    keys = ["store_id", "currency"]
    grouped = orders.filter("total_price > 0").groupingSets([keys, ["currency"]], *keys)
    return project(
        grouped.agg(*to_agg_columns(measures)),
        *keys,
        "orders",
        "aov",
        **{name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)},
    )


def find_top_keywords(search: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the keywords with at least ``min_share`` of the impressions across all stores.

    Spark has no weighted frequent-items sketch, so the sums are exact. Partial aggregation emits
    one row per raw query per task, and the keyword sums and grand total reuse the same shuffle.
    """
    query_totals = aggregate_by(
        search.filter("impressions > 0"), ["query"], seen="sum(impressions)"
    )
    with_keyword = add_keyword(query_totals)
    grand_total = project(with_keyword, "sum(seen)").scalar()
    keyword_totals = aggregate_by(with_keyword, ["keyword"], impressions="sum(seen)")
    with_total = keyword_totals.withColumn("total_impressions", grand_total)
    return with_total.filter(f"impressions >= {min_share} * total_impressions")
