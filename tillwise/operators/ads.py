"""Paid search efficiency by ad group, campaign and search term, and budget recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.functions.numbers import (
    amount_total,
    cast_to_total,
    ratio,
    ratio_or_null,
    total,
)
from tillwise.functions.sql import first_matching_label, record
from tillwise.functions.text import keyword, truncate_label
from tillwise.operators.periods import filter_both_periods, filter_current_period
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    with_columns,
    project,
    aggregate_by,
)
from tillwise.operators.skew import (
    exact_median,
    lookup,
    with_running_totals,
    top_n_per_key,
)
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.schemas import MARTS
from tillwise.sources.scratch import materialize, materialize_if_large

AD_GROUP_COLUMNS = ["campaign_id", "campaign_name", "ad_group_id", "ad_group_name"]
# The weekly lists show only names, so ad groups with the same names are aggregated into one row.
AD_GROUP_NAME_COLUMNS = ["campaign_name", "ad_group_name"]
LOW_CONVERSION = "high_spend_low_conversion"
LOW_ROAS = "high_spend_low_roas"

_SUM_EXPRS = {
    "impressions": total("impressions"),
    "clicks": total("clicks"),
    "cost": amount_total("cost"),
    "conversions": amount_total("conversions"),
    "conversion_value": amount_total("conversion_value"),
}
_RATIO_EXPRS = {
    "ctr": ratio("clicks", "impressions"),
    "cvr": ratio("conversions", "clicks"),
    "roas": ratio("conversion_value", "cost"),
    "cpa": ratio("cost", "conversions"),
}


def aggregate_ads(ads: DataFrame, grain: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Compute ad totals and efficiency ratios per store and ``grain``. Supports streaming input."""
    return with_columns(
        aggregate_by(ads, ["store_id", *grain], **extra_aggs, **_SUM_EXPRS),
        **_RATIO_EXPRS,
    )


def compute_spend_thresholds(
    groups: DataFrame, grain: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's high-spend threshold: the greater of median group cost and the floor."""
    medians = exact_median(groups, STORE_KEY, "cost", spread_by=grain)
    return project(
        medians, "store_id", threshold=f"greatest(median, {rules.high_spend_floor})"
    )


def add_spend_threshold(
    groups: DataFrame, grain: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the store's ``threshold`` and flag groups that reach it with too few conversions."""
    groups = materialize_if_large(groups)
    return with_columns(
        lookup(
            groups,
            compute_spend_thresholds(groups, grain, rules),
            STORE_KEY,
            spread_by=grain,
        ),
        wasteful=f"cost >= threshold AND conversions < {rules.min_conversions}",
    )


def diagnose_ad_groups(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``threshold`` and ``diagnosis``. Expects all aggregated ad groups of each input store."""
    diagnosis_conditions = {
        LOW_CONVERSION: "wasteful",
        LOW_ROAS: f"cost >= threshold AND roas < {rules.break_even_roas}",
    }
    with_threshold = add_spend_threshold(groups, AD_GROUP_COLUMNS, rules)
    return with_columns(
        with_threshold, diagnosis=first_matching_label(diagnosis_conditions, "")
    ).drop("wasteful")


def build_ads_mart(ads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return totals, efficiency ratios and a diagnosis per ad group over all dates."""
    return project(
        diagnose_ad_groups(aggregate_ads(ads, AD_GROUP_COLUMNS), rules),
        *MARTS["ads_diagnosis"],
    )


def compute_paid_term_efficiency(
    terms: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return totals and efficiency ratios per raw search term, flagging wasted spend."""
    group_totals = aggregate_by(
        terms, ["store_id", "search_term", "ad_group_id"], **_SUM_EXPRS
    )
    term_totals = aggregate_ads(
        group_totals, ["search_term"], ad_groups="count(ad_group_id)"
    )
    return project(
        add_spend_threshold(term_totals, ["search_term"], rules),
        "store_id",
        "search_term",
        f"{keyword('search_term')} AS keyword",
        "ad_groups",
        *_SUM_EXPRS,
        *_RATIO_EXPRS,
        "wasteful",
    )


def compute_campaign_efficiency(ads: DataFrame) -> DataFrame:
    """Rank each store's campaigns by cost, with their latest names and shares of total spend."""
    recency_order = {"undated": "report_date IS NULL", "age": "-unix_date(report_date)"}
    name_struct = f"if(campaign_name IS NULL, NULL, {record({**recency_order, 'name': 'campaign_name'})})"
    group_totals = aggregate_by(
        ads,
        ["store_id", "campaign_id", "campaign_name", "ad_group_id"],
        report_date="max(report_date)",
        **_SUM_EXPRS,
    )
    campaigns = aggregate_ads(
        group_totals,
        ["campaign_id"],
        campaign_name=f"min({name_struct}).name",
        ad_groups="count(DISTINCT ad_group_id)",
    )
    ranked = with_running_totals(
        campaigns, STORE_KEY, ["-cost", "campaign_id"], place="1", spent="cost"
    )
    return project(
        ranked,
        "store_id",
        "campaign_id",
        "campaign_name",
        "int(place) AS ord",
        "ad_groups",
        "clicks",
        "cost",
        "conversions",
        "conversion_value",
        "roas",
        cpa=ratio_or_null("cost", "conversions"),
        cost_share=ratio("cost", "total_spent"),
        cumulative_share=ratio("spent", "total_spent"),
    )


def aggregate_period_ad_days(
    ads: DataFrame, periods: DataFrame, grain: Sequence[str] = ()
) -> DataFrame:
    """Sum ad metrics per day and ``grain`` for both periods, distinguished by ``is_current``."""
    keys = [*STORE_DAY_KEY, "current_start", "is_current", *grain]
    return aggregate_by(
        filter_both_periods(ads, periods, grain or ["ad_group_id"]), keys, **_SUM_EXPRS
    )


def daily_ad_spend(ad_days: DataFrame) -> DataFrame:
    """Return the current period's daily cost from the output of ``aggregate_period_ad_days``.

    An aligned period has rows for every day.
    """
    keys = [*STORE_DAY_KEY, "current_start"]
    return project(
        aggregate_by(ad_days.filter("is_current"), keys, cost=amount_total("cost")),
        "store_id",
        ord="datediff(report_date, current_start) + 1",
        report_date="report_date",
        weekday="weekday(report_date)",
        cost="cost",
        week_cost=cast_to_total("sum(cost) OVER (PARTITION BY store_id)"),
    )


def aggregate_current_ad_groups(ads: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate the current period's ads by campaign name and ad group name."""
    return aggregate_ads(
        filter_current_period(ads, periods, AD_GROUP_NAME_COLUMNS),
        AD_GROUP_NAME_COLUMNS,
    )


def get_top_ad_groups(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top rows of ``aggregate_current_ad_groups`` by cost, lower ROAS first on ties."""
    return project(
        top_n_per_key(
            groups,
            STORE_KEY,
            ["cost DESC", "roas", *AD_GROUP_NAME_COLUMNS],
            rules.weekly_rows,
        ),
        "store_id",
        "ord",
        *AD_GROUP_NAME_COLUMNS,
        "cost",
        "clicks",
        "conversions",
        "conversion_value",
        "roas",
        cpa=ratio_or_null("cost", "conversions"),
    )


def add_budget_action(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a budget ``action`` (increase, reduce or observe) to each current-period ad group."""
    action_conditions = {
        "increase": f"conversions >= {rules.min_conversions} AND roas >= {rules.break_even_roas}",
        "reduce": "wasteful",
    }
    with_threshold = add_spend_threshold(groups, AD_GROUP_NAME_COLUMNS, rules)
    return with_columns(
        with_threshold, action=first_matching_label(action_conditions, "observe")
    )


def budget_actions(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return budget actions for the highest-cost groups, evaluated against all of a store's groups."""
    with_action = add_budget_action(groups, rules)
    return project(
        top_n_per_key(
            with_action,
            STORE_KEY,
            ["cost DESC", *AD_GROUP_NAME_COLUMNS],
            rules.budget_rows,
        ),
        "store_id",
        "ord",
        "action",
        *AD_GROUP_NAME_COLUMNS,
        f"{truncate_label('campaign_name', rules.campaign_label)} AS campaign_label",
        f"{truncate_label('ad_group_name', rules.ad_group_label)} AS ad_group_label",
        "cost",
        "conversions",
        "roas",
    )


def reallocate_budget(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reallocate part of the budget of ``reduce`` groups to ``increase`` groups by water-filling.

    Recipients share the pool in proportion to conversion value, each up to a cap based on its own
    cost, so each gains ``min(cap, level * conversion_value)``. As the level rises, they reach their
    caps in order of ``cap / conversion_value``. Treating any prefix of that order as capped gives a
    lower bound on the true level, and the correct prefix gives the exact value, so the level is the
    maximum over all prefixes.
    """
    output_columns = (
        "store_id",
        *AD_GROUP_NAME_COLUMNS,
        "action",
        "cost",
        "conversion_value",
    )
    is_recipient = "action = 'increase' AND cost > 0 AND conversion_value > 0"
    allocation_inputs = materialize(
        project(
            add_budget_action(groups, rules),
            *output_columns,
            given=f"if(action = 'reduce', {rules.budget_cut} * double(cost), 0D)",
            cap=f"if({is_recipient}, {rules.budget_raise_cap} * double(cost), 0D)",
            weight=f"if({is_recipient}, conversion_value, 0)",
        )
    )
    breakpoints = aggregate_by(
        with_columns(allocation_inputs, capped_at=ratio("cap", "weight")),
        ["store_id", "capped_at"],
        given=total("given"),
        cap=total("cap"),
        weight=amount_total("weight"),
    )
    prefix_sums = with_running_totals(
        breakpoints,
        STORE_KEY,
        ["capped_at"],
        pooled="given",
        capped="cap",
        weighed="weight",
    )
    candidate_level = ratio_or_null(
        "total_pooled - (capped - cap)", "total_weighed - (weighed - weight)"
    )
    levels = aggregate_by(
        prefix_sums, STORE_KEY, level=f"greatest(max({candidate_level}), 0D)"
    )
    return project(
        lookup(allocation_inputs, levels, STORE_KEY, spread_by=AD_GROUP_NAME_COLUMNS),
        *output_columns,
        new_budget="double(cost) - given + least(cap, level * double(weight))",
    )
