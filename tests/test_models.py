"""Tests for each model: holdout accuracy, data leakage, and edge-case input."""

import math
from datetime import date

import pytest

from tests.support import column, days, make_feed_df
from tillwise.models import click_curve, forecast, intent_discovery, term_conversion
from tillwise.operators.relational import with_columns
from tillwise.plans.growth.queries import revenue_forecast
from tillwise.plans.search.queries import (
    classify_query_intent,
    expected_ctr_model,
    keyword_intent_discovery,
    term_conversion_model,
)
from tillwise.sources.feeds import Feeds

EARLY = date(2025, 8, 31)
TEST_FROM = date(2025, 9, 1)


def figure(df, expression):
    return df.selectExpr(expression).first()[0]


def test_click_curve_outperforms_constant_ctr_baseline(spark, thirty_stores):
    train_df = Feeds(spark, thirty_stores)["organic_search"].filter(
        f"report_date < '{TEST_FROM}'"
    )
    baseline_ctr = figure(
        train_df.filter("clicks <= impressions"), "sum(clicks) / sum(impressions)"
    )
    error_ratio = (
        f"sum(abs(missed_clicks)) / sum(abs({baseline_ctr} * impressions - clicks))"
    )
    assert figure(expected_ctr_model(spark, thirty_stores), error_ratio) < 0.6


def test_click_curve_trains_only_on_valid_rows_before_holdout(spark):
    def make_row(day, position, clicks, impressions=1000):
        metrics = {"position": position, "clicks": clicks, "impressions": impressions}
        return {"report_date": day, "query": f"{position:06}", **metrics}

    invalid = [
        (math.nan, 1),
        (math.inf, 1),
        (0.5, 1),
        (1.0, -1),
        (1.0, 1001),
        (1.0, 0, 0),
    ]
    holdout = [
        make_row(TEST_FROM, position, 999) for position in (1.0, 3.0, 9.0, 20.0, 5000.0)
    ]
    rows = [
        make_row(EARLY, 1.0, 300),
        make_row(EARLY, 9.0, 10),
        make_row(EARLY, 20.0, 30),
        make_row(None, 1.0, 0),
    ]
    rows += [make_row(day, *values) for values in invalid for day in (EARLY, TEST_FROM)]

    search_df = make_feed_df(spark, "organic_search", rows + holdout)
    result_df = click_curve.missed_clicks(search_df, TEST_FROM)
    assert column(result_df, "expected_clicks", "query") == pytest.approx(
        [300, 160, 20, 20, 20]
    )
    untrained_df = click_curve.missed_clicks(
        make_feed_df(spark, "organic_search", holdout), TEST_FROM
    )
    assert column(untrained_df, "expected_clicks") == [0] * 5


def test_conversion_model_predicts_holdout_conversions(spark, thirty_stores):
    train_df = Feeds(spark, thirty_stores)["ad_terms"].filter(
        f"report_date < '{TEST_FROM}'"
    )
    baseline_rate = figure(
        train_df.filter("clicks > 0"), "double(sum(conversions)) / sum(clicks)"
    )
    scored_df = term_conversion_model(spark, thirty_stores)
    holdout_rate = "double(sum(test_conversions)) / sum(test_clicks)"
    above, below = (
        figure(scored_df.filter(f"predicted_rate {op} {baseline_rate}"), holdout_rate)
        for op in "><"
    )
    assert above > 2 * below
    assert (
        0.8
        < figure(scored_df, "sum(predicted_rate * test_clicks) / sum(test_conversions)")
        < 1.25
    )


def test_conversion_model_generalizes_to_unseen_keywords_without_leakage(spark):
    def make_term(text, conversions, day=EARLY):
        return {
            "search_term": text,
            "report_date": day,
            "clicks": 1000,
            "conversions": conversions,
        }

    terms = [
        make_term("buy tent", 190),
        make_term("tent jobs", 10),
        make_term("late", 900, TEST_FROM),
    ]
    terms += [make_term(None, 500), make_term("undated", 500, None)]
    queries = [{"query": text} for text in ("BUY stove", "stove jobs", "🎁", " ", None)]
    queries += [{"store_id": 2, "query": "buy stove\t"}]
    scored_df = term_conversion.score_keywords(
        make_feed_df(spark, "ad_terms", terms),
        make_feed_df(spark, "organic_search", queries),
        TEST_FROM,
    )
    rows = {(row.store_id, row.keyword): row for row in scored_df.collect()}
    rates = {key: row.predicted_rate for key, row in rows.items()}
    assert len(rows) == 8
    assert (
        rates[2, "buy stove"]
        == rates[1, "buy stove"]
        > 0.1
        > rates[1, "stove jobs"]
        > 0
    )
    assert rates[1, "late"] == rates[1, "undated"] == rates[1, "🎁"] == 0.1
    assert (rows[1, "late"][2:5], rows[1, "🎁"][2:5]) == (
        (True, 1000, 900),
        (False, 0, 0),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, thirty_stores):
    eval_df = revenue_forecast(spark, thirty_stores).filter(
        "actual + last_week IS NOT NULL"
    )
    assert (
        figure(eval_df, "sum(abs(forecast - actual)) / sum(abs(last_week - actual))")
        < 0.85
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    def make_sales(store_id, dates, amount_fn):
        return [
            dict(store_id=store_id, report_date=day, total_sales=amount_fn(day))
            for day in dates
        ]

    history = days("2025-08-27", 28)
    horizon = days("2025-09-24", 7)
    rows = make_sales(1, history, lambda day: 400 if day.weekday() == 6 else 50) * 2
    rows += make_sales(1, [None, *horizon[1:]], lambda day: 1_000_000)
    rows += make_sales(2, history[:13] + horizon, lambda day: None)
    rows += make_sales(3, history[:14], lambda day: -5)
    result_df = forecast.forecast_revenue(
        make_feed_df(spark, "store_daily", rows), history[-1]
    )
    by_day = result_df.orderBy("store_id", "report_date").collect()
    assert [row[:2] for row in by_day] == [
        (store_id, day) for store_id in (1, 3) for day in horizon
    ]
    expected = [100, 100, 100, 100, 800, 100, 100, *[0] * 7]
    assert [row.forecast for row in by_day] == pytest.approx(expected)
    assert (by_day[0][2:4], by_day[4][2:4]) == ((None, 100), (1_000_000, 800))


def test_intent_discovery_recovers_held_out_terms(spark, thirty_stores):
    feeds = Feeds(spark, thirty_stores)
    held_out_df = classify_query_intent(spark, thirty_stores).filter(
        "intent = 'category_b'"
    )
    stores_df = with_columns(feeds["stores"], category_b_terms="array('')")
    groups_df = intent_discovery.discover_intents(feeds["organic_search"], stores_df)
    recovered_df = groups_df.join(feeds["stores"], "store_id").filter(
        "array_contains(category_b_terms, term)"
    )
    held_out_count = figure(held_out_df, "count(DISTINCT store_id, keyword)")
    assert figure(recovered_df, "sum(keywords)") > 0.7 * held_out_count


def test_intent_discovery_proposes_term_list_from_group_pages(spark):
    queries_by_page = {
        "/compass": ["best compass", "compass sale", "Compass"],
        "/tents": [
            "tent",
            "best tent",
            "tent sale",
            "bivy",
            "bivy review",
            "light bivy",
        ],
        "/": ["acme", "acme login"],
        "/misc": ["lonely", None],
    }
    rows = [
        dict(page=page, query=query, impressions=1)
        for page in queries_by_page
        for query in queries_by_page[page]
    ]
    stores_df = make_feed_df(
        spark, "stores", [{"store_name": "Acme Co.", "category_a_terms": ["tent"]}]
    )
    groups_df = intent_discovery.discover_intents(
        make_feed_df(spark, "organic_search", rows), stores_df
    )
    assert {
        row.term: (row.proposed_list, row.keywords) for row in groups_df.collect()
    } == {
        "compass": ("new_category", 3),
        "bivy": ("category_a_terms", 3),
        "acme": ("brand_terms", 2),
        None: (None, 1),
    }


def test_intent_groups_cover_all_generic_rows_with_or_without_page(spark, odd_source):
    rows = Feeds(spark, odd_source)["organic_search"].collect()
    labelled = {
        row[:2]: row for row in classify_query_intent(spark, odd_source).collect()
    }
    generic_rows = [
        row for row in rows if labelled[row.store_id, row.query].intent == "generic"
    ]
    keywords = {
        (row.store_id, labelled[row.store_id, row.query].keyword)
        for row in generic_rows
    }
    assert any(row.impressions and row.query and not row.page for row in generic_rows)

    groups_df = keyword_intent_discovery(spark, odd_source)
    assert groups_df.selectExpr("sum(keywords)", "sum(impressions)").first() == (
        sum(bool(keyword) for _, keyword in keywords),
        sum(row.impressions or 0 for row in generic_rows),
    )


def test_keyword_without_page_is_grouped_by_shared_term(spark):
    page_by_query = {
        "best compass": "/a",
        "compass sale": "/a",
        "old compass": None,
        "other": "",
    }
    rows = [
        dict(query=query, page=page, impressions=5)
        for query, page in page_by_query.items()
    ]
    search_df = make_feed_df(spark, "organic_search", rows)
    stores_df = make_feed_df(spark, "stores", [{}])
    groups = intent_discovery.discover_intents(search_df, stores_df).collect()
    actual = {row.term: (row.keywords, row.impressions) for row in groups}
    assert actual == {"compass": (3, 15), None: (1, 5)}
