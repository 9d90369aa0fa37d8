"""Tests comparing column expressions with Python references on fixed and generated inputs."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_feed_df
from tillwise.functions import changes, dates, display, numbers, text
from tillwise.functions.sql import format_template, quote
from tillwise.operators.pages import add_normalized_url


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def random_strings(alphabet, lengths, count=4000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def exact_number(value):
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value):
        number = Decimal(value)
        return number if number.copy_abs() < 10**12 else None


def test_number_parsing_matches_python_decimal(spark):
    values = random_strings("159999..e+- ,d", range(9)) + [
        "0.99999999",
        "999999999999",
        "1e12",
        "12.0",
    ]
    decimals = list(map(exact_number, values))
    assert evaluate(spark, numbers.read_count("v"), values) == [
        n and int(n) for n in decimals
    ]
    rounded = [n and n.quantize(Decimal("1e-6"), ROUND_HALF_UP) for n in decimals]
    assert evaluate(spark, numbers.read_amount("v"), values) == rounded


def test_extreme_numbers_do_not_raise_or_hang(spark):
    values = [
        "1e-999999999",
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
        "NaN",
        "-inf",
        None,
    ]
    for parse in (
        numbers.read_count,
        numbers.read_amount,
        numbers.read_bigint,
        numbers.read_micros,
    ):
        assert evaluate(spark, parse("v"), values) == [0, *[None] * 6]


def test_zero_parses_with_any_exponent(spark):
    values = ["0e50", "-0.00E+99", " .0e400 ", "0e", "1e50"]
    for parse in (numbers.read_count, numbers.read_amount, numbers.read_bigint):
        assert evaluate(spark, parse("v"), values) == [0, 0, 0, None, None]


def test_long_fraction_is_truncated_not_rounded(spark):
    nines = "9" * 28
    values = [
        f"0.{nines}",
        f"-4.{nines}",
        f"{nines}e-27",
        f"{'9' * 12}.{nines}",
        f"2.{'0' * 40}",
    ]
    for parse in (numbers.read_count, numbers.read_bigint):
        assert evaluate(spark, parse("v"), values) == [0, -4, 9, 10**12 - 1, 2]


def test_identifiers_and_micros_keep_full_precision(spark):
    max_bigint = 2**63 - 1
    values = [str(max_bigint), str(max_bigint + 1), "12.0"]
    assert evaluate(spark, numbers.read_bigint("v"), values) == [max_bigint, None, 12]
    micros = evaluate(spark, numbers.read_micros("v"), ["123456789012345678", "1"])
    assert micros == [Decimal("123456789012.345678"), Decimal("0.000001")]


def test_compact_dates_require_exactly_eight_digits(spark):
    def parse_strict_date(value):
        try:
            return (
                re.fullmatch(r"[0-9]{8}", value)
                and datetime.strptime(value, "%Y%m%d").date()
            )
        except ValueError:
            return None

    values = random_strings("000111223 +-T", [7, 8, 8, 8, 9], 20_000)
    values += [
        "20240229",
        "20250229",
        "2020101 ",
        "+2020101",
        "00010101",
        "00000101",
        "20251301",
    ]
    assert evaluate(spark, dates.compact_date("v"), values) == list(
        map(parse_strict_date, values)
    )


def test_order_date_is_parsed_without_timezone_conversion(spark):
    values = [
        "2026-07-13T23:30:00-05:00",
        "2026-7-13T00:00:00Z",
        "2026-02-30",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_order_date("v"), values) == [
        date(2026, 7, 13),
        *[None] * 4,
    ]


def test_lookback_override_requires_both_start_and_end():
    run_date = date(2025, 10, 1)
    start = date(2025, 1, 1)
    end = date(2025, 1, 31)
    default_range = (date(2025, 7, 3), date(2025, 9, 30))
    assert dates.lookback_range(run_date, 90) == default_range
    assert dates.lookback_range(run_date, 90, start=start) == default_range
    assert dates.lookback_range(run_date, 90, end=end) == default_range
    assert dates.lookback_range(run_date, 90, start, end) == (start, end)
    with pytest.raises(ValueError):
        dates.lookback_range(run_date, 90, end, start)


def test_keyword_normalization_only_trims_and_lowercases(spark):
    values = random_strings(f"aB~!ÉΣИ秋🎁\u0301{text.WHITE_SPACE}", range(6))
    assert evaluate(spark, text.keyword("v"), values) == [
        value.strip().lower() for value in values
    ]


def test_labels_are_truncated_by_code_point(spark):
    values = ["🎁" * 6, "🎁" * 7, None]
    assert evaluate(spark, text.truncate_label("v", 6), values) == [
        "🎁" * 6,
        "🎁🎁🎁...",
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.text("ab'\"\\\n%_$ é"))
def test_sql_literals_round_trip_arbitrary_text(spark, value):
    row = spark.sql(
        f"SELECT {quote(value)}, {format_template(value + '{}', '1')}"
    ).first()
    assert tuple(row) == (value, value + "1")


def test_number_formatting_matches_python_float_rounding(spark):
    rng = random.Random(0)
    values = [
        rng.randrange(-(10**9), 10**9) / 10 ** rng.randrange(8) for _ in range(5000)
    ]
    values += [step / 1000 for step in range(-2000, 2000, 5)] + [
        1.005,
        2.5,
        0.125,
        -1e-9,
        1e15,
    ]
    formatters = {
        display.money("v"): lambda value: f"${value:,.2f}",
        display.count("v"): lambda value: f"{value:,.0f}",
        display.percent("v"): lambda value: f"{value * 100:.2f}%",
    }
    for expression, formatter in formatters.items():
        assert evaluate(spark, expression, values, "double") == list(
            map(formatter, values)
        )
    assert evaluate(spark, display.format_point_change("v"), [-0.0], "double") == [
        "0.00 pp"
    ]


@pytest.mark.parametrize(
    ("current", "previous", "expected"),
    [
        (0, 0, ("flat", "0.0%")),
        (-5, 0, ("up", "from 0 to -5")),
        (1004, 1000, ("flat", "+0.4%")),
        (1005, 1000, ("up", "+0.5%")),
        (99_999, 100_000, ("flat", "-0.0%")),
        (-50, -100, ("up", "+50.0%")),
        (0, 10, ("down", "-100.0%")),
    ],
)
def test_relative_changes(spark, current, previous, expected):
    change = changes.relative_change(f"({current})", f"({previous})")
    formatted = display.format_percent_change(change, str(current))
    assert (
        tuple(spark.sql(f"SELECT {changes.tone(change, 0.005)}, {formatted}").first())
        == expected
    )


def clean_urls(spark, base_url, raw_urls):
    stores_df = make_feed_df(spark, "stores", [{"site_base_url": base_url}])
    schema = "store_id bigint, use_base boolean, raw_url string"
    urls_df = spark.createDataFrame([(1, True, value) for value in raw_urls], schema)
    return {
        row.raw_url: row.url for row in add_normalized_url(urls_df, stores_df).collect()
    }


def test_normalizes_url_variants(spark):
    with_base = {
        None: "",
        " \t": "",
        "/p/a?utm=1#top": "https://s.example/p/a?utm=1",
        "/a//b/../c": "https://s.example/a/c",
        "//cdn.example/x": "https://s.example/cdn.example/x",
        "(not set)": "https://s.example/(not set)",
        "a?": "https://s.example/a",
        "/a?next=/x/../y": "https://s.example/a?next=/x/../y",
        "HTTP://Other.example//a/../": "http://Other.example//a/../",
    }
    assert clean_urls(spark, "https://s.example/", with_base) == with_base
    without_base = {
        "HTTPS://S.example/b/?": "https://S.example/b/",
        "//a/./b#x": "/a/b",
        "a/..": "a/..",
    }
    assert clean_urls(spark, None, without_base) == without_base


def test_path_resolution_matches_urljoin(spark):
    paths = random_strings(["/", "/", "/a", "/é.b", "/.", "/..", "/..."], range(1, 8))
    base_url = "https://s.example/"
    assert clean_urls(spark, base_url, paths) == {
        p: urljoin(base_url, p.lstrip("/")) for p in paths
    }
