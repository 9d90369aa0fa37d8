"""Small feeds full of nulls, repeats, ties and junk. All of it is made up for the tests."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import days, response
from tillwise.operators.acquisition import FETCHED_FEEDS

NAN = float("nan")
STORES = range(1, 11)
CALENDAR = days("2025-07-28", 66)

TEXTS = [
    None,
    "",
    " ",
    "null",
    "Tent",
    "tent",
    "\ttent\u00a0",
    "cotton cot",
    'a,"b"\nc\\',
]
TEXTS += [
    "ÉTÉ 秋 🎁",
    "acme tent jobs",
    "stove  NEARBY",
    "🎁",
    "x" * 90,
    "\uff5e",
    "|<b>&",
]
PATHS = [
    None,
    "",
    " ",
    "/",
    "/a",
    "a",
    "/a#x",
    " /a?\t",
    "/a?u=1#x",
    "/a??",
    "//h/x",
    "(not set)",
]
PATHS += ["#top", "/a/./b/../c//d/..", "/../..", "/Products/p", "/collections/c?x=/../"]
PATHS += [
    "HTTPS://Shop.example/a/../",
    "https://shop.example",
    "https://shop.example/a",
]
PATHS += ["ftp:///x", "?q", "/" + "long" * 30]
NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1,204",
    "1e1",
    " 7 ",
    "-3.5",
    "0.9999999",
    "1e12",
]
NUMBERS += ["1d", ".5", "0.0000005", "12.0", "12", "40", "0", "+3."]
INVALID_DATES = [
    None,
    "",
    "(other)",
    "20250931",
    "2025-09-20",
    "2025920",
    " 20250920",
    "20250920\n",
]
INVALID_TIMESTAMPS = [None, "", "2025-02-30T00:00Z", "9/1/25"]
LANDING_URLS = [
    None,
    "/a",
    "/?utm_source=Mail",
    "/?x_utm_source=a&utm_source=B&utm_source=c",
]
LANDING_URLS += [
    "/#?utm_source=no",
    "/?utm_source=&utm_source=late",
    "/?a=?utm_source=no",
]
LANDING_URLS += ["/a?utm_source=x#y"]
REFERRERS = [
    None,
    "",
    "Search.example",
    "https://Search.example:80/x",
    "app://",
    "a://b?c://d",
]
BAD_RESPONSES = [
    (None, None),
    (500, "{}"),
    (200, None),
    (200, ""),
    (200, "<html>"),
    (200, "[{}]"),
]
BAD_RESPONSES += [
    (200, '{"rows":[{'),
    (200, "{} {}"),
    (200, '{"errors":[{"message":"x"}]}'),
]
TRAFFIC_METRICS = (
    "sessions",
    "engaged_sessions",
    "conversions",
    "ecommerce_purchases",
    "total_revenue",
)


def generate_edge_case_feeds(seed):
    """Return a list of rows for each feed, keyed by feed name.

    Store 7 has date gaps, store 8 has no ad group data, store 9 has no data, and store 10 has
    no settings.
    """
    rng = random.Random(seed)
    choice = rng.choice
    row_factories = _build_row_factories(rng)
    missing_feeds = {
        5: {"landing_traffic", "ad_pages", "funnel_events", "ad_terms"},
        6: {"store_daily", "connector_orders", "landing_traffic"},
        8: {"ad_group_days", "store_daily"},
        9: set(row_factories),
    }
    feeds = {name: [] for name in row_factories}
    for store_id in STORES:
        for name, make_row in row_factories.items():
            if name in missing_feeds.get(store_id, ()):
                continue
            covered_dates = CALENDAR[: choice([64, 65, 66])]
            covered_dates = [
                day for day in covered_dates if store_id != 7 or rng.random() < 0.4
            ]
            dates = covered_dates + rng.choices(covered_dates[-20:], k=25) + [None] * 4
            if (store_id, name) == (4, "funnel_events"):
                dates = [None] * 30
            rows = [{"store_id": store_id, **make_row(day)} for day in dates]
            feeds[name] += rows + rng.sample(rows, 5)
    base_urls = [None, "", "https://shop.example", "https://SHOP.example//"]
    feeds["stores"] = [
        {
            "store_id": store_id,
            "store_name": f"Shop <{store_id}> & Co.",
            "site_base_url": base_urls[store_id % 4],
            "brand_terms": choice([None, [], ["ACME"], [None, "", "acme"]]),
            "category_a_terms": ["tent", "cot"],
            "category_b_terms": choice([["été"], ["stove", ".*"]]),
            "low_relevance_terms": ["jobs", "nearby"],
        }
        for store_id in STORES[:-1]
    ]
    return {**feeds, "api_responses": _generate_responses(rng)}


def _build_row_factories(rng):
    choice = rng.choice

    def random_count():
        return choice([None, 0, 0, 1, 2, 50, 100, 500])

    def random_amount():
        return choice([None, 0, 0, 0.5, 1, 25, 50, 120.000001, -4])

    def format_compact_date(day):
        return f"{day:%Y%m%d}" if day else choice(INVALID_DATES)

    def make_ad_row(day, **extra_fields):
        return {
            "report_date": day,
            "campaign_id": choice([1, 2, 3]),
            "campaign_name": choice(TEXTS[:5] + TEXTS[-4:]),
            "ad_group_id": choice([1, 2]),
            "ad_group_name": choice(TEXTS[:2] + TEXTS[-3:-2]),
            **extra_fields,
            "impressions": random_count(),
            "clicks": random_count(),
            "cost": random_amount(),
            "conversions": choice([None, 0, 0, 0, 0.5, 1]),
            "conversion_value": random_amount(),
        }

    def make_order_row(day):
        return {
            "created_at": (
                f"{day}T23:30:00-05:00" if day else choice(INVALID_TIMESTAMPS)
            ),
            "order_id": str(rng.randrange(25)),
            "order_name": choice([None, "", "#1"]),
            "currency": choice([None, "USD", "EUR"]),
            "total_price": random_amount(),
            "financial_status": choice([None, "PAID", "VOIDED"]),
            "fulfillment_status": choice([None, "FULFILLED"]),
            "landing_site": choice(LANDING_URLS),
            "referring_site": choice(REFERRERS),
            "landed_at": datetime(2025, 9, choice([1, 15, 30]), tzinfo=UTC),
        }

    return {
        "channel_traffic": lambda day: {
            "report_date": format_compact_date(day),
            "channel": choice([*TEXTS, "(not set)"]),
            **{name: choice(NUMBERS) for name in TRAFFIC_METRICS},
        },
        "landing_traffic": lambda day: {
            "landing_page": choice(PATHS[:-4]),
            **{name: random_count() for name in TRAFFIC_METRICS},
        },
        "funnel_events": lambda day: {
            "report_date": format_compact_date(day),
            "landing_page": choice(PATHS),
            "event_name": choice(
                [None, "add_to_cart", "begin_checkout", "Add_To_Cart"]
            ),
            "event_count": choice([None, 0, 1, 2]),
        },
        "organic_search": lambda day: {
            "report_date": day,
            "page": choice(PATHS[:7] + PATHS[-1:]),
            "query": choice(TEXTS),
            "country": choice([None, "usa"]),
            "device": choice([None, "MOBILE"]),
            "clicks": choice([None, 0, 0, 0, 1, 9]),
            "impressions": random_count(),
            "ctr": choice([None, NAN, 0.0, 0.015625, 0.25]),
            "position": choice([None, NAN, 1.0, 4.0, 20.0, 20.25]),
        },
        "ad_group_days": make_ad_row,
        "ad_terms": lambda day: make_ad_row(day, search_term=choice(TEXTS[:9])),
        "ad_pages": lambda day: make_ad_row(day, landing_page_url=choice(PATHS)),
        "store_orders": make_order_row,
        "store_daily": lambda day: {
            "report_date": day,
            "orders": choice([None, 0, 0, 1, -1]),
            "total_sales": random_amount(),
        },
        "connector_orders": lambda day: {
            "orders": choice([None, 0, 1]),
            "total_sales": random_amount(),
        },
    }


def _generate_responses(rng):
    never_fetched = {(3, "ad_pages"), (11, "store_orders")}
    failed_fetches = {
        (2, "ad_terms"),
        (4, "funnel_events"),
        (6, "store_orders"),
        (8, "ad_group_days"),
    }
    failed_fetches |= {(11, "organic_search")}
    rows = []
    for store_id in (*STORES[:8], 10, 11):
        for feed in FETCHED_FEEDS:
            should_fail = (store_id, feed) in failed_fetches
            failure_flags = rng.choice([[should_fail], [not should_fail, should_fail]])
            start_date = date(2025, 10, 1) - timedelta(days=rng.choice([2, 4]))
            for attempt, is_failure in enumerate(
                [] if (store_id, feed) in never_fetched else failure_flags, 1
            ):
                pages = [
                    (200, json.dumps(_generate_response_body(rng, feed, start_date)))
                    for _ in range(2)
                ]
                pages += [
                    rng.choice(BAD_RESPONSES) if is_failure else (200, '{"errors":[]}')
                ]
                for page_no, (status, body) in enumerate(pages):
                    fields = {
                        "store_id": store_id,
                        "attempt": attempt,
                        "http_status": status,
                    }
                    page_start_date = start_date + timedelta(days=page_no)
                    rows.append(
                        response(
                            len(rows), feed, body, start_date=page_start_date, **fields
                        )
                    )
    return rows + rng.sample(rows, 40)


def _generate_response_body(rng, feed, start_date):
    choice = rng.choice

    def sample_fields(**fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def random_number():
        return choice([None, "n/a", "", 0, 3, "7", 12.0, 2_000_000])

    def make_analytics_row(*dimensions, num_metrics):
        return sample_fields(
            dimension_values=[sample_fields(value=value) for value in dimensions],
            metric_values=[
                sample_fields(value=choice(NUMBERS)) for _ in range(num_metrics)
            ],
        )

    def make_price_set():
        amount = choice([None, "", "n/a", "25", "1.5"])
        return sample_fields(
            shopMoney=sample_fields(amount=amount, currencyCode=choice(["", "USD"]))
        )

    def make_record(day):
        compact_date = f"{day:%Y%m%d}" if day else choice(INVALID_DATES)
        iso_date = str(day) if day else choice([None, "2025-9-30"])
        if feed == "channel_traffic":
            return make_analytics_row(
                compact_date, choice(TEXTS), num_metrics=choice([3, 5, 5])
            )
        if feed == "landing_traffic":
            return make_analytics_row(choice(PATHS), num_metrics=5)
        if feed == "funnel_events":
            event = choice(["add_to_cart", "begin_checkout", "view"])
            return make_analytics_row(compact_date, choice(PATHS), event, num_metrics=1)
        if feed == "organic_search":
            return sample_fields(
                keys=[iso_date, choice(PATHS), choice(TEXTS), "usa", None, "extra"][
                    : choice([1, 3, 5, 6])
                ],
                clicks=random_number(),
                impressions=random_number(),
                ctr=choice([0.5, "NaN"]),
                position=random_number(),
            )
        if feed == "store_orders":
            node = sample_fields(
                id=choice([None, "", *map(str, range(20, 30))]),
                name=choice([None, "", "#1"]),
                createdAt=iso_date and f"{iso_date}T01:00:00+09:00",
                displayFinancialStatus=choice([None, "PAID"]),
                landingPageUrl=choice(PATHS),
                currentTotalPriceSet=make_price_set(),
                currentTotalTaxSet=make_price_set(),
            )
            return sample_fields(node=node)
        return sample_fields(
            segments={"date": iso_date},
            campaign=sample_fields(
                id=choice([1, "2", 9_007_199_254_740_993]), name=choice(TEXTS)
            ),
            ad_group=sample_fields(id=choice([1, 2]), name=choice(TEXTS)),
            search_term_view=sample_fields(search_term=choice(TEXTS)),
            expanded_landing_page_view=sample_fields(expanded_final_url=choice(PATHS)),
            metrics=sample_fields(
                impressions=random_number(),
                clicks=random_number(),
                cost_micros=choice([None, 1, 25_000_000, 123_456_789_012_345]),
                conversions=choice([0.1234567, 1e-9, random_number()]),
                conversions_value=random_number(),
            ),
        )

    records = [
        make_record(day)
        for day in [None, *days(str(start_date - timedelta(days=1)), 6) * 2]
    ]
    if feed == "store_orders":
        return {"data": {"orders": {"edges": records}}}
    return {"results" if feed.startswith("ad_") else "rows": records}
