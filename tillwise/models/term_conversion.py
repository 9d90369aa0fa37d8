"""Word-level conversion rate model, trained on the paid search terms of all stores."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillwise.functions.numbers import amount_total, ratio, total
from tillwise.functions.sql import day
from tillwise.functions.text import words
from tillwise.operators.keywords import add_keyword
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.search import STORE_KEYWORD_KEYS
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize_if_large

# Smoothing prior: a word needs about this many observed or expected conversions before it has
# much effect on a prediction.
_PRIOR_CONVERSIONS = 5


@dataclass(frozen=True)
class WordModel:
    """Predicts a keyword's conversion rate as the base rate times its best and worst word lifts.

    Multiplying the lifts of all words would double-count phrases such as "buy online".
    """

    base_rate: float
    lifts: DataFrame

    @classmethod
    def fit(cls, terms: DataFrame) -> "WordModel":
        """Estimate each word's lift as observed over expected conversions, smoothed towards 1."""
        term_totals = aggregate_by(
            terms.filter("clicks > 0"),
            ["search_term"],
            clicks=total("clicks"),
            conversions=f"greatest({total('conversions')}, 0)",
        )
        examples = materialize_if_large(add_keyword(term_totals, "search_term"))
        base_rate = project(examples, ratio("sum(conversions)", "sum(clicks)")).first()[
            0
        ]
        lift = ratio(
            f"sum(conversions) + {_PRIOR_CONVERSIONS}",
            f"sum(clicks) * {base_rate}D + {_PRIOR_CONVERSIONS}",
        )
        by_word = with_columns(examples, word=f"explode({words('keyword')})")
        return cls(
            base_rate, materialize_if_large(aggregate_by(by_word, ["word"], lift=lift))
        )

    def predict(self, keywords: DataFrame) -> DataFrame:
        """Add ``predicted_rate`` to distinct rows with a ``keyword``; new words are neutral."""
        by_word = with_columns(keywords, word=f"explode_outer({words('keyword')})")
        with_lifts = lookup(by_word, self.lifts, ["word"], spread_by=["keyword"])
        rate = f"{self.base_rate}D * greatest(max(lift), 1D) * least(min(lift), 1D)"
        return aggregate_by(
            with_lifts, keywords.columns, predicted_rate=f"least({rate}, 1D)"
        )


def score_keywords(terms: DataFrame, search: DataFrame, test_start: date) -> DataFrame:
    """Return every paid and organic keyword with its predicted rate and holdout-period results."""
    model = WordModel.fit(terms.filter(f"report_date < {day(test_start)}"))
    test_filter = f"clicks > 0 AND report_date >= {day(test_start)}"
    paid_queries = aggregate_by(
        terms.withColumnRenamed("search_term", "query"),
        ["store_id", "query"],
        clicks=total("clicks", test_filter),
        conversions=total("conversions", test_filter),
    )
    keywords = aggregate_by(
        add_keyword(
            union_by_name(paid_queries, project(search, "store_id", "query").distinct())
        ),
        STORE_KEYWORD_KEYS,
        paid="count(clicks) > 0",
        test_clicks=total("clicks"),
        test_conversions=amount_total("conversions"),
    )
    return model.predict(keywords)
