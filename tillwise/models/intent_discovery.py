"""Discover new intent groups among queries that a store's term lists classify as generic.

Queries that lead to the same page tend to share the word that carries the intent, such as
"compass", and to differ in modifiers such as "best" or "sale". A word's cohesion is the probability
that another keyword for the same page also contains it, and each generic keyword is grouped under
its most cohesive word. Cohesion is computed from per-page counts, avoiding a keyword self-join.
"""

from pyspark.sql import DataFrame

from tillwise.functions.numbers import ratio
from tillwise.functions.sql import quote, record
from tillwise.functions.text import keyword, words
from tillwise.functions.urls import strip_fragment
from tillwise.operators.relational import STORE_KEY, with_columns, project, aggregate_by
from tillwise.operators.search import (
    GENERIC,
    INTENTS,
    QUERY_PAGE_KEYS,
    STORE_KEYWORD_KEYS,
    VOLUME_AGGS,
    with_intent,
)
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

_MIN_COHESION = 0.15
# Minimum share of other keywords on the same pages that must have an intent to assign it to a word.
_MIN_AFFINITY = 0.3
# Smoothing term added to a word's occurrence count, so rare words don't look cohesive by chance.
_PRIOR_OCCURRENCES = 1

_PAGE_KEY = ["store_id", "page"]
_WORD_KEY = ["store_id", "word"]


def discover_intents(search_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Group generic keywords by a shared ``term`` and return one row per store and group.

    ``proposed_list`` is the term list that the term should be added to, or ``new_category``, and
    ``affinity`` scores the evidence for that list. Keywords with no cohesive word fall into the
    null-term group, which also includes the volume of anonymized and blank queries. The groups
    therefore cover all of a store's generic rows; pages, when present, only determine cohesion.
    """
    normalized_df = with_columns(
        aggregate_by(search_df, QUERY_PAGE_KEYS, **VOLUME_AGGS),
        keyword=f"nullif({keyword('query')}, '')",
        page=strip_fragment("page"),
    )
    keyword_volume_df = aggregate_by(
        normalized_df, [*STORE_KEYWORD_KEYS, "page"], **VOLUME_AGGS
    )
    keyword_pages_df = materialize(
        with_intent(with_columns(keyword_volume_df, query="keyword"), stores_df).drop(
            "query"
        )
    )
    generic_df = aggregate_by(
        keyword_pages_df.filter(f"intent = {quote(GENERIC)}"),
        STORE_KEYWORD_KEYS,
        **VOLUME_AGGS,
    )
    candidates_df = lookup(
        with_columns(generic_df, word=f"explode_outer({words('keyword')})"),
        _build_word_profiles(keyword_pages_df.filter("page <> ''")).filter(
            f"profile.cohesion >= {_MIN_COHESION}"
        ),
        _WORD_KEY,
        spread_by=["keyword"],
        salts=2,
    )
    assigned_df = aggregate_by(
        candidates_df, generic_df.columns, profile="max(profile)"
    )
    groups_df = aggregate_by(
        project(assigned_df, *generic_df.columns, "profile.*"),
        ["store_id", "term", "cohesion", "closest"],
        keywords="count(keyword)",
        **VOLUME_AGGS,
        example_keyword="max(nvl2(keyword, struct(impressions, keyword), NULL)).keyword",
    )
    store_names_df = project(
        stores_df, "store_id", name_words=words("lower(store_name)")
    )
    is_brand_expr = "array_contains(name_words, term)"
    return project(
        lookup(groups_df, store_names_df, STORE_KEY, spread_by=["term"]),
        "store_id",
        "term",
        f"""CASE
            WHEN {is_brand_expr} THEN 'brand_terms'
            WHEN closest.affinity >= {_MIN_AFFINITY} THEN closest.list
            WHEN term IS NOT NULL THEN 'new_category'
        END AS proposed_list""",
        f"if({is_brand_expr}, 1D, closest.affinity) AS affinity",
        "cohesion",
        "keywords",
        *VOLUME_AGGS,
        "example_keyword",
    )


def _build_word_profiles(keyword_pages_df: DataFrame) -> DataFrame:
    """Compute each word's cohesion and the term list most often matched by keywords on its pages."""
    intent_count_aggs = {
        intent: f"count_if(intent = {quote(intent)})" for intent in INTENTS
    }
    page_counts_df = aggregate_by(
        keyword_pages_df, _PAGE_KEY, fellows="count(*) - 1", **intent_count_aggs
    )
    word_counts_df = aggregate_by(
        with_columns(keyword_pages_df, word=f"explode({words('keyword')})"),
        [*_PAGE_KEY, "word"],
        uses="count(*)",
        generic_uses=f"count_if(intent = {quote(GENERIC)})",
    )

    def weighted_share_sql(
        weight_col: str, match_count_expr: str, prior_count: int
    ) -> str:
        mean_expr = ratio(
            f"sum({weight_col} * {ratio(match_count_expr, 'fellows')})",
            f"sum({weight_col}) + {prior_count}",
        )
        return f"round({mean_expr}, 9)"

    affinity_exprs = (
        record(
            {
                "affinity": weighted_share_sql("generic_uses", intent, 0),
                "list": quote(f"{intent}_terms"),
            }
        )
        for intent in INTENTS
    )
    profile_fields = {
        "cohesion": weighted_share_sql("uses", "uses - 1", _PRIOR_OCCURRENCES),
        "term": "word",
        "closest": f"greatest({', '.join(affinity_exprs)})",
    }
    return aggregate_by(
        lookup(word_counts_df, page_counts_df, _PAGE_KEY, spread_by=["word"]),
        _WORD_KEY,
        profile=record(profile_fields),
    )
