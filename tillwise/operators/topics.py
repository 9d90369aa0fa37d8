"""Cluster keywords into topics based on the pages where they receive clicks."""

from pyspark.sql import DataFrame

from tillwise.operators.components import MAX_EDGES_PER_TASK, connected_components
from tillwise.operators.keywords import aggregate_keyword_pages
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.search import STORE_KEYWORD_KEYS
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize


def cluster_keywords(
    search_df: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each clicked keyword with its topic, a connected component of the keyword-page graph.

    Each keyword gets one representative page, with edges to its other pages. The resulting
    page-only graph is much smaller than a keyword graph and avoids generating keyword pairs.
    """
    keyword_pages_df = materialize(
        aggregate_keyword_pages(search_df.filter("clicks > 0")).drop("impressions")
    )
    keywords_df = aggregate_by(
        keyword_pages_df, STORE_KEYWORD_KEYS, node="min(page)", clicks="sum(clicks)"
    )
    page_pairs_df = lookup(
        keyword_pages_df,
        keywords_df.drop("clicks"),
        STORE_KEYWORD_KEYS,
        spread_by=["page"],
        salts=2,
    )
    edges_df = project(
        page_pairs_df.filter("page <> node"), "store_id", "node", other="page"
    ).distinct()
    page_components_df = materialize(connected_components(edges_df, edges_per_task))

    topic_keys = ["store_id", "component"]
    keyword_components_df = with_columns(
        lookup(
            keywords_df,
            page_components_df,
            ["store_id", "node"],
            spread_by=["keyword"],
            salts=2,
        ),
        component="coalesce(component, node)",
    )
    topics_df = aggregate_by(
        union_by_name(keyword_components_df, page_components_df),
        topic_keys,
        topic="min(keyword)",
        topic_keywords="count(keyword)",
        topic_pages="greatest(count_if(keyword IS NULL), 1)",
        topic_clicks="sum(clicks)",
    )
    members_df = project(keyword_components_df, *topic_keys, "keyword")
    return lookup(
        members_df, topics_df, topic_keys, spread_by=["keyword"], salts=2
    ).drop("component")
