"""Near-duplicate detection for embeddings, using a product-quantized inverted index.

Identical vectors are deduplicated before indexing. The index is trained on a sample
(``quantizers``) and queried with every distinct vector (``list_search``), and the resulting links
are grouped into connected components.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

from pyspark.sql import DataFrame

from tillwise.llm.documents import (
    PARTITION_ID_EXPR,
    sample_by_min_hash,
    settle,
    materialize_result,
)
from tillwise.llm.list_search import index_vectors, search_lists, to_unit_vectors
from tillwise.llm.quantizers import (
    PQ_CODEBOOK_SIZE,
    SAMPLES_PER_CODEWORD,
    InvertedIndex,
)
from tillwise.operators.components import connected_components
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup

# array_contains returns false here only if the array contains neither NaN nor null.
_VALID_VECTOR_CONDITION = """array_contains(vector, float('nan')) IS FALSE
    AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('inf'))"""
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class VectorSearchConfig:
    """The similarity threshold and index sizing for near-duplicate search.

    The index is trained on at most ``sample_size`` vectors, the only ones collected to the driver.
    For n vectors it has sqrt(n) inverted lists, or more if they would exceed ``list_size``. Enough
    lists are probed to reach ``recall`` for pairs at exactly ``min_cosine``; recall is higher for
    more similar pairs. A tile has up to ``tile_size`` members and 32 times as many codes.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    sample_size: int = 1 << 16
    list_size: int = 512
    tile_size: int = 4096

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("min_cosine and recall must be above 0, and at most 1")
        if min(self.sample_size, self.list_size, self.tile_size) < 1:
            raise ValueError("The sizes must be positive")


def group_near_vectors(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if the index returns them as a candidate pair and the cosine similarity of
    their ``embedding`` arrays is at least ``min_cosine``. Each connected component is identified by
    its smallest id, and that id is kept.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Nor are vectors of different dimensions; each dimension with multiple rows gets its own index.
    Null ids sort last, so ``component_id`` is null only if all ids in the component are null.
    Duplicate rows link to each other and each get a result row. Other columns are not read, and
    empty input produces an empty result.
    """
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    typed = project(
        embeddings, vec_id="bigint(vec_id)", vector=f"embedding::array<{element_type}>"
    )
    vectors = with_columns(
        typed,
        dimensions=f"if({_VALID_VECTOR_CONDITION}, size(vector), 0)",
        digest_high="xxhash64(vector)",
        digest_low="xxhash64(1, vector)",
    )
    metadata = settle(vectors.drop("vector"))
    valid_df = with_columns(metadata.filter("dimensions > 0"), part=PARTITION_ID_EXPR)
    dimension_counts = aggregate_by(
        valid_df,
        ["dimensions"],
        distinct="count(DISTINCT digest_high, digest_low)",
        size="count(*)",
    )
    cluster_dfs = [
        materialize_result(
            metadata.sparkSession,
            partial(_cluster_vectors, vectors, dimensions, distinct, search),
        )
        for dimensions, distinct, _ in sorted(
            dimension_counts.filter("size > 1").collect()
        )
    ]
    result = with_columns(metadata, n_links="0L", leader="vec_id")
    if cluster_dfs:
        clustered = lookup(
            valid_df, union_by_name(*cluster_dfs), _DIGEST_COLUMNS, ["vec_id", "part"]
        )
        result = union_by_name(result.filter("dimensions = 0"), clustered)
    return project(
        with_columns(result, component_id="nvl(leader, vec_id)"),
        "vec_id",
        "nvl(n_links, 0L) AS n_links",
        "component_id",
        kept="vec_id <=> component_id",
    )


def fit_index(
    vectors: DataFrame, distinct: int, search: VectorSearchConfig
) -> InvertedIndex:
    """Train an index on a sample of the vectors with the smallest ``digest_high``.

    ``distinct`` is the number of distinct vectors in the input.
    """
    num_codewords = ceil(sqrt(max(sqrt(distinct), distinct / search.list_size)))
    sample_size = min(
        search.sample_size, SAMPLES_PER_CODEWORD * max(num_codewords, PQ_CODEBOOK_SIZE)
    )
    sample = sample_by_min_hash(vectors, "digest_high", distinct, sample_size).select(
        "vector"
    )
    unit_vectors = to_unit_vectors(sample.toArrow()["vector"])
    # A dense cluster gets a hub if it is large enough to fill a tile by itself.
    min_hub_fraction = search.tile_size / distinct
    return InvertedIndex.fit(
        unit_vectors, num_codewords, search.min_cosine, search.recall, min_hub_fraction
    )


def _cluster_vectors(
    vectors: DataFrame, dimensions: int, distinct: int, search: VectorSearchConfig
) -> DataFrame:
    """Return ``n_links`` and ``leader`` for the linked or duplicated vectors of one dimension."""
    vectors = vectors.filter(f"dimensions = {dimensions}")
    index = fit_index(vectors, distinct, search)
    deduplicated = aggregate_by(
        vectors,
        _DIGEST_COLUMNS,
        vector="any_value(vector)",
        copies="count(*)",
        least="min(vec_id)",
    )
    nodes = index_vectors(deduplicated, index)
    links = search_lists(nodes, index, search.tile_size)
    # Connected components are computed per store, so give the whole table a single store_id.
    edges = project(
        links.filter("node <> other"), "node", "other", store_id="0L"
    ).distinct()
    link_counts = aggregate_by(links, ["node"], links="sum(links)")
    components = connected_components(edges).join(link_counts, "node")
    labeled = settle(
        project(
            nodes.join(components, "node", "left").filter(
                "links IS NOT NULL OR copies > 1"
            ),
            *_DIGEST_COLUMNS,
            "least",
            component="nvl(component, node)",
            n_links="nvl(links, 0) + copies - 1",
        )
    )
    representatives = aggregate_by(labeled, ["component"], leader="min(least)")
    return lookup(labeled, representatives, ["component"], _DIGEST_COLUMNS).select(
        *_DIGEST_COLUMNS, "n_links", "leader"
    )
