"""Jobs that build, publish and read the four marts together."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import ads, overview, pages, search, traffic
from tillwise.operators.relational import STORE_KEY
from tillwise.operators.skew import lookup
from tillwise.rules import DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds, Tables
from tillwise.sources.files import empty_table
from tillwise.sources.releases import Release, publishing
from tillwise.sources.schemas import MARTS
from tillwise.sources.scratch import run_concurrently

log = logging.getLogger(__name__)


def build_marts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "csv",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the four marts in one release and return each mart's status per store."""
    feeds = Feeds(spark, source)
    with publishing(spark, output) as release:
        write_marts(release, feeds, file_format, rules)
    return overview.compute_mart_status(read_marts(release), feeds["stores"])


def build_all_marts(
    feeds: Tables, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the four marts, keyed by name."""
    return {name: builder() for name, builder in _mart_builders(feeds, rules).items()}


def write_marts(
    release: Release,
    feeds: Tables,
    file_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
    only: DataFrame | None = None,
) -> None:
    """Write the marts for the stores in ``only``, or for all stores by default.

    CSV output is meant for human readers, so it is sorted with each store's top rows first.
    """

    def write_mart(name: str, builder: Callable[[], DataFrame]) -> None:
        mart_df = (
            builder() if only is None else filter_mart_by_stores(name, builder(), only)
        )
        release.write(
            name,
            _sort_mart(name, mart_df) if file_format == "csv" else mart_df,
            file_format,
        )

    builders = _mart_builders(feeds, rules)
    build_ads = builders.pop("ads_diagnosis")
    build_channels = builders.pop("channel_performance")

    def write_ads_then_channels() -> None:
        write_mart("ads_diagnosis", build_ads)
        write_mart(
            "channel_performance",
            partial(build_channels, release.read("ads_diagnosis")),
        )

    independent_writes = (
        partial(write_mart, name, builder) for name, builder in builders.items()
    )
    run_concurrently(release.spark, write_ads_then_channels, *independent_writes)


def filter_mart_by_stores(
    name: str, mart_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Filter a mart to the given stores."""
    _, dimension_cols = overview.MART_SORT_COLUMNS[name]
    return lookup(
        mart_df,
        stores_df.select(*STORE_KEY),
        STORE_KEY,
        spread_by=dimension_cols,
        how="semi",
    )


def read_marts(release: Release) -> dict[str, DataFrame]:
    """Read a release's marts, keyed by name. Warn and use an empty DataFrame if one is missing."""

    def read_mart(name: str) -> DataFrame:
        if name in release.tables:
            return release.read(name)
        log.warning("%s has no mart %s; treating it as empty", release.location, name)
        return empty_table(release.spark, MARTS[name])

    return {name: read_mart(name) for name in MARTS}


def _mart_builders(feeds: Tables, rules: Rules) -> dict[str, Callable[..., DataFrame]]:
    return {
        "channel_performance": partial(traffic.channel_mart, feeds),
        "landing_page_performance": lambda: pages.build_landing_mart(feeds, rules),
        "ads_diagnosis": lambda: ads.build_ads_mart(feeds["ad_group_days"], rules),
        "search_opportunities": lambda: search.build_search_mart(
            feeds["organic_search"], feeds["ad_terms"], rules
        ),
    }


def _sort_mart(name: str, mart_df: DataFrame) -> DataFrame:
    measure_cols, dimension_cols = overview.MART_SORT_COLUMNS[name]
    section_cols = ["opportunity_type"] if "opportunity_type" in MARTS[name] else []
    return mart_df.orderBy(
        "store_id", *section_cols, *map(F.desc, measure_cols), *dimension_cols
    )
