"""Streaming jobs. Each returns its published table once the stream stops.

Rerunning a job with the same ``output`` resumes it and reads only new files.

Each micro-batch either appends to a table or reads and rewrites only the partitions containing its
keys. For jobs that take ``buckets``, use several times the number of stores updated per batch.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import last_complete_day
from tillwise.operators import ads, periods, sales
from tillwise.operators.acquisition import add_failure_reason
from tillwise.operators.decoding import decode
from tillwise.operators.relational import (
    STORE_KEY,
    STORE_DAY_KEY,
    project,
    union_by_name,
)
from tillwise.rules import EXPORT_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import stream_feed
from tillwise.sources.merging import (
    NUM_BUCKETS,
    Partitioning,
    append,
    partition_by_bucket,
    partition_by_week,
    merge_partitions,
    upsert,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillwise.sources.releases import Release
from tillwise.sources.schemas import CORE_FEEDS
from tillwise.sources.scratch import run_concurrently, materialize
from tillwise.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, publish_stream

_RESPONSE_KEYS = ["response_id"]
_ORDER_VERSION_KEYS = [*sales.ORDER, "landed_at"]


def stream_search_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate and decode incoming search responses, quarantining invalid ones with a reason."""
    responses_df = stream_feed(spark, source, "api_responses", pace.files_per_batch)

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        # Duplicates can arrive arbitrarily late, so track seen IDs in a table, not unbounded state.
        new_df = batch_df.dropDuplicates([*_RESPONSE_KEYS, "problem"])
        if "seen_responses" in release.tables:
            # IDs mostly increase, so filtering on the batch minimum skips nearly all seen IDs.
            (min_response_id,) = batch_df.selectExpr("nvl(min(response_id), 0)").first()
            seen_df = release.read("seen_responses").filter(
                f"response_id >= {min_response_id}"
            )
            new_df = null_safe_anti_join(
                new_df,
                null_safe_semi_join(seen_df, batch_df, _RESPONSE_KEYS),
                _RESPONSE_KEYS,
            )
        new_df = materialize(new_df)
        lineage_columns = ["response_id", "record_no", "store_id", "attempt"]
        outputs = {
            "search_records": decode(
                new_df.filter("problem IS NULL"), "organic_search", lineage_columns
            ),
            "search_quarantine": new_df.filter("problem IS NOT NULL"),
            "seen_responses": new_df.select(*_RESPONSE_KEYS),
        }
        run_concurrently(
            spark, *(partial(append, release, *table) for table in outputs.items())
        )

    validated_df = add_failure_reason(responses_df.filter("feed = 'organic_search'"))
    release = publish_stream(
        validated_df, "search_records", output, process_batch, pace
    )
    return release.read("search_records")


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update each store's daily order count and sales as orders arrive."""
    daily_df = sales.sales_per_day(
        stream_feed(spark, source, "store_orders", pace.files_per_batch)
    )
    return _upsert_stream(
        daily_df,
        "sales_per_day",
        STORE_DAY_KEY,
        partition_by_week("report_date"),
        output,
        pace,
    )


def stream_daily_site_roi(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update daily revenue versus ad spend, regardless of which feed arrives first."""
    daily_df = sales.daily_site_roi(
        stream_feed(spark, source, "store_daily", pace.files_per_batch),
        stream_feed(spark, source, "ad_group_days", pace.files_per_batch),
    )
    return _upsert_stream(
        daily_df,
        "daily_site_roi",
        STORE_DAY_KEY,
        partition_by_week("report_date"),
        output,
        pace,
    )


def stream_report_readiness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Track core feed coverage to determine if, and for which week, each store's report can run."""
    feeds = {
        name: stream_feed(spark, source, name, pace.files_per_batch)
        for name in CORE_FEEDS
    }
    partitioning = partition_by_bucket(STORE_KEY, buckets)

    def refresh_readiness(release: Release, affected: set[str] | None = None) -> None:
        bitmaps_df = release.read("feed_coverage", affected)
        readiness_df = periods.report_readiness(bitmaps_df, last_complete_day(run_date))
        release.write_parts(
            "report_readiness", readiness_df, partitioning.label, affected, gather=True
        )
        release.notes["readiness_on"] = run_date.isoformat()

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        def merge_bitmaps(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                null_safe_anti_join(existing_df, batch_df, ["store_id", "block"]),
                batch_df,
            )

        affected = merge_partitions(
            release, "feed_coverage", batch_df, partitioning, merge_bitmaps
        )
        same_run_date = release.notes.get("readiness_on") == run_date.isoformat()
        refresh_readiness(
            release,
            (
                affected
                if same_run_date and partitioning.splits(release, "report_readiness")
                else None
            ),
        )

    release = publish_stream(
        periods.build_coverage_bitmaps(feeds),
        "feed_coverage",
        output,
        process_batch,
        pace,
    )
    if release.notes["readiness_on"] != run_date.isoformat():
        # Previously ingested days can make a store ready once the run date has moved past them.
        refresh_readiness(release)
        release.publish()
    return release.read("report_readiness")


def stream_order_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each order's latest state as duplicate, updated and late versions arrive.

    Orders are spread evenly under any partitioning, so even a small batch would rewrite every
    partition. The job uses merge-on-read instead: batches are appended to ``order_versions``, and
    ``read_order_status`` selects the latest version. Duplicates are dropped during compaction.
    """
    orders_df = stream_feed(spark, source, "store_orders", pace.files_per_batch)

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        versions_df = sales.order_versions(batch_df)
        append(release, "order_versions", versions_df, compact=sales.order_versions)

    states_df = project(orders_df, *_ORDER_VERSION_KEYS, *sales.ORDER_STATE_COLUMNS)
    return read_order_status(
        publish_stream(states_df, "order_status", output, process_batch, pace)
    )


def read_order_status(release: Release) -> DataFrame:
    """Return one row per order published by ``stream_order_status``, even while it is running."""
    return sales.order_status(sales.order_versions(release.read("order_versions")))


def stream_ads_diagnosis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    rules: Rules = DEFAULT_RULES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update ad group totals and high-spend flags without rereading old ad rows."""
    table_name = "ad_group_diagnoses"
    keys = [*STORE_KEY, *ads.AD_GROUP_COLUMNS]
    ads_df = stream_feed(spark, source, "ad_group_days", pace.files_per_batch)
    measures = ("clicks", "cost", "conversions", "conversion_value", "roas")
    totals_df = project(
        ads.aggregate_ads(ads_df, ads.AD_GROUP_COLUMNS), *keys, *measures
    )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        def merge_ad_groups(existing_df: DataFrame) -> DataFrame:
            # One ad group's cost shifts its store's threshold, so re-diagnose the other groups too.
            unchanged_df = null_safe_anti_join(
                project(existing_df, *keys, *measures), batch_df, keys
            )
            return ads.diagnose_ad_groups(union_by_name(unchanged_df, batch_df), rules)

        merge_partitions(
            release,
            table_name,
            batch_df,
            partition_by_bucket(STORE_KEY, buckets),
            merge_ad_groups,
        )

    return publish_stream(totals_df, table_name, output, process_batch, pace).read(
        table_name
    )


def _upsert_stream(
    stream_df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    partitioning: Partitioning,
    output: str | None,
    pace: Pace,
) -> DataFrame:
    """Upsert each micro-batch of a streaming aggregate into a stored table."""

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        upsert(release, table_name, batch_df, keys, partitioning)

    return publish_stream(stream_df, table_name, output, process_batch, pace).read(
        table_name
    )
