"""Jobs that publish feeds as date-filtered tables, zero-filled series, listings or CSV."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import lookback_range
from tillwise.functions.sql import day, quote, quote_all
from tillwise.operators import quality, sales
from tillwise.operators.exports import list_exports, parse_feed_exports, explode_exports
from tillwise.operators.places import filter_by_row_location
from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.rules import EXPORT_DATE
from tillwise.sources.feeds import Feeds, cast_to_stored_schema, parse_text_columns
from tillwise.sources.files import load_feed_csv
from tillwise.sources.merging import null_safe_semi_join
from tillwise.sources.releases import Release, publish_tables, publishing
from tillwise.sources.schemas import FEED_DATE_EXPRS, FEEDS, MEASURED_FEEDS
from tillwise.sources.scratch import run_concurrently, materialize
from tillwise.sources.storage import StoragePath
from tillwise.sources.stored_feeds import StoredFeed

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 90

_IMPORTED_COLUMNS = """
    store_id feed report_date channel landing_page sessions engaged_sessions conversions
    ecommerce_purchases total_revenue event_name event_count page query country device clicks
    impressions ctr position campaign_id campaign_name ad_group_id ad_group_name search_term
    landing_page_url cost conversion_value created_at order_id order_name currency subtotal_price
    total_price total_tax financial_status fulfillment_status source_name landing_site
    referring_site orders total_sales
""".split()


def lookback_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Publish dated feeds filtered to the lookback window, and report counts of all excluded rows.

    The window ends the day before the run date. Explicit dates apply only if both are given.
    """
    window = lookback_range(run_date, lookback_days, start_date, end_date)
    feeds = Feeds(spark, source)
    filtered_feeds = {
        name: quality.filter_date_range(feeds[name], name, *window)
        for name in FEED_DATE_EXPRS
    }
    publish_tables(spark, output, filtered_feeds)
    return quality.count_rows_by_window(feeds, *window)


def daily_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = EXPORT_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish daily orders and sales per store over the lookback window, zero-filling gaps."""
    first_day, last_day = lookback_range(run_date, lookback_days)
    feeds = Feeds(spark, source)
    orders_df = feeds["store_orders"]
    stores_df = union_by_name(
        feeds["stores"].select(*STORE_KEY), orders_df.select(*STORE_KEY)
    ).distinct()
    date_ranges_df = with_columns(
        stores_df, start_date=day(first_day), end_date=day(last_day)
    )
    daily_sales_df = sales.daily_sales(orders_df, date_ranges_df)
    return publish_tables(spark, output, {"daily_sales": daily_sales_df}).read(
        "daily_sales"
    )


def order_listing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the full list of orders with their date, name, total and statuses."""
    listing_df = sales.order_listing(Feeds(spark, source)["store_orders"])
    return publish_tables(spark, output, {"order_listing": listing_df}).read(
        "order_listing"
    )


def feed_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None, feed: str = "ad_terms"
) -> DataFrame:
    """Publish a feed as CSV and read it back. Lossless, except that empty strings become null."""
    release = publish_tables(spark, output, {feed: Feeds(spark, source)[feed]}, "csv")
    return load_feed_csv(spark, release.paths(feed)[0], FEEDS[feed], one_header=True)


def import_store_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import the CSV files in the ``store_exports`` table into the feeds, and return their rows.

    A store's files for a feed are unioned and overwrite its existing rows in that feed; all other
    rows are preserved. An empty file with no header logs a warning and overwrites nothing.
    """
    with publishing(spark, output) as release:
        write_imports(release, Feeds(spark, source).placed("store_exports"))

    def read_imported_rows(feed: str) -> DataFrame:
        imported_df = StoredFeed(release, feed).read().filter("origin = 'import'")
        current_import_df = null_safe_semi_join(
            imported_df, _stores_with_readable_files(release, feed), STORE_KEY
        )
        return with_columns(
            parse_text_columns(current_import_df, feed), feed=quote(feed)
        )

    return project(
        union_by_name(*map(read_imported_rows, MEASURED_FEEDS)), *_IMPORTED_COLUMNS
    )


def write_imports(release: Release, exports_df: DataFrame) -> None:
    """Import export files into a release's feeds, and record them in ``imported_files``.

    ``exports_df`` must include row locations. File contents are scanned twice: once to build the
    listing, and once to split them into records for all feeds.
    """
    exports_df = exports_df.filter(f"feed IN ({quote_all(MEASURED_FEEDS)})")
    release.write("imported_files", list_exports(exports_df))
    readable_df = filter_by_row_location(
        exports_df, release.read("imported_files").filter("readable")
    )
    records_df = materialize(explode_exports(readable_df), partition_by="feed")

    def import_feed(feed: str) -> None:
        _overwrite_store_rows(
            release,
            feed,
            parse_feed_exports(records_df, feed),
            _stores_with_readable_files(release, feed),
        )

    log_warnings = partial(_warn_missing_feeds, release.read("imported_files"))
    run_concurrently(
        release.spark,
        log_warnings,
        *(partial(import_feed, feed) for feed in MEASURED_FEEDS),
    )


def import_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    store_id: int,
    files: Mapping[str, str],
) -> DataFrame:
    """Import one store's CSV exports into the feeds at ``output``, and return row counts per feed.

    ``files`` maps each feed to its file in ``source``. The files need no ``store_id`` column and
    may use the providers' column names. Re-importing a store overwrites only that store's rows.
    An order with a null ``landed_at`` defaults to its file's modification time.
    """

    def read_export(feed: str, path: StoragePath) -> DataFrame:
        df = with_columns(
            load_feed_csv(spark, path.uri, FEEDS[feed]), store_id=f"{store_id}L"
        )
        if "landed_at" in df.columns and path.exists():
            return with_columns(
                df, landed_at=f"nvl(landed_at, timestamp_millis({path.changed_at()}))"
            )
        return df

    exports_by_feed = {
        feed: read_export(feed, StoragePath(spark, source) / file)
        for feed, file in files.items()
    }
    with publishing(spark, output) as release:
        for feed, df in exports_by_feed.items():
            _overwrite_store_rows(
                release, feed, parse_text_columns(df, feed), df.limit(1)
            )
    imported_dfs = (
        project(df, feed=quote(feed)) for feed, df in exports_by_feed.items()
    )
    return union_by_name(*imported_dfs).groupBy("feed").count()


def _stores_with_readable_files(release: Release, feed: str) -> DataFrame:
    return release.read("imported_files").filter(f"feed = {quote(feed)} AND readable")


def _overwrite_store_rows(
    release: Release, feed: str, df: DataFrame, stores_df: DataFrame
) -> None:
    """Overwrite the given stores' rows in a feed with typed rows, creating the feed if needed."""
    stored_feed = StoredFeed(release, feed)
    imported_df = with_columns(cast_to_stored_schema(df, feed), origin="'import'")
    if feed not in release.tables:
        stored_feed.rewrite(imported_df)
        return
    if not stored_feed.exists():
        stored_feed.take_over(cast_to_stored_schema(release.read(feed), feed))
    stored_feed.replace_stores(stores_df, imported_df)


def _warn_missing_feeds(files: DataFrame) -> None:
    has_feed_exprs = {feed: f"any(feed = {quote(feed)})" for feed in MEASURED_FEEDS}
    coverage_df = aggregate_by(
        files, STORE_KEY, empty="count_if(NOT readable)", **has_feed_exprs
    )
    missing_count_exprs = {feed: f"count_if(NOT {feed})" for feed in MEASURED_FEEDS}
    counts = aggregate_by(
        coverage_df, [], empty="sum(empty)", **missing_count_exprs
    ).first()
    if counts["empty"]:
        log.warning("%d exported files are empty, and were left out", counts["empty"])
    if missing := [
        f"{feed} from {counts[feed]}" for feed in MEASURED_FEEDS if counts[feed]
    ]:
        log.warning(
            "Some stores sent only some feeds. Missing are: %s", ", ".join(missing)
        )
