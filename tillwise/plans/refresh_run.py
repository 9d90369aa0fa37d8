"""Workflows that ingest a new fetch: weekly refresh, mart roll-forward and feed consolidation."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import lookback_range
from tillwise.functions.sql import first_matching_label
from tillwise.operators import overview, quality, refresh, sales
from tillwise.operators.acquisition import MAX_ATTEMPTS, FETCHED_FEEDS, OPTIONAL_FEEDS
from tillwise.operators.relational import STORE_KEY, join_on_store, project
from tillwise.plans.feeds.jobs import LOOKBACK_DAYS, write_imports
from tillwise.plans.intake.ingestion import Fetch, warn_of_optional_feeds, write_gate
from tillwise.plans.intake.merges import FeedUpdate, write_refreshed_feed
from tillwise.plans.marts.jobs import (
    build_all_marts,
    filter_mart_by_stores,
    read_marts,
    write_marts,
)
from tillwise.plans.rendering import validate_page_folder, write_pages
from tillwise.plans.weekly.jobs import write_weekly_reports
from tillwise.rules import FETCH_DATE, DEFAULT_RULES, Rules
from tillwise.sources.feeds import Feeds, Tables, cast_to_stored_schema
from tillwise.sources.merging import UNDATED_PARTITION
from tillwise.sources.releases import Release, publishing
from tillwise.sources.schemas import FEED_DATE_EXPRS, MARTS, MEASURED_FEEDS
from tillwise.sources.scratch import (
    run_concurrently,
    coalesce_if_small,
    materialize,
    scratch_scope,
)
from tillwise.sources.storage import StoragePath
from tillwise.sources.stored_feeds import StoredFeed, voided_stores

log = logging.getLogger(__name__)

STORED_FEEDS = ("stores", *MEASURED_FEEDS)
REQUIRED_OUTPUTS = (
    "acquisition_gate",
    "blocked_stores",
    *STORED_FEEDS,
    *MARTS,
    "weekly_reports",
    "pages",
    "coverage_gaps",
    "run_status",
)


def weekly_refresh_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = FETCH_DATE,
    responses: str | None = None,
    rules: Rules = DEFAULT_RULES,
    lookback_days: int | None = None,
    attempt_limit: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Validate the new fetch, refresh the feeds, build the marts and publish the weekly reports.

    Returns each store's status. Blocked stores retain their stored feeds but are excluded from
    the marts and reports. The output can be the source for the next run, which reads its fetch
    from the ``responses`` directory. An in-place run (output equals source) rewrites only the
    fetched weekly partitions. An optional feed is cleared if its fetch failed, and left unchanged
    if it was not fetched.

    The marts cover the full history, or only the last ``lookback_days`` if set. The feeds always
    retain the full history.

    Output becomes visible to readers only after every step completes. An interrupted run resumes
    after its last completed step, unless the input or any setting has changed.
    """
    stored_feeds = Feeds(spark, source)
    incoming_feeds = Feeds(spark, responses) if responses else stored_feeds
    responses_df = incoming_feeds.placed("api_responses")
    window = None if lookback_days is None else lookback_range(run_date, lookback_days)
    progress = Release(spark, output, manifests="_progress")
    validate_page_folder(progress)
    run_fingerprint = [run_date.isoformat(), repr(rules), lookback_days, attempt_limit]
    run_fingerprint += stored_feeds.signature() + (
        incoming_feeds.signature() if responses else []
    )
    if progress.notes.get("identity") != run_fingerprint:
        progress.tables = stored_feeds.tables_at(progress.location)
        progress.notes = {"identity": run_fingerprint, "done": []}

    steps = {
        "gate": partial(
            write_gate, progress, responses_df, stored_feeds["stores"], attempt_limit
        ),
        "feeds": partial(_refresh_feeds, progress, stored_feeds, responses_df),
        "marts": partial(_build_marts, progress, window, rules),
        "reports": partial(_build_reports, progress, run_date, rules),
    }
    for name, step in steps.items():
        if name in progress.notes["done"]:
            log.info("Step %s was finished before the stop", name)
            continue
        with scratch_scope(spark):
            step()
        progress.notes["done"].append(name)
        progress.publish()
    return _finalize_run(progress, run_date).read("run_status")


def roll_marts_forward(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = FETCH_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the marts for a new fetch's lookback window and diff the old and new findings.

    Only stores that pass the acquisition gate are included. The baseline findings come from the
    stored feeds, before the fetch is applied.
    """
    feeds = Feeds(spark, source)
    responses_df = feeds.placed("api_responses")
    with publishing(spark, output) as release:
        write_gate(release, responses_df, feeds["stores"])
        passed_stores_df = _read_passed_stores(release)
        refreshed_feeds = {name: feeds[name] for name in STORED_FEEDS}
        for update in _build_feed_updates(_load_validated_fetch(release, responses_df)):
            refreshed_feeds[update.feed] = update.applied_to(feeds[update.feed])
        recent_feeds = quality.filter_feeds_to_window(
            refreshed_feeds, *lookback_range(run_date, lookback_days)
        )
        write_marts(release, recent_feeds, rules=rules, only=passed_stores_df)
    old_marts = {
        name: filter_mart_by_stores(name, df, passed_stores_df)
        for name, df in build_all_marts(feeds, rules).items()
    }
    return overview.diff_findings(old_marts, read_marts(release))


def consolidate_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    attempt_limit: int = MAX_ATTEMPTS,
    compact: bool = False,
) -> DataFrame:
    """Merge the source's CSV exports, then its fetch, into one set of feeds and return the lineage.

    Feeds missing from the output are initialized from the source. A store's exports overwrite all
    its rows in the corresponding feeds. Its fetch then overwrites the fetched days, provided it
    passes the acquisition gate. The output can be the source for any report, and later imports and
    weekly runs update it in place. Rerunning with the same files is idempotent. Returns each day's
    ``origin``: stored, import or fetch.

    Rows replaced by an import are soft-deleted: they stay on disk and are filtered out on read.
    ``compact`` rewrites the feeds without them, which is worthwhile once many stores have
    re-imported.
    """
    feeds = Feeds(spark, source)
    responses_df = feeds.placed("api_responses")
    with publishing(spark, output) as release:
        stored_feeds = {name: StoredFeed(release, name) for name in STORED_FEEDS}
        if feeds.has("stores") or not stored_feeds["stores"].exists():
            stored_feeds["stores"].take_over(feeds["stores"])
        stores_df = stored_feeds["stores"].read()
        missing_feeds = stored_feeds.keys() - release.tables
        run_concurrently(
            spark,
            partial(write_gate, release, responses_df, stores_df, attempt_limit),
            *(
                partial(stored_feeds[name].take_over, feeds[name])
                for name in missing_feeds
            ),
        )
        write_imports(release, feeds.placed("store_exports"))
        _refresh_feeds(release, feeds, responses_df)
        if compact:
            run_concurrently(
                spark, *(stored_feeds[name].compact for name in MEASURED_FEEDS)
            )
    return refresh.summarize_feed_lineage(
        {name: stored_feeds[name].read() for name in MEASURED_FEEDS}
    )


def _load_validated_fetch(gated: Release, responses: DataFrame) -> Fetch:
    latest_attempts_df = coalesce_if_small(gated.read("fetch_attempts"))
    unblocked_attempts_df = latest_attempts_df.join(
        gated.read("blocked_stores"), STORE_KEY, "anti"
    )
    dated_feeds = [name for name in FETCHED_FEEDS if name in FEED_DATE_EXPRS]
    return Fetch(
        responses, gated.read("judged_responses"), unblocked_attempts_df, dated_feeds
    )


def _build_feed_updates(fetch: Fetch) -> list[FeedUpdate]:
    """Build an update for each dated feed. Orders are decoded once and reused for daily sales."""
    orders_df, _ = run_concurrently(
        fetch.attempts.sparkSession,
        partial(materialize, fetch.rows("store_orders")),
        partial(warn_of_optional_feeds, fetch),
    )
    order_ranges_df = fetch.ranges("store_orders")
    sales_feeds = {
        "store_orders": orders_df,
        "store_daily": sales.daily_sales(orders_df, order_ranges_df),
    }

    def build_update(name: str) -> FeedUpdate:
        if name in sales_feeds:
            return FeedUpdate(name, sales_feeds[name], order_ranges_df)
        failed_stores_df = fetch.failed(name) if name in OPTIONAL_FEEDS else None
        return FeedUpdate(name, fetch.rows(name), fetch.ranges(name), failed_stores_df)

    return list(map(build_update, FEED_DATE_EXPRS))


def _refresh_feeds(gated: Release, earlier: Tables, responses: DataFrame) -> None:
    updates = _build_feed_updates(_load_validated_fetch(gated, responses))
    undated_feeds = {
        name: StoredFeed(gated, name)
        for name in STORED_FEEDS
        if name not in FEED_DATE_EXPRS
    }
    run_concurrently(
        gated.spark,
        *(partial(write_refreshed_feed, gated, earlier, update) for update in updates),
        *(
            partial(feed.take_over, earlier[name])
            for name, feed in undated_feeds.items()
            if not feed.exists()
        ),
    )


def _build_marts(
    progress: Release, window: tuple[date, date] | None, rules: Rules
) -> None:
    if window:
        feeds = quality.filter_feeds_to_window(
            _read_stored_feeds(progress, since=window[0]), *window
        )
    else:
        feeds = _read_stored_feeds(progress)
    write_marts(progress, feeds, rules=rules, only=_read_passed_stores(progress))


def _build_reports(progress: Release, run_date: date, rules: Rules) -> None:
    feeds = _read_stored_feeds(progress)
    landing_mart_df = progress.read("landing_page_performance")
    passed_stores_df = _read_passed_stores(progress)
    write_weekly_reports(
        progress,
        feeds,
        landing_mart_df,
        run_date,
        rules,
        passed_stores_df,
        mart_is_written=True,
    )
    status_conditions = {
        "blocked": "NOT store_passed",
        "no_window": "current_end IS NULL",
    }
    status_df = project(
        join_on_store(_read_gate_results(progress), progress.read("weekly_reports")),
        "store_id",
        f"{first_matching_label(status_conditions, 'published')} AS status",
        "current_end",
        "current_week.revenue",
        "previous_week.revenue AS previous_revenue",
        *(
            f"current_week.{metric}"
            for metric in ("orders", "sessions", "ad_spend", "seo_clicks")
        ),
    )
    write_status = partial(progress.write, "run_status", status_df)
    run_concurrently(progress.spark, write_status, partial(write_pages, progress))


def _finalize_run(progress: Release, run_date: date) -> Release:
    """Publish the run, or raise if required outputs are missing. Clear the checkpoint either way."""
    missing = [
        name
        for name in REQUIRED_OUTPUTS
        if name not in progress.tables
        or not all(
            StoragePath(progress.spark, path).exists() for path in progress.paths(name)
        )
    ]
    release = Release(progress.spark, progress.location)
    if not missing:
        # Store tombstones from the feeds being replaced must not carry over to this run's feeds.
        for name in map(voided_stores, STORED_FEEDS):
            release.tables.pop(name, None)
        release.tables |= progress.tables
        release.notes["run_date"] = run_date.isoformat()
        release.publish()
    progress.tables, progress.notes = {}, {}
    progress.publish()
    if missing:
        raise FileNotFoundError(
            f"Nothing was published, as outputs are missing: {missing}"
        )
    return release


def _read_gate_results(progress: Release) -> DataFrame:
    """Return one gate result per store. Every feed's row repeats the result, so one feed suffices."""
    gate_df = progress.read("acquisition_gate")
    return project(gate_df.filter("feed = 'store_orders'"), "store_id", "store_passed")


def _read_passed_stores(progress: Release) -> DataFrame:
    return _read_gate_results(progress).filter("store_passed").select(*STORE_KEY)


def _read_stored_feeds(progress: Release, since: date = date.min) -> Tables:
    """Read the refreshed feeds, pruning weeks that ended before ``since`` without listing their files."""
    first_week = (since - timedelta(days=since.weekday())).isoformat()

    def read_feed(name: str) -> DataFrame:
        feed = StoredFeed(progress, name)
        partitions = [
            week
            for week in feed.weeks()
            if week == UNDATED_PARTITION or week >= first_week
        ]
        return cast_to_stored_schema(feed.read(partitions), name)

    return {name: read_feed(name) for name in STORED_FEEDS}
