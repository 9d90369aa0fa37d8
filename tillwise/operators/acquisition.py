"""Fetch validation. Only a feed's latest attempt is used, with no fallback to stale data."""

from pyspark.sql import DataFrame

from tillwise.functions.sql import first_matching_label, quote_all, case_by_value
from tillwise.operators.places import filter_by_row_location
from tillwise.operators.relational import (
    STORE_KEY,
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup, top_n_per_key
from tillwise.sources.payloads import parse_json

WEB_FEEDS = ("channel_traffic", "landing_traffic", "funnel_events")
REQUIRED_FEEDS = (*WEB_FEEDS, "organic_search", "ad_group_days", "store_orders")
OPTIONAL_FEEDS = ("ad_terms", "ad_pages")
FETCHED_FEEDS = (*REQUIRED_FEEDS, *OPTIONAL_FEEDS)
STORE_FEED_KEY = ["store_id", "feed"]
ATTEMPT_KEY = [*STORE_FEED_KEY, "attempt"]
MAX_ATTEMPTS = 3

_FETCHED_FEED_FILTER = f"feed IN ({quote_all(FETCHED_FEEDS)})"
_STATUS_COLUMNS = [*ATTEMPT_KEY, "responses", "bad_responses", "status"]
_REMEDIATION_COLUMNS = ["response_id", "http_status", "reason", "action"]
# Only the store owner can fix auth errors, whereas retryable errors may be transient.
_OWNER_ACTION_ERRORS = ("authentication", "permission")
_RETRYABLE_ERRORS = ("no_response", "quota", "server_error", "broken_body")

# The other feeds that must have succeeded before a feed's records may be used.
_FEED_DEPENDENCIES = {
    **dict.fromkeys(WEB_FEEDS, WEB_FEEDS),
    **dict.fromkeys(OPTIONAL_FEEDS, ("ad_group_days",)),
}


def add_failure_reason(responses: DataFrame) -> DataFrame:
    """Add ``problem``: the failure reason, or null for a valid response, even with no records."""
    # The JSON parser stops after the first value. Wrapping the body in an array that ends with a
    # sentinel element makes truncated bodies and trailing content fail to parse. The sentinel holds
    # the body's own hash, so the body cannot spoof it.
    body_hash = "string(xxhash64(body))"
    wrapped = f"""concat('{{"parts":[', body, ',{{"errors":"', {body_hash}, '"}}]}}')"""
    parsed = parse_json(wrapped, "parts array<struct<errors string>>")
    is_well_formed = f"""envelope.corrupt IS NULL AND size(envelope.parts) = 2
        AND get(envelope.parts, 0) IS NOT NULL AND get(envelope.parts, 1).errors = {body_hash}"""
    # A string value can look like an array, so re-parse the few bodies that appear to have errors.
    has_errors = f"""json_array_length(get(envelope.parts, 0).errors) > 0
        AND size({parse_json("body", "errors array<string>")}.errors) > 0"""
    failure_conditions = {
        "no_response": "http_status IS NULL",
        "authentication": "http_status = 401",
        "permission": "http_status = 403",
        "quota": "http_status = 429",
        "server_error": "http_status BETWEEN 500 AND 599",
        "http_error": "http_status <> 200",
        "broken_body": f"({is_well_formed}) IS NOT TRUE",
        "provider_error": has_errors,
    }
    with_envelope = with_columns_no_pushdown(
        responses, envelope=f"if(http_status = 200, {parsed}, NULL)"
    )
    return with_columns(
        with_envelope, problem=first_matching_label(failure_conditions)
    ).drop("envelope")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate and deduplicate responses, dropping their bodies.

    Each row has the response's ``problem`` and the row location (``place``) of one copy. This is
    the acquisition gate's only scan of the bodies; all later checks use these narrow rows.
    """
    columns = [
        *ATTEMPT_KEY,
        "page_no",
        "response_id",
        "start_date",
        "end_date",
        "http_status",
    ]
    return aggregate_by(
        add_failure_reason(responses), [*columns, "problem"], place="min(place)"
    )


def summarize_attempts(validated_responses: DataFrame) -> DataFrame:
    """Return each attempt's response and failure counts, date range and first failure reason."""
    failure = "struct(page_no, response_id, http_status, problem AS reason)"
    attempts = aggregate_by(
        validated_responses,
        ATTEMPT_KEY,
        responses="count(*)",
        bad_responses="count(problem)",
        start_date="min(start_date)",
        end_date="max(end_date)",
        failure=f"min({failure}) FILTER (WHERE problem IS NOT NULL)",
    )
    return attempts.select("*", "failure.*").drop("failure")


def get_latest_attempts(validated_responses: DataFrame) -> DataFrame:
    """Return the latest attempt from ``summarize_attempts`` for each store and feed."""
    return top_n_per_key(
        summarize_attempts(validated_responses), STORE_FEED_KEY, ["attempt DESC"], 1
    ).drop("ord")


def compute_feed_statuses(
    latest_attempts: DataFrame, stores: DataFrame, max_attempts: int
) -> DataFrame:
    """Return the ``status`` per store and feed, with the reason and remediation if it is not ok.

    Transient failures are marked for retry until ``max_attempts`` is reached.
    """
    expected_feeds = project(
        union_by_name(
            stores.select(*STORE_KEY), latest_attempts.select(*STORE_KEY)
        ).distinct(),
        "store_id",
        feed=f"explode(array({quote_all(FETCHED_FEEDS)}))",
    )
    statuses = with_columns(
        expected_feeds.join(latest_attempts, STORE_FEED_KEY, "left"),
        responses="coalesce(responses, 0)",
        bad_responses="coalesce(bad_responses, 0)",
        status=first_matching_label(
            {"missing": "attempt IS NULL", "failed": "bad_responses > 0"}, "ok"
        ),
        reason="if(attempt IS NULL, 'not_fetched', reason)",
    )
    action_conditions = {
        "none": "status = 'ok'",
        "fetch": "status = 'missing'",
        "authorize": f"reason IN ({quote_all(_OWNER_ACTION_ERRORS)})",
        "retry": f"reason IN ({quote_all(_RETRYABLE_ERRORS)}) AND attempt < {max_attempts}",
    }
    return with_columns(
        statuses,
        action=first_matching_label(action_conditions, "repair"),
        blocks_report=f"status <> 'ok' AND feed IN ({quote_all(REQUIRED_FEEDS)})",
    )


def acquisition_gate(statuses: DataFrame) -> DataFrame:
    """Return the feed statuses with a flag for whether all of the store's required feeds are ok."""
    store_passed = "NOT any(blocks_report) OVER (PARTITION BY store_id)"
    return project(statuses, *_STATUS_COLUMNS, store_passed=store_passed)


def find_blocking_feeds(statuses: DataFrame) -> DataFrame:
    """Return the required feeds that block a store's report, with remediation details."""
    return statuses.filter("blocks_report").select(
        *_STATUS_COLUMNS, *_REMEDIATION_COLUMNS
    )


def build_repair_plan(validated_responses: DataFrame, statuses: DataFrame) -> DataFrame:
    """List every failed attempt and missing feed. Superseded attempts require no action."""
    failed_attempts = summarize_attempts(
        validated_responses.filter(f"problem IS NOT NULL AND {_FETCHED_FEED_FILTER}")
    )
    earlier_failures = failed_attempts.join(statuses, ATTEMPT_KEY, "anti")
    superseded = with_columns(earlier_failures, action="'none'", blocks_report="false")
    failures = union_by_name(statuses.filter("status <> 'ok'"), superseded)
    return failures.select(*ATTEMPT_KEY, *_REMEDIATION_COLUMNS, "blocks_report")


def add_accepted_flag(attempts: DataFrame) -> DataFrame:
    """Add ``accepted``: whether the attempt and all of its feed's dependencies succeeded."""
    with_succeeded_feeds = with_columns(
        attempts.filter(_FETCHED_FEED_FILTER),
        succeeded="collect_list(if(bad_responses = 0, feed, NULL)) OVER (PARTITION BY store_id)",
    )
    dependency_checks = {
        feed: f"size(array_except(array({quote_all(dependencies)}), succeeded)) = 0"
        for feed, dependencies in _FEED_DEPENDENCIES.items()
    }
    is_accepted = (
        f"bad_responses = 0 AND {case_by_value('feed', dependency_checks, 'true')}"
    )
    return with_columns(with_succeeded_feeds, accepted=is_accepted).drop("succeeded")


def filter_accepted_responses(
    responses: DataFrame, validated_responses: DataFrame, accepted_attempts: DataFrame
) -> DataFrame:
    """Select the deduplicated responses of accepted attempts by row location, in a single scan."""
    return filter_by_row_location(
        responses,
        lookup(
            validated_responses, accepted_attempts, ATTEMPT_KEY, ["response_id"], "semi"
        ),
    )
