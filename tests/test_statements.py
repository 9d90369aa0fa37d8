"""Tests for query output schemas, and for running every query on a source with no feeds."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tillwise.catalog import discover_jobs
from tillwise.plans import statements

QUERIES = {
    name: query_fn
    for name, query_fn in discover_jobs().items()
    if name != "import_csv_files"
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]
# The output schemas that downstream consumers rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def results(request, spark, thirty_stores, odd_source, tmp_path_factory):
    """Yield a lookup of (dtypes, rows) by query and input. Selected queries run concurrently."""
    # Disable broadcast joins so edge-case rows exercise the same plans as large inputs.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    inputs = {
        "thirty_stores": (spark, thirty_stores),
        "odd_rows": (no_broadcast_spark, odd_source),
        "nothing": (spark, str(tmp_path_factory.mktemp("nothing"))),
    }

    def run_query(query_name, input_name):
        df = QUERIES[query_name](*inputs[input_name])
        return df.dtypes, df.collect()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        cases = [(params["name"], params["given"]) for params in selected_params]
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda *case: (
            futures[case].result() if case in futures else run_query(*case)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("given", ["nothing"])
def test_missing_feeds_return_empty_result_with_full_schema(results, name, given):
    dtypes, _ = results(name, "odd_rows")
    assert results(name, given) == (dtypes, [])


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
@pytest.mark.parametrize("given", ["odd_rows"])
def test_column_types(results, name, given):
    dtypes, _ = results(name, given)
    assert ", ".join(map(" ".join, dtypes)) == EXPECTED_COLUMNS[name]
