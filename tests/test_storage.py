"""Tests for CSV loading, published releases and scratch tables."""

import random
import time
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, column, make_feed_df
from tillwise.sources import scratch
from tillwise.sources.feeds import Feeds
from tillwise.sources.files import FORMATS, empty_table, load_feed_csv
from tillwise.sources.merging import append, partition_by_week, upsert
from tillwise.sources.releases import Release, publish_tables, publishing
from tillwise.sources.schemas import FEEDS
from tillwise.sources.storage import StoragePath


def special_character_texts():
    """Generate strings with characters and tokens that have special meaning in CSV and JSON."""
    rng = random.Random(0)
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "é🎁",
        "null",
        "NaN",
        "N/A",
    ]
    random_texts = (
        "".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(1500)
    )
    return [None, "", "x" * 100_000, *tokens, *random_texts]


@pytest.mark.parametrize("file_format", FORMATS)
def test_published_tables_round_trip_losslessly(spark, tmp_path, file_format):
    high_precision_values = {
        "store_id": 2**63 - 1,
        "total_price": "-999999999999.000001",
        "landed_at": datetime(2025, 1, 1, 0, 0, 0, 123456, UTC),
    }
    rows = [
        {**high_precision_values, "order_name": text, "referring_site": text}
        for text in special_character_texts()
    ]
    orders_df = make_feed_df(spark, "store_orders", [*rows, {}])
    doubles = [0.1 + 0.2, 1e-300, float("nan"), float("inf"), None]
    search_df = make_feed_df(
        spark, "organic_search", [{"ctr": value} for value in doubles]
    )
    tables = {"orders": orders_df, "search": search_df}
    publish_tables(spark, str(tmp_path), tables, file_format)
    for name, df in tables.items():
        stored_df = Release(spark, str(tmp_path)).read(name)
        assert stored_df.dtypes == df.dtypes
        assert_same_rows(stored_df.collect(), df.collect())


def test_csv_feed_preserves_strings_but_reads_empty_as_null(spark, tmp_path):
    texts = special_character_texts()
    terms_df = make_feed_df(
        spark, "ad_terms", [{"search_term": text} for text in texts]
    )
    release = publish_tables(spark, str(tmp_path), {"ad_terms": terms_df}, "csv")
    loaded_df = load_feed_csv(spark, release.paths("ad_terms")[0], FEEDS["ad_terms"])
    assert_same_rows(
        loaded_df.select("search_term").collect(), [(text or None,) for text in texts]
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    lines = [
        "\ufefftotal_sales,extra,date,orders",
        "1.5,x,2025-09-01,12.0",
        "n/a,y,soon,1e1",
    ]
    (tmp_path / "store_daily.csv").write_bytes("\r\n".join(lines).encode())
    df = Feeds(spark, str(tmp_path))["store_daily"]
    assert df.dtypes == list(FEEDS["store_daily"].items())
    assert df.collect() == [(None, date(2025, 9, 1), 12, 1.5), (None, None, 10, None)]


def test_loads_csv_directory_with_mixed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("store_id,orders\n1,10\n")
    (tmp_path / "b c.csv").write_text("orders,store_id\n20,2\n")
    (tmp_path / "d.csv").write_text('total_sales,"store_id",orders\n5,3,30\n')
    df = load_feed_csv(spark, str(tmp_path), FEEDS["store_daily"]).drop("report_date")
    assert sorted(df.collect()) == [(1, 10, None), (2, 20, None), (3, 30, 5)]


def test_collects_only_one_file_name_per_header(spark, tmp_path, monkeypatch):
    for store_id in range(30):
        content = (
            f"store_id,orders\n{store_id},1\n"
            if store_id % 2
            else f"orders,store_id\n1,{store_id}\n"
        )
        (tmp_path / f"[{store_id}].csv").write_text(content)
    dataframe_cls = type(spark.range(0))
    collected_rows = []
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: collected_rows.extend(original_collect(df)) or collected_rows,
    )
    loaded_df = load_feed_csv(spark, str(tmp_path), FEEDS["store_daily"])
    monkeypatch.undo()
    assert len(collected_rows) == 2
    assert column(loaded_df.filter("orders = 1"), "store_id") == list(range(30))


def test_rejects_path_inaccessible_to_executors(spark):
    with pytest.raises(OSError, match="PyArrow cannot reach"):
        StoragePath(spark, "http://files.example/reports").for_tasks()


def test_append_compacts_accumulated_parts(spark, tmp_path):
    release = Release(spark, str(tmp_path))
    for row_id in range(18):
        append(release, "rows", spark.range(row_id, row_id + 1, numPartitions=1))
        release.publish()
    assert sorted(release.tables["rows"].parts) == ["0_17", "0_18", "1_16", "1_8"]
    assert column(release.read("rows"), "id") == list(range(18))


def test_missing_feed_loads_as_empty_with_warning(spark, tmp_path, caplog):
    missing_file_df = load_feed_csv(spark, f"{tmp_path}/nowhere.csv", FEEDS["ad_terms"])
    for df in (missing_file_df, Feeds(spark, str(tmp_path))["ad_terms"]):
        assert (df.dtypes, df.count()) == (list(FEEDS["ad_terms"].items()), 0)
    assert [record.levelname for record in caplog.records] == ["WARNING"] * 2
    with pytest.raises(FileNotFoundError):
        Feeds(spark, f"{tmp_path}/misspelled")


def test_empty_csv_table_keeps_header(spark, tmp_path):
    empty_df = empty_table(spark, FEEDS["store_daily"])
    release = publish_tables(spark, str(tmp_path), {"days": empty_df}, "csv")
    files = Path(release.paths("days")[0]).glob("*.csv")
    assert [file.read_text() for file in files] == [
        "store_id,report_date,orders,total_sales\n"
    ]


def test_rerun_replaces_tables_atomically(spark, tmp_path):
    location = str(tmp_path)
    first_release = publish_tables(
        spark, location, {"a": spark.range(1), "b": spark.range(2)}
    )
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, location, {"a": spark.range(10), "b": failing_df})
    assert [Release(spark, location).read(name).count() for name in "ab"] == [1, 2]

    second_release = publish_tables(
        spark, location, {"a": spark.range(3), "b": spark.range(4)}
    )
    assert [Release(spark, location).read(name).count() for name in "ab"] == [3, 4]
    assert first_release.read("a").count() == 1
    assert first_release.paths("a")[0] in second_release.superseded()
    assert second_release.paths("a")[0] not in second_release.superseded()


def test_concurrent_writer_cannot_overwrite_release(spark, tmp_path):
    first_writer = Release(spark, str(tmp_path))
    second_writer = Release(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert_rows(*rows):
        with publishing(spark, str(tmp_path)) as release:
            updates_df = spark.createDataFrame(rows, "id string, day date")
            upsert(release, "rows", updates_df, ["id"], partition_by_week("day"))
        return release

    mondays = [date(2025, 9, day) for day in (1, 8, 15)]
    partitions_before = (
        upsert_rows(("stays", mondays[0]), ("moves", mondays[1]), (None, None))
        .tables["rows"]
        .parts
    )
    release = upsert_rows(("moves", mondays[2]), (None, mondays[2]))
    partitions_after = release.tables["rows"].parts
    assert sorted(partitions_after) == ["2025-09-01", "2025-09-15"]
    assert partitions_after["2025-09-01"] == partitions_before["2025-09-01"]
    assert column(release.read("rows"), "day", "id") == [
        mondays[2],
        mondays[2],
        mondays[0],
    ]


def test_upsert_rewrites_unpartitioned_table(spark, tmp_path):
    def make_df(*ids):
        return spark.createDataFrame(
            [(n, date(2025, 9, 1)) for n in ids], "id int, day date"
        )

    release = publish_tables(spark, str(tmp_path), {"rows": make_df(1, 2)})
    upsert(release, "rows", make_df(2, 3), ["id"], partition_by_week("day"))
    assert column(release.read("rows"), "id") == [1, 2, 3]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unscoped_df = scratch.materialize(spark.range(1))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        tables = scratch.materialize_all(spark.range(2), spark.range(3))
        assert all(
            str(checkpoint_dir) in file
            for table in tables
            for file in table.inputFiles()
        )
        assert [table.count() for table in tables] == [2, 3]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 1


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def make_file_count_probe_df(spark, output_dir):
    """Build a single-partition DataFrame with three ``kind`` values and a trailing probe row.

    The probe row's ``begun`` column counts the output files created before it was emitted.
    """

    def append_probe_row(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(output_dir.rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"kind": [0], "begun": [file_count]}, batch.schema)

    base_df = spark.range(90_000, numPartitions=1).selectExpr(
        "id % 3 AS kind", "0L AS begun"
    )
    return base_df.mapInArrow(append_probe_row, "kind bigint, begun bigint")


def test_partitioned_write_starts_before_task_input_is_exhausted(spark, tmp_path):
    release = Release(spark, str(tmp_path))
    release.write_parts("rows", make_file_count_probe_df(spark, tmp_path), "kind")
    assert release.read("rows").selectExpr("count(*)", "max(begun)").first() == (
        90_001,
        3,
    )
    assert release.read("rows", ["1"]).groupBy("kind").count().collect() == [
        (1, 30_000)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_with_many_partitions_writes_one_file_per_partition(spark, tmp_path):
    release = Release(spark, str(tmp_path))
    release.write_parts("rows", spark.range(700, numPartitions=1), "id % 70")
    assert len(list(tmp_path.rglob("*.parquet"))) == 70
    assert sorted(row.id for row in release.read("rows").collect()) == list(range(700))


def test_partitioned_scratch_write_starts_before_task_input_is_exhausted(
    spark, tmp_path
):
    probe_df = make_file_count_probe_df(spark, tmp_path)
    materialized_df = scratch.materialize(
        probe_df, folder=str(tmp_path), partition_by="kind"
    )
    assert materialized_df.selectExpr("count(*)", "max(begun)").first() == (90_001, 3)
