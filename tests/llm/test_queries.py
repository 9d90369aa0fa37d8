"""Test query schemas on the sample tables, and compare rows with reference SQL where available."""

import zlib
from collections import defaultdict

import duckdb
import pytest
from pyspark import TaskContext

from tests.llm.corpus import reference_simhash, has_same_rows
from tillwise.llm import queries, statements

LEADING_COLUMNS = {
    "license_scan": "doc_id bigint, licenses array<string>",
    "packed_pieces": """doc_id bigint, start bigint, length bigint, ids_crc32 bigint,
        doc_tokens bigint, sequence_id bigint, offset bigint""",
    "training_sequences": "sequence_id bigint, input_ids array<int>, lengths array<bigint>",
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "quality_verdicts": """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean""",
    "language_model_scores": """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double""",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "warc_round_trip": """page_id bigint, payload_bytes bigint, payload_digest string,
        record_type string, refers_to bigint""",
    "benchmark_contamination": "doc_id bigint, contaminated boolean",
    "shard_assignment": """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int,
        slot bigint, grown_shard int""",
    "shard_file_round_trip": "doc_id bigint, text_crc32 bigint, shard int",
    "token_file_round_trip": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "embedding_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "importance_ranks": """doc_id bigint, n_features bigint, weight bigint, score bigint,
        rank bigint""",
}
STATEMENTS = {
    "substring_dedup": statements.SUBSTRING_DEDUP_SQL,
    "warc_round_trip": statements.WARC_ROUND_TRIP_SQL,
    "shard_assignment": statements.SHARD_ASSIGNMENT_WITHOUT_CHECKSUMS_SQL,
}


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def results(spark, source):
    return {name: getattr(queries, name)(spark, source) for name in LEADING_COLUMNS}


@pytest.fixture(scope="module")
def texts(spark, source):
    return dict(
        queries.read_table(spark, source, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture
def lost_tasks(spark, monkeypatch, tmp_path):
    """Fail the first attempt of every table scan or mapInArrow task after it finishes its work.

    Return a directory containing one marker file per injected failure.
    """
    dataframe_cls = type(spark.range(0))
    original_read_table = queries.read_table
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (task := TaskContext.get()).attemptNumber() == 0:
                (tmp_path / str(task.taskAttemptId())).touch()
                raise OSError("This failure is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    def flaky_read_table(*args):
        df = original_read_table(*args)
        return flaky_map_in_arrow(df, iter, df.schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    monkeypatch.setattr(queries, "read_table", flaky_read_table)
    return tmp_path


def to_json_rows(df):
    return df.selectExpr("to_json(struct(*))")


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_column_types(results, name):
    expected = [tuple(column.split()) for column in LEADING_COLUMNS[name].split(",")]
    assert results[name].dtypes[: len(expected)] == expected


@pytest.mark.parametrize("name", STATEMENTS)
def test_rows_match_reference_sql(results, source, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[name])
        assert has_same_rows(
            results[name].select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_task_retries_do_not_change_results(spark, source, results, lost_tasks, name):
    assert has_same_rows(
        to_json_rows(getattr(queries, name)(spark, source)),
        to_json_rows(results[name]).collect(),
    )
    assert any(lost_tasks.iterdir())


def test_checksums_and_fingerprints(results, texts, library_ids):
    def column_matches(name, column, expected_fn, condition="true"):
        actual = results[name].filter(condition).select("doc_id", column)
        return has_same_rows(
            actual, [(doc_id, expected_fn(text)) for doc_id, text in texts.items()]
        )

    def first_piece_checksum(text):
        return checksum([*library_ids(text), 1][:2048])

    def checksum_with_end_id(text):
        return checksum([*library_ids(text), 0])

    def simhash_hex(text):
        return f"{reference_simhash(text):016x}"

    assert column_matches(
        "shard_assignment", "text_crc32", lambda text: zlib.crc32(text.encode())
    )
    assert column_matches(
        "packed_pieces", "ids_crc32", first_piece_checksum, "start = 0"
    )
    assert column_matches("token_file_round_trip", "ids_crc32", checksum_with_end_id)
    assert column_matches("near_duplicate_groups", "fingerprint", simhash_hex)


def test_sequences_contain_pieces_in_order_followed_by_padding(
    results, texts, library_ids
):
    tokens = {doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()}
    ids = defaultdict(list)
    lengths = defaultdict(list)
    for piece in results["packed_pieces"].orderBy("offset").collect():
        ids[piece.sequence_id] += tokens[piece.doc_id][piece.start :][: piece.length]
        lengths[piece.sequence_id].append(piece.length)
    sequences = results["training_sequences"].collect()
    assert sorted(row.sequence_id for row in sequences) == sorted(ids)
    for sequence_id, *actual in sequences:
        padding = (
            0
            if len(ids[sequence_id]).bit_count() == 1
            else 2048 - len(ids[sequence_id])
        )
        assert actual == [ids[sequence_id] + [0] * padding, lengths[sequence_id]]


def test_shard_files_match_shard_assignment(results):
    read_back = results["shard_file_round_trip"]
    assert has_same_rows(
        read_back, results["shard_assignment"].select(read_back.columns).collect()
    )


def test_one_seventh_of_ids_are_held_out(results, texts):
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2) for doc_id in texts]
    assert has_same_rows(
        results["language_model_scores"].select("doc_id", "held_out"), expected
    )


def test_bands_keep_all_documents_labelled_good(spark, source, results):
    good_labels = queries.read_table(spark, source, "labels").filter("quality = 1")
    verdicts = (
        results["quality_verdicts"]
        .filter("NOT base_failed")
        .join(good_labels, "doc_id", "semi")
    )
    assert {row.kept for row in verdicts.collect()} == {True}
