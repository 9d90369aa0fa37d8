"""The input contract, row keys and helpers shared by all document operators.

A document table has an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Null ids stay null in results and sort last wherever order matters.
- Every input row gets its own result row, even if ids or entire rows are duplicated.
- Other columns are never read, so they may have any name. Filters return them unchanged.
- An empty table produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.relational import with_columns, project, aggregate_by
from tillwise.sources.scratch import (
    estimated_bytes,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tillwise.sources.writing import holding_setting

DOC_ID_EXPR = "bigint(doc_id)"
TEXT_EXPR = "coalesce(text, '')"
TEXT_BYTES_EXPR = f"binary({TEXT_EXPR})"
KEY_COLUMNS = ["doc_key", "variant"]
# Salts rows that are identical in every column. Unlike a row number, it is stable when a retried
# task receives its rows in a different order.
PARTITION_ID_EXPR = "spark_partition_id()"
ROWS_PER_SALT = 4096

_MAX_HOT_KEYS = 1024
_HASHED_BYTES_PER_TASK = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_key(documents: DataFrame, /, **exprs: str) -> DataFrame:
    """Select ``KEY_COLUMNS``, a non-null join and sort key, followed by the given expressions.

    ``doc_key`` sorts like the id, and ``variant`` distinguishes texts that share an id.
    """
    return project(
        documents,
        doc_key=f"coalesce({DOC_ID_EXPR}, {2**63 - 1})",
        variant=f"xxhash64({TEXT_EXPR}, doc_id IS NULL)",
        **exprs,
    )


def salted_join(
    rows: DataFrame, findings: DataFrame, how: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Join materialized ``findings``, unique on ``KEY_COLUMNS``, to rows with possibly skewed keys.

    ``rows`` must come from ``select_with_key``. The hottest keys are salted by input partition; no
    other key can account for a thousandth of the rows. Texts are read to detect hot keys only if
    the ids alone indicate skew. A shuffle hash join avoids sorting the texts but cannot spill, so
    it is hinted only if each task's share of ``findings`` is small.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find_hot_keys(key_expr: str) -> list[str]:
        required_salts_expr = (
            f"int(least(ceil(count(*) / {rows_per_salt}), {num_partitions}))"
        )
        key_counts = aggregate_by(
            project(rows, crowd=key_expr),
            ["crowd"],
            salts=required_salts_expr,
            size="count(*)",
        )
        hot_keys = (
            key_counts.filter("salts > 1")
            .orderBy("size", ascending=False)
            .take(_MAX_HOT_KEYS)
        )
        return [f"{row.crowd}L, {row.salts}" for row in hot_keys]

    key_hash_expr = f"xxhash64({', '.join(KEY_COLUMNS)})"
    hot_key_entries = find_hot_keys("doc_key") and find_hot_keys(key_hash_expr)
    num_salts_expr = (
        f"nvl(map({', '.join(hot_key_entries)})[{key_hash_expr}], 1)"
        if hot_key_entries
        else "1"
    )
    use_hash_join = estimated_bytes(findings) <= num_partitions * _HASHED_BYTES_PER_TASK
    replicated = with_columns(
        findings, salt=f"explode(sequence(0, {num_salts_expr} - 1))"
    )
    salted = with_columns(rows, salt=f"pmod({PARTITION_ID_EXPR}, {num_salts_expr})")
    joined = salted.join(
        replicated.hint("shuffle_hash" if use_hash_join else "merge"),
        [*KEY_COLUMNS, "salt"],
        how,
    )
    return joined.drop("salt")


def sample_by_min_hash(
    rows: DataFrame, column: str, distinct: int, sample_size: int
) -> DataFrame:
    """Return a deterministic sample: one row for each of the ``sample_size`` smallest hashes.

    ``column`` holds 64-bit hashes, and ``distinct`` is their distinct count. A pre-filter keeps only
    slightly more hashes than needed, so no task has many rows to sort.
    """
    fraction = min((1.1 * sample_size + 50) / max(distinct, 1), 1)
    candidates = rows.filter(f"{column} <= {round(fraction * 2**64) - 2**63 - 1}")
    return candidates.dropDuplicates([column]).orderBy(column).limit(sample_size)


def split_words(text: str) -> str:
    """Return a SQL expression that splits a text into words on ASCII whitespace."""
    return rf"regexp_extract_all({text}, r'[^\x20\x09-\x0D]+', 0)"


def settle(
    frame: DataFrame, compression: str = "zstd", folder: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage, read it back, and clean up its shuffle files.

    Those files are as large as the corpus and would otherwise remain until garbage collection.
    """
    # A row can hold megabytes, so the Parquet writer must check its buffer sizes after every row.
    parquet_options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(16 << 20),
    }
    with holding_setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(
            frame, folder=folder, compression=compression, **parquet_options
        )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` with ``settle`` and delete its intermediate tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return settle(compute(), folder=folder)
