"""Joins, rankings and order statistics that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.relational import with_columns, project, aggregate_by
from tillwise.sources.scratch import is_small, materialize

_SKETCH_ACCURACY = 10_000
_BUCKETS_PER_TASK = 16
_MIN_HOT_KEY_ROWS = 4096


def lookup(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    salts: int = 8,
) -> DataFrame:
    """Join the lookup table ``values`` (one row per key) to ``rows``, whose keys may be skewed.

    A small lookup table is broadcast. Otherwise each key is salted into ``salts`` buckets by
    hashing the ``spread_by`` columns. Neither side is pre-partitioned by the salted key, and no
    downstream step relies on that partitioning, so AQE can still split any skewed partitions.
    """
    if is_small(values):
        return rows.join(F.broadcast(values), list(keys), how)
    salted_df = with_columns(rows, salt=f"pmod(hash({', '.join(spread_by)}), {salts})")
    replicated_df = with_columns(values, salt=f"explode(sequence(0, {salts - 1}))")
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching rows with hot keys, or ``None`` if none are detected.

    A key is hot if it would fill over a quarter of an average shuffle partition. Only the key
    columns are scanned. Rows are counted in a few hash buckets per partition, so the predicate
    also matches other keys in a hot bucket. It never evaluates to null.
    """
    if is_small(df):
        return None
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_expr = (
        f"pmod(xxhash64({', '.join(keys)}), {num_partitions * _BUCKETS_PER_TASK})"
    )
    bucket_counts = dict(
        project(df, bucket=bucket_expr).groupBy("bucket").count().collect()
    )
    threshold = max(sum(bucket_counts.values()) / num_partitions / 4, _MIN_HOT_KEY_ROWS)
    hot_buckets = [
        str(bucket_id)
        for bucket_id, row_count in sorted(bucket_counts.items())
        if row_count > threshold
    ]
    return f"{bucket_expr} IN ({', '.join(hot_buckets)})" if hot_buckets else None


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in column ``ord``; nulls sort last.

    Spark also applies the limit before the shuffle, so a task emits at most ``limit`` rows per key.
    """
    order_clause = ", ".join(f"{sort_expr} NULLS LAST" for sort_expr in order_by)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return project(df, "*", ord=row_number_expr).filter(f"ord <= {limit}")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_expr: str, spread_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the exact ``median`` of ``value_expr``, as a double.

    Spark's ``median`` buffers every distinct value of a group in one task. To limit that, a
    quantile sketch first bounds the median, and all values are clamped to those bounds. This
    preserves the median and leaves fewer than one distinct value per thousand rows.
    """
    margin = 3 / _SKETCH_ACCURACY
    percentiles_expr = f"array({0.5 - margin}, {0.5 + margin})"
    bounds_df = aggregate_by(
        df,
        keys,
        bracket=f"percentile_approx(double({value_expr}), {percentiles_expr}, {_SKETCH_ACCURACY})",
    )
    joined_df = lookup(
        df.filter(f"{value_expr} IS NOT NULL"), bounds_df, keys, spread_by
    )
    clamped_expr = f"least(greatest(double({value_expr}), bracket[0]), bracket[1])"
    return aggregate_by(joined_df, keys, median=f"median({clamped_expr})")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: str
) -> DataFrame:
    """Add each measure's running total per key, and the key's grand total as ``total_<name>``.

    The ``order_by`` expressions sort ascending and must be unique within a key. Rows are range
    partitioned; each partition is summed independently and offset by the preceding partitions.
    """
    repartitioned_df = df.repartitionByRange(*keys, *map(F.expr, order_by))
    # Range boundaries are sampled, so materialize the partition IDs before anything depends on them.
    sliced_df = materialize(
        with_columns(repartitioned_df, slice_no="spark_partition_id()")
    )
    slice_keys = [*keys, "slice_no"]

    key_window = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{key_window} ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = f"{key_window}, slice_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    offsets_df = project(
        aggregate_by(
            sliced_df,
            slice_keys,
            **{name: f"sum({expr})" for name, expr in measures.items()},
        ),
        *slice_keys,
        **{f"total_{name}": f"sum({name}) OVER ({key_window})" for name in measures},
        **{
            name: f"coalesce(sum({name}) OVER ({preceding_window}), 0)"
            for name in measures
        },
    )
    return with_columns(
        sliced_df.join(offsets_df, slice_keys),
        **{
            name: f"{name} + sum({expr}) OVER ({running_window})"
            for name, expr in measures.items()
        },
    ).drop("slice_no")
