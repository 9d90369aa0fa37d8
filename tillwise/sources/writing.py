"""Memory-efficient DataFrame writes, optionally partitioned by a column."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_OPEN_FILES = 64
ROW_GROUP_BYTES = 8 << 20

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Active overrides: (session, config key) -> (number of threads using it, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = Lock()


def save(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    **options: str
) -> None:
    """Write a DataFrame to a new directory, optionally partitioned by ``partition_by``.

    By default, Spark sorts each task's rows by the partition column, which takes about 30 times
    their Parquet size. Concurrent writers instead send each row directly to its file, buffering one
    small row group per file. A task falls back to sorting its remaining rows, spilling as needed,
    only once it reaches ``MAX_OPEN_FILES`` partition values.
    """
    writer = df.write.format(file_format)
    if partition_by is None:
        writer.save(path, **options)
        return
    writer = writer.partitionBy(partition_by).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with holding_setting(df.sparkSession, _OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
        writer.save(path, **options)


@contextmanager
def holding_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config. It is session-wide, so it is restored when the last thread exits."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        _conf_overrides[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)
