"""Run a streaming query that publishes one release per micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import ROCKSDB_PROVIDER, STATE_STORE_SETTING
from tillwise.sources.files import empty_table
from tillwise.sources.releases import Release
from tillwise.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. By default, process all available files and then stop."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


DEFAULT_STREAM_OPTIONS = Pace()

_start_lock = Lock()


def publish_stream(
    changes_df: DataFrame,
    stream_name: str,
    output_path: str | None,
    apply_batch: Callable[[Release, DataFrame], None],
    options: Pace = DEFAULT_STREAM_OPTIONS,
) -> Release:
    """Call ``apply_batch`` on the changed rows of each micro-batch and publish what it writes.

    The batch ID is published with its tables, making retries idempotent. A batch replayed after a
    restart is either reprocessed in full or skipped if already published, so no rows are lost or
    duplicated.
    """
    spark = changes_df.sparkSession
    release = Release(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Spark commits state as the batch is consumed, so read it once and in full.
            materialized_df = materialize(batch_df, spark)
            if batch_id != release.notes.get(stream_name):
                apply_batch(release, materialized_df)
                release.notes[stream_name] = batch_id
                release.publish()

    trigger = (
        {"processingTime": f"{options.every_seconds} seconds"}
        if options.every_seconds
        else {}
    )
    writer = (
        changes_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{release.location}/_checkpoints/{stream_name}")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _default_to_rocksdb(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if stream_name not in release.notes:
        # No input files have arrived yet, so publish empty tables.
        process_batch(empty_table(spark, dict(changes_df.dtypes)), -1)
    return release


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for new queries started in this context, unless a state store provider is set."""
    with _start_lock:
        configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
        spark.conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(STATE_STORE_SETTING)
