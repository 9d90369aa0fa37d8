"""Intermediate tables materialized to shared storage, so results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import TemporaryFolder
from tillwise.sources.writing import save

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory shared by all executors, deleted when the scope or application ends."""
    return TemporaryFolder(spark, _scope.get() or _shared_root(spark)).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    folder: str | None = None,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Write a DataFrame and read it back, so it is computed once and has accurate size statistics.

    ``spark`` is the session used for the read and defaults to the DataFrame's own. ``folder`` must
    be an unused ``scratch_folder`` and defaults to a new one. ``partition_by`` and ``options`` are
    passed to the writer.
    """
    spark = spark or frame.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows"
    save(frame, path, "parquet", partition_by, **options)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its input files.

    The estimate assumes that filters and aggregates remove no rows and that joins multiply them.
    """
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Recomputing a small one is cheaper than a write."""
    return frame if is_small(frame) else materialize(frame)


def coalesce_if_small(frame: DataFrame) -> DataFrame:
    """Coalesce a broadcast-sized DataFrame to one partition, so grouping it needs no shuffle."""
    return frame.coalesce(1) if is_small(frame) else frame


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
