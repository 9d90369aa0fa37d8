"""Folders of binary files on shared storage that tasks write and read as streams.

A task writes each file under a unique name and reports it once complete. Spark commits those
reports as the folder's manifest. Readers only open files listed in the manifest, so orphaned files
from failed or retried tasks are never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import StoragePath

MANIFEST = "manifest.parquet"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its URI. Raise if it already has a manifest."""
    path = StoragePath(spark, folder)
    if (path / MANIFEST).exists():
        raise FileExistsError(f"{folder} has been written to before")
    uri = path.for_tasks()
    path.make_folder()
    return uri


def create_file(folder_uri: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file with a name unique to this task attempt. Return the name and output stream."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    name = f"{stem}-{uuid4().hex[:12]}{suffix}"
    return name, filesystem.open_output_stream(
        f"{folder}/{name}", None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder to read its raw bytes."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing to one task per file; otherwise it would fit in a single task."""
    return files.repartitionByRange(max(files.count(), 1), "file")
