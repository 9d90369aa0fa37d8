"""Atomic publishing of a job's tables.

A job writes its tables to new directories under its output location, then commits them by creating
a small numbered manifest that lists them. Readers follow the latest manifest, so a rerun replaces
the previous output atomically and an interrupted run changes nothing. Files are never overwritten
or deleted. Only one job at a time may write to a location.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import read_files, write_files
from tillwise.sources.scratch import run_concurrently, scratch_folder, scratch_scope
from tillwise.sources.storage import StoragePath

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """Table metadata that maps each partition label to a directory under the output location.

    ``split_by`` is the SQL expression that produced the partition labels, if any.
    ``revision`` is incremented on every partitioned write.
    """

    file_format: str
    schema: dict[str, str]
    parts: dict[str, str]
    split_by: str | None = None
    revision: int = 0


class Release:
    """The tables published at a location, plus any writes staged since.

    Without a location, tables go to a scratch directory that lasts as long as the application.
    ``manifests`` names the manifest directory, which lets a long-running job checkpoint separately
    from what readers see. ``notes`` is a small metadata dictionary published with the tables.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, manifests: str = "_releases"
    ):
        self.spark = spark
        self._root = StoragePath(spark, location or scratch_folder(spark))
        self._manifests = self._root / manifests
        self.location = self._root.uri
        self.number = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict = {}
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads((self._manifests / manifest_files[-1]).read_text())
            self.number = manifest["number"]
            self.tables = {
                name: Table(**table) for name, table in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def paths(self, name: str, labels: Iterable[str] | None = None) -> list[str]:
        """Return a table's directories, optionally limited to the given partition labels."""
        partitions = self.tables[name].parts
        selected_labels = partitions if labels is None else partitions.keys() & labels
        return [
            f"{self.location}/{partitions[label]}" for label in sorted(selected_labels)
        ]

    def read(self, name: str, labels: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partition labels."""
        table = self.tables[name]
        return read_files(
            self.spark, self.paths(name, labels), table.file_format, table.schema
        )

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Stage a full overwrite of a table, which takes effect on publish."""
        run_dir = _new_run_folder(name)
        write_files(df, f"{self.location}/{run_dir}", file_format)
        self.tables[name] = Table(file_format, dict(df.dtypes), {"": run_dir})

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write independent tables concurrently."""
        writes = (
            partial(self.write, name, df, file_format) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: str,
        replacing: Iterable[str] | None = None,
        gather: bool = False,
    ) -> None:
        """Write Parquet partitioned by ``partition_expr``, a low-cardinality SQL expression.

        The new partitions replace those listed in ``replacing``, or all partitions by default.
        ``gather`` adds a rebalance shuffle to avoid every task writing a file to every partition.
        """
        run_dir = _new_run_folder(name)
        output_df = df.selectExpr("*", f"{partition_expr} AS {_PARTITION_COLUMN}")
        if gather:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        write_files(
            output_df, f"{self.location}/{run_dir}", partition_by=_PARTITION_COLUMN
        )
        partitions = {}
        if replacing is not None and name in self.tables:
            existing = self.tables[name].parts
            partitions = {
                label: existing[label] for label in existing.keys() - replacing
            }
        for entry in (self._root / run_dir).names():
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                partitions[entry.partition("=")[2]] = f"{run_dir}/{entry}"
        revision = self.next_revision(name)
        self.tables[name] = Table(
            "parquet", dict(df.dtypes), partitions, partition_expr, revision
        )

    def next_revision(self, name: str) -> int:
        """Return the revision number of the table's next partitioned write."""
        return self.tables[name].revision + 1 if name in self.tables else 1

    def reserve_folder(self, name: str) -> str:
        """Create a directory for standalone files that are published along with the tables."""
        run_dir = _new_run_folder(name)
        (self._root / run_dir).make_folder()
        self.tables[name] = Table("text", {"value": "string"}, {"": run_dir})
        return self.paths(name)[0]

    def publish(self) -> None:
        """Atomically make all staged writes visible to readers."""
        manifest = {
            "number": self.number + 1,
            "tables": {
                name: asdict(table) for name, table in sorted(self.tables.items())
            },
            "notes": self.notes,
        }
        manifest_json = json.dumps(manifest, indent=1)
        (self._manifests / f"{manifest['number']:010d}.json").create_text(manifest_json)
        self.number += 1

    def superseded(self) -> list[str]:
        """List the table directories this release no longer references, for a retention policy."""
        unused = []
        for name, table in sorted(self.tables.items()):
            active_runs = {path.split("/")[1] for path in table.parts.values()}
            runs = (self._root / name).names()
            unused += [
                f"{self.location}/{name}/{run}"
                for run in runs
                if run not in active_runs
            ]
        return unused


@contextmanager
def publishing(spark: SparkSession, location: str | None) -> Iterator[Release]:
    """Yield a release and publish it on success. The block's scratch tables are always removed."""
    release = Release(spark, location)
    with scratch_scope(spark):
        yield release
    release.publish()


def publish_tables(
    spark: SparkSession,
    location: str | None,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> Release:
    """Write tables and publish them atomically as one release."""
    with publishing(spark, location) as release:
        release.write_all(tables, file_format)
    return release


def _new_run_folder(name: str) -> str:
    return f"{name}/run-{uuid4().hex}"
