"""Output tables stored as plain Parquet directories that any reader can open.

A table is written to a hidden staging directory and then swapped in, so a failed write leaves
existing output unchanged. The previous version is archived in a hidden directory, not deleted:

    <root>/<table>/[<column>=<value>/]*.parquet
    <root>/_previous/<time>-<id>/<table>/
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.sources.files import Files, join_path
from cartwheel.sources.workspace import allocate_work_dir


class Outputs:
    """Read and write tables under a root directory, which defaults to a new working directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root) if root else allocate_work_dir(spark, "outputs", announce=True)
        )
        self._files = Files(spark, self.root)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._files.exists(join_path(self.root, name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. A partitioned table requires ``schema``, as it may have no data files."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            join_path(self.root, name)
        )

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition values as they appear in its directory names."""
        return [
            dir_name.partition("=")[2]
            for dir_name in self._files.names(join_path(self.root, name))
        ]

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, or a partition named ``<table>/<column>=<value>``, and read it back."""
        self.install({name: self.stage(rows)})
        return self.read(name, rows.schema)

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a hidden staging directory and return its path."""
        staging_dir = join_path(self.root, "_staged", uuid4().hex)
        rows.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        return staging_dir

    def install(self, staging_dirs: dict[str, str]) -> None:
        """Publish each staging directory under its target name. A missing directory is treated as empty."""
        archive_dir = join_path(
            self.root, "_previous", f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        )
        for name, staging_dir in staging_dirs.items():
            self._files.make_folder(staging_dir)
            if self.has(name):
                self._files.rename(
                    join_path(self.root, name), join_path(archive_dir, name)
                )
            self._files.rename(staging_dir, join_path(self.root, name))
