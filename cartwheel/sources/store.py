"""Versioned tables that are updated incrementally and committed atomically.

Every write goes to a new directory. A small numbered manifest lists the directories of each table;
renaming the next manifest into place commits all writes of a run at once. An interrupted run
leaves only unreferenced directories, so no cleanup is needed before a retry.

    <root>/<table>/<write id>/*.parquet
    <root>/versions/<number>/record.json
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.sources.files import Files, join_path
from cartwheel.sources.workspace import allocate_work_dir

KEEP_VERSIONS_SETTING = "spark.cartwheel.keepVersions"

# Appended directories are compacted into one once there are this many of similar size.
COMPACTION_FAN_IN = 8

_RECORD = "record.json"


class ConcurrentWriteError(RuntimeError):
    """Another run committed first. None of this run's writes are visible; retry the run."""


class _TableMetadata(NamedTuple):
    schema: dict
    folder_bytes: dict[str, int]


class Version:
    """A snapshot of a store's tables and the ``progress`` metadata committed with them."""

    def __init__(
        self,
        store: Store,
        number: int,
        tables: dict[str, _TableMetadata],
        progress: dict,
    ) -> None:
        self.store = store
        self.number = number
        self.tables = tables
        self.progress = progress

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, limited to the columns in ``schema`` if one is given."""
        if name not in self.tables:
            raise KeyError(
                f"no table {name!r} in version {self.number} of {self.store.root}"
            )
        return self._read_folders(name, list(self.tables[name].folder_bytes), schema)

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        """Read a table, or return ``default`` if it has never been written."""
        return self.read(name) if name in self.tables else default

    def _read_folders(
        self, name: str, data_dirs: list[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.store.spark.read.schema(
            schema or StructType.fromJson(self.tables[name].schema)
        )
        return reader.parquet(
            *(join_path(self.store.root, data_dir) for data_dir in data_dirs)
        )


class Transaction(Version):
    """An uncommitted version. Its writes are visible only within the transaction until it is published."""

    def __init__(self, base: Version) -> None:
        super().__init__(base.store, base.number + 1, base.tables, base.progress)
        self._written: list[str] = []

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(name, rows, kept={})

    def append(
        self,
        name: str,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``, then compact the newest directories with ``compact_fn`` if enough have accumulated.

        A directory is compacted only once newer ones total several times its size. This keeps both
        the number of rewrites per row and the number of directories per table logarithmic.
        """
        self._write(
            name,
            rows,
            kept=self.tables[name].folder_bytes if name in self.tables else {},
        )
        data_dirs, sizes = zip(*self.tables[name].folder_bytes.items(), strict=True)
        for start in range(len(data_dirs) - COMPACTION_FAN_IN + 1):
            if COMPACTION_FAN_IN * sizes[start] <= sum(sizes[start:]):
                retained_dirs = dict(zip(data_dirs[:start], sizes[:start], strict=True))
                self._write(
                    name,
                    compact_fn(self._read_folders(name, data_dirs[start:])),
                    retained_dirs,
                )
                return

    def publish(self) -> Version:
        """Atomically commit all writes and the transaction's ``progress``."""
        version = self.store.commit(
            Version(self.store, self.number, dict(self.tables), dict(self.progress))
        )
        self.store.expire(version, self._written)
        return version

    def _write(self, name: str, rows: DataFrame, kept: dict[str, int]) -> None:
        data_dir = join_path(name, uuid4().hex)
        path = join_path(self.store.root, data_dir)
        rows.write.parquet(path, compression="zstd")
        self._written.append(data_dir)
        self.tables[name] = _TableMetadata(
            rows.schema.jsonValue(), kept | {data_dir: self.store.files.size(path)}
        )


class Store:
    """Tables under one root that are committed together. The root defaults to a new working directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root) if root else allocate_work_dir(spark, "store", announce=True)
        )
        self.files = Files(spark, self.root)
        self._records = join_path(self.root, "versions")
        self._last_seen = 0
        self._last_needed: dict[str, int] = {}

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        number = self._latest_number()
        if not number:
            return Version(self, 0, {}, {})
        manifest = self._read_record(number)
        tables = {
            name: _TableMetadata(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        """Read the latest committed snapshot of a table. The DataFrame is unaffected by later runs."""
        return self.current().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction based on the current version."""
        return Transaction(self.current())

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, commit it and read it back."""
        draft = self.draft()
        draft.replace(name, rows)
        return draft.publish().read(name)

    def commit(self, version: Version) -> Version:
        """Write a version's manifest, or raise ``ConcurrentWriteError`` if its number is already taken.

        The manifest is staged in a directory because a rename may overwrite a file but not a non-empty
        directory. Reading it back shows which of two concurrent writers succeeded.
        """
        writer_id = uuid4().hex
        tables = {name: metadata._asdict() for name, metadata in version.tables.items()}
        staging_dir = join_path(self._records, f"_{writer_id}")
        manifest = {"writer": writer_id, "tables": tables, "progress": version.progress}
        self.files.write_text(join_path(staging_dir, _RECORD), json.dumps(manifest))
        conflict_error = ConcurrentWriteError(
            f"version {version.number} of {self.root} exists"
        )
        try:
            self.files.rename(staging_dir, self._record_folder(version.number))
        except FileExistsError as error:
            raise conflict_error from error
        if self._read_record(version.number)["writer"] != writer_id:
            raise conflict_error
        return version

    def expire(self, version: Version, written_dirs: list[str]) -> None:
        """If version retention is configured, delete the directories that no retained version references.

        Only directories written through this instance, for example by a running stream, are
        eligible. Data left by earlier runs is never deleted.
        """
        keep_versions = self.spark.conf.get(KEEP_VERSIONS_SETTING, None)
        if keep_versions is None:
            return
        self._last_needed |= dict.fromkeys(written_dirs, version.number)
        referenced_dirs = {
            data_dir
            for metadata in version.tables.values()
            for data_dir in metadata.folder_bytes
        }
        for data_dir, last_needed in list(self._last_needed.items()):
            if data_dir in referenced_dirs:
                self._last_needed[data_dir] = version.number
            elif version.number - last_needed >= int(keep_versions):
                self.files.delete(join_path(self.root, data_dir))
                del self._last_needed[data_dir]

    def _latest_number(self) -> int:
        """Return the latest committed version number.

        A stream adds a manifest per batch, so list the directory only once and then probe by number.
        """
        number = self._last_seen
        if not self.files.exists(self._record_folder(number)):
            number = max(map(int, self.files.names(self._records)), default=0)
        while self.files.exists(self._record_folder(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _read_record(self, number: int) -> dict:
        return json.loads(
            self.files.read_text(join_path(self._record_folder(number), _RECORD))
        )

    def _record_folder(self, number: int) -> str:
        return join_path(self._records, f"{number:012d}")
