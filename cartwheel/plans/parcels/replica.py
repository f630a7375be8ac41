"""Replicas of the request and shipment tables, maintained from their change data capture (CDC) logs.

The highest change id per key wins, regardless of arrival order. A deleted row is kept as a tombstone
with its change id, so an older change that arrives late can neither overwrite nor restore it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from cartwheel.functions.times import at
from cartwheel.operators.incremental import KeyedTable, deduplicate_and_register
from cartwheel.operators.joins import split_by_possible_match
from cartwheel.operators.ranking import keep_latest
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.store import Transaction, Version
from cartwheel.sources.tables import Tables

DELETE = "delete"


class Replica(NamedTuple):
    """A replica of the input table ``name``, with primary key ``key`` and change log table ``log``."""

    name: str
    key: str
    log: str

    def apply(
        self, txn: Transaction, tables: Tables, before: datetime | None = None
    ) -> None:
        """Append unapplied changes, optionally only those made ``before`` a cutoff. The first call copies the table."""
        columns = SCHEMAS[self.name].names
        versions_table = self._stored()
        if versions_table.name not in txn.tables:
            initial_metadata = (
                "CAST(NULL AS BIGINT) AS last_change_id",
                "0L AS changes",
                "false AS is_deleted",
            )
            txn.replace(
                versions_table.name,
                tables.read(self.name).selectExpr(*columns, *initial_metadata),
            )
        changes = tables.read(self.log)
        changes = changes.filter(col("change_time") < at(before)) if before else changes
        # Find the latest change per key using only ids, so the wide rows are shuffled once.
        new_changes = deduplicate_and_register(
            txn,
            f"applied_{self.log}",
            changes.select("change_id", self.key),
            "change_id",
        )
        latest_change_ids = new_changes.groupBy(self.key).agg(
            F.max("change_id").alias("change_id"), count("*").alias("changes")
        )
        candidates, _ = split_by_possible_match(changes, latest_change_ids, "change_id")
        latest_changes = keep_latest(
            candidates.drop(self.key), "change_id", ["change_id"]
        ).join(latest_change_ids, "change_id")
        change_metadata = (
            "change_id AS last_change_id",
            "changes",
            f"operation <=> '{DELETE}' AS is_deleted",
        )
        txn.append(
            versions_table.name,
            latest_changes.selectExpr(*columns, *change_metadata),
            versions_table.fold,
        )

    def read(
        self,
        version: Version,
        materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, each with its ``last_change_id`` and its number of ``changes``.

        Most keys have a single version and skip the shuffle, as do the initial versions of most changed rows.
        Shuffled results are passed to ``materialize_fn`` so they can be stored for reuse.
        """
        versions_table = self._stored()
        row_versions = version.read(versions_table.name)
        merge_candidates, single_version = split_by_possible_match(
            row_versions,
            materialize_fn(row_versions.groupBy(self.key).count().filter("count > 1")),
            self.key,
        )
        initial = merge_candidates.filter("last_change_id IS NULL")
        changed = merge_candidates.filter("last_change_id IS NOT NULL")
        possibly_unchanged, _ = split_by_possible_match(
            initial,
            initial.select(self.key).join(changed, self.key, "left_anti"),
            self.key,
        )
        latest = materialize_fn(versions_table.fold(changed.union(possibly_unchanged)))
        return (
            latest.unionByName(single_version)
            .filter(~col("is_deleted"))
            .drop("is_deleted")
        )

    def _stored(self) -> KeyedTable:
        def merge_versions(df: DataFrame) -> DataFrame:
            row = struct(
                *(
                    column
                    for column in df.columns
                    if column not in (self.key, "changes")
                )
            )
            latest_row = max_by(row, struct("last_change_id")).alias("row")
            merged = df.groupBy(self.key).agg(
                latest_row, F.sum("changes").alias("changes")
            )
            return merged.select(self.key, "row.*", "changes")

        return KeyedTable(f"{self.name}_versions", self.key, merge_versions)


REPLICAS = (
    Replica("shipment_requests", "request_id", "request_changes"),
    Replica("shipments", "shipment_id", "shipment_changes"),
)
