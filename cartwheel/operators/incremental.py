"""Stored tables that take a change at a cost that follows the change, not the table.

A change is appended, never written over old rows. Reading combines what has been appended for a
key, and so does the store's compaction. The files are sorted by key, so looking up some keys
pushes their ranges down to Parquet, which skips all other row groups and pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cartwheel.operators.joins import among, sift
from cartwheel.operators.merge import repeated
from cartwheel.operators.pruning import key_ranges
from cartwheel.sources.store import Draft, Version
from cartwheel.sources.workspace import materialize

_COPIES = "copies"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose appended rows are combined by ``fold``, which must be associative and keep the columns."""

    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def add(self, draft: Draft, rows: DataFrame) -> None:
        """Append rows without reading the table."""
        draft.append(
            self.name,
            self._sorted(rows),
            lambda stored: self._sorted(self.fold(stored)),
        )

    def read(self, version: Version) -> DataFrame:
        """The whole table."""
        return self.fold(version.read(self.name))

    def rows_for(
        self, version: Version, keys: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """The rows with one of the ``keys``, null included. A table not yet written is ``like`` without rows."""
        if like is not None and self.name not in version.tables:
            return like.limit(0)
        return self.fold(
            among(
                version.read(self.name).filter(key_ranges(keys, self.key)),
                keys,
                self.key,
            )
        )

    def candidates_for(self, version: Version, keys: DataFrame) -> DataFrame:
        """The rows of :meth:`rows_for` and those of some other keys. That saves a shuffle where a join follows."""
        candidates, _ = sift(
            version.read(self.name).filter(key_ranges(keys, self.key)), keys, self.key
        )
        return self.fold(candidates)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        """The hash lets the sort split a hot key over several tasks."""
        return rows.orderBy(self.key, xxhash64(*rows.columns))


class RowTable:
    """A table whose rows can also be taken out again: each is stored with the copies gained or lost."""

    def __init__(self, name: str, key: str) -> None:
        self._counted = KeyedTable(name, key, _net)

    def replace(self, draft: Draft, old: DataFrame, new: DataFrame) -> None:
        """Take the ``old`` rows out and put the ``new`` ones in. What they have in common is not written."""
        self._counted.add(draft, materialize(_difference(old, new)))

    def read(self, version: Version) -> DataFrame:
        """The whole table."""
        return repeated(self._counted.read(version), _COPIES)

    def rows_for(
        self, version: Version, keys: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """As :meth:`KeyedTable.rows_for`."""
        counted = None if like is None else like.withColumn(_COPIES, lit(1))
        return repeated(self._counted.rows_for(version, keys, counted), _COPIES)


def changes_between(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of two tables without repeated rows: the rows that are gone, and those that have come."""
    difference = materialize(_difference(old, new))
    return difference.filter(col(_COPIES) < 0).drop(_COPIES), difference.filter(
        col(_COPIES) > 0
    ).drop(_COPIES)


def summed_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """The fold of a table of counters."""
    return lambda rows: rows.groupBy(*keys).agg(
        *sums(*(column for column in rows.columns if column not in keys))
    )


def sums(*columns: str) -> list[Column]:
    """Aggregates that add up counters under their own names."""
    return [F.sum(column).alias(column) for column in columns]


def admit_new(draft: Draft, ledger: str, rows: DataFrame, key: str) -> DataFrame:
    """One copy of each row whose id in ``key`` the ``ledger`` has not seen; those ids are entered in it."""
    ids = rows.select(key)
    seen = KeyedTable(ledger, key)
    fresh = materialize(
        rows.dropDuplicates([key]).join(
            seen.rows_for(draft, ids, like=ids), key, "left_anti"
        )
    )
    seen.add(draft, fresh.select(key))
    return fresh


def _difference(old: DataFrame, new: DataFrame) -> DataFrame:
    return _net(
        new.withColumn(_COPIES, lit(1)).unionByName(old.withColumn(_COPIES, lit(-1)))
    )


def _net(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(rows.drop(_COPIES).columns)
        .agg(*sums(_COPIES))
        .filter(col(_COPIES) != 0)
    )
