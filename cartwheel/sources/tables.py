"""Readers for the input tables in a data directory."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartwheel.functions.times import at
from cartwheel.sources.files import join_path
from cartwheel.sources.schemas import PRODUCT_FIELDS, SCHEMAS, session_schema
from cartwheel.sources.store import Store


class SchemaMismatchError(ValueError):
    """A stored table does not have the columns or types that the jobs expect."""


class ShardRange(NamedTuple):
    """An inclusive range of daily shards from ``first`` to ``last``, both in yyyyMMdd format."""

    first: str
    last: str

    @classmethod
    def parse(cls, text: str) -> ShardRange:
        """Parse a range such as 20170101-20170331."""
        if not re.fullmatch(r"[0-9]{8}-[0-9]{8}", text):
            raise ValueError(
                f"not a range of shards such as 20170101-20170331: {text!r}"
            )
        return cls(*text.split("-"))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    def condition(self) -> Column:
        """Return a filter for sessions in the range. Enables partition pruning on tables partitioned by shard."""
        return col("shard_day").between(self.first, self.last)


class Tables:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its declared schema.

    The directory may also be the output of a load or a merge. Tables are opened on first access,
    so all parts of a job see the same files. A DataFrame passed under a table's name overrides
    the stored table, which lets jobs read from other sources such as a database.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        if unknown_tables := set(overrides) - set(SCHEMAS):
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folder = folder
        self._frames = overrides
        self._store = Store(spark, folder)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **(self._frames | overrides))

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return name in self._frames or self._store.files.exists(self._path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table. Pass a narrower ``schema`` than the declared one to prune columns."""
        if name in self._frames:
            return self._frames[name]
        path = self._path(name)
        if (
            not path.endswith(".parquet")
            and name in (version := self._store.current()).tables
        ):
            return version.read(name, schema or SCHEMAS[name])
        return self.spark.read.schema(schema or SCHEMAS[name]).parquet(path)

    def sessions(
        self,
        shards: ShardRange | None = None,
        product_fields: Iterable[str] = PRODUCT_FIELDS,
    ) -> DataFrame:
        """Read the web sessions in a shard range, pruning nested products to ``product_fields``."""
        sessions = self.read("web_sessions", session_schema(product_fields))
        return sessions if shards is None else sessions.filter(shards.condition())

    def events_before(self, cutoff: datetime) -> DataFrame:
        """Return the events before ``cutoff``, pruning later ``event_day`` partitions of a loaded event log."""
        events = self.events.filter(col("created_time") < at(cutoff))
        return (
            events.filter(col("event_day") <= cutoff.date())
            if "event_day" in events.columns
            else events
        )

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Validate table schemas, raising a single error that lists all missing columns and type mismatches."""
        mismatches = []
        for name in table_names:
            df = (
                self._frames[name]
                if name in self._frames
                else self.spark.read.parquet(self._path(name))
            )
            actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
            for field in SCHEMAS[name]:
                expected_type = field.dataType.simpleString()
                if field.name not in actual_types:
                    mismatches.append(f"{name}.{field.name} is missing")
                elif actual_types[field.name] != expected_type:
                    mismatches.append(
                        f"{name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
                    )
        if mismatches:
            raise SchemaMismatchError(
                f"schema mismatch in {self.folder}: {'; '.join(mismatches)}"
            )

    @cached_property
    def events(self) -> DataFrame:
        """The status event log. Rows with the same event_id are exact duplicates."""
        return self.read("tracking_events")

    @cached_property
    def requests(self) -> DataFrame:
        """Booked parcels, one row per request_id."""
        return self.read("shipment_requests")

    @cached_property
    def shipments(self) -> DataFrame:
        """The pickup, delivery and return legs of requests, one row per shipment_id."""
        return self.read("shipments")

    @cached_property
    def groups(self) -> DataFrame:
        """Bookings of one or more requests by one sender, one row per group_id."""
        return self.read("request_groups")

    @cached_property
    def trip_riders(self) -> DataFrame:
        """The riders who were offered each trip, and whether they accepted it."""
        return self.read("trip_riders")

    @cached_property
    def accounts(self) -> DataFrame:
        """Carriers, riders, staff and senders, one row per user_id."""
        return self.read("accounts")

    @cached_property
    def stores(self) -> DataFrame:
        """Depots and shops, one row per store_id."""
        return self.read("partner_stores")

    @cached_property
    def carrier_statuses(self) -> DataFrame:
        """Lookup table of names for third-party carrier statuses."""
        return self.read("carrier_status_map")

    @cached_property
    def report(self) -> DataFrame:
        """The initial parcel report, before the first merge."""
        return self.read("parcel_report")

    def _path(self, name: str) -> str:
        base_path = join_path(self.folder, name)
        exists = self._store.files.exists
        return (
            base_path
            if not exists(f"{base_path}.parquet") and exists(base_path)
            else f"{base_path}.parquet"
        )
