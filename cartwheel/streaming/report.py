"""Upsert a stream of shipment rows into the parcel report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from cartwheel.functions.courier import not_deleted
from cartwheel.operators.incremental import MultisetTable
from cartwheel.operators.merge import ACTION_COLUMN, upsert
from cartwheel.operators.ranking import keep_latest
from cartwheel.plans.parcels.report import KEY
from cartwheel.sources.store import Transaction, Version
from cartwheel.sources.workspace import materialize
from cartwheel.streaming.feed import Feed

QUARANTINE = "shipments_without_code"

_REPORT = MultisetTable("report_rows", KEY)
_VERSION_COLUMNS = ("last_updated_time", "shipment_id")


def report_feed(shipments: DataFrame, initial_report: DataFrame) -> Feed:
    """Build a feed that upserts the latest shipment for each order code into the report.

    Each row records its source shipment, so an older shipment that arrives late is ignored.
    """

    def apply_batch(draft: Transaction, batch: DataFrame) -> None:
        draft.append(QUARANTINE, batch.filter(col(KEY).isNull()))
        updates = batch.filter(col(KEY).isNotNull()).selectExpr(
            KEY,
            "shipment_id",
            "request_id",
            "status AS shipment_status",
            "created_time AS last_updated_time",
        )
        latest_updates = keep_latest(updates, KEY, _VERSION_COLUMNS)
        if "batch" not in draft.progress:
            initial_rows = initial_report.unionByName(
                updates.limit(0), allowMissingColumns=True
            )
            _REPORT.replace(draft, initial_rows.limit(0), initial_rows)
        existing_rows = materialize(_REPORT.rows_for(draft, updates))
        _REPORT.replace(
            draft,
            existing_rows,
            upsert(existing_rows, latest_updates, KEY, update_if=_is_newer).drop(
                ACTION_COLUMN
            ),
        )

    return Feed(shipments.filter(not_deleted()), apply_batch)


def read_report(version: Version) -> DataFrame:
    """Return the report with all its columns."""
    return _REPORT.read(version)


def _is_newer(incoming: Column) -> Column:
    incoming_version = struct(
        *(incoming[column].alias(column) for column in _VERSION_COLUMNS)
    )
    return col("shipment_id").isNull() | (incoming_version >= struct(*_VERSION_COLUMNS))
