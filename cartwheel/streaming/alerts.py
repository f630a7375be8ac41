"""Alerts for missed pickup deadlines.

Deadlines are evaluated in event time: a deadline has passed once a later event has been seen. A
backfill therefore raises the same alerts as the live stream.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartwheel.functions import deadlines
from cartwheel.functions.courier import PICKED_UP, not_deleted, service_class
from cartwheel.functions.times import at, time_slot
from cartwheel.operators.incremental import KeyedTable, MultisetTable
from cartwheel.sources.store import Transaction, Version
from cartwheel.sources.workspace import materialize
from cartwheel.streaming.feed import Feed

# Spark does not push filters on these timestamps down to Parquet, so each deadline also gets a numeric time bucket.
_TIME_BUCKET = timedelta(hours=1)
_PICKUP_STATE = KeyedTable(
    "pickup_watch",
    "request_id",
    lambda df: df.groupBy("request_id")
    .agg(
        F.max("deadline").alias("deadline"),
        F.min("picked_up_time").alias("picked_up_time"),
    )
    .withColumn("slot", time_slot("deadline", _TIME_BUCKET)),
)
_ALERTS = MultisetTable("pickup_alerts", "request_id")


def pickup_alerts_feed(requests: DataFrame, events: DataFrame) -> Feed:
    """Build a feed that joins deadlines and pickups through a state table, so either may arrive first."""
    pickup_deadlines = requests.filter(not_deleted()).select(
        "request_id",
        deadlines.deadline(deadlines.PICKUP, "created_time", service_class()).alias(
            "deadline"
        ),
    )
    event_times = events.filter(not_deleted()).select(
        "request_id",
        when(col("status") == PICKED_UP, col("created_time")).alias("picked_up_time"),
        col("created_time").alias("clock"),
    )
    return Feed(
        pickup_deadlines.unionByName(event_times, allowMissingColumns=True),
        _apply_batch,
    )


def read_alerts(version: Version) -> DataFrame:
    """Return one row per request whose pickup is 'missing' or was 'late'."""
    return _ALERTS.read(version)


def _apply_batch(draft: Transaction, batch: DataFrame) -> None:
    deadline = col("deadline")
    picked_up_time = col("picked_up_time")
    updates = batch.filter(
        col("request_id").isNotNull()
        & (deadline.isNotNull() | picked_up_time.isNotNull())
    )
    _PICKUP_STATE.add(draft, _PICKUP_STATE.fold(updates))

    previous_clock = datetime.fromisoformat(
        draft.progress.get("clock", datetime.min.isoformat())
    )
    max_event_time = batch.agg(F.max("clock").cast("string")).first()[0]
    current_clock = (
        max(previous_clock, datetime.fromisoformat(max_event_time))
        if max_event_time
        else previous_clock
    )
    draft.progress["clock"] = current_clock.isoformat()

    # Recompute alerts only for requests that were updated or whose deadline passed during this batch.
    in_bucket_range = col("slot").between(
        time_slot(at(previous_clock), _TIME_BUCKET),
        time_slot(at(current_clock), _TIME_BUCKET),
    )
    newly_due = draft.read(_PICKUP_STATE.name).filter(
        in_bucket_range
        & (deadline >= at(previous_clock))
        & (deadline < at(current_clock))
    )
    affected_ids = materialize(
        updates.select("request_id").union(newly_due.select("request_id")).distinct()
    )
    is_breach = (deadline < at(current_clock)) & (
        picked_up_time.isNull() | (picked_up_time > deadline)
    )
    breaches = (
        _PICKUP_STATE.rows_for(draft, affected_ids).filter(is_breach).drop("slot")
    )
    alerts = breaches.withColumn(
        "alert", when(picked_up_time.isNull(), "missing").otherwise("late")
    )
    _ALERTS.replace(draft, _ALERTS.rows_for(draft, affected_ids, like=alerts), alerts)
