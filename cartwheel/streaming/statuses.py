"""Streaming views of the status log: current status per shipment and hourly event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cartwheel.functions.courier import (
    EVENT_TIME_ORDER,
    CREATED_TIME_ORDER,
    not_deleted,
)
from cartwheel.functions.times import hour_start
from cartwheel.operators.incremental import (
    KeyedTable,
    deduplicate_and_register,
    make_sum_reducer,
)
from cartwheel.operators.milestones import (
    first,
    last,
    build_milestone_aggs,
    build_milestone_merge_aggs,
    outputs,
)
from cartwheel.plans.operations.events import status_events
from cartwheel.sources.store import Transaction, Version
from cartwheel.streaming.feed import Feed

_STATUS = (
    last(
        "true",
        EVENT_TIME_ORDER,
        event_id="event_id",
        status="status",
        state="state",
        shipper_id="shipper_id",
        status_time="created_time",
    ),
    first("true", CREATED_TIME_ORDER, first_seen_time="created_time"),
)
_CURRENT_STATUS = KeyedTable(
    "shipment_status",
    "shipment_id",
    lambda df: df.groupBy("shipment_id").agg(*build_milestone_merge_aggs(_STATUS)),
)
_HOURLY_COUNTS = KeyedTable(
    "hourly_counts", "hour_start", make_sum_reducer(["hour_start", "status"])
)
_COUNTED_EVENTS = "counted_events"


def current_status_feed(events: DataFrame) -> Feed:
    """Upsert the latest event per shipment. The max aggregation tolerates late and duplicate events."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _CURRENT_STATUS.add(
            txn, batch_df.groupBy("shipment_id").agg(*build_milestone_aggs(_STATUS))
        )

    valid_events = status_events(events, "shipment_id")
    return Feed(
        valid_events.select(
            "shipment_id", "status", "state", "shipper_id", *EVENT_TIME_ORDER
        ),
        apply_batch,
    )


def read_current_status(version: Version) -> DataFrame:
    """Return one row per shipment with its latest event and first-seen time."""
    return _CURRENT_STATUS.read(version).select("shipment_id", *outputs(_STATUS))


def hourly_counts_feed(events: DataFrame) -> Feed:
    """Count events per hour and status, using stored event IDs to drop duplicates however late they arrive."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        counts = (
            deduplicate_and_register(txn, _COUNTED_EVENTS, batch_df, "event_id")
            .groupBy(hour_start("created_time").alias("hour_start"), "status")
            .agg(
                count("*").alias("event_count"),
                count_if(col("is_3pl") == 1).alias("carrier_events"),
            )
        )
        _HOURLY_COUNTS.add(txn, counts)

    return Feed(
        events.filter(not_deleted()).select(
            "event_id", "status", "is_3pl", "created_time"
        ),
        apply_batch,
    )


def read_hourly_counts(version: Version) -> DataFrame:
    """Return total and third-party carrier event counts per hour and status."""
    return _HOURLY_COUNTS.read(version)
