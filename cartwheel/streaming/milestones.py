"""Incrementally maintain each parcel's main milestones from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.incremental import KeyedTable
from cartwheel.operators.milestones import (
    merge_first_n,
    build_milestone_merge_aggs,
    outputs,
)
from cartwheel.operators.pruning import build_key_range_filter
from cartwheel.plans.parcels import milestones
from cartwheel.sources.store import Transaction, Version
from cartwheel.sources.workspace import materialize
from cartwheel.streaming.feed import Feed

_TRACKED_MILESTONES = (
    milestones.LAST_PICKUP,
    milestones.LAST_FAILURE,
    milestones.FIRST_COMPLETION,
    milestones.LATEST_STATUS,
)
_MILESTONES = KeyedTable(
    "parcel_milestones",
    "order_code",
    lambda df: df.groupBy("order_code").agg(
        *build_milestone_merge_aggs(_TRACKED_MILESTONES),
        merge_first_n(milestones.FIRST_FAILURES, 2),
    ),
)


def milestones_feed(events: DataFrame, shipments: DataFrame) -> Feed:
    """Build a feed that merges each micro-batch into the milestone state, using the batch job's definitions.

    The first two failures are both kept because a late event can change the rank of either.
    """

    def apply_batch(draft: Transaction, batch: DataFrame) -> None:
        pruned_shipments = shipments.filter(
            build_key_range_filter(batch, "shipment_id")
        )
        failures = milestones.collect_first_failures(batch, pruned_shipments)
        updates = milestones.aggregate_parcel_milestone_state(
            batch, pruned_shipments, _TRACKED_MILESTONES
        ).join(failures, "order_code", "left")
        _MILESTONES.add(draft, materialize(updates))

    return Feed(
        events.drop("request_id", "trip_id", "note", "is_3pl", "data_status"),
        apply_batch,
    )


def read_milestones(version: Version) -> DataFrame:
    """Return one row per order code with its pickup, failures, delivery and latest status."""
    return (
        _MILESTONES.read(version)
        .select(
            "order_code",
            *outputs(_TRACKED_MILESTONES),
            milestones.second_attempt_time(),
        )
        .select(
            "order_code",
            "picked_up_time",
            "second_attempt_time",
            "delivery_fail_reason",
            "delivered_time",
            "updated_status",
        )
    )
