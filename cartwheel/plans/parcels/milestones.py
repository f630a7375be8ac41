"""Parcel lifecycle milestone definitions and the event log aggregations that compute them.

Parcel milestones use the events of any shipment with the parcel's order code. Request
milestones use the events with the request's id. Soft-deleted events are included unless a
milestone filters them out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.courier import (
    INGESTION_ORDER,
    EVENT_TIME_ORDER,
    MODIFIED_TIME_ORDER,
    DELETED,
    CREATED_TIME_ORDER,
)
from cartwheel.operators.joins import lookup
from cartwheel.operators.milestones import (
    Milestone,
    first,
    collect_first_n,
    last,
    build_milestone_aggs,
    matches_any,
    merge_first_n,
    build_milestone_merge_aggs,
    outputs,
    pivot_milestones,
)
from cartwheel.plans.parcels.log import request_timeline

# The note on the event that completes a return to the sender.
RETURNED_NOTE = "Đơn hàng chuyển hoàn thành công"

_ON_DELIVERY = "shipment_type = 'Delivery'"
_ON_RETURN = "shipment_type = 'Return'"

# Parcel milestones, grouped by lifecycle phase.
LAST_PICKUP = last(
    "status = 'Pickuped'",
    MODIFIED_TIME_ORDER,
    picked_up_time="created_time",
    picked_up_by="shipper_id",
)
PICKUP = (
    LAST_PICKUP,
    last(
        "status = 'PickupUnsuccessful'",
        MODIFIED_TIME_ORDER,
        pickup_unsuccess_time="created_time",
        pickup_unsuccess_reason="reason",
    ),
    last(
        "state = 'PickupFailed'", MODIFIED_TIME_ORDER, pickup_failed_time="created_time"
    ),
    first(
        "state = 'StorageToDelivery'",
        EVENT_TIME_ORDER,
        pickup_inbound_time="created_time",
        pickup_inbound_note="note",
    ),
)

LAST_FAILURE = last(
    "status = 'SendUnsuccessful'",
    MODIFIED_TIME_ORDER,
    delivery_fail_time="created_time",
    delivery_fail_reason="reason",
)
FIRST_COMPLETION = first(
    "status = 'Completed' AND state IS NULL",
    MODIFIED_TIME_ORDER,
    delivered_time="created_time",
)
LATEST_STATUS = last("true", MODIFIED_TIME_ORDER, updated_status="status")
DELIVERY_MILESTONES = (
    last(
        "status = 'New' AND state IS NULL",
        MODIFIED_TIME_ORDER,
        trip_created_time="created_time",
    ).provided_that(_ON_DELIVERY),
    first(
        "status IN ('Onway', 'Active')",
        MODIFIED_TIME_ORDER,
        start_delivery_time="modified_time",
    ).provided_that(_ON_DELIVERY),
    LAST_FAILURE,
    FIRST_COMPLETION,
    LATEST_STATUS,
)

RETURN_MILESTONES = (
    last(
        "status = 'Returning'",
        MODIFIED_TIME_ORDER,
        start_returning_time="modified_time",
    ).provided_that(_ON_RETURN),
    first(
        "status = 'Returned'",
        MODIFIED_TIME_ORDER,
        completed_returned_time="modified_time",
    ).provided_that(_ON_RETURN),
    first(
        f"status = 'Returned' AND note = '{RETURNED_NOTE}'",
        CREATED_TIME_ORDER,
        returned_time="created_time",
    ),
)

HANDOVER_MILESTONES = (
    first(
        "status = 'handing_over'",
        MODIFIED_TIME_ORDER,
        first_handing_over_time="created_time",
    ),
    first(
        "status = 'handed_over'",
        MODIFIED_TIME_ORDER,
        first_handed_over_time="created_time",
    ),
    last(
        "status = 'handing_over'",
        MODIFIED_TIME_ORDER,
        last_handing_over_time="modified_time",
    ),
)

# Request milestones that only need the raw events.
WRITE_OFF_MILESTONES = (
    first("status = 'Canceled'", CREATED_TIME_ORDER, canceled_time="created_time"),
    first(
        "state = 'compensation'", CREATED_TIME_ORDER, compensation_time="created_time"
    ),
)

# Request milestones that need the derived columns of the request timeline.
_RETURN_CONFIRMED_CONDITION = "return_confirmed_time IS NOT NULL"
RETURN_TRANSFER = last(
    f"status = 'handing_over' AND {_RETURN_CONFIRMED_CONDITION}",
    MODIFIED_TIME_ORDER,
    return_transfer_start_time="created_time",
    return_transfer_end_time="next_created_time",
)
HUB_RETURN = last(
    f"hub_kind = 'local' AND {_RETURN_CONFIRMED_CONDITION}",
    EVENT_TIME_ORDER,
    hub_return_in_time="created_time",
    hub_return_out_time="next_created_time",
)
CENTRE_RETURN = last(
    f"hub_kind = 'centre' AND after_failure AND {_RETURN_CONFIRMED_CONDITION}",
    EVENT_TIME_ORDER,
    centre_return_in_time="created_time",
    centre_return_out_time="next_created_time",
)
RETURN_STAYS = (HUB_RETURN, CENTRE_RETURN)
REDELIVERY_INBOUND = first(
    "hub_kind = 'local' AND after_failure",
    CREATED_TIME_ORDER,
    redelivery_inbound_time="created_time",
)

# The only shipment-level milestone.
CLOSED = first(
    f"status = 'Completed' AND data_status != {DELETED}",
    ["modified_time"],
    closed_time="modified_time",
)

FIRST_FAILURES = "first_failures"

# Failed attempts are collected per block of 2^20 event ids, which bounds the array size even for a hot key.
_FAILURE_BLOCK_BITS = 20


def build_centre_stay_milestones(after: datetime) -> tuple[Milestone, ...]:
    """Build milestones for a request's first sorting centre entry and earliest exit (null while a stay is open)."""
    at_centre = (
        f"hub_kind = 'centre' AND created_time > TIMESTAMP_NTZ '{after.isoformat()}'"
    )
    return (
        first(at_centre, MODIFIED_TIME_ORDER, centre_send_in_time="created_time"),
        first(
            at_centre, ["next_created_time"], centre_send_out_time="next_created_time"
        ),
    )


def build_carrier_milestones(since: datetime) -> tuple[Milestone, ...]:
    """Build milestones for a parcel's first third-party carrier assignment, pickup and return."""
    carrier_filter = _build_carrier_filter(since)
    return (
        first(
            f"{carrier_filter} AND status IN ('Active', '3pls_picking')",
            CREATED_TIME_ORDER,
            carrier_assign_time="created_time",
        ),
        first(
            f"{carrier_filter} AND status = 'Pickuped'",
            CREATED_TIME_ORDER,
            carrier_pickup_time="created_time",
        ),
        first(
            f"{carrier_filter} AND status = 'Returned'",
            CREATED_TIME_ORDER,
            carrier_return_time="created_time",
        ),
    )


def build_carrier_status_milestone(since: datetime) -> Milestone:
    """Build the milestone for a parcel's last ingested third-party carrier status."""
    return last(
        _build_carrier_filter(since),
        INGESTION_ORDER,
        carrier_event_id="event_id",
        raw_status="status",
    )


def _build_carrier_filter(since: datetime) -> str:
    return f"is_3pl = 1 AND created_time >= TIMESTAMP_NTZ '{since.isoformat()}'"


def aggregate_parcel_milestone_state(
    events: DataFrame, shipments: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Aggregate milestone state for every order code that has an event.

    Events are pre-aggregated to one row per shipment before the join to shipments, so the full
    log is never shuffled and a burst of events cannot skew the join.
    """
    per_shipment = events.groupBy("shipment_id").agg(*build_milestone_aggs(milestones))
    return (
        per_shipment.join(_select_shipments_with_order_code(shipments), "shipment_id")
        .groupBy("order_code")
        .agg(*build_milestone_merge_aggs(milestones))
    )


def with_shipment_history(
    parcels: DataFrame,
    events: DataFrame,
    shipments: DataFrame,
    milestones: Sequence[Milestone],
) -> DataFrame:
    """Add all shipment-derived columns to materialized rows unique by ``order_code``, in one scan of the log.

    Adds the milestones and ``second_attempt_time`` for the ``request_code``, and the
    ``closed_time`` of the row's own shipment. Each event is joined to every parcel it affects.
    """
    parcel_key = struct("order_code").alias("parcel")
    own_shipments = parcels.select("shipment_id", parcel_key, lit(True).alias("is_own"))
    order_shipments = _select_shipments_with_order_code(shipments).select(
        "shipment_id", parcel_key, lit(False).alias("is_own"), "shipment_type"
    )
    # A sort-merge join keeps a shipment's events adjacent, so they are partially aggregated before the next shuffle.
    shipment_to_parcel = order_shipments.unionByName(
        own_shipments, allowMissingColumns=True
    ).hint("merge")
    parcel_events = events.drop("shipment_type").join(shipment_to_parcel, "shipment_id")
    scoped_milestones = [
        *(milestone.among("NOT is_own") for milestone in milestones),
        CLOSED.among("is_own"),
    ]

    is_failure = expr(LAST_FAILURE.where)
    first_failures = F.slice(
        sort_array(collect_set(when(is_failure, struct(*MODIFIED_TIME_ORDER)))), 1, 2
    )
    histories = (
        parcel_events.filter(f"NOT is_own OR {CLOSED.where}")
        .groupBy(
            "parcel", when(is_failure, shiftright("event_id", _FAILURE_BLOCK_BITS))
        )
        .agg(
            *build_milestone_aggs(scoped_milestones),
            first_failures.alias(FIRST_FAILURES),
        )
        .groupBy("parcel")
        .agg(
            *build_milestone_merge_aggs(scoped_milestones),
            merge_first_n(FIRST_FAILURES, 2),
        )
        .select(
            "parcel",
            *outputs([CLOSED]),
            struct(*outputs(milestones), second_attempt_time()).alias("history"),
        )
    )
    df = parcels.select("*", parcel_key).join(histories, "parcel", "left")
    df = df.withColumn("history", when(col("request_code").isNotNull(), col("history")))
    return df.select("*", "history.*").drop("parcel", "history")


def compute_parcel_milestones(
    events: DataFrame, shipments: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Return one row of milestones for every order code that has an event."""
    return aggregate_parcel_milestone_state(events, shipments, milestones).select(
        "order_code", *outputs(milestones)
    )


def with_parcel_milestones(
    df: DataFrame,
    events: DataFrame,
    shipments: DataFrame,
    milestones: Sequence[Milestone],
) -> DataFrame:
    """Add the milestones for each row's ``order_code``, reading only events that match a milestone."""
    return lookup(
        df,
        compute_parcel_milestones(
            events.filter(matches_any(milestones)), shipments, milestones
        ),
        "order_code",
    )


def compute_request_milestones(
    events: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Return one row for every request_id whose timeline reached at least one of the milestones."""
    return pivot_milestones(request_timeline(events), ["request_id"], milestones)


def collect_first_failures(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Collect the first two failed deliveries per order code into the ``FIRST_FAILURES`` array column."""
    failures = events.filter(LAST_FAILURE.where).select(
        "shipment_id", *MODIFIED_TIME_ORDER
    )
    failures = lookup(
        failures, _select_shipments_with_order_code(shipments), "shipment_id", "inner"
    )
    return collect_first_n(
        failures, ["order_code"], MODIFIED_TIME_ORDER, 2, FIRST_FAILURES
    )


def second_attempt_time() -> Column:
    """Return the ``modified_time`` of the second failed delivery."""
    return get(FIRST_FAILURES, 1)["modified_time"].alias("second_attempt_time")


def with_second_attempt(
    parcels: DataFrame, events: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add ``second_attempt_time`` to rows that are unique by order code."""
    attempts = collect_first_failures(events, shipments).select(
        "order_code", second_attempt_time()
    )
    return parcels.join(attempts, "order_code", "left")


def _select_shipments_with_order_code(shipments: DataFrame) -> DataFrame:
    return shipments.filter(col("order_code").isNotNull()).select(
        "shipment_id", "order_code", "shipment_type"
    )
