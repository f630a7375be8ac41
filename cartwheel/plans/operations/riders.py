"""Rider and third-party carrier reports. The event log may be heavily skewed toward one carrier account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    struct,
    try_divide,
    when,
)

from cartwheel.functions.aggregates import total
from cartwheel.functions.courier import (
    EVENT_TIME_ORDER,
    DELIVERED,
    DELIVERY_FAILED,
    PICKED_UP,
    carrier_name,
    not_deleted,
)
from cartwheel.functions.times import day_of, hours_between, month_key, time_slot
from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import competition_rank
from cartwheel.plans.parcels.parties import aggregate_trip_riders, with_account_name


def rider_scorecard(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute pickups, deliveries, failures, active days and rank by deliveries per account and month."""

    def count_distinct_shipments(status: str) -> Column:
        return expr(f"count(DISTINCT shipment_id) FILTER (WHERE status = '{status}')")

    is_attempt = (
        col("status").isin(PICKED_UP, DELIVERED, DELIVERY_FAILED)
        & col("state").isNull()
    )
    scores = (
        events.filter(not_deleted() & is_attempt & col("shipper_id").isNotNull())
        .groupBy("shipper_id", month_key("created_time").alias("month"))
        .agg(
            count_distinct_shipments(PICKED_UP).alias("pickups"),
            count_distinct_shipments(DELIVERED).alias("deliveries"),
            count_distinct_shipments(DELIVERY_FAILED).alias("failures"),
            count_distinct(day_of("created_time")).alias("active_days"),
        )
        .withColumn(
            "success_rate",
            try_divide("deliveries", col("deliveries") + col("failures")),
        )
    )
    ranked = competition_rank(scores, ["month"], "deliveries", "month_rank")
    enriched = with_account_name(ranked, accounts, "shipper_id", "rider_name")
    return enriched.select("shipper_id", "month", "rider_name", *ranked.columns[2:])


def sessionize_shifts(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each account's events into shifts, splitting at gaps longer than ``max_gap``.

    Events are bucketed into time slots of length ``max_gap``. A slot cannot span two shifts, so only
    adjacent slots need to be compared, and even the busiest account has just a few slots per day.
    """
    slot = time_slot("created_time", max_gap)
    rider_events = events.filter(not_deleted() & col("shipper_id").isNotNull())
    rider_events = rider_events.select(
        "shipper_id", slot.alias("slot"), "shipment_id", "event_id", "created_time"
    )

    slot_window = Window.partitionBy("shipper_id").orderBy("slot")
    is_same_shift = col("first") <= lag("last").over(slot_window) + max_gap
    slot_to_shift = (
        rider_events.groupBy("shipper_id", "slot")
        .agg(F.min("created_time").alias("first"), F.max("created_time").alias("last"))
        .withColumn("begins", when(is_same_shift, None).otherwise(col("first")))
        .select(
            "shipper_id",
            "slot",
            "last",
            F.max("begins").over(slot_window).alias("shift_start"),
        )
    )
    event_counts = rider_events.groupBy("shipper_id", "slot", "shipment_id").agg(
        count_distinct("event_id").alias("events")
    )
    return (
        lookup(event_counts, slot_to_shift, ["shipper_id", "slot"], "inner")
        .groupBy("shipper_id", "shift_start")
        .agg(
            F.max("last").alias("shift_end"),
            F.sum("events").alias("event_count"),
            count_distinct("shipment_id").alias("shipment_count"),
        )
    )


def trip_loads(
    shipments: DataFrame, requests: DataFrame, trip_riders: DataFrame
) -> DataFrame:
    """Aggregate shipments, weight, collected COD and riders per trip, counting each request once per trip."""
    trip_requests = (
        shipments.filter(not_deleted() & col("trip_id").isNotNull())
        .groupBy("trip_id", "request_id")
        .agg(
            F.count("*").alias("shipments"),
            count_if(col("status") == DELIVERED).alias("completed"),
        )
    )
    request_details = requests.filter(not_deleted()).select(
        "request_id", "weight", "cod"
    )
    return (
        lookup(trip_requests, request_details, "request_id")
        .groupBy("trip_id")
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.sum("completed").alias("completed_count"),
            total("weight").alias("total_weight"),
            total("cod", col("completed") > 0).alias("collected_cod"),
        )
        .join(aggregate_trip_riders(trip_riders), "trip_id", "left")
        .fillna({"selected_riders": 0})
    )


def carrier_scorecard(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate shipments, outcomes and mean delivery time per third-party carrier and handover month."""
    status = col("status")
    delivered_time = col("delivered_time")
    shipments = (
        events.filter(
            not_deleted() & (col("is_3pl") == 1) & col("shipment_id").isNotNull()
        )
        .groupBy("shipment_id")
        .agg(
            F.min(struct(*EVENT_TIME_ORDER, "shipper_id")).alias("start"),
            F.min(when(status == DELIVERED, col("created_time"))).alias(
                "delivered_time"
            ),
            F.max(status == "Returned").alias("came_back"),
        )
        .select("start.*", delivered_time, "came_back")
    )
    counts = {
        "shipment_count": F.count("*"),
        "delivered": F.count(delivered_time),
        "returned": count_if(col("came_back") & delivered_time.isNull()),
    }
    by_account = shipments.groupBy(
        "shipper_id", month_key("created_time").alias("month")
    ).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(hours_between("created_time", delivered_time)).alias("hours"),
    )
    return (
        with_account_name(by_account, accounts, "shipper_id", "account_name")
        .groupBy(carrier_name("account_name").alias("carrier"), "month")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            try_divide(F.sum("hours"), F.sum("delivered")).alias("avg_delivery_hours"),
        )
    )
