"""Build a snapshot of the latest status of each recently booked parcel."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, max_by, when

from cartwheel.functions.courier import (
    INGESTION_ORDER,
    DEPARTURE,
    PICKED_UP,
    is_marked_active,
    not_deleted,
)
from cartwheel.functions.statuses import SNAPSHOT_STATUSES, StatusTable
from cartwheel.functions.times import at
from cartwheel.operators.joins import lookup
from cartwheel.operators.milestones import (
    Milestone,
    first,
    build_milestone_aggs,
    matches_any,
    build_milestone_merge_aggs,
    outputs,
)
from cartwheel.operators.pruning import build_min_max_filter
from cartwheel.operators.ranking import keep_latest
from cartwheel.plans.parcels import milestones, parties
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize

COLUMNS = """
    request_id shipment_id order_code customer_order_code created_time shipped_time service_type cod weight
    is_returnable pickup_attempts delivery_attempts return_attempts package_description package_quantity
    pickup_city pickup_district pickup_ward pickup_address
    receiver_city receiver_district receiver_ward receiver_address receiver_name receiver_phone
    partner_name sender_phone send_fail_reason pickup_fail_reason tracking_number
    goods_value last_updated_time redelivery store_name rider_name is_on_transit status_code status_label
    complete_time return_time first_picked_up_time merchant_id merchant_name
    is_3pl carrier carrier_pickup_city carrier_delivery_city carrier_assign_time carrier_pickup_time
""".split()

_RIDER_MILESTONES = (
    first(
        "status = 'Completed' AND state IS NULL",
        INGESTION_ORDER,
        complete_time="created_time",
    ),
    first(
        "status = 'Returned' AND state IS NULL",
        INGESTION_ORDER,
        return_time="created_time",
    ),
)
_PICKUP_SCAN = first("status = 'Pickuped'", INGESTION_ORDER, scan_time="created_time")


def latest_status(
    tables: Tables,
    as_of: datetime,
    lookback: timedelta,
    status_table: StatusTable = SNAPSHOT_STATUSES,
) -> DataFrame:
    """Return the latest shipment, fully enriched, of every parcel booked within ``lookback`` of ``as_of``.

    All shipments without an order code are kept, as are requests without shipments. Shipments are
    deduplicated using only ids; the wide request columns are joined last and shuffled once. The log is
    scanned twice, by shipment and by request, each time pruned to the id range the window needs.
    """
    since = as_of - lookback
    events, accounts = tables.events, tables.accounts
    requests = tables.requests.filter(
        not_deleted() & (col("created_time") >= at(since))
    )
    groups = parties.with_merchant(
        tables.groups.filter(not_deleted()).drop("data_status"), accounts
    )
    is_recent_request = build_min_max_filter(requests, "request_id")
    shipments = tables.shipments.filter(is_recent_request & is_marked_active())

    # A parcel's carrier times also come from older shipments with the same order code.
    order_shipments = lookup(
        tables.shipments,
        requests.select("order_code").distinct(),
        "order_code",
        "left_semi",
    )
    in_shipment_range = build_min_max_filter(
        order_shipments.unionByName(shipments), "shipment_id"
    )
    carrier_milestones = milestones.build_carrier_milestones(since)
    milestone_state = aggregate_shipment_milestone_state(
        events.filter(in_shipment_range),
        tables.shipments.filter(in_shipment_range),
        *carrier_milestones,
    )
    carrier_times = milestone_state.groupBy("order_code").agg(
        *build_milestone_merge_aggs(carrier_milestones)
    )
    carrier_times = carrier_times.select(
        col("order_code").alias("carried_code"), *outputs(carrier_milestones)
    )

    pairs = parties.join_requests_to_shipments(
        requests.select("request_id", "group_id", "order_code"), shipments
    )
    df = lookup(pairs, groups, "group_id", "inner")
    df = keep_latest(
        df, "shipment_code", ["shipment_id", "request_id"], keep_null_keys=True
    )
    df = parties.with_rider(df, tables.trip_riders, accounts)
    # Order codes are now nearly unique. Rows with a null code are partitioned by request id to avoid skew, and never match.
    join_key = coalesce("order_code", col("request_id").cast("string"))
    join_condition = (join_key == col("carried_code")) & col("order_code").isNotNull()
    df = with_rider_times(df, milestone_state).join(
        carrier_times, join_condition, "left"
    )

    details = parties.rename_request_columns(requests.drop("group_id", "order_code"))
    details = details.join(
        _get_latest_statuses(events.filter(is_recent_request)), "request_id", "left"
    )
    details = details.join(get_first_pickups(milestone_state), "request_id", "left")
    df = parties.with_carrier(
        parties.with_store(lookup(df, details, "request_id", "inner"), tables.stores)
    )
    derived_cols = {
        "created_time": col("request_time"),
        "goods_value": coalesce("value_manifest", "value_goods"),
        "last_updated_time": greatest("modified_time", "shipment_modified_time"),
        "redelivery": when(col("need_redelivery") == 1, "YES").otherwise("NO"),
        "is_on_transit": when(col("has_left_hub"), 1).otherwise(0),
    }
    return (
        parties.with_status(df, status_table)
        .withColumns(derived_cols)
        .selectExpr(COLUMNS)
    )


def aggregate_shipment_milestone_state(
    events: DataFrame, shipments: DataFrame, *extra_milestones: Milestone
) -> DataFrame:
    """Aggregate and materialize the rider, pickup and extra milestone state per shipment and reporting account."""
    all_milestones = [*_RIDER_MILESTONES, _PICKUP_SCAN, *extra_milestones]
    is_pickup = (
        (col("shipment_type") == "Pickup")
        & (col("status") == PICKED_UP)
        & is_marked_active()
    )
    shipment_keys = shipments.select(
        "shipment_id",
        "order_code",
        when(is_pickup, col("request_id")).alias("pickup_of"),
    )
    milestone_events = events.filter(matches_any(all_milestones)).join(
        shipment_keys, "shipment_id"
    )
    return materialize(
        milestone_events.groupBy(
            *shipment_keys.columns, col("shipper_id").alias("rider_id")
        ).agg(*build_milestone_aggs(all_milestones))
    )


def with_rider_times(df: DataFrame, milestone_state: DataFrame) -> DataFrame:
    """Add the completion and return times reported by each row's rider, from :func:`aggregate_shipment_milestone_state`.

    The first ingested event is used, regardless of its event time.
    """
    return lookup(
        df,
        milestone_state.select("shipment_id", "rider_id", *outputs(_RIDER_MILESTONES)),
        ["shipment_id", "rider_id"],
    )


def get_first_pickups(milestone_state: DataFrame) -> DataFrame:
    """Return the time of each request's first ingested pickup scan, from :func:`aggregate_shipment_milestone_state`."""
    first_scan = F.min(_PICKUP_SCAN.mark)["created_time"].alias("first_picked_up_time")
    return milestone_state.groupBy(col("pickup_of").alias("request_id")).agg(first_scan)


def _get_latest_statuses(events: DataFrame) -> DataFrame:
    return events.groupBy("request_id").agg(
        max_by(col("status") == DEPARTURE, "event_id").alias("has_left_hub")
    )
