"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRODUCT_FIELDS = {
    "product_sku": TEXT,
    "product_name": TEXT,
    "product_revenue": LONG,
    "product_quantity": LONG,
}


def session_schema(product_fields: Iterable[str] = PRODUCT_FIELDS) -> StructType:
    """Build the nested web session schema, with only ``product_fields`` in its product structs.

    Spark does not prune columns through two levels of arrays, but it reads only the declared fields.
    """
    product_schema = _struct(**{name: PRODUCT_FIELDS[name] for name in product_fields})
    return _struct(
        full_visitor_id=TEXT,
        shard_day=TEXT,
        visit_date=TEXT,
        visit_start_time=TIME,
        totals=_struct(
            visits=LONG,
            pageviews=LONG,
            bounces=LONG,
            transactions=LONG,
            total_transaction_revenue=LONG,
        ),
        traffic_source=_struct(source=TEXT),
        hits=ArrayType(
            _struct(
                ecommerce_action=_struct(action_type=TEXT),
                product=ArrayType(product_schema),
            )
        ),
    )


SCHEMAS = {
    "web_sessions": session_schema(),
    "tracking_events": _struct(
        event_id=LONG,
        shipment_id=LONG,
        request_id=LONG,
        trip_id=LONG,
        shipper_id=LONG,
        status=TEXT,
        state=TEXT,
        note=TEXT,
        reason=TEXT,
        is_3pl=INT,
        data_status=INT,
        created_time=TIME,
        modified_time=TIME,
    ),
    "shipment_requests": _struct(
        request_id=LONG,
        group_id=LONG,
        order_code=TEXT,
        customer_order_code=TEXT,
        partner_id=LONG,
        store_id=LONG,
        pickup_store_id=LONG,
        delivery_store_id=LONG,
        service_type=TEXT,
        status=TEXT,
        state=TEXT,
        is_returnable=INT,
        is_shipped=INT,
        pickup_created=INT,
        need_redelivery=INT,
        data_status=INT,
        created_time=TIME,
        modified_time=TIME,
        last_pickup_attempt_time=TIME,
        shipped_time=TIME,
        cod=AMOUNT,
        cost_discount=AMOUNT,
        value_manifest=AMOUNT,
        value_goods=AMOUNT,
        weight=AMOUNT,
        coupon_code=TEXT,
        master_code=TEXT,
        package_description=TEXT,
        package_quantity=INT,
        pickup_attempts=INT,
        delivery_attempts=INT,
        return_attempts=INT,
        delivery_note=TEXT,
        pickup_city=TEXT,
        pickup_district=TEXT,
        pickup_ward=TEXT,
        pickup_address=TEXT,
        receiver_city=TEXT,
        receiver_district=TEXT,
        receiver_ward=TEXT,
        receiver_address=TEXT,
        receiver_name=TEXT,
        receiver_phone=TEXT,
    ),
    "shipments": _struct(
        shipment_id=LONG,
        request_id=LONG,
        trip_id=LONG,
        order_code=TEXT,
        customer_order_code=TEXT,
        tracking_number=TEXT,
        shipment_type=TEXT,
        status=TEXT,
        state=TEXT,
        send_fail_reason=TEXT,
        pickup_fail_reason=TEXT,
        data_status=INT,
        created_time=TIME,
        modified_time=TIME,
    ),
    "request_groups": _struct(
        group_id=LONG,
        partner_name=TEXT,
        sender_id=LONG,
        sender_name=TEXT,
        sender_phone=TEXT,
        data_status=INT,
    ),
    "trip_riders": _struct(trip_id=LONG, user_id=LONG, is_selected=INT),
    "accounts": _struct(user_id=LONG, user_name=TEXT, owner_id=LONG),
    "partner_stores": _struct(store_id=LONG, store_name=TEXT, city=TEXT),
    "carrier_status_map": _struct(raw_status=TEXT, carrier_status=TEXT),
    "parcel_report": _struct(
        order_code=TEXT,
        request_id=LONG,
        partner_id=LONG,
        sender_id=LONG,
        request_status=TEXT,
        request_state=TEXT,
        shipment_status=TEXT,
        cod=AMOUNT,
        weight=AMOUNT,
        receiver_city=TEXT,
        last_updated_time=TIME,
    ),
}

# Change log (CDC) records contain the full row after each change; deletes contain only the ID.
_CHANGE_LOG_SCHEMA = _struct(change_id=LONG, operation=TEXT, change_time=TIME)
SCHEMAS["request_changes"] = StructType(
    [*_CHANGE_LOG_SCHEMA, *SCHEMAS["shipment_requests"]]
)
SCHEMAS["shipment_changes"] = StructType([*_CHANGE_LOG_SCHEMA, *SCHEMAS["shipments"]])
