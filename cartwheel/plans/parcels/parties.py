"""Join requests to their shipments and enrich them with rider, merchant and store details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from cartwheel.functions.courier import carrier_name
from cartwheel.functions.statuses import StatusTable, status_code
from cartwheel.operators.joins import lookup, with_children

# Renames that disambiguate the columns shared by requests and shipments.
_REQUEST_COLUMN_RENAMES = {
    "status": "request_status",
    "state": "request_state",
    "created_time": "request_time",
}
_SHIPMENT_COLUMN_RENAMES = {
    "order_code": "shipment_code",
    "customer_order_code": "shipment_customer_code",
    "status": "shipment_status",
    "state": "shipment_state",
    "data_status": "shipment_data_status",
    "created_time": "shipment_time",
    "modified_time": "shipment_modified_time",
}


def rename_request_columns(requests: DataFrame) -> DataFrame:
    """Rename request columns to the names used in a request-shipment pair."""
    return requests.withColumnsRenamed(_REQUEST_COLUMN_RENAMES)


def rename_shipment_columns(shipments: DataFrame) -> DataFrame:
    """Rename shipment columns to the names used in a request-shipment pair."""
    return shipments.withColumnsRenamed(_SHIPMENT_COLUMN_RENAMES)


def join_requests_to_shipments(
    requests: DataFrame, shipments: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Left join requests to shipments; a request with none gets one row with nulls. See :func:`with_children`."""
    return with_children(
        rename_request_columns(requests),
        rename_shipment_columns(shipments),
        "request_id",
        source_df,
    )


def with_status(pairs: DataFrame, status_table: StatusTable) -> DataFrame:
    """Add each pair's ``status_label`` from the status rules, and the corresponding ``status_code``."""
    return pairs.withColumn("status_label", status_table.label()).withColumn(
        "status_code", status_code("status_label")
    )


def aggregate_trip_riders(trip_riders: DataFrame) -> DataFrame:
    """Count the distinct selected riders per trip and return their lowest user id as ``rider_id``."""
    selected = trip_riders.filter(col("is_selected") == 1).dropna(
        subset=["trip_id", "user_id"]
    )
    return selected.groupBy("trip_id").agg(
        count_distinct("user_id").alias("selected_riders"),
        F.min("user_id").alias("rider_id"),
    )


def with_rider(df: DataFrame, trip_riders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``rider_id`` and ``rider_name`` of each row's trip."""
    riders = aggregate_trip_riders(trip_riders).select("trip_id", "rider_id")
    return lookup(
        df, with_account_name(riders, accounts, "rider_id", "rider_name"), "trip_id"
    )


def with_account_name(
    df: DataFrame, accounts: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the name of the account referenced by ``key`` as ``output_col``."""
    return lookup(
        df, accounts.select("user_id", "user_name").toDF(key, output_col), key
    )


def with_store(df: DataFrame, stores: DataFrame, prefix: str = "store") -> DataFrame:
    """Add ``<prefix>_name`` and ``<prefix>_city`` for the store in ``<prefix>_id``."""
    store_lookup = stores.select("store_id", "store_name", "city").toDF(
        f"{prefix}_id", f"{prefix}_name", f"{prefix}_city"
    )
    return lookup(df, store_lookup, f"{prefix}_id")


def with_merchant(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``merchant_id`` and ``merchant_name`` from the sender's owner, each falling back to the sender's."""
    senders = accounts.select(col("user_id").alias("sender_id"), "owner_id")
    groups_with_owner = lookup(groups, senders, "sender_id")
    return with_account_name(
        groups_with_owner, accounts, "owner_id", "owner_name"
    ).select(
        *groups.columns,
        coalesce("owner_id", "sender_id").alias("merchant_id"),
        coalesce("owner_name", "sender_name").alias("merchant_name"),
    )


def with_carrier(df: DataFrame) -> DataFrame:
    """Add the third-party carrier flag, name and cities; all are null for rows without a ``carrier_assign_time``."""
    is_assigned = col("carrier_assign_time").isNotNull()
    columns = {
        "is_3pl": lit(1),
        "carrier": carrier_name("rider_name"),
        "carrier_pickup_city": col("store_city"),
        "carrier_delivery_city": col("receiver_city"),
    }
    return df.withColumns(
        {name: when(is_assigned, value) for name, value in columns.items()}
    )
