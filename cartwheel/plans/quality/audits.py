"""Data quality checks to run before the parcel jobs, and reports of the rows those jobs would mishandle."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from cartwheel.functions.aggregates import total
from cartwheel.functions.courier import ARRIVAL, INGESTION_ORDER, DEPARTURE, not_deleted
from cartwheel.functions.decisions import first_match
from cartwheel.functions.times import day_of, hours_between
from cartwheel.operators.joins import lookup, find_unmatched_rows
from cartwheel.operators.milestones import last, pivot_milestones
from cartwheel.operators.ordered import scan_distinct
from cartwheel.operators.ranking import keep_latest
from cartwheel.operators.steps import running_max
from cartwheel.plans.parcels.parties import rename_request_columns
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the first column of ``parent``."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("shipment_requests", "group_id", "request_groups"),
    ForeignKey("shipment_requests", "store_id", "partner_stores"),
    ForeignKey("shipments", "request_id", "shipment_requests"),
    ForeignKey("tracking_events", "request_id", "shipment_requests"),
    ForeignKey("tracking_events", "shipment_id", "shipments"),
    ForeignKey("tracking_events", "shipper_id", "accounts"),
    ForeignKey("trip_riders", "user_id", "accounts"),
    ForeignKey("request_groups", "sender_id", "accounts"),
    ForeignKey("accounts", "owner_id", "accounts"),
)

REPORTED_COLUMNS = (
    "cod",
    "partner_id",
    "receiver_city",
    "request_id",
    "request_state",
    "request_status",
    "weight",
)


def audit_referential_integrity(tables: Tables) -> DataFrame:
    """Validate the schemas, then count the null and dangling values of every foreign key."""
    tables.check_schemas(
        dict.fromkeys(name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent))
    )
    return reduce(
        DataFrame.union, (_audit_foreign_key(tables, fk) for fk in FOREIGN_KEYS)
    )


def _audit_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    value_counts = tables.read(fk.table).groupBy(col(fk.column).alias("value")).count()
    parent_keys = tables.read(fk.parent).select(
        col(SCHEMAS[fk.parent].names[0]).alias("known")
    )
    value = col("value")
    is_dangling = value.isNotNull() & col("known").isNull()
    return value_counts.join(parent_keys, value == col("known"), "left").agg(
        lit(f"{fk.table}.{fk.column}").alias("link"),
        total("count").alias("child_rows"),
        total("count", value.isNull()).alias("null_rows"),
        total("count", is_dangling).alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_values"),
    )


def reconcile(requests: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find requests without shipments, shipments without a request, and pairs whose order codes differ."""
    requests = requests.filter(not_deleted()).selectExpr(
        "request_id", "order_code AS request_code"
    )
    shipments = shipments.filter(not_deleted()).selectExpr(
        "request_id", "shipment_id", "order_code AS shipment_code"
    )
    findings = [
        (col("known").isNull(), "no_request"),
        (_is_distinct_from("request_code", "shipment_code"), "code_mismatch"),
    ]
    shipment_findings = lookup(
        shipments, requests.withColumn("known", lit(True)), "request_id"
    )
    shipment_findings = shipment_findings.withColumn(
        "finding", first_match(findings)
    ).filter(col("finding").isNotNull())
    request_findings = find_unmatched_rows(
        requests, shipments, "request_id"
    ).withColumn("finding", lit("no_shipment"))
    df = shipment_findings.unionByName(request_findings, allowMissingColumns=True)
    return df.select(
        "request_id", "shipment_id", "finding", "request_code", "shipment_code"
    )


def find_customer_code_collisions(shipments: DataFrame) -> DataFrame:
    """Find the parcels dropped by deduplicating to the latest shipment per customer code."""
    customer_code_col = "customer_order_code"
    latest_shipment = F.max(struct("created_time", "shipment_id", "order_code"))
    parcels = materialize(
        shipments.filter(
            not_deleted()
            & col(customer_code_col).isNotNull()
            & col("order_code").isNotNull()
        )
        .groupBy(customer_code_col, "order_code")
        .agg(count("*").alias("hidden_shipments"), latest_shipment.alias("newest"))
    )
    per_customer_code = parcels.groupBy(customer_code_col).agg(
        F.max("newest").alias("winner"), count("*").alias("parcels_sharing")
    )
    return (
        lookup(
            parcels,
            per_customer_code.filter("parcels_sharing > 1"),
            customer_code_col,
            "inner",
        )
        .filter(col("order_code") != col("winner.order_code"))
        .selectExpr(
            customer_code_col,
            "order_code AS hidden_order_code",
            "winner.order_code AS winning_order_code",
            "winner.shipment_id AS winning_shipment_id",
            "hidden_shipments",
            "parcels_sharing",
        )
    )


def detect_status_drift(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Find shipments that do not match their last logged event, ignoring hub handovers as they change no status."""
    latest_event = last(
        f"status NOT IN ('{DEPARTURE}', '{ARRIVAL}')",
        INGESTION_ORDER,
        event_id="event_id",
        log_status="status",
        log_state="state",
    )
    logged = pivot_milestones(
        events.filter(not_deleted()), ["shipment_id"], [latest_event]
    )
    stored = shipments.filter(not_deleted()).withColumnsRenamed(
        {"status": "stored_status", "state": "stored_state"}
    )
    findings = [
        (col("event_id").isNull(), "no_events"),
        (_is_distinct_from("stored_status", "log_status"), "status_differs"),
        (_is_distinct_from("stored_state", "log_state"), "state_differs"),
    ]
    return (
        stored.join(logged, "shipment_id", "left")
        .withColumn("finding", first_match(findings))
        .filter(col("finding").isNotNull())
        .select(
            "shipment_id",
            "finding",
            "stored_status",
            "stored_state",
            *latest_event.outputs,
        )
    )


def arrival_lag(events: DataFrame, late_hours: float) -> DataFrame:
    """Summarize ingestion lag per day and count the events that arrived out of order within their request."""
    request_id = col("request_id")
    # An event without a request gets its own group, so it is never out of order.
    df = events.select(
        request_id,
        when(request_id.isNull(), col("event_id")).alias("alone"),
        "event_id",
        "created_time",
        "modified_time",
    )
    lag_hours = hours_between("created_time", "modified_time")
    return (
        scan_distinct(
            df,
            ["request_id", "alone"],
            ["event_id"],
            newest_so_far=running_max("created_time"),
        )
        .groupBy(day_of("created_time").alias("event_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(lag_hours > late_hours).alias("late_events"),
            F.max(lag_hours).alias("max_lag_hours"),
            count_if(col("newest_so_far") > col("created_time")).alias("out_of_order"),
        )
    )


def detect_report_changes(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Compare the report with the latest request per order code and return the new, removed and changed codes."""
    has_code = col("order_code").isNotNull()
    values = struct(*REPORTED_COLUMNS)
    source = keep_latest(
        rename_request_columns(requests.filter(not_deleted() & has_code)),
        "order_code",
        ["request_id"],
    )
    # Each column's min and max, treating null as a value, are enough to detect a difference in any row of a code.
    min_max_aggs = [
        struct(
            *(
                agg_fn(struct(column))[column].alias(column)
                for column in REPORTED_COLUMNS
            )
        ).alias(name)
        for name, agg_fn in (("least", F.min), ("greatest", F.max))
    ]
    report_bounds = report.filter(has_code).groupBy("order_code").agg(*min_max_aggs)

    def get_name_if_changed(column: str) -> Column:
        source_col = f"now.{column}"
        return when(
            _is_distinct_from(source_col, f"least.{column}")
            | _is_distinct_from(source_col, f"greatest.{column}"),
            column,
        )

    changed_cols = concat_ws(",", *map(get_name_if_changed, REPORTED_COLUMNS))
    change_kinds = [
        (col("least").isNull(), "new"),
        (col("now").isNull(), "gone"),
        (changed_cols != "", "changed"),
    ]
    return (
        source.select("order_code", values.alias("now"))
        .join(report_bounds, "order_code", "full")
        .withColumn("change_kind", first_match(change_kinds))
        .filter(col("change_kind").isNotNull())
        .withColumn(
            "changed_columns", when(col("change_kind") == "changed", changed_cols)
        )
        .select("order_code", "change_kind", "changed_columns")
    )


def _is_distinct_from(left: str, right: str) -> Column:
    return ~col(left).eqNullSafe(col(right))
