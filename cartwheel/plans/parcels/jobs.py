"""Parcel jobs. Each job reads the courier tables from ``data_dir``.

The snapshot and lifecycle merge pipelines can run end to end or as standalone steps. Standalone
steps use the same rules and milestones but process all rows, including soft-deleted ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from cartwheel.functions.courier import ARRIVAL, DELIVERY_FAILED
from cartwheel.functions.statuses import (
    LIFECYCLE_STATUSES,
    SNAPSHOT_STATUSES,
    is_final,
    status_code,
)
from cartwheel.operators.joins import lookup
from cartwheel.operators.merge import ACTION_COLUMN
from cartwheel.operators.milestones import (
    Milestone,
    get_output_columns,
    pivot_milestones,
)
from cartwheel.operators.sizing import tasks_sized_for
from cartwheel.plans.parcels import (
    lifecycle,
    log,
    milestones,
    parties,
    refresh,
    report,
    snapshot,
)
from cartwheel.plans.parcels.lifecycle import EXCLUDED_PARTNERS, START, Scope
from cartwheel.plans.parcels.replica import REPLICAS
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.rules import load_status_table
from cartwheel.sources.store import Store
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize, temporary_steps

AS_OF = datetime(2022, 7, 1)
LOOKBACK_DAYS = 60
REFRESH_CUTOFFS = (datetime(2022, 4, 1), datetime(2022, 6, 1))
CHANGE_CUTOFFS = (datetime(2022, 7, 4),)

_PAIR_KEYS = ("request_id", "shipment_id")


def latest_status_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    rules: str = "snapshot",
) -> DataFrame:
    """Return the latest status, rider, merchant, key timestamps and carrier for each recently booked parcel.

    ``as_of`` only determines the start of the lookback window; tables are read in their current state.
    For point-in-time statuses, see ``month_end_status_census``.
    """
    statuses = load_status_table(spark, rules)
    return snapshot.latest_status(
        Tables(spark, data_dir), as_of, timedelta(days=lookback_days), statuses
    )


def parcel_lifecycle_table(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    excluded_partners: tuple[int, ...] = EXCLUDED_PARTNERS,
    rules: str = "lifecycle",
    enriched_dir: str | None = None,
    legs_dir: str | None = None,
) -> DataFrame:
    """Build one wide row per parcel with its status, milestones and five deadlines.

    Reuses the ``tracking_log_enriched`` and ``handover_legs`` outputs if their directories are provided.
    """
    scope = Scope(start, excluded_partners, load_status_table(spark, rules))
    legs = Outputs(spark, legs_dir).read(log.LEGS) if legs_dir else None
    return lifecycle.lifecycle_table(
        _tables(spark, data_dir, enriched_dir), scope, legs
    )


def parcel_lifecycle_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    excluded_partners: tuple[int, ...] = EXCLUDED_PARTNERS,
    rules: str = "lifecycle",
    enriched_dir: str | None = None,
    legs_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the lifecycle table and atomically upsert all its columns into the stored report.

    Returns the core columns of the published report and the merge action for each row.
    """
    scope_kwargs = {
        "start": start,
        "excluded_partners": excluded_partners,
        "rules": rules,
    }
    with temporary_steps(spark):
        source = parcel_lifecycle_table(
            spark,
            data_dir,
            enriched_dir=enriched_dir,
            legs_dir=legs_dir,
            **scope_kwargs,
        )
        draft = report.stage_merge(
            Store(spark, store_dir), Tables(spark, data_dir), source
        )
    return (
        draft.publish()
        .read(report.REPORT)
        .select(*lifecycle.CORE_COLUMNS, ACTION_COLUMN)
    )


def parcel_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    changes_before: datetime | None = None,
    start: datetime = START,
    excluded_partners: tuple[int, ...] = EXCLUDED_PARTNERS,
    rules: str = "lifecycle",
    store_dir: str | None = None,
) -> DataFrame:
    """Execute one scheduled run: apply CDC logs, refresh the enriched log and legs, and merge into the report.

    Each call resumes from the stored state and publishes its tables atomically. Returns the full report.
    """
    scope = Scope(start, excluded_partners, load_status_table(spark, rules))
    version = report.run_on_replica(
        Store(spark, store_dir), Tables(spark, data_dir), scope, changes_before
    )
    return version.read(report.REPORT)


def parcel_report_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[datetime, ...] = CHANGE_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill ``parcel_report_run``: an initial load, one run per cutoff, and a final run with all changes.

    Runs already recorded in the store are skipped.
    """
    store = Store(spark, store_dir)
    for cutoff in (datetime.min, *cutoffs, None)[
        store.current().progress.get("report_run", 0) :
    ]:
        parcel_report_run(spark, data_dir, changes_before=cutoff, store_dir=store.root)
    return store.read(report.REPORT).select(
        *lifecycle.CORE_COLUMNS,
        *("shipment_id", "status_code", "picked_up_time", "delivered_time"),
        *(
            "redelivery_inbound_time",
            "expected_delivery_time",
            "centre_return_in_time",
            "centre_return_out_time",
        ),
        *("first_run", "last_run"),
    )


def replica_change_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    changes_before: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Apply the CDC logs to the request and shipment replicas.

    Writes all columns but returns only those common to both tables. Applying a log is idempotent.
    """
    draft = Store(spark, store_dir).draft()
    tables = Tables(spark, data_dir)
    with temporary_steps(spark):
        for replica in REPLICAS:
            replica.apply(draft, tables, changes_before)
    version = draft.publish()
    common_columns = "last_change_id changes order_code customer_order_code status state data_status created_time modified_time"
    replica_dfs = [
        table.read(version).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            *common_columns.split(),
        )
        for table in REPLICAS
    ]
    return reduce(DataFrame.union, replica_dfs)


def parcel_upsert_restart(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: publish a merge, stage a second without publishing it, then retry.

    Raises ``RuntimeError`` if files from the unpublished run are visible to readers.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    source = materialize(lifecycle.core_table(tables, Scope()))
    published_files = (
        report.stage_merge(store, tables, source)
        .publish()
        .read(report.REPORT)
        .inputFiles()
    )

    report.stage_merge(store, tables, source)
    reopened_store = Store(spark, store.root)
    if set(reopened_store.read(report.REPORT).inputFiles()) != set(published_files):
        raise RuntimeError(
            f"readers of {store.root} see files of a run that was never published"
        )
    return (
        report.stage_merge(reopened_store, tables, source)
        .publish()
        .read(report.REPORT)
        .select(lifecycle.CORE_COLUMNS)
    )


def tracking_log_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated log partitioned by day, quarantine invalid events, and reconcile row counts."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, store_dir)
    log.load_log(
        outputs, log.classify_events(tables.events, tables.shipments, tables.requests)
    )
    return log.describe_load(outputs)


def tracking_log_enriched(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the log enriched with each event's parcel, ranks, next event, hub type and return confirmation.

    The stored table has all event columns; the result omits those not needed for the enrichment.
    """
    tables = Tables(spark, data_dir)
    with tasks_sized_for(tables.events, tables.shipments, tables.requests):
        enriched = log.enrich_log(tables.events, tables.shipments, tables.requests)
        stored = Outputs(spark, store_dir).save(log.ENRICHED, enriched)
    event_columns = (
        "event_id",
        "request_id",
        "status",
        "state",
        "created_time",
        "modified_time",
    )
    parcel_columns = (
        "order_code",
        "shipment_type",
        "service_type",
        "first_rank",
        "last_rank",
    )
    return stored.select(
        *event_columns,
        *parcel_columns,
        "next_created_time",
        "return_confirmed_time",
        "hub_kind",
    )


def handover_legs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each parcel's hub departures and arrivals, before and after its first failed delivery."""
    stored = Outputs(spark, store_dir).save(
        log.LEGS, log.handover_legs(Tables(spark, data_dir).events)
    )
    return stored.drop("note", "return_confirmed_time")


def milestones_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[datetime, ...] = REFRESH_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the request milestone table: one batch per cutoff, then one for the remaining events."""
    store = Store(spark, store_dir)
    events = Tables(spark, data_dir).events
    for cutoff in (*cutoffs, None):
        with temporary_steps(spark):
            refresh.refresh_milestones(store, events, cutoff)
    return refresh.read_milestones(store.current())


def snapshot_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status of each request-shipment pair using the snapshot rules."""
    pairs = _load_request_shipment_pairs(Tables(spark, data_dir))
    return parties.with_status(pairs, SNAPSHOT_STATUSES).select(
        *_PAIR_KEYS, "status_code", "status_label"
    )


def lifecycle_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status of each request-shipment pair using the lifecycle rules."""
    pairs = _load_request_shipment_pairs(Tables(spark, data_dir))
    return parties.with_status(pairs, LIFECYCLE_STATUSES).select(
        *_PAIR_KEYS, "status_code", "status_label"
    )


def parcel_status_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_tables: tuple[str, ...] = ("snapshot", "lifecycle"),
) -> DataFrame:
    """Return the full status label and terminal-status flag per request-shipment pair and rule table.

    Each rule table is one of the two built-in names or a path to a JSON file with rules and labels.
    """
    labels = [load_status_table(spark, name).label() for name in rule_tables]
    exploded = explode(map_from_arrays(lit(list(rule_tables)), array(*labels)))
    df = _load_request_shipment_pairs(Tables(spark, data_dir)).select(
        *_PAIR_KEYS, exploded.alias("rule_table", "status_label")
    )
    return df.withColumns(
        {
            "status_code": status_code("status_label"),
            "is_final": is_final("status_label"),
        }
    )


def snapshot_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's rider-reported completion and return times and its request's first pickup time."""
    tables = Tables(spark, data_dir)
    shipments_with_riders = lookup(
        tables.shipments, parties.aggregate_trip_riders(tables.trip_riders), "trip_id"
    )
    milestone_state = snapshot.aggregate_shipment_milestone_state(
        tables.events, tables.shipments
    )
    df = lookup(
        snapshot.with_rider_times(shipments_with_riders, milestone_state),
        snapshot.get_first_pickups(milestone_state),
        "request_id",
    )
    return df.select(
        "shipment_id",
        "rider_id",
        "complete_time",
        "return_time",
        "first_picked_up_time",
    )


def snapshot_sender_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each booking's merchant to the owner of the sender's account, falling back to the sender."""
    tables = Tables(spark, data_dir)
    return parties.with_merchant(tables.groups, tables.accounts).select(
        "group_id", "merchant_id", "merchant_name"
    )


def lifecycle_pickup_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's service class and pickup deadline."""
    df = lifecycle.with_deadlines(
        parties.rename_request_columns(Tables(spark, data_dir).requests),
        "expected_pickup_time",
    )
    return df.select("request_id", "service_class", "expected_pickup_time")


def lifecycle_deadlines_after_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's delivery and hub transfer deadlines from its pickup time."""
    tables = Tables(spark, data_dir)
    deadline_columns = ("expected_rod_time", "expected_send_transfer_time")
    df = milestones.with_parcel_milestones(
        tables.requests, tables.events, tables.shipments, [milestones.LAST_PICKUP]
    )
    return lifecycle.with_deadlines(df, *deadline_columns).select(
        "request_id", "picked_up_time", *deadline_columns
    )


def lifecycle_return_transfer_deadlines(
    spark: SparkSession, data_dir: str, *, enriched_dir: str | None = None
) -> DataFrame:
    """Compute the start, end and deadline of each request's last hub transfer after return confirmation."""
    tables = _tables(spark, data_dir, enriched_dir)
    deadline_column = "expected_return_transfer_time"
    df = _with_request_milestones(
        tables.requests, tables.events, milestones.RETURN_TRANSFER
    )
    return lifecycle.with_deadlines(df, deadline_column).select(
        "request_id", *milestones.RETURN_TRANSFER.outputs, deadline_column
    )


def lifecycle_redelivery_deadlines(
    spark: SparkSession, data_dir: str, *, enriched_dir: str | None = None
) -> DataFrame:
    """Compute each parcel's local hub arrival time after a failed delivery, and its redelivery deadline."""
    tables = _tables(spark, data_dir, enriched_dir)
    deadline_column = "expected_delivery_time"
    events = tables.events.filter(col("status").isin(ARRIVAL, DELIVERY_FAILED))
    df = _with_request_milestones(
        tables.requests, events, milestones.REDELIVERY_INBOUND
    )
    return lifecycle.with_deadlines(df, deadline_column).select(
        "request_id", "redelivery_inbound_time", deadline_column
    )


def lifecycle_pickup_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's pickup, last failed pickup and first storage milestones."""
    tables = Tables(spark, data_dir)
    parcels = milestones.compute_parcel_milestones(
        tables.events, tables.shipments, milestones.PICKUP
    )
    enriched = parties.with_account_name(
        parcels, tables.accounts, "picked_up_by", "picked_up_rider"
    )
    return enriched.select(
        [
            "picked_up_rider" if column == "picked_up_by" else column
            for column in parcels.columns
        ]
    )


def lifecycle_delivery_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's delivery milestones: trip creation, start, failures, completion and latest status."""
    tables = Tables(spark, data_dir)
    parcels = milestones.compute_parcel_milestones(
        tables.events, tables.shipments, milestones.DELIVERY_MILESTONES
    )
    return milestones.with_second_attempt(
        parcels, tables.events, tables.shipments
    ).select(
        "order_code",
        "trip_created_time",
        "start_delivery_time",
        "delivery_fail_time",
        "delivery_fail_reason",
        "second_attempt_time",
        "delivered_time",
        "updated_status",
    )


def lifecycle_return_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's return-to-sender start and end times."""
    tables = Tables(spark, data_dir)
    return milestones.compute_parcel_milestones(
        tables.events, tables.shipments, milestones.RETURN_MILESTONES
    )


def lifecycle_hub_send_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Compute each request's first and last hub handovers and its first stay in a sorting centre."""
    tables = _tables(spark, data_dir, enriched_dir)
    centre_milestones = milestones.build_centre_stay_milestones(start)
    df = _with_request_milestones(tables.requests, tables.events, *centre_milestones)
    df = milestones.with_parcel_milestones(
        df, tables.events, tables.shipments, milestones.HANDOVER_MILESTONES
    )
    return df.select(
        "request_id",
        *get_output_columns([*milestones.HANDOVER_MILESTONES, *centre_milestones]),
    )


def lifecycle_hub_return_milestones(
    spark: SparkSession, data_dir: str, *, enriched_dir: str | None = None
) -> DataFrame:
    """Compute each returning request's last stay in a local hub and in a sorting centre."""
    tables = _tables(spark, data_dir, enriched_dir)
    return _with_request_milestones(
        tables.requests.select("request_id"), tables.events, *milestones.RETURN_STAYS
    )


def lifecycle_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's closing time and its request's cancellation and compensation times."""
    tables = Tables(spark, data_dir)
    write_off_times = pivot_milestones(
        tables.events, ["request_id"], milestones.WRITE_OFF_MILESTONES
    )
    closed_times = pivot_milestones(tables.events, ["shipment_id"], [milestones.CLOSED])
    pairs = parties.join_requests_to_shipments(
        tables.requests.join(write_off_times, "request_id", "left"),
        tables.shipments.join(closed_times, "shipment_id", "left"),
    )
    return pairs.select(
        *_PAIR_KEYS, "closed_time", "canceled_time", "compensation_time"
    )


def lifecycle_carrier_milestones(
    spark: SparkSession, data_dir: str, *, start: datetime = START
) -> DataFrame:
    """Return each parcel's third-party carrier, pickup and delivery cities, and carrier milestone times."""
    tables = Tables(spark, data_dir)
    carrier_milestones = milestones.build_carrier_milestones(start)
    df = milestones.with_parcel_milestones(
        _load_request_shipment_pairs(tables),
        tables.events,
        tables.shipments,
        carrier_milestones,
    )
    df = parties.with_store(
        parties.with_rider(df, tables.trip_riders, tables.accounts), tables.stores
    )
    carrier_columns = (
        "is_3pl",
        "carrier",
        "carrier_pickup_city",
        "carrier_delivery_city",
    )
    return parties.with_carrier(df).select(
        *_PAIR_KEYS,
        "rider_name",
        *carrier_columns,
        *get_output_columns(carrier_milestones),
    )


def lifecycle_carrier_status(
    spark: SparkSession, data_dir: str, *, start: datetime = START
) -> DataFrame:
    """Return each parcel's latest third-party carrier status, with one row per matching name in the lookup table."""
    tables = Tables(spark, data_dir)
    status_milestone = milestones.build_carrier_status_milestone(start)
    latest = milestones.compute_parcel_milestones(
        tables.events.filter(status_milestone.where),
        tables.shipments,
        [status_milestone],
    )
    enriched = lookup(latest, tables.carrier_statuses.distinct(), "raw_status")
    return enriched.select(
        "order_code",
        "carrier_status",
        col("carrier_event_id").alias("event_id"),
        "raw_status",
    )


def _tables(spark: SparkSession, data_dir: str, enriched_dir: str | None) -> Tables:
    overrides = (
        {"tracking_events": Outputs(spark, enriched_dir).read(log.ENRICHED)}
        if enriched_dir
        else {}
    )
    return Tables(spark, data_dir, **overrides)


def _load_request_shipment_pairs(tables: Tables) -> DataFrame:
    return parties.join_requests_to_shipments(tables.requests, tables.shipments)


def _with_request_milestones(
    requests: DataFrame, events: DataFrame, *milestone_specs: Milestone
) -> DataFrame:
    return requests.join(
        milestones.compute_request_milestones(events, milestone_specs),
        "request_id",
        "left",
    )
