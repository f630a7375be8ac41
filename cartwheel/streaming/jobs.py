"""Backfill jobs for the streaming tables. Each replays the tables in ``data_dir`` in several batches.

Given a ``store_dir``, a job resumes where its last run stopped and also ingests any files added to
``<store_dir>/inbox/<table>/`` since then. To run a feed on other live data, pass it your own
streams and call ``Feed.start``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.parcels.lifecycle import Scope
from cartwheel.sources.tables import Tables
from cartwheel.streaming import (
    alerts,
    handovers,
    lifecycle,
    milestones,
    report,
    statuses,
    web,
)
from cartwheel.streaming.replay import replay

BATCHES = 3


def stream_latest_shipment_status(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Track each shipment's current status, tolerating late and duplicate events."""
    version = replay(
        Tables(spark, data_dir),
        ["tracking_events"],
        statuses.current_status_feed,
        batches,
        store_dir,
    )
    return statuses.read_current_status(version)


def stream_hourly_status_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Count events per hour and status, deduplicating redelivered events."""
    version = replay(
        Tables(spark, data_dir),
        ["tracking_events"],
        statuses.hourly_counts_feed,
        batches,
        store_dir,
    )
    return statuses.read_hourly_counts(version)


def stream_parcel_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Track each parcel's pickup, failure and delivery milestones."""
    tables = Tables(spark, data_dir)
    feed_factory = partial(milestones.milestones_feed, shipments=tables.shipments)
    return milestones.read_milestones(
        replay(tables, ["tracking_events"], feed_factory, batches, store_dir)
    )


def stream_pickup_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each missed pickup deadline, retracting it if an on-time pickup event arrives late."""
    table_names = ["shipment_requests", "tracking_events"]
    return alerts.read_alerts(
        replay(
            Tables(spark, data_dir),
            table_names,
            alerts.pickup_alerts_feed,
            batches,
            store_dir,
        )
    )


def stream_handover_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    max_transit_hours: int = 24,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Match hub departures to arrivals within ``max_transit_hours``, keeping unmatched departures."""
    feed_factory = partial(
        handovers.handover_feed, max_transit=timedelta(hours=max_transit_hours)
    )
    return handovers.read_handovers(
        replay(
            Tables(spark, data_dir),
            ["tracking_events"],
            feed_factory,
            batches,
            store_dir,
        )
    )


def stream_parcel_report_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest shipment for each order code into the parcel report."""
    tables = Tables(spark, data_dir)
    feed_factory = partial(report.report_feed, initial_report=tables.report)
    return report.read_report(
        replay(tables, ["shipments"], feed_factory, batches, store_dir)
    ).select(
        "order_code",
        "shipment_id",
        "request_id",
        "shipment_status",
        "last_updated_time",
        "cod",
        "weight",
    )


def stream_parcel_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain all columns of the parcel report, rebuilding only the parcels affected by each batch."""
    tables = Tables(spark, data_dir)
    table_names = ["shipment_requests", "shipments", "tracking_events"]
    feed_factory = partial(lifecycle.lifecycle_feed, tables=tables, scope=Scope())
    return lifecycle.read_report(
        replay(tables, table_names, feed_factory, batches, store_dir)
    )


def stream_web_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    store_dir: str | None = None,
) -> DataFrame:
    """Aggregate daily session, funnel and revenue metrics per traffic source."""
    version = replay(
        Tables(spark, data_dir),
        ["web_sessions"],
        web.daily_metrics_feed,
        batches,
        store_dir,
    )
    return web.read_daily_metrics(version)
