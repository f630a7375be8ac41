"""Operations report jobs. Each job reads the courier tables from ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.operations import backlog, flow, partners, riders, service_levels
from cartwheel.plans.parcels import log
from cartwheel.plans.parcels.jobs import AS_OF, LOOKBACK_DAYS, parcel_lifecycle_table
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.tables import Tables

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2022, 6, 30)
MONTH_ENDS = tuple(datetime(2022, month, 1) for month in range(2, 8))


def pickup_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickup SLA compliance per partner, month and service."""
    tables = Tables(spark, data_dir)
    return service_levels.pickup_compliance(tables.requests, tables.events)


def delivery_sla_compliance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report delivery SLA compliance per destination and service."""
    tables = Tables(spark, data_dir)
    return service_levels.delivery_compliance(tables.requests, tables.events, as_of)


def lifecycle_deadline_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize compliance with all five lifecycle deadlines per month and service."""
    return service_levels.deadline_summary(
        parcel_lifecycle_table(spark, data_dir), as_of
    )


def lane_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery lead time percentiles for each city pair."""
    tables = Tables(spark, data_dir)
    return service_levels.lane_lead_times(tables.requests, tables.events)


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count open parcels per day and destination city."""
    tables = Tables(spark, data_dir)
    return backlog.daily_backlog(tables.requests, tables.events, first_day, last_day)


def stuck_parcels(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    max_idle_hours: int = 72,
) -> DataFrame:
    """List stuck parcels in the lookback window, using ``max_idle_hours`` as the inactivity threshold."""
    tables = Tables(spark, data_dir)
    lookback = timedelta(days=lookback_days)
    max_idle = timedelta(hours=max_idle_hours)
    return backlog.find_stuck_parcels(
        tables.requests, tables.events_before(as_of), as_of, lookback, max_idle
    )


def month_end_status_census(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: tuple[datetime, ...] = MONTH_ENDS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Reconstruct the status snapshot counts at past month ends from the event log."""
    tables = Tables(spark, data_dir)
    lookback = timedelta(days=lookback_days)
    return backlog.summarize_status_at_cutoffs(
        tables.requests, tables.events_before(max(cutoffs)), cutoffs, lookback
    )


def status_transition_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and dwell time of each status transition."""
    return flow.transition_dwell(Tables(spark, data_dir).events)


def approx_status_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell times per status using a quantile sketch."""
    return flow.dwell_quantiles(Tables(spark, data_dir).events)


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery probability and expected remaining steps for each status."""
    return flow.outcome_probabilities(Tables(spark, data_dir).events)


def shipment_status_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each shipment's status validity intervals for point-in-time queries."""
    return Outputs(spark, store_dir).save(
        "status_history", flow.status_history(Tables(spark, data_dir).events)
    )


def parcel_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct parcel status sequences and their frequencies."""
    return flow.path_variants(Tables(spark, data_dir).events)


def hub_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak occupancy and mean parcel dwell time per hub and day."""
    return flow.hub_load(Tables(spark, data_dir).events)


def hub_route_transit_times(
    spark: SparkSession, data_dir: str, *, legs_dir: str | None = None
) -> DataFrame:
    """Report volume, transit time and missing arrivals per hub route, outbound and after a failed delivery.

    Reads the ``handover_legs`` output from ``legs_dir``, building and writing it first if it is missing.
    """
    outputs = Outputs(spark, legs_dir)
    if not outputs.has(log.LEGS):
        outputs.save(log.LEGS, log.handover_legs(Tables(spark, data_dir).events))
    return flow.route_transits(outputs.read(log.LEGS))


def rider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's monthly pickups, deliveries, failures and rank."""
    tables = Tables(spark, data_dir)
    return riders.rider_scorecard(tables.events, tables.accounts)


def rider_work_shifts(
    spark: SparkSession, data_dir: str, *, max_gap_hours: int = 4
) -> DataFrame:
    """Sessionize each account's events into work shifts based on inactivity gaps."""
    return riders.sessionize_shifts(
        Tables(spark, data_dir).events, timedelta(hours=max_gap_hours)
    )


def trip_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip's load, collected cash and riders."""
    tables = Tables(spark, data_dir)
    return riders.trip_loads(tables.shipments, tables.requests, tables.trip_riders)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly performance metrics for each third-party carrier."""
    tables = Tables(spark, data_dir)
    return riders.carrier_scorecard(tables.events, tables.accounts)


def failure_reason_ranking(
    spark: SparkSession, data_dir: str, *, reasons: int = 3
) -> DataFrame:
    """Rank each partner's most frequent pickup and delivery failure reasons."""
    tables = Tables(spark, data_dir)
    return partners.rank_failure_reasons(tables.events, tables.requests, reasons)


def cod_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    payment_days: int = 7,
) -> DataFrame:
    """Report paid and outstanding cash-on-delivery (COD) amounts per merchant."""
    tables = Tables(spark, data_dir)
    overdue_before = as_of - timedelta(days=payment_days)
    return partners.cod_settlement(
        tables.requests, tables.groups, tables.accounts, tables.events, overdue_before
    )


def partner_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up booked volume by month, partner and city, with subtotals."""
    return partners.volume_rollup(Tables(spark, data_dir).requests)
