"""Entry points for the data quality audits. Each reads the courier's tables from ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.parcels.lifecycle import EXCLUDED_PARTNERS, START, Scope
from cartwheel.plans.parcels.parties import join_requests_to_shipments
from cartwheel.plans.quality import audits, coverage, links
from cartwheel.sources.rules import load_status_table
from cartwheel.sources.tables import Tables


def replica_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table schemas and count the foreign key violations that would affect the parcel jobs."""
    return audits.audit_referential_integrity(Tables(spark, data_dir))


def request_shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests and shipments that are unmatched or have mismatched order codes."""
    tables = Tables(spark, data_dir)
    return audits.reconcile(tables.requests, tables.shipments)


def customer_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels dropped from the lifecycle table because another parcel has the same customer code."""
    return audits.find_customer_code_collisions(Tables(spark, data_dir).shipments)


def shipment_status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose stored status or state differs from their last logged event."""
    tables = Tables(spark, data_dir)
    return audits.detect_status_drift(tables.shipments, tables.events)


def log_arrival_lag(
    spark: SparkSession, data_dir: str, *, late_hours: float = 1.0
) -> DataFrame:
    """Report late and out-of-order events per day, to help size the lookback window of a refresh."""
    return audits.arrival_lag(Tables(spark, data_dir).events, late_hours)


def parcel_report_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by listing the parcels and columns that differ between the report and the requests."""
    tables = Tables(spark, data_dir)
    return audits.detect_report_changes(tables.requests, tables.report)


def lifecycle_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = START,
    excluded_partners: tuple[int, ...] = EXCLUDED_PARTNERS,
) -> DataFrame:
    """Report whether each request is included in the lifecycle table, or why it is excluded."""
    return coverage.request_outcomes(
        Tables(spark, data_dir), Scope(start, excluded_partners)
    )


def status_rule_coverage(
    spark: SparkSession, data_dir: str, *, rules: str = "lifecycle"
) -> DataFrame:
    """Count the request-shipment pairs each status rule matches, and those for which it is the first match."""
    tables = Tables(spark, data_dir)
    return coverage.rule_coverage(
        join_requests_to_shipments(tables.requests, tables.shipments),
        load_status_table(spark, rules),
    )


def carrier_status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses reported by third-party carriers and whether the lookup table maps each exactly once."""
    tables = Tables(spark, data_dir)
    return coverage.carrier_status_coverage(tables.events, tables.carrier_statuses)


def account_root_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root owner of each account and flag accounts affected by an ownership cycle."""
    return links.resolve_root_owners(Tables(spark, data_dir).accounts)


def linked_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the requests that are rebookings or parts of the same order."""
    return links.cluster_linked_requests(Tables(spark, data_dir).requests)
