"""Tests for result ordering, job arguments, and scan and shuffle efficiency in physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from cartwheel.plans.operations import jobs as operations
from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.web import jobs as web
from tests.support import physical_plan


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during the test, planning each one while its inputs still exist."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        physical_plan(writer._df)
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def get_file_scans(df, table):
    return [
        line
        for line in physical_plan(df).splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (web.web_monthly_totals, "month", False),
        (web.web_funnel_rates, "month", False),
        (web.web_bounce_rate_by_source, "total_visits", True),
        (web.web_revenue_by_week_and_month, "revenue", True),
        (web.web_co_purchased_products, "quantity", True),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, data_root, job, column, descending):
    values = [row[column] for row in job(spark, str(data_root / "sf0.01")).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert (
        len(sorted_non_null) > 1 and values[: len(sorted_non_null)] == sorted_non_null
    )


def test_scan_pushes_down_shard_range_and_prunes_columns(verbose_spark, messy_dir):
    [scan] = get_file_scans(
        web.web_funnel_rates(verbose_spark, messy_dir), "web_sessions"
    )
    assert "GreaterThanOrEqual(shard_day,20170101)" in scan
    assert "product:array<struct<product_sku:string>>" in scan and "totals" not in scan


@pytest.mark.parametrize(
    "job", [web.web_revenue_by_week_and_month, web.web_pageviews_by_purchaser_type]
)
def test_reports_with_two_grains_or_segments_scan_once(verbose_spark, messy_dir, job):
    [scan] = get_file_scans(job(verbose_spark, messy_dir), "web_sessions")
    assert "hits" not in scan


def test_event_log_is_scanned_once_and_partially_aggregated_before_shuffle(
    verbose_spark, messy_dir
):
    df = parcels.lifecycle_return_milestones(verbose_spark, messy_dir)
    assert len(get_file_scans(df, "tracking_events")) == 1
    assert re.search(
        r"Exchange hashpartitioning\(shipment_id.*\n.*Aggregate.*partial_",
        physical_plan(df),
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(parcels.parcel_lifecycle_table, 32), (parcels.latest_status_snapshot, 29)],
)
def test_wide_tables_scan_event_log_twice_and_long_text_once(
    verbose_spark, messy_dir, written, job, shuffles
):
    dfs = [job(verbose_spark, messy_dir), *written]
    plans = "".join(map(physical_plan, dfs))
    assert "Broadcast" not in plans and plans.count("- Exchange ") == shuffles
    assert sum(len(get_file_scans(df, "tracking_events")) for df in dfs) == 2
    assert (
        sum(
            "package_description" in scan
            for df in dfs
            for scan in get_file_scans(df, "shipment_requests")
        )
        == 1
    )


def test_upsert_computes_wide_rows_once(verbose_spark, messy_dir, written):
    parcels.parcel_lifecycle_upsert(verbose_spark, messy_dir)
    assert [len(get_file_scans(df, "tracking_events")) for df in written] == [0, 2, 0]


@pytest.mark.parametrize(
    "job", [operations.stuck_parcels, operations.month_end_status_census]
)
def test_recent_id_bounds_are_pushed_down_to_event_log_scan(
    verbose_spark, data_root, job
):
    [scan] = get_file_scans(
        job(verbose_spark, str(data_root / "sf0.01")), "tracking_events"
    )
    assert (
        "GreaterThanOrEqual(request_id," in scan
        and "LessThanOrEqual(request_id," in scan
    )


def test_log_load_scans_and_shuffles_full_events_once(spark, data_root, written):
    parcels.tracking_log_load(spark, str(data_root / "sf0.001"))
    ids_df, events_df = written
    assert (
        physical_plan(ids_df).count("FileScan") == 3
        and physical_plan(events_df).count("FileScan") == 2
    )
    assert physical_plan(events_df).count(
        "- Exchange "
    ) == 1 and "note" not in physical_plan(ids_df)
