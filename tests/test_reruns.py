"""Tests for idempotency, incremental runs and failure recovery in jobs that persist tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.parcels import refresh, report
from cartwheel.plans.parcels.replica import REPLICAS
from cartwheel.plans.web import jobs as web
from cartwheel.plans.web import loading, reports
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.store import Store
from cartwheel.sources.tables import ShardRange, Tables
from tests.support import (
    assert_rows_equal,
    create_input_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_session_load_preserves_rows_and_report_results(spark, messy_dir, tmp_path):
    for _ in range(2):
        web.web_daily_shard_load(spark, messy_dir, store_dir=str(tmp_path))
    export_df = Tables(spark, messy_dir).sessions()
    paths = (str(tmp_path / name) for name in (loading.SESSIONS, loading.QUARANTINE))
    loaded_df, rejected_df = map(spark.read.schema(export_df.schema).parquet, paths)
    assert_rows_equal(rejected_df.unionByName(loaded_df), export_df)

    funnel_df = web.web_funnel_rates(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(shard_day" in physical_plan(funnel_df)
    # Shard 20170230 is in range by string comparison, but the load quarantines it as an invalid date.
    valid_df = (
        Tables(spark, messy_dir)
        .sessions(web.FIRST_QUARTER)
        .filter("shard_day != '20170230'")
    )
    assert_rows_equal(funnel_df, reports.funnel_rates(valid_df))


def test_shard_reload_does_not_rewrite_other_partitions(spark, tmp_path):
    def create_export_df(*days):
        return create_input_df(
            spark,
            "web_sessions",
            [{"shard_day": shard, "visit_date": day} for shard, day in days],
        )

    def get_session_files():
        return set(spark.read.parquet(str(tmp_path / loading.SESSIONS)).inputFiles())

    outputs = Outputs(spark, tmp_path)
    day1 = "20170101"
    day2 = "20170102"
    loading.load_sessions(
        outputs, create_export_df((day1, day1), (day1, "?"), (day2, day2), (day2, "?"))
    )
    files_before = get_session_files()
    loading.reload_shard(outputs, create_export_df((day2, day1), (day2, day2)), day2)
    assert [
        f"shard_day={day1}" in path for path in files_before & get_session_files()
    ] == [True]
    expected = [
        (day1, "loaded", 1, 0, 0),
        (day1, "bad_date", 1, 0, 0),
        (day2, "loaded", 2, 0, 1),
    ]
    assert_rows_equal(loading.describe_load(outputs), expected)


def test_report_rerun_overwrites_previous_output(spark, messy_dir, tmp_path):
    empty_run = web.web_report_run(
        spark,
        messy_dir,
        shards=ShardRange("19990101", "19990131"),
        store_dir=str(tmp_path),
    )
    assert (
        collect_sorted_rows(empty_run.select("sessions_in_range", "rows_written"))
        == [(0, 0)] * 8
    )
    manifest_df = web.web_report_run(spark, messy_dir, store_dir=str(tmp_path))
    for (name,) in collect_sorted_rows(manifest_df.select("report")):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / name)),
            run_sql(messy_dir, f"FROM {{{name}}}"),
        )


def test_refresh_processes_each_event_once_across_reruns(spark, tmp_path):
    def create_events_df(*modified_days):
        rows = [
            {
                "event_id": n,
                "request_id": 1,
                "status": f"s{n}",
                "created_time": datetime(2022, 1, 9 - n),
            }
            | {"modified_time": day and datetime(2022, 2, day)}
            for n, day in enumerate(modified_days)
        ]
        return create_input_df(spark, "tracking_events", rows + rows)

    def run_refresh(events_df, until=None):
        version = refresh.refresh_milestones(Store(spark, tmp_path), events_df, until)
        row = refresh.read_milestones(version).first()
        return version.number, row.event_count, row.latest_status, row.last_run

    assert run_refresh(create_events_df(1, 2, None), datetime(2022, 2, 2)) == (
        1,
        1,
        "s0",
        1,
    )
    assert run_refresh(create_events_df(1, 2, None), datetime(2022, 2, 2)) == (
        1,
        1,
        "s0",
        1,
    )
    assert run_refresh(create_events_df(1, 2, None)) == (2, 3, "s0", 2)
    assert run_refresh(create_events_df(1, 2, None)) == (2, 3, "s0", 2)
    assert run_refresh(create_events_df(1, 2, None, None, 3)) == (3, 5, "s0", 3)


def test_refresh_includes_tied_future_dated_and_late_events(spark, tmp_path):
    store, events = Store(spark, tmp_path), []

    def ingest_and_count(*new_events, until=None):
        for event_id, time in new_events:
            events.append(
                {
                    "event_id": event_id,
                    "request_id": 1,
                    "created_time": time,
                    "modified_time": time,
                }
            )
        version = refresh.refresh_milestones(
            store, create_input_df(spark, "tracking_events", events), until
        )
        return refresh.read_milestones(version).first().event_count

    january = datetime(2022, 1, 1)
    march = datetime(2022, 3, 1)
    far_future = datetime(2099, 1, 1)
    assert ingest_and_count((1, january), (2, march), until=datetime(2022, 2, 1)) == 1
    assert ingest_and_count() == 2
    assert ingest_and_count((3, march)) == 3
    assert ingest_and_count((4, far_future)) == 4
    assert ingest_and_count((5, march), (2, march), (1, january)) == 5
    assert ingest_and_count((6, january), until=datetime(2022, 4, 1)) == 6


def test_stale_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    def apply_changes(run_name, *changes):
        rows = [
            {
                "change_id": change_id,
                "operation": operation,
                "request_id": request_id,
                "status": status,
            }
            for change_id, operation, request_id, status in changes
        ]
        snapshot = [
            {"request_id": n, "status": "as copied", "receiver_city": "Vệ Lom"}
            for n in (1, 2, 3)
        ]
        data_dir = write_tables(
            tmp_path / run_name, shipment_requests=snapshot, request_changes=rows
        )
        result_df = parcels.replica_change_apply(
            spark, data_dir, store_dir=str(tmp_path / "store")
        )
        return result_df.select("row_id", "last_change_id", "changes", "status")

    initial = [
        (20, "update", 1, None),
        (21, "delete", 2, None),
        (22, "delete", 9, None),
    ]
    assert_rows_equal(
        apply_changes("first", *initial), [(1, 20, 1, None), (3, None, 0, "as copied")]
    )
    late = [
        (10, "update", 1, "old"),
        (11, "update", 2, "old"),
        (12, "insert", 9, "old"),
        (30, None, 4, "new"),
    ]
    assert_rows_equal(
        apply_changes("second", *initial, *late),
        [(1, 20, 2, None), (3, None, 0, "as copied"), (4, 30, 1, "new")],
    )
    assert_rows_equal(
        apply_changes("third", (31, "insert", 2, "back")).filter("row_id = 2"),
        [(2, 31, 3, "back")],
    )
    replica_df = (
        REPLICAS[0]
        .read(Store(spark, tmp_path / "store").current())
        .select(SCHEMAS["shipment_requests"].names)
    )
    assert_rows_equal(
        replica_df.select("request_id", "receiver_city").dropna(), [(3, "Vệ Lom")]
    )


def test_merge_write_failure_leaves_table_unchanged(spark, empty_dir, tmp_path):
    store = Store(spark, tmp_path)
    tables = Tables(spark, empty_dir)

    def create_source_df(request_id_col):
        return spark.range(0, 400, 1, 4).select(
            col("id").cast("string").alias("order_code"), request_id_col
        )

    def count_by_request_id():
        return collect_sorted_rows(
            store.read(report.REPORT).groupBy("request_id").count()
        )

    report.stage_merge(
        store, tables, create_source_df(lit(1).alias("request_id"))
    ).publish()
    failing_col = (
        when(col("id") == 399, raise_error("executor lost"))
        .otherwise(2)
        .alias("request_id")
    )
    with pytest.raises(Exception, match="executor lost"):
        report.stage_merge(store, tables, create_source_df(failing_col)).publish()
    assert count_by_request_id() == [(1, 400)]
    report.stage_merge(
        store, tables, create_source_df(lit(3).alias("request_id"))
    ).publish()
    assert count_by_request_id() == [(3, 400)]


def test_initial_merge_succeeds_without_existing_report(spark, tmp_path):
    source_df = spark.range(1).selectExpr("'A' AS order_code", "id")
    draft = report.stage_merge(Store(spark), Tables(spark, str(tmp_path)), source_df)
    assert_rows_equal(draft.publish().read(report.REPORT), [("A", 0, "inserted")])
