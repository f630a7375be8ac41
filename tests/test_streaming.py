"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cartwheel.sources.store import Store
from cartwheel.sources.tables import Tables
from cartwheel.streaming import (
    alerts,
    handovers,
    jobs,
    milestones,
    report,
    statuses,
    web,
)
from cartwheel.streaming.feed import Feed, read_stream
from tests.messy_tables import generate_messy_tables
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)

EVENTS = "tracking_events"
REQUESTS = "shipment_requests"
SHIPMENTS = "shipments"
ID_COLUMNS = {REQUESTS: "request_id", SHIPMENTS: "shipment_id"}


class FileStreamHarness:
    """Test harness that writes files to source directories and runs a streaming feed over them."""

    def __init__(self, spark, base_dir, names, make_feed):
        self.folder = base_dir
        self.store = Store(spark, base_dir / "store")
        for name in names:
            (base_dir / name).mkdir()
        self.feed = make_feed(
            *(
                read_stream(spark, name, str(base_dir / name), max_files=1)
                for name in names
            )
        )

    def drop(self, **tables):
        for name, rows in tables.items():
            pq.write_table(
                create_arrow_table(name, rows),
                self.folder / name / f"{uuid4()}.parquet",
            )

    def run(self, store=None):
        self.feed.start(store or self.store).awaitTermination()
        return self.store.current()


class FailingStore(Store):
    """Store that fails the query once a batch is written, just before or just after the commit."""

    def __init__(self, store, fail_after_commit):
        super().__init__(store.spark, store.root)
        self.publishes = fail_after_commit

    def commit(self, version):
        if self.publishes:
            super().commit(version)
        raise OSError("power cut")


def build_feed_cases(tables):
    return {
        "stream_latest_shipment_status": (
            [EVENTS],
            statuses.current_status_feed,
            statuses.read_current_status,
        ),
        "stream_hourly_status_counts": (
            [EVENTS],
            statuses.hourly_counts_feed,
            statuses.read_hourly_counts,
        ),
        "stream_pickup_breach_alerts": (
            [REQUESTS, EVENTS],
            alerts.pickup_alerts_feed,
            alerts.read_alerts,
        ),
        "stream_web_daily_metrics": (
            ["web_sessions"],
            web.daily_metrics_feed,
            web.read_daily_metrics,
        ),
        "stream_parcel_milestones": (
            [EVENTS],
            lambda events: milestones.milestones_feed(events, tables.shipments),
            milestones.read_milestones,
        ),
        "stream_handover_matching": (
            [EVENTS],
            partial(handovers.handover_feed, max_transit=timedelta(hours=24)),
            handovers.read_handovers,
        ),
        "stream_parcel_report_upsert": (
            [SHIPMENTS],
            lambda shipments: report.report_feed(shipments, tables.report),
            report.read_report,
        ),
    }


QUARANTINE_QUERIES = {
    web.QUARANTINE: "FROM {flat_sessions} WHERE visit_day IS NULL",
    report.QUARANTINE: "FROM shipments WHERE order_code IS NULL AND data_status IS DISTINCT FROM 2",
}


@pytest.mark.parametrize("name", build_feed_cases(None))
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, messy_dir, tmp_path, name
):
    names, make_feed, read_result = build_feed_cases(Tables(spark, messy_dir))[name]
    harness = FileStreamHarness(spark, tmp_path, names, make_feed)
    tables = generate_messy_tables(seed=1)
    for table in names:
        random.Random(2).shuffle(tables[table])
        harness.drop(**{table: tables[table][0::2]})
        harness.drop(**{table: tables[table][1::2]})

    for fail_after_commit in (True, False):
        with pytest.raises(StreamingQueryException, match="power cut"):
            harness.run(FailingStore(harness.store, fail_after_commit))
        assert harness.store.current().number == 1
    version = harness.run()

    assert version.number == 2
    expected = run_sql(messy_dir, f"FROM {{{name}}}")
    assert_rows_equal(read_result(version).select(expected.column_names), expected)
    for quarantine in set(QUARANTINE_QUERIES) & set(version.tables):
        assert (
            version.read(quarantine).count()
            == run_sql(messy_dir, QUARANTINE_QUERIES[quarantine]).num_rows
            > 0
        )


def test_alert_fires_as_event_time_advances_and_clears_on_timely_pickup(
    spark, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, [REQUESTS, EVENTS], alerts.pickup_alerts_feed
    )

    def ingest_and_get_alerts(request_id, status, hour):
        event = {"event_id": hour, "request_id": request_id, "status": status}
        harness.drop(
            tracking_events=[event | {"created_time": datetime(2022, 1, 3, hour)}]
        )
        return [row.alert for row in alerts.read_alerts(harness.run()).collect()]

    harness.drop(
        shipment_requests=[{"request_id": 1, "created_time": datetime(2022, 1, 3, 9)}]
    )
    assert ingest_and_get_alerts(None, "New", 11) == []
    assert ingest_and_get_alerts(None, "New", 12) == ["missing"]
    assert ingest_and_get_alerts(1, "Pickuped", 13) == ["late"]
    assert ingest_and_get_alerts(1, "Pickuped", 10) == []


def test_job_resumes_from_store_and_processes_new_files(
    spark, messy_dir, tmp_path, monkeypatch
):
    def run_job():
        return jobs.stream_hourly_status_counts(
            spark, messy_dir, store_dir=str(tmp_path)
        )

    def commit_first_version_only(store, version, commit=Store.commit):
        return commit(store, version) if version.number == 1 else 1 / 0

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_first_version_only)
        run_job()
    expected = collect_sorted_rows(
        run_sql(messy_dir, "FROM {stream_hourly_status_counts}")
    )
    assert_rows_equal(run_job(), expected)
    event = {"event_id": -1, "status": "New", "created_time": datetime(2030, 1, 1)}
    pq.write_table(
        create_arrow_table(EVENTS, [event]),
        tmp_path / "inbox" / EVENTS / "later.parquet",
    )
    assert_rows_equal(run_job(), [*expected, (datetime(2030, 1, 1), "New", 1, 0)])


def test_checkpoint_from_another_store_is_rejected(spark):
    feed = Feed(spark.range(1), lambda draft, batch: draft.append("rows", batch))
    with pytest.raises(RuntimeError, match="not this store's checkpoint"):
        feed.apply_once(Store(spark), feed.changes, 5)
