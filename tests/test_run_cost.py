"""Tests that scheduled runs limit shuffling of the event log and wide rows without changing results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, length, lit, nullif

from cartwheel.operators import joins, sizing
from cartwheel.operators.merge import merge_into
from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.parcels.replica import REPLICAS
from cartwheel.sources.store import Store
from cartwheel.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    shuffled_during,
    write_tables,
)


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_parcels_with_scans(data_dir, num_parcels, num_scans):
    """Write synthetic parcels with ``num_scans`` scans each. Parcels 0 and 1 share a code; one scan has no request ID."""
    rng = random.Random(1)
    start = datetime(2022, 2, 1)
    requests = [
        {"request_id": n, "order_code": f"P{max(n, 1)}", "created_time": start}
        for n in range(num_parcels)
    ]
    events = [
        {
            "event_id": n,
            "request_id": n // num_scans,
            "shipment_id": n // num_scans,
            "status": rng.choice(["New", "Active"]),
        }
        | {
            time_col: start + timedelta(hours=rng.randrange(99))
            for time_col in ("created_time", "modified_time")
        }
        for n in range(num_parcels * num_scans)
    ]
    events[-1]["request_id"] = None
    return write_tables(
        data_dir,
        shipment_requests=[
            row | {"group_id": 1, "partner_id": 1, "status": "New"} for row in requests
        ],
        shipments=[
            row | {"shipment_id": row["request_id"], "shipment_type": "Delivery"}
            for row in requests
        ],
        tracking_events=events,
        request_groups=[{"group_id": 1}],
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_key_prefilter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(2000).select(nullif(col("id") % 1000, lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 50 = 0")
    candidates, unmatched = joins.split_by_possible_match(df, keys_df, "key")
    assert_rows_equal(candidates.union(unmatched), df)
    candidates = set(collect_sorted_rows(candidates))
    unmatched = set(collect_sorted_rows(unmatched))
    assert (
        set(collect_sorted_rows(keys_df)) <= candidates
        and unmatched
        and not candidates & unmatched
    )


def test_enrichment_shuffles_most_events_once(shuffling_spark, tmp_path):
    data_dir = write_parcels_with_scans(tmp_path, 100, 200)
    with shuffled_during(shuffling_spark) as shuffle_metrics:
        enriched_df = parcels.tracking_log_enriched(shuffling_spark, data_dir)
    assert shuffle_metrics["rows"] < 1.5 * 20_000
    assert_rows_equal(enriched_df, run_sql(data_dir, "FROM {tracking_log_enriched}"))


def test_merge_does_not_shuffle_overwritten_values(shuffling_spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 256)), '') AS text"
    target_df = shuffling_spark.range(2000).selectExpr("id", text_expr)
    draft = Store(shuffling_spark, tmp_path).draft()
    draft.replace("rows", target_df)
    with shuffled_during(shuffling_spark) as shuffle_metrics:
        merge_into(
            draft,
            "rows",
            draft.read("rows"),
            target_df.filter("id > 0").withColumn("text", lit("new")),
            "id",
        )
    assert shuffle_metrics["bytes"] < 2000 * 1024 / 4
    counts_df = draft.read("rows").groupBy("merge_action", length("text")).count()
    assert_rows_equal(counts_df, [("kept", 1024, 1), ("updated", 3, 1999)])


@pytest.mark.parametrize(
    "job", [parcels.parcel_report_run, parcels.tracking_log_enriched]
)
def test_large_log_is_sorted_in_parallel_regardless_of_session_config(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sizing, "VALUES_PER_PARTITION", 26_000)
    monkeypatch.setitem(
        sizing.TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 16 << 10
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    job(
        session,
        write_parcels_with_scans(tmp_path / "data", 100, 200),
        store_dir=str(tmp_path / "store"),
    )
    enriched_df = spark.read.parquet(
        str(tmp_path / "store" / "enriched_log"), recursiveFileLookup=True
    )
    rows_per_task = [
        count
        for _, count in enriched_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5000


def test_task_sizing_keeps_finer_settings_and_restores_config_on_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = session.conf.getAll
    with pytest.raises(RuntimeError, match="stopped"), sizing.tasks_sized_for(
        session.range(0)
    ):
        assert [int(session.conf.get(name)) for name in sizing.TASK_BYTES] == [
            1 << 20,
            16 << 20,
        ]
        assert (
            session.conf.get("spark.sql.shuffle.partitions")
            == original_conf["spark.sql.shuffle.partitions"]
        )
        raise RuntimeError("stopped")
    assert session.conf.getAll == original_conf


def test_parcel_selection_does_not_shuffle_sender_names(shuffling_spark, tmp_path):
    # The long sender names are synthetic test data.
    names = [random.Random(n).randbytes(2048).hex() for n in range(500)]
    defaults = {"partner_id": 1, "status": "New", "created_time": datetime(2022, 2, 1)}
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[
            defaults | {"request_id": n, "group_id": n, "order_code": f"P{n}"}
            for n in range(501)
        ],
        request_groups=[
            {"group_id": n, "sender_name": name} for n, name in enumerate(names)
        ],
    )
    with shuffled_during(shuffling_spark) as shuffle_metrics:
        report_df = parcels.parcel_report_run(shuffling_spark, data_dir)
    assert shuffle_metrics["bytes"] < 3 * 500 * 4096
    assert_rows_equal(report_df.select("request_id", "sender_name"), enumerate(names))


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_replica_read_does_not_shuffle_superseded_rows(
    shuffling_spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    # The long delivery notes are synthetic test data.
    rows = [
        {"request_id": n, "delivery_note": random.Random(n).randbytes(2048).hex()}
        for n in range(500)
    ]
    changes = [
        {"request_id": n, "change_id": n, "delivery_note": "new"} for n in range(3, 500)
    ]
    data_dir = write_tables(
        tmp_path / "data", shipment_requests=rows, request_changes=changes
    )
    draft = Store(shuffling_spark, tmp_path / "store").draft()
    REPLICAS[0].apply(draft, Tables(shuffling_spark, data_dir))
    with shuffled_during(shuffling_spark) as shuffle_metrics:
        counts_df = (
            REPLICAS[0].read(draft).groupBy(length("delivery_note"), "changes").count()
        )
        assert_rows_equal(counts_df, [(4096, 0, 3), (3, 1, 497)])
    assert shuffle_metrics["bytes"] < 500 * 4096 / 4
