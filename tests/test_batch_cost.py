"""Test that rows read and written by a single-row batch do not increase when the stored tables grow tenfold."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, expr, lit, lpad, nullif

from cartwheel.operators.pruning import MAX_RANGES, build_key_range_filter
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.tables import Tables
from cartwheel.streaming import report
from tests.support import create_df

# Synthetic data: parcel n is booked, shipped and scanned in minute n.
_COLUMN_EXPRESSIONS = {
    **dict.fromkeys(["event_id", "request_id", "shipment_id"], "id"),
    **dict.fromkeys(
        ["order_code", "customer_order_code"], "format_string('P%08d', id * 10)"
    ),
    **dict.fromkeys(["group_id", "partner_id"], "1"),
    "status": "'handing_over'",
    "created_time": "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2022-01-01')",
}


@pytest.fixture(scope="module")
def counting_spark(spark):
    """Return a session that writes small Parquet pages, so even small tables span many pages."""
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "500")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def create_parcel_tables(spark, data_dir, start, stop):
    def build_table(name):
        columns = [
            expr(_COLUMN_EXPRESSIONS.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name]
        ]
        return spark.range(start, stop, 1, 2).select(columns)

    table_names = ("tracking_events", "shipment_requests", "shipments", "parcel_report")
    return Tables(spark, data_dir, **{name: build_table(name) for name in table_names})


def get_io_row_counts(spark):
    """Return the cumulative number of rows read from and written to files across all tasks."""
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return [
        metrics.metricRegistry().counter(name).getCount()
        for name in ("recordsRead", "recordsWritten")
    ]


@pytest.mark.parametrize("key", ["id", "code"])
def test_key_range_filter_matches_all_keys_and_prunes_gaps(spark, key):
    df = spark.range(-1, 2_000_000).select(nullif("id", lit(-1)).alias("id"))
    df = df.withColumn("code", concat(lit("P"), lpad("id", 8, "0")))
    keys_df = df.filter("id IS NULL OR id = 5 OR id >= 1200000 AND id % 1000 = 0")
    assert keys_df.count() > MAX_RANGES
    condition = build_key_range_filter(keys_df, key)
    assert (
        keys_df.filter(condition).count() == keys_df.count()
        and df.filter(condition).count() <= 800_002
    )
    assert df.filter(
        build_key_range_filter(create_df(spark, "id long, code string", []), key)
    ).isEmpty()
