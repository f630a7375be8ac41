"""Backfill by replaying stored tables through a feed, unmodified and in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartwheel.functions.decisions import first_match
from cartwheel.sources.files import join_path
from cartwheel.sources.store import Store, Version
from cartwheel.sources.tables import Tables
from cartwheel.streaming.feed import Feed, read_stream

# For each replayable table, a numeric SQL expression that increases in arrival order.
ARRIVAL_ORDER = {
    "tracking_events": "event_id",
    "shipments": "shipment_id",
    "shipment_requests": "request_id",
    "web_sessions": "try_cast(shard_day AS bigint)",
}


def replay(
    tables: Tables,
    table_names: Sequence[str],
    feed_factory: Callable[..., Feed],
    num_batches: int,
    store_dir: str | None = None,
) -> Version:
    """Replay the named tables through a feed in roughly equal batches and return the final store version.

    ``feed_factory`` receives one stream per table. The query stops after each batch and resumes from
    its checkpoint for the next, as it would under a scheduler. Pending batches are staged in the store,
    so a later call, from any process, replays only the remaining ones.
    """
    spark = tables.spark
    store = Store(spark, store_dir)
    files = store.files
    pending_dir = join_path(store.root, "waiting")
    inbox_dir = join_path(store.root, "inbox")
    for name in table_names:
        if not files.exists(join_path(pending_dir, name)):
            staging_dir = join_path(pending_dir, f"_{uuid4().hex}")
            _write_batches(
                tables.read(name), ARRIVAL_ORDER[name], num_batches, staging_dir
            )
            files.rename(staging_dir, join_path(pending_dir, name))
        files.make_folder(join_path(inbox_dir, name))
    feed = feed_factory(
        *(read_stream(spark, name, join_path(inbox_dir, name)) for name in table_names)
    )

    if any(files.names(join_path(inbox_dir, name)) for name in table_names):
        feed.start(store).awaitTermination()
    pending_partitions = {
        partition_dir
        for name in table_names
        for partition_dir in files.names(join_path(pending_dir, name))
    }
    for partition_dir in sorted(
        pending_partitions, key=lambda dir_name: int(dir_name.partition("=")[2])
    ):
        for name in table_names:
            if files.exists(join_path(pending_dir, name, partition_dir)):
                files.rename(
                    join_path(pending_dir, name, partition_dir),
                    join_path(inbox_dir, name, partition_dir),
                )
        feed.start(store).awaitTermination()
    if not store.current().number:
        feed.apply_once(store, spark.createDataFrame([], feed.changes.schema), 0)
    return store.current()


def _write_batches(
    df: DataFrame, order_expr: str, num_batches: int, output_dir: str
) -> None:
    order_col = expr(order_expr)
    bounds = df.select(order_col.alias("order")).approxQuantile(
        "order", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_index = first_match(
        ((order_col <= bound, index) for index, bound in enumerate(bounds)), len(bounds)
    )
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        output_dir
    )
