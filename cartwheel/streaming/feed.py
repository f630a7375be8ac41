"""Write a stream to a store with exactly-once semantics.

These tables must accept arbitrarily late events, so there is no watermark that Spark could use to
evict state. State is kept in the stored tables instead: each micro-batch is reduced, appended to
them, and committed together with its batch ID.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources.files import join_path
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.store import Transaction, Store
from cartwheel.sources.workspace import temporary_steps


@dataclass(frozen=True)
class Feed:
    """A stream of ``changes`` and the function that applies each micro-batch within a transaction."""

    changes: DataFrame
    apply: Callable[[Transaction, DataFrame], None]

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Resume from the store's checkpoint. Trigger every ``interval``, or if unset, process the backlog and stop."""
        writer = self.changes.writeStream.option(
            "checkpointLocation", join_path(store.root, "_stream")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply_once(store, batch, batch_id)
        ).start()

    def apply_once(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a batch idempotently, skipping the last committed batch if a restart replays it."""
        draft = store.draft()
        last_batch_id = draft.progress.get("batch", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"got batch {batch_id}, but {store.root} is at {last_batch_id}: not this store's checkpoint"
            )
        with temporary_steps(store.spark):
            self.apply(draft, batch)
        draft.progress["batch"] = batch_id
        draft.publish()


def read_stream(
    spark: SparkSession, table_name: str, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(input_dir)
