"""Incrementally refresh the per-request milestone table from newly ingested events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cartwheel.functions.courier import (
    EVENT_TIME_ORDER,
    DELIVERY_FAILED,
    CREATED_TIME_ORDER,
    not_deleted,
)
from cartwheel.functions.times import at
from cartwheel.operators.incremental import (
    KeyedTable,
    deduplicate_and_register,
    sum_columns,
)
from cartwheel.operators.milestones import (
    first,
    last,
    build_milestone_aggs,
    build_milestone_merge_aggs,
    outputs,
)
from cartwheel.sources.store import Store, Version

_MERGED_EVENTS = "merged_events"
_MILESTONES = (
    first("status = 'Pickuped'", CREATED_TIME_ORDER, picked_up_time="created_time"),
    first("status = 'Completed'", CREATED_TIME_ORDER, delivered_time="created_time"),
    last("true", EVENT_TIME_ORDER, latest_status="status"),
)
_TABLE = KeyedTable(
    "request_milestones",
    "request_id",
    lambda df: df.groupBy("request_id").agg(
        *sum_columns("event_count", "failed_attempts"),
        *build_milestone_merge_aggs(_MILESTONES),
        F.max("last_run").alias("last_run"),
    ),
)


def refresh_milestones(
    store: Store, events: DataFrame, until: datetime | None = None
) -> Version:
    """Merge unprocessed events, limited to those with ``modified_time`` before ``until`` if given.

    Only ``until`` advances the watermark. Timestamps in the log cannot, as they may be tied, null
    or in the future. Each run reads from the watermark, plus late events that arrived since the
    last run, and deduplicates against the ids already merged. This state is committed atomically
    with the rows, so repeated or restarted runs are idempotent.
    """
    txn = store.draft()
    progress = txn.progress
    if (
        until
        and "read_until" in progress
        and until <= datetime.fromisoformat(progress["read_until"])
    ):
        return store.current()

    candidates = events.filter(
        _build_incremental_filter(progress)
        & not_deleted()
        & col("request_id").isNotNull()
    )
    if until:
        candidates = candidates.filter(col("modified_time") < at(until))
        progress["read_until"] = until.isoformat()
    new_events = deduplicate_and_register(
        txn,
        _MERGED_EVENTS,
        candidates.select("request_id", "status", *EVENT_TIME_ORDER),
        "event_id",
    )
    last_id = new_events.agg(F.max("event_id")).first()[0]
    if last_id is not None:
        progress["last_id"] = max(last_id, progress.get("last_id", last_id))
    elif not until and "run" in progress:
        return store.current()

    progress["run"] = progress.get("run", 0) + 1
    _TABLE.add(txn, _aggregate_request_events(new_events, progress["run"]))
    return txn.publish()


def read_milestones(version: Version) -> DataFrame:
    """Read the milestone table without the internal state columns used for merging."""
    count_cols = ("event_count", "failed_attempts")
    return _TABLE.read(version).select(
        "request_id", *count_cols, *outputs(_MILESTONES), "last_run"
    )


def _build_incremental_filter(progress: dict) -> Column:
    if "read_until" not in progress or "last_id" not in progress:
        return lit(True)
    modified_time = col("modified_time")
    watermark = datetime.fromisoformat(progress["read_until"])
    return (
        (modified_time >= at(watermark))
        | modified_time.isNull()
        | (col("event_id") > progress["last_id"])
    )


def _aggregate_request_events(events: DataFrame, run_number: int) -> DataFrame:
    return events.groupBy("request_id").agg(
        count("*").alias("event_count"),
        count_if(col("status") == DELIVERY_FAILED).alias("failed_attempts"),
        *build_milestone_aggs(_MILESTONES),
        lit(run_number).alias("last_run"),
    )
