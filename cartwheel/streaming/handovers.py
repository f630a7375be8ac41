"""Incrementally match each hub departure to the parcel's arrivals within the transit window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from cartwheel.functions.courier import ARRIVAL, DEPARTURE
from cartwheel.functions.times import seconds_between, time_slot
from cartwheel.operators.incremental import KeyedTable, MultisetTable
from cartwheel.operators.joins import lookup, find_unmatched_rows
from cartwheel.plans.operations.events import status_events
from cartwheel.sources.store import Transaction, Version
from cartwheel.sources.workspace import materialize
from cartwheel.streaming.feed import Feed

_HANDOVERS = KeyedTable("hand_overs", "request_id")
_UNMATCHED = MultisetTable("unmatched_departures", "request_id")
_MATCHED = "matched_departures"


def handover_feed(events: DataFrame, max_transit: timedelta) -> Feed:
    """Build a feed that matches new departures to all arrivals, and new arrivals to stored departures.

    Matched pairs are final, so their table is append-only. Unmatched departures are stored in a
    separate table and removed from it once a matching arrival is received.
    """

    def apply_batch(draft: Transaction, batch: DataFrame) -> None:
        existing_events = materialize(_HANDOVERS.rows_for(draft, batch, like=batch))
        new_events = materialize(
            batch.distinct().join(
                existing_events.select("event_id"), "event_id", "left_anti"
            )
        )
        pairs = materialize(
            _match(
                new_events, existing_events.unionByName(new_events), max_transit
            ).union(_match(existing_events, new_events, max_transit))
        )
        departures = new_events.filter(col("status") == DEPARTURE)
        departures = departures.select(
            col("event_id").alias("departure_event_id"), "request_id"
        )
        unmatched = _UNMATCHED.rows_for(draft, new_events, like=departures)
        _UNMATCHED.replace(
            draft,
            unmatched,
            find_unmatched_rows(
                unmatched.unionByName(departures), pairs, "departure_event_id"
            ),
        )
        _HANDOVERS.add(draft, new_events)
        draft.append(_MATCHED, pairs)

    handover_events = status_events(events).filter(
        col("status").isin(DEPARTURE, ARRIVAL)
    )
    return Feed(
        handover_events.select(
            "event_id", "request_id", "status", "note", "created_time"
        ),
        apply_batch,
    )


def read_handovers(version: Version) -> DataFrame:
    """Return all matched pairs, plus unmatched departures with null arrival columns."""
    return version.read(_MATCHED).unionByName(
        _UNMATCHED.read(version), allowMissingColumns=True
    )


def _match(
    departure_source: DataFrame, arrival_source: DataFrame, max_transit: timedelta
) -> DataFrame:
    """Join departures to arrivals within ``max_transit``.

    The range join runs as an equi-join: a matching arrival is in the departure's time bucket or the next.
    """
    time_bucket = time_slot("created_time", max_transit)
    departures = departure_source.filter(col("status") == DEPARTURE).select(
        col("event_id").alias("departure_event_id"),
        "request_id",
        col("created_time").alias("left"),
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    arrivals = arrival_source.filter(col("status") == ARRIVAL).withColumn(
        "slot", time_bucket
    )
    return (
        lookup(departures, arrivals, ["request_id", "slot"], "inner")
        .filter(col("created_time").between(col("left"), col("left") + max_transit))
        .select(
            "departure_event_id",
            col("event_id").alias("arrival_event_id"),
            "request_id",
            col("note").alias("hub"),
            (seconds_between("left", "created_time").cast("double") / 60).alias(
                "transit_minutes"
            ),
        )
    )
