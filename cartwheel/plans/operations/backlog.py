"""Backlog reports: daily open counts, month-end snapshots and stuck parcels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cartwheel.functions.aggregates import total
from cartwheel.functions.courier import EVENT_TIME_ORDER, RESOLVED_STATUSES, not_deleted
from cartwheel.functions.times import at, day_of, hours_between
from cartwheel.operators.pruning import build_min_max_filter
from cartwheel.plans.operations.events import status_events, with_first_times


def daily_backlog(
    requests: DataFrame, events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count parcels opened, closed and still open per destination and day, including days with no activity."""
    created_time = col("created_time")
    is_in_period = day_of(created_time).between(first_day, last_day)
    closing_day = when(
        col("resolved").isNotNull(), day_of(greatest("resolved", created_time))
    )
    daily_counts = (
        with_first_times(
            requests.filter(is_in_period), events, resolved=RESOLVED_STATUSES
        )
        .select(
            "receiver_city",
            posexplode(array(day_of(created_time), closing_day)).alias("closes", "day"),
        )
        .filter(col("day") <= last_day)
        .groupBy("receiver_city", "day")
        .agg(
            struct(
                F.sum(1 - col("closes")).alias("opened"),
                F.sum("closes").alias("closed"),
            ).alias("moved")
        )
    )
    # Group size is bounded from here on: each city has at most one entry per day of the period.
    counts_by_city = daily_counts.groupBy("receiver_city").agg(
        map_from_entries(collect_list(struct("day", "moved"))).alias("moved")
    )
    counts_for_day = col("moved")[col("day")]
    running_window = Window.partitionBy("receiver_city").orderBy("day")
    return (
        counts_by_city.withColumn(
            "day", explode(sequence(lit(first_day), lit(last_day)))
        )
        .select(
            "receiver_city",
            "day",
            *(
                zeroifnull(counts_for_day[name]).alias(name)
                for name in ("opened", "closed")
            ),
        )
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(running_window)
        )
    )


def find_stuck_parcels(
    requests: DataFrame,
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    idle_threshold: timedelta,
) -> DataFrame:
    """Return recent requests that are unresolved at ``as_of`` and have been idle for longer than ``idle_threshold``."""
    status = col("status")
    is_eligible = status.isNull() | ~status.isin("Canceled", "WrongRequest")
    recent_requests = requests.filter(
        not_deleted() & is_eligible & (col("created_time") >= at(as_of - lookback))
    )
    activity = (
        events.filter(
            build_min_max_filter(recent_requests, "request_id")
            & not_deleted()
            & (col("created_time") < at(as_of))
        )
        .groupBy("request_id")
        .agg(
            F.max(struct(*EVENT_TIME_ORDER, status)).alias("last"),
            F.max(status.isin(*RESOLVED_STATUSES)).alias("resolved"),
        )
    )
    last_activity = coalesce("last.created_time", "created_time")
    return (
        recent_requests.join(activity, "request_id", "left")
        .filter(
            ~col("resolved").eqNullSafe(True)
            & (last_activity < at(as_of - idle_threshold))
        )
        .select(
            "request_id",
            "order_code",
            "partner_id",
            col("last.status").alias("last_status"),
            last_activity.alias("last_activity_time"),
            hours_between(last_activity, at(as_of)).alias("idle_hours"),
        )
    )


def summarize_status_at_cutoffs(
    requests: DataFrame,
    events: DataFrame,
    cutoffs: Sequence[datetime],
    lookback: timedelta,
) -> DataFrame:
    """Count requests booked within ``lookback`` of each cutoff and sum their COD, by status as of that cutoff.

    A single pass over the event log finds the latest status before every cutoff.
    """
    created_time = col("created_time")
    event = struct(*EVENT_TIME_ORDER, "status")
    statuses = [
        F.max(when(created_time < at(cutoff), event))["status"] for cutoff in cutoffs
    ]
    bookings = requests.filter(
        not_deleted()
        & (created_time >= at(min(cutoffs) - lookback))
        & (created_time < at(max(cutoffs)))
    )
    events = status_events(events).filter(build_min_max_filter(bookings, "request_id"))
    status_history = events.groupBy("request_id").agg(
        array(*statuses).alias("statuses")
    )
    return (
        bookings.join(status_history, "request_id", "left")
        .select("*", posexplode(array(*map(at, cutoffs))).alias("index", "cutoff"))
        .filter(
            (created_time < col("cutoff")) & (created_time >= col("cutoff") - lookback)
        )
        .groupBy(
            day_of("cutoff").alias("as_of"), get("statuses", "index").alias("status")
        )
        .agg(count("*").alias("requests"), total("cod").alias("total_cod"))
    )
