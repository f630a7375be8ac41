"""Parcel status transition and hub flow reports, based on event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.courier import ARRIVAL, EVENT_TIME_ORDER, DELIVERED, DEPARTURE
from cartwheel.functions.times import day_of, hour_start, hours_between, seconds_between
from cartwheel.operators.ordered import OrderedGroups, scan, scan_distinct
from cartwheel.operators.steps import (
    SlicedWindowFunction,
    lead,
    group_max,
    group_sum,
    position,
    lag,
    running_max,
)
from cartwheel.operators.walks import compute_absorption_probabilities
from cartwheel.plans.operations.events import status_events
from cartwheel.sources.workspace import materialize_with_metrics

_DWELL_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def transition_dwell(events: DataFrame) -> DataFrame:
    """Compute the count, share and dwell time of each status transition within a request."""
    dwell_hours = hours_between("created_time", "next_time")
    return (
        _apply_request_windows(
            events, to_status=lead("status"), next_time=lead("created_time")
        )
        .filter(col("to_status").isNotNull())
        .groupBy(col("status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("transitions"),
            avg(dwell_hours).alias("avg_hours"),
            F.max(dwell_hours).alias("max_hours"),
        )
        .withColumn(
            "share",
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_status")),
        )
        .select(
            "from_status", "to_status", "transitions", "share", "avg_hours", "max_hours"
        )
    )


def dwell_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 dwell times per status, in seconds."""
    dwell_seconds = seconds_between("created_time", "next_time").cast("double")
    quantiles = percentile_approx(
        dwell_seconds, list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _apply_request_windows(events, next_time=lead("created_time"))
        .filter(col("next_time").isNotNull())
        .groupBy("status")
        .agg(
            count("*").alias("waits"),
            *(quantiles[i].alias(name) for i, name in enumerate(_DWELL_QUANTILES)),
        )
    )


def outcome_probabilities(events: DataFrame) -> DataFrame:
    """Estimate the delivery probability and expected remaining steps per status from observed transitions."""
    window_functions = {
        "target": lead("status"),
        "delivered": running_max(col("status") == DELIVERED),
    }
    before_delivery = _apply_request_windows(events, **window_functions).filter(
        ~col("delivered")
    )
    transition_counts = before_delivery.groupBy(
        col("status").alias("origin"), "target"
    ).count()
    return compute_absorption_probabilities(transition_counts, DELIVERED).toDF(
        "status", "moves", "delivery_probability", "expected_steps"
    )


def status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per shipment, collapsing consecutive events with the same status and state."""
    events = status_events(events, "shipment_id").select(
        "shipment_id", "status", "state", *EVENT_TIME_ORDER
    )
    by_shipment = OrderedGroups(events, ["shipment_id"], EVENT_TIME_ORDER)
    windowed = by_shipment.scan_distinct(
        events,
        status_before=lag("status"),
        state_before=lag("state"),
        number=position(),
        events=group_sum(lit(1)),
    )
    is_unchanged = col("status").eqNullSafe(col("status_before")) & col(
        "state"
    ).eqNullSafe(col("state_before"))
    intervals = by_shipment.scan(
        windowed.filter(~is_unchanged),
        version=position(),
        valid_to=lead("created_time"),
        next_run=lead("number"),
    )
    return intervals.select(
        "shipment_id",
        col("version").cast("int"),
        "status",
        "state",
        col("created_time").alias("valid_from"),
        "valid_to",
        (coalesce("next_run", col("events") + 1) - col("number")).alias("event_count"),
    )


def path_variants(events: DataFrame) -> DataFrame:
    """Compute the request count, share and mean duration of each distinct status sequence.

    A path must fit in a single value. Consecutive duplicate statuses are dropped first and very long
    paths are pre-aggregated per slice, so the final task only collects the partial path strings.
    """
    events = status_events(events).select("request_id", "status", *EVENT_TIME_ORDER)
    by_request = OrderedGroups(events, ["request_id"], EVENT_TIME_ORDER)
    windowed = by_request.scan_distinct(
        events, status_before=lag("status"), end=group_max("created_time")
    )
    changes = windowed.filter(~col("status").eqNullSafe(col("status_before")))

    def concat_statuses(df: DataFrame, *keys: str) -> DataFrame:
        steps = sort_array(collect_list(struct(*EVENT_TIME_ORDER, "status")))
        paths = df.groupBy(*keys).agg(steps.alias("steps"), F.max("end").alias("end"))
        start_columns = [
            col("steps")[0][column].alias(column) for column in EVENT_TIME_ORDER
        ]
        return paths.select(
            "request_id",
            *start_columns,
            "end",
            array_join("steps.status", ">").alias("status"),
        )

    if by_request.hot_groups:
        changes = concat_statuses(changes, *by_request.slice_keys)
    variants, metrics = materialize_with_metrics(
        concat_statuses(changes, "request_id")
        .groupBy(col("status").alias("path"))
        .agg(
            count("*").alias("requests"),
            avg(hours_between("created_time", "end")).alias("avg_hours"),
        ),
        requests=F.sum("requests"),
    )
    return variants.select(
        "path",
        "requests",
        (col("requests") / metrics["requests"]).alias("share"),
        "avg_hours",
    )


def hub_load(events: DataFrame) -> DataFrame:
    """Compute arrivals, mean dwell time and peak occupancy (measured at arrivals) per hub and day.

    Each stay contributes +1 at its start and -1 at its end. The running total is computed within
    each hour and then across hours, so a high-volume hub is never scanned by a single task.
    """
    is_hub_arrival = (col("status") == ARRIVAL) & (col("note") != "")
    events_with_hub = events.withColumn("hub", when(is_hub_arrival, col("note")))
    stays = _apply_request_windows(
        events_with_hub, "hub", end=lead("created_time")
    ).dropna(subset=["hub", "end"])
    load_deltas = (
        stays.withColumn("hours", hours_between("created_time", "end"))
        .selectExpr(
            "hub",
            "stack(2, created_time, 1, hours, end, -1, NULL) AS (time, change, hours)",
        )
        .groupBy("hub", "time")
        .agg(
            F.sum("change").alias("change"),
            count("hours").alias("arrivals"),
            F.sum("hours").alias("hours"),
        )
        .withColumn("hour", hour_start("time"))
    )
    sums = [F.sum(column).alias(column) for column in ("change", "arrivals", "hours")]
    hourly_stats = (
        load_deltas.withColumn(
            "gain",
            F.sum("change").over(Window.partitionBy("hour", "hub").orderBy("time")),
        )
        .groupBy("hour", "hub")
        .agg(*sums, F.max(when(col("arrivals") > 0, col("gain"))).alias("peak_gain"))
    )
    opening_load = F.sum("change").over(
        Window.partitionBy("hub").orderBy("hour")
    ) - col("change")
    return (
        hourly_stats.withColumn("peak", opening_load + col("peak_gain"))
        .filter("arrivals > 0")
        .groupBy("hub", day_of("hour").alias("day"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            (F.sum("hours") / F.sum("arrivals")).alias("avg_stay_hours"),
            F.max("peak").alias("peak_load"),
        )
    )


def route_transits(legs: DataFrame) -> DataFrame:
    """Compute departures, missing arrivals and transit hours per segment and hub pair.

    A departure's origin and destination hubs come from the arrivals immediately before and after it.
    """
    legs = legs.select("request_id", "status", "segment", "note", *EVENT_TIME_ORDER)
    arrival = when(col("status") == ARRIVAL, struct("note", "created_time"))
    transit_hours = hours_between("created_time", "after.created_time")
    return (
        scan(
            legs,
            ["request_id"],
            EVENT_TIME_ORDER,
            before=lag(arrival),
            after=lead(arrival),
        )
        .filter(col("status") == DEPARTURE)
        .groupBy(
            "segment",
            col("before.note").alias("from_hub"),
            col("after.note").alias("to_hub"),
        )
        .agg(
            count("*").alias("departures"),
            count_if(col("after").isNull()).alias("not_arrived"),
            avg(transit_hours).alias("avg_transit_hours"),
            F.max(transit_hours).alias("max_transit_hours"),
        )
    )


def _apply_request_windows(
    events: DataFrame, *extra_columns: str, **window_functions: SlicedWindowFunction
) -> DataFrame:
    df = status_events(events).select(
        "request_id", "status", *EVENT_TIME_ORDER, *extra_columns
    )
    return scan_distinct(df, ["request_id"], EVENT_TIME_ORDER, **window_functions)
