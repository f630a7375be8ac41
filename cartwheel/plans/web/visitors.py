"""Visitor behavior over time. Data may be skewed, as one bot can account for a large share of sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    month,
    sequence,
    size,
    struct,
    trunc,
    when,
    year,
)

from cartwheel.functions.aggregates import total
from cartwheel.functions.times import at, day_of, month_key
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import scan
from cartwheel.operators.steps import group_min, running_min
from cartwheel.plans.web.sessions import (
    CART,
    PURCHASE,
    REVENUE,
    SOURCE,
    VIEW,
    VISITOR,
    is_purchasing,
)
from cartwheel.sources.workspace import materialize

# The source of a visit without a referrer.
DIRECT = "(direct)"
WEEK_DAYS, FOUR_WEEKS_DAYS = 7, 28


def ordered_session_funnel(sessions: DataFrame) -> DataFrame:
    """Count sessions per source at each step of the ordered view, add-to-cart, purchase funnel."""
    steps = {"viewed": VIEW, "carted": CART, "purchased": PURCHASE}
    funnel = sessions.select(
        SOURCE, col("hits.ecommerce_action.action_type").alias("actions")
    )
    remaining = "actions"
    for step, action in steps.items():
        position = array_position(remaining, action).cast("int")
        funnel = funnel.withColumn(
            step, when(position > 0, F.slice(remaining, position + 1, size(remaining)))
        )
        remaining = step
    return funnel.groupBy("source").agg(
        count("*").alias("sessions"), *(count(s).alias(s) for s in steps)
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Return active visitors, buyers, retention and revenue per first-visit cohort and month offset."""
    # Pre-aggregate to one row per visitor and month to avoid skewed window partitions.
    visitor_months = sessions.groupBy(
        VISITOR, trunc(day_of("visit_start_time"), "month").alias("month")
    ).agg(F.max(is_purchasing()).alias("bought"), F.sum(REVENUE).alias("revenue"))
    cohort_metrics = (
        visitor_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(VISITOR))
        )
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("visitors"),
            count_if("bought").alias("buyers"),
            total("revenue").alias("revenue"),
        )
    )
    month_offset = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort"))
    return cohort_metrics.select(
        month_key("cohort").alias("cohort_month"),
        month_offset.alias("month_offset"),
        "visitors",
        "buyers",
        (col("visitors") / cohort_size).alias("retention"),
        "revenue",
    )


def rolling_active_visitors(sessions: DataFrame) -> DataFrame:
    """Return exact distinct visitors over trailing 1-, 7- and 28-day windows, plus 28-day buyers.

    Each visit counts only until the same visitor's next visit, which prevents double counting.
    Visits are aggregated by day and span length before being exploded over the days they cover,
    so the input to the 28x expansion is bounded by the date range rather than the visitor count.
    """
    visitor_days = sessions.groupBy(
        VISITOR, day_of("visit_start_time").alias("day")
    ).agg(F.max(is_purchasing()).alias("bought"))
    # This window is safe from skew: even a bot has only one row per day.
    later_days = (
        Window.partitionBy(VISITOR)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def span_days(condition: Column) -> Column:
        next_active_day = F.min(when(condition, col("day"))).over(later_days)
        return when(
            condition, least(datediff(next_active_day, "day"), lit(FOUR_WEEKS_DAYS))
        )

    spans = visitor_days.select(
        "day",
        span_days(lit(True)).alias("as_visitor"),
        span_days(col("bought")).alias("as_buyer"),
    )
    age = col("age")
    is_active = age < col("as_visitor")
    return (
        spans.groupBy("day", "as_visitor", "as_buyer")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(FOUR_WEEKS_DAYS - 1))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            total("count", age == 0).alias("visitors_1d"),
            total("count", is_active & (age < WEEK_DAYS)).alias("visitors_7d"),
            total("count", is_active).alias("visitors_28d"),
            total("count", age < col("as_buyer")).alias("buyers_28d"),
        )
        .filter("visitors_1d > 0")
    )


def source_attribution(sessions: DataFrame, lookback: timedelta) -> DataFrame:
    """Attribute conversions and revenue to sources under the own-session, first-touch and last non-direct models."""
    buyers = sessions.filter(is_purchasing()).select(VISITOR).distinct()
    visit_time = col("visit_start_time")
    source = col("source")
    touchpoints = materialize(
        lookup(sessions, buyers, VISITOR, "left_semi")
        .groupBy(VISITOR, "visit_start_time", SOURCE)
        .agg(
            count_if(is_purchasing()).alias("conversions"),
            total(REVENUE, is_purchasing()).alias("revenue"),
        )
        .withColumn("unreferred", source.isNull() | (source == DIRECT))
    )
    # Sessions with the same start time are scanned non-direct first, then by source ascending, so
    # the tie is resolved before any of them is attributed.
    recency_key = (at(datetime(2000, 1, 1)) - visit_time).alias("age")
    attributed = scan(
        touchpoints,
        [VISITOR],
        ["visit_start_time", "unreferred", "source"],
        first=group_min(struct(visit_time, source.isNull().alias("unknown"), source)),
        referral=running_min(
            when(~col("unreferred"), struct(recency_key, source, visit_time))
        ),
    )
    in_lookback = col("referral.visit_start_time") >= visit_time - lookback
    models = {
        "own_session": source,
        "first_touch": col("first.source"),
        "last_non_direct": when(in_lookback, col("referral.source")).otherwise(source),
    }
    model_sources = explode(map_from_arrays(lit(list(models)), array(*models.values())))
    return (
        attributed.filter("conversions > 0")
        .select(model_sources.alias("model", "source"), "conversions", "revenue")
        .groupBy("model", "source")
        .agg(
            F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
        )
    )
