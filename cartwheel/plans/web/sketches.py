"""Approximate metrics from sketches whose size is bounded regardless of the number of visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cartwheel.functions.times import day_of, month_key
from cartwheel.operators.baskets import Baskets
from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import top_k
from cartwheel.plans.web.sessions import (
    SOURCE,
    VIEW,
    VISITOR,
    as_baskets,
    explode_products,
)
from cartwheel.sources.workspace import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

# Maximum visitors per audience sketch; gives overlap estimates a standard error of at most 0.0062.
SKETCH_SIZE = 8192


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a mergeable HyperLogLog visitor sketch per source and day."""
    # Hash the ID first, because the sketch ignores empty strings.
    visitor_sketch = hll_sketch_agg(xxhash64(VISITOR), REGISTER_BITS)
    by_source_and_day = sessions.groupBy(
        SOURCE, day_of("visit_start_time").alias("day")
    )
    return by_source_and_day.agg(
        count("*").alias("sessions"), visitor_sketch.alias("visitors")
    )


def visitors_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return sessions and approximate distinct visitors per source, by month and overall ('ALL')."""
    return (
        daily_sketches.withColumn(
            "period", explode(array(month_key("day"), lit("ALL")))
        )
        .groupBy("source", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )


def audience_overlap(
    sessions: DataFrame, min_overlap: float, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Find product pairs whose audiences have an estimated Jaccard similarity of at least ``min_overlap``.

    Each product has a bottom-k sketch: the ``sketch_size`` viewers with the lowest hashes. In a pair,
    the coarser sketch has the lower hash threshold. The other contains all of its own viewers up to that
    threshold, so their common entries estimate the fraction of the coarser sketch's audience that is shared.
    """
    views = explode_products(sessions, VISITOR, actions=[VIEW]).filter(
        col("product_name").isNotNull()
    )
    views = materialize(as_baskets(views).select("basket", "item").distinct())
    audiences = views.groupBy("item").agg(count("*").alias("audience"))
    views = views.withColumn(
        "hash", shiftrightunsigned(xxhash64("basket"), 11) / float(2**53)
    )
    # Drop hashes too high to enter a sketch, so a popular product's viewers are never all shuffled to one task.
    sampled = lookup(views, audiences, "item", "inner").filter(
        col("hash") * col("audience") < 2 * sketch_size + 64
    )
    sketch_entries = materialize(
        top_k(sampled, ["item"], ["hash", "basket"], sketch_size, "rank")
    )
    pairs = Baskets(sketch_entries).pair_counts(
        floor(min_overlap * least("audience", lit(sketch_size)))
    )

    hash_threshold = when(count("*") < col("audience"), F.max("hash")).otherwise(1.0)
    summary = struct(
        hash_threshold.alias("end"), "audience", count("*").alias("entries")
    )
    sketch_stats = (
        sketch_entries.groupBy("item", "audience").agg(summary).drop("audience")
    )
    pairs = lookup(
        lookup(pairs, sketch_stats.toDF("item", "a"), "item"),
        sketch_stats.toDF("other", "b"),
        "other",
    )
    coarser = least("a", "b")
    intersection = least(
        col("shared") * (coarser["audience"] / coarser["entries"]),
        "a.audience",
        "b.audience",
    )
    return (
        pairs.withColumn(
            "approx_overlap",
            intersection / (col("a.audience") + col("b.audience") - intersection),
        )
        .filter(col("approx_overlap") >= min_overlap)
        .selectExpr(
            "item AS product_a",
            "other AS product_b",
            "a.audience AS audience_a",
            "b.audience AS audience_b",
            "approx_overlap",
        )
    )
