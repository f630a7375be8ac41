"""Interleave sources at target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For a source with
share ``w`` of the mix, block ``i`` is released at slot ``floor(i / w)`` and due before slot
``ceil((i + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. No deadline
is missed, so after any ``t`` slots a source's block count differs from ``w * t`` by less than one.

Weights are integers, so the schedule repeats with a period equal to their sum. Only one period is
computed sequentially; blocks are then assigned slots by a join. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cartwheel.llm.frames import with_exclusive_running_total
from cartwheel.sources.workspace import materialize

BLOCK_CHARS = 4096

# Maximum sum of the weights, which also bounds the data collected or broadcast.
MAX_PERIOD = 10_000

# Key for the weight shared by all sources without an explicit weight.
OTHERS = None

# Key for assigning an explicit weight to documents with a null source.
_Unnamed = Enum("_Unnamed", "NULL_SOURCE")
NULL_SOURCE = _Unnamed.NULL_SOURCE

Weights = Mapping[str | _Unnamed | None, int]


def compute_balanced_weights(
    docs: DataFrame, *, budget: float = 0.8, period: int = 1000
) -> Weights:
    """Compute max-min fair weights that use a ``budget`` fraction of the text without repeating any.

    Small sources are included in full and large ones get equal shares; null is treated as a regular source.
    Each share is rounded to the nearest slot count in ``period`` that the source can fill. Sources too small
    for a slot are pooled under ``OTHERS``, which gets the sum of their shares, rounded up, and is
    scheduled as one source. At most ``period`` sources are collected to the driver.
    """
    if not 0 < budget <= 1:
        raise ValueError("budget must be above 0 and at most 1")
    sizes_df = materialize(
        docs.groupBy("source").agg(F.sum(_document_size()).alias("size"))
    )
    total_size, num_sources = sizes_df.agg(F.sum("size"), F.count("*")).first()
    if not num_sources:
        return {}
    fair_share = _max_min_fair_share(sizes_df, num_sources, budget * total_size)
    slot_size = budget * total_size / period
    has_slot = col("size") * period >= total_size
    pooled_size = (
        sizes_df.filter(~has_slot).agg(F.sum(least("size", lit(fair_share)))).first()[0]
    )
    weights = {OTHERS: math.ceil(pooled_size / slot_size)} if pooled_size else {}
    for source, size in sizes_df.filter(has_slot).orderBy("size", "source").collect():
        num_slots = min(
            math.floor(round(size / slot_size, 6)), round(fair_share / slot_size)
        )
        weights[NULL_SOURCE if source is None else source] = max(1, num_slots)
    return weights


def schedule_blocks(
    docs: DataFrame, weights: Weights, *, block_chars: int = BLOCK_CHARS, seed: int = 0
) -> DataFrame:
    """Return one row per document and block it overlaps. Sort by ``slot`` and ``offset`` for the mix order.

    A document's size is its character count plus one separator, so null and empty texts have size 1.
    ``start`` and ``length`` give the span within the document and ``offset`` its position in the block;
    ``release <= slot < deadline``. ``in_mix`` is false from the first slot that a named source cannot
    fill, since the weights no longer hold. Exhausting ``OTHERS`` never ends the mix: its slots stay empty.

    Weights for absent sources are ignored. Documents from unweighted sources are returned unsplit,
    with a null slot. Rows with null or duplicate ids are scheduled normally, deadline ties
    are broken by ascending source name, and other columns are ignored.
    """
    if (
        any(weight < 0 or weight != int(weight) for weight in weights.values())
        or sum(weights.values()) > MAX_PERIOD
    ):
        raise ValueError(
            f"weights must be whole numbers from 0 that add up to at most {MAX_PERIOD}"
        )
    names = sorted(name for name in weights if isinstance(name, str))
    source_keys = [*names, NULL_SOURCE] if NULL_SOURCE in weights else names
    stream_ids = map_from_arrays(
        lit(names).cast("array<string>"),
        lit(list(range(len(names)))).cast("array<int>"),
    )
    fallback_stream = when(col("source").isNull(), len(names)).otherwise(
        len(source_keys)
    )
    stream = coalesce(try_element_at(stream_ids, col("source")), fallback_stream)
    doc_sizes_df = materialize(
        docs.select(
            "doc_id", "source", stream.alias("stream"), _document_size().alias("size")
        )
    )

    stream_sizes = dict(doc_sizes_df.groupBy("stream").sum("size").collect())
    stream_weights = [
        int(weights.get(key, 0)) if i in stream_sizes else 0
        for i, key in enumerate([*source_keys, OTHERS])
    ]
    unweighted_df = doc_sizes_df.filter(lit(stream_weights)[col("stream")] == 0).select(
        "doc_id",
        "source",
        lit(0).alias("start"),
        col("size").alias("length"),
        lit(False).alias("in_mix"),
    )
    schedule_df = _build_edf_schedule(docs.sparkSession, stream_weights)

    first_missing_df = doc_sizes_df.groupBy("stream").agg(
        expr(f"(sum(size) + {block_chars - 1}) div {block_chars}").alias("block")
    )
    end_slot = (
        _with_slots(
            first_missing_df.filter(col("stream") < len(source_keys)),
            schedule_df,
            stream_weights,
        )
        .agg(F.min("slot"))
        .first()[0]
    )
    offsets_df = with_exclusive_running_total(
        doc_sizes_df, "stream", xxhash64("doc_id", lit(seed)), col("size"), "before"
    )
    spans_df = _with_slots(
        _split_into_blocks(offsets_df, block_chars), schedule_df, stream_weights
    ).select(
        *(
            "doc_id",
            "source",
            "start",
            "length",
            "block",
            "offset",
            "target_share",
            "release",
            "deadline",
            "slot",
        ),
        (lit(True) if end_slot is None else col("slot") < end_slot).alias("in_mix"),
    )
    return spans_df.unionByName(unweighted_df, allowMissingColumns=True)


def select_mix_documents(
    docs: DataFrame, weights: Weights, *, block_chars: int = BLOCK_CHARS, seed: int = 0
) -> DataFrame:
    """Return the full documents that start within the mix, with all their columns, in mix order.

    Rows with the same source and id, including null ids, all sort at their earliest position.
    """
    join_key = struct("doc_id", "source").alias("identity")
    positions_df = (
        schedule_blocks(docs, weights, block_chars=block_chars, seed=seed)
        .filter(col("in_mix") & (col("start") == 0))
        .groupBy(join_key)
        .agg(F.min(col("slot") * block_chars + col("offset")).alias("place"))
    )
    return (
        docs.select(join_key, struct("*").alias("row"))
        .join(positions_df, "identity")
        .orderBy("place")
        .select("row.*")
    )


def _document_size() -> Column:
    return coalesce(length("text"), lit(0)).cast("long") + 1


def _max_min_fair_share(
    sizes_df: DataFrame, num_sources: int, target_size: float
) -> float:
    """Return the per-source cap at which the sources together supply ``target_size``.

    Each iteration fully allocates the sources within the cap and splits the remainder among the larger ones.
    """
    share = target_size / num_sources
    num_active = num_sources
    while True:
        within_share = col("size") <= share
        allocated_size, num_larger = sizes_df.agg(
            F.sum(when(within_share, col("size"))), count_if(~within_share)
        ).first()
        if not 0 < num_larger < num_active:
            return share
        share = (target_size - allocated_size) / num_larger
        num_active = num_larger


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return call_function("div", block * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return call_function("div", (block + 1) * period + weight - 1, weight)


def _build_edf_schedule(spark: SparkSession, stream_weights: list[int]) -> DataFrame:
    """Build one earliest-deadline-first period, mapping each ``stream`` and ``turn`` to its slot (``phase``)."""
    period = sum(stream_weights)
    weights_col = lit(stream_weights)

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(block: Column, stream: Column) -> Column:
            weight = nullif(weights_col[stream], lit(0))
            candidate = struct(
                _deadline(block, weight, period).alias("deadline"),
                stream.alias("stream"),
            )
            return when(_release_time(block, weight, period) <= slot, candidate)

        def update_state(selected_stream: Column) -> Column:
            block_counts = transform(
                state["done"],
                lambda count, stream: count + (stream == selected_stream).cast("int"),
            )
            return struct(
                block_counts.alias("done"),
                array_append(state["winners"], selected_stream).alias("winners"),
            )

        return transform(
            array(array_min(transform(state["done"], build_candidate))["stream"]),
            update_state,
        )[0]

    initial_state = struct(lit([0] * len(stream_weights)), array()).cast(
        "struct<done: array<int>, winners: array<int>>"
    )
    slots = F.slice(sequence(lit(0), lit(period)), 1, period)
    schedule_df = spark.range(1, numPartitions=1).select(
        posexplode(aggregate(slots, initial_state, assign_slot)["winners"]).alias(
            "phase", "stream"
        )
    )
    return schedule_df.withColumn(
        "turn", row_number().over(Window.partitionBy("stream").orderBy("phase")) - 1
    )


def _split_into_blocks(offsets_df: DataFrame, block_chars: int) -> DataFrame:
    blocks = expr(
        f"sequence(before div {block_chars}, (before + size - 1) div {block_chars})"
    )
    block_start = col("block") * block_chars
    start = greatest("before", block_start)
    end = least(col("before") + col("size"), block_start + block_chars)
    return offsets_df.withColumn("block", explode(blocks)).withColumns(
        {
            "start": start - col("before"),
            "length": end - start,
            "offset": start - block_start,
        }
    )


def _with_slots(
    blocks_df: DataFrame, schedule_df: DataFrame, stream_weights: list[int]
) -> DataFrame:
    period = sum(stream_weights)
    block = col("block")
    weight = nullif(lit(stream_weights)[col("stream")], lit(0))
    return (
        blocks_df.withColumn("turn", block % weight)
        .join(broadcast(schedule_df), ["stream", "turn"])
        .withColumns(
            {
                "target_share": weight / period,
                "release": _release_time(block, weight, period),
                "deadline": _deadline(block, weight, period),
                "slot": call_function("div", block, weight) * period + col("phase"),
            }
        )
    )
