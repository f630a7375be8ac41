"""Bin-pack pieces into training sequences by pairing large pieces, then applying best-fit decreasing.

At most two pieces longer than a third of the capacity fit in one sequence, so those are paired by
greedy matching. The rest are placed, longest first, in the fullest sequence that has room for them.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
whose size depends only on the capacity. Spark ranks the pieces within each length and joins them to
the plan. The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartwheel.llm.frames import checkpoint, with_exclusive_running_total
from cartwheel.llm.tokens import SEQUENCE_TOKENS


class Placement(NamedTuple):
    """Assigns pieces of one length, starting at ``first_rank``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


class _Bins(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class PackingPlan:
    """The ``placements`` for a length histogram and the number of ``sequences`` they use.

    Each length adds at most three runs of sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded regardless of the counts.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.sequences = 0
        self._histogram = histogram
        self._left = Counter(histogram)
        self._open: list[_Bins] = []
        lengths = sorted(length for length, count in histogram.items() if count)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in reversed(lengths):
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest other large piece that fits with it."""
        while large_lengths:
            length = large_lengths[-1]
            num_candidates = (
                len(large_lengths) if self._left[length] > 1 else len(large_lengths) - 1
            )
            num_fitting = bisect_right(
                large_lengths, self.capacity - length, hi=num_candidates
            )
            paired_length = large_lengths[num_fitting - 1] if num_fitting else None
            if paired_length is None:
                bins = self._put(self._new_bins(self._left[length]), length, 1)
            elif paired_length == length:
                bins = self._put(self._new_bins(self._left[length] // 2), length, 2)
            else:
                bins = self._new_bins(
                    min(self._left[length], self._left[paired_length])
                )
                bins = self._put(self._put(bins, length, 1), paired_length, 1)
            insort(self._open, bins)
            for used_length in {length, paired_length} - {None}:
                if not self._left[used_length]:
                    del large_lengths[bisect_left(large_lengths, used_length)]

    def _best_fit(self, length: int) -> None:
        """Place the remaining pieces of ``length`` in bulk, since a best-fit bin stays the best until no more fit."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._open, (length,))
            if best_fit_idx < len(self._open):
                gap, first_sequence, num_bins = self._open.pop(best_fit_idx)
            else:
                gap, first_sequence, num_bins = self._new_bins(
                    -(-remaining // (self.capacity // length))
                )
            pieces_per_bin = min(gap // length, remaining)
            num_filled = min(num_bins, remaining // pieces_per_bin)
            insort(
                self._open,
                self._put(
                    _Bins(gap, first_sequence, num_filled), length, pieces_per_bin
                ),
            )
            if num_filled < num_bins:
                insort(
                    self._open,
                    _Bins(gap, first_sequence + num_filled, num_bins - num_filled),
                )

    def _new_bins(self, num_bins: int) -> _Bins:
        self.sequences += num_bins
        return _Bins(self.capacity, self.sequences - num_bins, num_bins)

    def _put(self, bins: _Bins, length: int, pieces_per_bin: int) -> _Bins:
        rank = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                bins.first,
                bins.size,
                pieces_per_bin,
                self.capacity - bins.gap,
            )
        )
        self._left[length] -= bins.size * pieces_per_bin
        return bins._replace(gap=bins.gap - pieces_per_bin * length)


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (0-based) and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Each sequence is filled from offset 0 without gaps. Every row gets a distinct position, even if
    its id is null or duplicated; pieces of equal length are assigned in a deterministic pseudo-random order.
    Existing ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Rows whose
    length is null or outside 1 to ``capacity`` cannot be packed and get nulls in both columns.
    """
    checkpointed_df = checkpoint(pieces.drop("sequence_id", "offset"))
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .alias("length")
    )
    keyed_df = checkpointed_df.select(
        struct("*").alias("row"), length, xxhash64("doc_id", "piece").alias("draw")
    )
    plan = PackingPlan(
        dict(keyed_df.filter("length > 0").groupBy("length").count().collect()),
        capacity,
    )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    table = pa.Table.from_pylist(
        [placement._asdict() for placement in plan.placements], schema
    )
    placements_df = pieces.sparkSession.createDataFrame(table).withColumnRenamed(
        "length", "planned_length"
    )

    index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("planned_length"))
        & (index >= 0)
        & (index < col("sequences") * col("each"))
    )
    return (
        with_exclusive_running_total(keyed_df, "length", col("draw"), lit(1), "rank")
        .join(broadcast(placements_df), join_condition, "left")
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", index, col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + index % col("each") * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    The size of each group is bounded by the sequence capacity.
    """
    pieces = col("pieces")
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )
