"""Skew-tolerant window functions over ordered groups.

A Spark window sorts and scans each group in a single task. :class:`OrderedGroups` first detects hot
groups that are too large for one task. If there are none it uses a plain window. Otherwise it
range-partitions the hot groups into slices, runs the window within each slice, and corrects the
result using one summary row per slice. Sampling only affects the split points, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    get,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartwheel.operators.steps import SlicedWindowFunction

SLICE_ROWS_SETTING = "spark.cartwheel.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

# These limits cap the data collected to the driver and broadcast, regardless of input size.
MAX_HOT_GROUPS = 4096
MAX_SPLIT_POINTS = 65_536

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 64
_SPLIT_POINTS_PER_SLICE = 8
_SEED = 1
_GROUP = "_group"
_PLACE = "_place"
_SLICE = "_slice"
_HASH = "_hash"
_CARRY = "_carry"
_COPY = "_copy"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """A window over ``rows``, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    The constructor eagerly samples ``rows`` to detect hot groups. If the keys come from a join, pass
    that join as ``add_keys`` so that only the sampled rows are joined.

    Scan output includes the ``slice_keys`` columns and is partitioned by them, so a second scan or
    a per-slice aggregation needs no further shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self._rows, self._add_keys = rows, add_keys
        self._group = xxhash64(*keys)
        self.hot_groups, rows_per_slice = self._find_hot_groups()
        self._cuts = self._draw_cuts(rows_per_slice) if self.hot_groups else []
        # Spark sorts fastest on the leading column, so lead with a hash that distinguishes the slices.
        self.slice_keys = [_HASH, *keys, _SLICE] if self._cuts else self.keys

    def scan(self, rows: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. Rows must be unique by the order columns within each group."""
        return self._scan(rows, window_funcs, drop_copies=False)

    def scan_distinct(
        self, rows: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Like :meth:`scan`, but drop exact duplicate rows first.

        The last order column must identify a row. The window's sort makes duplicates adjacent, so
        they are dropped there. A separate shuffle with map-side deduplication only pays off for
        heavily duplicated rows, which no split point can divide.
        """
        has_heavy_duplicates = any(
            point == next_point for point, next_point in pairwise(self._cuts)
        )
        rows = (
            rows.dropDuplicates([*self.keys, *self.order])
            if has_heavy_duplicates
            else rows
        )
        return self._scan(rows, window_funcs, drop_copies=not has_heavy_duplicates)

    def _scan(
        self,
        rows: DataFrame,
        window_funcs: dict[str, SlicedWindowFunction],
        drop_copies: bool,
    ) -> DataFrame:
        window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        if not self._cuts:
            rows = self._first_copies(rows, window) if drop_copies else rows
            return rows.withColumns(
                {name: func.within(window) for name, func in window_funcs.items()}
            )

        rows = rows if _SLICE in rows.columns else self._with_slices(rows)
        hot_rows = rows.filter(self._is_hot())
        if drop_copies and any(func.counts_rows for func in window_funcs.values()):
            hot_rows = self._first_copies(hot_rows, window)
        join_condition = [
            col(key).eqNullSafe(col(_CARRY)[key]) for key in self.slice_keys
        ]
        rows = rows.join(
            broadcast(self._carries(hot_rows, window_funcs)), join_condition, "left"
        )
        rows = self._first_copies(rows, window) if drop_copies else rows
        result_cols = {
            name: func.across(window, col(_CARRY)[name])
            for name, func in window_funcs.items()
        }
        return rows.withColumns(result_cols).drop(_CARRY)

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of split points at or before it, found by binary search.

        The split points are a literal in the query plan, so a retried task assigns the same slices.
        """
        rows = rows.withColumn(_PLACE, when(self._is_hot(), self._place()))
        sort_key = col(_PLACE)
        split_points = from_json(
            lit(json.dumps(self._cuts)),
            ArrayType(rows.schema[_PLACE].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )

        def advance_index(index: Column, stride: Column) -> Column:
            return when(
                get(split_points, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        strides = lit([2**bit for bit in reversed(range(len(self._cuts).bit_length()))])
        slice_index = when(
            sort_key.isNotNull(), aggregate(strides, lit(0), advance_index)
        ).otherwise(0)
        return (
            rows.withColumn(_SLICE, slice_index)
            .withColumn(_HASH, xxhash64(*self.keys, _SLICE))
            .drop(_PLACE)
        )

    def _first_copies(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        row_id = col(self.order[-1])
        is_duplicate = lag(row_id).over(window).eqNullSafe(row_id)
        return rows.withColumn(_COPY, is_duplicate).filter(~col(_COPY)).drop(_COPY)

    def _carries(
        self, hot_rows: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Return one row of carry values per hot-group slice, at most MAX_HOT_GROUPS + MAX_SPLIT_POINTS rows."""
        order = struct(*self.order)
        summaries = [
            func.summary(order).alias(name) for name, func in window_funcs.items()
        ]
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return (
            hot_rows.groupBy(*self.slice_keys)
            .agg(*summaries)
            .withColumns(
                {
                    name: func.carry(col(name), summary_window)
                    for name, func in window_funcs.items()
                }
            )
            .select(struct("*").alias(_CARRY))
        )

    def _find_hot_groups(self) -> tuple[list[int], float]:
        """Return the hashes of groups estimated to exceed one slice, and the target row count per slice."""
        spark = self._rows.sparkSession
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_slices = min(_SLICES_PER_TASK * num_tasks, MAX_HOT_GROUPS)
        min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        fraction = min(_SAMPLES_PER_SLICE / min_rows, 1.0)
        counts = (
            self._probe(fraction)
            .select(self._group.alias(_GROUP))
            .rollup(_GROUP)
            .count()
        )
        # The rollup's null group is the grand total, and at most ``num_slices`` groups can exceed their share of it.
        top_groups = (
            counts.filter(col("count") > min_rows * fraction)
            .orderBy(desc("count"), _GROUP)
            .take(num_slices + 1)
        )
        group_sizes = {group: count / fraction for group, count in top_groups}
        rows_per_slice = max(min_rows, group_sizes.pop(None, 0) / num_slices)
        return [
            group for group, size in group_sizes.items() if size > rows_per_slice
        ], rows_per_slice

    def _draw_cuts(self, rows_per_slice: float) -> list[dict]:
        """Sample sort keys from the hot groups and return them as split points, in ascending order."""
        sample = (
            self._probe(min(_SPLIT_POINTS_PER_SLICE / rows_per_slice, 1.0))
            .filter(self._is_hot())
            .limit(MAX_SPLIT_POINTS)
        )
        split_points = sort_array(collect_list(self._place()))
        return json.loads(
            sample.agg(to_json(split_points, _LOSSLESS_JSON_OPTIONS)).first()[0]
        )

    def _probe(self, fraction: float) -> DataFrame:
        return self._add_keys(self._rows.sample(fraction=fraction, seed=_SEED))

    def _is_hot(self) -> Column:
        return self._group.isin(self.hot_groups)

    def _place(self) -> Column:
        return struct(self._group.alias(_GROUP), *self.order)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function. Rows must be unique by ``keys`` and ``order``."""
    return (
        OrderedGroups(rows, keys, order).scan(rows, **window_funcs).drop(_SLICE, _HASH)
    )


def scan_distinct(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Drop exact duplicates, identified by the last ``order`` column, and add one column per window function."""
    return (
        OrderedGroups(rows, keys, order)
        .scan_distinct(rows, **window_funcs)
        .drop(_SLICE, _HASH)
    )
