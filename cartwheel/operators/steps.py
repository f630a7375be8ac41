"""Window functions that :mod:`cartwheel.operators.ordered` can compute on a group split into slices."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, max_by, min_by, when


class SlicedWindowFunction(Protocol):
    """A window function that can be computed slice by slice."""

    counts_rows: bool

    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function over a window that contains the whole group."""

    def summary(self, order: Column) -> Column:
        """Return the partial aggregate of one slice that the other slices need."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's partial aggregates."""

    def across(self, window: WindowSpec, carry: Column) -> Column:
        """Evaluate the function over one slice and merge in ``carry``, which is null for unsplit groups."""


@dataclass(frozen=True)
class _OffsetFunction:
    value: Column | str
    offset: int
    counts_rows: bool = False

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.offset).over(window)

    def summary(self, order: Column) -> Column:
        return (
            min_by(self.value, order) if self.offset > 0 else max_by(self.value, order)
        )

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary, self.offset).over(summary_window)

    def across(self, window: WindowSpec, carry: Column) -> Column:
        is_offset_in_slice = F.lead(lit(True), self.offset).over(window)
        return when(is_offset_in_slice, self.within(window)).otherwise(carry)


@dataclass(frozen=True)
class _RunningAggregate:
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    counts_rows: bool = False

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def across(self, window: WindowSpec, carry: Column) -> Column:
        return self.combine(self.within(window), carry)


@dataclass(frozen=True)
class _GroupAggregate:
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    counts_rows: bool = False

    def within(self, window: WindowSpec) -> Column:
        return self.carry(self.value, window)

    def summary(self, order: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        unbounded_window = summary_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self.aggregate(summary).over(unbounded_window)

    def across(self, window: WindowSpec, carry: Column) -> Column:
        return coalesce(carry, self.within(window))


def lead(column: Column | str) -> SlicedWindowFunction:
    """Return the value from the group's next row, or null for the last row."""
    return _OffsetFunction(column, 1)


def lag(column: Column | str) -> SlicedWindowFunction:
    """Return the value from the group's previous row, or null for the first row."""
    return _OffsetFunction(column, -1)


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the sum from the group's first row through the current row."""
    return _RunningAggregate(
        column,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
        counts_rows=True,
    )


def running_min(column: Column | str) -> SlicedWindowFunction:
    """Return the minimum from the group's first row through the current row."""
    return _RunningAggregate(column, F.min, least)


def running_max(column: Column | str) -> SlicedWindowFunction:
    """Return the maximum from the group's first row through the current row."""
    return _RunningAggregate(column, F.max, greatest)


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_min(column: Column | str) -> SlicedWindowFunction:
    """Return the minimum over the whole group."""
    return _GroupAggregate(column, F.min)


def group_max(column: Column | str) -> SlicedWindowFunction:
    """Return the maximum over the whole group."""
    return _GroupAggregate(column, F.max)


def group_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return _GroupAggregate(column, F.sum, counts_rows=True)
