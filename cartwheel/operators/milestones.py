"""Pivot an event log into one row per key with the first or last event of each type.

All milestones for a key are computed in one aggregation instead of one self-join each. A milestone's
aggregation state, its *mark*, is a struct of its sort columns followed by its output columns, so the
min or max preserves the selected event's values, including nulls. Marks are aggregated map-side, are
unaffected by duplicate rows, and can be merged again, such as from shipments to parcels or across batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    sort_array,
    struct,
)

from cartwheel.operators.ranking import top_k


@dataclass(frozen=True)
class Milestone:
    """The first or last event that matches the SQL predicate ``where``.

    ``outputs`` maps output columns to event columns. ``provided`` is an additional predicate on
    columns that are joined only after the marks are computed. It is applied when marks are merged.
    """

    aggregate: str
    where: str
    order: tuple[str, ...]
    outputs: Mapping[str, str]
    provided: str = "true"

    @property
    def mark(self) -> str:
        """The name of the column that holds the aggregation state."""
        return f"{next(iter(self.outputs))}_mark"

    def provided_that(self, condition: str) -> Milestone:
        """Return a copy that applies ``condition`` when marks are merged."""
        return replace(self, provided=condition)

    def among(self, condition: str) -> Milestone:
        """Return a copy restricted to events matching ``condition``. Events must already have all joined columns."""
        return replace(
            self,
            where=f"({self.where}) AND ({self.provided}) AND ({condition})",
            provided="true",
        )


def first(where: str, order: Sequence[str], /, **outputs: str) -> Milestone:
    """Define a milestone for the first matching event by ``order``. Nulls sort first."""
    return Milestone("min", where, tuple(order), outputs)


def last(where: str, order: Sequence[str], /, **outputs: str) -> Milestone:
    """Define a milestone for the last matching event by ``order``. Nulls sort first."""
    return Milestone("max", where, tuple(order), outputs)


def matches_any(milestones: Sequence[Milestone]) -> Column:
    """Return a predicate for events that match at least one milestone."""
    return expr(" OR ".join(f"({milestone.where})" for milestone in milestones))


def build_milestone_aggs(milestones: Sequence[Milestone]) -> list[Column]:
    """Build aggregate expressions that compute each milestone's mark from events."""

    def build_agg(milestone: Milestone) -> Column:
        fields = ", ".join(
            dict.fromkeys([*milestone.order, *milestone.outputs.values()])
        )
        return expr(
            f"{milestone.aggregate}(struct({fields})) FILTER (WHERE {milestone.where}) AS {milestone.mark}"
        )

    return [build_agg(milestone) for milestone in milestones]


def build_milestone_merge_aggs(milestones: Sequence[Milestone]) -> list[Column]:
    """Build aggregate expressions that merge marks computed from different events."""
    return [
        expr(f"{m.aggregate}({m.mark}) FILTER (WHERE {m.provided})").alias(m.mark)
        for m in milestones
    ]


def outputs(milestones: Sequence[Milestone]) -> list[Column]:
    """Extract the output columns from the mark structs."""
    return [
        col(f"{m.mark}.{field}").alias(name)
        for m in milestones
        for name, field in m.outputs.items()
    ]


def get_output_columns(milestones: Sequence[Milestone]) -> list[str]:
    """Return the output column names."""
    return [name for milestone in milestones for name in milestone.outputs]


def pivot_milestones(
    events: DataFrame, keys: Sequence[str], milestones: Sequence[Milestone]
) -> DataFrame:
    """Return one row for each key that reached at least one milestone."""
    aggregated = (
        events.filter(matches_any(milestones))
        .groupBy(*keys)
        .agg(*build_milestone_aggs(milestones))
    )
    return aggregated.select(*keys, *outputs(milestones))


def collect_first_n(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Collect the ``order`` columns of each key's first ``n`` distinct events into a sorted array, ``output_column``."""
    first_events = top_k(
        events.select(*keys, *order).distinct(), keys, order, n, "_nth"
    )
    return first_events.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order))).alias(output_column)
    )


def merge_first_n(column: str, n: int) -> Column:
    """Build an aggregate expression that merges a small number of arrays from :func:`collect_first_n`."""
    events = array_distinct(flatten(collect_list(column)))
    return F.slice(sort_array(events), 1, n).alias(column)
