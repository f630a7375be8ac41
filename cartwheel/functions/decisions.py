"""Ordered decision tables in which the first matching rule determines the result."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def matches(conditions: Mapping[str, object]) -> Column:
    """Build a predicate that is true when every named column meets its condition.

    Conditions are plain data so that tables can be serialised as JSON: a literal, ``None`` for null,
    a list of alternatives, or ``{"below": bound}`` for an exclusive upper bound.
    """
    predicates = [
        _build_predicate(col(name), condition) for name, condition in conditions.items()
    ]
    return reduce(operator.and_, predicates) if predicates else lit(True)


def _build_predicate(column: Column, condition: object) -> Column:
    match condition:
        case None:
            return column.isNull()
        case {"below": bound} if len(condition) == 1:
            return column < bound
        case [_, *_]:
            return reduce(
                operator.or_, (_build_predicate(column, option) for option in condition)
            )
        case str() | int() | float():
            return column == condition
    raise ValueError(f"not a condition of a decision table: {condition!r}")
