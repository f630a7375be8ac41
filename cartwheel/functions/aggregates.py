"""Sum and percentage helpers with explicit null and division-by-zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from cartwheel.functions.columns import as_column


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``condition``. Returns 0 instead of null if there are none."""
    return zeroifnull(
        F.sum(value if condition is None else when(condition, as_column(value)))
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places.

    Returns null if the denominator is 0. Integer division prevents exact ties from being rounded down.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return (
        call_function(
            "div", numerator * 20_000 + denominator, nullifzero(denominator * 2)
        )
        / 100
    )
