"""Pushdown predicates that let Parquet skip rows a join would discard, without changing the result.

They are effective because ids and codes increase over time, and tables are stored in roughly that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit, shiftright

# Caps the rows collected to the driver and the size of the predicate.
MAX_RANGES = 64


def build_min_max_filter(rows: DataFrame, key: str) -> Column:
    """Return a predicate that ``key`` lies between its minimum and maximum in ``rows``. Null keys do not match."""
    return col(key).between(*rows.agg(F.min(key), F.max(key)).first())


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Return a predicate whose ranges cover every ``key`` in ``rows``, including null, and skip the gaps between them.

    Keys are bucketed by prefix, with one range per bucket. The prefix is shortened until there are
    at most ``MAX_RANGES`` ranges, so one very old key does not force a scan of the full history.
    """
    is_string = dict(rows.dtypes)[key] == "string"
    suffix_length = 4
    while True:
        prefix = (
            left(key, length(key) - suffix_length)
            if is_string
            else shiftright(key, min(3 * suffix_length, 63))
        )
        ranges = rows.groupBy(prefix).agg(F.min(key), F.max(key)).take(MAX_RANGES + 1)
        if len(ranges) <= MAX_RANGES:
            break
        suffix_length += suffix_length // 4
    predicate = lit(False)
    for _, min_key, max_key in ranges:
        predicate |= (
            col(key).isNull() if min_key is None else col(key).between(min_key, max_key)
        )
    return predicate
