"""Top-k rows, ranks and exact percentiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, struct, when

from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import scan
from cartwheel.operators.steps import group_sum, running_sum
from cartwheel.sources.workspace import materialize

_RANK = "_rank"


def top_k(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a small row-number limit before the shuffle, so no task shuffles more than
    ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_latest(
    rows: DataFrame, key: str, order: Sequence[str], *, keep_null_keys: bool = False
) -> DataFrame:
    """Return the latest row per ``key`` by ``order``, which must identify a row. Nulls rank lowest.

    Rows with a null key are deduplicated as one group, or all kept if ``keep_null_keys`` is set.
    """
    partition_keys: list[Column | str] = [key]
    if keep_null_keys:
        partition_keys.append(when(col(key).isNull(), struct(*order)))
    return top_k(
        rows, partition_keys, [desc(column) for column in order], 1, _RANK
    ).drop(_RANK)


def competition_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` per group by descending ``value_col``. A null key or value gives null."""
    rows = materialize(rows)
    ranks = _cumulative_counts(rows, keys, value_col).select(
        *keys, value_col, (col("size") - col("through") + 1).cast("int").alias(rank_col)
    )
    return lookup(rows, ranks, [*keys, value_col]).select(*rows.columns, rank_col)


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return each group's non-null count as ``count_col`` and a linearly interpolated percentile per fraction.

    Unlike Spark's built-in ``percentile``, this does not hold an entire group in one task's memory.
    """

    def get_value_at(index: Column) -> Column:
        return F.min(when(index < col("through"), col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        index = (col("size") - 1) * fraction
        low = get_value_at(floor(index))
        high = get_value_at(ceil(index))
        return low + (high - low) * F.max(index - floor(index))

    percentiles = [
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        _cumulative_counts(rows, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("size").alias(count_col), *percentiles)
    )


def _cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the cumulative count (``through``) and group total (``size``) per group and distinct non-null value."""
    histogram = materialize(
        rows.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return scan(
        histogram,
        keys,
        [value_col],
        through=running_sum("count"),
        size=group_sum("count"),
    )
