"""Joins that tolerate skewed keys.

Only :func:`split_by_possible_match` forces a broadcast, and its size is bounded. Elsewhere, Spark
decides what to broadcast from its own size statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum rows in the bitmap that split_by_possible_match broadcasts. Each is a 64-bit word, one bit per hash value.
SIEVE_WORDS = 1 << 20

_ROUTE_COLUMN = "_route"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed or null, to a ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. An adjacent aggregation
    or join on the same key silently prevents that. Adding the key's hash to the join condition forces
    dedicated shuffles, so the partition can always be split. If the key is unique on both sides, use
    a plain join to reuse the existing partitioning.

    Null keys never match, so they are routed by input partition ID instead of all going to one task.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = left_route = f"hash({', '.join(join_keys)})"
    if how in ("left", "left_anti"):
        left_route = f"IF({' OR '.join(f'{key} IS NULL' for key in join_keys)}, spark_partition_id(), {key_hash})"
    routed = rows.selectExpr("*", f"{left_route} AS {_ROUTE_COLUMN}")
    return routed.join(
        table.selectExpr("*", f"{key_hash} AS {_ROUTE_COLUMN}"),
        [*join_keys, _ROUTE_COLUMN],
        how,
    ).drop(_ROUTE_COLUMN)


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Perform a left :func:`lookup`, salting the join key with a hash of ``salt_column``. Reads ``rows`` twice.

    AQE detects skew by compressed size, so it can miss a hot key when rows are very narrow.
    """
    num_salts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        _ROUTE_COLUMN, pmod(xxhash64(salt_column), lit(num_salts))
    )
    salted_table = salted_rows.select(key, _ROUTE_COLUMN).distinct().join(table, key)
    return salted_rows.join(salted_table, [key, _ROUTE_COLUMN], "left").drop(
        _ROUTE_COLUMN
    )


def find_unmatched_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` with no match in ``rows``. ``table`` must be unique by ``key``."""
    return table.join(rows.select(key).distinct(), key, "left_anti")


def with_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    parent_source: DataFrame | None = None,
) -> DataFrame:
    """Join each parent to its children, or to nulls if it has none.

    This is equivalent to a left join, but Spark cannot split skewed partitions on the right side of
    a left join, where the children are. Childless parents get a placeholder child instead, allowing
    an inner join. If ``parent_source``, the table the parents derive from, is given, childless keys
    are found there, so an expensive ``parents`` plan is evaluated only once.
    """
    placeholders = find_unmatched_rows(
        (parents if parent_source is None else parent_source).select(key), children, key
    )
    return lookup(
        children.unionByName(placeholders, allowMissingColumns=True),
        parents,
        key,
        "inner",
    )


def split_by_possible_match(
    rows: DataFrame, reference: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``reference`` and those whose key definitely does not.

    A broadcast single-hash Bloom filter avoids shuffling ``rows``. Its false positive rate grows with
    the size of ``reference``. Rows with the same key stay together. Matching is null-safe.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(SIEVE_WORDS))
    bit_mask = expr(f"shiftleft(1L, CAST(xxhash64(`{key}`) & 63 AS INT))")
    bitmap = reference.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def among(
    rows: DataFrame, reference: DataFrame, key: str, *, negate: bool = False
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join to ``reference`` on ``key``, or an anti join if ``negate``."""
    null_safe_key = struct(key).alias("_key")
    how = "left_anti" if negate else "left_semi"
    return lookup(
        rows.select("*", null_safe_key),
        reference.select(key).distinct().select(null_safe_key),
        "_key",
        how,
    ).drop("_key")
