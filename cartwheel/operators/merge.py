"""Upsert by key: update matched rows and insert unmatched ones, without deleting any."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cartwheel.operators.joins import (
    lookup,
    split_by_possible_match,
    find_unmatched_rows,
)
from cartwheel.sources.store import Transaction

ACTION_COLUMN = "merge_action"
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

_COPIES_COLUMN = "_copies"
_COPIES_PER_BLOCK = 65_536


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result nondeterministic."""


def require_unique(df: DataFrame, key: str, within: Sequence[str] = ()) -> None:
    """Raise an error with sample keys if a non-null key is duplicated in any group of the ``within`` columns."""
    counts = df.filter(col(key).isNotNull()).groupBy(key, *within).count()
    if examples := counts.filter(col("count") > 1).take(5):
        raise DuplicateKeyError(
            f"{key} is not unique, for example: {[row[key] for row in examples]}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``target`` with ``source`` merged in and each row's outcome in ``ACTION_COLUMN``.

    The source must be unique by ``key``. Matched rows take every source column, including nulls, and
    keep their target-only columns. Source-only columns are null in unchanged rows. Null keys never
    match. ``update_if`` receives the source row as a struct and decides whether to apply the update.

    A left join and an anti join are used instead of a full outer join, which Spark cannot split
    when the target has a hot key.
    """
    target = target.drop(ACTION_COLUMN).unionByName(
        source.limit(0), allowMissingColumns=True
    )
    source_row = col("_source")
    should_update = (
        source_row.isNotNull()
        if update_if is None
        else source_row.isNotNull() & update_if(source_row)
    )
    joined = lookup(target, source.select(key, struct("*").alias("_source")), key)

    source_columns = set(source.columns)
    value_exprs = [
        (
            f"IF(_takes, _source.`{c}`, `{c}`) AS `{c}`"
            if c in source_columns
            else f"`{c}`"
        )
        for c in target.columns
    ]
    action_expr = f"IF(_takes, '{UPDATED}', '{KEPT}') AS {ACTION_COLUMN}"
    existing = joined.withColumn("_takes", should_update).selectExpr(
        *value_exprs, action_expr
    )
    inserted = find_unmatched_rows(source, target, key).withColumn(
        ACTION_COLUMN, lit(INSERTED)
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def merge_into(
    txn: Transaction,
    table_name: str,
    target: DataFrame,
    source: DataFrame,
    key: str,
    on_insert: Mapping[str, Column] | None = None,
) -> None:
    """Overwrite the table with the equivalent of :func:`upsert`, evaluating the source and writing each row only once.

    Source rows are written first and checked for duplicate keys. Unmatched target rows and the extra
    copies of duplicated target rows are then appended. ``on_insert`` supplies values for target-only
    columns in inserted rows.
    """
    target, source_columns = target.drop(ACTION_COLUMN), source.columns
    target_only_columns = [
        column for column in target.columns if column not in source_columns
    ]
    output_columns = list(dict.fromkeys([*target.columns, *source_columns]))
    target_counts = (
        target.filter(col(key).isNotNull())
        .groupBy(key, *target_only_columns)
        .agg(count("*").alias(_COPIES_COLUMN))
    )
    is_new = col(_COPIES_COLUMN).isNull()
    insert_defaults = {
        column: when(is_new, value).otherwise(col(column))
        for column, value in (on_insert or {}).items()
    }
    action_expr = when(is_new, INSERTED).otherwise(UPDATED)
    merged = source.join(target_counts, key, "left").withColumns(
        insert_defaults | {ACTION_COLUMN: action_expr}
    )
    txn.replace(
        table_name, merged.selectExpr(*output_columns, ACTION_COLUMN, _COPIES_COLUMN)
    )

    written = txn.read(table_name)
    require_unique(written, key, within=target_only_columns)
    duplicates = written.filter(col(_COPIES_COLUMN) > 1).withColumn(
        _COPIES_COLUMN, col(_COPIES_COLUMN) - 1
    )
    # Prefilter the target using only its keys to avoid shuffling wide rows that were overwritten.
    candidates, _ = split_by_possible_match(
        target,
        target.select(key).distinct().join(written.select(key), key, "left_anti"),
        key,
    )
    unchanged = lookup(candidates, written.select(key), key, "left_anti").withColumn(
        ACTION_COLUMN, lit(KEPT)
    )
    txn.append(
        table_name,
        replicate_rows(duplicates, _COPIES_COLUMN, spread=True).unionByName(
            unchanged, allowMissingColumns=True
        ),
    )


def replicate_rows(
    df: DataFrame, count_column: str, *, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count_column`` times. The count must be positive.

    Copies are generated in blocks, which are rebalanced across tasks if ``spread`` is set.
    """
    blocks = df.withColumn(
        "_made",
        explode(sequence(lit(0), col(count_column) - 1, lit(_COPIES_PER_BLOCK))),
    )
    blocks = blocks.hint("rebalance") if spread else blocks
    block_size = least(col(count_column) - col("_made"), lit(_COPIES_PER_BLOCK))
    return blocks.withColumn("_made", explode(sequence(lit(1), block_size))).drop(
        "_made", count_column
    )
