"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import cartwheel
from cartwheel.llm.arrays import text_slices
from cartwheel.sources.files import Files, join_path
from cartwheel.sources.workspace import materialize, allocate_work_dir, temporary_steps

MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    Without cleanup, shuffle files from every step of a job accumulate on the executors' disks.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    with temporary_steps(spark) as temp_dirs:
        result = checkpoint(compute())
        temp_dirs.pop()
    return result


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(cartwheel.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = join_path(allocate_work_dir(spark, "library"), "cartwheel-modules.zip")
    Files(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a text column."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[row_slice]).cast(arrow_type) for row_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter and lambda that references it.
    Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_running_total(
    rows: DataFrame, key: str, sort_hash: Column, size: Column, name: str
) -> DataFrame:
    """Add column ``name``, the sum of ``size`` over preceding rows with the same ``key``, ordered by ``sort_hash``.

    Each group is bucketed by the leading bits of the hash to spread a hot key across all tasks.
    The result does not depend on the number of buckets. ``rows`` is scanned twice.
    """
    num_bits = (8 * shuffle_partitions(rows.sparkSession)).bit_length()
    bucketed = rows.withColumns(
        {
            "_draw": sort_hash,
            "_size": size,
            "_slice": shiftright(sort_hash, 64 - num_bits),
        }
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    bucket_offsets = (
        bucketed.groupBy(key, "_slice")
        .agg(F.sum("_size").alias("_size"))
        .select(
            key,
            "_slice",
            (F.sum("_size").over(key_window) - col("_size")).alias("_carry"),
        )
    )
    row_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_draw", "_size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_carry") + F.sum("_size").over(row_window) - col("_size")
    return bucketed.join(bucket_offsets, [key, "_slice"]).select(
        *rows.columns, running_total.alias(name)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``ids``, using a null-safe semi join.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the text. Larger tables use a shuffle join.
    """
    join_keys = ids.select(col("doc_id").alias("wanted"))
    join_keys = (
        broadcast(join_keys)
        if ids.count() <= MAX_BROADCAST_IDS
        else join_keys.distinct()
    )
    return docs.join(
        join_keys, docs["doc_id"].eqNullSafe(join_keys["wanted"]), "left_semi"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of up to ``max_rows`` labelled documents.

    Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to 1. Ids shared
    by multiple documents are excluded because it is ambiguous which document the label refers to.
    """
    unique_ids = docs.groupBy("doc_id").count().where("count = 1")
    sampled_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(unique_ids, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
