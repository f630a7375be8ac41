"""Partition tuning that keeps task size stable as the input grows, so that sorts do not spill to disk.

Spark splits work by compressed size and into a fixed number of shuffle partitions. Rows are many
times larger once decompressed, and each sort in a task holds its own copy of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Target number of input values (rows times columns) per shuffle partition.
VALUES_PER_PARTITION = 5_000_000

# Maximum compressed bytes per task when packing files and coalescing shuffle partitions.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}

_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def tasks_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily tune the partition settings to the size of ``inputs``. Results are unaffected.

    The settings are session-wide and restored on exit. Any that already give smaller partitions are kept.
    """
    spark = inputs[0].sparkSession
    row_widths = reduce(
        DataFrame.union,
        (df.select(lit(len(df.columns)).alias("width")) for df in inputs),
    )
    num_values = row_widths.agg(F.sum("width")).first()[0] or 0
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: min(max_bytes, parse_bytes(spark.conf.get(name)))
        for name, max_bytes in TASK_BYTES.items()
    }
    overrides[_PARTITIONS] = max(
        num_values // VALUES_PER_PARTITION + 1, int(spark.conf.get(_PARTITIONS))
    )
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
