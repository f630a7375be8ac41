"""Build a web archive capture index, ordered by URL key and timestamp, using an external merge sort.

Each task sorts its input into runs and splits them at broadcast range bounds. One task per key
range then merges its segment of every run with a loser tree. Range bounds use the full sort key,
so a URL with a very large number of captures is spread over several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
)
from pyspark.sql.types import ArrayType, StructType

from cartwheel.llm.arrays import to_list_array, lengths_to_offsets
from cartwheel.llm.frames import checkpoint, ship_library, shuffle_partitions

RANGE_ROWS = 200_000

# Limits the number of broadcast range bounds and the size of the sample used to select them.
MAX_RANGES = 1 << 17

_SAMPLES_PER_RANGE = 16
_SORT_KEY = ["url_key", "captured", "page_id", "archive", "offset"]

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """The form under which spellings of a URL meet and a site's hosts sort together: ``org,example)/a?x=1``.

    It is in lower case, without scheme, user, ``www.``, default port and fragment, and has the
    query arguments sorted. A null URL counts as empty.
    """
    prefix_pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    url_pattern = (
        prefix_pattern + r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
    )
    host, port, path, query = (
        regexp_extract(lower(coalesce(url, lit(""))), url_pattern, n)
        for n in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        substr(path, lit(2)),
        regexp_replace(sorted_query, "(?s)^(?=.)", "?"),
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per item per tree level."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_b] is None or (
            heads[run_a] is not None and heads[run_a] < heads[run_b]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_index(records_df: DataFrame, *, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Build the capture index from :func:`cartwheel.llm.warc.read_archives` records, dropping payloads.

    Adds ``url_key``, the 0-based global ``position`` and the 1-based ``capture_number`` within each
    URL key. Ties on URL key and timestamp are broken by page ID (nulls first), then by archive
    and offset.
    """
    spark = records_df.sparkSession
    ship_library(spark)
    keyed_df = records_df.select(
        *("archive", "offset", "length", "page_id", "url", "captured"),
        *("record_type", "refers_to", "payload_bytes", "payload_digest"),
        url_key(col("url")).alias("url_key"),
    )
    captures_df = checkpoint(keyed_df)
    range_bounds = spark.sparkContext.broadcast(
        _sample_range_bounds(captures_df, captures_df.count(), range_rows)
    )

    def sort_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _sort_keys(batch)
            order = sorted(range(len(keys)), key=keys.__getitem__)
            range_ids, sizes = np.unique(
                [bisect_right(range_bounds.value, keys[row]) for row in order],
                return_counts=True,
            )
            run = batch.take(pa.array(order, pa.int64())).to_struct_array()
            yield pa.record_batch(
                {
                    "range": range_ids.astype(np.int32),
                    "segment": to_list_array(run, lengths_to_offsets(sizes)),
                }
            )

    segment_schema = (
        StructType()
        .add("range", "integer")
        .add("segment", ArrayType(captures_df.schema))
    )
    segments_df = captures_df.mapInArrow(sort_and_partition, segment_schema)
    merged_schema = f"{captures_df.schema.toDDL()}, range int, position long, capture_number long, at_edge boolean"
    return _renumber_across_ranges(
        checkpoint(
            segments_df.groupBy("range").applyInArrow(_merge_range, merged_schema)
        )
    )


def _sort_keys(captures: pa.RecordBatch | pa.Table) -> list[tuple]:
    null_sentinel = np.iinfo(np.int64).min
    columns = (
        (
            captures[name]
            if name in ("url_key", "archive")
            else captures[name].cast(pa.int64()).fill_null(null_sentinel)
        )
        for name in _SORT_KEY
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sample_range_bounds(
    captures_df: DataFrame, num_rows: int, range_rows: int
) -> list[tuple]:
    """Select range partition bounds from a sample. They only affect load balancing, not the resulting index."""
    num_ranges = min(
        max(shuffle_partitions(captures_df.sparkSession), num_rows // range_rows),
        MAX_RANGES,
    )
    fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1), 1.0)
    sample = captures_df.select(_SORT_KEY).sample(fraction=fraction, seed=0).toArrow()
    return sorted(_sort_keys(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _merge_range(segments: pa.Table) -> pa.Table:
    captures = pa.Table.from_struct_array(pc.list_flatten(segments["segment"]))
    entries = [(*key, row) for row, key in enumerate(_sort_keys(captures))]
    offsets = lengths_to_offsets(pc.list_value_length(segments["segment"]).to_numpy())
    runs = [
        entries[start:stop]
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    merged = captures.take([entry[-1] for entry in merge_runs(runs)])

    url_ids = merged["url_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    positions = np.arange(len(merged))
    return (
        merged.append_column("range", pa.repeat(segments["range"][0], len(merged)))
        .append_column("position", pa.array(positions))
        .append_column(
            "capture_number",
            pa.array(positions - np.searchsorted(url_ids, url_ids) + 1),
        )
        .append_column("at_edge", pa.array((url_ids == 0) | (url_ids == url_ids[-1])))
    )


def _renumber_across_ranges(merged_df: DataFrame) -> DataFrame:
    """Convert per-range positions and capture numbers to global values.

    Only a range's first and last URL can span ranges, so the URL offsets need at most two rows per range.
    """

    def count_preceding_rows(
        df: DataFrame, output_col: str, *partition_cols: str
    ) -> DataFrame:
        offset = F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy("range")
        ) - col("count")
        return broadcast(
            df.groupBy("range", *partition_cols)
            .count()
            .select("range", *partition_cols, offset.alias(output_col))
        )

    return (
        merged_df.join(count_preceding_rows(merged_df, "earlier_rows"), "range")
        .join(
            count_preceding_rows(
                merged_df.filter("at_edge"), "earlier_captures", "url_key"
            ),
            ["range", "url_key"],
            "left",
        )
        .withColumn("position", col("position") + col("earlier_rows"))
        .withColumn(
            "capture_number",
            col("capture_number") + coalesce("earlier_captures", lit(0)),
        )
        .drop("range", "at_edge", "earlier_rows", "earlier_captures")
    )
