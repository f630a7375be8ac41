"""Approximate nearest-neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Iterative quantisation (ITQ) learns a rotation that minimises the error of encoding a vector as 64 sign bits.
Codes are split into substrings with one hash table each. Two codes within a Hamming radius must be close
in at least one substring, so probing around the query's substrings finds every such code. Those
candidates are re-ranked by exact cosine similarity.

Vectors are hash-partitioned by id into shards of bounded size, which also avoids skew from duplicate vectors.
Each task indexes one shard and searches it for one block of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    mode,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from cartwheel.llm.arrays import lengths_to_offsets, flatten_list_array, concat_ranges
from cartwheel.llm.frames import ship_library
from cartwheel.operators.ranking import top_k
from cartwheel.sources.workspace import materialize

CODE_BITS = 64
SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 32_768

# Maximum sample sizes for training the rotation and calibrating the radius.
TRAINING_ROWS = 8192
CALIBRATION_QUERIES = 128

# Cap on rows * dimension for a shard, block or training sample, so higher dimensions mean fewer rows.
_MAX_NUMBERS = 1 << 23
_ROTATION_STEPS = 30
_WIDENING_BITS = 8

_CandidateSelector = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


class BinaryCoder(NamedTuple):
    """Encodes a vector as its sign bits after normalizing, centring and rotating it."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 0) -> BinaryCoder:
        """Fit by ITQ, alternating between computing sign codes and solving for the rotation that best fits them."""
        unit_vectors = _normalize(vectors)
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ components
        target = np.random.default_rng(seed).normal(
            size=(components.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        return cls(centre, components @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one unsigned 64-bit code per row."""
        signs = (_normalize(vectors) - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Finds all codes within Hamming distance ``radius`` of a query, using one hash table per substring."""

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes = codes
        self._radius = radius
        self._tables = []
        # Size the substrings so that each table has about one bucket per code.
        num_tables = -(-CODE_BITS // int(np.clip(len(codes).bit_length(), 4, 16)))
        # Pigeonhole principle: a code outside every substring's radius is also outside the full radius.
        sub_radius, remainder = divmod(radius, num_tables)
        for i, bits in enumerate(np.array_split(np.arange(CODE_BITS), num_tables)):
            shift, num_buckets = int(bits[0]), 1 << len(bits)
            keys = ((codes >> np.uint64(shift)) & np.uint64(num_buckets - 1)).astype(
                np.int64
            )
            sizes = np.bincount(keys, minlength=num_buckets)
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(num_buckets)).astype(int)
                <= sub_radius - (i > remainder)
            )
            self._tables.append(
                (shift, flip_masks, lengths_to_offsets(sizes), sizes, np.argsort(keys))
            )

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the sorted row indices of all codes within the radius of ``code``."""
        hits = []
        for shift, flip_masks, starts, sizes, rows in self._tables:
            probes = flip_masks ^ ((int(code) >> shift) & (len(sizes) - 1))
            candidates = rows[concat_ranges(starts[probes], sizes[probes])]
            hits.append(
                candidates[
                    np.bitwise_count(self._codes[candidates] ^ code) <= self._radius
                ]
            )
        rows = np.sort(np.concatenate(hits))
        return rows[np.diff(rows, prepend=-1) > 0]


class VectorIndex:
    """A nearest-neighbour index over a materialized copy of ``vec_id`` and ``embedding``.

    Vectors are excluded if they are null, all zero, contain a null or non-finite value, have a null
    id, or differ from the most common dimension. Rows with duplicate ids are deduplicated.
    Other columns are ignored.

    ``radius`` is the smallest Hamming radius that achieves ``target_recall`` on the true ``k`` nearest
    neighbours of ``CALIBRATION_QUERIES`` vectors, found by brute force over all rows.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        *,
        k: int = 5,
        target_recall: float = 0.98,
        shard_rows: int = SHARD_ROWS,
    ) -> None:
        ship_library(embeddings.sparkSession)
        valid_df = materialize(_filter_valid_embeddings(embeddings))
        dimension = (
            valid_df.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
        )
        self._fits = size("embedding") == dimension
        self.vectors = valid_df.filter(self._fits)
        self.k, self._target_recall, self._rows = k, target_recall, self.vectors.count()
        max_rows = max(_MAX_NUMBERS // dimension, 1)
        self._shard_rows = min(shard_rows, max_rows)
        self._block_rows = min(QUERY_BLOCK_ROWS, max_rows)
        sample = _sample_vectors(
            self.vectors, min(TRAINING_ROWS, max_rows), seed=0
        ).toArrow()
        self.coder = BinaryCoder.fit(
            _unpack_vectors(sample)[1] if len(sample) else np.ones((1, 1))
        )
        self.radius = self._calibrate(self.vectors, skip_own=True)

    def search(self, is_query: Column) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each vector matching ``is_query``, excluding itself.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact cosine ``score``; ties are broken
        by ascending id. A query with too few candidates is retried with a larger radius,
        so it returns fewer than ``k`` rows only if there are no more vectors.
        """
        return self._search(self.vectors.filter(is_query), self.radius, skip_own=True)

    def search_for(self, queries: DataFrame) -> DataFrame:
        """Like :meth:`search`, but for the ``vec_id`` and ``embedding`` of another table, such as a benchmark.

        Query ids are independent of index ids, so a query may match a vector with the same id. Queries
        that fail the index's validation return no rows. External queries may be farther from the indexed
        vectors than those are from each other, so their radius is calibrated separately.
        """
        queries = materialize(_filter_valid_embeddings(queries).filter(self._fits))
        return self._search(
            queries, self._calibrate(queries, skip_own=False), skip_own=False
        )

    def search_exactly(self, is_query: Column) -> DataFrame:
        """Like :meth:`search`, but by brute-force comparison of each query with every vector."""
        return self._nearest(self.vectors.filter(is_query), _select_all_rows).drop(
            "distance"
        )

    def _search(self, queries: DataFrame, radius: int, skip_own: bool) -> DataFrame:
        results = []
        while True:
            neighbours_df = materialize(
                self._nearest(queries, _make_index_selector(radius), skip_own)
            )
            completed_df = neighbours_df.filter(col("rank") == self.k).select(
                "query_id"
            )
            queries = materialize(
                queries.join(completed_df.toDF("vec_id"), "vec_id", "left_anti")
            )
            if radius >= CODE_BITS or queries.isEmpty():
                break
            results.append(neighbours_df.join(completed_df, "query_id", "left_semi"))
            radius = min(radius + _WIDENING_BITS * len(results), CODE_BITS)
        for result_df in results:
            neighbours_df = neighbours_df.unionByName(result_df)
        return neighbours_df.drop("distance")

    def _calibrate(self, queries: DataFrame, skip_own: bool) -> int:
        if self._rows <= self.k + 1:
            return CODE_BITS
        sample_df = materialize(_sample_vectors(queries, CALIBRATION_QUERIES, seed=1))
        distances = [
            row.distance
            for row in self._nearest(sample_df, _select_all_rows, skip_own).collect()
        ]
        return int(
            np.quantile(distances or [CODE_BITS], self._target_recall, method="higher")
        )

    def _nearest(
        self, queries: DataFrame, selector: _CandidateSelector, skip_own: bool = True
    ) -> DataFrame:
        coder, k = self.coder, self.k
        num_shards = self._rows // self._shard_rows + 1
        num_blocks = queries.count() // self._block_rows + 1

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
            return df.withColumns(
                {
                    partition_col: partition_id,
                    replica_col: explode(sequence(lit(0), lit(num_replicas - 1))),
                }
            )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _top_k_in_shard(shard, query_block, selector, coder, k, skip_own)

        # Spark prunes the wrong columns when both sides of a cogroup derive from one table, unless they are re-aliased.
        queries = queries.select(inline(array(struct("*"))))
        candidates_df = (
            partition_and_replicate(
                self.vectors, "shard", num_shards, "block", num_blocks
            )
            .groupBy("shard", "block")
            .cogroup(
                partition_and_replicate(
                    queries, "block", num_blocks, "shard", num_shards
                ).groupBy("shard", "block")
            )
            .applyInArrow(
                search_shard, "query_id long, vec_id long, score double, distance long"
            )
        )
        ranked_df = top_k(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score", "distance")


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    hits_df = exact_df.join(
        retrieved_df.select("query_id", "vec_id", lit(1.0).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, adding a ``digest`` to break ties between duplicate ids."""
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumn("digest", xxhash64("embedding"))


def _sample_vectors(vectors: DataFrame, rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id", lit(seed)), "digest").limit(rows)


def _unpack_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, each scaled by a power of two so squares cannot overflow."""
    rows = rows.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    vectors = (
        flatten_list_array(rows["embedding"])[0]
        .reshape(len(rows), -1)[first_indices]
        .astype(np.float64)
    )
    return ids, np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _make_index_selector(radius: int) -> _CandidateSelector:
    def select_candidates(
        codes: np.ndarray, query_codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        return map(MultiIndex(codes, radius).within_radius, query_codes)

    return select_candidates


def _select_all_rows(
    codes: np.ndarray, query_codes: np.ndarray
) -> Iterator[np.ndarray]:
    return (np.arange(len(codes)) for _ in query_codes)


def _top_k_in_shard(
    shard: pa.Table,
    query_block: pa.Table,
    selector: _CandidateSelector,
    coder: BinaryCoder,
    k: int,
    skip_own: bool,
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "distance": pa.int64(),
        }
    )
    if not len(shard) or not len(query_block):
        return schema.empty_table()
    (ids, vectors), (query_ids, queries) = _unpack_vectors(shard), _unpack_vectors(
        query_block
    )
    codes = coder.encode(vectors)
    query_codes = coder.encode(queries)
    norms = _norms(vectors)
    query_norms = _norms(queries)
    results = []
    for query_idx, rows in enumerate(selector(codes, query_codes)):
        rows = rows[ids[rows] != query_ids[query_idx]] if skip_own else rows
        # Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
        scores = (vectors[rows] * queries[query_idx]).sum(axis=1) / (
            norms[rows] * query_norms[query_idx]
        )
        top_idx = np.argsort(-scores, kind="stable")[:k]
        distances = np.bitwise_count(codes[rows[top_idx]] ^ query_codes[query_idx])
        results.append(
            (
                np.full(len(top_idx), query_ids[query_idx]),
                ids[rows[top_idx]],
                scores[top_idx],
                distances,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)], schema=schema
    )
