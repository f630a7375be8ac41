"""Test multi-index hashing against a linear scan and measure its recall against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartwheel.llm import neighbours
from cartwheel.llm.jobs import nearest_neighbours
from cartwheel.llm.neighbours import BinaryCoder, MultiIndex, VectorIndex, recall
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

DDL = "vec_id long, embedding array<float>"


def nearest_by_brute_force(rows, is_query, k=5):
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    for query_id in filter(is_query, unit_vectors):
        candidates = sorted(
            (-float(unit_vectors[query_id] @ v), n)
            for n, v in unit_vectors.items()
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(candidates[:k], 1)
        )


@pytest.mark.parametrize("size", [1, 50, 3000, 70_000])
@pytest.mark.parametrize("radius", [0, 3, 17, 26, 64])
def test_probing_finds_all_codes_within_hamming_radius(size, radius):
    rng = np.random.default_rng(size)
    query = rng.integers(2**64, dtype=np.uint64)
    codes = (
        query
        ^ np.packbits(rng.random((size, 64)) < rng.random((size, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    expected = np.flatnonzero(np.bitwise_count(codes ^ query) <= radius)
    assert np.array_equal(MultiIndex(codes, radius).within_radius(query), expected)


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 80)) * np.geomspace(1, 0.02, 80)
    coder = BinaryCoder.fit(vectors)
    rotated = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - coder.centre
    ) @ coder.rotation
    assert np.allclose(coder.rotation.T @ coder.rotation, np.eye(64))
    assert (
        np.abs(rotated).mean()
        > 1.03 * np.abs(rotated @ np.linalg.qr(rng.normal(size=(64, 64)))[0]).mean()
    )


def test_search_handles_clusters_duplicates_and_outlier_across_shards_and_blocks(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    clustered = (
        np.repeat(rng.normal(size=(40, 32)), 20, axis=0)
        + rng.normal(size=(800, 32)) * 0.15
    )
    rows = list(
        enumerate(
            np.vstack([rng.normal(size=32), clustered, np.ones((400, 32))]).tolist()
        )
    )
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 25)
    index = VectorIndex(create_df(spark, DDL, rows).repartition(3), shard_rows=300)
    is_query = col("vec_id") % 20 == 0
    approx = index.search(is_query)
    exact = index.search_exactly(is_query)
    assert_rows_equal(
        exact, nearest_by_brute_force(rows, lambda vec_id: vec_id % 20 == 0)
    )
    assert (
        index.radius < 16
        and recall(approx, exact) >= 0.95
        and approx.count() == exact.count()
    )
    assert collect_sorted_rows(
        approx.filter("query_id = 1000").select("rank", "vec_id")
    ) == list(enumerate(range(801, 806), 1))


def test_search_excludes_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e38, 3e38]),
        (2, [-1e-40, 0.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    actual = VectorIndex(with_conflicting_columns(create_df(spark, DDL, rows))).search(
        lit(True)
    )
    assert_rows_equal(actual, nearest_by_brute_force(valid_rows, lambda vec_id: True))


def test_external_queries_can_match_vectors_with_same_id(spark):
    index = VectorIndex(
        create_df(
            spark,
            DDL,
            [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0]), (4, [0.0, 5.0])],
        ),
        k=2,
    )
    queries = [
        (1, [2.0, 0.0]),
        (9, [0.0, -1.0]),
        (9, [0.0, -1.0]),
        (4, [0.0, 1.0]),
        (5, None),
        (6, [1.0, 0.0, 0.0]),
    ]
    actual = index.search_for(with_conflicting_columns(create_df(spark, DDL, queries)))
    expected = [
        (1, 1, 1, 1.0),
        (1, 2, 2, 0.6),
        (9, 1, 1, 0.0),
        (9, 2, 2, -0.8),
        (4, 1, 3, 1.0),
        (4, 2, 4, 1.0),
    ]
    assert_rows_equal(actual, expected)


def test_empty_input_returns_no_neighbours(spark):
    assert_rows_equal(VectorIndex(create_df(spark, DDL, [])).search(lit(True)), [])


def test_job_meets_recall_target_with_exact_scores(spark, data_root):
    rows = (
        spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
        .select("vec_id", "embedding")
        .collect()
    )
    exact = {
        (q, n): score
        for q, _, n, score in nearest_by_brute_force(
            rows, lambda vec_id: vec_id % 50 == 0
        )
    }
    approx = {
        (q, n): score
        for q, _, n, score in nearest_neighbours(
            spark, str(data_root / "sf0.1")
        ).collect()
    }
    assert len(approx) == len(exact) and len(
        approx.keys() & exact.keys()
    ) >= 0.95 * len(exact)
    assert all(
        approx[pair] == pytest.approx(exact[pair], abs=1e-12)
        for pair in approx.keys() & exact.keys()
    )
