"""Tests for skew-resistant joins, rankings, milestones and upserts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cartwheel.operators import milestones
from cartwheel.operators.joins import among, lookup, salted_lookup, with_children
from cartwheel.operators.merge import (
    DuplicateKeyError,
    merge_into,
    replicate_rows,
    require_unique,
    upsert,
)
from cartwheel.operators.ranking import competition_rank, exact_percentiles, keep_latest
from cartwheel.sources.store import Store
from tests.support import assert_rows_equal, create_df, physical_plan


@pytest.fixture
def splitting_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, unique_df: lookup(skewed_df, unique_df, "key"),
        lambda skewed_df, unique_df: with_children(unique_df, skewed_df, "key"),
        lambda skewed_df, unique_df: upsert(skewed_df, unique_df, "key"),
    ],
    ids=["lookup", "with_children", "upsert"],
)
def test_aqe_skew_join_applies_between_aggregations_on_join_key(splitting_spark, join):
    skewed_df = splitting_spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    unique_df = (
        splitting_spark.range(40_000).groupBy((col("id") % 20_000).alias("key")).count()
    )
    result_df = (
        join(skewed_df, unique_df).groupBy("key").agg(F.max("payload"), F.max("count"))
    )
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)


def test_with_children_is_a_left_join(spark):
    parents_df = create_df(
        spark, "key long, name string", [(1, "two children"), (2, "none")]
    )
    children_df = create_df(
        spark, "key long, child long", [(1, 10), (1, 11), (3, 12), (None, 13)]
    )
    expected = [(1, 10, "two children"), (1, 11, "two children"), (2, None, "none")]
    assert_rows_equal(with_children(parents_df, children_df, "key"), expected)


def test_among_is_a_null_safe_semi_join(spark):
    df = create_df(spark, "key long, n long", [(1, 1), (9, 2), (None, 3)])
    assert_rows_equal(
        among(df, create_df(spark, "key long", [(1,), (1,), (None,)]), "key"),
        [(1, 1), (None, 3)],
    )


def test_lookup_distributes_null_keys_across_partitions(splitting_spark):
    splitting_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = splitting_spark.range(0, 6400, 1, 64).selectExpr("IF(id = 1, id, NULL) AS key")
    joined_df = lookup(
        df, splitting_spark.range(5).selectExpr("id AS key", "id"), "key"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) <= 1600


def test_salted_lookup_splits_hot_key_without_aqe(splitting_spark):
    splitting_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = splitting_spark.range(0, 6400, 1, 1).selectExpr(
        "IF(id < 3, NULLIF(id, 0), 7) AS key", "id"
    )
    joined_df = salted_lookup(
        df,
        create_df(splitting_spark, "key long, name string", [(1, "one"), (7, "hot")]),
        "key",
        "id",
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id())
            .agg(count("name"))
            .collect()
        )
        <= 1600
    )
    assert_rows_equal(
        joined_df.groupBy("name").count(), [("hot", 6397), ("one", 1), (None, 2)]
    )


def test_keep_latest_ranks_nulls_lowest_and_limits_before_shuffle(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, 1, 3), (None, 2, 4)]
    df = create_df(spark, "key string, time long, id long", rows)
    assert_rows_equal(
        keep_latest(df, "key", ["time", "id"]), [("a", 1, 2), (None, 2, 4)]
    )
    with_null_keys_df = keep_latest(df, "key", ["time", "id"], keep_null_keys=True)
    assert_rows_equal(with_null_keys_df, rows[2:])
    assert "row_number(), 1, Partial" in physical_plan(with_null_keys_df)


def test_competition_rank_and_percentiles_match_brute_force(strained_spark):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.randrange(400)) for _ in range(900)],
        "ties": [2.0] * 50,
        "single": [1.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_df(strained_spark, "key string, value double", [*rows, ("hot", None)])

    expected_ranks = [
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in rows
    ]
    assert_rows_equal(
        competition_rank(df, ["key"], "value", "rank"),
        [*expected_ranks, ("hot", None, None)],
    )

    fractions = {"least": 0.0, "median": 0.5, "tail": 0.987, "greatest": 1.0}
    expected = [
        (key, len(v), *np.quantile(v, list(fractions.values())).tolist())
        for key, v in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", fractions, "count"), expected
    )


def test_milestone_values_come_from_single_event(spark):
    rows = [
        ("a", 1, None, "x", "undated"),
        ("a", 2, 5, "x", "early"),
        ("a", 3, 5, "x", None),
        ("b", 4, 1, "y", ""),
    ]
    events_df = create_df(
        spark, "key string, id long, time long, kind string, note string", rows + rows
    )
    specs = [
        milestones.first(
            "kind = 'x'", ["time", "id"], first_note="note", first_time="time"
        ),
        milestones.last("kind = 'x'", ["time", "id"], last_note="note", last_id="id"),
    ]
    assert_rows_equal(
        milestones.pivot_milestones(events_df, ["key"], specs),
        [("a", "undated", None, None, 3)],
    )

    per_event_df = events_df.groupBy("key", "id").agg(
        *milestones.build_milestone_aggs(specs)
    )
    merged_df = (
        per_event_df.groupBy("key")
        .agg(*milestones.build_milestone_merge_aggs(specs))
        .select("key", *milestones.outputs(specs))
    )
    assert_rows_equal(
        merged_df, [("a", "undated", None, None, 3), ("b", None, None, None, None)]
    )


def merged_into_a_store(target, source, key):
    draft = Store(source.sparkSession).draft()
    merge_into(draft, "merged", target, source, key)
    return draft.read("merged")


@pytest.mark.parametrize("merge", [upsert, merged_into_a_store])
def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(spark, merge):
    target_rows = [
        ("a", 1, "own"),
        ("a", 7, "own"),
        ("a", 2, "own too"),
        ("b", 3, "stays"),
        (None, 4, "no key"),
    ]
    source_rows = [("a", None, True), ("c", 5, True), (None, 6, True)]
    merged_df = merge(
        create_df(spark, "key string, value long, own string", target_rows),
        create_df(spark, "key string, value long, added boolean", source_rows),
        "key",
    )
    assert merged_df.columns == ["key", "value", "own", "added", "merge_action"]
    expected = [
        ("a", None, "own", True, "updated"),
        ("a", None, "own", True, "updated"),
        ("a", None, "own too", True, "updated"),
        ("b", 3, "stays", None, "kept"),
        (None, 4, "no key", None, "kept"),
        ("c", 5, None, True, "inserted"),
        (None, 6, None, True, "inserted"),
    ]
    assert_rows_equal(merged_df, expected)


def test_rejects_duplicate_source_keys(spark):
    require_unique(create_df(spark, "key string", [("a",), (None,), (None,)]), "key")
    with pytest.raises(DuplicateKeyError, match="twice"):
        require_unique(
            create_df(spark, "key string", [("once",), ("twice",), ("twice",)]), "key"
        )
    with pytest.raises(DuplicateKeyError, match="twice"):
        merged_into_a_store(
            create_df(spark, "key string", []),
            create_df(spark, "key string", [("twice",)] * 2),
            "key",
        )


def test_replicate_rows_handles_counts_above_block_size(spark):
    counts = [("once", 1), ("block", 65_536), ("flood", 200_000)]
    assert_rows_equal(
        replicate_rows(create_df(spark, "key string, n long", counts), "n")
        .groupBy("key")
        .count(),
        counts,
    )
