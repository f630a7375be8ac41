"""Check that sliced windows match a sequential scan and distribute hot groups across partitions."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cartwheel.operators import ordered, steps
from cartwheel.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from tests.support import assert_rows_equal, create_df, sort_rows, physical_plan

SCHEMA = "key string, time long, id long, value long"
ORDER_COLUMNS = ["time", "id"]


def build_all_steps():
    return {
        "following": steps.lead("value"),
        "preceding": steps.lag("value"),
        "position": steps.position(),
        "running_sum": steps.running_sum("value"),
        "running_min": steps.running_min("value"),
        "running_max": steps.running_max("value"),
        "group_min": steps.group_min("value"),
        "group_max": steps.group_max("value"),
        "group_sum": steps.group_sum("value"),
    }


def compute_expected_rows(rows):
    groups = defaultdict(list)
    for row in sorted(
        set(rows), key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        groups[row[0]].append(row)

    def compute_aggregates(values):
        non_null = [value for value in values if value is not None]
        return (
            (sum(non_null), min(non_null), max(non_null))
            if non_null
            else (None, None, None)
        )

    for group in groups.values():
        values = [row[3] for row in group]
        group_sum, group_min, group_max = compute_aggregates(values)
        padded = [None, *values, None]
        for i, row in enumerate(group):
            yield (
                *row,
                padded[i + 2],
                padded[i],
                i + 1,
                *compute_aggregates(values[: i + 1]),
                group_min,
                group_max,
                group_sum,
            )


def generate_skewed_rows(num_rows=3000):
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(300)}"]),
            rng.choice([None, 5, rng.randrange(100)]),
            row_id,
            rng.choice([None, rng.randrange(-row_id - 1, row_id + 1)]),
        )
        for row_id in range(num_rows)
    ]


def create_session_with_slice_rows(spark, slice_rows):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("slice_rows", "hot_groups"), [(1_000_000, 0), (200, 2), (1, 2)]
)
def test_window_steps_match_brute_force(spark, slice_rows, hot_groups):
    rows = generate_skewed_rows()
    df = create_df(create_session_with_slice_rows(spark, slice_rows), SCHEMA, rows)
    groups = OrderedGroups(df, ["key"], ORDER_COLUMNS)
    assert len(groups.hot_groups) == hot_groups
    assert_rows_equal(
        groups.scan(df, **build_all_steps()).select(*df.columns, *build_all_steps()),
        compute_expected_rows(rows),
    )


@pytest.mark.parametrize("slice_rows", [1_000_000, 200])
@pytest.mark.parametrize("flood", [0, 1500])
def test_scan_distinct_removes_duplicates(spark, slice_rows, flood):
    rows = generate_skewed_rows()
    rows += rows[::7] + [rows[3]] * flood
    df = create_df(create_session_with_slice_rows(spark, slice_rows), SCHEMA, rows)
    assert_rows_equal(
        ordered.scan_distinct(df, ["key"], ORDER_COLUMNS, **build_all_steps()),
        compute_expected_rows(rows),
    )


def test_hot_group_with_equal_timestamps_is_split_across_partitions(spark):
    session = create_session_with_slice_rows(spark, 500)
    df = session.range(60_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "0 AS time", "id"
    )
    result_df = ordered.scan(df, ["key"], ORDER_COLUMNS, number=steps.position())
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("number").alias("rows"), F.max("number"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 60_000 / 4
    assert max(stats[-1] for stats in partition_stats) == 30_000


def test_slicing_is_deterministic_after_shuffle_output_loss(spark):
    rows = generate_skewed_rows()
    df = create_df(
        create_session_with_slice_rows(spark, 200), SCHEMA, rows
    ).repartition(5)
    result_iter = ordered.scan(
        df, ["key"], ORDER_COLUMNS, **build_all_steps()
    ).toLocalIterator()
    rows_before_loss = list(islice(result_iter, len(rows) // 3))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows(map(tuple, [*rows_before_loss, *result_iter])) == sort_rows(
        compute_expected_rows(rows)
    )


def test_heavily_duplicated_rows_are_deduplicated_before_window(spark):
    df = (
        create_session_with_slice_rows(spark, 500)
        .range(30_000)
        .selectExpr("id % 2 AS key", "0 AS time", "id % 2 * id AS id")
    )
    plan = physical_plan(
        ordered.scan_distinct(df, ["key"], ORDER_COLUMNS, next_id=steps.lead("id"))
    )
    assert "HashAggregate" in plan and "lag(" not in plan


def test_uses_single_shuffle_and_sort_without_hot_groups(spark):
    df = spark.range(1000).selectExpr(
        "id % 100 AS key", "id % 7 AS time", "id", "id AS value"
    )
    plan = physical_plan(
        ordered.scan_distinct(df, ["key"], ORDER_COLUMNS, **build_all_steps())
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_second_scan_reuses_slices(spark):
    rows = generate_skewed_rows()
    df = create_df(create_session_with_slice_rows(spark, 200), SCHEMA, rows + rows[::7])
    groups = OrderedGroups(df, ["key"], ORDER_COLUMNS)
    filtered_df = groups.scan_distinct(df, number=steps.position()).filter(
        "number % 3 = 0"
    )
    result_df = groups.scan(filtered_df, **build_all_steps()).select(
        *df.columns, *build_all_steps()
    )
    assert_rows_equal(
        result_df,
        compute_expected_rows(
            [row[:4] for row in compute_expected_rows(rows) if row[6] % 3 == 0]
        ),
    )
