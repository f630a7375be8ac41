"""Test that pair counts and frequent itemsets stay exact when basket sizes are heavily skewed."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from cartwheel.catalog import get_reference_sql
from cartwheel.operators.baskets import (
    BLOCK_ITEMS,
    Baskets,
    _explode_candidates,
    find_frequent_itemsets,
)
from cartwheel.plans.web.jobs import frequent_product_sets, web_co_purchase_top_pairs
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def generate_baskets(num_items, sizes):
    rng = random.Random(11)
    return [
        sorted(f"item {n:03}" for n in rng.sample(range(num_items), size))
        for size in sizes
    ]


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket long, item string",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )


MIXED_SIZE_BASKETS = generate_baskets(60, [1, 2, 3, 4] * 12 + [5, 20, 30, 55])
EXPECTED_PAIR_COUNTS = Counter(
    pair for basket in MIXED_SIZE_BASKETS for pair in combinations(basket, 2)
)


@pytest.mark.parametrize("needed", [1, 3])
def test_pair_counts_are_exact_and_include_all_pairs_meeting_min_support(spark, needed):
    counts_df = Baskets(
        create_basket_items_df(spark, MIXED_SIZE_BASKETS), block_items=4
    ).pair_counts(lit(needed))
    actual = {
        (item, other): count for item, other, count in collect_sorted_rows(counts_df)
    }
    assert actual == {pair: EXPECTED_PAIR_COUNTS[pair] for pair in actual}
    assert {
        pair for pair, count in EXPECTED_PAIR_COUNTS.items() if count >= needed
    } <= set(actual)


@pytest.mark.parametrize("block_items", [4, 100])
def test_top_partners_match_brute_force(spark, block_items):
    symmetric_pairs = [
        (a, b, n)
        for pair, n in EXPECTED_PAIR_COUNTS.items()
        for a, b in (pair, pair[::-1])
    ]
    expected = []
    for item in {a for a, _, _ in symmetric_pairs}:
        top_pairs = sorted(
            (pair for pair in symmetric_pairs if pair[0] == item),
            key=lambda pair: (-pair[2], pair[1]),
        )[:3]
        expected += [(*pair, rank) for rank, pair in enumerate(top_pairs, start=1)]
    assert_rows_equal(
        Baskets(
            create_basket_items_df(spark, MIXED_SIZE_BASKETS), block_items
        ).top_partners(3),
        expected,
    )


def test_oversized_basket_avoids_pair_explosion(spark):
    oversized_df = spark.range(30_000).selectExpr(
        "0L AS basket", "format_string('%05d', id) AS item"
    )
    baskets = Baskets(
        oversized_df.union(
            create_df(spark, "basket long, item string", [(1, "20000"), (1, "29999")])
        )
    )
    assert_rows_equal(baskets.pair_counts(lit(2)), [("20000", "29999", 2)])
    expected = [
        ("20000", "29999", 2, 1),
        ("20000", "00000", 1, 2),
        ("00000", "00001", 1, 1),
        ("00000", "00002", 1, 2),
    ]
    assert_rows_equal(
        baskets.top_partners(2).filter("item IN ('00000', '20000')"), expected
    )


@pytest.mark.parametrize("job", [web_co_purchase_top_pairs, frequent_product_sets])
def test_jobs_count_oversized_baskets_without_truncation(spark, tmp_path, job):
    def make_session(visitor_id, basket):
        products = [
            {"product_name": name, "product_revenue": 1, "product_quantity": visitor_id}
            for name in basket
        ]
        return {"full_visitor_id": str(visitor_id), "hits": [{"product": products}]}

    baskets = generate_baskets(300, [1, 2, 3] * 10 + [2 * BLOCK_ITEMS, BLOCK_ITEMS + 1])
    data_dir = write_tables(
        tmp_path, web_sessions=[make_session(*entry) for entry in enumerate(baskets)]
    )
    expected = run_sql(data_dir, get_reference_sql(job))
    assert expected.num_rows > 0
    assert_rows_equal(job(spark, data_dir), expected)


def test_oversized_basket_suffixes_are_spread_across_partitions(spark):
    oversized_df = create_df(
        spark, "items array<int>, rest array<int>", [([], list(range(2000)))]
    )
    suffixes_df = _explode_candidates(oversized_df, BLOCK_ITEMS).select(
        spark_partition_id().alias("task"), F.size("rest").alias("size")
    )
    items_per_task = [
        size for _, size in collect_sorted_rows(suffixes_df.groupBy("task").sum("size"))
    ]
    assert (
        sum(items_per_task) == 2000 * 1999 // 2
        and max(items_per_task) < sum(items_per_task) / 2
    )


@pytest.mark.parametrize("block_items", [2, BLOCK_ITEMS])
def test_frequent_itemsets_match_brute_force(spark, block_items):
    baskets = generate_baskets(12, [1, 3, 5, 6, 7] * 4 + [12])
    baskets += baskets[:4]
    itemset_counts = Counter(
        items
        for basket in baskets
        for size in range(2, 13)
        for items in combinations(basket, size)
    )
    expected = [
        (list(items), count) for items, count in itemset_counts.items() if count >= 4
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert_rows_equal(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), 4, block_items),
        expected,
    )
