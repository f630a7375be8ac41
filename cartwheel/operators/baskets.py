"""Market basket analysis: exact co-occurrence counts, top co-occurring items and frequent itemsets.

Input must have one row per distinct ``basket`` and ``item``, both non-null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import top_k
from cartwheel.sources.workspace import materialize, materialize_with_metrics

BLOCK_ITEMS = 128


class Baskets:
    """Counts item co-occurrences without enumerating every pair in very large baskets.

    Baskets of up to ``block_items`` items generate all their pairs, with bounded fan-out per row and
    map-side aggregation. Larger baskets, such as those from bots, generate pairs only for items that
    reach the support threshold in large baskets alone, and do so in blocks across many tasks. For
    all other items, they are only probed for candidate pairs found elsewhere. Counts are exact either
    way. ``basket_items`` is read several times and should be materialized.
    """

    def __init__(self, basket_items: DataFrame, block_items: int = BLOCK_ITEMS) -> None:
        block_counts = basket_items.groupBy("basket").agg(
            ceil(count("*") / block_items).cast("int").alias("blocks")
        )
        large_baskets, metrics = materialize_with_metrics(
            block_counts.filter("blocks > 1"), baskets=count("*")
        )
        self._small = (
            lookup(basket_items, large_baskets, "basket", "left_anti")
            if metrics["baskets"]
            else basket_items
        )
        self._large = (
            materialize(lookup(basket_items, large_baskets, "basket", "inner"))
            if metrics["baskets"]
            else None
        )

    def pair_counts(self, min_support: Column) -> DataFrame:
        """Return pairs with ``item`` < ``other`` and their exact number of ``shared`` baskets.

        ``min_support`` is an expression over the input columns that gives each item's minimum number
        of shared baskets. Every pair that meets it for both items is returned; others may be too.
        """
        if self._large is None:
            return _count_pairs(self._small, self._small, ["basket"])
        passive_items = self._passive_items(min_support)
        pairs = self._propose(passive_items)
        for item_column in ("item", "other"):
            pairs = lookup(
                pairs, passive_items.toDF(item_column, "shortfall"), item_column
            )
            pairs = pairs.filter(col("shared") >= zeroifnull("shortfall")).drop(
                "shortfall"
            )
        return self._complete(pairs, passive_items)

    def top_partners(self, k: int) -> DataFrame:
        """Return the top ``k`` co-occurring items per ``item`` by ``shared`` baskets, with their ``rank``.

        Ties are broken by name. An item that co-occurs in just one large basket can reach the top
        ``k`` only if it is among that basket's first ``k + 1`` by name, so only those become candidates.
        """
        if self._large is None:
            pairs = _count_pairs(self._small, self._small, ["basket"])
        else:
            first_items = top_k(
                self._large, ["basket"], ["item"], k + 1, "rank"
            ).selectExpr("basket", "item AS other")
            cooccurrences = lookup(self._large, first_items, "basket", "inner").filter(
                "item != other"
            )
            tiebreak_pairs = _canonicalize_pairs(
                cooccurrences.select("item", "other", lit(0).alias("shared"))
            )
            passive_items = self._passive_items(lit(2))
            pairs = self._complete(
                _sum_pair_counts([self._propose(passive_items), tiebreak_pairs]),
                passive_items,
            )
        return top_k(
            symmetrize_pairs(pairs), ["item"], [desc("shared"), "other"], k, "rank"
        )

    def _passive_items(self, min_support: Column) -> DataFrame:
        """Return passive items, whose support in large baskets is below ``min_support``, with the shortfall."""
        shortfalls = self._large.groupBy("item").agg(
            (F.max(min_support) - count("*")).alias("shortfall")
        )
        return shortfalls.filter("shortfall > 0")

    def _propose(self, passive_items: DataFrame) -> DataFrame:
        """Count candidate pairs, excluding large baskets for pairs that contain a passive item."""
        large_basket_counts = _count_pairs_in_blocks(
            lookup(self._large, passive_items, "item", "left_anti")
        )
        return _sum_pair_counts(
            [_count_pairs(self._small, self._small, ["basket"]), large_basket_counts]
        )

    def _complete(self, candidates: DataFrame, passive_items: DataFrame) -> DataFrame:
        """Add the counts that :meth:`_propose` excluded by probing each passive item's few large baskets."""
        candidates = materialize(candidates)
        passive_baskets = lookup(
            self._large, passive_items, "item", "left_semi"
        ).select("item", "basket")
        probes = symmetrize_pairs(candidates).join(passive_baskets, "item")
        other_items = self._large.select("basket", col("item").alias("other"))
        matches = lookup(probes, other_items, ["basket", "other"], "left_semi").select(
            "item", "other", "basket"
        )
        extra_counts = (
            _canonicalize_pairs(matches)
            .distinct()
            .groupBy("item", "other")
            .agg(count("*").alias("shared"))
        )
        return _sum_pair_counts([candidates, extra_counts])


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair twice: unchanged, and with ``item`` and ``other`` swapped."""
    value_columns = [
        column for column in pairs.columns if column not in ("item", "other")
    ]
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", *value_columns
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return all sorted itemsets of two or more ``items`` that occur in at least ``min_support`` ``baskets``.

    Itemsets grow by one item per iteration. Each row represents a group of identical baskets that
    contain a frequent itemset, and ``rest`` holds only the later items that could still extend it.
    Infrequent items are pruned before baskets are collected into arrays, so array length is bounded
    by the number of frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    by_basket = lookup(basket_items, frequent_items, "item", "left_semi").groupBy(
        "basket"
    )
    distinct_baskets = materialize(
        by_basket.agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("weight"))
    )
    itemsets = _explode_candidates(
        distinct_baskets.withColumn("items", F.slice("rest", 1, 0)), block_items
    )
    can_extend, levels = size("rest") > 0, []
    while True:
        extended = _extend_itemsets(
            itemsets.filter(can_extend), min_support, block_items
        )
        itemsets, metrics = materialize_with_metrics(
            extended, open=count_if(can_extend)
        )
        levels.append(itemsets.select("items", "baskets"))
        if not metrics["open"]:
            return reduce(DataFrame.union, levels).distinct()


def _extend_itemsets(
    itemsets: DataFrame, min_support: int, block_items: int
) -> DataFrame:
    extensions = (
        itemsets.select("items", explode("rest").alias("item"), "weight")
        .groupBy("items", "item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(col("baskets") >= min_support)
        .groupBy("items")
        .agg(map_from_entries(collect_list(struct("item", "baskets"))).alias("counts"))
    )
    extensible = lookup(itemsets, extensions, "items", "inner")
    extended = _explode_candidates(
        extensible.withColumn("rest", array_intersect("rest", map_keys("counts"))),
        block_items,
    )
    return extended.select(
        "items",
        "rest",
        "weight",
        element_at("counts", element_at("items", -1)).alias("baskets"),
    )


def _explode_candidates(itemsets: DataFrame, block_items: int) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping only the later items in ``rest``.

    The output is quadratic in the length of ``rest``, so long arrays are split round-robin across tasks.
    """
    num_partitions = _num_partitions(itemsets)
    suffix_length = size("rest")
    num_splits = least(ceil(suffix_length / block_items), lit(num_partitions)).cast(
        "int"
    )
    replicated = itemsets.filter(suffix_length > 0).withColumn(
        "part", explode(sequence(lit(0), num_splits - 1))
    )
    updated_columns = {
        "items": array_append("items", get("rest", col("index"))),
        "rest": F.slice("rest", col("index") + 2, suffix_length),
    }
    return (
        replicated.repartition(num_partitions, "items", "rest", "part")
        .withColumn("index", explode(sequence("part", suffix_length - 1, num_splits)))
        .withColumns(updated_columns)
        .drop("part", "index")
    )


def _num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count, which stops Spark from coalescing small blocks with high fan-out."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _count_pairs(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    pairs = left.select(*join_keys, "item").join(
        right.select(*join_keys, col("item").alias("other")), join_keys
    )
    return (
        pairs.filter("item < other")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _count_pairs_in_blocks(basket_items: DataFrame) -> DataFrame:
    num_partitions = _num_partitions(basket_items)
    replicated = basket_items.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    salted = basket_items.withColumn("block", pmod(F.hash("item"), "blocks"))
    return _count_pairs(
        replicated.repartition(num_partitions, "basket", "block"),
        salted,
        ["basket", "block"],
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"item": least("item", "other"), "other": greatest("item", "other")}
    )


def _sum_pair_counts(counts: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
