"""Find roots and connected components in a number of iterations logarithmic in the longest path.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor
costs only one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cartwheel.operators.joins import lookup
from cartwheel.sources.workspace import materialize_with_metrics

# Each pointer-jumping iteration multiplies the distance covered by (_JUMPS_PER_PASS + 1).
_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers and return ``node``, ``root`` and ``depth``. ``node`` must be unique.

    A root is a node whose parent is null or missing from the input. Root and depth are null for
    nodes that are in a cycle or lead into one.
    """
    parents = nodes.select(col("node").alias("parent"), lit(True).alias("exists"))
    is_root = col("exists").isNull()
    pointers, unresolved_count = _materialize_pointers(
        lookup(nodes, parents, "parent").select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("target"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("resolved"),
        )
    )
    resolved = pointers.limit(0)
    while unresolved_count:
        active = pointers.filter(~col("resolved"))
        next_hops = resolved.unionByName(pointers).select(
            col("node").alias("target"), struct("*").alias("next")
        )
        for _ in range(_JUMPS_PER_PASS):
            active = lookup(active, next_hops, "target", "inner").select(
                "node",
                "next.target",
                (col("depth") + col("next.depth")).alias("depth"),
                "next.resolved",
            )
        resolved = resolved.unionByName(pointers.filter("resolved"))
        previous_count = unresolved_count
        pointers, unresolved_count = _materialize_pointers(active)
        # Each iteration resolves the unresolved node nearest to a root, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break
    is_resolved = col("resolved")
    return resolved.unionByName(pointers).select(
        "node",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given undirected edges ``a``-``b``.

    The minimum node itself is omitted. Each iteration links every node to the minimum of its smaller
    neighbours and contracts the resulting trees to their roots. Two iterations at least halve the
    node count.
    """
    labels = edges.select(col("a").alias("node"), col("a").alias("component")).limit(0)
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            oriented_edges.filter("a > b").distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            break
        endpoints = edges.selectExpr("a AS node", "b AS parent").union(
            edges.selectExpr("b", "NULL")
        )
        trees = find_roots(
            endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        contraction = trees.filter("node != root").select(
            "node", col("root").alias("component")
        )
        labels = _relabel(labels, "component", contraction).unionByName(contraction)
        edges = _relabel(_relabel(edges, "a", contraction), "b", contraction)
    return labels.select("node", "component")


def _materialize_pointers(pointers: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        pointers, unresolved=count_if(~col("resolved"))
    )
    return materialized, metrics["unresolved"]


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(
        df,
        labels.select(col("node").alias(column), col("component").alias("_label")),
        column,
    )
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
