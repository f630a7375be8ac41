"""Transitive link resolution: account ownership hierarchies and clusters of requests for the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cartwheel.functions.courier import not_deleted
from cartwheel.operators.graphs import connected_components, find_roots
from cartwheel.operators.joins import salted_lookup
from cartwheel.plans.parcels.parties import with_account_name
from cartwheel.sources.workspace import materialize

# Placeholder values that senders enter instead of a real code.
PLACEHOLDER_CODES = ("", "N/A")


def resolve_root_owners(accounts: DataFrame) -> DataFrame:
    """Return each account's root owner and depth, flagging accounts whose owner chain leads into a cycle."""
    roots = find_roots(
        accounts.selectExpr("user_id AS node", "owner_id AS parent")
    ).toDF("user_id", "root_id", "depth")
    return with_account_name(roots, accounts, "root_id", "root_name").select(
        "user_id",
        "root_id",
        "root_name",
        col("depth").cast("int"),
        col("root_id").isNull().alias("in_ring"),
    )


def cluster_linked_requests(requests: DataFrame) -> DataFrame:
    """Cluster requests that are transitively linked by a shared order code or customer order code.

    Each code is represented by its minimum request ID, which avoids a pairwise explosion on hot codes.
    Each request then becomes one edge between its two codes, and most edges are self-loops that are dropped.
    """
    active_requests = requests.filter(not_deleted())

    def map_to_min_request_id(code_col: str, output_col: str) -> DataFrame:
        shared_codes = (
            active_requests.filter(~col(code_col).isin(*PLACEHOLDER_CODES))
            .groupBy(code_col)
            .agg(F.min("request_id").alias(output_col), count("*").alias("uses"))
            .filter("uses > 1")
        )
        joined = salted_lookup(active_requests, shared_codes, code_col, "request_id")
        return joined.select(
            "request_id", coalesce(output_col, "request_id").alias(output_col)
        )

    endpoints = map_to_min_request_id("order_code", "a").join(
        map_to_min_request_id("customer_order_code", "b"), "request_id"
    )
    edges = materialize(endpoints)

    components = connected_components(edges.select("a", "b")).toDF("a", "component")
    cluster_id = coalesce("component", "a").alias("cluster_id")
    members = materialize(
        salted_lookup(edges, components, "a", "request_id").select(
            "request_id", cluster_id
        )
    )
    cluster_sizes = members.groupBy("cluster_id").count().filter("count > 1")
    members_with_size = salted_lookup(
        members, cluster_sizes, "cluster_id", "request_id"
    )
    return members_with_size.select(
        "request_id", "cluster_id", coalesce("count", lit(1)).alias("cluster_size")
    )
