"""Product analytics: funnels, cart abandonment and market basket analysis."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    size,
    when,
)

from cartwheel.functions.aggregates import percent, total
from cartwheel.functions.times import at, month_key, seconds_between
from cartwheel.operators.baskets import Baskets, find_frequent_itemsets
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import scan
from cartwheel.operators.ranking import competition_rank
from cartwheel.operators.steps import running_min
from cartwheel.plans.web.sessions import (
    CART,
    FUNNEL,
    PURCHASE,
    SOURCE,
    VIEW,
    VISITOR,
    as_baskets,
    explode_products,
    purchases_by_visitor,
)
from cartwheel.sources.workspace import materialize


def product_lines(sessions: DataFrame) -> DataFrame:
    """Flatten sessions to one row per product per hit, with 1-based hit and product positions."""
    session_cols = [VISITOR, "shard_day", "visit_start_time"]
    hits = sessions.select(
        *session_cols, SOURCE, posexplode("hits").alias("hit_index", "hit")
    )
    return hits.select(
        "*", posexplode("hit.product").alias("product_index", "entry")
    ).select(
        *session_cols,
        "source",
        (col("hit_index") + 1).alias("hit_number"),
        (col("product_index") + 1).alias("product_number"),
        "hit.ecommerce_action.action_type",
        "entry.*",
    )


def product_funnel(sessions: DataFrame) -> DataFrame:
    """Return views, cart additions, purchases, revenue and revenue rank per month and product."""
    action = col("action_type")
    funnel = (
        explode_products(
            sessions.withColumn("month", month_key("visit_start_time")),
            "month",
            actions=FUNNEL,
        )
        .filter(col("product_name").isNotNull())
        .groupBy("month", "product_name")
        .agg(
            count_if(action == VIEW).alias("product_views"),
            count_if(action == CART).alias("carts"),
            count_if(action == PURCHASE).alias("purchases"),
            total("product_revenue", action == PURCHASE).alias("revenue"),
        )
        .withColumn("purchase_rate", percent("purchases", "product_views"))
    )
    return competition_rank(funnel, ["month"], "revenue", "revenue_rank")


def cart_abandonment(sessions: DataFrame, recovery_window: timedelta) -> DataFrame:
    """Count carts per SKU that were purchased in the same session, recovered within the window, or abandoned."""
    visit_time = col("visit_start_time")
    action = col("action_type")
    sku_visits = materialize(
        explode_products(
            sessions, VISITOR, "visit_start_time", actions=(CART, PURCHASE)
        )
        .filter(col("product_sku").isNotNull())
        .groupBy(VISITOR, "product_sku", "visit_start_time")
        .agg(
            F.max(action == CART).alias("carted"),
            F.max(action == PURCHASE).alias("ordered"),
        )
        .withColumn(
            "latest_first", seconds_between(visit_time, at(datetime(2000, 1, 1)))
        )
    )
    next_order = running_min(when(col("ordered"), visit_time))
    carts = scan(
        sku_visits, [VISITOR, "product_sku"], ["latest_first"], next_order=next_order
    ).filter("carted")
    is_recovered = ~col("ordered") & (col("next_order") <= visit_time + recovery_window)
    return (
        carts.groupBy("product_sku")
        .agg(
            count("*").alias("carts"),
            count_if("ordered").alias("bought"),
            count_if(is_recovered).alias("recovered"),
        )
        .withColumn("abandoned", col("carts") - col("bought") - col("recovered"))
        .withColumn("abandonment_rate", col("abandoned") / col("carts"))
    )


def co_purchase_top_pairs(sessions: DataFrame, top_n: int) -> DataFrame:
    """Return each product's ``top_n`` co-purchased products by shared buyers, with quantity and lift."""
    basket_items = materialize(as_baskets(purchases_by_visitor(sessions)))
    top_pairs = materialize(Baskets(basket_items).top_partners(top_n))

    buyer_pairs = lookup(
        basket_items.select("basket", "item"), top_pairs, "item", "inner"
    )
    pairs = (
        lookup(
            buyer_pairs,
            basket_items.withColumnRenamed("item", "other"),
            ["basket", "other"],
            "inner",
        )
        .groupBy("item", "other", "rank", "shared")
        .agg(total("quantity").alias("other_quantity"))
    )
    buyer_counts = basket_items.groupBy("item").count()
    pairs = lookup(pairs, buyer_counts.toDF("item", "item_buyers"), "item")
    pairs = lookup(pairs, buyer_counts.toDF("other", "other_buyers"), "other")
    total_buyers = basket_items.agg(count_distinct("basket")).scalar()
    return pairs.select(
        col("item").alias("product_name"),
        col("other").alias("other_product"),
        col("rank").alias("pair_rank"),
        col("shared").alias("shared_buyers"),
        "other_quantity",
        (col("shared") / col("item_buyers") * total_buyers / col("other_buyers")).alias(
            "lift"
        ),
    )


def frequent_product_sets(
    sessions: DataFrame, min_buyers: int, min_support: float
) -> DataFrame:
    """Find all itemsets of two or more products that meet both ``min_buyers`` and ``min_support``."""
    basket_items = materialize(
        as_baskets(purchases_by_visitor(sessions)).drop("quantity")
    )
    total_buyers = basket_items.select("basket").distinct().count()
    min_count = max(min_buyers, math.ceil(Fraction(str(min_support)) * total_buyers))
    return find_frequent_itemsets(basket_items, min_count).select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("buyers"),
        (col("baskets") / total_buyers).alias("support"),
    )
