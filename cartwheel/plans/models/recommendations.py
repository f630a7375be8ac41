"""Product recommendations for past buyers, using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from cartwheel.operators.baskets import Baskets, symmetrize_pairs
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import scan
from cartwheel.operators.ranking import top_k
from cartwheel.operators.steps import position
from cartwheel.plans.web.sessions import (
    CART,
    VIEW,
    VISITOR,
    as_baskets,
    explode_products,
)
from cartwheel.sources.workspace import materialize, materialize_with_metrics

# Minimum support (shared visitors) and confidence (their share of the source product's visitors) for an association.
MIN_SHARED_VISITORS, MIN_STRENGTH = 3, 0.08

# Pseudo-count added to each product's visitor count, so that small samples do not yield high confidence.
SHRINKAGE = 10

# Weight of a product's popularity (its share of all buyers) relative to its affinity score.
POPULARITY_WEIGHT = 0.3


def recommend_products(
    sessions: DataFrame,
    k: int,
    min_shared_visitors: int = MIN_SHARED_VISITORS,
    min_strength: float = MIN_STRENGTH,
) -> DataFrame:
    """Return each buyer's top ``k`` products among those that others purchased and they did not.

    A product's score is its mean association strength over all products the visitor viewed, added
    to the cart or purchased, plus a weighted popularity term.
    """
    is_purchased = col("product_revenue").isNotNull()
    basket_items = as_baskets(explode_products(sessions, VISITOR))
    interactions = materialize(
        basket_items.filter(
            col("item").isNotNull()
            & (is_purchased | col("action_type").isin(VIEW, CART))
        )
        .groupBy("basket", "item")
        .agg(F.max(is_purchased).alias("bought"))
    )
    count_exprs = [count("*").alias("interests"), count_if("bought").alias("purchases")]
    product_stats = materialize(interactions.groupBy("item").agg(*count_exprs))
    buyers, metrics = materialize_with_metrics(
        interactions.groupBy("basket").agg(*count_exprs).filter("purchases > 0"),
        buyers=count("*"),
    )
    product_sales = product_stats.filter("purchases > 0").select("item", "purchases")

    purchased_items = interactions.filter("bought").select("basket", "item", "bought")
    meets_thresholds = (col("shared") >= min_shared_visitors) & (
        col("strength") >= min_strength
    )
    candidates = (
        _compute_affinities(
            interactions,
            _count_cooccurrences(
                interactions, product_stats, min_shared_visitors
            ).filter(meets_thresholds),
            buyers,
        )
        .unionByName(
            _get_best_seller_candidates(product_sales, buyers, k),
            allowMissingColumns=True,
        )
        .unionByName(purchased_items, allowMissingColumns=True)
        .groupBy("basket", "item")
        .agg(F.sum("affinity").alias("affinity"), F.max("bought").alias("bought"))
        .filter(col("bought").isNull())
    )
    score = (
        zeroifnull("affinity")
        + POPULARITY_WEIGHT * col("purchases") / metrics["buyers"]
    )
    # Round so that floating-point noise from summation order does not break ties.
    scored = lookup(candidates, product_sales, "item", "inner").withColumn(
        "score", F.round(score, 10)
    )
    top_products = top_k(scored, ["basket"], [desc("score"), "item"], k, "rec_rank")
    return top_products.select(
        col("basket").alias(VISITOR),
        "rec_rank",
        col("item").alias("product_name"),
        "score",
    )


def _count_cooccurrences(
    interactions: DataFrame, product_stats: DataFrame, min_shared_visitors: int
) -> DataFrame:
    """Return exact counts and strengths, in both directions, for pairs with minimum support. May include rarer pairs."""
    pairs = Baskets(interactions).pair_counts(lit(min_shared_visitors))
    strength = col("shared") / (col("interests") + SHRINKAGE)
    associations = lookup(symmetrize_pairs(pairs), product_stats, "item", "inner")
    return associations.select("item", "other", "shared", strength.alias("strength"))


def _compute_affinities(
    interactions: DataFrame, associations: DataFrame, buyers: DataFrame
) -> DataFrame:
    related_items = lookup(
        lookup(interactions, buyers, "basket", "inner"), associations, "item", "inner"
    )
    return related_items.selectExpr(
        "basket", "other AS item", "strength / interests AS affinity"
    )


def _get_best_seller_candidates(
    product_sales: DataFrame, buyers: DataFrame, k: int
) -> DataFrame:
    """Return enough best sellers per buyer to include ``k`` unpurchased ones. No other zero-affinity item outranks them."""
    sales_to_rank = product_sales.withColumns(
        {"list": lit(0), "most_first": -col("purchases")}
    )
    sales_ranks = scan(
        sales_to_rank, ["list"], ["most_first", "item"], place=position()
    )
    candidate_ranks = buyers.select(
        "basket", explode(sequence(lit(1), col("purchases") + k)).alias("place")
    )
    return lookup(
        candidate_ranks, sales_ranks.select("place", "item"), "place", "inner"
    ).drop("place")
