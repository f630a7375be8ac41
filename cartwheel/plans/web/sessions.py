"""Field paths of the nested session record, and helpers for flattening its hit and product arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, substring

from cartwheel.functions.times import is_valid_date_key

# Values of a hit's action type.
VIEW, CART, PURCHASE = "2", "3", "6"
FUNNEL = (VIEW, CART, PURCHASE)

VISITOR = "full_visitor_id"
SOURCE = "traffic_source.source"
TRANSACTIONS = "totals.transactions"
REVENUE = "totals.total_transaction_revenue"


def is_purchasing() -> Column:
    """Return a predicate matching sessions with at least one transaction."""
    return col(TRANSACTIONS) >= 1


def with_visit_month(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a valid visit_date and add a ``month`` column in yyyyMM format."""
    return sessions.filter(is_valid_date_key("visit_date")).withColumn(
        "month", substring("visit_date", 1, 6)
    )


def explode_products(
    sessions: DataFrame, *keep_cols: str, actions: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per product per hit, with ``keep_cols``, ``action_type`` and the product fields.

    If ``actions`` is given, hits are filtered to those actions before their products are exploded.
    """
    hits = sessions.select(*keep_cols, explode("hits").alias("hit"))
    hits = hits.select(*keep_cols, "hit.ecommerce_action.action_type", "hit.product")
    if actions is not None:
        hits = hits.filter(col("action_type").isin(*actions))
    products = hits.select(*keep_cols, "action_type", explode("product").alias("entry"))
    return products.select(*keep_cols, "action_type", "entry.*")


def purchases_by_visitor(sessions: DataFrame) -> DataFrame:
    """Sum ``quantity`` per visitor and product_name, over products with non-null revenue in any hit."""
    products = explode_products(sessions, VISITOR)
    purchases = products.filter(
        col("product_revenue").isNotNull() & col("product_name").isNotNull()
    )
    return purchases.groupBy(VISITOR, "product_name").agg(
        F.sum("product_quantity").alias("quantity")
    )


def as_baskets(df: DataFrame) -> DataFrame:
    """Rename the visitor and product columns to the names the basket operators expect."""
    return df.withColumnsRenamed({VISITOR: "basket", "product_name": "item"})
