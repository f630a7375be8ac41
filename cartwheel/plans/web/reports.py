"""The eight standard traffic and sales reports. All revenue is in micros (millionths of a currency unit)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    stack,
    try_divide,
    when,
)

from cartwheel.functions.aggregates import percent, rounded_percent
from cartwheel.functions.times import parse_date_key, week_key
from cartwheel.operators.joins import lookup
from cartwheel.plans.web.sessions import (
    CART,
    FUNNEL,
    PURCHASE,
    REVENUE,
    SOURCE,
    TRANSACTIONS,
    VIEW,
    VISITOR,
    is_purchasing,
    explode_products,
    purchases_by_visitor,
    with_visit_month,
)
from cartwheel.sources.workspace import materialize


def monthly_totals(sessions: DataFrame) -> DataFrame:
    """Return monthly visits, pageviews, transactions and revenue, sorted by month."""
    return (
        with_visit_month(sessions)
        .groupBy("month")
        .agg(
            F.sum("totals.visits").alias("visits"),
            F.sum("totals.pageviews").alias("pageviews"),
            F.sum(TRANSACTIONS).alias("transactions"),
            F.sum(REVENUE).alias("revenue"),
        )
        .orderBy("month")
    )


def bounce_rate_by_source(sessions: DataFrame) -> DataFrame:
    """Return visits, bounces and bounce rate (percent) per traffic source, sorted by visits descending."""
    return (
        sessions.groupBy(SOURCE)
        .agg(
            F.sum("totals.visits").alias("total_visits"),
            F.sum("totals.bounces").alias("total_bounces"),
        )
        .withColumn("bounce_rate", percent("total_bounces", "total_visits"))
        .orderBy(desc("total_visits"))
    )


def revenue_by_week_and_month(sessions: DataFrame) -> DataFrame:
    """Return weekly and monthly revenue per source, sorted by revenue descending.

    Sessions are scanned once and pre-aggregated by day, then rolled up to both grains.
    """
    daily = (
        with_visit_month(sessions)
        .groupBy("visit_date", "month", SOURCE)
        .agg(F.sum(REVENUE).alias("revenue"))
    )
    grains = stack(
        lit(2),
        lit("WEEK"),
        week_key(parse_date_key("visit_date")),
        lit("MONTH"),
        "month",
    )
    return (
        daily.select(grains.alias("time_type", "period"), "source", "revenue")
        .groupBy("time_type", "period", "source")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(desc("revenue"))
    )


def pageviews_by_purchaser_type(sessions: DataFrame) -> DataFrame:
    """Return pageviews per visitor in purchasing and non-purchasing sessions, for months that have both.

    A non-purchasing session has a null transaction count; sessions with a count of 0 are excluded.
    """
    has_purchase = col("purchasing")
    averages = (
        with_visit_month(sessions.filter(is_purchasing() | col(TRANSACTIONS).isNull()))
        .groupBy("month", col(TRANSACTIONS).isNotNull().alias("purchasing"))
        .agg((F.sum("totals.pageviews") / count_distinct(VISITOR)).alias("average"))
    )
    return (
        averages.groupBy("month")
        .agg(
            F.max(when(has_purchase, col("average"))).alias("avg_pageviews_purchase"),
            F.max(when(~has_purchase, col("average"))).alias(
                "avg_pageviews_nonpurchase"
            ),
            count("*").alias("kinds"),
        )
        .filter("kinds = 2")
        .drop("kinds")
    )


def transactions_per_buyer(sessions: DataFrame) -> DataFrame:
    """Return the average number of transactions per buyer by month."""
    avg_transactions = F.sum(TRANSACTIONS) / count_distinct(VISITOR)
    by_month = with_visit_month(sessions.filter(is_purchasing())).groupBy("month")
    return by_month.agg(avg_transactions.alias("avg_transactions_per_user"))


def revenue_per_session(sessions: DataFrame) -> DataFrame:
    """Return monthly revenue from purchasing sessions divided by the number with a non-null visit count."""
    avg_revenue = try_divide(F.sum(REVENUE), count("totals.visits"))
    by_month = with_visit_month(sessions.filter(is_purchasing())).groupBy("month")
    return by_month.agg(avg_revenue.alias("avg_revenue_per_visit"))


def co_purchased_products(sessions: DataFrame, product_name: str) -> DataFrame:
    """Return the other products purchased by buyers of ``product_name``, sorted by total quantity descending."""
    purchases = materialize(purchases_by_visitor(sessions))
    is_target_product = col("product_name") == product_name
    buyers = purchases.filter(is_target_product).select(VISITOR)
    return (
        lookup(purchases.filter(~is_target_product), buyers, VISITOR, "left_semi")
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy(desc("quantity"))
    )


def funnel_rates(sessions: DataFrame) -> DataFrame:
    """Return product view, add-to-cart and purchase counts and conversion rates for months with all three actions."""

    def count_products(action: str) -> Column:
        return F.sum(
            when(
                col("action_type") == action, col("product_sku").isNotNull().cast("int")
            )
        )

    return (
        explode_products(with_visit_month(sessions), "month", actions=FUNNEL)
        .groupBy("month")
        .agg(
            count_products(VIEW).alias("num_product_view"),
            count_products(CART).alias("num_addtocart"),
            count_products(PURCHASE).alias("num_purchase"),
        )
        .dropna()
        .withColumn(
            "add_to_cart_rate", rounded_percent("num_addtocart", "num_product_view")
        )
        .withColumn(
            "purchase_rate", rounded_percent("num_purchase", "num_product_view")
        )
        .orderBy("month")
    )
