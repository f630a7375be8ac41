"""Model jobs that read their input tables from ``data_dir``. If given, ``model_dir`` must not already exist."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwheel.functions.times import at
from cartwheel.plans.models import delivery, propensity, recommendations, segments
from cartwheel.sources.tables import Tables

DELIVERY_CUTOFF = datetime(2022, 5, 1)
PROPENSITY_CUTOFF = datetime(2017, 7, 1)
RECOMMENDATION_CUTOFF = datetime(2017, 6, 1)


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DELIVERY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a first-attempt delivery failure classifier and score bookings on or after the cutoff."""
    tables = Tables(spark, data_dir)
    return delivery.forecast_delivery_failure(
        tables.requests, tables.events, cutoff, model_dir
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DELIVERY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a regression model and predict hours to delivery for bookings on or after the cutoff."""
    tables = Tables(spark, data_dir)
    return delivery.forecast_delivery_time(
        tables.requests, tables.events, cutoff, model_dir
    )


def purchase_propensity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = PROPENSITY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each existing visitor's probability of purchasing in the month after the cutoff."""
    return propensity.score_purchase_propensity(
        Tables(spark, data_dir).sessions(), cutoff, model_dir
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = RECOMMENDATION_CUTOFF,
    count: int = 5,
    min_shared_visitors: int = recommendations.MIN_SHARED_VISITORS,
    min_strength: float = recommendations.MIN_STRENGTH,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on sessions before the cutoff."""
    sessions = Tables(spark, data_dir).sessions(
        product_fields=["product_name", "product_revenue"]
    )
    past_sessions = sessions.filter(col("visit_start_time") < at(cutoff))
    return recommendations.recommend_products(
        past_sessions, count, min_shared_visitors, min_strength
    )


def visitor_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Cluster visitors by sessions, pageviews, transactions and revenue."""
    return segments.segment_visitors(Tables(spark, data_dir).sessions(), count)
