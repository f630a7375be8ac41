"""Booking-time predictions of first-attempt delivery failure and delivery time.

Both models train only on outcomes known before the cutoff, and use only fields the sender enters at
booking. Features are hashed, so unseen partners and cities are handled without a vocabulary.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expm1,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log1p,
    lower,
    trim,
)

from cartwheel.functions.courier import (
    EVENT_TIME_ORDER,
    DELIVERED,
    DELIVERY_FAILED,
    not_deleted,
    service_class,
)
from cartwheel.functions.times import at
from cartwheel.operators.milestones import first, pivot_milestones
from cartwheel.plans.models.training import LABEL, PREDICTION, train
from cartwheel.plans.operations.service_levels import with_lead_time

NUM_HASHED_FEATURES = 2**14

_FAILURE_FEATURES = [
    "partner",
    "shop",
    "destination",
    "district",
    "address_gaps",
    "cash_band",
    "cash_level",
    "route",
]
_TIME_FEATURES = [
    "service",
    "origin",
    "destination",
    "route",
    "route_service",
    "route_hour",
    "service_hour",
]

_FIRST_ATTEMPT = first(
    f"status IN ('{DELIVERY_FAILED}', '{DELIVERED}')",
    EVENT_TIME_ORDER,
    attempt_time="created_time",
    attempt_status="status",
)


def forecast_delivery_failure(
    requests: DataFrame, events: DataFrame, cutoff: datetime, model_dir: str | None
) -> DataFrame:
    """Return the first-attempt failure probability and actual outcome for bookings on or after ``cutoff``."""
    first_attempts = pivot_milestones(
        events.filter(not_deleted()), ["request_id"], [_FIRST_ATTEMPT]
    )
    labeled = requests.filter(not_deleted()).join(first_attempts, "request_id", "left")
    labeled = labeled.withColumn(
        LABEL, (col("attempt_status") == DELIVERY_FAILED).cast("int")
    )

    train_requests = labeled.filter(
        (col("created_time") < at(cutoff)) & (col("attempt_time") < at(cutoff))
    )
    estimator = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=30, tol=1e-4
    )
    train_df = _with_features(train_requests).select(LABEL, *_FAILURE_FEATURES)
    model = train(
        train_df, [_build_feature_hasher(_FAILURE_FEATURES), estimator], model_dir
    )
    scored = predict_failure(model, labeled.filter(col("created_time") >= at(cutoff)))
    return scored.select("request_id", LABEL, "failure_probability")


def predict_failure(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``failure_probability`` to requests, using a model saved by :func:`forecast_delivery_failure`."""
    scored = model.transform(_with_features(requests))
    failure_prob = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col(PREDICTION)
    )
    return scored.select(*requests.columns, failure_prob.alias("failure_probability"))


def forecast_delivery_time(
    requests: DataFrame, events: DataFrame, cutoff: datetime, model_dir: str | None
) -> DataFrame:
    """Return the predicted and actual hours to delivery for bookings on or after ``cutoff``.

    The label is log-transformed so that the model fits the typical parcel and is not skewed by
    outliers that take weeks.
    """
    lead_times = with_lead_time(requests, events).withColumnRenamed(
        "lead_hours", "actual_hours"
    )
    train_requests = lead_times.filter(
        col("actual_hours").isNotNull() & (col("delivered_time") < at(cutoff))
    )
    estimator = LinearRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    train_df = _with_features(train_requests).select(
        log1p("actual_hours").alias(LABEL), *_TIME_FEATURES
    )
    model = train(
        train_df, [_build_feature_hasher(_TIME_FEATURES), estimator], model_dir
    )
    scored = predict_hours(model, lead_times.filter(col("created_time") >= at(cutoff)))
    return scored.select("request_id", "actual_hours", "predicted_hours")


def predict_hours(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to requests, using a model saved by :func:`forecast_delivery_time`."""
    hours = greatest(expm1(PREDICTION), lit(0.0))
    return model.transform(_with_features(requests)).select(
        *requests.columns, hours.alias("predicted_hours")
    )


def _build_feature_hasher(feature_cols: list[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def _with_features(requests: DataFrame) -> DataFrame:
    def normalize_text(column: str) -> Column:
        return lower(trim(column))

    def cross_features(*columns: Column) -> Column:
        return concat_ws("|", *columns)

    is_same_city = (
        normalize_text("pickup_city") == normalize_text("receiver_city")
    ).cast("string")
    log_cod = log1p(greatest("cod", lit(0)))
    booking_hour = hour("created_time")
    return requests.withColumns(
        {
            "partner": col("partner_id").cast("string"),
            "shop": col("store_id").cast("string"),
            "service": normalize_text("service_type"),
            "origin": normalize_text("pickup_city"),
            "destination": normalize_text("receiver_city"),
            "district": cross_features(
                normalize_text("receiver_city"), normalize_text("receiver_district")
            ),
            "address_gaps": cross_features(
                isnull("receiver_ward"), isnull("receiver_address")
            ),
            "cash_band": floor(log_cod).cast("string"),
            "cash_level": F.pow(log_cod / 10, 4),
            "route": is_same_city,
            "route_service": cross_features(is_same_city, service_class()),
            "route_hour": cross_features(is_same_city, booking_hour),
            "service_hour": cross_features(service_class(), booking_hour),
        }
    )
