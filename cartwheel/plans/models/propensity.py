"""Next-month purchase propensity for existing visitors."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    lit,
    log1p,
    make_ym_interval,
    when,
)

from cartwheel.functions.aggregates import total
from cartwheel.functions.times import at, hours_between
from cartwheel.plans.models.training import LABEL, PREDICTION, train
from cartwheel.plans.web.sessions import CART, VIEW, VISITOR, is_purchasing

_FEATURES = [
    "visits",
    "purchases",
    "carts",
    "views",
    "bounces",
    "pageviews",
    "days_away",
    "days_known",
]


def score_purchase_propensity(
    sessions: DataFrame, cutoff: datetime, model_dir: str | None
) -> DataFrame:
    """Return the next-month purchase score and actual outcome for each visitor seen before ``cutoff``.

    Training uses features and labels shifted back one month, so sessions on or after the cutoff
    cannot leak into the scores.
    """
    month = make_ym_interval(lit(0), lit(1))
    train_df = _build_labeled_features(sessions, at(cutoff) - month, at(cutoff)).select(
        LABEL, *_FEATURES
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    scored = train(train_df, stages, model_dir).transform(
        _build_labeled_features(sessions, at(cutoff), at(cutoff) + month)
    )
    # Round to remove floating-point noise caused by summation order.
    return scored.select(
        VISITOR, "past_sessions", LABEL, F.round(PREDICTION, 8).alias("score")
    )


def _build_labeled_features(
    sessions: DataFrame, cutoff: Column, label_end: Column
) -> DataFrame:
    """Build features from sessions before ``cutoff`` and the label from those between it and ``label_end``."""
    visit_time = col("visit_start_time")
    actions = col("hits.ecommerce_action.action_type")
    is_before_cutoff = visit_time < cutoff
    feature_exprs = {
        "visits": count_if(is_before_cutoff),
        "purchases": count_if(is_before_cutoff & is_purchasing()),
        "carts": count_if(is_before_cutoff & array_contains(actions, CART)),
        "views": count_if(is_before_cutoff & array_contains(actions, VIEW)),
        "bounces": count_if(is_before_cutoff & (col("totals.bounces") > 0)),
        "pageviews": total(
            "totals.pageviews", is_before_cutoff & (col("totals.pageviews") > 0)
        ),
        "days_away": hours_between(F.max(when(is_before_cutoff, visit_time)), cutoff)
        / 24,
        "days_known": hours_between(F.min(visit_time), cutoff) / 24,
    }
    return (
        sessions.filter(visit_time < label_end)
        .groupBy(VISITOR)
        .agg(
            count_if(is_before_cutoff).alias("past_sessions"),
            (count_if(~is_before_cutoff & is_purchasing()) > 0)
            .cast("int")
            .alias(LABEL),
            *(log1p(feature_exprs[name]).alias(name) for name in _FEATURES),
        )
        .filter("past_sessions > 0")
    )
