"""Absorption probabilities and expected steps to absorption for a Markov chain of observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from cartwheel.operators.joins import lookup
from cartwheel.sources.workspace import materialize, materialize_with_metrics

_CONVERGENCE_TOLERANCE = 1e-13


def compute_absorption_probabilities(
    transitions: DataFrame, goal_state: str
) -> DataFrame:
    """Return each ``origin``'s total ``moves``, ``probability`` of absorption in ``goal_state`` and expected ``steps``.

    ``transitions`` has one row per ``origin`` and ``target`` with its ``count``. A target that never
    appears as an origin, including null, is an absorbing state. Every state must be able to reach one.

    The matrix holds the n-step transition probabilities, plus the absorption probability and steps
    accumulated so far. Each self-join doubles n, so even million-step walks take about 25 iterations.
    Probabilities are never subtracted, so the result is exactly 0 where the goal is unreachable.
    """
    transitions = materialize(transitions.select("origin", "target", "count"))
    origin_totals = transitions.groupBy("origin").agg(F.sum("count").alias("moves"))
    step_prob = col("count") / col("moves")
    goal_prob = when(col("target") == goal_state, step_prob).otherwise(0.0)
    matrix = lookup(transitions, origin_totals, "origin", "inner").select(
        "origin",
        "target",
        step_prob.alias("chance"),
        goal_prob.alias("probability"),
        step_prob.alias("steps"),
    )
    while True:
        matrix, metrics = materialize_with_metrics(
            _square_transition_matrix(matrix), under_way=F.sum("chance")
        )
        if (metrics["under_way"] or 0) < _CONVERGENCE_TOLERANCE:
            result = origin_totals.join(matrix.filter(col("target").isNull()), "origin")
            return result.select(
                "origin",
                "moves",
                least("probability", lit(1.0)).alias("probability"),
                "steps",
            )


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    """Square the matrix, accumulating ``probability`` and ``steps`` in each origin's null-target row."""
    next_hop = matrix.select(col("origin").alias("target"), struct("*").alias("next"))
    two_hop = lookup(matrix, next_hop, "target", "inner")
    accumulator_exprs = (
        "0D AS chance",
        "chance * next.probability AS probability",
        "chance * next.steps AS steps",
    )
    transition_exprs = (
        "chance * next.chance AS chance",
        "0D AS probability",
        "0D AS steps",
    )
    return (
        matrix.selectExpr(
            "origin", "NULL AS target", "0D AS chance", "probability", "steps"
        )
        .union(two_hop.selectExpr("origin", "NULL", *accumulator_exprs))
        .union(
            two_hop.filter("next.target IS NOT NULL").selectExpr(
                "origin", "next.target", *transition_exprs
            )
        )
        .groupBy("origin", "target")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("chance", "probability", "steps")
            )
        )
    )
