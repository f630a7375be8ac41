"""Daily traffic, funnel and revenue metrics, updated incrementally as session shards arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    flatten,
    lit,
    zeroifnull,
)

from cartwheel.functions.times import is_valid_date_key, parse_date_key
from cartwheel.operators.incremental import KeyedTable, make_sum_reducer
from cartwheel.plans.web.sessions import (
    CART,
    PURCHASE,
    REVENUE,
    SOURCE,
    TRANSACTIONS,
    VIEW,
)
from cartwheel.sources.store import Transaction, Version
from cartwheel.streaming.feed import Feed

QUARANTINE = "rejected_sessions"

_METRICS = KeyedTable(
    "daily_metrics", "visit_day", make_sum_reducer(["visit_day", "source"])
)


def daily_metrics_feed(sessions: DataFrame) -> Feed:
    """Merge each micro-batch into the daily metrics by visit date, with no cutoff for late data."""
    return Feed(sessions, _apply_batch)


def read_daily_metrics(version: Version) -> DataFrame:
    """Return one row of metrics per day and traffic source."""
    return _METRICS.read(version)


def _apply_batch(draft: Transaction, batch: DataFrame) -> None:
    draft.append(QUARANTINE, batch.filter(~is_valid_date_key("visit_date")))
    metrics = {
        "sessions": lit(1),
        "bounces": col("totals.bounces"),
        "transactions": col(TRANSACTIONS),
        "revenue": col(REVENUE),
        "product_views": _entries(VIEW),
        "carts": _entries(CART),
        "purchases": _entries(PURCHASE),
    }
    sessions = batch.filter(is_valid_date_key("visit_date")).select(
        parse_date_key("visit_date").alias("visit_day"),
        SOURCE,
        *(
            zeroifnull(metric).cast("long").alias(name)
            for name, metric in metrics.items()
        ),
    )
    _METRICS.add(draft, _METRICS.fold(sessions))


def _entries(action_type: str) -> Column:
    """Count products with a non-null SKU in a session's hits of the given action type, without exploding them."""
    hits = F.filter(
        "hits", lambda hit: hit["ecommerce_action"]["action_type"] == action_type
    )
    products = flatten(array_compact(hits["product"]))
    return array_size(array_compact(products["product_sku"]))
