"""Partner and merchant reports: volumes, failure reasons and cash-on-delivery (COD) settlement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from cartwheel.functions.aggregates import total
from cartwheel.functions.courier import (
    DELIVERED,
    DELIVERY_FAILED,
    PICKUP_FAILED,
    not_deleted,
)
from cartwheel.functions.decisions import first_match
from cartwheel.functions.times import at, month_key
from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import top_k
from cartwheel.plans.parcels.parties import with_merchant
from cartwheel.sources.workspace import materialize

# Event state indicating that the collected COD was paid out to the sender.
PAID_OUT = "IsPaidCODToCustomer"


def rank_failure_reasons(
    events: DataFrame, requests: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` failure reasons and their shares per partner and failure type (pickup or delivery)."""
    reason = coalesce(nullif(lower(trim("reason")), lit("")), lit("unknown"))
    failures = (
        events.filter(
            not_deleted() & col("status").isin(PICKUP_FAILED, DELIVERY_FAILED)
        )
        .select("event_id", "request_id", "status", reason.alias("reason"))
        .distinct()
    )
    partners = requests.filter(not_deleted()).select("request_id", "partner_id")
    # A struct key makes the join to the totals null-safe, so groups with a null partner_id are retained.
    counts = materialize(
        lookup(failures, partners, "request_id", "inner")
        .groupBy(struct("partner_id", "status").alias("group"), "reason")
        .agg(count("*").alias("failures"))
    )
    top_reasons = top_k(
        counts, ["group"], [desc("failures"), "reason"], top_n, "reason_rank"
    )
    totals = counts.groupBy("group").agg(F.sum("failures").alias("all_failures"))
    share = col("failures") / col("all_failures")
    return top_reasons.join(totals, "group").select(
        "group.*", "reason", "failures", "reason_rank", share.alias("share")
    )


def cod_settlement(
    requests: DataFrame,
    groups: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    overdue_before: datetime,
) -> DataFrame:
    """Aggregate collected, paid, outstanding and overdue COD amounts per merchant."""
    deliveries = (
        events.filter(not_deleted() & (col("status") == DELIVERED))
        .groupBy("request_id")
        .agg(
            F.min("created_time").alias("delivered_time"),
            F.max(col("state").eqNullSafe(PAID_OUT)).alias("paid"),
        )
    )
    cod_deliveries = requests.filter(not_deleted() & (col("cod") > 0)).join(
        deliveries, "request_id"
    )
    merchants = with_merchant(groups.filter(not_deleted()), accounts).select(
        "group_id", "merchant_id"
    )
    is_paid = col("paid")
    return (
        lookup(cod_deliveries, merchants, "group_id", "inner")
        .groupBy("merchant_id")
        .agg(
            count("*").alias("parcels"),
            total("cod").alias("collected_cod"),
            total("cod", is_paid).alias("paid_cod"),
            total("cod", ~is_paid).alias("outstanding_cod"),
            total("cod", ~is_paid & (col("delivered_time") < at(overdue_before))).alias(
                "overdue_cod"
            ),
        )
    )


def volume_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, distinct receivers, COD and goods value by month, partner and city, with subtotals."""
    levels = {"city": "city", "partner": "partner_id", "month": "month"}
    booked = requests.filter(
        not_deleted() & col("created_time").isNotNull()
    ).withColumns(
        {
            "month": month_key("created_time"),
            "city": coalesce("pickup_city", "receiver_city"),
        }
    )
    measures = [
        count("*").alias("requests"),
        count_distinct("receiver_phone").alias("receivers"),
        F.sum("cod").alias("total_cod"),
        F.sum(coalesce("value_manifest", "value_goods")).alias("goods_value"),
    ]
    keys = ["month", "partner_id", "city"]
    grain = first_match(
        (grouping(column) == 0, name) for name, column in levels.items()
    )
    subtotals = booked.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        grain.alias("grain"), *measures
    )
    # Compute the grand total separately because a rollup would omit it for empty input.
    grand_total = booked.agg(lit("total").alias("grain"), *measures)
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return combined.select("grain", *keys, *grand_total.columns[1:])
