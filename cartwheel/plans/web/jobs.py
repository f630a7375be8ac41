"""Web analytics jobs. Each reads the session export in ``data_dir``."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from cartwheel.plans.web import loading, products, reports, sketches, visitors
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.tables import ShardRange, Tables

FIRST_QUARTER = ShardRange("20170101", "20170331")
JUNE = ShardRange("20170601", "20170630")
JULY = ShardRange("20170701", "20170731")
JUNE_AND_JULY = ShardRange(JUNE.first, JULY.last)
FEATURED_PRODUCT = "Harbor Fleece Hoodie"

_PURCHASE_FIELDS = ("product_name", "product_revenue", "product_quantity")


def web_monthly_totals(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = FIRST_QUARTER
) -> DataFrame:
    """Return visits, pageviews, transactions and revenue per month."""
    return reports.monthly_totals(Tables(spark, data_dir).sessions(shards))


def web_bounce_rate_by_source(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = JULY
) -> DataFrame:
    """Return visits, bounces and bounce rate per traffic source."""
    return reports.bounce_rate_by_source(Tables(spark, data_dir).sessions(shards))


def web_revenue_by_week_and_month(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = JUNE
) -> DataFrame:
    """Return weekly and monthly revenue per traffic source."""
    return reports.revenue_by_week_and_month(Tables(spark, data_dir).sessions(shards))


def web_pageviews_by_purchaser_type(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = JUNE_AND_JULY
) -> DataFrame:
    """Return the monthly average pageviews of buyers and non-buyers."""
    return reports.pageviews_by_purchaser_type(Tables(spark, data_dir).sessions(shards))


def web_transactions_per_buyer(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = JULY
) -> DataFrame:
    """Return the average number of transactions per buyer by month."""
    return reports.transactions_per_buyer(Tables(spark, data_dir).sessions(shards))


def web_revenue_per_session(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = JULY
) -> DataFrame:
    """Return the average revenue per purchasing session by month."""
    return reports.revenue_per_session(Tables(spark, data_dir).sessions(shards))


def web_co_purchased_products(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: ShardRange = JULY,
    product_name: str = FEATURED_PRODUCT,
) -> DataFrame:
    """Return the other products purchased by buyers of ``product_name``."""
    return reports.co_purchased_products(
        Tables(spark, data_dir).sessions(shards, _PURCHASE_FIELDS), product_name
    )


def web_funnel_rates(
    spark: SparkSession, data_dir: str, *, shards: ShardRange = FIRST_QUARTER
) -> DataFrame:
    """Return monthly view-to-cart and view-to-purchase conversion rates."""
    return reports.funnel_rates(
        Tables(spark, data_dir).sessions(shards, ["product_sku"])
    )


_STANDARD_REPORTS = (
    (web_monthly_totals, FIRST_QUARTER),
    (web_bounce_rate_by_source, JULY),
    (web_revenue_by_week_and_month, JUNE),
    (web_pageviews_by_purchaser_type, JUNE_AND_JULY),
    (web_transactions_per_buyer, JULY),
    (web_revenue_per_session, JULY),
    (web_co_purchased_products, JULY),
    (web_funnel_rates, FIRST_QUARTER),
)


def web_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: ShardRange | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write each of the eight standard reports to its own directory and return a manifest.

    Each report uses its default shard range unless ``shards`` overrides them all. Existing output is
    replaced only after all eight have been computed.
    """
    outputs = Outputs(spark, store_dir)
    ranges = {
        report: shards or default_shards for report, default_shards in _STANDARD_REPORTS
    }
    outputs.install(
        {
            job.__name__: outputs.stage(job(spark, data_dir, shards=ranges[job]))
            for job in ranges
        }
    )

    manifest_entries, row_counts = [], []
    for report, shard_range in ranges.items():
        name = lit(report.__name__).alias("report")
        row_counts.append(
            outputs.read(report.__name__).agg(name, count("*").alias("rows_written"))
        )
        bounds = lit(shard_range.first).alias("first_shard"), lit(
            shard_range.last
        ).alias("last_shard")
        manifest_entries.append(
            struct(
                name,
                *bounds,
                count_if(shard_range.condition()).alias("sessions_in_range"),
            )
        )
    in_any_range = reduce(
        operator.or_,
        (shard_range.condition() for shard_range in sorted(set(ranges.values()))),
    )
    sessions = Tables(spark, data_dir).sessions().filter(in_any_range)
    coverage = sessions.agg(array(*manifest_entries).alias("entries")).select(
        inline("entries")
    )
    return outputs.save(
        "manifest", coverage.join(reduce(DataFrame.union, row_counts), "report")
    )


def web_daily_shard_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the export into daily partitions, then reload the latest day, which may have received new rows."""
    outputs = Outputs(spark, store_dir)
    export = Tables(spark, data_dir).sessions()
    loading.load_sessions(outputs, export)
    if shards := outputs.partitions(loading.SESSIONS):
        loading.reload_shard(outputs, export, max(shards))
    return loading.describe_load(outputs)


def web_product_lines(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a flattened table with one row per product action, so analysts can avoid nested arrays."""
    lines = products.product_lines(Tables(spark, data_dir).sessions())
    return Outputs(spark, store_dir).save("product_lines", lines)


def web_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly funnel and revenue rank."""
    sessions = Tables(spark, data_dir).sessions(
        product_fields=["product_name", "product_revenue"]
    )
    return products.product_funnel(sessions)


def web_cart_abandonment(
    spark: SparkSession, data_dir: str, *, recovery_hours: int = 168
) -> DataFrame:
    """Return cart abandonment and recovery metrics per SKU."""
    sessions = Tables(spark, data_dir).sessions(product_fields=["product_sku"])
    return products.cart_abandonment(sessions, timedelta(hours=recovery_hours))


def web_co_purchase_top_pairs(
    spark: SparkSession, data_dir: str, *, partners: int = 5
) -> DataFrame:
    """Return the "customers also bought" list for each product."""
    sessions = Tables(spark, data_dir).sessions(product_fields=_PURCHASE_FIELDS)
    return products.co_purchase_top_pairs(sessions, partners)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buyers: int = 3,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent itemsets of products purchased by the same visitor, with no maximum size."""
    sessions = Tables(spark, data_dir).sessions(product_fields=_PURCHASE_FIELDS)
    return products.frequent_product_sets(sessions, min_buyers, min_support)


def web_ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per source at each step of the ordered view, add-to-cart, purchase funnel."""
    return visitors.ordered_session_funnel(Tables(spark, data_dir).sessions())


def web_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, buyers and revenue over time for each monthly cohort of new visitors."""
    return visitors.cohort_retention(Tables(spark, data_dir).sessions())


def web_source_attribution(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 30
) -> DataFrame:
    """Attribute revenue to traffic sources under three attribution models."""
    return visitors.source_attribution(
        Tables(spark, data_dir).sessions(), timedelta(days=lookback_days)
    )


def web_rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active visitor counts over rolling 1-, 7- and 28-day windows."""
    return visitors.rolling_active_visitors(Tables(spark, data_dir).sessions())


def approx_visitors_by_source(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a visitor sketch per source and day, then merge them into monthly and overall estimates."""
    daily_sketches = sketches.daily_visitor_sketches(Tables(spark, data_dir).sessions())
    return sketches.visitors_by_period(
        Outputs(spark, store_dir).save("daily_visitor_sketches", daily_sketches)
    )


def approx_product_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_overlap: float = 0.07,
    sketch_size: int = sketches.SKETCH_SIZE,
) -> DataFrame:
    """Find product pairs with similar audiences, by estimated Jaccard similarity of their viewers.

    The default threshold is far enough below 0.10 that no pair with that true similarity is missed.
    """
    sessions = Tables(spark, data_dir).sessions(product_fields=["product_name"])
    return sketches.audience_overlap(sessions, min_overlap, sketch_size)
