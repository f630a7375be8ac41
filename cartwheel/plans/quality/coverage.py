"""Coverage reports that show maintainers which records the business rules match and miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    inline,
    lit,
    struct,
)

from cartwheel.functions.decisions import first_match, matches
from cartwheel.functions.statuses import FALLBACK_STAGE, Rule, StatusTable
from cartwheel.operators.joins import lookup
from cartwheel.plans.parcels import lifecycle
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize


def request_outcomes(tables: Tables, scope: lifecycle.Scope) -> DataFrame:
    """Label each request as 'included', or with the first rule that excludes it from the lifecycle table."""
    id_cols = ("request_id", "shipment_id")
    time_cols = ("request_time", "shipment_time")
    code_cols = ("request_code", "shipment_code", "shipment_customer_code")
    eligible = materialize(
        lifecycle.eligible_pairs(tables, scope).select(*id_cols, *code_cols, *time_cols)
    )
    latest_per_customer_code = lifecycle.newest_per_customer_code(eligible)
    passing_pairs_by_rule = {
        "shipments_deleted": eligible,
        "hidden_by_customer_code": latest_per_customer_code,
        "superseded": lifecycle.latest_per_order_code(latest_per_customer_code),
    }

    df = lookup(
        tables.requests,
        tables.groups.select("group_id", lit(True).alias("has_group")),
        "group_id",
    )
    requirements = {**scope.requirements(), "no_group": col("has_group")}
    for reason, pairs in passing_pairs_by_rule.items():
        passed = (
            pairs.select("request_id").distinct().withColumn(f"not_{reason}", lit(True))
        )
        df = df.join(passed, "request_id", "left")
        requirements[reason] = col(f"not_{reason}")
    failures = (
        (~condition.eqNullSafe(True), reason)
        for reason, condition in requirements.items()
    )
    return df.select(
        "request_id", "order_code", first_match(failures, "included").alias("outcome")
    )


def rule_coverage(pairs: DataFrame, status_table: StatusTable) -> DataFrame:
    """For each rule in order, count the pairs it matches (``fit``) and those it matches first (``decides``).

    A rule that matches many pairs but is never the first match is shadowed. The last row is the fallback.
    """
    rules = [*status_table.rules, Rule(FALLBACK_STAGE, {})]
    rule_matches = pairs.select(
        array(*(matches(rule.when) for rule in rules)).alias("fits")
    )
    rule_counts = [
        struct(
            lit(rule_number).alias("rule_number"),
            lit(rule.stage).alias("stage"),
            lit(status_table.labels[rule.stage]).alias("status_label"),
            count_if(element_at("fits", rule_number)).alias("fit"),
            count_if(col("decider") == rule_number).alias("decides"),
        )
        for rule_number, rule in enumerate(rules, start=1)
    ]
    first_matches = rule_matches.withColumn("decider", array_position("fits", True))
    return first_matches.agg(array(*rule_counts).alias("tallies")).select(
        inline("tallies")
    )


def carrier_status_coverage(
    events: DataFrame, carrier_statuses: DataFrame
) -> DataFrame:
    """Report the usage of each third-party carrier status and whether it maps to zero, one or multiple names."""
    status_usage = (
        events.filter((col("is_3pl") == 1) & col("status").isNotNull())
        .groupBy(col("status").alias("raw_status"))
        .agg(
            count_distinct("event_id").alias("event_count"),
            F.max("created_time").alias("last_seen_time"),
        )
    )
    # A status mapped to both a name and null has two entries, which duplicates rows in any join to the lookup.
    mappings = carrier_statuses.distinct().groupBy("raw_status")
    mapping_counts = mappings.agg(
        count("carrier_status").alias("names"), count("*").alias("entries")
    )
    findings = [(col("names") == 0, "unnamed"), (col("entries") > 1, "ambiguous")]
    df = status_usage.join(mapping_counts, "raw_status", "left").fillna({"names": 0})
    return df.withColumn("finding", first_match(findings, "named")).drop("entries")
