"""Load the session export into a table partitioned by daily shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_if, lit

from cartwheel.functions.aggregates import total
from cartwheel.functions.decisions import first_match
from cartwheel.functions.times import is_valid_date_key
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.schemas import SCHEMAS

SESSIONS = "web_sessions"
QUARANTINE = "rejected_sessions"
LOADED = "loaded"


def load_sessions(outputs: Outputs, export: DataFrame) -> None:
    """Load the full export. Sessions with a malformed date are quarantined with a rejection reason."""
    valid, rejected = _split_valid_and_rejected(export)
    # Rebalancing coalesces small shards into few files and splits a skewed one across many tasks.
    staging_dir = outputs.stage(valid.hint("rebalance", "shard_day"), ["shard_day"])
    outputs.install({SESSIONS: staging_dir, QUARANTINE: outputs.stage(rejected)})


def reload_shard(outputs: Outputs, export: DataFrame, shard_day: str) -> None:
    """Overwrite one shard with its rows from the export. Other partitions are not rewritten."""
    if not (shard_day.isascii() and shard_day.isdigit()):
        raise ValueError(f"not a shard such as 20170101: {shard_day!r}")
    in_shard = col("shard_day").eqNullSafe(shard_day)
    valid, rejected = _split_valid_and_rejected(export.filter(in_shard))
    if outputs.has(QUARANTINE):
        rejected = rejected.unionByName(outputs.read(QUARANTINE).filter(~in_shard))
    staging_dir = outputs.stage(valid.drop("shard_day").hint("rebalance"))
    outputs.install(
        {
            f"{SESSIONS}/shard_day={shard_day}": staging_dir,
            QUARANTINE: outputs.stage(rejected),
        }
    )


def describe_load(outputs: Outputs) -> DataFrame:
    """Count stored sessions, hits and late-arriving loaded sessions per shard and outcome."""
    loaded = outputs.read(SESSIONS, SCHEMAS[SESSIONS]).withColumn(
        "outcome", lit(LOADED)
    )
    is_late = (col("outcome") == LOADED) & (col("visit_date") < col("shard_day"))
    return (
        loaded.unionByName(outputs.read(QUARANTINE))
        .groupBy("shard_day", "outcome")
        .agg(
            count("*").alias("sessions"),
            total(array_size("hits.ecommerce_action")).alias("hit_count"),
            count_if(is_late).alias("late_sessions"),
        )
    )


def _split_valid_and_rejected(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    outcome = first_match(
        [
            (~is_valid_date_key("shard_day"), "bad_shard"),
            (~is_valid_date_key("visit_date"), "bad_date"),
        ],
        LOADED,
    )
    classified = export.withColumn("outcome", outcome)
    is_valid = col("outcome") == LOADED
    return classified.filter(is_valid).drop("outcome"), classified.filter(~is_valid)
