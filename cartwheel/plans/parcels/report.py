"""Upsert each run of the lifecycle table into the persisted parcel report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartwheel.operators.merge import merge_into
from cartwheel.operators.sizing import tasks_sized_for
from cartwheel.plans.parcels import log
from cartwheel.plans.parcels.lifecycle import Scope, lifecycle_table
from cartwheel.plans.parcels.replica import REPLICAS
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.store import Transaction, Store, Version
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize, temporary_steps

REPORT = "parcel_report"
KEY = "order_code"


def stage_merge(store: Store, tables: Tables, source: DataFrame) -> Transaction:
    """Stage a merge of ``source`` into the report. Readers see it once the transaction is committed.

    The first merge starts from the report in the input tables, or from an empty table if there is none.
    """
    txn = store.draft()
    merge_into(txn, REPORT, _read_merge_target(txn, tables, source), source, KEY)
    return txn


def run_on_replica(
    store: Store, tables: Tables, scope: Scope, changes_before: datetime | None
) -> Version:
    """Run one scheduled update of the replicas, then the enriched log and handover legs, then the report.

    All are committed atomically with the run number. In the report, ``first_run`` is the run that inserted
    a row and ``last_run`` is the run that last wrote it; 0 refers to the pre-existing report.
    """
    txn = store.draft()
    run_number = txn.progress["report_run"] = txn.progress.get("report_run", 0) + 1
    inputs = [
        tables.read(name)
        for replica in REPLICAS
        for name in (replica.name, replica.log)
        if tables.has(name)
    ]
    with temporary_steps(store.spark), tasks_sized_for(tables.events, *inputs):
        for replica in REPLICAS:
            replica.apply(txn, tables, changes_before)
        replica_dfs = {
            replica.name: replica.read(txn, materialize).select(
                SCHEMAS[replica.name].names
            )
            for replica in REPLICAS
        }
        tables = tables.replacing(**replica_dfs)
        txn.replace(
            log.ENRICHED,
            log.enrich_log(tables.events, tables.shipments, tables.requests),
        )
        tables = tables.replacing(
            tracking_events=log.as_current(txn.read(log.ENRICHED))
        )
        txn.replace(log.LEGS, log.handover_legs(tables.events))

        source = lifecycle_table(tables, scope, legs=txn.read(log.LEGS)).withColumn(
            "last_run", lit(run_number)
        )
        target = _read_merge_target(txn, tables, source)
        target = target.withColumns(
            {c: lit(0) for c in ("first_run", "last_run") if c not in target.columns}
        )
        merge_into(
            txn, REPORT, target, source, KEY, on_insert={"first_run": lit(run_number)}
        )
    return txn.publish()


def _read_merge_target(
    txn: Transaction, tables: Tables, source: DataFrame
) -> DataFrame:
    return txn.read_or(REPORT, tables.report if tables.has(REPORT) else source.limit(0))
