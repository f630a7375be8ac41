"""The full-width parcel report, kept current from streams of requests, shipments and events.

After every batch the report is what one run of the lifecycle merge would make of the initial report
and everything received so far. A changed request or shipment arrives as a whole new row.

A batch never reads a stored table in full. Its changes are passed through the steps that choose a
parcel, and each step looks up only the keys that changed. For that, what has been received is
stored once for each key that it is looked up by.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from cartwheel.operators.incremental import KeyedTable, RowTable, changes_between
from cartwheel.operators.joins import among
from cartwheel.operators.merge import upsert
from cartwheel.operators.ranking import keep_latest
from cartwheel.plans.parcels.lifecycle import (
    CHOICE_COLUMNS,
    Scope,
    choose_parcels,
    describe_parcels,
    eligible_pairs,
    latest_per_order_code,
    newest_per_customer_code,
    with_order_code,
)
from cartwheel.plans.parcels.report import KEY
from cartwheel.sources.store import Draft, Version
from cartwheel.sources.tables import Tables
from cartwheel.sources.workspace import materialize
from cartwheel.streaming.feed import Feed

REQUESTS = "shipment_requests"
SHIPMENTS = "shipments"
EVENTS = "tracking_events"

_IDS = {REQUESTS: "request_id", SHIPMENTS: "shipment_id", EVENTS: "event_id"}
_BATCH, _EXISTS = "batch", "exists"
_INITIAL_REPORT = "initial_report"

# All that it takes to tell which parcels a request or a shipment touches.
_LINKING = """
    request_id shipment_id group_id partner_id order_code customer_order_code shipment_type status data_status
    created_time modified_time
""".split()


def _newest_by(name: str, key: str, *order: str) -> KeyedTable:
    return KeyedTable(name, key, partial(keep_latest, key=key, order=order))


# Of two rows with one id, the one modified later stays; if that is a tie, the one received later.
_REQUESTS = _newest_by("requests_by_id", "request_id", "modified_time", _BATCH)
_SHIPMENTS = _newest_by("shipments_by_id", "shipment_id", "modified_time", _BATCH)
_SHIPMENTS_OF_REQUEST = RowTable("shipments_by_request", "request_id")
_SHIPMENTS_OF_CODE = RowTable("shipments_by_order_code", KEY)
_EVENTS_OF_REQUEST = KeyedTable("events_by_request", "request_id")
_EVENTS_OF_SHIPMENT = KeyedTable("events_by_shipment", "shipment_id")
_RIVALS = RowTable("pairs_by_customer_code", "shipment_customer_code")
_FINALISTS = RowTable("pairs_by_order_code", KEY)
_PARCELS = _newest_by("parcels", KEY, _BATCH)


def lifecycle_feed(
    requests: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
    tables: Tables,
    scope: Scope,
) -> Feed:
    """Rebuild the parcels that a batch touches. ``tables`` supplies the initial report and what is not streamed."""
    streams = {REQUESTS: requests, SHIPMENTS: shipments, EVENTS: events}
    tagged = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    changes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return Feed(changes, partial(_apply, tables=tables, scope=scope))


def read_report(version: Version) -> DataFrame:
    """The initial report with the current row of every parcel merged in."""
    return upsert(
        version.read(_INITIAL_REPORT),
        _PARCELS.read(version).filter(_EXISTS).drop(_BATCH, _EXISTS),
        KEY,
    )


def _apply(draft: Draft, batch: DataFrame, tables: Tables, scope: Scope) -> None:
    if _INITIAL_REPORT not in draft.tables:
        draft.replace(_INITIAL_REPORT, tables.report)
    batch = materialize(batch)
    requests, shipments, events = (
        batch.select(f"{name}.*").dropna(subset=key) for name, key in _IDS.items()
    )
    _EVENTS_OF_REQUEST.add(draft, events.dropna(subset="request_id"))
    _EVENTS_OF_SHIPMENT.add(draft, events.dropna(subset="shipment_id"))

    old_shipments, new_shipments = _receive(
        draft, _SHIPMENTS, shipments, _keys("shipment_id", shipments, events)
    )
    request_ids = _keys(
        "request_id", requests, events, old_shipments, new_shipments
    ).dropna()
    old_requests, new_requests = _receive(draft, _REQUESTS, requests, request_ids)
    legs = _SHIPMENTS_OF_REQUEST.rows_for(draft, request_ids, like=new_shipments)
    other_legs = materialize(legs.join(new_shipments, "shipment_id", "left_anti"))
    _SHIPMENTS_OF_REQUEST.replace(draft, old_shipments, new_shipments)
    _SHIPMENTS_OF_CODE.replace(draft, _coded(old_shipments), _coded(new_shipments))

    def pairs(requests: DataFrame, shipments: DataFrame) -> DataFrame:
        touched = tables.replacing(
            shipment_requests=requests, shipments=shipments.unionByName(other_legs)
        )
        return materialize(
            with_order_code(eligible_pairs(touched, scope)).select(CHOICE_COLUMNS)
        )

    new_pairs = pairs(new_requests, new_shipments)
    rechosen = _choose_again(
        draft, *changes_between(pairs(old_requests, old_shipments), new_pairs)
    )
    codes = _keys(
        KEY, rechosen, new_pairs, _coded(old_shipments), _coded(new_shipments)
    )
    _rebuild(draft, materialize(codes.distinct()), tables, scope)


def _receive(
    draft: Draft, table: KeyedTable, rows: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store new versions of rows. Returns the linking columns of the given ``ids`` as they were, and as they are."""
    linking = [*(column for column in rows.columns if column in _LINKING), _BATCH]
    rows = materialize(table.fold(rows.withColumn(_BATCH, lit(draft.number))))
    before = materialize(table.rows_for(draft, ids, like=rows).select(linking))
    table.add(draft, rows)
    return before.drop(_BATCH), materialize(
        table.fold(before.unionByName(rows.select(linking))).drop(_BATCH)
    )


def _choose_again(draft: Draft, gone: DataFrame, come: DataFrame) -> DataFrame:
    """Find the newest pair of each customer code that lost or gained one. Returns the pairs that fell or rose."""
    code = "shipment_customer_code"
    rivals = _RIVALS.rows_for(draft, _keys(code, gone, come).dropna(), like=come)
    staying = materialize(rivals.select(CHOICE_COLUMNS).subtract(gone))
    _RIVALS.replace(draft, gone.dropna(subset=code), come.dropna(subset=code))
    fallen, risen = changes_between(
        *(newest_per_customer_code(staying.unionByName(rows)) for rows in (gone, come))
    )
    _FINALISTS.replace(draft, fallen, risen)
    return fallen.unionByName(risen)


def _rebuild(draft: Draft, codes: DataFrame, tables: Tables, scope: Scope) -> None:
    """Store the new row of each order code, or that it no longer has one."""
    chosen = materialize(latest_per_order_code(_FINALISTS.rows_for(draft, codes)))
    requests, shipments = (
        materialize(
            table.candidates_for(draft, chosen)
            .join(chosen, table.key, "left_semi")
            .drop(_BATCH)
        )
        for table in (_REQUESTS, _SHIPMENTS)
    )
    parcels = materialize(
        choose_parcels(
            tables.replacing(shipment_requests=requests, shipments=shipments), scope
        )
    )

    legs = materialize(_SHIPMENTS_OF_CODE.rows_for(draft, chosen))
    of_shipments = _EVENTS_OF_SHIPMENT.candidates_for(
        draft, _keys("shipment_id", legs, chosen)
    )
    of_requests = _EVENTS_OF_REQUEST.candidates_for(draft, chosen)
    narrowed = tables.replacing(
        shipment_requests=requests, shipments=legs, tracking_events=of_shipments
    )
    rows = describe_parcels(parcels, narrowed, scope, None, of_requests).withColumn(
        _EXISTS, lit(True)
    )
    rows = rows.unionByName(
        among(codes, chosen, KEY, negate=True), allowMissingColumns=True
    )
    _PARCELS.add(draft, materialize(rows).withColumn(_BATCH, lit(draft.number)))


def _coded(shipments: DataFrame) -> DataFrame:
    return shipments.select(KEY, "shipment_id", "shipment_type").dropna(subset=KEY)


def _keys(key: str, *tables: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (rows.select(key) for rows in tables))
