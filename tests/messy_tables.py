"""Generate small random input tables that satisfy only the guaranteed key constraints. All data is synthetic.

Values have low cardinality, so ties, duplicate codes, nulls, orphaned foreign keys and timestamps exactly on a
cutoff are common. Keys are skewed: one request, shipment, account and visitor each have about a third of the rows.
"""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from cartwheel.plans.parcels.milestones import RETURNED_NOTE
from cartwheel.plans.web.jobs import FEATURED_PRODUCT

REQUESTS = 400
SHIPMENTS = 700
EVENTS = 5000
SESSIONS = 900
GROUPS, TRIPS, ACCOUNTS = 40, 50, 30

DAYS = [
    date(2020, 9, 27),
    date(2020, 9, 28),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 3, 13),
]
DAYS += [
    date(2022, 4, 1),
    date(2022, 5, 1),
    date(2022, 5, 2),
    date(2022, 6, 1),
    date(2022, 6, 24),
]
DAYS += [
    date(2022, 6, 27),
    date(2022, 6, 28),
    date(2022, 6, 29),
    date(2022, 6, 30),
    date(2022, 7, 1),
]
TIMES_OF_DAY = """
    00:00 02:30 04:00 08:59:59.999999 09:00 10:29:59.999999 10:30 11:00 11:00:00.000001 15:00:00.000001
    15:59 15:59:00.000001 16:00 16:00:00.000001 17:00 23:59:59.999999
""".split()
STATUSES = """
    New Active Pickuped Pickuped PickupUnsuccessful CanceledPickup handing_over handing_over handed_over handed_over
    handed_over Onway Completed SendUnsuccessful SendUnsuccessful Returned Returned StorageToReturn Returning
    ReturnUnsuccessful Canceled 3pls_picking completed
""".split()
STATES = """
    StorageToDelivery PickupFailed handed_over ToReturn ConfirmReturned Returning compensation IsPaidCODToCustomer
""".split()
NOTES = [
    "SC North",
    "sc north",
    "Hub 1",
    "",
    RETURNED_NOTE,
    unicodedata.normalize("NFD", RETURNED_NOTE),
]
REASONS = [
    "No answer",
    " no answer ",
    "ĐÓNG CỬA",
    "đóng cửa",
    "",
    "  ",
    "refused",
    "refused\t",
]
CITIES = ["Vệ Lom", "vệ lom", "Tân Brúc", "Tân Brúc "]
PRODUCTS = [
    FEATURED_PRODUCT,
    FEATURED_PRODUCT + " ",
    "",
    "Mug",
    "mug",
    "Ünder",
    "～ cap",
    "\U0001f600 cap",
]
PRODUCTS += [f"Rare {i}" for i in range(4)]


class _RandomValueGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.08) -> object:
        return None if self.random() < null_rate else value

    def one_of(self, values: list, null_rate: float = 0.08) -> object:
        return self.maybe(self.choice(values), null_rate)

    def foreign_key(self, row_count: int) -> int | None:
        """Return a foreign key that may be the hot key, a regular key, an orphaned key or null."""
        return self.maybe(
            (
                1
                if self.random() < 1 / 3
                else self.randint(1, row_count + row_count // 20 + 1)
            ),
            0.05,
        )

    def moment(self) -> datetime:
        return datetime.combine(
            self.choice(DAYS), time.fromisoformat(self.choice(TIMES_OF_DAY))
        )

    def code(self, prefix: str, cardinality: int) -> str | None:
        return self.one_of(
            ["", "N/A", "HOT"]
            if self.random() < 0.1
            else [f"{prefix}{self.randrange(cardinality)}"]
        )

    def money(self) -> Decimal | None:
        return self.maybe(Decimal(self.choice([0, -150, 99, 12345, 10**13])) / 100)

    def flag(self) -> int | None:
        return self.one_of([0, 1])

    def data_status(self) -> int | None:
        return self.one_of([0, 0, 0, 1, 1, 1, 2], 0.15)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    requests = [_make_request(rng, request_id) for request_id in range(1, REQUESTS + 1)]
    shipments = [
        _make_shipment(rng, shipment_id, requests)
        for shipment_id in range(1, SHIPMENTS + 1)
    ]
    names = ["GHN depot", "a ninjaVAN van", "ghn and ninjavan", "Rider", "Rider"]
    return {
        "shipment_requests": requests,
        "shipments": shipments,
        "tracking_events": _add_duplicates(
            rng, [_make_event(rng, event_id) for event_id in range(1, EVENTS + 1)]
        ),
        "request_groups": [_group(rng, group_id) for group_id in range(1, GROUPS + 1)],
        "trip_riders": [
            {
                "trip_id": rng.foreign_key(TRIPS),
                "user_id": rng.foreign_key(ACCOUNTS),
                "is_selected": rng.flag(),
            }
            for _ in range(4 * TRIPS)
        ],
        "accounts": [
            {
                "user_id": user_id,
                "user_name": rng.one_of(names),
                "owner_id": rng.maybe(rng.randint(1, ACCOUNTS + 3)),
            }
            for user_id in range(1, ACCOUNTS + 1)
        ],
        "partner_stores": [
            {
                "store_id": store_id,
                "store_name": rng.maybe(f"Store {store_id}"),
                "city": rng.one_of(CITIES),
            }
            for store_id in range(5325, 5329)
        ],
        "carrier_status_map": [
            {
                "raw_status": rng.one_of(STATUSES),
                "carrier_status": rng.one_of(["moving", "done"], 0.2),
            }
            for _ in range(25)
        ],
        "parcel_report": _add_duplicates(
            rng, [_make_report_row(rng, rng.choice(requests)) for _ in range(150)]
        ),
        "web_sessions": _add_duplicates(
            rng, [_make_session(rng) for _ in range(SESSIONS)]
        ),
        "request_changes": _generate_change_log(
            rng, "request_id", REQUESTS, lambda n: _make_request(rng, n)
        ),
        "shipment_changes": _generate_change_log(
            rng, "shipment_id", SHIPMENTS, lambda n: _make_shipment(rng, n, requests)
        ),
    }


def _generate_change_log(
    rng: _RandomValueGenerator,
    key: str,
    row_count: int,
    make_row: Callable[[int], dict],
) -> list[dict]:
    changes = []
    for change_id in range(row_count // 2):
        operation = rng.one_of(["insert", "update", "update", "delete", "Delete"])
        row_id = rng.foreign_key(row_count) or 2
        change_time = datetime.combine(
            date(2022, 7, rng.randint(3, 4)),
            time.fromisoformat(rng.choice(TIMES_OF_DAY[:2])),
        )
        row = {key: row_id} if operation == "delete" else make_row(row_id)
        changes.append(
            {"change_id": change_id, "operation": operation, "change_time": change_time}
            | row
        )
    return _add_duplicates(rng, changes)


def _add_duplicates(rng: _RandomValueGenerator, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_request(rng: _RandomValueGenerator, request_id: int) -> dict:
    text_columns = """
        coupon_code master_code package_description delivery_note pickup_district pickup_ward pickup_address
        receiver_district receiver_ward receiver_address receiver_name receiver_phone
    """.split()
    count_columns = [
        "package_quantity",
        "pickup_attempts",
        "delivery_attempts",
        "return_attempts",
    ]
    timestamp_columns = [
        "created_time",
        "modified_time",
        "last_pickup_attempt_time",
        "shipped_time",
    ]
    return {
        "request_id": request_id,
        "group_id": rng.foreign_key(GROUPS),
        "order_code": rng.code("A", 500),
        "customer_order_code": rng.code("A", 700),
        "partner_id": rng.one_of([1004, 1004, 1004, 1011, 1011, 1037]),
        "service_type": rng.one_of(
            ["6h", "24h", "24h-6kg", "ND24", "2h", "Economy", "FM", "FMRT"]
        ),
        "status": rng.one_of(
            [
                "New",
                "New",
                "AddressUpdated",
                "AddressUpdated",
                "Done",
                "Canceled",
                "WrongRequest",
            ]
        ),
        "state": rng.one_of(
            ["NeedToReDeliver", "handed_over", "confirm_handed_over", "compensation"],
            0.5,
        ),
        "data_status": rng.data_status(),
        "pickup_city": rng.one_of(CITIES),
        "receiver_city": rng.one_of(CITIES),
        **{
            name: rng.maybe(rng.randint(5325, 5329))
            for name in ("store_id", "pickup_store_id", "delivery_store_id")
        },
        **{
            name: rng.flag()
            for name in (
                "is_returnable",
                "is_shipped",
                "pickup_created",
                "need_redelivery",
            )
        },
        **{
            name: rng.money()
            for name in (
                "cod",
                "cost_discount",
                "value_manifest",
                "value_goods",
                "weight",
            )
        },
        **{name: rng.maybe(f"{name} {rng.randrange(20)}") for name in text_columns},
        **{name: rng.maybe(rng.randrange(9)) for name in count_columns},
        **{name: rng.maybe(rng.moment()) for name in timestamp_columns},
    }


def _make_shipment(
    rng: _RandomValueGenerator, shipment_id: int, requests: list[dict]
) -> dict:
    request_id = rng.foreign_key(REQUESTS)
    inherits_codes = (
        request_id is not None and request_id <= REQUESTS and rng.random() < 0.85
    )
    source_request = (
        requests[request_id - 1] if inherits_codes else rng.choice(requests)
    )
    return {
        "shipment_id": shipment_id,
        "request_id": request_id,
        "trip_id": rng.foreign_key(TRIPS),
        "order_code": source_request["order_code"],
        "customer_order_code": source_request["customer_order_code"],
        "tracking_number": rng.maybe(f"T{shipment_id}"),
        "shipment_type": rng.one_of(["Pickup", "Delivery", "Return"]),
        "status": rng.one_of(STATUSES),
        "state": rng.one_of(STATES, 0.3),
        "send_fail_reason": rng.one_of(REASONS),
        "pickup_fail_reason": rng.one_of(REASONS),
        "data_status": rng.data_status(),
        "created_time": rng.maybe(rng.moment()),
        "modified_time": rng.maybe(rng.moment()),
    }


def _make_event(rng: _RandomValueGenerator, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "shipment_id": rng.foreign_key(SHIPMENTS),
        "request_id": rng.foreign_key(REQUESTS * 3 // 4),
        "trip_id": rng.foreign_key(TRIPS),
        "shipper_id": rng.foreign_key(ACCOUNTS),
        "status": rng.one_of([*STATUSES, ""], 0.04),
        "state": rng.one_of(STATES, 0.5),
        "note": rng.one_of(NOTES),
        "reason": rng.one_of(REASONS),
        "is_3pl": rng.flag(),
        "data_status": rng.data_status(),
        "created_time": rng.moment(),
        "modified_time": rng.maybe(rng.moment(), 0.15),
    }


def _group(rng: _RandomValueGenerator, group_id: int) -> dict:
    return {
        "group_id": group_id,
        "sender_id": rng.foreign_key(ACCOUNTS),
        "data_status": 0 if group_id == 1 else rng.data_status(),
        **{
            name: rng.maybe(f"{name} {group_id}")
            for name in ("partner_name", "sender_name", "sender_phone")
        },
    }


def _make_report_row(rng: _RandomValueGenerator, request: dict) -> dict:
    request_fields = {
        name: request[name]
        for name in ("request_id", "partner_id", "cod", "weight", "receiver_city")
    }
    request_fields |= {
        "request_status": request["status"],
        "request_state": request["state"],
    }
    return {
        **{name: rng.maybe(value) for name, value in request_fields.items()},
        "order_code": (
            request["order_code"] if rng.random() < 0.8 else rng.code("GONE", 20)
        ),
        "sender_id": rng.foreign_key(ACCOUNTS),
        "shipment_status": rng.one_of(STATUSES),
        "last_updated_time": rng.maybe(rng.moment()),
    }


def _make_session(rng: _RandomValueGenerator) -> dict:
    days = [
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2017, 1, 2),
        date(2017, 3, 12),
        date(2017, 3, 31),
    ]
    days += [
        date(2017, 5, 31),
        date(2017, 6, 1),
        date(2017, 6, 24),
        date(2017, 7, 1),
        date(2017, 7, 8),
    ]
    days += [date(2017, 7, 31)]
    day = rng.choice(days)
    malformed_dates = [
        "",
        "20170230",
        "2017-06-01",
        "2017061",
        "20170601 ",
        "20170701\n",
        "201707011",
        "+2017071",
    ]

    def format_or_corrupt_date(value: date) -> str:
        return rng.choice(malformed_dates) if rng.random() < 0.04 else f"{value:%Y%m%d}"

    def make_product() -> dict:
        name = rng.choice(PRODUCTS[: rng.randint(1, len(PRODUCTS))])
        return {
            "product_sku": rng.maybe(f"SKU {name}"),
            "product_name": rng.maybe(name),
            "product_revenue": rng.one_of([0, 5_000_000, -1], 0.7),
            "product_quantity": rng.one_of([1, 2, 7], 0.3),
        }

    def make_hit() -> dict:
        return {
            "ecommerce_action": rng.maybe(
                {"action_type": rng.one_of(["0", "2", "2", "3", "3", "6", "6 "])}
            ),
            "product": rng.maybe(
                [rng.maybe(make_product()) for _ in range(rng.randrange(3))]
            ),
        }

    totals = {
        "visits": rng.one_of([1, 1, 1, 0]),
        "pageviews": rng.one_of([1, 3, 40, -2]),
        "bounces": rng.maybe(1, 0.6),
        "transactions": rng.one_of([0, 1, 1, 3], 0.6),
        "total_transaction_revenue": rng.one_of([0, 7_500_000, 10**13, -5], 0.5),
    }
    return {
        "full_visitor_id": (
            "robot"
            if rng.random() < 1 / 3
            else rng.choice(["", "0"]) + str(rng.randrange(60) or "")
        ),
        "shard_day": format_or_corrupt_date(
            day + timedelta(days=rng.choice([0, 0, 0, 1]))
        ),
        "visit_date": format_or_corrupt_date(day),
        "visit_start_time": datetime.combine(
            day, rng.choice([time(0), time(2, 30), time(2, 30, 0, 1)])
        ),
        "totals": rng.maybe(totals),
        "traffic_source": rng.maybe(
            {
                "source": rng.one_of(
                    ["(direct)", "(direct)", "search", "Search", "", "mail"]
                )
            }
        ),
        "hits": rng.maybe([rng.maybe(make_hit()) for _ in range(rng.randrange(7))]),
    }
