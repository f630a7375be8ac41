"""Check the standard web reports, the status snapshot and every status rule against hand-written expected rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.web import jobs as web
from cartwheel.sources.tables import ShardRange
from tests.support import assert_rows_equal, write_tables

HOODIE = web.FEATURED_PRODUCT


def make_session(visitor_id, visit_date, source, totals, *hits, shard=None):
    totals_fields = (
        "visits",
        "pageviews",
        "bounces",
        "transactions",
        "total_transaction_revenue",
    )
    return {
        "full_visitor_id": visitor_id,
        "shard_day": shard or visit_date,
        "visit_date": visit_date,
        "traffic_source": {"source": source},
        "totals": dict(zip(totals_fields, totals, strict=True)),
        "hits": list(hits),
    }


def make_hit(action_type, *product_names, revenue=None, quantity=None):
    metrics = {"product_revenue": revenue, "product_quantity": quantity}
    products = [
        {"product_sku": name, "product_name": name} | metrics for name in product_names
    ]
    return {"ecommerce_action": {"action_type": action_type}, "product": products}


# 1 January 2017 is a Sunday, so it falls in week 00.
SESSIONS = [
    make_session(
        "ann",
        "20170101",
        "mail",
        (1, 10, None, 1, 30),
        make_hit("2", "Bag", "Mug", "Cap"),
        make_hit("6", HOODIE, revenue=30),
    ),
    make_session(
        "ann",
        "20170102",
        "mail",
        (None, 4, None, 2, 20),
        make_hit("3", "Mug"),
        make_hit("6", "Mug", revenue=20, quantity=2),
    ),
    make_session(
        "bob",
        "20170102",
        "search",
        (1, 7, None, 1, 10),
        make_hit("5", "Mug", revenue=10, quantity=9),
    ),
    make_session("bob", "20170108", "search", (1, 1, 1, None, None)),
    make_session("cem", "20170109", "search", (1, 2, None, None, None)),
    make_session("cem", "20170131", "search", (1, 50, None, 0, None), shard="20170201"),
    make_session(
        "ann",
        "20170201",
        "mail",
        (1, 3, 1, None, None),
        make_hit("2", "Cap"),
        make_hit("6", "Cap", quantity=5),
    ),
    make_session("dia", "20170228", "late", (1, 9, 1, 9, 99), shard="20170301"),
]
EXPECTED_REPORTS = {
    web.web_monthly_totals: [("201701", 5, 74, 4, 60), ("201702", 1, 3, None, None)],
    web.web_bounce_rate_by_source: [("search", 4, 1, 25.0), ("mail", 2, 1, 50.0)],
    web.web_revenue_by_week_and_month: [
        ("MONTH", "201701", "mail", 50),
        ("MONTH", "201701", "search", 10),
        ("MONTH", "201702", "mail", None),
        ("WEEK", "201700", "mail", 30),
        ("WEEK", "201701", "mail", 20),
        ("WEEK", "201701", "search", 10),
        ("WEEK", "201702", "search", None),
        ("WEEK", "201705", "search", None),
        ("WEEK", "201705", "mail", None),
    ],
    web.web_pageviews_by_purchaser_type: [("201701", 10.5, 1.5)],
    web.web_transactions_per_buyer: [("201701", 2.0)],
    web.web_revenue_per_session: [("201701", 30.0)],
    web.web_co_purchased_products: [("Mug", 2)],
    web.web_funnel_rates: [("201701", 3, 1, 2, 33.33, 66.67)],
}

_FIRST_MILE = {"service_type": "FM", "store_id": 5327}
_EARLY = {"created_time": datetime(2020, 9, 27)}
_NOT_EARLY = {"created_time": datetime(2020, 9, 28)}
_ADDRESS_UPDATED = {"status": "AddressUpdated"}

# Fields: shipment "status state type" ("-" is null), request values, snapshot label, and lifecycle label if different.
LABEL_CASES = [
    ("Completed", {"status": "Canceled"}, "01. Huỷ bởi đối tác", "10. Giao TC (FINAL)"),
    ("Onway", {"state": "compensation"}, "15. Chốt đền bù", "09. Đang giao"),
    ("Active - Pickup", {}, "04. Đang thu gom"),
    ("Active - Delivery", {}, "09. Đang giao"),
    ("Onway - Pickup", {}, "09. Đang giao"),
    ("SendUnsuccessful", {}, "11. Giao KTC"),
    (
        "Returned ToReturn",
        {"is_returnable": 1, "state": "NeedToReDeliver"},
        "13b. Xác nhận có thể hoàn",
    ),
    ("Returned ToReturn", {"state": "NeedToReDeliver"}, "12. Yêu cầu phát lại"),
    ("Returned ToReturn Return", {}, "12. Nhập kho chờ phát lại"),
    ("StorageToReturn Returning", {}, "13. Nhập kho chờ hoàn lại"),
    ("Returned ConfirmReturned Return", {}, "13. Đã hoàn shop (FINAL)"),
    ("Returned Returning Return", {}, "14. Đã hoàn shop (FINAL)"),
    ("Returning - Return", {}, "14. Đang hoàn"),
    ("ReturnUnsuccessful - Return", {}, "14. Hoàn KTC"),
    ("Returned Returning Delivery", {}, "14. Đang hoàn"),
    ("Returned", {}, "14b. Đơn giao đang hoàn"),
    (
        "Pickuped",
        _FIRST_MILE | {"state": "confirm_handed_over"},
        "08c. Xác nhận đã bàn giao SC (FINAL)",
    ),
    ("Pickuped", _FIRST_MILE | {"state": "handed_over"}, "08b. Đã bàn giao SC"),
    ("Pickuped StorageToDelivery", _FIRST_MILE | _EARLY, "08b. Đã bàn giao SC (FINAL)"),
    (
        "Pickuped StorageToDelivery",
        _FIRST_MILE | _NOT_EARLY,
        "08. Nhập kho chờ giao - shop",
    ),
    ("Pickuped handed_over", {}, "08. Nhập kho chờ giao - shop"),
    (
        "-",
        {"status": "New", "is_shipped": 1},
        "CHƯA THÔNG BÁO RIDER",
        "08. Nhập kho chờ giao - hub",
    ),
    (
        "Pickuped",
        _ADDRESS_UPDATED | {"pickup_created": 0, "is_shipped": 1},
        "05. Thu gom TC",
        "08. Nhập kho chờ giao - hub",
    ),
    ("CanceledPickup", {}, "04. Đang thu gom - lại"),
    (
        "PickupUnsuccessful PickupFailed Pickup",
        {"pickup_created": 1},
        "07. Thu gom KTC - huỷ (FINAL)",
    ),
    (
        "PickupUnsuccessful PickupFailed Pickup",
        {"pickup_created": 0},
        "06. Thu gom KTC",
    ),
    ("PickupUnsuccessful", {}, "06. Thu gom KTC"),
    ("PickupUnsuccessful - Delivery", {}, "CHƯA THÔNG BÁO RIDER"),
    ("-", {"status": "New", "is_shipped": 0}, "03. Chưa thu gom"),
    (
        "Canceled",
        _ADDRESS_UPDATED
        | {"pickup_created": 0, "service_type": "FMRT", "is_shipped": 0},
        "03. Chưa thu gom",
    ),
    (
        "-",
        _ADDRESS_UPDATED | {"service_type": "FMRT", "is_shipped": 0},
        "14. Yêu cầu chuyển hoàn mới",
    ),
    (
        "-",
        _ADDRESS_UPDATED | {"service_type": "FMRT", "is_shipped": 1},
        "14. Nhập kho chờ hoàn",
    ),
    ("Canceled", _ADDRESS_UPDATED, "08. Nhập kho chờ giao - hub"),
    ("Canceled", {}, "02. Huỷ bởi "),
]


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_web_reports_match_expected_rows(spark, tmp_path, report):
    data_dir = write_tables(tmp_path, web_sessions=SESSIONS)
    assert_rows_equal(
        report(spark, data_dir, shards=ShardRange("20170101", "20170228")),
        EXPECTED_REPORTS[report],
    )


def test_status_rules_assign_expected_labels(spark, tmp_path):
    requests, shipments, expected = [], [], []
    for case_id, (shipment_spec, request, *labels) in enumerate(LABEL_CASES):
        fields = zip(
            ("status", "state", "shipment_type"), shipment_spec.split(), strict=False
        )
        shipments.append(
            {"shipment_id": case_id, "request_id": case_id}
            | {k: v for k, v in fields if v != "-"}
        )
        requests.append({"request_id": case_id} | request)
        expected += [
            (case_id, "snapshot", labels[0]),
            (case_id, "lifecycle", labels[-1]),
        ]
    data_dir = write_tables(tmp_path, shipment_requests=requests, shipments=shipments)
    labelled_df = parcels.parcel_status_labels(spark, data_dir)
    assert_rows_equal(
        labelled_df.select("request_id", "rule_table", "status_label"), expected
    )


def test_latest_status_snapshot(spark, tmp_path):
    def may(day):
        return datetime(2022, 5, day)

    def make_rows(columns, *values):
        return [dict(zip(columns.split(), row, strict=False)) for row in values]

    data_dir = write_tables(
        tmp_path,
        shipment_requests=make_rows(
            "request_id group_id order_code created_time "
            "store_id receiver_city value_goods need_redelivery modified_time",
            (1, 1, "A", may(1)),
            (2, 1, "A", may(2), 5, "Huế", Decimal(9), 1, may(3)),
            (3, 1, "B", may(2)),
            (4, 2, "C", may(2)),
        ),
        shipments=make_rows(
            "shipment_id request_id order_code data_status status shipment_type trip_id modified_time",
            (1, 1, "A", 0),
            (2, 2, "A", 0, "Pickuped", "Pickup"),
            (3, 2, "A", 1, "Completed", "Delivery", 7, may(9)),
            (4, 2, "A", None, "Canceled"),
        ),
        tracking_events=make_rows(
            "event_id shipment_id request_id status created_time shipper_id is_3pl",
            (1, 1, 1, "Active", may(1), 1, 1),
            (2, 1, 1, "3pls_picking", may(3), 1, 1),
            (3, 2, 2, "Pickuped", may(5), 2, 0),
            (4, 2, 2, "Pickuped", may(4), 1, 1),
            (5, 3, 2, "Completed", may(6), 2, 0),
            (6, 3, 2, "Completed", may(8), 1, 0),
            (7, None, 3, "handing_over", may(2)),
        ),
        request_groups=make_rows(
            "group_id sender_id sender_name data_status",
            (1, 3, "typed", None),
            (2, 3, "gone", 2),
        ),
        trip_riders=make_rows(
            "trip_id user_id is_selected", (7, 0, 0), (7, 1, 1), (7, 2, 1)
        ),
        accounts=make_rows(
            "user_id user_name owner_id",
            (1, "Ghn North"),
            (2, "Rider"),
            (3, "Branch", 4),
            (4, "Owner"),
        ),
        partner_stores=make_rows("store_id store_name city", (5, "Depot", "Vinh")),
    )
    common_fields = {"created_time": may(2), "merchant_id": 4, "merchant_name": "Owner"}
    expected_delivered = common_fields | {
        "request_id": 2,
        "shipment_id": 3,
        "order_code": "A",
        "receiver_city": "Huế",
        "goods_value": 9,
        "last_updated_time": may(9),
        "redelivery": "YES",
        "store_name": "Depot",
        "rider_name": "Ghn North",
        "is_on_transit": 0,
        "status_code": "10",
        "status_label": "10. Giao TC (FINAL)",
        "complete_time": may(8),
        "first_picked_up_time": may(5),
        "is_3pl": 1,
        "carrier": "GHN",
        "carrier_pickup_city": "Vinh",
        "carrier_delivery_city": "Huế",
        "carrier_assign_time": may(3),
        "carrier_pickup_time": may(4),
    }
    expected_unshipped = common_fields | {
        "request_id": 3,
        "order_code": "B",
        "redelivery": "NO",
        "is_on_transit": 1,
    }
    expected_unshipped |= {"status_code": "00", "status_label": "CHƯA THÔNG BÁO RIDER"}
    snapshot_rows = (
        parcels.latest_status_snapshot(spark, data_dir)
        .orderBy("request_id")
        .toArrow()
        .to_pylist()
    )
    actual = [
        {name: value for name, value in row.items() if value is not None}
        for row in snapshot_rows
    ]
    assert actual == [expected_delivered, expected_unshipped]
