"""Tests with hand-computed results for boundary conditions and ties that random data rarely covers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from cartwheel.functions.times import TICK
from cartwheel.plans.operations import jobs as operations
from cartwheel.plans.parcels import jobs as parcels
from cartwheel.plans.parcels.milestones import RETURNED_NOTE
from cartwheel.plans.quality import jobs as quality
from cartwheel.plans.web import jobs as web
from tests.support import assert_rows_equal, write_tables


def march_timestamp(day, hour, minute=0):
    return datetime(2022, 3, day, hour, minute)


def request(number, **columns):
    defaults = {
        "group_id": 1,
        "partner_id": 1,
        "status": "New",
        "created_time": march_timestamp(1, 9),
    }
    return {"request_id": number} | defaults | columns


def assign_event_ids(*events):
    return [{"event_id": event_id} | event for event_id, event in enumerate(events)]


def make_event(request_id, status, event_time, **columns):
    return {
        "request_id": request_id,
        "status": status,
        "created_time": event_time,
    } | columns


def test_lifecycle_of_parcel_returned_after_two_failed_deliveries(spark, tmp_path):
    history = [
        (1, "PickupUnsuccessful", march_timestamp(1, 9, 30), {"reason": "closed"}),
        (1, "Pickuped", march_timestamp(1, 10), {"shipper_id": 7}),
        (1, "handing_over", march_timestamp(1, 12), {}),
        (1, "handed_over", march_timestamp(1, 14), {"note": "SC North"}),
        (2, "Onway", march_timestamp(2, 8), {}),
        (2, "SendUnsuccessful", march_timestamp(2, 10), {"reason": "away"}),
        (2, "handed_over", march_timestamp(2, 17), {"note": "Hub 1"}),
        (2, "SendUnsuccessful", march_timestamp(3, 10), {"reason": "refused"}),
        (2, "Returned", march_timestamp(3, 12), {"state": "ConfirmReturned"}),
        (2, "handing_over", march_timestamp(3, 13), {}),
        (2, "handed_over", march_timestamp(3, 15), {"note": "SC North"}),
        (3, "Returning", march_timestamp(4, 8), {}),
        (3, "Returned", march_timestamp(4, 11), {"note": RETURNED_NOTE}),
    ]
    events = [
        make_event(
            1,
            status,
            time,
            shipment_id=leg_id,
            modified_time=time + timedelta(minutes=5),
            **extra_columns,
        )
        for leg_id, status, time, extra_columns in history
    ]
    legs = [
        (1, "Pickup", "Pickuped"),
        (2, "Delivery", "Returned"),
        (3, "Return", "Returned"),
    ]
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[
            request(1, order_code="A", service_type="6h", is_returnable=1)
        ],
        shipments=[
            {
                "shipment_id": leg_id,
                "request_id": 1,
                "order_code": "A",
                "shipment_type": leg_type,
                "status": status,
            }
            for leg_id, leg_type, status in legs
        ],
        tracking_events=assign_event_ids(*events),
        request_groups=[{"group_id": 1}],
        accounts=[{"user_id": 7, "user_name": "Rider 7"}],
    )
    [row] = parcels.parcel_lifecycle_table(spark, data_dir).toArrow().to_pylist()
    expected = {
        "shipment_id": 3,
        "status_label": "14. Đã hoàn shop (FINAL)",
        "expected_pickup_time": march_timestamp(1, 11),
        "pickup_unsuccess_reason": "closed",
        "picked_up_time": march_timestamp(1, 10),
        "picked_up_rider": "Rider 7",
        "expected_send_transfer_time": march_timestamp(1, 11),
        "expected_rod_time": march_timestamp(2, 0),
        "first_handing_over_time": march_timestamp(1, 12),
        "centre_send_in_time": march_timestamp(1, 14),
        "centre_send_out_time": march_timestamp(2, 8),
        "start_delivery_time": march_timestamp(2, 8, 5),
        "redelivery_inbound_time": march_timestamp(2, 17),
        "expected_delivery_time": march_timestamp(3, 8),
        "second_attempt_time": march_timestamp(3, 10, 5),
        "delivery_fail_reason": "refused",
        "delivered_time": None,
        "returnable_transfer_time": march_timestamp(3, 13),
        "return_transfer_end_time": march_timestamp(3, 15),
        "expected_return_transfer_time": march_timestamp(3, 18),
        "centre_return_out_time": march_timestamp(4, 8),
        "hub_return_in_time": None,
        "completed_returned_time": march_timestamp(4, 11, 5),
        "returned_time": march_timestamp(4, 11),
    }
    assert {column: row[column] for column in expected} == expected


def test_centre_arrival_start_bound_is_exclusive(spark, tmp_path):
    start = datetime(2022, 1, 1)
    arrivals = assign_event_ids(
        make_event(1, "handed_over", start, note="SC"),
        make_event(2, "handed_over", start + TICK, note="SC"),
    )
    data_dir = write_tables(
        tmp_path, shipment_requests=[request(1), request(2)], tracking_events=arrivals
    )
    result_df = parcels.lifecycle_hub_send_milestones(spark, data_dir).select(
        "request_id", "centre_send_in_time"
    )
    assert_rows_equal(result_df, [(1, None), (2, start + TICK)])


def test_pickup_at_deadline_is_on_time(spark, tmp_path):
    pickups = assign_event_ids(
        make_event(1, "Pickuped", march_timestamp(1, 11)),
        make_event(2, "Pickuped", march_timestamp(1, 11, 30)),
    )
    data_dir = write_tables(
        tmp_path, shipment_requests=map(request, (1, 2, 3)), tracking_events=pickups
    )
    assert_rows_equal(
        operations.pickup_sla_compliance(spark, data_dir),
        [(1, "202203", "Sameday", 3, 1, 1, 1, 30.0)],
    )


def test_step_is_not_overdue_when_no_longer_applicable(spark, tmp_path):
    picked_up = ("Pickuped", march_timestamp(1, 10))
    histories = {
        "delivered without a hub": [picked_up, ("Completed", march_timestamp(1, 15))],
        "cancelled": [("Canceled", march_timestamp(1, 9, 30))],
        "returned": [
            picked_up,
            ("handing_over", march_timestamp(1, 13)),
            ("Returning", march_timestamp(3, 9)),
        ],
        "left the hub before its pickup": [
            ("handing_over", march_timestamp(1, 9, 30)),
            picked_up,
            ("Completed", march_timestamp(2, 3)),
        ],
        "stalled": [picked_up],
        "forgotten": [],
    }
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[
            request(n, order_code=code) for n, code in enumerate(histories)
        ],
        shipments=[
            {
                "shipment_id": n,
                "request_id": n,
                "order_code": code,
                "shipment_type": "Return",
            }
            for n, code in enumerate(histories)
        ],
        tracking_events=assign_event_ids(
            *(
                make_event(n, status, time, shipment_id=n, modified_time=time)
                for n, history in enumerate(histories.values())
                for status, time in history
            )
        ),
        request_groups=[{"group_id": 1}],
    )
    summary_df = operations.lifecycle_deadline_summary(spark, data_dir).drop(
        "month", "service_class"
    )
    rows = summary_df.toArrow().to_pylist()
    metrics_by_step = {
        row["step"]: {name: n for name, n in row.items() if n and name != "step"}
        for row in rows
    }
    assert metrics_by_step == {
        "pickup": {"parcels": 6, "on_time": 4, "closed_otherwise": 1, "overdue": 1},
        "send_transfer": {
            "parcels": 4,
            "closed_otherwise": 1,
            "late": 1,
            "out_of_order": 1,
            "overdue": 1,
        }
        | {"avg_late_hours": 2.0},
        "delivery": {
            "parcels": 4,
            "on_time": 1,
            "closed_otherwise": 1,
            "late": 1,
            "overdue": 1,
            "avg_late_hours": 3.0,
        },
    }


def test_route_endpoints_are_previous_and_next_arrivals(spark, tmp_path):
    history = [
        ("handing_over", march_timestamp(1, 8), "not a hub"),
        ("handed_over", march_timestamp(1, 9, 30), "A"),
        ("Onway", march_timestamp(1, 10), None),
        ("handing_over", march_timestamp(1, 11), None),
        ("SendUnsuccessful", march_timestamp(1, 12), None),
        ("handing_over", march_timestamp(1, 12), None),
        ("handed_over", march_timestamp(1, 16), "B"),
    ]
    data_dir = write_tables(
        tmp_path,
        tracking_events=assign_event_ids(
            *(make_event(1, s, time, note=note) for s, time, note in history)
        ),
    )
    expected = [
        ("Handing over", None, "A", 1, 0, 1.5, 1.5),
        ("Handing over", "A", None, 1, 1, None, None),
        ("Fail Delivery/Return", None, "B", 1, 0, 4.0, 4.0),
    ]
    assert_rows_equal(operations.hub_route_transit_times(spark, data_dir), expected)


def test_cod_is_overdue_only_after_seven_full_days(spark, tmp_path):
    week_ago = datetime(2022, 6, 24)
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[request(1, cod=Decimal(1)), request(2, cod=Decimal(20))],
        tracking_events=assign_event_ids(
            make_event(1, "Completed", week_ago),
            make_event(2, "Completed", week_ago - TICK),
        ),
        request_groups=[{"group_id": 1, "sender_id": 5}],
    )
    assert_rows_equal(
        operations.cod_settlement(spark, data_dir), [(5, 2, 21, 0, 21, 20)]
    )


def test_arrival_lag_of_exactly_one_hour_is_not_late(spark, tmp_path):
    modified_times = [
        march_timestamp(1, 10),
        march_timestamp(1, 10) + TICK,
        march_timestamp(1, 11),
        None,
    ]
    events = assign_event_ids(
        *(
            make_event(1, "New", march_timestamp(1, 9), modified_time=time)
            for time in modified_times
        )
    )
    result_df = quality.log_arrival_lag(
        spark, write_tables(tmp_path, tracking_events=events)
    )
    assert_rows_equal(result_df, [(date(2022, 3, 1), 4, 2, 2.0, 0)])


def test_attribution_lookback_window_is_exactly_thirty_days(spark, tmp_path):
    def make_session(visitor_id, start_time, source, transactions=None):
        nested_fields = {
            "traffic_source": {"source": source},
            "totals": {"transactions": transactions},
        }
        return {
            "full_visitor_id": visitor_id,
            "visit_start_time": start_time,
        } | nested_fields

    sessions = [
        make_session("in time", march_timestamp(1, 9), "search"),
        make_session("in time", march_timestamp(1, 9), "mail"),
        make_session("in time", march_timestamp(31, 9), "(direct)", 1),
        make_session("too late", march_timestamp(1, 9) - TICK, "search"),
        make_session("too late", march_timestamp(31, 9), "(direct)", 1),
    ]
    attribution_df = web.web_source_attribution(
        spark, write_tables(tmp_path, web_sessions=sessions)
    ).drop("revenue")
    expected = [
        ("own_session", "(direct)", 2),
        ("first_touch", "mail", 1),
        ("first_touch", "search", 1),
        ("last_non_direct", "mail", 1),
        ("last_non_direct", "(direct)", 1),
    ]
    assert_rows_equal(attribution_df, expected)
