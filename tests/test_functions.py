"""Tests for column expressions: calendar keys, rounding, deadlines and status rules."""

from __future__ import annotations

import itertools
from datetime import date, datetime, time, timedelta

import pytest
from cartwheel.functions.aggregates import percent, rounded_percent
from cartwheel.functions.courier import (
    carrier_name,
    classify_hub,
    is_marked_active,
    not_deleted,
    service_class,
)
from cartwheel.functions.decisions import matches
from cartwheel.functions.statuses import LABELS, LIFECYCLE_STATUSES, Rule, StatusTable
from cartwheel.functions.times import (
    hour_start,
    hours_between,
    midnight,
    month_key,
    parse_date_key,
    week_key,
)
from cartwheel.plans.parcels.jobs import parcel_status_labels
from cartwheel.plans.quality.jobs import status_rule_coverage
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def assert_column_results(spark, schema, cases, *columns):
    """Check column expressions against cases, each holding the input values followed by the expected results."""
    input_df = create_df(spark, schema, [case[: -len(columns)] for case in cases])
    assert_rows_equal(
        input_df.select(
            "*", *(column.alias(f"result{i}") for i, column in enumerate(columns))
        ),
        cases,
    )


def test_week_and_month_keys_match_strftime(spark):
    days = [date(2011, 12, 20) + timedelta(days=n) for n in range(4800)]
    cases = [(day, f"{day:%Y%W}", f"{day:%Y%m}") for day in days]
    assert_column_results(spark, "day date", cases, week_key("day"), month_key("day"))


def test_parse_date_key_accepts_only_valid_eight_digit_dates(spark):
    malformed = [
        "20170229",
        "20171301",
        "2017011",
        "201701011",
        "20170101 ",
        "20170101\n",
        "２０１７０１０１",
        "",
        None,
    ]
    cases = [("20160229", date(2016, 2, 29)), *((text, None) for text in malformed)]
    assert_column_results(spark, "text string", cases, parse_date_key("text"))


def test_time_functions_ignore_dst_gap(strained_spark):
    in_gap = datetime(2022, 3, 13, 2, 30)
    next_day = datetime(2022, 3, 14, 2, 30)
    case = (in_gap, next_day, datetime(2022, 3, 13), datetime(2022, 3, 13, 2), 24.0)
    columns = midnight("a"), hour_start("a"), hours_between("a", "b")
    assert_column_results(
        strained_spark, "a timestamp_ntz, b timestamp_ntz", [case], *columns
    )


def test_percentages_round_half_up_and_handle_zero_denominator(spark):
    cases = [
        (201, 20_000, 1.005, 1.01),
        (1, 3, 100 / 3, 33.33),
        (23, 160, 14.375, 14.38),
        (5, 0, None, None),
    ]
    assert_column_results(
        spark,
        "part long, whole long",
        cases,
        percent("part", "whole"),
        rounded_percent("part", "whole"),
    )


def test_soft_delete_predicates_differ_on_null(spark):
    cases = [(0, True, True), (2, False, False), (None, True, None)]
    assert_column_results(
        spark, "data_status int", cases, not_deleted(), is_marked_active()
    )


def test_service_class(spark):
    cases = [
        ("24h-6kg", "Sameday"),
        (None, "Sameday"),
        ("ND24", "Nextday"),
        ("72h", "Express"),
        ("FM", "FM"),
        ("", ""),
    ]
    assert_column_results(spark, "service_type string", cases, service_class())


def test_carrier_name(spark):
    cases = [
        ("NinjaVan for Ghn", "GHN"),
        ("NINJAVAN", "NJV"),
        ("Other", "Other"),
        (None, None),
    ]
    assert_column_results(spark, "name string", cases, carrier_name("name"))


def test_classify_hub(spark):
    cases = [
        ("handed_over", "DISCO", "centre"),
        ("handed_over", "sc", "local"),
        ("handed_over", "", "local"),
    ]
    cases += [("handed_over", None, None), ("handing_over", "SC", None)]
    assert_column_results(spark, "status string, note string", cases, classify_hub())


# Fields: time of day, the Sameday and Nextday due hours for pickup, delivery and transfer, and the redelivery due hour.
DUE_HOUR_CASES = [
    ("00:00:00", 11, 17, 24, 48, 11, 18, 12),
    ("08:59:59.999999", 11, 17, 24, 48, 11, 18, 12),
    ("09:00:00", 11, 17, 24, 48, 11, 18, 24),
    ("10:29:59.999999", 11, 17, 24, 48, 11, 18, 24),
    ("10:30:00", 17, 17, None, 48, 18, 18, 24),
    ("11:00:00", 17, 17, None, 48, 18, 18, 24),
    ("11:00:00.000001", 17, 17, 36, 48, 18, 18, 24),
    ("15:59:00", 17, 17, 36, 48, 18, 18, 24),
    ("15:59:00.000001", None, 17, 36, 48, None, 18, None),
    ("16:00:00", None, None, 36, 48, None, None, None),
    ("16:00:00.000001", 24, 24, 36, 48, 32, 32, 32),
    ("23:59:59.999999", 24, 24, 36, 48, 32, 32, 32),
]


def test_decision_conditions(spark):
    cases = [(1, True, True), (2, False, True), (3, False, False), (None, True, None)]
    assert_column_results(
        spark, "n int", cases, matches({"n": [1, None]}), matches({"n": {"below": 3}})
    )
    with pytest.raises(ValueError, match="not a condition"):
        matches({"n": {"above": 3}})


@pytest.fixture(scope="module")
def every_combination(tmp_path_factory):
    """Write requests and shipments covering every combination of the values used by the status rules."""
    request_values = {
        "status": ["New", "AddressUpdated", "Canceled"],
        "state": [
            None,
            "NeedToReDeliver",
            "handed_over",
            "confirm_handed_over",
            "compensation",
        ],
        "service_type": ["FM", "FMRT"],
        "is_returnable": [0, 1],
        "is_shipped": [0, 1],
        "pickup_created": [0, 1],
        "store_id": [5327],
        "created_time": [datetime(2020, 9, 27, 23, 59), datetime(2020, 9, 28)],
    }
    statuses = [
        None,
        "Active",
        "Onway",
        "Completed",
        "SendUnsuccessful",
        "Returning",
        "ReturnUnsuccessful",
    ]
    statuses += [
        "CanceledPickup",
        "Canceled",
        "Returned",
        "Pickuped",
        "PickupUnsuccessful",
    ]
    status_state_pairs = [(status, None) for status in statuses]
    status_state_pairs += [
        ("Returned", state) for state in ("ToReturn", "ConfirmReturned", "Returning")
    ]
    status_state_pairs += [
        ("Pickuped", "StorageToDelivery"),
        ("Pickuped", "handed_over"),
    ]
    status_state_pairs += [
        ("StorageToReturn", "Returning"),
        ("PickupUnsuccessful", "PickupFailed"),
    ]

    requests = [
        dict(zip(request_values, values, strict=True), request_id=i)
        for i, values in enumerate(itertools.product(*request_values.values()))
    ]
    combinations = itertools.product(
        range(len(requests)), status_state_pairs, ["Pickup", "Return", None]
    )
    shipments = [
        {
            "shipment_id": i,
            "request_id": request_id,
            "status": status,
            "state": state,
            "shipment_type": shipment_type,
        }
        for i, (request_id, (status, state), shipment_type) in enumerate(combinations)
    ]
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        shipment_requests=requests,
        shipments=shipments,
    )


def test_status_labels_match_reference_sql_for_all_combinations(
    spark, every_combination
):
    labelled_df = parcel_status_labels(spark, every_combination)
    assert_rows_equal(
        labelled_df, run_sql(every_combination, "FROM {parcel_status_labels}")
    )
    assert {
        label
        for (label,) in collect_sorted_rows(
            labelled_df.select("status_label").distinct()
        )
    } == set(LABELS.values())


@pytest.mark.parametrize("rules", ["snapshot", "lifecycle"])
def test_rule_coverage_matches_label_counts_with_no_shadowed_rules(
    spark, every_combination, rules
):
    coverage_df = status_rule_coverage(spark, every_combination, rules=rules)
    expected_sql = f"SELECT status_label, count(*) FROM {{parcel_status_labels}} WHERE rule_table = '{rules}' GROUP BY 1"
    assert_rows_equal(
        coverage_df.groupBy("status_label").sum("decides"),
        run_sql(every_combination, expected_sql),
    )
    rule_counts = coverage_df.orderBy("rule_number").collect()
    assert all(0 < row.decides <= row.fit for row in rule_counts)
    assert rule_counts[-1].fit == sum(row.decides for row in rule_counts)


def test_loads_rules_and_labels_from_file(spark, tmp_path):
    path = tmp_path / "rules.json"
    labels = {"done": "99. Done (FINAL)", "rider_not_told": "?"}
    rule_table = StatusTable((Rule("done", {"request_status": "Done"}),), labels)
    path.write_text(rule_table.to_json(), encoding="utf-8")
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[{"request_id": 1, "status": "Done"}, {"request_id": 2}],
    )
    labelled_df = parcel_status_labels(spark, data_dir, rule_tables=(str(path),)).drop(
        "rule_table"
    )
    assert_rows_equal(
        labelled_df,
        [(1, None, "99. Done (FINAL)", "99", True), (2, None, "?", "00", False)],
    )


def test_status_table_round_trips_json_and_rejects_missing_labels():
    assert StatusTable.from_json(LIFECYCLE_STATUSES.to_json()) == LIFECYCLE_STATUSES
    with pytest.raises(ValueError, match="without a label: lost"):
        StatusTable((Rule("lost", {}),), LABELS)
