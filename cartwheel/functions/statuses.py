"""Derive the business status of a request/shipment pair from a decision table.

Labels have the format "<code>. <text>", with a "(FINAL)" suffix for terminal statuses.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from cartwheel.functions.columns import as_column
from cartwheel.functions.decisions import first_match, matches

FINAL_MARKER = "(FINAL)"
DEFAULT_STATUS_CODE = "00"
FALLBACK_STAGE = "rider_not_told"

# Business-facing label for each stage, ordered by status code.
LABELS = {
    "rider_not_told": "CHƯA THÔNG BÁO RIDER",
    "cancelled_by_partner": "01. Huỷ bởi đối tác",
    "cancelled_by_courier": "02. Huỷ bởi ",
    "awaiting_pickup": "03. Chưa thu gom",
    "picking_up": "04. Đang thu gom",
    "picking_up_again": "04. Đang thu gom - lại",
    "picked_up": "05. Thu gom TC",
    "pickup_failed": "06. Thu gom KTC",
    "pickup_given_up": "07. Thu gom KTC - huỷ (FINAL)",
    "stored_from_shop": "08. Nhập kho chờ giao - shop",
    "stored_at_hub": "08. Nhập kho chờ giao - hub",
    "at_centre": "08b. Đã bàn giao SC",
    "left_at_centre": "08b. Đã bàn giao SC (FINAL)",
    "centre_confirmed": "08c. Xác nhận đã bàn giao SC (FINAL)",
    "delivering": "09. Đang giao",
    "delivered": "10. Giao TC (FINAL)",
    "delivery_failed": "11. Giao KTC",
    "redelivery_requested": "12. Yêu cầu phát lại",
    "stored_for_redelivery": "12. Nhập kho chờ phát lại",
    "stored_for_return": "13. Nhập kho chờ hoàn lại",
    "return_confirmed": "13. Đã hoàn shop (FINAL)",
    "return_allowed": "13b. Xác nhận có thể hoàn",
    "return_booked": "14. Yêu cầu chuyển hoàn mới",
    "return_handed_in": "14. Nhập kho chờ hoàn",
    "returning": "14. Đang hoàn",
    "return_failed": "14. Hoàn KTC",
    "returned": "14. Đã hoàn shop (FINAL)",
    "delivery_turned_back": "14b. Đơn giao đang hoàn",
    "compensated": "15. Chốt đền bù",
}


class Rule(NamedTuple):
    """A stage and its conditions, in the format accepted by :func:`decisions.matches`."""

    stage: str
    when: Mapping[str, object]


@dataclass(frozen=True)
class StatusTable:
    """Status rules in order of precedence, with a label for each stage."""

    rules: tuple[Rule, ...]
    labels: Mapping[str, str]

    def __post_init__(self) -> None:
        unlabelled_stages = {
            FALLBACK_STAGE,
            *(rule.stage for rule in self.rules),
        } - set(self.labels)
        if unlabelled_stages:
            raise ValueError(
                f"stages without a label: {', '.join(sorted(unlabelled_stages))}"
            )

    @classmethod
    def from_json(cls, text: str) -> StatusTable:
        """Parse a table in the :meth:`to_json` format. Missing labels use their defaults."""
        table = json.loads(text)
        return cls(
            tuple(Rule(**rule) for rule in table["rules"]),
            LABELS | table.get("labels", {}),
        )

    def to_json(self) -> str:
        """Serialise the table to JSON so it can be edited without code changes."""
        table = {
            "rules": [rule._asdict() for rule in self.rules],
            "labels": dict(self.labels),
        }
        return json.dumps(table, ensure_ascii=False, indent=2)

    def label(self) -> Column:
        """Return the label of the first matching rule, or the fallback label if none match."""
        cases = ((matches(rule.when), self.labels[rule.stage]) for rule in self.rules)
        return first_match(cases, self.labels[FALLBACK_STAGE])


def status_code(label: Column | str) -> Column:
    """Extract the status code prefix from a label, defaulting to '00'."""
    label = as_column(label)
    return F.when(label.contains(". "), substring_index(label, ". ", 1)).otherwise(
        DEFAULT_STATUS_CODE
    )


def is_final(label: Column | str) -> Column:
    """Check whether a label represents a terminal status."""
    return as_column(label).endswith(FINAL_MARKER)


def _rule(stage: str, **conditions: object) -> Rule:
    return Rule(stage, conditions)


_BACK_OFFICE_CLOSURE_RULES = (
    _rule("cancelled_by_partner", request_status="Canceled"),
    _rule("compensated", request_state="compensation"),
)
_IN_TRANSIT_RULES = (
    _rule("picking_up", shipment_status="Active", shipment_type="Pickup"),
    _rule("delivering", shipment_status=["Active", "Onway"]),
    _rule("delivered", shipment_status="Completed"),
    _rule("delivery_failed", shipment_status="SendUnsuccessful"),
    _rule(
        "return_allowed",
        shipment_status="Returned",
        shipment_state="ToReturn",
        is_returnable=1,
    ),
    _rule(
        "redelivery_requested",
        shipment_status="Returned",
        shipment_state="ToReturn",
        request_state="NeedToReDeliver",
    ),
    _rule(
        "stored_for_redelivery", shipment_status="Returned", shipment_state="ToReturn"
    ),
    _rule(
        "stored_for_return",
        shipment_status="StorageToReturn",
        shipment_state="Returning",
    ),
    _rule(
        "return_confirmed", shipment_status="Returned", shipment_state="ConfirmReturned"
    ),
    _rule("returned", shipment_status="Returned", shipment_type="Return"),
    _rule("returning", shipment_status="Returning", shipment_type="Return"),
    _rule(
        "return_failed", shipment_status="ReturnUnsuccessful", shipment_type="Return"
    ),
    _rule("returning", shipment_status="Returned", shipment_state="Returning"),
    _rule("delivery_turned_back", shipment_status="Returned"),
    _rule("centre_confirmed", service_type="FM", request_state="confirm_handed_over"),
    _rule(
        "at_centre",
        service_type="FM",
        shipment_status="Pickuped",
        request_state="handed_over",
    ),
    _rule(
        "left_at_centre",
        service_type="FM",
        shipment_status="Pickuped",
        shipment_state="StorageToDelivery",
        store_id=[5326, 5327],
        request_time={"below": "2020-09-28"},
    ),
    _rule(
        "stored_from_shop",
        shipment_status="Pickuped",
        shipment_state=["StorageToDelivery", "handed_over"],
    ),
)
_HUB_DROP_OFF_RULES = (
    _rule("stored_at_hub", request_status="New", shipment_status=None, is_shipped=1),
    _rule(
        "stored_at_hub", request_status="AddressUpdated", pickup_created=0, is_shipped=1
    ),
)
_PRE_STORAGE_RULES = (
    _rule("picked_up", shipment_status="Pickuped"),
    _rule("picking_up_again", shipment_status="CanceledPickup"),
    _rule(
        "pickup_given_up",
        shipment_status="PickupUnsuccessful",
        shipment_state="PickupFailed",
        pickup_created=1,
    ),
    _rule(
        "pickup_failed",
        shipment_status="PickupUnsuccessful",
        shipment_type=["Pickup", None],
    ),
    _rule("awaiting_pickup", request_status="New", shipment_status=None, is_shipped=0),
    _rule("awaiting_pickup", request_status="AddressUpdated", pickup_created=0),
    _rule(
        "return_booked",
        service_type="FMRT",
        request_status="AddressUpdated",
        is_shipped=0,
    ),
    _rule(
        "return_handed_in",
        service_type="FMRT",
        request_status="AddressUpdated",
        is_shipped=1,
    ),
    _rule("stored_at_hub", request_status="AddressUpdated"),
    _rule("cancelled_by_courier", shipment_status="Canceled"),
)

# In the snapshot table, cancellation and compensation override the shipment status. The lifecycle
# table omits those overrides and adds rules for parcels that the sender dropped off at a hub.
SNAPSHOT_STATUSES = StatusTable(
    _BACK_OFFICE_CLOSURE_RULES + _IN_TRANSIT_RULES + _PRE_STORAGE_RULES, LABELS
)
LIFECYCLE_STATUSES = StatusTable(
    _IN_TRANSIT_RULES + _HUB_DROP_OFF_RULES + _PRE_STORAGE_RULES, LABELS
)
STATUS_TABLES = {"snapshot": SNAPSHOT_STATUSES, "lifecycle": LIFECYCLE_STATUSES}
