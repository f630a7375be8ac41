"""Courier domain definitions: event statuses, sort keys, soft deletes, service classes, carriers and hub types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from cartwheel.functions.columns import as_column
from cartwheel.functions.decisions import first_match

# Event statuses for pickup and delivery attempts, hub departures and arrivals, and resolved deliveries.
PICKED_UP = "Pickuped"
PICKUP_FAILED = "PickupUnsuccessful"
DELIVERED = "Completed"
DELIVERY_FAILED = "SendUnsuccessful"
DEPARTURE, ARRIVAL = "handing_over", "handed_over"
RESOLVED_STATUSES = (DELIVERED, "Canceled", "Returning")

# Sort keys for the event log. event_id breaks ties, so event selection is deterministic.
EVENT_TIME_ORDER = ("created_time", "event_id")
MODIFIED_TIME_ORDER = ("modified_time", "event_id")
INGESTION_ORDER = ("event_id",)

# No tiebreaker is needed when only the timestamp is selected.
CREATED_TIME_ORDER = ("created_time",)

# The data_status of a soft-deleted row.
DELETED = 2

SAMEDAY = "Sameday"
NEXTDAY = "Nextday"
EXPRESS = "Express"

# Maps service type substrings to service classes. The first match takes precedence.
SERVICE_MARKERS = {"6": SAMEDAY, "24": NEXTDAY, "2": EXPRESS}

# Maps substrings of the lowercased account name to third-party carriers.
CARRIER_MARKERS = {"ghn": "GHN", "ninjavan": "NJV"}

# Substring of an arrival note that identifies a sorting centre.
CENTRE_MARKER = "SC"


def not_deleted(data_status: Column | str = "data_status") -> Column:
    """Return true unless the row is soft-deleted. A null status counts as not deleted."""
    return ~as_column(data_status).eqNullSafe(DELETED)


def is_marked_active(data_status: Column | str = "data_status") -> Column:
    """Return a predicate like :func:`not_deleted` that also filters out rows with a null status."""
    return as_column(data_status) != DELETED


def service_class(service_type: Column | str = "service_type") -> Column:
    """Map a service type to Sameday, Nextday or Express. Null defaults to Sameday; unknown types pass through."""
    service_type = as_column(service_type)
    cases = (
        (service_type.contains(marker), name)
        for marker, name in SERVICE_MARKERS.items()
    )
    return first_match(cases, coalesce(service_type, lit(SAMEDAY)))


def carrier_name(account_name: Column | str) -> Column:
    """Return the account's third-party carrier code, falling back to the account name."""
    lowercase_name = lower(account_name)
    cases = (
        (lowercase_name.contains(marker), name)
        for marker, name in CARRIER_MARKERS.items()
    )
    return first_match(cases, as_column(account_name))


def classify_hub(
    status: Column | str = "status", note: Column | str = "note"
) -> Column:
    """Classify an arrival's hub as 'centre' or 'local' from its note. Returns null for other events or a null note."""
    note = as_column(note)
    is_arrival_with_note = (as_column(status) == "handed_over") & note.isNotNull()
    return when(
        is_arrival_with_note,
        when(note.contains(CENTRE_MARKER), "centre").otherwise("local"),
    )
