"""Courier performance reports: service levels, parcel flow, riders and finance."""
