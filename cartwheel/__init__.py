"""Spark jobs for e-commerce web sessions and courier parcel events."""

__version__ = "0.1.0"
