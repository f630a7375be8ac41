"""Batch jobs, grouped by domain.

In each package the domain modules define DataFrame transformations, ``jobs`` runs them against a
directory of input tables, and ``sql`` provides reference implementations for the tests.
"""
