"""Load a table of status rules by name or path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartwheel.functions.statuses import STATUS_TABLES, StatusTable
from cartwheel.sources.files import Files


def load_status_table(spark: SparkSession, name_or_path: str) -> StatusTable:
    """Return a built-in status table ('snapshot' or 'lifecycle'), or load one from a JSON file."""
    if name_or_path in STATUS_TABLES:
        return STATUS_TABLES[name_or_path]
    files = Files(spark, name_or_path)
    if not files.exists(name_or_path):
        raise ValueError(
            f"{name_or_path!r} is neither a file nor one of {', '.join(STATUS_TABLES)}"
        )
    return StatusTable.from_json(files.read_text(name_or_path))
