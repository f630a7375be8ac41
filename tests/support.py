"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.catalog import expand_sql
from cartwheel.sources.schemas import SCHEMAS


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet; tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(expand_sql(sql)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list | dict)
        ]
        nested_values = [value for value in row if isinstance(value, list | dict)]
        return (
            repr(exact_values),
            repr(nested_values),
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding differences."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan, which is the final executed plan after an action on ``rows``."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled_during(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Measure shuffle writes within the block, yielding a dict populated with ``rows`` and ``bytes`` on exit."""
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    metric_names = {"rows": "shuffleRecordsWritten", "bytes": "shuffleBytesWritten"}
    counters = {
        unit: metrics.metricRegistry().counter(name)
        for unit, name in metric_names.items()
    }
    baseline = {unit: counter.getCount() for unit, counter in counters.items()}
    shuffle_writes = {}
    yield shuffle_writes
    shuffle_writes.update(
        {
            unit: counter.getCount() - baseline[unit]
            for unit, counter in counters.items()
        }
    )
