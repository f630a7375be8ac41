"""Test that corpus jobs with a reference SQL query return the same schema and rows as that query."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.catalog import get_reference_sql
from cartwheel.llm.jobs import near_duplicate_components, quality_rule_ledger
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal


@pytest.mark.parametrize("job", [near_duplicate_components, quality_rule_ledger])
def test_job_matches_reference_sql_on_sample_and_edge_cases(
    spark, data_root, tmp_path, job
):
    sample = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    edge_cases = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS},
        sample.schema,
    )
    pq.write_table(
        pa.concat_tables([sample, edge_cases]), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet'")
        expected = conn.sql(get_reference_sql(job)).to_arrow_table()

    actual = job(spark, str(tmp_path))
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, expected)
