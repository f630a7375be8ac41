"""Check that approximate results are within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from cartwheel.plans.operations.jobs import approx_status_dwell_quantiles
from cartwheel.plans.web import sketches
from cartwheel.plans.web.jobs import (
    approx_product_audience_overlap,
    approx_visitors_by_source,
)
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir):
    return {"sample": str(data_root / "sf0.1"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def test_visitors_by_source(spark, data_dir):
    exact_sql = """
        SELECT source, period, count(*), count(DISTINCT visitor)
        FROM (SELECT *, unnest([strftime(started, '%Y%m'), 'ALL']) AS period FROM {flat_sessions}) GROUP BY ALL
    """
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_visitors_by_source(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_dwell_quantiles(spark, data_dir):
    exact_sql = """
        SELECT status, list_sort(list(date_diff('microsecond', created_time, next_time)))
        FROM {request_steps} WHERE next_time IS NOT NULL GROUP BY status
    """
    dwell_times = dict(collect_sorted_rows(run_sql(data_dir, exact_sql)))
    estimates = collect_sorted_rows(approx_status_dwell_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (status, len(values)) for status, values in dwell_times.items()
    }
    for status, count, *quantiles in estimates:
        for fraction, seconds in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                bisect_left(dwell_times[status], round(seconds * 1e6)) / count
                <= fraction + 0.005
            )
            assert (
                bisect_right(dwell_times[status], round(seconds * 1e6)) / count
                >= fraction - 0.005
            )


def test_overlap_is_exact_when_audiences_fit_in_sketch(spark, data_dir):
    exact_sql = """
        WITH views AS (
            SELECT visitor, product_name, count(*) OVER (PARTITION BY product_name) AS audience
            FROM {flat_products} WHERE action_type = '2' GROUP BY visitor, product_name
        )
        SELECT a.product_name, b.product_name, a.audience, b.audience,
               count(*) / (a.audience + b.audience - count(*)) AS overlap
        FROM views a JOIN views b ON a.visitor = b.visitor AND a.product_name < b.product_name
        GROUP BY 1, 2, 3, 4 HAVING overlap >= 0.07
    """
    assert_rows_equal(
        approx_product_audience_overlap(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_overlap_is_within_tolerance_for_large_audiences(spark):
    audiences = {
        "a": range(0, 110_000),
        "b": range(90_000, 200_000),
        "c": range(11_000),
        "d": range(20_000, 93_000),
    }
    audiences |= {"e": range(9000, 13_000), "f": range(9000, 9400)}
    viewed_names = [
        when(col("id").between(ids[0], ids[-1]), name)
        for name, ids in audiences.items()
    ]
    products = array(*(struct(name.alias("product_name")) for name in viewed_names))
    hit = struct(
        struct(lit("2").alias("action_type")).alias("ecommerce_action"),
        products.alias("product"),
    )
    sessions_df = spark.range(200_000).withColumns(
        {"full_visitor_id": col("id").cast("string"), "hits": array(hit)}
    )
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_rows(sketches.audience_overlap(sessions_df, 0.07))
    }
    expected = {
        ("a", "b", 110_000, 110_000): 0.1,
        ("a", "c", 110_000, 11_000): 0.1,
        ("a", "d", 110_000, 73_000): 73 / 110,
    }
    expected |= {("c", "e", 11_000, 4000): 2 / 13, ("e", "f", 4000, 400): 0.1}
    assert actual == pytest.approx(expected, abs=0.02)
