"""Test the command-line interface."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from cartwheel.catalog import JOBS
from cartwheel.cli import build_parser, main
from cartwheel.plans.parcels.jobs import lifecycle_pickup_milestones
from cartwheel.plans.web.jobs import JUNE, web_monthly_totals
from tests.support import assert_rows_equal


def test_job_writes_output_and_refuses_to_overwrite(spark, messy_dir, tmp_path):
    argv = [
        "web_monthly_totals",
        messy_dir,
        "--shards",
        str(JUNE),
        "--output",
        str(tmp_path / "june"),
    ]
    main(argv)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "june")),
        web_monthly_totals(spark, messy_dir, shards=JUNE),
    )
    with pytest.raises(Exception, match="already exists"):
        main(argv)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_preserve_whitespace_and_microseconds(
    spark, messy_dir, tmp_path, file_format
):
    main(
        [
            "lifecycle_pickup_milestones",
            messy_dir,
            "--output",
            str(tmp_path / "out"),
            "--format",
            file_format,
        ]
    )
    expected_df = lifecycle_pickup_milestones(spark, messy_dir)
    actual_df = spark.read.load(
        str(tmp_path / "out"), file_format, expected_df.schema, header=True
    )
    # Spark's CSV reader parses empty strings as null.
    assert_rows_equal(
        actual_df,
        expected_df.replace("", None) if file_format == "csv" else expected_df,
    )


def test_options_are_parsed_using_job_parameter_types():
    options = build_parser().parse_args(
        ["month_end_status_census", "data", "--cutoffs", "2022-02-01", "2022-03-01"]
    )
    assert (options.cutoffs, options.lookback_days) == (
        [datetime(2022, 2, 1), datetime(2022, 3, 1)],
        60,
    )


def test_rejects_malformed_shard_range(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["web_monthly_totals", "data", "--shards", "2017-06"])
    assert "--shards" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
