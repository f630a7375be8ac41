"""Test that WARC archives round-trip losslessly and that the merged index is sorted."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartwheel.catalog import expand_sql
from cartwheel.llm.capture_index import build_index, merge_runs, url_key
from cartwheel.llm.jobs import warc_capture_index
from cartwheel.llm.warc import (
    UNKNOWN_TIME,
    fetch_record,
    read_archives,
    with_payloads,
    write_archives,
)
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
FETCH_TIME = datetime(2024, 3, 10, 12)

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (1, "http://example.org/a", "é" * 500, FETCH_TIME),
    (
        2,
        "https://www.example.org/a#top",
        "é" * 500,
        FETCH_TIME - timedelta(microseconds=1),
    ),
    (3, "http://example.org/b", "x" * 999, FETCH_TIME),
    (4, "http://example.org/b", "x" * 999, FETCH_TIME),
    (5, None, None, None),
    (6, "", "", FETCH_TIME),
    (7, "http://example.org/ü b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD, FETCH_TIME),
    (8, "http://example.org/long", generate_text(1, 60_000), FETCH_TIME),
    *(
        (
            n,
            "http://hot.example.com/",
            "hot " * 300,
            FETCH_TIME + timedelta(hours=n % 7),
        )
        for n in range(100, 250)
    ),
    *(
        (
            n,
            f"http://site{n % 9}.example.net/{n % 40}",
            generate_text(n, 30),
            FETCH_TIME - timedelta(days=n),
        )
        for n in range(300, 500)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl")
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, PAGES).repartition(3)
    )
    write_archives(pages_df, str(path), time_column="fetched", archive_bytes=20_000)
    return path


def expected_payloads(pages_df):
    with duckdb.connect() as conn:
        conn.register("pages", pages_df.toArrow())
        return conn.sql(expand_sql("FROM {archived_payloads}")).to_arrow_table()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20), max_size=8).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_payloads_round_trip_and_only_large_duplicates_become_revisits(spark, folder):
    records_df = read_archives(spark, str(folder))
    expected = expected_payloads(create_df(spark, PAGES_SCHEMA, PAGES))
    assert_rows_equal(records_df.select(expected.column_names), expected)
    rows_by_id = {row.page_id: row for row in records_df.collect()}
    assert all(
        rows_by_id[rows_by_id[n].refers_to or n].payload == (html or "").encode()
        for n, _, html, _ in PAGES
    )
    assert all(
        rows_by_id[n].captured == (fetch_time or UNKNOWN_TIME)
        for n, _, _, fetch_time in PAGES
    )
    assert (rows_by_id[1].payload, rows_by_id[5].url) == (None, "about:blank")
    assert (
        rows_by_id[7].url == "http://example.org/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    )
    assert len({row.archive for row in rows_by_id.values()}) > 5


def test_resolves_revisit_payloads_without_join_fanout(spark, folder):
    records_df = read_archives(spark, str(folder))
    missing_and_duplicate_df = records_df.filter("page_id != 2").union(
        records_df.filter("page_id = 249")
    )
    expected = [(n, (html or "").encode()) for n, _, html, _ in PAGES if n > 2] + [
        (1, None),
        (249, b"hot " * 300),
    ]
    assert_rows_equal(
        with_payloads(missing_and_duplicate_df).select("page_id", "payload"), expected
    )


def test_archives_are_standard_gzip_with_well_formed_records(folder):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    type_counts = Counter()
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        end = int(fields["Content-Length"])
        assert version == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date"} <= set(fields)
        assert rest[end : end + 4] == b"\r\n\r\n"
        type_counts[fields["WARC-Type"]] += 1
        content = rest[end + 4 :]
    assert (type_counts["response"], type_counts["revisit"]) == (len(PAGES) - 150, 150)


def test_index_is_sorted_across_ranges_and_locates_records(spark, folder):
    index = (
        build_index(read_archives(spark, str(folder)), range_rows=20)
        .orderBy("position")
        .collect()
    )
    sort_keys = [(row.url_key, row.captured, row.page_id) for row in index]
    capture_counts = Counter()
    assert sort_keys == sorted(sort_keys) and [row.position for row in index] == list(
        range(len(PAGES))
    )
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
        assert (
            fetch_record(row.archive, row.offset, row.length)["page_id"] == row.page_id
        )
    assert (
        capture_counts["com,example,hot)/"] == 150
        and capture_counts["org,example)/a"] == 2
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/Path?b=2&a=1#top": "org,example)/path?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/?": "org,example)/",
        "about:blank": "about:blank)/",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert_rows_equal(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_handles_duplicate_rows_and_null_page_ids(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", "x" * 1000, None) for page_id in (1, 1, 2, 2, None)],
    )
    write_archives(pages_df, str(tmp_path))
    index_df = build_index(read_archives(spark, str(tmp_path))).select(
        "position", "page_id", "refers_to"
    )
    assert_rows_equal(
        index_df, [(0, None, None), (1, 1, 2), (2, 1, 2), (3, 2, None), (4, 2, None)]
    )


def test_ignores_failed_task_output_and_raises_on_truncated_archive(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, PAGES[:2]).coalesce(1), str(tmp_path))
    [archive] = tmp_path.glob("*.warc.gz")
    # Both files are deliberately truncated for the test.
    (tmp_path / "unfinished.warc.gz").write_bytes(archive.read_bytes()[:-9])
    assert read_archives(spark, str(tmp_path)).count() == 2
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(Exception, match="is cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_job_handles_sample_pages_and_empty_input(spark, data_root, tmp_path):
    pages_df = spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    expected = expected_payloads(pages_df)
    assert_rows_equal(
        warc_capture_index(spark, str(data_root / "sf0.001")).select(
            expected.column_names
        ),
        expected,
    )
    pages_df.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(warc_capture_index(spark, str(tmp_path)), [])
