"""Test license detection and match spans on verbatim and edited license statements."""

from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartwheel.llm.jobs import license_matches
from cartwheel.llm.license_templates import TEMPLATES, Template
from cartwheel.llm.licenses import LicenseIndex, align, scan_licenses, winnow
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

INDEX = LicenseIndex()
LETTERS = st.text("abc", max_size=30)


def best_local_alignment_score(pattern, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(pattern) + 1)]
    for i, pattern_word in enumerate(pattern):
        for j, word in enumerate(words):
            diagonal_score = scores[i][j] + (2 if word == pattern_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=15, max_size=15), LETTERS, LETTERS, LETTERS, LETTERS)
def test_common_fifteen_letter_substring_yields_shared_fingerprint(shared, a, b, c, d):
    assert set(winnow(a + shared + b)[0]) & set(
        winnow(c + ", ".join(shared.upper()) + d)[0]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(LETTERS, LETTERS)
def test_wide_band_finds_optimal_local_alignment(pattern, words):
    assert align(pattern, words, 0, 30)[0] == best_local_alignment_score(pattern, words)


def test_each_template_matches_only_its_own_license_with_exact_span():
    for template in TEMPLATES:
        prefix = f"\U0001f600 {generate_text(1, 50)}\n"
        statement = template.text.strip().rstrip("./")
        text = f"{prefix}{statement}. {generate_text(2, 50)}"
        assert INDEX.scan(text) == [
            (template.license, 1.0, len(prefix), len(prefix + statement))
        ]


def test_edited_license_has_partial_coverage():
    words = TEMPLATES[0].text.upper().split()
    rng = random.Random(1)
    for position in rng.sample(range(50, len(words) - 5), 15):
        words[position] = rng.choice(["", "zz", "zz yy"])
    [match] = INDEX.scan(f"{generate_text(1, 20_000)} " + "\n * ".join(words))
    assert match.license == "MIT" and 0.88 < match.coverage < 0.93


@pytest.mark.parametrize(
    ("name", "end_of_opening", "end", "opening_share"),
    [
        ("ISC", "in all copies", "PERFORMANCE OF THIS SOFTWARE", 0.31),
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE", 0.38),
        ("BSD-3-Clause", "written permission", "POSSIBILITY OF SUCH DAMAGE", 0.47),
        ("Unlicense", "by any means", "unlicense.org", 0.22),
    ],
)
def test_span_and_coverage_use_full_license_text(
    name, end_of_opening, end, opening_share
):
    text = " ".join(
        next(
            template.text for template in TEMPLATES if template.license == name
        ).split()
    )
    opening = text[: text.index(end_of_opening) + len(end_of_opening)]
    assert INDEX.scan(opening) == [
        (name, pytest.approx(opening_share, abs=0.02), 0, len(opening))
    ]
    extended_opening = text[: text.index(" ", len(opening) + 10)]
    assert [(match.license, match.end) for match in INDEX.scan(extended_opening)] == [
        (name, len(extended_opening))
    ]
    assert INDEX.scan(f"{text} {generate_text(1, 50)}") == [
        (name, 1.0, 0, text.index(end) + len(end))
    ]
    assert INDEX.scan(text[len(opening) :]) == []


def test_reports_both_truncated_license_and_following_license():
    truncated = [
        (template.license, template.opening)
        for template in TEMPLATES
        if template.opening
    ]
    complete = [
        (template.license, template.text)
        for template in TEMPLATES
        if len(template.text) > 500
    ]
    for (name, text), (next_name, next_text) in product(
        truncated, truncated + complete
    ):
        first, second = INDEX.scan(text + next_text)
        assert (first.license, second.license) == (
            name,
            next_name,
        ) and first.end <= len(text) <= second.start


def test_isc_text_without_notice_condition_does_not_match():
    text = next(template.text for template in TEMPLATES if template.license == "ISC")
    assert (
        INDEX.scan(
            text[: text.index(", provided that")] + text.partition("in all copies")[2]
        )
        == []
    )


def test_reports_all_repeated_and_adjacent_statements():
    text = (
        "All rights reserved. " * 40
        + "Released under the MIT License. Licensed under CC BY-NC 4.0"
    )
    expected = ["LicenseRef-All-Rights-Reserved"] * 40 + ["MIT", "CC-BY-NC-4.0"]
    assert [match.license for match in INDEX.scan(text)] == expected


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Frobnicator License. She studied at MIT.",
        "All human rights are reserved for later.",
        "Licensed under the Apache License, Version 1.1",
        "Permission is hereby granted, free of charge, to park here and to sublicense the spot.",
    ],
)
def test_no_false_positives_on_similar_wording(text):
    assert INDEX.scan(text) == []


def test_custom_templates_edge_case_rows_and_empty_input(spark):
    index = LicenseIndex([Template("House", "For use within the house only")])
    rows = [
        *make_edge_case_rows(),
        *[(1, "for use WITHIN the house only; All rights reserved")] * 2,
    ]
    actual = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), index
    )
    assert_rows_equal(
        actual.select("doc_id", "licenses"),
        [(doc_id, ["House"] * (doc_id == 1)) for doc_id, _ in rows],
    )
    assert_rows_equal(scan_licenses(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError, match="needs 15 letters"):
        LicenseIndex([Template("Short", "MIT")])


def test_job_detects_licenses_in_sample_data(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    license_pattern = (
        "Apache License, Version 2|MIT License|CC BY-NC 4|GNU General|rights reserved"
    )
    actual = license_matches(spark, str(data_root / "sf0.01")).filter(
        "size(licenses) > 0"
    )
    assert_rows_equal(
        actual.select("doc_id"),
        docs.filter(col("text").rlike(license_pattern)).select("doc_id"),
    )
