"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import divide_skip
from cartwheel.llm.arrays import lengths_to_offsets
from cartwheel.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def shingles(text, width=5):
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    )


def meets_jaccard_threshold(left, right, threshold_pct=80):
    return bool(left) and 100 * len(left & right) >= threshold_pct * (
        len(left) + len(right) - len(left & right)
    )


def components_by_brute_force(rows, width=5, threshold_pct=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if components[a] is not components[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], [f"w{rng.randrange(3)}"]]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold clusters, a long transitive chain, a heavily duplicated text and shared boilerplate."""
    rng = random.Random(3)
    boilerplate = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(10 + n % 4, 90), rng, rng.randrange(5))
        for n in range(160)
    ]
    texts += [
        apply_random_edits(generate_text(20, 70), rng, rng.randint(1, 2))
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 300, 5)]
    texts += [f"{boilerplate} {generate_text(100 + n, n % 25)}" for n in range(80)]
    texts += [
        generate_text(3, 30).upper().replace("É", "é").replace("Ö", "ö"),
        *[generate_text(3, 30).replace(" ", "\n ")] * 150,
    ]
    texts += [
        generate_text(4, 14),
        " ".join(generate_text(4, 14).split()[:12]),
        generate_text(5, 13),
        " ".join(generate_text(5, 13).split()[:11]),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def join(strained_spark, rows):
    return JaccardJoin(
        with_conflicting_columns(
            make_documents_df(strained_spark, [*rows, *make_edge_case_rows()])
        ),
        shard_shingles=3000,
    )


@pytest.mark.parametrize("probe_cost", [0.0, 0.3, 1000.0])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=30),
    st.integers(1, 100),
)
def test_divide_skip_matches_brute_force(probe_cost, sets, threshold_pct):
    query, *indexed = sets
    index = divide_skip.InvertedIndex(
        np.array([x for s in indexed for x in s]),
        lengths_to_offsets([len(s) for s in indexed]),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "_PROBE_COST", probe_cost)
        actual = list(
            index.similar(
                np.array(sorted(query)), threshold_pct, np.arange(len(indexed)) % 5 != 3
            )
        )
    assert actual == [
        (n, len(s & query))
        for n, s in enumerate(indexed)
        if n % 5 != 3 and meets_jaccard_threshold(s, query, threshold_pct)
    ]


def test_components_match_brute_force_when_clusters_span_shards(join, rows):
    assert_rows_equal(
        join.components(), components_by_brute_force([*rows, *make_edge_case_rows()])
    )


def test_link_counts_include_duplicates_of_both_endpoints(join, rows):
    rows = [*rows, *make_edge_case_rows()]
    shingle_sets = [shingles(text) for _, text in rows]
    counts = [
        sum(meets_jaccard_threshold(left, right) for right in shingle_sets) - bool(left)
        for left in shingle_sets
    ]
    expected = [
        (*row, count)
        for row, count in zip(components_by_brute_force(rows), counts, strict=True)
    ]
    assert_rows_equal(join.components(count_links=True), expected)


def test_links_include_all_similar_pairs_of_distinct_sets(join, rows):
    set_ids = dict(collect_sorted_rows(join.members.select("doc_id", "set_id")))
    shingle_sets = {set_ids[doc_id]: shingles(text) for doc_id, text in rows}
    pairs = combinations(sorted(shingle_sets), 2)
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in pairs
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    assert len(expected) > 1000
    assert_rows_equal(join.links(), expected)


def test_keeps_one_document_per_component_with_custom_width_and_threshold(spark, rows):
    rows = [*rows[:200], (900, None), (901, None), (902, " ")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs, width=2, percent=55)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"),
        {(min_id,) for *_, min_id in components_by_brute_force(rows, 2, 55)},
    )


def test_empty_input_returns_no_components(spark):
    assert_rows_equal(JaccardJoin(make_documents_df(spark, [])).components(), [])
