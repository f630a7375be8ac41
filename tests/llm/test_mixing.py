"""Test source mixing against a sequential reference scheduler and check that deviation stays below one block."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cartwheel.llm.mixing import (
    OTHERS,
    compute_balanced_weights,
    schedule_blocks,
    select_mix_documents,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_sorted_rows,
)

DDL = "doc_id long, source string, text string"

# With these weights, ordering by deadline alone would put the dominant source several blocks ahead of its target.
WEIGHTS = {"hot": 11, "a": 3, "b": 2, "c": 1, "d": 1, "e": 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(list(WEIGHTS), [8, 3, 3, 2, 2, 2], k=400)
    return [
        (n, source, rng.choice([None, "", "x" * rng.randrange(120)]))
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def spans(spark, rows):
    return schedule_blocks(
        create_df(spark, DDL, rows).repartition(3), WEIGHTS, block_chars=16
    ).collect()


def earliest_deadline_first(weights, num_slots):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name, share in shares.items()
            if math.floor(block_counts[name] / share) <= slot
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((block_counts[name] + 1) / shares[name]), name),
        )
        yield next_source, block_counts[next_source]
        block_counts[next_source] += 1


def test_slots_match_earliest_deadline_first_schedule(spans):
    expected = list(
        earliest_deadline_first(WEIGHTS, max(span.slot for span in spans) + 1)
    )
    assert all(expected[span.slot] == (span.source, span.block) for span in spans)
    assert all(span.release <= span.slot < span.deadline for span in spans)


def test_every_mix_prefix_deviates_by_less_than_one_block(spans):
    mix = dict(sorted({(span.slot, span.source) for span in spans if span.in_mix}))
    assert list(mix) == list(range(len(mix))) and len(mix) > 100
    assert len(mix) not in {span.slot for span in spans}
    block_counts = Counter()
    for slot, source in mix.items():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(weight * (slot + 1), 19)) < 1
            for name, weight in WEIGHTS.items()
        )


def test_spans_cover_every_document_and_fill_every_block(spans, rows):
    by_document = defaultdict(list)
    by_slot = defaultdict(list)
    for span in spans:
        by_document[span.doc_id] += range(span.start, span.start + span.length)
        by_slot[span.slot] += range(span.offset, span.offset + span.length)
    assert all(
        sorted(by_document[doc_id]) == list(range(len(text or "") + 1))
        for doc_id, _, text in rows
    )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in by_slot.values()
    )
    assert sum(len(offsets) != 16 for offsets in by_slot.values()) <= len(WEIGHTS)


def test_mix_uses_native_operators_and_is_independent_of_partitioning(
    spark, rows, spans
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    docs = with_conflicting_columns(create_df(session, DDL, rows[::-1]))
    mix = select_mix_documents(docs, WEIGHTS, block_chars=16)
    expected = sorted(
        (span.slot, span.offset, span.doc_id)
        for span in spans
        if span.in_mix and span.start == 0
    )
    assert mix.columns == docs.columns
    assert [row.doc_id for row in mix.collect()] == [doc_id for *_, doc_id in expected]
    assert not any(
        keyword in physical_plan(mix)
        for keyword in ("Python", "Pandas", "InArrow", "SinglePartition")
    )


def test_handles_unweighted_and_missing_sources_nulls_and_duplicates(spark):
    docs = create_df(
        spark,
        DDL,
        [
            (1, "a", "x"),
            (1, "a", "x"),
            (None, "a", None),
            (2, None, "yy"),
            (3, "zero", ""),
        ],
    )
    actual = schedule_blocks(docs, {"a": 1, "zero": 0, "absent": 5}, block_chars=100)
    expected = [
        (1, 2, 0, True),
        (1, 2, 0, True),
        (None, 1, 0, True),
        (2, 3, None, False),
        (3, 1, None, False),
    ]
    assert_rows_equal(actual.select("doc_id", "length", "slot", "in_mix"), expected)
    assert len(set(collect_sorted_rows(actual.where("in_mix").select("offset")))) == 3


def test_balanced_weights_cap_dominant_source_and_pool_tiny_sources(spark):
    sizes = {"hot": 6000, "middle": 2999, "small": 999, "tiny": 1, None: 1}
    docs = create_df(
        spark,
        DDL,
        [
            (n, source, "x" * (size - 1))
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    assert compute_balanced_weights(docs, budget=0.5, period=100) == {
        OTHERS: 1,
        "small": 19,
        "middle": 40,
        "hot": 40,
    }


@pytest.mark.parametrize("hot", ["hot", None])
def test_mix_keeps_long_tail_and_downsamples_dominant_source(spark, hot):
    sources = [hot] * 1000 + ["small"] * 120 + [f"tiny {n}" for n in range(1880)]
    docs = create_df(
        spark, DDL, [(n, source, "x" * 15) for n, source in enumerate(sources)]
    )
    source_counts = Counter(
        row.source
        for row in select_mix_documents(
            docs, compute_balanced_weights(docs), block_chars=16
        ).collect()
    )
    hot_count = source_counts.pop(hot)
    small_count = source_counts.pop("small")
    assert (small_count, len(source_counts)) == (120, 1880)
    # The budget leaves 400 blocks for the dominant source. It can get up to five more before the exhausted
    # small source misses a slot.
    assert 400 <= hot_count <= 405


def test_pooled_sources_are_capped_at_equal_share(spark):
    sizes = [500, 100, *[9] * 40, *[1] * 40]
    docs = create_df(
        spark, DDL, [(n, str(n), "x" * (size - 1)) for n, size in enumerate(sizes)]
    )
    assert compute_balanced_weights(docs, budget=0.25, period=100) == {
        OTHERS: 96,
        "0": 2,
        "1": 2,
    }
    assert compute_balanced_weights(docs, budget=1, period=100) == {
        OTHERS: 40,
        "0": 50,
        "1": 10,
    }


def test_empty_input_and_invalid_weights(spark):
    empty_df = create_df(spark, DDL, [])
    assert compute_balanced_weights(empty_df) == {}
    assert_rows_equal(select_mix_documents(empty_df, {}), [])
    with pytest.raises(ValueError, match="whole numbers"):
        schedule_blocks(empty_df, {"a": 0.5})
