"""Test the distributed language model against a byte-by-byte reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median

from cartwheel.llm import language_model
from cartwheel.llm.bit_mixer import (
    NUM_GATES,
    HEAD_BYTES,
    MAX_DEPTH,
    PARAMETERS_PER_GATE,
    TABLE_SIZE,
    Events,
    Mixer,
    context_slots,
    subtree_counts,
)
from cartwheel.llm.jobs import language_model_scores
from cartwheel.llm.language_model import score_texts
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def tokenize(text):
    return [*split_words(lowercase_ascii(text)), "\n"]


def get_byte_contexts(text):
    """Yield (history, depth, word prefix, byte) for each byte of the tokenized text."""
    tokens = [token.encode() + b" " for token in tokenize(text)]
    for prev_token, token in zip([tokens[-1], *tokens], tokens, strict=False):
        for depth, byte in enumerate(token):
            yield int.from_bytes((b"   " + prev_token + token[:depth])[-4:]), min(
                depth, MAX_DEPTH
            ), token[:depth], byte


def bits_by_brute_force(training_texts, texts, parameters):
    counters = np.zeros(TABLE_SIZE, np.float32)
    prefix_counts = Counter()
    for history, depth, prefix, byte in (
        event for text in training_texts for event in get_byte_contexts(text)
    ):
        for slot in context_slots(history, depth):
            counters[slot + ((byte + 256) >> np.arange(8))] += 1
        prefix_counts.update(
            (prefix, (byte + 256) >> shift) for shift in range(9) if depth >= HEAD_BYTES
        )
    for text in texts:
        history, depth, prefixes, byte = zip(*get_byte_contexts(text), strict=True)
        counts = [
            [prefix_counts[p, (b + 256) >> n] for n in range(8, -1, -1)]
            for p, b in zip(prefixes, byte, strict=True)
        ]
        events = Events(
            np.array(history), np.array(depth), np.array(byte), np.float32(counts)
        )
        yield Mixer(counters, parameters).bits(events).sum()


@pytest.mark.parametrize("depth", [0, 5])
def test_byte_probabilities_sum_to_one(depth):
    rng = np.random.default_rng(depth)
    all_bytes = np.arange(256)
    counters = np.resize(rng.integers(0, 9, 1009) ** 3, TABLE_SIZE).astype(np.float32)
    mixer = Mixer(
        counters, rng.normal(size=(NUM_GATES, PARAMETERS_PER_GATE)).astype(np.float32)
    )
    counts = subtree_counts(np.zeros(256), all_bytes, rng.integers(0, 3, 256) ** 4)
    bits = mixer.bits(
        Events(np.full(256, 0x61626364), np.full(256, depth), all_bytes, counts)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_scores_match_brute_force_without_held_out_leakage(spark, monkeypatch):
    trained_params = []
    original_train = language_model._train
    monkeypatch.setattr(
        language_model,
        "_train",
        lambda *args: trained_params.append(original_train(*args)) or trained_params[0],
    )
    monkeypatch.setattr(language_model, "BUCKET_EVENTS", 2000)
    rows = [
        *((n, generate_text(n % 25, n)) for n in range(40)),
        (40, "A \x00 \U0001f600 " + "long" * 30),
        (41, None),
    ]
    actual = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 4 > 0, common_words=50
    )
    bits = [-row.score / math.log10(2) for row in actual.orderBy("doc_id").collect()]
    expected = bits_by_brute_force(
        [text for n, text in rows if n % 4],
        [text for _, text in rows],
        trained_params[0],
    )
    assert bits == pytest.approx(list(expected), rel=1e-5)


def test_unigram_statistics_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), *((n, generate_text(n, 50)) for n in range(20))]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 2
        for token in tokenize(text)
    )
    total, expected = train_counts.total(), []
    for doc_id, text in rows:
        token_counts = [train_counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(train_counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 2),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                base_score,
            )
        )
    actual = score_texts(
        with_conflicting_columns(make_documents_df(spark, rows)), col("doc_id") % 2 == 1
    )
    assert_rows_equal(actual.select(actual.columns[:6]), expected)
    assert all(
        -math.inf < score < 0
        for (score,) in collect_sorted_rows(actual.select("score"))
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_texts(
        make_documents_df(spark, [(1, "nothing known")]), lit(False)
    ).collect()
    assert (row.n_known, row.train_tokens, row.n_bytes, row.bits_per_byte) == (
        0,
        0,
        16,
        pytest.approx(8),
    )
    assert_rows_equal(score_texts(make_documents_df(spark, []), lit(True)), [])


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    held_out = language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    score, base_score, median_bits = held_out.agg(
        F.sum("score"), F.sum("base_score"), median("bits_per_byte")
    ).first()
    assert score > base_score and median_bits < 2.3
