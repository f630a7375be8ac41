"""Test tokenization and packing against the tokenizer library and a sequential reference packer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm.corpus import default_tokenizer
from cartwheel.llm.jobs import packed_pieces
from cartwheel.llm.packing import PackingPlan, assemble_sequences, pack_pieces
from cartwheel.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        longest = large_lengths.pop()
        best_fit = max(
            (length for length in large_lengths if longest + length <= capacity),
            default=0,
        )
        if best_fit:
            large_lengths.remove(best_fit)
        bins.append(longest + best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        fullest = max((used for used in bins if used + length <= capacity), default=0)
        if fullest:
            bins.remove(fullest)
        bins.append(fullest + length)
    return sorted(bins)


def tokenize_and_chunk(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=80))
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity, lengths = case
    plan = PackingPlan(Counter(lengths), capacity)
    used = defaultdict(int)
    ranks = Counter()
    for (
        length,
        first_rank,
        first_sequence,
        num_sequences,
        pieces_per_sequence,
        offset,
    ) in plan.placements:
        assert first_rank == ranks[length]
        ranks[length] += num_sequences * pieces_per_sequence
        for sequence_id in range(first_sequence, first_sequence + num_sequences):
            assert used[sequence_id] == offset
            used[sequence_id] += pieces_per_sequence * length
    assert ranks == Counter(lengths) and sorted(used) == list(range(plan.sequences))
    assert sorted(used.values()) == pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**11 // (length + 200)) for length in range(1, 2049)
    }
    plan = PackingPlan(histogram, 2048)
    assert len(plan.placements) < 20_000
    assert plan.sequences * 2048 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, memo_bytes=2000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    parts = (
        st.sampled_from(
            [" ", "\n", "\x0b", " ", "́", "'s", "İ", "Σ", "1", "\x7f", "<|endoftext|>"]
        )
        | st.text()
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(st.lists(parts, max_size=12).map("".join), min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_packed_sequences_preserve_token_ids(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 37)) for n in range(150)),
        *((n, "hot copy") for n in range(200, 300)),
    ]
    expected = list(tokenize_and_chunk(rows, 64))
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        default_tokenizer(),
        capacity=64,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=64)
    assert_rows_equal(packed_df.select(pieces_df.columns), expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.length for row in sequences.values()) == pack_sequentially(
        [piece[3] for piece in expected], 64
    )
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.ids
        )
    assert all(len(set(row.offsets)) == len(row.offsets) for row in sequences.values())


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    pieces_df = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
    )
    expected = [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)]
    assert_rows_equal(
        pack_pieces(pieces_df, capacity=8).select("doc_id", "sequence_id", "offset"),
        expected,
    )
    assert_rows_equal(
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), default_tokenizer())
        ),
        [],
    )


def test_job_packs_efficiently_and_checksums_token_ids(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in tokenize_and_chunk(rows, 2048)
    ]
    packed_df = packed_pieces(spark, str(data_dir))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )
