"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cartwheel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
    split_words,
    concat_ranges,
    text_slices,
)
from cartwheel.llm.frames import ship_library

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

# A Python worker clears its cache of encoded words when it exceeds this size.
MAX_CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 128
_MARKER = "\x7f"
_IDLE_SECONDS = 2.0
_SPACING_PROBE = (
    " It's  a\ttest,\n\nof 12 spaced\x0bwords .\x0c\r\n Añadido é ́ 'll ΟΔΟΣ "
)


class Encoder:
    """Encodes texts, caching token ids per word if the tokenizer ignores whitespace between words.

    Most words in a corpus are repeats, and a cache lookup is much cheaper than encoding a word again.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._forget()
        probe = pa.array([_SPACING_PROBE])
        self.by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, ID_TYPE),
            lengths_to_offsets([]),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids_of(text) for text in texts.fill_null("").to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts. Encoding one delimited string is cheaper than many strings."""
        ids = np.array(self._ids_of(f" {_MARKER} ".join(words)), ID_TYPE)
        separator_ids = self._ids_of(_MARKER)
        separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(separator_positions) == len(words) - 1:
            return (
                np.delete(ids, separator_positions),
                np.diff(separator_positions, prepend=-1, append=len(ids)) - 1,
            )
        ids, offsets = self._encode_whole(pa.array(words))
        return ids, np.diff(offsets)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._remember(words.vocabulary.cast(pa.string()))
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._memo_bytes
        ):
            self._forget()
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        words = vocabulary.take(misses).to_pylist()
        batches = [
            self._encode_words(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        lengths = np.concatenate(
            [np.empty(0, np.int64), *(lengths for _, lengths in batches)]
        )
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in batches)])
        return cache_indices


class _WorkerEncoder:
    """Caches one encoder per Python worker, reusing it across tasks and evicting it after an idle timeout."""

    _cached = staticmethod(lru_cache(maxsize=1)(Encoder))
    _timer: Timer | None = None

    @classmethod
    @contextmanager
    def of(cls, tokenizer_json: str) -> Iterator[Encoder]:
        """Yield the cached encoder for the duration of one task."""
        if cls._timer:
            cls._timer.cancel()
        try:
            yield cls._cached(tokenizer_json)
        finally:
            cls._timer = Timer(_IDLE_SECONDS, cls._let_go)
            cls._timer.daemon = True
            cls._timer.start()

    @classmethod
    def _let_go(cls) -> None:
        cls._cached.cache_clear()
        release_memory()


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text produces only the EOS token. Rows are encoded
    independently, regardless of ``doc_id``; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _WorkerEncoder.of(tokenizer_broadcast.value) as encoder:
            for chunk in (
                batch[rows] for batch in batches for rows in text_slices(batch["text"])
            ):
                ids, offsets = encoder.encode(chunk["text"])
                yield _build_piece_batch(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
