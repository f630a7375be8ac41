"""Vectorised helpers for processing Arrow batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, up to ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks, and allocators would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, treating nulls as empty strings."""
    return encode_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def encode_lists(lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of strings, dropping empty strings."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, bit-identical to Spark's ``xxhash64``."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(string, 42) for string in strings),
        np.uint64,
        len(strings),
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    return mixed


def window_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``width`` words and return the hashes with per-text offsets.

    A text shorter than ``width`` produces one hash of all its words. A text with no words produces none.
    """
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix_hashes(hashes + padded_hashes[shift : shift + len(hashes)])
    window_counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return hashes[
        concat_ranges(padded_offsets[:-1], window_counts)
    ], lengths_to_offsets(window_counts)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of its neighbours, returning 0 for empty segments."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and updated offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into NumPy values and offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
