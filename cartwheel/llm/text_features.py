"""Language-independent features of text structure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.arrays import (
    TokenizedTexts,
    distinct_per_segment,
    encode_lists,
    raw_bytes,
    segment_sums,
    split_words,
    window_hashes,
)

_BYTE_CLASSES = {
    "digit_share": b"0123456789",
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbol_share": b"#*$%&@^~=+",
    "markup_share": b"|<>{}[]\\",
    "punctuation_share": b".,;:!?",
}
_WORD_CLASSES = {
    "letterless_word_share": r"^\PL*$",
    "short_word_share": r"^\pL{1,3}$",
    "sentence_end_share": r"[.!?]$",
}
_TERMINAL_PUNCTUATION = r"[.!?\"”]\s*$"


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all features for each full text. Nulls are treated as empty; ratios with a zero denominator are 0."""
    data, byte_offsets = raw_bytes(texts)
    words = split_words(texts)
    lines = encode_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    repeats_previous = np.append(np.diff(words.codes, prepend=-1) == 0, False)
    repeats_previous[words.bounds] = False
    features = {
        "words": words.counts,
        "word_length": _mean(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds
        ),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "echoed_word_share": _mean(repeats_previous[:-1], words.bounds),
        "repeated_word_share": _repeated_share(words.codes, words.bounds),
        "repeated_phrase_share": _repeated_share(*window_hashes(words, 3)),
        "repeated_line_share": _repeated_share(lines.codes, lines.bounds),
        "ended_line_share": _matching_share(lines, _TERMINAL_PUNCTUATION),
    }
    for name, byte_class in _BYTE_CLASSES.items():
        positions = np.flatnonzero(np.isin(np.arange(256), list(byte_class))[data])
        features[name] = np.diff(np.searchsorted(positions, byte_offsets)) / np.maximum(
            np.diff(byte_offsets), 1
        )
    return features | {
        name: _matching_share(words, pattern) for name, pattern in _WORD_CLASSES.items()
    }


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _matching_share(tokens: TokenizedTexts, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(tokens.vocabulary, pattern).to_numpy(
        zero_copy_only=False
    )
    return _mean(matches[tokens.codes], tokens.bounds)


def _repeated_share(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(distinct_per_segment(values, offsets)[1])) / np.maximum(
        counts, 1
    )


FEATURES = tuple(extract_features(pa.array([""])))
