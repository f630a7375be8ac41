"""Find license statements in texts: winnowed fingerprints propose places, banded alignment decides.

Winnowing keeps the least hash of every 8 consecutive 8-letter runs, so a text and a template that
share 15 letters share a fingerprint. An inverted index of the templates' fingerprints tells where
in the text each template would begin. There the words are aligned within a band, which tolerates
changed, added and missing words. Only ASCII letters and digits count, in either case.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from cartwheel.llm.arrays import scramble
from cartwheel.llm.frames import per_text
from cartwheel.llm.license_templates import TEMPLATES, Template

MIN_COVERAGE = 0.6

_GRAM, _WINDOW = 8, 8
_MIN_FINGERPRINT_SHARE = 0.2
_MATCH_SCORE, _EDIT_SCORE = 2, -1
_WORD = re.compile("[A-Za-z0-9]+")
_IGNORED_BYTES = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())
_MATCHES = "array<struct<license: string, coverage: double, start: long, end: long>>"
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Match(NamedTuple):
    """``text[start:end]``, in code points, holds the share ``coverage`` of a template's words in order."""

    license: str
    coverage: float
    start: int
    end: int


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's fingerprints, and for each the first letter of the window that chose it."""
    letters = text.encode().translate(None, _IGNORED_BYTES).lower()
    if len(letters) < _GRAM + _WINDOW - 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = scramble(
        np.ndarray(len(letters) - _GRAM + 1, f"<u{_GRAM}", letters, strides=(1,))
    )
    for doubling in range(_WINDOW.bit_length() - 1):
        least = np.minimum(least[: -(1 << doubling)], least[1 << doubling :])
    places = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[places], places


def align(
    pattern: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> tuple[int, list[int]]:
    """The best local alignment in which pattern word ``i`` stays within ``band`` of word ``diagonal + i``.

    Returns its score and the places of the words that match.
    """
    nothing = (0, None)
    best, above = nothing, {}
    for row, wanted in enumerate(pattern):
        cells = {}
        for place in range(
            max(diagonal + row - band, 0), min(diagonal + row + band + 1, len(words))
        ):
            score, trail = above.get(place - 1, nothing)
            if words[place] == wanted:
                score = score + _MATCH_SCORE
                trail = (place, trail)
            else:
                score += _EDIT_SCORE
            for gap_score, gap_trail in (
                above.get(place, nothing),
                cells.get(place - 1, nothing),
            ):
                if gap_score + _EDIT_SCORE > score:
                    score, trail = gap_score + _EDIT_SCORE, gap_trail
            if score > 0:
                cells[place] = score, trail
                best = cells[place] if score > best[0] else best
        above = cells
    (score, trail), places = best, []
    while trail:
        place, trail = trail
        places.append(place)
    return score, places[::-1]


class LicenseIndex:
    """An inverted index from fingerprints to their places in the templates.

    A match holds ``min_coverage`` of a template or of its opening. The coverage that it reports is
    always that of the whole template, so a copy that is cut short can report less than the minimum.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._patterns = [_words(template.text) for template in templates]
        self._openings = [_words(template.opening) for template in templates]
        self._key_words = [set(_words(template.key_words)) for template in templates]
        self._postings = defaultdict(list)
        self._sizes = []
        for number, template in enumerate(templates):
            prints, letters = winnow(template.text)
            if not len(prints):
                raise ValueError(
                    f"a template needs {_GRAM + _WINDOW - 1} letters or digits: {template.text!r}"
                )
            self._sizes.append(len(winnow(template.opening)[0]) or len(prints))
            for fingerprint, place in zip(
                prints.tolist(),
                _word_places(self._patterns[number], letters),
                strict=True,
            ):
                self._postings[fingerprint].append((number, place))
        self._sieve = np.zeros(1 << 18, bool)
        self._sieve[np.array(list(self._postings), np.uint64) % len(self._sieve)] = True

    def scan(self, text: str | None) -> list[Match]:
        """All statements in a text, in order. Of overlapping ones the best aligned, then the fullest, stays."""
        prints, letters = winnow(text or "")
        sieved = np.flatnonzero(self._sieve[prints % len(self._sieve)])
        hits = [hit for hit in sieved if int(prints[hit]) in self._postings]
        if not hits:
            return []
        words, diagonals = _words(text), defaultdict(list)
        for fingerprint, place in zip(
            prints[hits].tolist(), _word_places(words, letters[hits]), strict=True
        ):
            for number, template_place in self._postings[fingerprint]:
                diagonals[number].append(place - template_place)
        present = set(words)
        candidates = [
            (
                -score,
                -len(places) / len(self._patterns[number]),
                number,
                places[0],
                places[-1],
                places + further,
            )
            for number in diagonals
            if self._key_words[number] <= present
            for score, places, further in self._alignments(
                number, words, sorted(diagonals[number])
            )
        ]
        kept: list[tuple] = []
        for _, _, number, first, last, places in sorted(candidates):
            before = bisect_left(kept, (last + 1,))
            if not before or kept[before - 1][1] < first:
                insort(kept, (first, last, number, places))
        spans = [word.span() for word in _WORD.finditer(text)] if kept else []
        matches = []
        for (first, _, number, places), (next_first, *_) in pairwise(
            [*kept, (len(words),)]
        ):
            own = places[: bisect_left(places, next_first)]
            coverage = len(own) / len(self._patterns[number])
            matches.append(
                Match(
                    self._templates[number].license,
                    coverage,
                    spans[first][0],
                    spans[own[-1]][1],
                )
            )
        return matches

    def _alignments(
        self, number: int, words: list[str], diagonals: list[int]
    ) -> Iterator[tuple[int, list[int], list[int]]]:
        """Align wherever enough fingerprints agree, within a band's width, on where the template begins.

        Yields a score, the places that match, and further ones that count only up to the next statement.
        An opening competes without those, so that a copy cut short and its neighbour are both kept.
        """
        pattern = self._patterns[number]
        opening = self._openings[number]
        band, start = min(len(pattern) // 4 + 2, 40), 0
        while start < len(diagonals):
            stop = bisect_right(diagonals, diagonals[start] + band)
            if stop - start < _MIN_FINGERPRINT_SHARE * self._sizes[number]:
                start += 1
                continue
            diagonal = diagonals[(start + stop) // 2]
            whole = align(pattern, words, diagonal, band)
            parts = [(pattern, whole), (opening, align(opening, words, diagonal, band))]
            for part, (score, places) in parts:
                has_key_words = self._key_words[number] <= {
                    words[place] for place in places
                }
                if (
                    places
                    and has_key_words
                    and len(places) >= self._min_coverage * len(part)
                ):
                    yield score, places, [
                        place for place in whole[1] if place > places[-1]
                    ]
            start = stop


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """For every row: ``doc_id``, the distinct ``licenses`` that its whole text states, and all ``matches``.

    Both lists are empty for a text that states none, is empty or is null. Rows are scanned on their
    own, whatever their ids, and without a shuffle. Other columns are ignored.
    """
    index = index or LicenseIndex()

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.scan(text) for text in texts.to_pylist()], pa.list_(_MATCH)
        )

    matches = per_text(docs.sparkSession, scan, _MATCHES)
    found = docs.select("doc_id", matches("text").alias("matches"))
    return found.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _word_places(words: list[str], letters: np.ndarray) -> list[int]:
    """The word in which each window ends its choice. The chosen letters always include that one."""
    return np.searchsorted(
        list(accumulate(map(len, words))), letters + _WINDOW - 1, "right"
    ).tolist()
