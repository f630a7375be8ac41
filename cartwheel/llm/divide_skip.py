"""T-occurrence search over one shard's inverted index using the DivideSkip algorithm.

A set that meets the similarity threshold appears in at least T of the query shingles' posting lists.
The L longest lists are set aside. A heap merge with skipping (MergeSkip) finds the sets that appear
in at least T - L of the rest, and only those candidates are probed in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from cartwheel.llm.arrays import offsets_to_segment_ids

# Cost of a probe relative to a merge step. Probes are vectorised, so most lists are treated as long.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        # Posting lists are concatenated into one sorted array, so a single call can probe many of them.
        self._entries = np.sort(
            shingle_ids * len(self.sizes) + offsets_to_segment_ids(offsets)
        )
        self._holders = memoryview(self._entries % max(len(self.sizes), 1))

    def similar(
        self, query: np.ndarray, percent: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates whose Jaccard similarity to the query is at least ``percent``.

        The caller may clear entries of ``candidate_mask`` between results; the merge then skips those sets.
        """
        shingle_ids = np.searchsorted(self._shingles, query)
        base_keys = shingle_ids[
            self._shingles.take(shingle_ids, mode="clip") == query
        ] * len(self.sizes)
        min_overlaps = -(-percent * (len(query) + self.sizes) // (100 + percent))
        candidate_mask &= min_overlaps <= np.minimum(self.sizes, len(base_keys))
        if not len(candidate_ids := np.flatnonzero(candidate_mask)):
            return
        starts, stops = np.searchsorted(
            self._entries,
            [base_keys + candidate_ids[0], base_keys + candidate_ids[-1] + 1],
        )
        order = np.argsort(stops - starts)[np.count_nonzero(stops == starts) :]
        threshold = int(min_overlaps[candidate_ids].min())
        if len(order) < threshold:
            return
        num_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2((stops - starts).max()) + 1)),
        )
        short_lists = order[: len(order) - num_long]
        long_list_keys = np.sort(base_keys[order[len(order) - num_long :]])
        for set_id, overlap in self._merge_skip(
            starts[short_lists].tolist(),
            stops[short_lists].tolist(),
            threshold - num_long,
            candidate_mask,
        ):
            probes = long_list_keys + set_id
            overlap += np.count_nonzero(
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            )
            if overlap >= min_overlaps[set_id]:
                yield set_id, int(overlap)

    def _merge_skip(
        self,
        starts: list[int],
        stops: list[int],
        least: int,
        candidate_mask: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for candidates that appear in ``least`` or more of the posting lists."""
        postings = self._holders
        heap = [
            (postings[start], start, stop)
            for start, stop in zip(starts, stops, strict=True)
        ]
        heapify(heap)
        while len(heap) >= least:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= least:
                if candidate_mask[set_id]:
                    yield set_id, len(popped)
                target = set_id + 1
            else:
                # Set IDs below the new heap minimum can only appear in the popped lists, too few to qualify.
                popped += [heappop(heap) for _ in range(least - 1 - len(popped))]
                target = heap[0][0]
            if (
                target == len(candidate_mask)
                or not candidate_mask[
                    target := target + int(candidate_mask[target:].argmax())
                ]
            ):
                return
            for _, start, stop in popped:
                if (start := bisect_left(postings, target, start, stop)) < stop:
                    heappush(heap, (postings[start], start, stop))
