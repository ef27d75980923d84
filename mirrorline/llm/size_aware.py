"""Size-aware overlap set similarity join within one cell (Deng, Tao and Li, SIGMOD 2018).

Under a global element order, any two sets that meet the Jaccard threshold share two prefix elements.
A light set (short prefix) finds candidates by enumerating the two-element subsets of its prefix. A heavy
set scans the inverted lists of its prefix elements and counts matches. Enumeration is quadratic in the
prefix length and scanning is linear in the list lengths, so the size boundary minimizes the total cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from mirrorline.llm.arrays import (
    InvertedLists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SUBSET_SIZE = 2
# Caps memory use on the light side. Sets over the limit are treated as heavy, which yields the same pairs.
_MAX_SUBSETS = 2_000_000


class SizeAwareJoin:
    """Jaccard self-join over sets, given their full ``sizes`` and their ordered, potentially shared ``elements``."""

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        universe, self._elements = np.unique(elements, return_inverse=True)
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._sizes = sizes
        self._threshold = threshold
        self._n_elements = len(universe) + 1
        self._marks = np.zeros(self._n_elements, bool)

        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        lengths = np.clip(self._lengths - min_overlap + SUBSET_SIZE, 0, self._lengths)
        prefixes = self._elements[concat_ranges(offsets[:-1], lengths)]
        # Sets small enough to match on a single element get a shared sentinel as their second element.
        needs_sentinel = min_overlap < SUBSET_SIZE
        self._prefixes = np.insert(
            prefixes, lengths_to_offsets(lengths)[1:][needs_sentinel], len(universe)
        )
        self.prefix_lengths = lengths + needs_sentinel
        self._prefix_offsets = lengths_to_offsets(self.prefix_lengths)
        self._lists = InvertedLists(self._prefixes, self._n_elements)

    def _subsets(self, boundary: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an id for every two-element subset of each light set's prefix, with per-set offsets."""
        is_light = self.prefix_lengths <= boundary
        set_ids = offsets_to_parent_indices(self._prefix_offsets)
        positions = np.arange(len(self._prefixes))
        n_after = (self._prefix_offsets[1:][set_ids] - positions - 1) * is_light[
            set_ids
        ]
        pairs = (
            self._prefixes.repeat(n_after) * self._n_elements
            + self._prefixes[concat_ranges(positions + 1, n_after)]
        )
        return (
            np.unique(pairs, return_inverse=True)[1],
            lengths_to_offsets(n_after)[self._prefix_offsets],
        )

    def cheapest_boundary(self) -> int:
        """Return the maximum prefix length for light sets, chosen to minimize postings written and read."""
        lengths = self.prefix_lengths
        scan_costs = np.bincount(
            offsets_to_parent_indices(self._prefix_offsets),
            self._lists.lengths[self._prefixes],
            len(lengths),
        )
        best_boundary = 0
        min_cost = scan_costs.sum()
        boundary = SUBSET_SIZE
        while boundary < 2 * lengths.max(initial=0):
            light_lengths = lengths[lengths <= boundary]
            n_subsets = (light_lengths * (light_lengths - 1) // 2).sum()
            if n_subsets > min(min_cost, _MAX_SUBSETS):
                break
            cost = (
                n_subsets
                + (np.bincount(self._subsets(boundary)[0]) ** 2).sum()
                + scan_costs[lengths > boundary].sum()
            )
            if cost <= min_cost:
                best_boundary, min_cost = boundary, cost
            boundary += boundary // 2
        return best_boundary

    def candidates(self, boundary: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe set with the candidates that share at least two of its prefix elements.

        Each pair is emitted once, with the longer-prefix set as the probe.
        """
        subsets, subset_offsets = self._subsets(boundary)
        subset_lists = InvertedLists(subsets, subsets.max(initial=0) + 1)
        light_side = (
            subsets,
            subset_offsets,
            subset_lists,
            offsets_to_parent_indices(subset_offsets)[subset_lists.order],
            1,
        )
        set_ids = offsets_to_parent_indices(self._prefix_offsets)[self._lists.order]
        heavy_side = (
            self._prefixes,
            self._prefix_offsets,
            self._lists,
            set_ids,
            SUBSET_SIZE,
        )

        visited = np.zeros(len(self._sizes), bool)
        for probe in np.argsort(self.prefix_lengths, kind="stable"):
            keys, offsets, lists, postings, min_hits = (
                light_side if self.prefix_lengths[probe] <= boundary else heavy_side
            )
            matches = np.flatnonzero(
                np.bincount(
                    postings[lists.scan(keys[offsets[probe] : offsets[probe + 1]])]
                )
                >= min_hits
            )
            if len(candidate_ids := matches[visited[matches]]):
                yield probe, candidate_ids
            visited[probe] = True

    def similar(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the Jaccard threshold with ``probe``, and their similarities."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = -(
            -numerator
            * (self._sizes[probe] + self._sizes[candidates])
            // (numerator + denominator)
        )
        long_enough = (
            np.minimum(self._lengths[candidates], self._lengths[probe]) >= min_overlap
        )
        candidates = candidates[long_enough]
        min_overlap = min_overlap[long_enough]

        probe_set = self._elements[self._offsets[probe] : self._offsets[probe + 1]]
        lengths = self._lengths[candidates]
        self._marks[probe_set] = True
        hits = self._marks[
            self._elements[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[probe_set] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_match = overlaps >= min_overlap
        return (
            candidates[is_match],
            (overlaps / (self._sizes[probe] + self._sizes[candidates] - overlaps))[
                is_match
            ],
        )
