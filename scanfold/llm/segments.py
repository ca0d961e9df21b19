"""Signatures for the partition-based set similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Two sets with Jaccard similarity of at least ``t`` differ in at most ``(1 - t) / (1 + t)`` of their combined size.
If the hash space is partitioned into more *segments* than that, the pigeonhole principle guarantees a segment in
which the sets are equal. Sets in the same size *band* use the same segments. Each pair is matched in the band of
its smaller set, so a set near the lower bound of its band is also assigned to the band below.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scanfold.llm.arrays import offsets, concat_ranges, mix64, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SET_SIZE = 2**31


class SegmentedSets(NamedTuple):
    """A batch of shingle sets, each partitioned into segments once per band it is assigned to."""

    # One value per (set, band) pair. The budget is the maximum number of shingles by which a similar set can differ.
    row: np.ndarray
    band: np.ndarray
    n_segments: np.ndarray
    budget: np.ndarray
    # One value per segment. `cut` indexes its (set, band) pair. A signature is a salt plus the sum of its hashes.
    cut: np.ndarray
    signature: np.ndarray
    filled: np.ndarray
    # One value per shingle of each (set, band) pair: its hash and its segment index.
    shingle: np.ndarray
    segment: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return each shingle's deletion signature: the signature of its segment with that shingle removed."""
        return self.signature[self.segment] - self.shingle


@dataclass(frozen=True)
class SegmentScheme:
    """Scheme for partitioning sets of ``width``-word shingles into segments at a given Jaccard ``threshold``."""

    threshold: Fraction
    width: int

    @functools.cached_property
    def tops(self) -> np.ndarray:
        """The maximum set size of each band. Bands are wide enough that similar sets are at most one band apart."""
        growth_factor = max(self.threshold**-2, Fraction(3, 2))
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(math.ceil(upper_bounds[-1] * growth_factor), _MAX_SET_SIZE)
            )
        return np.array(upper_bounds)

    def cut(
        self, hashes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> SegmentedSets:
        """Partition each non-empty set into segments, given its entry count in ``hashes`` and its full size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band, min_band = (
            np.searchsorted(self.tops, size)
            for size in (sizes, -(-sizes * numerator // denominator))
        )
        nonempty_rows = np.flatnonzero(sizes)
        boundary_rows = np.flatnonzero(min_band < own_band)
        row = np.concatenate([nonempty_rows, boundary_rows])
        band = np.concatenate([own_band[nonempty_rows], min_band[boundary_rows]])
        max_match_size = np.concatenate(
            [
                sizes[nonempty_rows] * denominator // numerator,
                self.tops[min_band[boundary_rows]],
            ]
        )
        # Allocate 25% more segments than the band's largest set needs, so that every set can skip some.
        n_segments = (
            (self._budget(self.tops, self.tops * denominator // numerator) + 1) * 5 // 4
        )[band]

        shingle = hashes[concat_ranges(offsets(counts)[row], counts[row])]
        segment_offsets = offsets(n_segments)
        local_segment = (shingle >> np.uint64(32)).view(np.int64) * np.repeat(
            n_segments, counts[row]
        ) >> 32
        segment = np.repeat(segment_offsets[:-1], counts[row]) + local_segment
        hash_sums = np.zeros(segment_offsets[-1], np.uint64)
        np.add.at(hash_sums, segment, shingle)
        salts = mix64(concat_ranges((band + 1) << 40, n_segments).view(np.uint64))
        return SegmentedSets(
            row=row,
            band=band,
            n_segments=n_segments,
            budget=self._budget(sizes[row], max_match_size),
            cut=np.repeat(np.arange(len(row)), n_segments),
            signature=(hash_sums + salts).view(np.int64),
            filled=hash_sums != 0,
            shingle=shingle.view(np.int64),
            segment=segment,
        )

    def _budget(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the shingle count per text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    starts = offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = pd.util.hash_array(
        vocab, categorize=False
    )[words.indices.to_numpy()]
    rolling_hashes = functools.reduce(
        lambda acc, x: acc * _HASH_MULTIPLIER + x,
        (padded[i : i - width] for i in range(width)),
    )

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    bounds = offsets(counts)
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))
