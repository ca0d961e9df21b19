"""Text fingerprints based on closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (``k`` consecutive code points) is an *anchor* if its length-``s`` substring with the minimum hash is the
first or the last. This depends only on the k-mer itself, so a passage has the same anchors in any context, and
any ``k - s`` consecutive k-mers include at least one anchor. A fingerprint stores the anchors' hashes and
positions, which is enough to locate the passages two texts share without reading the texts.

Each text is padded at both ends with a sentinel that has the minimum hash. Its first and last few code points
therefore form anchors too, so texts shorter than ``k`` need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from scanfold.functions.columns import ColumnOrName
from scanfold.llm.arrays import find_run_starts
from scanfold.llm.frames import unwrap_row

# Positions are delta-encoded: `step` is the distance from the previous anchor, or from the start of the padding.
_ANCHOR = np.dtype([("hash", "<u4"), ("step", "u1")])
_ODD = np.uint32(0x9E3779B1)
_SENTINEL = "\0"
_CHARS_AT_ONCE = 2**20
_PASSAGE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters. Fingerprints are comparable only if they were built with the same config."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive and 1 to 255 less than k")

    @property
    def padding(self) -> int:
        """The number of sentinels at each end. The outermost anchors cover about ``s / 2`` code points of the text."""
        return max(self.k - (self.s + 1) // 2, self.s)

    def fingerprint(self, text: str) -> bytes:
        """Encode the text's anchors as five bytes each. Only an empty text has an empty fingerprint."""
        if not text:
            return b""
        padded = f"{_SENTINEL * self.padding}{text}{_SENTINEL * self.padding}"
        chunk_anchors = [
            self._anchors(padded, start)
            for start in range(0, len(padded) - self.k + 1, _CHARS_AT_ONCE)
        ]
        positions, hashes = map(np.concatenate, zip(*chunk_anchors))
        anchors = np.empty(len(positions), _ANCHOR)
        anchors["hash"], anchors["step"][0], anchors["step"][1:] = (
            hashes,
            positions[0],
            positions[1:] - positions[:-1],
        )
        return anchors.tobytes()

    def places(self, fingerprint: bytes) -> np.ndarray:
        """Return each anchor's zero-based start offset in code points, negative if it starts in the leading padding."""
        return (
            np.cumsum(np.frombuffer(fingerprint, _ANCHOR)["step"], dtype=np.int64)
            - self.padding
        )

    def passages(self, left: bytes, right: bytes) -> list[tuple[int, int, int]]:
        """Return the runs of consecutive anchors shared by both fingerprints, as (left start, right start, length)."""
        (left_indices, right_indices), positions = _match_anchors(
            left, right
        ), self.places(left)
        if not len(left_indices):
            return []
        anchor_starts = positions[left_indices]
        shifts = self.places(right)[right_indices] - positions[left_indices]
        run_starts = find_run_starts(
            left_indices - np.arange(len(left_indices)), shifts
        )
        starts = np.maximum(anchor_starts[run_starts], 0)
        ends = np.minimum(
            np.maximum.reduceat(anchor_starts, run_starts) + self.k,
            self._length(positions),
        )
        return list(
            zip(
                starts.tolist(),
                (starts + shifts[run_starts]).tolist(),
                (ends - starts).tolist(),
            )
        )

    def likeness(self, left: bytes, right: bytes) -> float:
        """Return the similarity as the fraction of both texts covered by shared anchors. Equal fingerprints score 1."""
        if left == right:
            return 1.0
        positions = self.places(left), self.places(right)
        return sum(
            map(self._covered, positions, map(np.sort, _match_anchors(left, right)))
        ) / sum(map(self._length, positions))

    def _length(self, positions: np.ndarray) -> int:
        """Derive the text length from the last anchor, which is always the final k-mer of the padded text."""
        return int(positions[-1]) + self.k - self.padding if len(positions) else 0

    def _covered(self, positions: np.ndarray, indices: np.ndarray) -> int:
        ends = np.minimum(positions[indices] + self.k, self._length(positions))
        return int(
            (ends - np.maximum(positions[indices], np.append(0, ends)[:-1])).sum()
        )

    def _anchors(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray]:
        code_points = _code_points(text[start : start + _CHARS_AT_ONCE + self.k - 1])
        smer_hashes = _rolling_reduce(code_points * _ODD, self.s, _combine_hashes)
        span = self.k - self.s
        min_hashes = _rolling_reduce(smer_hashes, span + 1, np.minimum)
        positions = np.flatnonzero(
            (smer_hashes[:-span] == min_hashes) | (smer_hashes[span:] == min_hashes)
        )
        hashes = smer_hashes[positions + span]
        for offset in range(0, span, self.s):
            hashes = _combine_hashes(hashes, smer_hashes[positions + offset])
        return positions + start, hashes


def fingerprint_texts(
    docs: DataFrame,
    versions: Sequence[str] = (),
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from each full ``text``.

    ``versions`` names other text columns to compare against. For each column NAME, ``NAME_fingerprint`` and the
    similarity score ``near_NAME`` are also added. Null texts are treated as empty, and long texts are processed in
    chunks. Rows are independent, so null ids, duplicate rows and empty input need no special handling. Other
    columns pass through, but existing columns with the same names as the new ones are overwritten.
    """
    output_types = {"fingerprint": "binary"}
    for name in versions:
        output_types |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}

    @arrow_udf(
        ", ".join(f"`{name}` {data_type}" for name, data_type in output_types.items())
    )
    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        base, *others = (
            [config.fingerprint(text.as_py() or "") for text in column]
            for column in texts
        )
        fields = [pa.array(base, pa.binary())]
        for fingerprints in others:
            fields += [
                pa.array(fingerprints, pa.binary()),
                pa.array(map(config.likeness, base, fingerprints), pa.float64()),
            ]
        return pa.StructArray.from_arrays(fields, list(output_types))

    fingerprint_struct = compute_fingerprints(
        *(make_valid_utf8(name) for name in ("text", *versions))
    )
    fingerprinted = docs.select(
        struct("*").alias("row"), fingerprint_struct.alias("found")
    )
    return unwrap_row(
        fingerprinted, **{name: col("found")[name] for name in output_types}
    )


def find_shared_passages(
    left: ColumnOrName, right: ColumnOrName, config: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return the passages shared by two fingerprinted texts, as structs of ``start``, ``other_start`` and ``length``.

    Offsets are zero-based and in code points. The actual passage may extend up to ``k - s`` further at either end.
    A null fingerprint yields no passages.
    """

    @arrow_udf("array<struct<start: bigint, other_start: bigint, length: bigint>>")
    def locate_passages(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        passages = [
            config.passages(a.as_py() or b"", b.as_py() or b"")
            for a, b in zip(left_batch, right_batch)
        ]
        return pa.array(passages, pa.list_(_PASSAGE))

    return locate_passages(left, right)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> np.uint32(15))) * _ODD + right) * _ODD


def _rolling_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The two halves may overlap in the last step."""
    window_size = 1
    while window_size < width:
        shift = min(window_size, width - window_size)
        values = combine(values[:-shift], values[shift:])
        window_size = window_size + shift
    return values


def _match_anchors(left: bytes, right: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching anchors, in ``left`` order. Duplicate hashes are paired in order of occurrence."""
    left_hashes, right_hashes = (
        np.frombuffer(fingerprint, _ANCHOR)["hash"] for fingerprint in (left, right)
    )
    left_order = np.argsort(left_hashes, kind="stable")
    right_order = np.argsort(right_hashes, kind="stable")
    left_hashes = left_hashes[left_order]
    right_hashes = right_hashes[right_order]
    candidate_indices = (
        right_hashes.searchsorted(left_hashes)
        + np.arange(len(left_hashes))
        - left_hashes.searchsorted(left_hashes)
    )
    is_matched = candidate_indices < right_hashes.searchsorted(left_hashes, "right")
    output_order = np.argsort(left_order[is_matched])
    return (
        left_order[is_matched][output_order],
        right_order[candidate_indices[is_matched]][output_order],
    )
