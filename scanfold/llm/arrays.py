"""Arrow and NumPy helpers for the operators that work on batches of texts inside tasks."""

from __future__ import annotations

import ctypes
import itertools
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchTask = Callable[..., Iterator[pa.RecordBatch]]

_M_MMAP_THRESHOLD = -3


def map_batches(
    rows: DataFrame, task: BatchTask, schema: StructType | str, **arguments: object
) -> DataFrame:
    """Run ``task(batches, **arguments)`` on every partition, and hand the memory it freed back to the system.

    A worker outlives its tasks. Left alone, the allocators of Arrow and NumPy would each keep their peak for good,
    so the task uses only one of them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = pa.default_memory_pool()
        shared = pa.system_memory_pool()
        usual.release_unused()
        pa.set_memory_pool(shared)
        _set_mmap_threshold()
        try:
            yield from task(batches, **arguments)
        finally:
            pa.set_memory_pool(usual)
            shared.release_unused()

    return rows.mapInArrow(run, schema)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``n_bytes`` of ``text``, to bound working memory."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), n_bytes
        )


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose ``weights`` sum to about ``per_slice``."""
    return slice_by_label(batch, offsets(weights)[:-1] // per_slice)


def slice_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with equal ``labels``."""
    for first, end in itertools.pairwise([*find_run_starts(labels), len(batch)]):
        yield batch.slice(first, end - first)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, one after the other, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, texts.type), trimmed)
    )
    return words.flatten().dictionary_encode(), words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _set_mmap_threshold() -> None:
    """By default glibc soon carves large arrays out of its heap, where the holes they leave stay resident."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).mallopt(_M_MMAP_THRESHOLD, 2 * 2**20)
