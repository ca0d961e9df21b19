"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance is never computed from raw sums, because a large common offset would cause catastrophic cancellation.
Instead, each task maintains the eigendecomposition of its own centred vectors with rank-one updates (see
``spectra``). The per-task spectra are merged by tree reduction, also with rank-one updates. A final pass over all
vectors refines the leading eigenpairs within the subspace they span (Rayleigh-Ritz) and measures their accuracy.

Each task and the driver hold only a few width x width matrices, regardless of the row count.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    isnull,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)

from scanfold.llm.arrays import map_batches, offsets
from scanfold.llm.frames import unwrap_row
from scanfold.llm.spectra import EPSILON, Scatter, Spectrum
from scanfold.session import materialize, small_batches
from scanfold.sources import storage

MERGED_AT_ONCE = 8

_SPECTRUM = "n bigint, mean array<double>, values array<double>, vectors array<double>"
_LEAST_BLOCK_ROWS = 1024
# Number of extra components refined alongside the requested ones, in case their eigenvalues are nearly equal.
_GUARD_COMPONENTS = 8


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``n`` vectors, as unit-norm rows sorted by descending covariance ``eigenvalues``.

    The mean is stored as one input vector, ``origin``, plus an ``offset``, to preserve precision far from zero.
    ``variance`` is the trace of the covariance. Two error metrics are computed over all vectors: ``residual``, the
    maximum ``|V q - e q|`` relative to the first eigenvalue, and ``identity_error``, the maximum absolute difference
    between the whitened vectors' covariance and the identity matrix.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (
            (_subtract_origin(vectors, self.origin) - self.offset)
            @ self.components.T
            / np.sqrt(self.eigenvalues)
        )

    def save(self, location: str) -> None:
        """Save the model losslessly as a single JSON file, so that a reloaded model produces identical output."""
        fields = {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }
        storage.write_json(storage.locate(location), fields)

    @classmethod
    def load(cls, location: str) -> WhiteningModel:
        """Load a model written by ``save``."""
        if (fields := storage.read_json(storage.locate(location))) is None:
            raise FileNotFoundError(f"there is no model at {location}")
        model = cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )
        return replace(
            model,
            components=model.components.reshape(
                len(model.eigenvalues), len(model.origin)
            ),
        )


def is_valid_vector(vector: Column, width: int | None = None) -> Column:
    """Check that a vector is non-empty, contains only finite numbers and, if ``width`` is given, has that length."""
    is_finite = (
        (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
        & ~exists(vector, isnull)
    )
    return coalesce(
        is_finite if width is None else is_finite & (array_size(vector) == width),
        lit(False),
    )


def deduplicate_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the distinct valid vectors as a materialized DataFrame, so that duplicates don't bias the fit."""
    return materialize(
        df.select(column).filter(is_valid_vector(col(column))).distinct()
    )


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors of the most common length, preferring the longest on ties.

    Uses the population covariance (divided by n). Duplicate rows are counted each time they occur; apply
    ``deduplicate_vectors`` first to count them once. Zero-variance directions can't be whitened, so too few or
    identical vectors yield fewer components than requested, and empty input yields none. Repeated eigenvalues get an
    arbitrary basis of their eigenspace. Each component's largest-magnitude entry is positive. Other columns are
    ignored. The input is scanned four times, so materialize it first if it is expensive to compute.
    """
    if n_components < 1:
        raise ValueError("at least one component is needed")
    vector = col("vector")
    valid_df = df.select(col(column).alias("vector")).filter(is_valid_vector(vector))
    most_common = (
        valid_df.groupBy(size(vector).alias("width"))
        .count()
        .orderBy(desc("count"), desc("width"))
        .first()
    )
    if most_common is None:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0))
        )
    vectors = valid_df.filter(size(vector) == most_common.width)
    origin = np.array(vectors.first().vector)
    with small_batches(df.sparkSession):
        model = _refine_components(
            vectors, origin, _compute_spectrum(vectors, origin), n_components
        )
        return replace(model, identity_error=_identity_error(vectors, model))


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` vector column with one element per model component.

    The result is null if the input vector is null, has a null or non-finite element, or differs in length from the
    fitted vectors. Rows are transformed independently, so duplicates and empty input need no special handling.
    Other columns pass through, except that an existing ``whitened`` column is replaced.
    """

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null()
        is_valid = ~is_null.to_numpy(zero_copy_only=False)
        values = (
            model.apply(_to_matrix(vectors.drop_null())).ravel()
            if is_valid.any()
            else np.zeros(0)
        )
        list_offsets = pa.array(offsets(is_valid * len(model.eigenvalues)), pa.int32())
        return pa.ListArray.from_arrays(list_offsets, values, mask=is_null)

    whitened = project(
        when(is_valid_vector(col(column), len(model.origin)), col(column))
    )
    return unwrap_row(
        df.select(struct("*").alias("row"), whitened.alias("new")), whitened=col("new")
    )


def _compute_spectrum(vectors: DataFrame, origin: np.ndarray) -> Spectrum:
    """Compute one spectrum per partition and merge them by tree reduction."""
    spectra = map_batches(vectors, _update_spectrum, _SPECTRUM, origin=origin)
    n_tasks = vectors.rdd.getNumPartitions()
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / MERGED_AT_ONCE)
        repartitioned = spectra.withColumn(
            "task", spark_partition_id() % n_tasks
        ).repartitionById(n_tasks, "task")
        spectra = map_batches(repartitioned, _merge_spectra, _SPECTRUM)
    return _reduce_spectra(spectra.toArrow().to_batches())


def _update_spectrum(
    batches: Iterable[pa.RecordBatch], origin: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the spectrum of one partition incrementally.

    Each update costs O(width^3), so a block of width^2 vectors is first reduced to width rows with the same scatter.
    """
    width = len(origin)
    spectrum = Spectrum.empty(width)
    block = empty_block = Scatter.of(np.zeros((0, width)))
    for batch in filter(len, batches):
        block = block.joined(
            Scatter.of(_subtract_origin(_to_matrix(batch["vector"]), origin))
        )
        if block.n >= max(width**2, _LEAST_BLOCK_ROWS):
            spectrum = spectrum.absorbing(block)
            block = empty_block
    yield _spectrum_to_batch(spectrum.absorbing(block))


def _merge_spectra(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if spectrum := _reduce_spectra(batches):
        yield _spectrum_to_batch(spectrum)


def _reduce_spectra(batches: Iterable[pa.RecordBatch]) -> Spectrum | None:
    merged = None
    for batch in batches:
        for i in range(len(batch)):
            mean, values, vectors = (
                batch[name][i].values.to_numpy() for name in Spectrum._fields[1:]
            )
            spectrum = Spectrum(
                batch["n"][i].as_py(), mean, values, vectors.reshape(len(mean), -1)
            )
            merged = merged.absorbing(spectrum.as_scatter()) if merged else spectrum
    return merged


def _spectrum_to_batch(spectrum: Spectrum) -> pa.RecordBatch:
    return pa.record_batch(
        [[spectrum.n], *([array.ravel()] for array in spectrum[1:])],
        names=Spectrum._fields,
    )


def _refine_components(
    vectors: DataFrame, origin: np.ndarray, spectrum: Spectrum, n_components: int
) -> WhiteningModel:
    """Refine the leading eigenpairs with a Rayleigh-Ritz step against the exact covariance."""
    basis = np.linalg.qr(spectrum.vectors[::-1][: n_components + _GUARD_COMPONENTS].T).Q
    mean = spectrum.mean

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        centred = _subtract_origin(matrix, origin) - mean
        return np.column_stack(
            [centred.T @ (centred @ basis), np.square(centred).sum(axis=0)]
        )

    moments = (
        _sum_over_batches(vectors, compute_moments).reshape(len(origin), -1)
        / spectrum.n
    )
    cov_times_basis = moments[:, :-1]
    variance = moments[:, -1].sum()
    eigenvalues, rotation = np.linalg.eigh(
        (basis.T @ cov_times_basis + cov_times_basis.T @ basis) / 2
    )
    top_indices = np.flatnonzero(eigenvalues > len(origin) * EPSILON * eigenvalues[-1])[
        ::-1
    ][:n_components]
    eigenvalues = eigenvalues[top_indices]
    rotation = rotation[:, top_indices]
    components = (basis @ rotation).T
    residuals = (
        np.linalg.norm(cov_times_basis @ rotation - components.T * eigenvalues, axis=0)
        / eigenvalues[:1]
    )
    components *= np.sign(
        components[np.arange(len(top_indices)), np.abs(components).argmax(axis=1)]
    )[:, None]
    return WhiteningModel(
        spectrum.n,
        origin,
        mean,
        eigenvalues,
        components,
        float(variance),
        float(residuals.max(initial=0)),
    )


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([model.apply(matrix), np.ones(len(matrix))])
        return augmented.T @ augmented

    dim = len(model.eigenvalues)
    moments = _sum_over_batches(vectors, compute_moments).reshape(dim + 1, -1) / model.n
    covariance = moments[:dim, :dim] - np.outer(moments[dim, :dim], moments[dim, :dim])
    return float(np.abs(covariance - np.eye(dim)).max(initial=0))


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened element-wise sum of ``batch_fn`` over all batches. Its output must have a fixed shape."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            batch_fn(_to_matrix(batch["vector"])) for batch in filter(len, batches)
        )
        total = np.ravel(functools.reduce(np.add, terms, 0.0))
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cell_sums = (
        map_batches(vectors, sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _subtract_origin(matrix: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.subtract(matrix, origin, dtype=float)
