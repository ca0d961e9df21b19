"""Rank-one updates and the fitted components agree with a direct eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanfold.llm import whitening
from scanfold.llm.queries import read_table
from scanfold.llm.spectra import Scatter, Spectrum, rank_one_update
from scanfold.llm.whitening import (
    WhiteningModel,
    deduplicate_vectors,
    fit_whitening,
    whiten,
)
from tests.comparing import read_table_rows, to_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

# Equal, nearly equal, tiny and zero entries exercise deflation.
EDGE_CASE_FLOATS = st.sampled_from(
    [0, 1e-30, 1e-16, 1e-12, 1e-8, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-7, 1e9]
) | st.floats(1e-3, 9)


def make_embeddings_df(spark, vectors):
    columns = {"vec_id": pa.array(range(len(vectors)), pa.int64())}
    return spark.createDataFrame(
        pa.table(columns | {"embedding": pa.array(vectors, pa.list_(pa.float64()))})
    )


def reference_whitening(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top eigenvalues, their explained variance ratios and the whitened rows.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    shifted = matrix - matrix[0]
    centred = shifted - shifted.mean(axis=0)
    eigvals, eigvecs = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(matrix))
    )
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(len(eigvals))]
    )
    top_eigvals = eigvals[:n_components]
    return (
        top_eigvals,
        top_eigvals / eigvals.sum(),
        centred @ eigvecs[:, :n_components] / np.sqrt(top_eigvals),
    )


@given(
    st.lists(
        st.tuples(EDGE_CASE_FLOATS, EDGE_CASE_FLOATS, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=12,
    )
)
def test_rank_one_update_is_accurate_and_orthogonal_under_deflation(entries):
    poles, magnitudes, signs = np.array(sorted(entries), float).T
    update = magnitudes * signs
    matrix = np.diag(poles) + np.outer(update, update)
    eigvals, eigvecs = rank_one_update(poles, np.eye(len(update)), update)
    assert np.abs(eigvecs @ eigvecs.T - np.eye(len(update))).max() < 1e-13
    assert (
        np.abs(eigvecs.T * eigvals @ eigvecs - matrix).max()
        <= 1e-13 * np.abs(matrix).max()
    )
    assert list(eigvals) == sorted(eigvals)


def test_vectors_blocks_and_spectra_merge_in_any_order():
    matrix = np.random.default_rng(1).normal(size=(400, 9)) * np.logspace(0, 3, 9) + 50
    incremental = Spectrum.empty(9)
    for vector in matrix[:150]:
        incremental = incremental.absorbing(Scatter.of(vector[None]))
    batched = Spectrum.empty(9).absorbing(
        Scatter.of(matrix[150:153]).joined(Scatter.of(matrix[153:]))
    )
    merged = batched.absorbing(incremental.as_scatter()).absorbing(
        Spectrum.empty(9).as_scatter()
    )
    assert merged.n == 400 and merged.mean == pytest.approx(matrix.mean(axis=0))
    assert merged.values[::-1] / 400 == pytest.approx(
        reference_whitening(matrix, 9)[0], rel=1e-9
    )


def test_whitening_matches_reference_on_sample_embeddings(spark, sample_dir):
    df = read_table(spark, sample_dir, "embeddings")
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    eigvals, variance_ratios, expected = reference_whitening(
        np.array([row["embedding"] for row in rows]), 16
    )
    model = fit_whitening(df, 16)
    assert model.eigenvalues == pytest.approx(
        eigvals, rel=1e-12
    ) and model.explained == pytest.approx(variance_ratios, rel=1e-12)
    assert (
        np.abs(
            [
                vector
                for _, vector in to_sorted_tuples(
                    whiten(df, model), "vec_id", "whitened"
                )
            ]
            - expected
        ).max()
        < 1e-10
    )


def test_multilevel_merge_handles_heterogeneous_partitions_with_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    noise = np.random.default_rng(2).integers(-20, 20, size=(3000, 30))
    matrix = 1e12 + noise + np.outer(np.arange(3000) // 100, np.arange(30) % 3)
    model = fit_whitening(
        make_embeddings_df(spark, list(matrix)).repartitionByRange(11, "vec_id"), 4
    )
    eigvals, _, expected = reference_whitening(matrix, 4)
    assert model.n == 3000 and model.eigenvalues == pytest.approx(eigvals, rel=1e-12)
    assert np.abs(model.apply(matrix) - expected).max() < 1e-9
    assert model.residual < 1e-13 and model.identity_error < 1e-12


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [[0.0, 5.0], [-0.0, 5.0], [0.0, 5.0], [4.0, 5.0], *invalid]
        ),
        "new",
        "whitened",
    )
    model = fit_whitening(deduplicate_vectors(df), 16)
    assert (model.n, model.eigenvalues.tolist()) == (2, pytest.approx([4.0]))
    actual = [
        vector
        for _, vector in to_sorted_tuples(whiten(df, model), "vec_id", "whitened")
    ]
    assert np.ravel(actual[:4]) == pytest.approx([-1, -1, -1, 1]) and actual[4:] == [
        None
    ] * len(invalid)
    assert_conflicting_columns_preserved(whiten(df, model))
    assert fit_whitening(df, 16).eigenvalues == pytest.approx([3.0])


def test_whitening_handles_repeated_eigenvalues(spark):
    model = fit_whitening(make_embeddings_df(spark, [*np.eye(20), *-np.eye(20)]), 5)
    assert (
        model.explained == pytest.approx([1 / 20] * 5)
        and max(model.identity_error, model.residual) < 1e-13
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df, 2)
    assert len(model.eigenvalues) == 0 and model.identity_error == 0
    assert to_sorted_tuples(whiten(df, model), "whitened") == [
        (vector and [],) for vector in vectors
    ]


@pytest.mark.parametrize(
    "vectors",
    [[], [[1.0, 2.0]], list(1e9 + np.random.default_rng(3).normal(size=(40, 5)))],
)
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, vectors):
    model = fit_whitening(make_embeddings_df(spark, vectors), 3)
    model_path = str(tmp_path / "models" / "whitening.json")
    with pytest.raises(FileNotFoundError):
        WhiteningModel.load(model_path)
    model.save(model_path)
    loaded = vars(WhiteningModel.load(model_path))
    assert all(
        np.array_equal(loaded[name], value) for name, value in vars(model).items()
    )
