"""Tests for contour integration and whitening, validated against a dense eigensolver."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import CONFLICTING_COLUMN_NAMES, read_sample_rows, table
from trastienda.llm import whitening
from trastienda.llm.contours import (
    InertiaCounter,
    compute_eigenpairs,
    find_leading_intervals,
)
from trastienda.llm.queries import whitened_embeddings
from trastienda.llm.whitening import Whitening, identity_error

SPECTRA = {
    "flat": np.linspace(1.0, 0.9, 40),
    "two spikes": np.array([60.0, 20.0, *np.linspace(1.0, 0.8, 38)]),
    "steep": 10.0 ** -np.arange(9),
    "tied": np.array([3.0] * 2 + [2.0] * 12 + [1.0] * 6),
    "nearly tied": 1 + 1e-9 * np.arange(20, 0, -1),
    "low rank": np.array([5.0, 4.0, 1e-7] + [0.0] * 17),
    "single": np.array([2.0]),
}


def unit_matrix(spectrum: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    return (matrix + matrix.T) / (2 * np.linalg.norm(spectrum))


def make_embeddings_df(spark, vectors):
    df = table(
        spark,
        list(enumerate(vectors)),
        vec_id="int64",
        embedding=pa.list_(pa.float64()),
    )
    names = (*CONFLICTING_COLUMN_NAMES, "vector", "line", "sums", "whitened")
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in dict.fromkeys(names))
    )


def collect_whitened_rows(model: Whitening, df) -> list:
    rows = model.apply(df).select("vec_id", "whitened").collect()
    return [values for _, values in sorted(rows)]


@pytest.mark.parametrize("name", SPECTRA)
def test_intervals_yield_each_leading_eigenpair_once(name):
    matrix = unit_matrix(SPECTRA[name])
    eigenpairs = [
        compute_eigenpairs(matrix, interval)
        for interval in find_leading_intervals(matrix, 8)
    ]
    values, vectors = map(np.concatenate, zip(*eigenpairs))
    expected = SPECTRA[name][SPECTRA[name] > 0] / np.linalg.norm(SPECTRA[name])
    assert len(values) >= min(8, len(expected))
    assert np.sort(values)[::-1] == pytest.approx(expected[: len(values)], abs=1e-14)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-13
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-8


@pytest.mark.parametrize("name", ["flat", "two spikes"])
def test_projected_block_size_is_bounded(name):
    assert (
        max(
            interval.nearby
            for interval in find_leading_intervals(unit_matrix(SPECTRA[name]), 8)
        )
        <= 6
    )


@pytest.mark.parametrize(
    "matrix", [unit_matrix(SPECTRA["flat"]), np.diag([0.5, 0.0, 0.5, 0.1])]
)
def test_inertia_counts_eigenvalues_above_shift(matrix):
    shifts = np.linspace(-0.1, 0.6, 141)
    expected = (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
    assert InertiaCounter(matrix).above(*shifts).tolist() == expected.tolist()


def test_missing_eigenvalue_raises_error():
    matrix = unit_matrix(SPECTRA["two spikes"])
    interval = find_leading_intervals(matrix, 1)[0]
    with pytest.raises(ArithmeticError):
        compute_eigenpairs(
            matrix, interval._replace(inside=interval.inside + 1, nearby=6)
        )


def test_whitened_sample_matches_dense_solver(spark, small_dir):
    data = np.array(
        [row[1] for row in sorted(read_sample_rows(small_dir, "embeddings", 0, 1))]
    )
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = ((data - data.mean(axis=0)) @ vectors / np.sqrt(values))[:, :-9:-1]
    actual = np.array(
        [row[1] for row in sorted(whitened_embeddings(spark, small_dir).collect())]
    )
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )


def test_skips_invalid_vectors_and_preserves_precision_with_large_offset(spark):
    data = np.random.default_rng(2).integers(-99, 99, (60, 5)).astype(float)
    data = np.vstack([data, data[:9]])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        *([1.0] * 4 + [x] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    df = make_embeddings_df(spark, [*invalid, *(data + 1e12).tolist()]).repartition(3)
    model = Whitening.fit(df, 3)
    assert model.moments.count == 69
    expected = np.linalg.eigvalsh(np.cov(data.T, bias=True))
    assert model.variances == pytest.approx(expected[:-4:-1], rel=1e-12)
    assert model.explained == pytest.approx(
        expected[:-4:-1] / expected.sum(), rel=1e-12
    )
    actual = collect_whitened_rows(model, df)
    assert (
        actual[: len(invalid)] == [None] * len(invalid)
        and None not in actual[len(invalid) :]
    )
    assert identity_error(model.apply(df)) < 1e-12
    assert model.apply(df).columns == df.columns


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[0.0, 0.0, 5.0], [2.0, 2.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    assert collect_whitened_rows(Whitening.fit(df, 8), df) == [
        pytest.approx(row) for row in expected
    ]


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="dimensions"):
        Whitening.fit(make_embeddings_df(spark, [[1.0, 2.0, 3.0]]), 1)
