"""Test the spectral divide-and-conquer eigensolver and whitening against NumPy decompositions."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from opslake.llm import qdwh, queries
from opslake.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    table,
    get_preserved_columns,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "even": np.linspace(-3, 5, 40),
    "graded": 0.3 ** np.arange(40),
    "clustered": np.repeat([1, 1 + 1e-9, 2, 7], 10),
    "rank_one": np.eye(40)[0],
    "equal": np.full(40, 3.0),
    "zero": np.zeros(40),
    "single": np.array([2.0]),
}


def random_symmetric_matrix(spectrum, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(spectrum),) * 2)
    ).Q
    return basis * spectrum @ basis.T


def assert_valid_eigendecomposition(matrix, count):
    eigenvalues, eigenvectors = qdwh.leading_eigenpairs(matrix, count)
    tolerance = 1e-13 * np.linalg.norm(matrix)
    assert np.allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=0, atol=tolerance
    )
    assert np.allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_within_rounding_error(name):
    for seed, count in enumerate([1, 8, 40, 99]):
        assert_valid_eigendecomposition(
            random_symmetric_matrix(SPECTRA[name], seed), count
        )


def test_replaces_shift_that_equals_an_eigenvalue():
    assert_valid_eigendecomposition(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3)
    rng = np.random.default_rng(1)
    for _ in range(200):
        matrix = rng.integers(-1, 2, (4, 4)).astype(float)
        assert_valid_eigendecomposition(matrix @ matrix.T, 4)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(2).standard_normal((30, 30)) * 0.6 ** np.arange(30)
    u, _, vh = np.linalg.svd(matrix)
    assert np.allclose(qdwh.polar_factor(matrix), u @ vh, atol=1e-8)


def test_integer_vector_sums_are_exact_beyond_64_bits(spark):
    valid_vectors = [[2**63 - 1 - n, n - 2**63, (-7) ** (n % 20)] for n in range(50)]
    vectors_df = table(
        spark,
        zip([*valid_vectors, None, [], [1, None, 2], [5]]),
        "embedding array<long>",
    )
    moments = compute_moments(vectors_df.repartition(3))
    assert (moments.count, moments.sums) == (
        50,
        [sum(column) for column in zip(*valid_vectors)],
    )


def test_whitening_vectors_with_large_mean_yields_identity_covariance(spark):
    points = (
        np.random.default_rng(3).standard_normal((300, 6))
        @ random_symmetric_matrix(np.arange(1, 7))
        + 1e8
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        [None] + [1.0] * 5,
        [math.nan] * 6,
        [math.inf] * 6,
    ]
    rows = [
        *enumerate(points.tolist()),
        (0, points[0].tolist()),
        *((None, v) for v in invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA)
    ).repartition(5)
    model = fit_whitening(vectors_df)
    whitened_df = whiten(vectors_df, model)

    covariance = np.cov(np.vstack([points, points[:1]]).T, bias=True)
    assert model.moments.count == 301
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-9)
    assert math.isclose(model.explained.sum(), 1)
    assert identity_error(whitened_df) < 1e-9 < identity_error(whitened_df, "embedding")
    assert whitened_df.filter("whitened is null").count() == len(invalid_vectors)
    assert get_preserved_columns(whitened_df) == set(CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    "points, components",
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, points, components):
    vectors_df = table(spark, enumerate(points), VECTORS_SCHEMA)
    model = fit_whitening(vectors_df, components=8)
    assert len(model.variances) == components
    assert identity_error(whiten(vectors_df, model)) < 1e-12


def test_whitens_components_with_equal_variance(spark):
    vectors_df = table(
        spark, enumerate(np.vstack([np.eye(4), -np.eye(4)]).tolist()), VECTORS_SCHEMA
    )
    model = fit_whitening(vectors_df)
    assert (
        np.allclose(model.explained, 0.25)
        and identity_error(whiten(vectors_df, model)) < 1e-12
    )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_model_save_load_and_incremental_update(spark, tmp_path, kind):
    points = np.random.default_rng(4).integers(0, 1000, (200, 5)) + 10**8
    points[120:] += np.arange(5) * 300
    old_df, new_df, empty_df = (
        table(spark, zip(batch.tolist()), f"embedding array<{kind}>")
        for batch in np.split(points, [120, 200])
    )
    for name, df in {"none": empty_df, "old": old_df}.items():
        model = fit_whitening(df, components=3)
        model.save(spark, str(tmp_path / name))
        loaded = Whitening.load(spark, str(tmp_path / name))
        assert loaded.moments.sums == model.moments.sums
        assert whiten(new_df, loaded).collect() == whiten(new_df, model).collect()

    updated = Whitening.of(
        compute_moments(empty_df) + loaded.moments + compute_moments(new_df)
    )
    assert updated.moments.sums == points.sum(axis=0).tolist()
    assert np.allclose(
        updated.moments.covariance, np.cov(points.T, bias=True), rtol=1e-12
    )
    assert identity_error(whiten(old_df.union(new_df), updated)) < 1e-10


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_matches_numpy_eigendecomposition(spark, data_root, tables):
    valid_vectors = {
        row["vec_id"]: [
            math.floor(1024 * entry) + 100_000 for entry in row["embedding"]
        ]
        for row in pq.read_table(data_root / tables / "embeddings.parquet").to_pylist()
        if row["embedding"]
        and all(c is not None and math.isfinite(c) for c in row["embedding"])
    }
    ids, n = sorted(valid_vectors), len(valid_vectors)
    x = np.array([valid_vectors[vec_id] for vec_id in ids])
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])

    result_df = queries.whitened_embeddings(spark, str(data_root / tables))
    columns = result_df.orderBy("vec_id", "component").toArrow().to_pydict()
    actual = {name: np.reshape(column, (n, 8)) for name, column in columns.items()}
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (actual["n"] == n).all()
    assert (actual["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"], expected * signs, rtol=0, atol=1e-9)
    assert np.allclose(
        actual["explained"], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    assert (actual["identity_error"] < 1e-10).all()


def test_query_handles_empty_table(spark, tmp_path):
    table(spark, [], VECTORS_SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
