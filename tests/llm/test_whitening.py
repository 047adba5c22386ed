"""Tests for spectral divide and conquer and whitening against LAPACK and exact integer arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewarden.llm import queries
from stagewarden.llm.qdwh import eigenpairs, polar_factor
from stagewarden.llm.whitening import fit_whitening, identity_error
from tests.llm.corpus import with_conflicting_columns
from tests.support.landing import create_df
from tests.support.results import collect_rows, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_eigenvalues(values, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(values),) * 2)
    ).Q
    return basis * values @ basis.T


def assert_valid_eigendecomposition(matrix):
    values, vectors = eigenpairs(matrix)
    tolerance = {"abs": 1e-13 * np.abs(matrix).max(), "rel": 0}
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], **tolerance)
    assert matrix @ vectors == pytest.approx(vectors * values, **tolerance)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(matrix)), abs=1e-13)


def make_embeddings_df(spark, vectors, element_type="double"):
    df = create_df(
        spark, f"vec_id long, embedding array<{element_type}>", list(enumerate(vectors))
    )
    return with_conflicting_columns(
        df.repartition(3).selectExpr("*", "0 AS x", "0 AS vector")
    )


def test_polar_factor_equals_matrix_sign_when_ill_conditioned():
    values = np.array([-5.0, -1, 1e-9, 2e-9, 3, 1e4])
    expected = make_matrix_with_eigenvalues(np.sign(values))
    assert polar_factor(make_matrix_with_eigenvalues(values)) == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(50, 80, 64),
        10.0 ** np.arange(-20, 5),
        [1.0] * 10 + [1 + 1e-12] * 5 + [0.0] * 10,
        [-1e200, 0, 1e200],
        [0.0] * 3,
        [7.0],
    ],
    ids=["close", "graded", "repeated", "a shift that hits", "zero", "single"],
)
def test_eigendecomposition_of_edge_case_spectra(values):
    assert_valid_eigendecomposition(make_matrix_with_eigenvalues(np.array(values)))


@given(st.integers(1, 6), st.lists(st.integers(-2, 2), min_size=36, max_size=36))
@settings(deadline=None, max_examples=200)
def test_eigendecomposition_of_small_integer_matrices(size, entries):
    matrix = np.reshape(entries, (6, 6))[:size, :size].astype(float)
    assert_valid_eigendecomposition(matrix + matrix.T)


def test_preserves_precision_with_large_mean_and_returns_null_for_invalid_vectors(
    spark,
):
    points = np.random.default_rng(4).integers(-50, 50, (200, 3)) @ np.tri(3)
    points = np.vstack([points, points[:20]])
    embeddings_df = make_embeddings_df(
        spark, [*(points + 1e12).tolist(), *INVALID_VECTORS]
    )
    model = fit_whitening(embeddings_df, "embedding")
    assert model.moments.count == 220
    assert model.moments.covariance == pytest.approx(
        np.cov(points.T, bias=True), rel=1e-12
    )
    whitened_df = embeddings_df.select(
        "vec_id", model.whitened("embedding").alias("whitened")
    )
    actual = [vector for _, vector in collect_sorted_tuples(whitened_df)]
    expected = (
        (points - points.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    )
    assert np.array(actual[:220]) == pytest.approx(expected, abs=1e-12)
    assert (
        actual[220:] == [None] * len(INVALID_VECTORS)
        and identity_error(whitened_df, "whitened") < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[0.5, 0.5]] * 3 + [None], []),
        (
            [[0.0, 0.0], [0.001, 0.0], [1.0, 1.0], [3e38, 0.0]],
            [(0, -1), (1, -1), (2, 1)],
        ),
    ],
    ids=["no rows", "one point", "two points on the grid"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, expected):
    make_embeddings_df(spark, vectors, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_sorted_tuples(queries.whitened_embeddings(spark, str(tmp_path)))
    assert actual == [
        pytest.approx((n, 1, 2, 2 * 64**2, sign, 1, 0)) for n, sign in expected
    ]


def test_whitening_matches_lapack_and_integer_arithmetic_on_sample_data(
    spark, sample_dir
):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    embeddings = collect_sorted_tuples(embeddings_df, "vec_id", "embedding")
    quantized = {
        n: tuple(math.floor(64 * entry) + 1_000_000 for entry in v)
        for n, v in embeddings
    }
    points = np.array(sorted(set(quantized.values())))
    covariance = np.cov(points.T, bias=True)
    values, vectors = (np.flip(part, -1) for part in np.linalg.eigh(covariance))
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(len(values))]
    )
    actual = collect_rows(queries.whitened_embeddings(spark, sample_dir))
    assert (
        len({(row["vec_id"], row["component"]) for row in actual})
        == 16 * len(quantized)
        == len(actual)
    )
    for row in actual:
        scaled_diff, idx = (
            len(points) * np.array(quantized[row["vec_id"]]) - points.sum(axis=0),
            row["component"] - 1,
        )
        assert (row["n"], row["deviation"]) == (
            len(points),
            sum(int(entry) ** 2 for entry in scaled_diff),
        )
        whitened = scaled_diff / len(points) @ vectors[:, idx] / math.sqrt(values[idx])
        assert abs(row["whitened"] - whitened) < 1e-10 and row["identity_error"] < 1e-12
        assert abs(row["explained"] - values[idx] / covariance.trace()) < 1e-14
