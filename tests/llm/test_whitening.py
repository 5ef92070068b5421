"""Tests for whitening, checked against NumPy's dense eigensolver and exact integer arithmetic."""

import math

import numpy as np
import pytest

from newslake.llm import queries
from newslake.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from newslake.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from tests.llm.corpus import read_table_rows, add_conflicting_columns, write_corpus
from tests.support import make_df, collect_dicts, collect_sorted_tuples


def make_matrix_with_eigenvalues(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "single": np.array([[3.0]]),
    "pair": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(20),
    "diagonal": np.diag([1.0, 5.0, 5.0, 0.0, 2.0, 5.0]),
    "rank one": np.ones((40, 40)),
    "equal blocks": np.kron(np.eye(8), [[2.0, 1.0], [1.0, 2.0]]),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 100, 64)),
    "repeated": make_matrix_with_eigenvalues([7.0] * 10 + [3.0] * 10 + [1.0] * 10),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-14 * np.arange(30)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(24)),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(9.0)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_and_orthogonal(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
    tolerance = 1e-12 * (np.abs(matrix).max() or 1)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:16], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_each_bound():
    diagonal, off_diagonal, _ = tridiagonalize(
        make_matrix_with_eigenvalues(np.arange(12.0))
    )
    assert count_eigenvalues_below(
        diagonal, off_diagonal, np.arange(13) - 0.5
    ).tolist() == list(range(13))


def assert_whitened(result, rows):
    valid_rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    valid_rows.sort(key=lambda row: row["vec_id"])
    x = np.array(
        [
            [math.floor(64 * c) + 1_000_000 for c in row["embedding"]]
            for row in valid_rows
        ]
    )
    x_unique = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x_unique.T, bias=True))
    n_components = min(16, x.shape[1], len(x_unique) - 1)
    eigenvalues, explained_ratio = (
        eigenvalues[::-1][:n_components],
        eigenvalues[::-1][:n_components] / eigenvalues.sum(),
    )
    expected = (
        (x - x_unique.mean(axis=0))
        @ eigenvectors[:, ::-1][:, :n_components]
        / np.sqrt(eigenvalues)
    )

    table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(x), n_components)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in valid_rows]
    assert (actual["component"] == np.arange(1, n_components + 1)).all() and (
        actual["n"] == len(x_unique)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(x_unique) * x - x_unique.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"], signs * expected, rtol=0, atol=1e-8)
    assert np.allclose(actual["explained"], explained_ratio, rtol=1e-10, atol=0)
    assert 0 <= actual["identity_error"].min() == actual["identity_error"].max() < 1e-10


def test_sample_data_matches_dense_eigendecomposition(spark, sample_dir):
    assert_whitened(
        queries.whitened_embeddings(spark, sample_dir),
        read_table_rows(sample_dir, "embeddings"),
    )


@pytest.mark.parametrize("count, width", [(60, 20), (60, 3), (5, 20)])
def test_fits_on_distinct_vectors_and_drops_invalid_ones(spark, tmp_path, count, width):
    valid_vectors = (
        np.random.default_rng(1)
        .standard_normal((count, width))
        .astype(np.float32)
        .tolist()
    )
    invalid_vectors = [
        None,
        [],
        *(
            [bad_value, *valid_vectors[0][1:]]
            for bad_value in (None, math.nan, math.inf)
        ),
    ]
    rows = [
        {"vec_id": i, "embedding": vector}
        for i, vector in enumerate(
            [*valid_vectors, *invalid_vectors, *[valid_vectors[1]] * 40]
        )
    ]
    assert_whitened(
        queries.whitened_embeddings(spark, write_corpus(tmp_path, embeddings=rows)),
        rows,
    )


def test_single_distinct_vector_yields_no_components(spark, tmp_path):
    rows = [
        {"vec_id": i, "embedding": vector}
        for i, vector in enumerate([[0.1, 0.2], [0.1, 0.2], [3e38, -3e38]])
    ]
    assert (
        collect_dicts(
            queries.whitened_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
        )
        == []
    )
    assert not len(
        fit_whitening(
            make_df(spark, "vector array<double>", [([0.1, 0.7],)] * 3), 2
        ).variances
    )


def test_is_numerically_stable_with_large_mean_and_preserves_rows_and_columns(spark):
    valid_vectors = (
        1e9 + np.random.default_rng(2).standard_normal((200, 4)) * [1, 2, 3, 4]
    ).tolist()
    vectors = [*valid_vectors, None, [1.0], [1.0, None, 2.0, 3.0], [math.nan] * 4]
    df = make_df(
        spark,
        "vec_id long, vector array<double>",
        [(None, vector) for vector in vectors],
    ).repartition(3)
    df = add_conflicting_columns(df, "whitened", "width", "count", "pos", "a.b")
    model = fit_whitening(df, 4)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.array(valid_vectors).T, bias=True))[::-1], rel=1e-9
    )
    result = whiten(df, model)
    assert result.columns == df.columns and identity_error(result) < 1e-9
    assert [row["whitened"] for row in collect_dicts(result)].count(
        None
    ) == 4 and result.count() == 204


def test_whitens_components_with_equal_variance(spark):
    axis_vectors = [
        ([scale * (axis == dim) for dim in range(6)],)
        for axis in range(6)
        for scale in (-5, 5)
    ]
    df = make_df(spark, "vector array<int>", axis_vectors)
    model = fit_whitening(df, 16)
    assert (
        model.explained == pytest.approx([1 / 6] * 6)
        and identity_error(whiten(df, model)) < 1e-12
    )


def test_deviations_are_exact_or_null_when_sums_overflow_int64(spark):
    df = make_df(
        spark, "vector array<long>", [([2**62 + offset],) for offset in (0, 1, 3)]
    )
    moments = fit_whitening(df, 1).moments
    distances_df = df.union(spark.sql("select array(0L)")).select(
        scaled_squared_distance("vector", moments).alias("d")
    )
    assert collect_sorted_tuples(distances_df) == [(None,), (1,), (16,), (25,)]


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="wider"):
        fit_whitening(
            make_df(spark, "vector array<int>", [([1] * (MAX_DIMENSIONS + 1),)]), 2
        )
