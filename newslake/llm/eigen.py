"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds only the requested
eigenvalues, and inverse iteration finds their eigenvectors, each in time linear in the matrix dimension.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_NEGLIGIBLE = _EPSILON**2
# Inverse iteration alone does not keep eigenvectors orthogonal when their eigenvalues are closer than this.
_CLUSTER_GAP = 1e-3
_NUM_INVERSE_ITERATIONS = 5


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form; return the diagonal, off-diagonal and unit Householder vectors.

    A Householder vector of length ``k`` acts on the last ``k`` coordinates.
    """
    work, reflectors = matrix.astype(np.float64), []
    for column in range(len(work) - 2):
        reflector = work[column + 1 :, column].copy()
        submatrix = work[column + 1 :, column + 1 :]
        if (norm := np.linalg.norm(reflector)) > _NEGLIGIBLE:
            work[column + 1, column] = -np.copysign(norm, reflector[0])
            reflector[0] -= work[column + 1, column]
            reflector /= np.linalg.norm(reflector)
            product = 2 * (submatrix @ reflector)
            update = np.outer(reflector, product - (reflector @ product) * reflector)
            submatrix -= update + update.T
            reflectors.append(reflector)
    return np.diag(work), np.diag(work, -1), reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each bound by counting the negative terms in its Sturm sequence."""
    counts = np.zeros(len(bounds), np.int64)
    term = np.ones(len(bounds))
    for diag_entry, off_diag_squared in zip(diagonal, np.append(0, off_diagonal**2)):
        term = diag_entry - bounds - off_diag_squared / term
        term[np.abs(term) < _NEGLIGIBLE] = _NEGLIGIBLE
        counts += term < 0
    return counts


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count`` largest eigenvalues in descending order. The matrix norm must be at most 1."""
    target_ranks = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    while np.any(high - low > 2 * _EPSILON * np.abs(low) + _NEGLIGIBLE):
        mid = (low + high) / 2
        is_below_mid = (
            count_eigenvalues_below(diagonal, off_diagonal, mid) > target_ranks
        )
        low = np.where(is_below_mid, low, mid)
        high = np.where(is_below_mid, mid, high)
    return (low + high) / 2


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system with partial pivoting, clamping pivots away from zero."""
    size = len(diagonal)
    superdiagonal = np.append(off_diagonal, 0)
    # Each row stores three coefficients starting at the pivot column, followed by its right-hand side.
    rows = np.column_stack([np.append(0, off_diagonal), diagonal, superdiagonal, rhs])
    rows[0, :3] = diagonal[0], superdiagonal[0], 0
    for i in range(size):
        if i + 1 < size and abs(rows[i + 1, 0]) > max(abs(rows[i, 0]), _EPSILON):
            rows[[i, i + 1]] = rows[[i + 1, i]]
        rows[i, 0] = np.copysign(max(abs(rows[i, 0]), _EPSILON), rows[i, 0])
        if i + 1 < size:
            _, diag_entry, upper_entry, rhs_entry = (
                rows[i + 1] - rows[i + 1, 0] / rows[i, 0] * rows[i]
            )
            rows[i + 1] = diag_entry, upper_entry, 0, rhs_entry
    solution = np.zeros(size + 2)
    for i in reversed(range(size)):
        solution[i] = (rows[i, 3] - rows[i, 1:3] @ solution[i + 1 : i + 3]) / rows[i, 0]
    return solution[:size]


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute unit eigenvectors for descending ``eigenvalues``, reorthogonalizing within each eigenvalue cluster."""
    vectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(diagonal))
    )
    cluster_start, shift = 0, np.inf
    for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, vectors)):
        if shift - eigenvalue > _CLUSTER_GAP:
            cluster_start = i
        # Keep shifts distinct, since equal shifts would amplify the same direction again.
        shift = min(eigenvalue, shift - 10 * _EPSILON)
        for _ in range(_NUM_INVERSE_ITERATIONS):
            vector[:] = _solve_tridiagonal(diagonal - shift, off_diagonal, vector)
            for prev_vector in [*vectors[cluster_start:i]] * 2:
                vector -= (prev_vector @ vector) * prev_vector
            vector /= np.linalg.norm(vector)
    return vectors.T


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max() or 1.0
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = _bisect_eigenvalues(diagonal, off_diagonal, count)
    vectors = _inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        vectors[-len(reflector) :] -= 2 * np.outer(
            reflector, reflector @ vectors[-len(reflector) :]
        )
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )
