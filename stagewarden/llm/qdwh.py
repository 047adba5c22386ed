"""Symmetric eigendecomposition by spectral divide and conquer.

The polar factor of a shifted symmetric matrix is its matrix sign, and ``(sign + I) / 2`` projects
onto the eigenvectors with eigenvalues above the shift. This splits the matrix into two blocks, which
are split recursively. Polar factors use the QR-based dynamically weighted Halley iteration (QDWH).
See Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the
Symmetric Eigenvalue Decomposition and the SVD" (2013).
"""

from __future__ import annotations

import numpy as np
from numpy.linalg import norm, qr

EPSILON = np.finfo(np.float64).eps


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the Halley weights that raise the singular values' ``lower_bound`` most in one step."""
    bound_squared = lower_bound * lower_bound
    d = np.cbrt(4 * (1 - bound_squared) / bound_squared**2)
    a = np.sqrt(1 + d) + np.sqrt(
        2 - d + 2 * (2 - bound_squared) / (bound_squared * np.sqrt(1 + d))
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular symmetric matrix."""
    size = len(matrix)
    factor = matrix / norm(matrix)
    lower_bound = EPSILON
    while True:
        a, b, c = _halley_weights(lower_bound)
        q = qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        step = (b / c - 1) * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        factor = _symmetric(factor + step)
        lower_bound = min(
            lower_bound
            * (a + b * lower_bound * lower_bound)
            / (1 + c * lower_bound * lower_bound),
            1,
        )
        if 1 - lower_bound < 10 * EPSILON and norm(step) < np.cbrt(EPSILON):
            return factor


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases for two invariant subspaces of a non-diagonal block.

    The first shift is the median of the diagonal. If it equals an eigenvalue or leaves all of them
    on one side, the split is retried with random shifts within the spread of the eigenvalues.
    """
    identity = np.eye(len(block))
    centred = block - block.diagonal().mean() * identity
    shift = np.median(centred.diagonal())
    while True:
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < len(block):
            basis = rng.standard_normal((len(block), rank))
            for _ in range(2):
                basis = qr(projector @ basis[:, :rank], mode="complete").Q
            upper_basis, lower_basis = np.hsplit(basis, [rank])
            if norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
                return [upper_basis, lower_basis]
            # Rounding error may make the tolerance unreachable, so relax it to ensure termination.
            tolerance *= 2
        shift = rng.uniform(-1, 1) * norm(centred) / np.sqrt(len(block))


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get an arbitrary
    but deterministic orthonormal basis of their eigenspace.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("The matrix has entries that are not finite.")
    scaled = _symmetric(matrix / (np.abs(matrix).max(initial=0) or 1))
    tolerance = 10 * EPSILON * norm(scaled)
    rng = np.random.default_rng(0)
    stack = [(scaled, np.eye(len(matrix)))]
    converged_bases = []
    while stack:
        block, basis = stack.pop()
        if norm(block - np.diag(block.diagonal())) <= tolerance:
            converged_bases.append(basis)
        else:
            subspaces = _split_spectrum(block, tolerance, rng)
            stack += [
                (_symmetric(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in subspaces
            ]
    vectors = np.hstack(converged_bases)
    vectors *= np.where(
        vectors.max(axis=0, initial=0) < -vectors.min(axis=0, initial=0), -1, 1
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]
