"""Eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``A - shift * I`` has the eigenvectors of ``A``, with eigenvalue +1
above the shift and -1 below. This gives the projector onto the invariant subspace above the shift,
which splits ``A`` into two smaller blocks. The polar factor comes from the QR-based dynamically
weighted Halley iteration (QDWH), which needs only QR decompositions and matrix products.
"""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MAX_SHIFTS = 50


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Subspaces of smaller eigenvalues are not split further. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive, and
    the result is deterministic.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    tolerance = rounding_tolerance(matrix)
    values, vectors = [], []
    stack = [((matrix + matrix.T) / 2, np.eye(size))]
    while stack and len(values) < count:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            values += diagonal.tolist()
            vectors += list(basis.T)
        else:
            for subspace in _split(block, tolerance, rng):
                subblock = subspace.T @ block @ subspace
                stack.append(((subblock + subblock.T) / 2, basis @ subspace))
    order = np.argsort(np.negative(values), kind="stable")[:count]
    signed = [
        vectors[i] * np.sign(vectors[i][np.abs(vectors[i]).argmax()]) for i in order
    ]
    return np.array(values)[order], np.array(signed).reshape(len(order), size).T


def rounding_tolerance(matrix: np.ndarray) -> float:
    """Return the threshold below which an eigenvalue or subspace coupling may be rounding error."""
    return 10 * np.sqrt(len(matrix)) * _EPSILON * float(np.linalg.norm(matrix))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal factor of the polar decomposition of a nonsingular square matrix.

    Each iteration uses the weights that move a lower bound on the singular values closest to 1.
    Starting from a bound of machine epsilon, six iterations are enough.
    """
    size = len(matrix)
    iterate = matrix / np.linalg.norm(matrix)
    bound = _EPSILON
    while bound < 1 - 10 * _EPSILON:
        gamma = np.cbrt(4 * (1 - bound**2) / bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(2 - gamma + 2 * (2 - bound**2) / (bound**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * iterate, np.eye(size)])).Q
        iterate = b / c * iterate + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        bound *= (a + b * bound**2) / (1 + c * bound**2)
    return iterate


def _split(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift in the spectrum.

    The median of the diagonal tends to bisect the spectrum. If it equals an eigenvalue, the
    projector is undefined, and shifts near the mean eigenvalue are tried instead.
    """
    size, identity = len(block), np.eye(len(block))
    mean = np.trace(block) / size
    spread = np.linalg.norm(block - mean * identity) / size
    # In a random basis, QR decomposition is stable and rank-revealing without pivoting.
    rotation = np.linalg.qr(rng.standard_normal((size, size))).Q
    for shift in [
        np.median(np.diag(block)),
        *(mean + spread * rng.uniform(-1, 1, _MAX_SHIFTS)),
    ]:
        sign = polar_factor((block - shift * identity) @ rotation) @ rotation.T
        projector = (sign + sign.T + 2 * identity) / 4
        rank = round(np.trace(projector))
        if (
            not 0 < rank < size
            or np.linalg.norm(projector @ projector - projector) > 1e-8
        ):
            continue
        basis = rotation
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if np.linalg.norm(lower_basis.T @ block @ upper_basis) <= tolerance:
            return lower_basis, upper_basis
    raise np.linalg.LinAlgError("no shift divides the spectrum")
