"""Strassen's recursive matrix multiplication (1969) for 64-bit integers.

Each level uses seven half-size multiplications instead of eight. This loses accuracy in floating
point but is exact for integers: intermediate overflow cancels out if the result fits in int64.
"""

import numpy as np

# Minimum block dimension. Below this, the extra additions outweigh the multiplications saved.
LEAF_SIZE = 16


def strassen_product(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, zero-padding them as needed."""
    min_dim = min(*left.shape, *right.shape)
    depth = max((min_dim // leaf_size).bit_length() - 1, 0)
    padded = (
        np.pad(matrix, [(0, -n % 2**depth) for n in matrix.shape])
        for matrix in (left, right)
    )
    return _multiply(*padded, depth)[: len(left), : right.shape[1]]


def _multiply(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return np.einsum("ik,kj->ij", a, b)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = _multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _multiply(a21 + a22, b11, depth - 1)
    m3 = _multiply(a11, b12 - b22, depth - 1)
    m4 = _multiply(a22, b21 - b11, depth - 1)
    m5 = _multiply(a11 + a12, b22, depth - 1)
    m6 = _multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _multiply(a12 - a22, b21 + b22, depth - 1)
    product = np.empty((len(a), b.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)
    np.add(m1 + m4, m7 - m5, out=c11)
    np.add(m3, m5, out=c12)
    np.add(m2, m4, out=c21)
    np.add(m1 - m2, m3 + m6, out=c22)
    return product


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    m, n = (size // 2 for size in matrix.shape)
    return [matrix[:m, :n], matrix[:m, n:], matrix[m:, :n], matrix[m:, n:]]
