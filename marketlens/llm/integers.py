"""Exact integer arithmetic on vectors, at the speed of floating-point matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_BITS = 53  # of whole numbers that a double holds


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds numbers only: no nulls, no infinities."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def to_integers(column: pa.Array, scale: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix of floor(scale * x).

    Raises ValueError where vectors are so long or large that a squared distance between
    two of them may not fit 64 bits.
    """
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    matrix = values.reshape(len(column), -1)
    if 4 * matrix.shape[1] * np.abs(values).max(initial=0) ** 2 >= 2.0**63:
        raise ValueError(f"vectors times {scale} are too large for exact 64-bit distances")
    return matrix.astype(np.int64)


def limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """``matrix`` as digits of ``bits`` bits, lowest first; the highest carries the sign."""
    out = []
    while np.abs(matrix).max(initial=0) >= 1 << bits:
        out.append((matrix & ((1 << bits) - 1)).astype(np.float64))
        matrix = matrix >> bits
    return [*out, matrix.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact wherever the result fits 64 bits.

    Both are broken into limbs so short that every sum of limb products stays below 2^53.
    Those products are then exact in doubles, whatever the order of addition, and are put
    together again as integers.
    """
    bits = (EXACT_BITS - max(a.shape[1], 1).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out
