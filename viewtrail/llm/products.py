"""Inner products of integer vectors, exact up to 64 bits."""

from __future__ import annotations

import numpy as np


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the integer rows of x and y."""
    if not len(x) or not len(y):
        return np.zeros((len(x), len(y)), np.int64)
    largest = x.shape[1] * float(np.abs(x).max()) * float(np.abs(y).max())
    if largest < 2 ** 53:  # then floating-point numbers hold every sum exactly
        return (x.astype(np.float64) @ y.T.astype(np.float64)).astype(np.int64)
    if largest >= 2 ** 63:
        raise OverflowError("inner products of these vectors don't fit into 64 bits")
    return x @ y.T
