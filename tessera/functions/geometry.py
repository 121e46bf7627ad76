"""Distance expressions on planar coordinates.

Squared distance is always computed from coordinate differences, left to
right, ``(x1-x2)*(x1-x2) + (y1-y2)*(y1-y2)``. Expanding it into dot products
would change rounding and so change which of two nearly equal candidates
wins; every path in the library (Spark expressions and NumPy kernels) uses
this same order so that ties resolve identically.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sq_dist(x1, y1, x2, y2) -> Column:
    """Squared Euclidean distance between (x1, y1) and (x2, y2)."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return dx * dx + dy * dy


def dist(x1, y1, x2, y2) -> Column:
    """Euclidean distance between (x1, y1) and (x2, y2)."""
    return F.sqrt(sq_dist(x1, y1, x2, y2))


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def np_sq_dist(px: np.ndarray, py: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Matrix of squared distances, rows = points, columns = centers."""
    dx = px[:, None] - cx[None, :]
    dy = py[:, None] - cy[None, :]
    return dx * dx + dy * dy
