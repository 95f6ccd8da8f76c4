"""NumPy kernels that run inside Spark tasks on Arrow batches.

Spark decides which rows reach a task; these functions only do dense distance
arithmetic over one batch against a bounded set of centres. Squared differences are
accumulated one dimension at a time, in dimension order, so that results agree
exactly with the Column expressions in ``segmenta.functions.vectors``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def batch_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An (n, width) float64 matrix from a list<double> Arrow column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    n = len(column)
    if values.size != n * width:
        raise ValueError(f"expected vectors of width {width}")
    return values.reshape(n, width)


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Euclidean distances, shape (len(points), len(centers))."""
    acc = np.zeros((points.shape[0], centers.shape[0]), dtype=np.float64)
    for j in range(points.shape[1]):
        diff = points[:, j][:, None] - centers[:, j][None, :]
        acc += diff * diff
    return np.sqrt(acc)


def greedy_centres(points: np.ndarray, t2: float) -> np.ndarray:
    """Indices of the rows (already in priority order) that become canopy centres.

    A row becomes a centre when no earlier centre lies strictly closer than ``t2``.
    """
    n = points.shape[0]
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    if t2 <= 0:
        return np.arange(n, dtype=np.int64)
    alive = np.ones(n, dtype=bool)
    chosen = []
    for i in range(n):
        if alive[i]:
            chosen.append(i)
            alive[i + 1:] &= ~(distances(points[i:i + 1], points[i + 1:])[0] < t2)
    return np.asarray(chosen, dtype=np.int64)


def row_chunks(n_rows: int, n_centres: int, budget: int = 1 << 19):
    """Row slices so that one distance block stays within ``budget`` cells."""
    step = max(1, budget // max(1, n_centres))
    for start in range(0, n_rows, step):
        yield start, min(n_rows, start + step)
