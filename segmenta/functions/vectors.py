"""Vector math as Spark Column expressions.

Two families:

* column-to-column forms (``euclidean``, ``cosine``) use higher-order array
  functions and work for any width;
* column-to-constant forms (``distance_to``, ``nearest``) take the centres as
  constants, written out as plain arithmetic when k x width is moderate. They are
  used wherever the centres are a small, driver-known table (k-means centres, stored
  models), and need no join or broadcast.

Distances are Euclidean and not squared; squared differences are summed left to
right, dimension by dimension, so every engine and the in-task NumPy kernel agree to
the last bit at a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a, b) -> Column:
    a, b = _col(a), _col(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def euclidean(a, b) -> Column:
    """Euclidean distance between two equal-width array<double> columns."""
    return F.sqrt(squared_distance(a, b))


def dot(a, b) -> Column:
    a, b = _col(a), _col(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a) -> Column:
    a = _col(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a, b) -> Column:
    """Cosine similarity; NULL when either vector has norm 0."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(dot(a, b) / (na * nb))


def zero_normalised(a) -> Column:
    """Write -0.0 as +0.0 so equal vectors compare and hash equal."""
    return F.transform(_col(a), lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))


def vector_literal(center: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in center])


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    return F.array(*[vector_literal(c) for c in centers])


def distance_to(features, center: Sequence[float]) -> Column:
    """Distance from an array column to one constant vector."""
    return euclidean(features, vector_literal(center))


# Largest k x width for which distances to constant centres are written out term by
# term. Plain arithmetic runs as generated code, but the constants are part of that
# code, so every new set of centres compiles anew: worth it for scoring with a stored
# model (compiled once per job), not inside k-means passes, which pass unroll=False.
UNROLL_CELLS = 256


def _unrolled_distance(f: Column, center: Sequence[float]) -> Column:
    """sqrt of the squared differences summed left to right, as plain arithmetic."""
    acc = None
    for i, c in enumerate(center):
        d = F.get(f, i) - F.lit(float(c))
        acc = d * d if acc is None else acc + d * d
    return F.sqrt(acc)


def _distances(f: Column, centers: Sequence[Sequence[float]]) -> list[Column]:
    return [_unrolled_distance(f, c) for c in centers]


def _unrolled(centers: Sequence[Sequence[float]], unroll: bool) -> bool:
    return unroll and len(centers) * max(len(c) for c in centers) <= UNROLL_CELLS


def nearest(features, centers: Sequence[Sequence[float]], unroll: bool = True) -> Column:
    """Struct ``(distance, cluster)`` of the nearest constant centre.

    Ties go to the lowest cluster index because structs compare field by field. Up to
    ``UNROLL_CELLS`` the distances are unrolled arithmetic; beyond it the centres are
    one literal array scanned by a higher-order function, so the expression size stays
    bounded. Both sum in the same order and give the same bits.
    """
    if not centers:
        raise ValueError("nearest() needs at least one centre")
    f = _col(features)
    if _unrolled(centers, unroll):
        scored = [F.struct(d.alias("distance"), F.lit(j).alias("cluster"))
                  for j, d in enumerate(_distances(f, centers))]
        return scored[0] if len(scored) == 1 else F.least(*scored)
    scored = F.transform(centers_literal(centers),
                         lambda c, j: F.struct(euclidean(f, c).alias("distance"), j.alias("cluster")))
    return F.array_min(scored)


def distance_to_cluster(features, cluster, centers: Sequence[Sequence[float]], unroll: bool = True) -> Column:
    """Distance from each row to the constant centre numbered by ``cluster``."""
    f = _col(features)
    if _unrolled(centers, unroll):
        return F.get(F.array(*_distances(f, centers)), _col(cluster))
    return euclidean(f, F.get(centers_literal(centers), _col(cluster)))


def elementwise(agg, features, width: int, weight=None) -> list[Column]:
    """Per-dimension aggregate columns ``agg(features[i] [* weight])``."""
    f = _col(features)
    w = None if weight is None else _col(weight)
    return [agg(F.get(f, i) if w is None else F.get(f, i) * w) for i in range(width)]
