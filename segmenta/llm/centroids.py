"""Exact integer k-means whose nearest-centroid search skips most centroids by mean and deviation.

A vector's squared distance to a centroid is at least ``width * (difference of their means)**2 +
(difference of their deviations)**2``, where a deviation is the length of what is left after taking
off the mean. Centroids are sorted by mean. Each vector starts at its own mean and scans outward on
both sides: it stops where the means alone rule out everything further, skips a centroid that mean and
deviation rule out together, and computes exact integer distances for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.tables import stored

# Rows of partial sums that hold no component: a cluster's vectors and its summed distance.
COUNT, INERTIA = -1, -2


def component_limit(width: int) -> int:
    """Largest component for which every squared distance fits a signed 64-bit integer."""
    return math.isqrt((2**63 - 1) // (4 * max(1, width)))


def scaled(vector: Column, width: int, scale: int) -> Column:
    """Components times ``scale``, rounded down and held within ``component_limit``; null unless usable."""
    limit = float(component_limit(width))
    usable = (F.size(vector) == width) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(
        F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale)))))


def _mean_and_deviation(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation, and a bound on the rounding error of squares of either."""
    x = x.astype(np.float64)
    mean = x.mean(axis=1)
    return mean, np.sqrt(((x - mean[:, None]) ** 2).sum(axis=1)), 1e-9 * (x**2).sum(axis=1) + 1e-6


@dataclass
class Centroids:
    """Centroids sorted by mean; ``number`` is each one's cluster number."""

    rows: np.ndarray
    number: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    slack: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Centroids:
        mean, deviation, slack = _mean_and_deviation(rows)
        order = np.argsort(mean, kind="stable")
        return cls(rows[order], order, mean[order], deviation[order], slack[order])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster number and exact squared distance of each row's nearest centroid; ties to the smaller number."""
        n, k, width = len(x), len(self.rows), x.shape[1]
        mean, deviation, slack = _mean_and_deviation(x)
        slack = slack + self.slack.max()
        right = np.searchsorted(self.mean, mean)
        left = right - 1
        best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
        at = np.arange(n)
        while len(at):
            gap_left = np.where(left[at] >= 0, mean[at] - self.mean[left[at]], np.inf)
            gap_right = np.where(right[at] < k, self.mean[np.minimum(right[at], k - 1)] - mean[at], np.inf)
            gap = np.minimum(gap_left, gap_right)
            near = width * gap**2 <= best[at] + slack[at]
            at, gap, go_left = at[near], gap[near], (gap_left <= gap_right)[near]
            here = np.where(go_left, left[at], right[at])
            left[at] -= go_left
            right[at] += ~go_left
            near = width * gap**2 + (deviation[at] - self.deviation[here]) ** 2 <= best[at] + slack[at]
            row, here = at[near], here[near]
            distance = ((x[row] - self.rows[here]) ** 2).sum(axis=1)
            better = (distance < best[row]) | ((distance == best[row]) & (self.number[here] < cluster[row]))
            best[row[better]], cluster[row[better]] = distance[better], self.number[here[better]]
            at = at[(left[at] >= 0) | (right[at] < k)]
        return cluster, best


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("scaled").flatten().to_numpy().reshape(len(batch), -1)


def _partial_sums(centroids: Centroids):
    """One task's rows ``cluster, part, total``: a total for each component, the vectors and their distances."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.rows.shape
        sums, count, inertia = np.zeros((k, width), np.int64), np.zeros(k, np.int64), [0] * k
        for batch in batches:
            x = _vectors(batch) if len(batch) else np.zeros((0, width), np.int64)
            cluster, distance = centroids.nearest(x)
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += x[own].sum(axis=0)
                count[c] += own.sum()
                # In two halves, as the sum can exceed 64 bits.
                inertia[c] += (int((distance[own] >> 32).sum()) << 32) + int((distance[own] & 0xFFFFFFFF).sum())
        used = np.flatnonzero(count)
        totals = [[*map(int, sums[c]), int(count[c]), inertia[c]] for c in used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 2), pa.int32()), pa.array([*range(width), COUNT, INERTIA] * len(used), pa.int32()),
             pa.array([Decimal(v) for row in totals for v in row], pa.decimal128(38, 0))], ["cluster", "part", "total"])
    return rows


def _totals(vectors: DataFrame, centroids: Centroids) -> dict[tuple[int, int], int]:
    """Exact totals by cluster and part: ``k * (width + 2)`` numbers, however many vectors there are."""
    found = (vectors.select("scaled").mapInArrow(_partial_sums(centroids), "cluster int, part int, total decimal(38,0)")
             .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect())
    return {(r["cluster"], r["part"]): int(r["total"]) for r in found}


def _assigned(centroids: Centroids):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = centroids.nearest(_vectors(batch))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])
    return rows


def cluster_vectors(vectors: DataFrame, k: int, width: int, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster ``id, vector`` into ``k`` clusters of integer vectors, exactly and repeatably.

    Vectors with another width than ``width``, or with a null or non-finite component, are left out. Components are
    multiplied by ``scale`` and rounded down; beyond ``component_limit`` they are held at that limit. The
    vectors whose text ``<seed>:<id>`` has the smallest SHA-256 start as centroids 0, 1, ...; rows without id cannot
    start one. With fewer vectors than ``k`` there are fewer clusters, and none at all without any id. A round moves
    each centroid to the rounded-down mean of its vectors; an empty cluster keeps its centroid.

    Returns ``id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all, at most the largest long) and ``centroid``, for every usable row, also where ids repeat.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.select("id", scaled(F.col("vector"), width, scale).alias("scaled")).where("scaled is not null"),
                    "scaled_vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = usable.where("id is not null").orderBy(draw, "scaled").limit(k).select("scaled").collect()
    schema = f"id {usable.schema['id'].dataType.simpleString()}, cluster int, distance long"
    if start:
        rows = np.array([r["scaled"] for r in start], np.int64).reshape(len(start), width)
        for _ in range(rounds):
            totals = _totals(usable, Centroids.of(rows))
            moved = np.array([[totals[c, j] // totals[c, COUNT] for j in range(width)] if (c, COUNT) in totals else rows[c]
                              for c in range(len(rows))], np.int64)
            if (moved == rows).all():
                break
            rows = moved
        final = Centroids.of(rows)
        totals = _totals(usable, final)
        inertia = [totals.get((c, INERTIA), 0) for c in range(len(rows))]
        found = usable.mapInArrow(_assigned(final), schema)
    else:
        rows, inertia, found = np.zeros((0, width), np.int64), [], spark.createDataFrame([], schema)
    most = 2**63 - 1
    clusters = spark.createDataFrame(
        [(c, min(most, inertia[c]), min(most, sum(inertia)), rows[c].tolist()) for c in range(len(rows))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
