"""Canopy-assisted k-means (Lloyd passes that consult canopies).

A pass assigns each point to the *first* k-means centre that shares a canopy with it
(a centre shares a canopy when its vector equals a member point), or else to the
nearest of all k centres; each centre then moves to the weighted mean of its points.
Updated centres are means, so they rarely equal a data point again, and later passes
usually become plain Lloyd passes; the lookup is skipped when no centre is anchored.

Only the k centres ever reach the driver. The points are packed into blocks of thousands before the first pass, since
each pass would otherwise spend most of its time on unpacking rows. Each pass reads the blocks once; every task sends one
running total per cluster to a small aggregate.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions import kernels
from segmenta.functions.vectors import distance_to_cluster, elementwise, nearest, vector_literal
from segmenta.operators.canopy import Canopies, check_radii
from segmenta.session import read_if_written, reliable

NO_CANOPY = -1


def init_priority(seed: int) -> F.Column:
    """Seeded draw order: lowercase hex MD5 of ``'init:<seed>:<point_id>'``."""
    return F.md5(F.concat(F.lit(f"init:{int(seed)}:"), F.col("point_id").cast("string")))


def sample_centers(points: DataFrame, k: int, seed: int) -> DataFrame:
    """The k points first in the seeded order, numbered 0..k-1: ``cluster, point_id, center``.

    A top-k (``orderBy().limit()``), so Spark keeps k rows per task instead of sorting.
    """
    if k is None or k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    top = (points.select("point_id", "features", init_priority(seed).alias("_o"))
           .orderBy("_o", "features").limit(int(k)).collect())
    if len(top) < k:
        raise ValueError(f"k={k} exceeds the {len(top)} training points")
    spark = points.sparkSession
    rows = [(j, r["point_id"], [float(v) for v in r["features"]]) for j, r in enumerate(top)]
    return spark.createDataFrame(rows, "cluster int, point_id bigint, center array<double>")


def centers_list(centers: DataFrame) -> list[list[float]]:
    """Collect a k-row centre table (``cluster, center``) in cluster order."""
    rows = centers.select("cluster", "center").orderBy("cluster").collect()
    out = [[float(v) for v in r["center"]] for r in rows]
    if [r["cluster"] for r in rows] != list(range(len(rows))):
        raise ValueError("centres must be numbered 0..k-1")
    return out


def canopy_lookup(points: DataFrame, centers: list[list[float]]) -> Column:
    """The lowest cluster whose centre shares a canopy with the row's ``canopies``, else -1.

    Points equal to a centre anchor it in their canopies. There are at most k such points, found by one filter, and
    their canopies become constants of the expression, so looking up joins nothing.
    """
    equal = [F.col("features") == vector_literal(c) for c in centers]
    found = points.where(F.array_contains(F.array(*equal), True)).select("features", "canopies").collect()
    canopies = {tuple(map(float, r["features"])): r["canopies"] for r in found}
    hits = [F.when(F.arrays_overlap("canopies", F.array(*[F.lit(int(i)) for i in own]).cast("array<bigint>")), F.lit(j))
            for j, c in enumerate(centers) if (own := canopies.get(tuple(map(float, c))))]
    return F.coalesce(*hits, F.lit(NO_CANOPY)).cast("int")


def assign_points(points: DataFrame, centers: list[list[float]], lookup: Column | None) -> DataFrame:
    """``point_id, cluster, distance, via_canopy, weight, nearest_cluster, nearest_distance``.

    The canopy centre wins when there is one, even if another is nearer.
    """
    near = nearest("features", centers, unroll=False)
    base = points.select("point_id", "features", "weight", near.alias("_n"),
                         (F.lit(NO_CANOPY) if lookup is None else lookup).alias("lookup"))
    via = F.col("lookup") >= 0
    cluster = F.when(via, F.col("lookup")).otherwise(F.col("_n.cluster")).cast("int")
    to_lookup = distance_to_cluster("features", F.col("lookup"), centers, unroll=False)
    dist = F.when(via, to_lookup).otherwise(F.col("_n.distance"))
    return base.select("point_id", cluster.alias("cluster"), dist.alias("distance"), via.alias("via_canopy"),
                       "weight", F.col("_n.cluster").cast("int").alias("nearest_cluster"),
                       F.col("_n.distance").alias("nearest_distance"), "features")


def cluster_totals(assigned: DataFrame, width: int) -> DataFrame:
    """Per cluster: weighted vector ``sum``, ``count`` (weight), ``cost`` and shortcut weights.

    A two-phase hash aggregate: each task sends at most k partial rows.
    """
    w = F.col("weight")
    sums = [s.alias(f"_s{i}") for i, s in enumerate(elementwise(F.sum, "features", width, "weight"))]
    not_nearest = F.when(F.col("distance") > F.col("nearest_distance"), w).otherwise(F.lit(0))
    agg = assigned.groupBy("cluster").agg(
        *sums, F.sum(w).alias("count"), F.sum(w * F.col("distance")).alias("cost"),
        F.sum(F.when(F.col("via_canopy"), w).otherwise(F.lit(0))).alias("via_canopy_lines"),
        F.sum(not_nearest).alias("not_nearest_lines"))
    return agg.select("cluster", F.array(*[F.col(f"_s{i}") for i in range(width)]).alias("sum"),
                      "count", "cost", "via_canopy_lines", "not_nearest_lines")


def pack(points: DataFrame, width: int, lookup: Column | None = None) -> DataFrame:
    """Persist points as blocks of ``features``, ``weight`` and ``lookup``, each the bytes of an array over many points."""
    def blocks(batches):
        for b in batches:
            arrays = (kernels.batch_matrix(b.column("features"), width), *(b.column(c).to_numpy() for c in ("weight", "lookup")))
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["features", "weight", "lookup"])

    return reliable(_pass_rows(points, lookup).mapInArrow(blocks, "features binary, weight binary, lookup binary"))


def _pass_rows(points: DataFrame, lookup: Column | None) -> DataFrame:
    return points.select("features", F.col("weight").cast("bigint").alias("weight"),
                         (F.lit(NO_CANOPY) if lookup is None else lookup).alias("lookup"))


def _blocks(batch: pa.RecordBatch, width: int):
    """Arrays ``features, weight, lookup`` of a batch of points or of each packed block in it."""
    if not pa.types.is_binary(batch.schema.field("features").type):
        yield kernels.batch_matrix(batch.column("features"), width), *(batch.column(c).to_numpy() for c in ("weight", "lookup"))
        return
    for x, weight, lookup in zip(*(batch.column(c) for c in ("features", "weight", "lookup"))):
        yield (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, width), np.frombuffer(weight.as_buffer(), np.int64),
               np.frombuffer(lookup.as_buffer(), np.int32))


def pass_totals(points: DataFrame, centers: list[list[float]], width: int, lookup: Column | None = None) -> DataFrame:
    """``cluster_totals`` of ``assign_points`` for a training pass, and the ``least_distance`` to any centre.

    Each task assigns its Arrow batches with whole-array arithmetic and keeps one running total per cluster, so neither
    the time nor the rows that leave a task grow with the interpreted steps of an array function per row and centre.
    """
    return _totals(_pass_rows(points, lookup), centers, width).drop("squared_cost")


def _totals(rows: DataFrame, centers: list[list[float]], width: int, use_lookup: bool = True) -> DataFrame:
    """``pass_totals`` of points or packed blocks, with the ``squared_cost`` of each cluster.

    A ``lookup`` beyond the last centre counts as none, so blocks looked up for many starting centres serve the first few, too.
    """
    constants, k = np.asarray(centers, np.float64).reshape(len(centers), width), len(centers)

    def totals(batches):
        sums, cost, squared, least = np.zeros((k, width)), np.zeros(k), np.zeros(k), np.full(k, np.inf)
        lines = np.zeros((3, k), np.int64)
        for x, weight, via in (block for b in batches for block in _blocks(b, width)):
            via = np.where(via < k, via, NO_CANOPY) if use_lookup else np.full(len(via), NO_CANOPY)
            for lo, hi in kernels.row_chunks(len(x), k):
                d, w = kernels.distances(x[lo:hi], constants), weight[lo:hi]
                near = d.min(axis=1)
                cluster = np.where(via[lo:hi] >= 0, via[lo:hi], d.argmin(axis=1))
                own = d[np.arange(len(d)), cluster]
                for j in range(width):
                    sums[:, j] += np.bincount(cluster, x[lo:hi, j] * w, k)
                cost += np.bincount(cluster, own * w, k)
                squared += np.bincount(cluster, own * own * w, k)
                np.minimum.at(least, cluster, near)
                for total, counted in zip(lines, (own >= 0, via[lo:hi] >= 0, own > near)):
                    np.add.at(total, cluster[counted], w[counted])
        used = np.flatnonzero(lines[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.float64())), *(pa.array(t[used]) for t in lines),
             pa.array(cost[used]), pa.array(squared[used]), pa.array(least[used])],
            ["cluster", "sum", "count", "via_canopy_lines", "not_nearest_lines", "cost", "squared_cost", "least_distance"])

    parts = rows.mapInArrow(
        totals, "cluster int, sum array<double>, count bigint, via_canopy_lines bigint, not_nearest_lines bigint, "
                "cost double, squared_cost double, least_distance double")
    return parts.groupBy("cluster").agg(
        F.array(*elementwise(F.sum, "sum", width)).alias("sum"),
        *[F.sum(c).alias(c) for c in ("count", "via_canopy_lines", "not_nearest_lines", "cost", "squared_cost")],
        F.min("least_distance").alias("least_distance"))


@dataclass
class PassResult:
    old: list[list[float]]
    new: list[list[float]]
    counts: list[int]
    moved: list[float]
    cost: float
    via_canopy_lines: int
    not_nearest_lines: int

    @property
    def movement(self) -> float:
        return float(sum(self.moved))


def lloyd_pass(points: DataFrame, centers: list[list[float]], width: int, use_canopies: bool = False,
               from_points: bool = False, blocks: DataFrame | None = None) -> PassResult:
    """One assignment-and-update pass; an empty cluster keeps its centre.

    With ``use_canopies`` the points carry their ``canopies``. They matter only while a centre equals a point. Unless the centres are known to be drawn
    ``from_points``, the pass first runs without canopies, as one scan that also reports the smallest
    distance; the lookup follows only when that distance is zero. ``blocks`` are the same points packed; they are read instead
    where no new lookup is needed, and for centres ``from_points`` they hold it.
    """
    def totals_of(lookup: Column | None, packed: DataFrame | None = None) -> dict:
        found = pass_totals(points, centers, width, lookup) if packed is None else _totals(packed, centers, width, from_points)
        return {r["cluster"]: r for r in found.collect()}

    totals = None if use_canopies and from_points and blocks is None else totals_of(None, blocks)
    if use_canopies and not (from_points and blocks is not None) and (totals is None or any(r["least_distance"] == 0 for r in totals.values())):
        totals = totals_of(canopy_lookup(points, centers))
    new, counts, moved = [], [], []
    cost = via = nn = 0
    for j, old in enumerate(centers):
        r = totals.get(j)
        if r is None or r["count"] == 0:
            new.append(list(old)); counts.append(0); moved.append(0.0)
            continue
        c = [s / r["count"] for s in r["sum"]]
        new.append(c)
        counts.append(int(r["count"]))
        moved.append(math.sqrt(sum((a - b) * (a - b) for a, b in zip(old, c))))
        cost += r["cost"]; via += r["via_canopy_lines"]; nn += r["not_nearest_lines"]
    return PassResult(centers, new, counts, moved, float(cost), int(via), int(nn))


@dataclass
class Model:
    """Result of training: final centres, sizes of the last pass, and per-pass history."""

    centers: list[list[float]]
    sizes: list[int]
    iterations: int
    history: list[dict] = field(default_factory=list)
    seeds: list[int] = field(default_factory=list)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add to rows with ``features`` the nearest centre's ``cluster`` and ``distance``; ties to the lowest."""
        near = nearest("features", self.centers, unroll=False)
        return (rows.withColumn("_near", near).withColumn("cluster", F.col("_near.cluster").cast("int"))
                .withColumn("distance", F.col("_near.distance")).drop("_near"))

    def cost(self, rows: DataFrame) -> DataFrame:
        """``cluster, lines, cost`` of every cluster: its rows and the sum of their squared distances."""
        found = self.predict(rows).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))
        every = rows.sparkSession.range(len(self.centers)).select(F.col("id").cast("int").alias("cluster"))
        return every.join(F.broadcast(found), "cluster", "left").fillna({"lines": 0, "cost": 0.0})

    def centers_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(j, c, self.sizes[j], self.iterations) for j, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, iterations int")

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(h["pass"], h["movement"], h["cost"], h["via_canopy_lines"], h["not_nearest_lines"],
              h["empty_clusters"]) for h in self.history],
            "pass int, movement double, cost double, via_canopy_lines bigint, not_nearest_lines bigint, "
            "empty_clusters int")


def check_training(k, t1, t2, use_canopies: bool = True) -> None:
    if use_canopies:
        check_radii(t1, t2)
    if k is None or k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def fit(points: DataFrame, canopies: Canopies | None, start: list[list[float]], width: int,
        max_iterations: int = 10, epsilon: float = 1e-4, state_dir: str | None = None,
        stop_after: int | None = None, blocks: DataFrame | None = None) -> Model:
    """Lloyd passes from ``start`` until summed movement < ``epsilon`` or the cap.

    With ``state_dir`` the centres, pass number, movement and history are saved after
    every pass and an existing state is resumed from its last pass. ``stop_after``
    ends this call after that many passes in total, as an interruption would. Trainings on the same points can share
    ``blocks``, packed with the lookup of starting centres that begin with ``start``.
    """
    if canopies is not None:
        points = canopies.points
    centers = [list(c) for c in start]
    sizes = [0] * len(centers)
    movement = math.inf
    done = 0
    history: list[dict] = []
    if state_dir is not None:
        saved = load_state(points.sparkSession, state_dir)
        if saved is not None:
            centers, sizes, movement, done, history = (saved["centers"], saved["sizes"], saved["movement"],
                                                       saved["pass"], saved["history"])
    while done < max_iterations and movement >= epsilon:
        if stop_after is not None and done >= stop_after:
            break
        if blocks is None:
            blocks = pack(points, width, canopy_lookup(points, centers) if canopies is not None and done == 0 else None)
        res = lloyd_pass(points, centers, width, canopies is not None, from_points=done == 0, blocks=blocks)
        done += 1
        centers, sizes, movement = res.new, res.counts, res.movement
        history.append({"pass": done, "movement": movement, "cost": res.cost,
                        "via_canopy_lines": res.via_canopy_lines, "not_nearest_lines": res.not_nearest_lines,
                        "empty_clusters": sum(1 for c in res.counts if c == 0)})
        if state_dir is not None:
            save_state(points.sparkSession, state_dir, {"centers": centers, "sizes": sizes, "movement": movement, "pass": done,
                                   "history": history})
    return Model(centers=centers, sizes=sizes, iterations=done, history=history)


def save_state(spark: SparkSession, state_dir: str, state: dict) -> None:
    """Add one pass's state to the table ``passes`` under ``state_dir``.

    Written through Spark, so the folder can be any shared file system; a pass's
    row is complete before the next pass starts.
    """
    body = dict(state)
    body["movement"] = None if math.isinf(body["movement"]) else body["movement"]
    frame = spark.createDataFrame([(int(state["pass"]), json.dumps(body))], "pass_no int, body string")
    frame.coalesce(1).write.mode("append").parquet(f"{state_dir.rstrip('/')}/passes")


def load_state(spark: SparkSession, state_dir: str) -> dict | None:
    """The state saved by the last completed pass, or None when nothing was saved."""
    rows = read_if_written(spark, f"{state_dir.rstrip('/')}/passes", "pass_no int, body string").orderBy(F.col("pass_no").desc()).limit(1).collect()
    if not rows:
        return None
    state = json.loads(rows[0]["body"])
    state["movement"] = math.inf if state["movement"] is None else state["movement"]
    return state


def write_model(model: Model, spark: SparkSession, folder: str) -> str:
    """Write the model's tables ``model`` (final centres) and ``history`` (its passes) under ``folder``."""
    model.centers_frame(spark).coalesce(1).write.parquet(f"{folder}/model")
    model.history_frame(spark).coalesce(1).write.parquet(f"{folder}/history")
    return folder


def cluster_costs(blocks: DataFrame, centers: list[list[float]], width: int) -> dict[int, float]:
    """Weighted squared distances of packed points to their nearest centre, summed by each cluster that has any."""
    return {r["cluster"]: r["squared_cost"] for r in _totals(blocks, centers, width, use_lookup=False).collect()}


def squared_cost(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """One row: weighted sum of squared distances to the nearest centre, and the weight."""
    near = nearest("features", centers)
    return points.select((F.col("weight") * near["distance"] * near["distance"]).alias("c"), "weight").agg(
        F.sum("c").alias("cost"), F.sum("weight").alias("lines"))
