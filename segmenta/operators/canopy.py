"""Canopy clustering over a table of distinct points.

Rules (a walk over the points in ascending ``priority``):

* a point becomes a **centre** exactly when no earlier centre lies at distance
  strictly below ``t2``;
* a non-centre is **retired** by the earliest centre at distance below ``t2`` and is
  a **member** of every canopy whose centre lies within ``t1`` (inclusive) and comes
  no later than its retiring centre;
* a centre is a member of its own canopy only.

The walk looks sequential but is computed exactly in a few *prefix rounds*. A round takes the undecided points that
come first, resolves the rule among them, and drops every later point within ``t2`` of a new centre. Prefixes grow
eightfold from round to round. While they are small, the driver resolves them and tasks filter the rest. A larger prefix is
resolved by Spark: pairs of neighbours are found by a distance join, and every point that comes first among
its undecided neighbours becomes a centre at once. Earlier centres have thinned such a prefix out, so its points have few
neighbours left and a few steps settle it.

Memberships are one pass over the points while there are few centres, which every task can hold. Otherwise they are a
distance join of points with centres, and no table of centres reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.functions import kernels
from segmenta.operators.ranges import in_range
from segmenta.session import default_partitions, reliable, scratch_path

GROUP = "grp"
# Undecided points that the driver resolves in one round; larger prefixes stay distributed.
FIRST_PREFIX, DRIVER_PREFIX, GROWTH = 1024, 8192, 8
# Up to this many centres are handed to every task, so that points need not be shuffled to meet them.
FEW_CENTRES = 2048


def priority(seed: int, point_id: str = "point_id") -> Column:
    """Seeded order key: lowercase hex MD5 of ``'<seed>:<point_id>'``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(point_id).cast("string")))


def check_radii(t1: float | None, t2: float | None, need_t1: bool = True) -> None:
    if t2 is None or not np.isfinite(t2) or t2 < 0:
        raise ValueError(f"t2 must be a finite number >= 0, got {t2}")
    if need_t1 and (t1 is None or not np.isfinite(t1) or not t1 > t2):
        raise ValueError(f"t1 must be greater than t2, got t1={t1}, t2={t2}")


def _center_schema() -> str:
    return f"{GROUP} int, canopy_id bigint, priority string, rank int, center array<double>"


def _ranked(points: DataFrame) -> DataFrame:
    """Number ``points`` by priority within each group.

    A range-partitioned sort, a per-partition count (one small row per partition and
    group) and a second pass that numbers rows from their partition's offset.
    """
    spark = points.sparkSession
    n = default_partitions(spark)
    ordered = reliable(points.repartitionByRange(n, GROUP, "priority")
                       .sortWithinPartitions(GROUP, "priority")
                       .withColumn("_pid", F.spark_partition_id()))
    counts = ordered.groupBy("_pid", GROUP).count().collect()
    per_group: dict[int, list[tuple[int, int]]] = {}
    for r in counts:
        per_group.setdefault(r[GROUP], []).append((r["_pid"], r["count"]))
    offsets = {}
    for g, parts in per_group.items():
        acc = 0
        for pid, c in sorted(parts):
            offsets[(pid, g)] = acc
            acc += c

    def number(batches):
        seen: dict[int, int] = {}
        for b in batches:
            pdf = b.to_pandas()
            if pdf.empty:
                continue
            ranks = np.empty(len(pdf), dtype=np.int32)
            for g, idx in pdf.groupby(GROUP, sort=False).indices.items():
                pid = int(pdf["_pid"].iat[idx[0]])
                start = offsets[(pid, int(g))] + seen.get(int(g), 0)
                ranks[idx] = start + 1 + np.arange(len(idx))
                seen[int(g)] = seen.get(int(g), 0) + len(idx)
            out = pd.DataFrame({GROUP: pdf[GROUP].astype("int32"), "canopy_id": pdf["point_id"],
                                "priority": pdf["priority"], "rank": ranks, "center": pdf["features"]})
            yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    return ordered.mapInArrow(number, _center_schema())


def _order(priority: str = "priority") -> Column:
    """The first 48 bits of a hexadecimal priority as a number, for quantiles."""
    return F.conv(F.substring(priority, 1, 12), 16, 10).cast("bigint")


def canopy_centers(points: DataFrame, t2: float, width: int) -> DataFrame:
    """Canopy centres of ``points`` (``grp, point_id, priority, features``).

    Returns ``grp, canopy_id, priority, rank, center`` with ``rank`` the 1-based
    position among the group's centres in priority order.
    """
    check_radii(None, t2, need_t1=False)
    spark = points.sparkSession
    remaining = reliable(points.select(F.col(GROUP).cast("int").alias(GROUP), "point_id", "priority", "features"))
    if t2 == 0:
        return reliable(_ranked(remaining))
    small, large = [remaining.limit(0).toPandas()], []
    size, done = FIRST_PREFIX, 0
    while n := remaining.count():
        last = _prefix_end(remaining, n, size, done)
        prefix, later = (remaining, None) if last is None else (remaining.where(_order() <= last), remaining.where(_order() > last))
        if size <= DRIVER_PREFIX:
            new = _resolve_small(prefix.toPandas(), t2, width)
            small += new.values()
        else:
            large.append(_resolve_large(prefix, t2, width))
        if later is None:
            break
        if size <= DRIVER_PREFIX:
            centres = {g: np.asarray(c["features"].tolist(), np.float64).reshape(len(c), width) for g, c in new.items()}
            remaining = reliable(later.mapInArrow(_survivors(centres, t2, width), remaining.schema))
        else:
            covered, _ = in_range(later, large[-1], GROUP, t2, _covered(t2, width), f"{GROUP} int, point_id bigint")
            remaining = reliable(later.join(covered, [GROUP, "point_id"], "left_anti").select(remaining.columns))
        size, done = size * GROWTH, last
    first = pd.concat(small).sort_values("priority")
    if large:
        found = spark.createDataFrame(first, remaining.schema)
        for frame in large:
            found = found.unionByName(frame)
        return reliable(_ranked(found))
    first["rank"] = (first.groupby(GROUP).cumcount() + 1).astype("int32")
    return spark.createDataFrame(first[[GROUP, "point_id", "priority", "rank", "features"]], _center_schema())


def _prefix_end(remaining: DataFrame, n: int, size: int, done: int) -> int | None:
    """Where to end a prefix of up to ``2 * size`` points, or None to take all that remain.

    Priorities are digests, so they are first taken to be spread evenly beyond ``done``; the count corrects that.
    """
    if n <= 2 * size:
        return None
    share, found = size / n, 0
    while not 0 < found <= 2 * size:
        last = done + math.ceil(((1 << 48) - done) * min(1.0, share))
        found = remaining.where(_order() <= last).count()
        share *= size / found if found else GROWTH
    return last


def _resolve_small(prefix: pd.DataFrame, t2: float, width: int) -> dict[int, pd.DataFrame]:
    """The centres among a bounded prefix of each group, by the sequential walk."""
    found = {}
    for g, part in prefix.groupby(GROUP, sort=False):
        part = part.sort_values("priority", kind="stable")
        x = np.asarray(part["features"].tolist(), dtype=np.float64).reshape(len(part), width)
        found[int(g)] = part.iloc[kernels.greedy_centres(x, t2)]
    return found


def _resolve_large(prefix: DataFrame, t2: float, width: int) -> DataFrame:
    """The centres among a prefix of any size.

    ``edges`` holds the undecided pairs of neighbours, earlier point first. A point that is later in none of
    them is a centre and decides all its neighbours, which takes their own edges away too.
    """
    schema = f"{GROUP} int, early bigint, late bigint"
    pairs, _ = in_range(prefix, prefix, GROUP, t2, _neighbours(t2, width), schema)
    edges, decided = reliable(pairs), []
    while not edges.isEmpty():
        first = edges.join(edges.select(GROUP, F.col("late").alias("early")).distinct(), [GROUP, "early"], "left_anti")
        covered = reliable(first.select(GROUP, F.col("late").alias("point_id")).distinct())
        decided.append(covered)
        for end in ("early", "late"):
            edges = edges.join(covered.withColumnRenamed("point_id", end), [GROUP, end], "left_anti")
        edges = reliable(edges.select(GROUP, "early", "late"))
    for covered in decided:
        prefix = prefix.join(covered, [GROUP, "point_id"], "left_anti")
    return reliable(prefix.select(GROUP, "point_id", "priority", "features"))


def _close_pairs(left: pa.Table, right: pa.Table, width: int, near: Callable[[np.ndarray], np.ndarray]):
    """Row numbers ``left, right`` of all pairs whose distance passes ``near``, chunk by chunk."""
    x, c = (kernels.batch_matrix(t.column("features"), width) for t in (left, right))
    for lo, hi in kernels.row_chunks(len(x), len(c)):
        rows, found = np.nonzero(near(kernels.distances(x[lo:hi], c)))
        yield rows + lo, found


def _neighbours(t2: float, width: int):
    """Pairs of points closer than ``t2``, the one with the smaller priority first."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        early, late = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(left) and len(right):
            ids = [t.column("point_id").to_numpy() for t in (left, right)]
            order = [np.asarray(t.column("priority").to_pylist()) for t in (left, right)]
            for a, b in _close_pairs(left, right, width, lambda d: d < t2):
                before = order[0][a] < order[1][b]
                early.append(ids[0][a[before]])
                late.append(ids[1][b[before]])
        early, late = np.concatenate(early), np.concatenate(late)
        return pa.table({GROUP: pa.array(np.full(len(early), _group_of(left)), pa.int32()), "early": early, "late": late})

    return compare


def _covered(t2: float, width: int):
    """Left points closer than ``t2`` to any right one."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [a for a, _ in _close_pairs(left, right, width, lambda d: d < t2)] if len(left) and len(right) else []
        return left.select([GROUP, "point_id"]).take(pa.array(np.unique(np.concatenate([np.zeros(0, np.int64), *found]))))

    return compare


def _group_of(rows: pa.Table) -> int:
    return rows.column(GROUP)[0].as_py() if len(rows) else 0


def _survivors(centres: dict[int, np.ndarray], t2: float, width: int):
    """Kernel: keep points that no new centre of their group covers."""

    def keep(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            grp = b.column(GROUP).to_numpy(zero_copy_only=False)
            x = kernels.batch_matrix(b.column("features"), width)
            mask = np.ones(b.num_rows, dtype=bool)
            for g in np.unique(grp):
                c = centres.get(int(g))
                idx = np.nonzero(grp == g)[0]
                if c is not None:
                    for lo, hi in kernels.row_chunks(len(idx), len(c)):
                        mask[idx[lo:hi]] = ~(kernels.distances(x[idx[lo:hi]], c) < t2).any(axis=1)
            if mask.any():
                yield b.filter(pa.array(mask))

    return keep


_MEMBER_SCHEMA = f"{GROUP} int, canopy_id bigint, point_id bigint, distance double, priority string, retires boolean"


def _near_centres(x: np.ndarray, point: np.ndarray, centres: np.ndarray, canopy: np.ndarray, t1: float, t2: float):
    """Memberships of points in the canopies of ``centres``, which are in priority order, chunk by chunk.

    Yields the first row of a chunk, and for its rows and all centres the distances, which retire and which are members.
    """
    for lo, hi in kernels.row_chunks(len(x), len(canopy)) if len(canopy) else ():
        d = kernels.distances(x[lo:hi], centres)
        near = d < t2
        first = np.where(near.any(axis=1), near.argmax(axis=1), len(canopy) - 1)
        member = (d <= t1) & (np.arange(len(canopy)) <= first[:, None])
        # A centre belongs to its own canopy only.
        at = np.flatnonzero(np.isin(point[lo:hi], canopy))
        member[at] = point[lo:hi][at][:, None] == canopy
        yield lo, d, near, member


def _member_kernel(t1: float, t2: float, width: int):
    """Memberships of the left points in the canopies of the right centres, as far as these centres tell."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("priority")
        point, canopy = left.column("point_id").to_numpy(), right.column("point_id").to_numpy()
        x, c = (kernels.batch_matrix(t.column("features"), width) for t in (left, right))
        rows, cols, apart, retires = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, bool)]
        for lo, d, near, member in _near_centres(x, point, c, canopy, t1, t2):
            r, k = np.nonzero(member)
            rows.append(r + lo)
            cols.append(k)
            apart.append(d[r, k])
            retires.append(near[r, k])
        rows, cols = np.concatenate(rows), np.concatenate(cols)
        return pa.table({GROUP: pa.array(np.full(len(rows), _group_of(left)), pa.int32()), "canopy_id": canopy[cols],
                         "point_id": point[rows], "distance": np.concatenate(apart),
                         "priority": right.column("priority").take(pa.array(cols)).cast(pa.string()),
                         "retires": np.concatenate(retires)})

    return compare


def _few_centres(centres: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]] | None:
    """Ids and vectors of each group's centres in priority order, or None when there are more than ``FEW_CENTRES``."""
    rows = centres.select(GROUP, "rank", "canopy_id", "center").limit(FEW_CENTRES + 1).collect()
    if len(rows) > FEW_CENTRES:
        return None
    groups: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        groups.setdefault(r[GROUP], []).append(r)
    return {g: (np.array([r["canopy_id"] for r in own], np.int64), np.array([r["center"] for r in own], np.float64))
            for g, own in groups.items()}


def _group_members(batch: pa.RecordBatch, few: dict, t1: float, t2: float, width: int):
    """For each group and chunk of a batch: its row numbers, and as ``_near_centres`` the distances and members."""
    group, point = (batch.column(c).to_numpy() for c in (GROUP, "point_id"))
    x = kernels.batch_matrix(batch.column("features"), width)
    for g in np.unique(group):
        rows, (canopy, centres) = np.flatnonzero(group == g), few[int(g)]
        for lo, d, _, member in _near_centres(x[rows], point[rows], centres, canopy, t1, t2):
            yield int(g), rows[lo:lo + len(d)], d, member


def _members_of_few(few: dict, t1: float, t2: float, width: int):
    """Kernel: one row per membership of a point."""
    def find(batches):
        for b in batches:
            point = b.column("point_id").to_numpy()
            for g, rows, d, member in _group_members(b, few, t1, t2, width):
                r, k = np.nonzero(member)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(r), g), pa.int32()), pa.array(few[g][0][k]),
                                                  pa.array(point[rows[r]]), pa.array(d[r, k])],
                                                 [GROUP, "canopy_id", "point_id", "distance"])

    return find


def _merged_canopies(few: dict, absorbed: dict[int, set[int]], t1: float, t2: float, width: int):
    """Kernel: add to each point the list of global canopies that absorbed any of its local ones."""
    names = np.array(sorted(set().union(*absorbed.values())), np.int64)
    into = {g: np.array([np.isin(names, list(absorbed[int(c)])) for c in canopy], np.float32) for g, (canopy, _) in few.items()}

    def find(batches):
        for b in batches:
            rows, canopies = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for g, own, _, member in _group_members(b, few, t1, t2, width):
                r, k = np.nonzero(member.astype(np.float32) @ into[g])
                rows.append(own[r])
                canopies.append(names[k])
            rows, canopies = np.concatenate(rows), np.concatenate(canopies)
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=b.num_rows))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(canopies[np.argsort(rows, kind="stable")]))
            kept = [i for i, name in enumerate(b.schema.names) if name != GROUP]
            yield pa.RecordBatch.from_arrays([*[b.column(i) for i in kept], lists], [*[b.schema.names[i] for i in kept], "canopies"])

    return find


def canopy_members(points: DataFrame, centres: DataFrame, t1: float, t2: float, width: int) -> DataFrame:
    """Memberships ``grp, canopy_id, point_id, distance`` of every point.

    Few centres go to the points; many meet them in a distance join.
    """
    check_radii(t1, t2)
    pts = points.select(F.col(GROUP).cast("int").alias(GROUP), "point_id", "features")
    columns = [GROUP, "canopy_id", "point_id", "distance"]
    if t2 == 0:
        return pts.select(GROUP, F.col("point_id").alias("canopy_id"), "point_id", F.lit(0.0).alias("distance"))
    few = _few_centres(centres)
    if few is not None:
        return pts.mapInArrow(_members_of_few(few, t1, t2, width), f"{GROUP} int, canopy_id bigint, point_id bigint, distance double")
    right = centres.select(GROUP, F.col("canopy_id").alias("point_id"), "priority", F.col("center").alias("features"))
    found, whole = in_range(pts, right, GROUP, t1, _member_kernel(t1, t2, width), _MEMBER_SCHEMA)
    if whole:
        return found.select(columns)
    # Where a point met its centres in several blocks, the earliest retiring one of all ends its memberships.
    own = Window.partitionBy(GROUP, "point_id")
    return (found.withColumn("last", F.min(F.when(F.col("retires"), F.col("priority"))).over(own))
            .withColumn("is_centre", F.max(F.col("canopy_id") == F.col("point_id")).over(own))
            .where(F.when(F.col("is_centre"), F.col("canopy_id") == F.col("point_id")).otherwise(F.col("priority") <= F.col("last")))
            .select(columns))


@dataclass
class Canopies:
    """Global canopies as written tables: ``centers`` (canopy_id, priority, center_rank, center), and the
    ``points`` they were built from, each with the list of its ``canopies``."""

    centers: DataFrame
    points: DataFrame

    @property
    def members(self) -> DataFrame:
        """One row ``canopy_id, point_id`` per membership."""
        return self.points.select(F.explode("canopies").alias("canopy_id"), "point_id")


def open_canopies(spark: SparkSession, folder: str) -> Canopies:
    """Canopies that ``merge_canopies`` wrote to ``folder``, in this or another application."""
    return Canopies(*(spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in ("centers", "points")))


def one_pass(points: DataFrame, t1: float, t2: float, width: int, group: Column | None = None):
    """Centres and memberships of one canopy pass, per group (default one group)."""
    pts = points.withColumn(GROUP, (group if group is not None else F.lit(0)).cast("int"))
    centres = canopy_centers(pts, t2, width)
    members = canopy_members(pts, centres, t1, t2, width)
    return centres, members


def _sharded(points: DataFrame, n_shards: int, shard_by: str) -> DataFrame:
    if n_shards is None or n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    return points.withColumn(GROUP, F.pmod(F.col(shard_by), F.lit(int(n_shards))).cast("int"))


def local_canopies(points: DataFrame, t1: float, t2: float, width: int, n_shards: int, shard_by: str = "point_id"):
    """First level: a canopy pass inside each shard ``pmod(shard_by, n_shards)``."""
    check_radii(t1, t2)
    pts = _sharded(points, n_shards, shard_by)
    centres = reliable(canopy_centers(pts, t2, width))
    return centres, canopy_members(pts, centres, t1, t2, width)


def merge_canopies(points: DataFrame, t1: float, t2: float, width: int, n_shards: int,
                   shard_by: str = "point_id", folder: str | None = None) -> Canopies:
    """Both levels: local canopies per shard, then a second pass over the local centres.

    A global canopy's members are the union of the members of every local canopy whose centre it absorbed in the
    second pass. Both tables are written to ``folder``. Points keep their columns and carry their canopies with them,
    so later jobs that need both read one table and join nothing.
    """
    spark = points.sparkSession
    local_c, local_m = local_canopies(points, t1, t2, width, n_shards, shard_by)
    second_in = local_c.select(F.col("canopy_id").alias("point_id"), "priority", F.col("center").alias("features"))
    g_centres, g_members = one_pass(second_in, t1, t2, width)
    absorbed = g_members.select(F.col("canopy_id").alias("global_id"), F.col("point_id").alias("local_id"))
    out = (folder or scratch_path(spark, "canopies")).rstrip("/")
    few = _few_centres(local_c)
    if few:
        into: dict[int, set[int]] = {}
        for r in absorbed.collect():
            into.setdefault(r["local_id"], set()).add(r["global_id"])
        schema = T.StructType([*points.schema.fields, T.StructField("canopies", T.ArrayType(T.LongType()))])
        # The same memberships as in local_m, found beside the point instead of joined to it.
        merged = _sharded(points, n_shards, shard_by).mapInArrow(_merged_canopies(few, into, t1, t2, width), schema)
    else:
        canopies = (local_m.select(F.col("canopy_id").alias("local_id"), "point_id").join(absorbed, "local_id")
                    .groupBy("point_id").agg(F.collect_set("global_id").alias("canopies")))
        # As many files as tasks, since every training pass reads this table.
        merged = points.join(canopies, "point_id").repartition(default_partitions(spark), "point_id")
    merged.write.parquet(f"{out}/points")
    (g_centres.select("canopy_id", "priority", F.col("rank").alias("center_rank"), "center")
     .write.parquet(f"{out}/centers"))
    return open_canopies(spark, out)
