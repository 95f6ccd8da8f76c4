"""Training points: one identity per distinct vector, weighted by its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import elementwise, euclidean, zero_normalised
from segmenta.session import default_partitions, reliable


def distinct_points(lines: DataFrame) -> DataFrame:
    """Group equal vectors of each feed into one point.

    ``lines`` has ``line_id, dataset, features``. Equality is numeric (``-0`` equals
    ``0``); ``point_id`` is the smallest line id carrying the vector and ``weight`` the
    number of lines. The aggregate is combined map-side, so a vector carried by a
    large share of all lines (the all-zero profile, say) costs one row per task in
    the shuffle.
    """
    return (lines.withColumn("features", zero_normalised("features"))
            .groupBy("dataset", "features")
            .agg(F.min("line_id").alias("point_id"), F.count(F.lit(1)).alias("weight"))
            .select("dataset", "point_id", "features", "weight"))


def persist_points(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition points by ``point_id`` and checkpoint them.

    Canopy and k-means passes scan the points many times; the checkpoint keeps them
    off the lineage and reliable, and the kept partitioning lets per-point joins
    (canopy lookups) run without reshuffling the points.
    """
    n = partitions or default_partitions(points.sparkSession)
    return reliable(points.repartition(n, "point_id"))


def feed_points(points: DataFrame, dataset: str) -> DataFrame:
    return points.where(F.col("dataset") == dataset).select("point_id", "features", "weight")


def feature_width(points: DataFrame) -> int:
    """The one width every vector has; raises on ragged or empty input."""
    row = points.agg(F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no points")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors of different widths ({row['lo']} to {row['hi']})")
    return int(row["lo"])


def top_repeated(points: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest points of each feed with their share of its lines.

    The rank filter lets Spark cut each task's rows to ``n`` per feed before the
    shuffle, so no feed is gathered whole into one task.
    """
    w = Window.partitionBy("dataset").orderBy(F.col("weight").desc(), F.col("point_id"))
    totals = points.groupBy("dataset").agg(F.sum("weight").alias("total"))
    top = points.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return (top.join(F.broadcast(totals), "dataset")
            .select("dataset", F.col("rank").cast("int"), "point_id", "features", "weight",
                    (F.col("weight") / F.col("total")).alias("share")))


def weighted_centroid(groups: GroupedData, width: int, weight: str | None = None, *more: Column) -> DataFrame:
    """Element-wise (weighted) mean ``centroid`` of each group's ``features``, with its ``rows`` and ``weight``.

    One hash aggregate with a sum per dimension, combined map-side. Groups can differ in width, up to ``width``:
    elements that a group's vectors lack are left off its mean.
    """
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sums = F.array(*elementwise(F.sum, "features", width, weight))
    return (groups.agg(sums.alias("centroid"), total.alias("weight"), F.count(F.lit(1)).alias("rows"), *more)
            .withColumn("centroid", F.transform(F.array_compact("centroid"), lambda s: s / F.col("weight"))))


def dense_index(points: DataFrame) -> DataFrame:
    """Add ``idx``, a dense 0..n-1 number per row, without moving the rows.

    Row numbers within each partition come from ``monotonically_increasing_id``; a
    small table of per-partition counts (one row per partition) gives each partition
    its offset. The result is checkpointed, so the numbering never changes on recompute.
    """
    mid = points.withColumn("_mid", F.monotonically_increasing_id())
    mid = mid.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_row", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    staged = reliable(mid)
    sizes = staged.groupBy("_part").agg((F.max("_row") + 1).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (staged.join(F.broadcast(offsets), "_part")
            .select(*points.columns, (F.col("_off") + F.col("_row")).alias("idx")))


def sample_pair_distances(points: DataFrame, n: int, pairs: int, seed: int) -> DataFrame:
    """Euclidean distances of ``pairs`` unordered point pairs drawn uniformly, with replacement.

    ``points`` carries a dense ``idx`` in 0..n-1 (``dense_index``). Pair ``(i, j)`` is
    drawn as i uniform and j uniform among the other n-1 points, which is uniform over
    unordered pairs. The draw table has a fixed size, so it is broadcast to cut the
    points down to those drawn before the two joins; no side grows with the data.
    """
    if n < 2:
        return points.sparkSession.createDataFrame([], "distance double")
    spark = points.sparkSession
    i = F.floor(F.rand(seed) * n).cast("bigint")
    # rand adds the partition number to its seed, so nearby seeds would repeat each other's draws.
    j0 = F.floor(F.rand(seed + (1 << 32)) * (n - 1)).cast("bigint")
    draws = spark.range(int(pairs)).select(i.alias("i"), j0.alias("j0"))
    draws = draws.select("i", F.when(F.col("j0") >= F.col("i"), F.col("j0") + 1).otherwise(F.col("j0")).alias("j"))
    draws = reliable(draws)
    wanted = draws.select(F.col("i").alias("idx")).union(draws.select(F.col("j").alias("idx"))).distinct()
    drawn = points.join(F.broadcast(wanted), "idx").select("idx", "features")
    left = drawn.select(F.col("idx").alias("i"), F.col("features").alias("a"))
    right = drawn.select(F.col("idx").alias("j"), F.col("features").alias("b"))
    return (draws.join(left, "i").join(right, "j")
            .select(euclidean("a", "b").alias("distance")))
