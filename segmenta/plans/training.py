"""Canopy and k-means jobs on one feed's training points.

Training points (distinct vectors with weights) and canopies are built once per
feed and parameter set and persisted in the checkpoint folder; every pass and every
report reuses them.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import euclidean, zero_normalised
from segmenta.operators import canopy as C
from segmenta.operators import kmeans as K
from segmenta.operators import points as P
from segmenta.session import read_if_written, read_table, reliable, scratch_path, written
from segmenta.sources import lines as L

# Default training parameters of the feed jobs.
DEFAULTS = {"dataset": "profile_core", "k": 6, "t1": 900.0, "t2": 400.0, "max_iterations": 10,
            "epsilon": 1e-4, "seed": 42, "n_shards": 8}


@dataclass
class Feed:
    """A feed's persisted training points (``point_id, features, weight``) and width."""

    dataset: str
    points: DataFrame
    width: int


_FEEDS: dict[tuple, Feed] = {}
_CANOPIES: dict[tuple, C.Canopies] = {}


_LINES: dict[tuple, DataFrame] = {}
# Builds of shared tables run one at a time, so concurrent trainings reuse them.
_BUILD = threading.RLock()


def _source(spark: SparkSession, tables_dir: str) -> tuple:
    """Cache key of the export lines as they are now; what was built from earlier files is let go."""
    state = read_table(spark, tables_dir, "vector_lines").agg(
        F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first()
    source = (spark.sparkContext.applicationId, tables_dir, *state)
    with _BUILD:
        for cache in (_LINES, _FEEDS, _CANOPIES):
            for key in [k for k in cache if k[:2] == source[:2] and k[:4] != source]:
                del cache[key]
    return source


# Trainings submitted at once by jobs that train several independent models.
PARALLEL_TRAININGS = 4


def in_parallel(tasks: list[Callable[[], object]], workers: int = PARALLEL_TRAININGS) -> list:
    """Run independent driver-side tasks (each a series of Spark jobs) from a few threads.

    Spark schedules the jobs of all threads at once, so short passes of different
    trainings fill the cluster together. Results keep the order of ``tasks``; an
    exception is returned in place of its task's result.
    """
    def guarded(task):
        try:
            return task()
        except Exception as err:  # handed back to the caller, which decides per task
            return err
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(guarded, tasks))


def training_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, once-delivered lines of every feed, parsed once and persisted.

    Columns ``line_id, dataset, features, file_name, exported_at``. Jobs that score or
    aggregate the training lines several times read this table instead of parsing
    the text again.
    """
    key = _source(spark, tables_dir)
    with _BUILD:
        if key not in _LINES:
            lines = read_table(spark, tables_dir, "vector_lines")
            _LINES[key] = reliable(L.training_lines(lines, ("file_name", "exported_at")))
    return _LINES[key]


def all_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persisted training points of every feed (``dataset, point_id, features, weight``)."""
    key = (*_source(spark, tables_dir), "*")
    with _BUILD:
        if key not in _FEEDS:
            lines = training_lines_table(spark, tables_dir).select("line_id", "dataset", "features")
            pts = P.persist_points(P.distinct_points(lines))
            _FEEDS[key] = Feed("*", pts, 0)
    return _FEEDS[key].points


def feed(spark: SparkSession, tables_dir: str, dataset: str) -> Feed:
    """One feed's training points, built once per session and folder.

    Jobs on several feeds call ``all_points`` first, so that the lines are read once for all.
    """
    key = (*_source(spark, tables_dir), dataset)
    with _BUILD:
        if key not in _FEEDS:
            if dataset not in L.FEATURE_WIDTHS:
                raise ValueError(f"unknown feed {dataset!r}")
            if (*key[:-1], "*") in _FEEDS:
                one = reliable(P.feed_points(all_points(spark, tables_dir), dataset))
            else:  # The other feeds' lines need no parsing.
                kept = L.kept_lines(read_table(spark, tables_dir, "vector_lines")).where(F.col("dataset") == dataset)
                one = P.persist_points(P.feed_points(P.distinct_points(L.valid_features(kept)), dataset))
            _FEEDS[key] = Feed(dataset, one, L.FEATURE_WIDTHS[dataset])
    return _FEEDS[key]


def points_with_priority(f: Feed, seed: int) -> DataFrame:
    return f.points.withColumn("priority", C.priority(seed))


def canopies(spark: SparkSession, tables_dir: str, dataset: str, t1: float, t2: float, seed: int,
             n_shards: int) -> C.Canopies:
    """The feed's two-level canopies, built once per parameter set."""
    C.check_radii(t1, t2)
    key = (*_source(spark, tables_dir), dataset, float(t1), float(t2), int(seed), int(n_shards))
    with _BUILD:
        if key not in _CANOPIES:
            f = feed(spark, tables_dir, dataset)
            _CANOPIES[key] = C.merge_canopies(points_with_priority(f, seed), t1, t2, f.width, n_shards)
    return _CANOPIES[key]


def _start(f: Feed, k: int, seed: int) -> list[list[float]]:
    return K.centers_list(K.sample_centers(f.points, k, seed))


def train(spark: SparkSession, tables_dir: str, dataset: str = "profile_core", k: int = 6, t1: float = 900.0,
          t2: float = 400.0, max_iterations: int = 10, epsilon: float = 1e-4, seed: int = 42, n_shards: int = 8,
          use_canopies: bool = True, state_dir: str | None = None, stop_after: int | None = None) -> K.Model:
    """Canopy-assisted k-means on a feed; parameters are checked before any data is read.

    With ``state_dir`` the run is saved there: its points and canopies once, its centres after every pass. The same call in
    any later application goes on from the last saved pass. It fails when the folder holds a run on other lines or
    with other parameters.
    """
    K.check_training(k, t1, t2, use_canopies)
    if dataset not in L.FEATURE_WIDTHS:
        raise ValueError(f"unknown feed {dataset!r}")
    if state_dir is not None:
        cans, start = saved_run(spark, tables_dir, dataset, k, t1, t2, seed, n_shards, use_canopies, state_dir.rstrip("/"))
        return K.fit(cans.points, cans if use_canopies else None, start, L.FEATURE_WIDTHS[dataset], max_iterations, epsilon,
                     state_dir=state_dir, stop_after=stop_after)
    f = feed(spark, tables_dir, dataset)
    start = _start(f, k, seed)
    cans = canopies(spark, tables_dir, dataset, t1, t2, seed, n_shards) if use_canopies else None
    return K.fit(f.points, cans, start, f.width, max_iterations, epsilon, stop_after=stop_after)


def saved_run(spark: SparkSession, tables_dir: str, dataset: str, k: int, t1: float, t2: float, seed: int, n_shards: int,
              use_canopies: bool, state_dir: str) -> tuple[C.Canopies, list[list[float]]]:
    """Points, canopies and starting centres of the run saved in ``state_dir``, saving them first if there are none.

    The table ``run`` is written last: it names the folder of the others and what they were made from. An attempt that
    was lost before that leaves a folder that nothing refers to.
    """
    lines = read_table(spark, tables_dir, "vector_lines").where(F.col("dataset") == dataset)
    content = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64("line_id", "file_name", "line_no", "line").cast("decimal(38,0)"))).first()
    source = json.dumps([dataset, k, t1, t2, seed, n_shards, use_canopies, *map(str, content)])
    saved = read_if_written(spark, f"{state_dir}/run", "source string, folder string, start array<array<double>>").first()
    if saved is None:
        f = feed(spark, tables_dir, dataset)
        folder, start = f"canopies-{uuid.uuid4().hex[:12]}", _start(f, k, seed)
        if use_canopies:
            C.merge_canopies(points_with_priority(f, seed), t1, t2, f.width, n_shards, folder=f"{state_dir}/{folder}")
        else:
            f.points.write.parquet(f"{state_dir}/{folder}/points")
            f.points.limit(0).write.parquet(f"{state_dir}/{folder}/centers")
        (spark.createDataFrame([(source, folder, start)], "source string, folder string, start array<array<double>>")
         .coalesce(1).write.parquet(f"{state_dir}/run"))
    elif saved["source"] != source:
        raise ValueError(f"{state_dir} holds a run on other lines or with other parameters")
    else:
        folder, start = saved["folder"], [list(c) for c in saved["start"]]
    return C.open_canopies(spark, f"{state_dir}/{folder}"), start


def train_points(points: DataFrame, k: int, t1: float, t2: float, max_iterations: int = 10, epsilon: float = 1e-4,
                 seed: int = 42, n_shards: int = 8) -> K.Model:
    """Canopy-assisted k-means on distinct points ``point_id, features, weight`` of one width."""
    K.check_training(k, t1, t2)
    width = P.feature_width(points)
    start = K.centers_list(K.sample_centers(points, k, seed))
    cans = C.merge_canopies(points.withColumn("priority", C.priority(seed)), t1, t2, width, n_shards)
    return K.fit(points, cans, start, width, max_iterations, epsilon)


def train_vectors(vectors: DataFrame, k: int, t1: float, t2: float, max_iterations: int = 10, epsilon: float = 1e-4,
                  seed: int = 42, n_shards: int = 8) -> K.Model:
    """Canopy-assisted k-means on any table of ``id, features``, whatever the vectors' one width.

    Equal vectors form one point, weighted by its rows and ordered by its smallest id. Ids can
    repeat, so ties are broken by the vector and each point has a key of its own for joins.
    """
    K.check_training(k, t1, t2)
    named = (vectors.select("id", zero_normalised("features").alias("features")).groupBy("features")
             .agg(F.min("id").alias("point_id"), F.count(F.lit(1)).alias("weight")))
    tie = F.row_number().over(Window.partitionBy("point_id").orderBy("features"))
    named = reliable(named.withColumn("priority", F.concat(C.priority(seed), F.format_string("-%010d", tie)))
                     .withColumn("point_key", F.monotonically_increasing_id()))
    points = P.persist_points(named.select(F.col("point_key").alias("point_id"), F.col("point_id").alias("id"),
                                           "features", "weight", "priority"))
    width = P.feature_width(points)
    start = K.centers_list(K.sample_centers(named, k, seed))
    cans = C.merge_canopies(points, t1, t2, width, n_shards, shard_by="id")
    return K.fit(points, cans, start, width, max_iterations, epsilon)


# ---- canopy jobs ---------------------------------------------------------------------------------------------

def canopy_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canopy centres over all of a feed's points in one pass (t2 = 400, seed 42)."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    pts = points_with_priority(f, DEFAULTS["seed"]).withColumn(C.GROUP, F.lit(0))
    return C.canopy_centers(pts, DEFAULTS["t2"], f.width).select("canopy_id", "priority", "rank", "center")


def canopy_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships of one canopy pass (t1 = 900, t2 = 400)."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    _, members = C.one_pass(points_with_priority(f, DEFAULTS["seed"]), DEFAULTS["t1"], DEFAULTS["t2"], f.width)
    return members.select("canopy_id", "point_id", "distance")


def local_canopies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-level canopies inside each of eight shards."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    centres, members = C.local_canopies(points_with_priority(f, DEFAULTS["seed"]), DEFAULTS["t1"], DEFAULTS["t2"],
                                        f.width, DEFAULTS["n_shards"])
    return members.select(F.col(C.GROUP).alias("shard"), "canopy_id", "point_id",
                          (F.col("canopy_id") == F.col("point_id")).alias("is_center"), "distance")


def _default_canopies(spark: SparkSession, tables_dir: str) -> C.Canopies:
    d = DEFAULTS
    return canopies(spark, tables_dir, d["dataset"], d["t1"], d["t2"], d["seed"], d["n_shards"])


def merge_canopies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global canopies: the written table of memberships with the centre's rank.

    The centres with their vectors are a table of their own, written when the canopies were built.
    """
    cans = _default_canopies(spark, tables_dir)
    return written(cans.members.join(cans.centers.select("canopy_id", "center_rank"), "canopy_id"), "canopy-members")


def canopy_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each global canopy in points and in lines."""
    cans = _default_canopies(spark, tables_dir)
    sizes = (cans.points.select(F.explode("canopies").alias("canopy_id"), "weight")
             .groupBy("canopy_id").agg(F.count(F.lit(1)).alias("members"), F.sum("weight").alias("member_weight")))
    return (cans.centers.join(sizes, "canopy_id")
            .select("canopy_id", "center_rank", "center", "members", "member_weight"))


def canopy_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many points (and lines) belong to one, two or more global canopies."""
    return (_default_canopies(spark, tables_dir).points.groupBy(F.size("canopies").alias("canopies"))
            .agg(F.count(F.lit(1)).alias("points"), F.sum("weight").alias("weight")))


def canopy_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and membership counts of one-shard canopy passes for t2 in 100..1600, t1 = 2*t2."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    pts = points_with_priority(f, DEFAULTS["seed"])
    n_points = f.points.count()
    rows = []
    for t2 in (100.0, 200.0, 400.0, 800.0, 1600.0):
        centres, members = C.one_pass(pts, 2 * t2, t2, f.width)
        n_c, n_m = centres.count(), members.count()
        rows.append((t2, 2 * t2, n_c, n_m, n_m / n_points if n_points else None))
    return spark.createDataFrame(rows, "t2 double, t1 double, centers bigint, memberships bigint, "
                                       "mean_canopies_per_point double")


def canopy_member_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest member distance of each global canopy, and members beyond t1."""
    cans = _default_canopies(spark, tables_dir)
    t1 = DEFAULTS["t1"]
    d = (cans.points.select(F.explode("canopies").alias("canopy_id"), "features")
         .join(cans.centers.select("canopy_id", "center"), "canopy_id")
         .select("canopy_id", euclidean("features", "center").alias("d")))
    return (d.groupBy("canopy_id").agg(F.max("d").alias("max_distance"),
                                       F.count(F.when(F.col("d") > t1, 1)).alias("beyond_t1"))
            .withColumn("within_bound", F.col("max_distance") <= 2 * t1))


# Quantiles of pairwise point distances, and the number of pairs drawn per feed. A
# uniform sample of m pairs puts every empirical quantile within rank error e of the
# true one with probability at least 1 - 2*exp(-2*m*e*e) (Dvoretzky-Kiefer-Wolfowitz):
# for m = 1,000,000 and e = 0.004 the failure chance is below 1e-13, leaving 0.001
# of the 0.005 budget for the percentile sketch (relative error 1e-5).
DISTANCE_QUANTILES = (0.001, 0.01, 0.05, 0.1, 0.25, 0.5)
DISTANCE_SAMPLE_PAIRS = 1_000_000


def approx_distance_quantiles(spark: SparkSession, tables_dir: str, pairs: int = DISTANCE_SAMPLE_PAIRS,
                              seed: int = 42) -> DataFrame:
    """Low quantiles of the pairwise distances of each feed's distinct points.

    The feed's n points get a dense index; ``pairs`` unordered pairs are drawn
    uniformly and their distances summarised by ``percentile_approx``, so the work is
    fixed however large n(n-1)/2 grows, and no pair table of the feed is ever built.
    ``pairs`` in the result is the exact number of unordered pairs.
    """
    parts = []
    all_points(spark, tables_dir)
    for dataset in L.FEATURE_WIDTHS:
        f = feed(spark, tables_dir, dataset)
        n = f.points.count()
        total = n * (n - 1) // 2
        if n < 2:
            rows = [(dataset, float(q), None, total) for q in DISTANCE_QUANTILES]
            parts.append(spark.createDataFrame(rows, "dataset string, q double, value double, pairs bigint"))
            continue
        d = P.sample_pair_distances(P.dense_index(f.points), n, pairs, seed)
        qs = d.agg(F.percentile_approx("distance", list(DISTANCE_QUANTILES), 100_000).alias("v"))
        parts.append(qs.select(F.lit(dataset).alias("dataset"),
                               F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in DISTANCE_QUANTILES]),
                                                      "v")).alias("z"))
                     .select("dataset", F.col("z.0").alias("q"), F.col("z.v").alias("value"),
                             F.lit(total).cast("bigint").alias("pairs")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- k-means jobs ---------------------------------------------------------------------------------------------

def sample_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six seeded starting centres of profile_core."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    return K.sample_centers(f.points, DEFAULTS["k"], DEFAULTS["seed"])


def _first_pass_inputs(spark: SparkSession, tables_dir: str):
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    return _default_canopies(spark, tables_dir).points, _start(f, DEFAULTS["k"], DEFAULTS["seed"])


def canopy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First centre sharing a canopy with each point, for the starting centres."""
    points, start = _first_pass_inputs(spark, tables_dir)
    return points.select("point_id", K.canopy_lookup(points, start).alias("lookup"))


def _first_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    points, start = _first_pass_inputs(spark, tables_dir)
    return K.assign_points(points, start, K.canopy_lookup(points, start))


def assign_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass assignment: canopy shortcut first, else nearest centre."""
    return _first_assignment(spark, tables_dir).select("point_id", "cluster", "distance", "via_canopy", "weight")


def cluster_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted sums, weights and costs per cluster of the first assignment."""
    f = feed(spark, tables_dir, DEFAULTS["dataset"])
    return K.cluster_totals(_first_assignment(spark, tables_dir), f.width).select("cluster", "sum", "count", "cost")


def lloyd_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means pass from the starting centres."""
    points, start = _first_pass_inputs(spark, tables_dir)
    res = K.lloyd_pass(points, start, len(start[0]), use_canopies=True)
    rows = [(j, res.old[j], res.new[j], res.counts[j], res.moved[j]) for j in range(len(start))]
    return spark.createDataFrame(rows, "cluster int, old_center array<double>, new_center array<double>, "
                                       "count bigint, moved double")


def assignment_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsquared cost of the first assignment, with line and shortcut weights."""
    a = _first_assignment(spark, tables_dir)
    return a.agg(F.sum(F.col("weight") * F.col("distance")).alias("cost"), F.sum("weight").alias("lines"),
                 F.sum(F.when(F.col("via_canopy"), F.col("weight")).otherwise(F.lit(0))).alias("via_canopy_lines"))


def train_canopy_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of final centres of canopy k-means on profile_core with the default parameters."""
    folder = K.write_model(train(spark, tables_dir, **DEFAULTS), spark, scratch_path(spark, "training"))
    return spark.read.parquet(f"{folder}/model")


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pass movement, cost and shortcut counts of the default training, written beside its model."""
    folder = K.write_model(train(spark, tables_dir, **DEFAULTS), spark, scratch_path(spark, "training"))
    return spark.read.parquet(f"{folder}/history")


def canopy_shortcut_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass points the canopy shortcut sends past a strictly nearer centre."""
    a = _first_assignment(spark, tables_dir)
    return (a.where(F.col("via_canopy") & (F.col("distance") > F.col("nearest_distance")))
            .select("point_id", "cluster", "distance", "nearest_cluster", "nearest_distance", "weight"))


def canopy_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far canopies and clusters agree: the share of each canopy's lines that fall into one cluster."""
    cans = _default_canopies(spark, tables_dir)
    labelled = train(spark, tables_dir, **DEFAULTS).predict(cans.points)
    per_cluster = (labelled.select(F.explode("canopies").alias("canopy_id"), "cluster", "weight").groupBy("canopy_id", "cluster")
                   .agg(F.sum("weight").alias("lines")))
    most = F.max(F.struct("lines", (-F.col("cluster")).alias("cluster")))
    return (per_cluster.groupBy("canopy_id")
            .agg(F.sum("lines").alias("member_lines"), F.count(F.lit(1)).cast("int").alias("clusters"), most.alias("main"))
            .join(cans.centers.select("canopy_id", "center_rank"), "canopy_id")
            .select("canopy_id", "center_rank", "member_lines", "clusters", (-F.col("main.cluster")).alias("main_cluster"),
                    (F.col("main.lines") / F.col("member_lines")).alias("share")))


def plain_kmeans_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same training without canopies: every point goes to its nearest centre."""
    return train(spark, tables_dir, **DEFAULTS, use_canopies=False).centers_frame(spark)


def resume_training(spark: SparkSession, tables_dir: str, stop_after: int = 2) -> DataFrame:
    """Train with per-pass state saved, stop after ``stop_after`` passes, then resume.

    The resumed run reloads the last saved pass and uses the same canopies, so it
    ends with the model of an uninterrupted run.
    """
    state_dir = scratch_path(spark, "training-state")
    train(spark, tables_dir, **DEFAULTS, state_dir=state_dir, stop_after=stop_after)
    return train(spark, tables_dir, **DEFAULTS, state_dir=state_dir).centers_frame(spark)


def elbow_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-distance cost of canopy k-means for k = 2..10, sharing points and canopies.

    The nine trainings are independent and run from a few driver threads at once; the
    points and canopies they share are built first.
    """
    d = dict(DEFAULTS)
    f = feed(spark, tables_dir, d["dataset"])
    cans = canopies(spark, tables_dir, d["dataset"], d["t1"], d["t2"], d["seed"], d["n_shards"])
    # Fewer starting centres are the first of more, so one lookup serves every k.
    start = _start(f, 10, d["seed"])
    blocks = K.pack(cans.points, f.width, K.canopy_lookup(cans.points, start))

    def one(k: int):
        model = K.fit(f.points, cans, start[:k], f.width, d["max_iterations"], d["epsilon"], blocks=blocks)
        costs = K.cluster_costs(blocks, model.centers, f.width)
        return (k, float(sum(costs.values())), model.iterations, k - len(costs))

    rows = in_parallel([lambda k=k: one(k) for k in range(2, 11)])
    for r in rows:
        if isinstance(r, Exception):
            raise r
    return spark.createDataFrame(rows, "k int, cost double, iterations int, empty_clusters int")
