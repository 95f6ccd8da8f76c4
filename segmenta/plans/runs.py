"""Batch training entry points: requested runs and the whole-file export job.

Both validate parameters before any training data is read, train with the same
canopy-assisted k-means as the feed jobs, and write their outputs as tables under an
output folder (by default a new folder under the checkpoint root), so a reader sees
the written result rather than a recomputation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import canopy as C
from segmenta.operators import kmeans as K
from segmenta.operators import points as P
from segmenta.plans.training import all_points, in_parallel, train
from segmenta.session import default_partitions, read_table, reliable, scratch_path
from segmenta.sources import lines as L

# Status checks of a requested run, in the order they are applied.
RUN_CHECKS = ("unknown_feed", "bad_k", "bad_t2", "t1_not_above_t2", "bad_iterations", "bad_epsilon",
              "bad_shards", "bad_seed", "k_above_points")

# Parameters of the export job.
EXPORT_DEFAULTS = {"dataset": "profile_core", "k": 3, "t1": 1500.0, "t2": 700.0, "max_iterations": 4,
                   "epsilon": 1e-4, "seed": 42, "n_shards": 8}

_CENTERS_SCHEMA = "cluster int, center array<double>, size bigint, iterations int"


def _missing_or_nan(c: F.Column) -> F.Column:
    return c.isNull() | F.isnan(c)


def run_status(configs: DataFrame, feed_points: DataFrame) -> DataFrame:
    """``run_id, dataset, status, points`` for each requested run.

    ``feed_points`` holds ``dataset, points`` (distinct training points per feed); it has
    one row per feed, so the join is a broadcast of a three-row table. NaN is tested
    explicitly because Spark orders NaN above every number.
    """
    known = F.col("dataset").isin(*L.FEATURE_WIDTHS)
    k, t1, t2 = F.col("k"), F.col("t1"), F.col("t2")
    status = (F.when(~known, F.lit("unknown_feed"))
              .when(k.isNull() | (k < 1), F.lit("bad_k"))
              .when(_missing_or_nan(t2) | (t2 < 0), F.lit("bad_t2"))
              .when(_missing_or_nan(t1) | (t1 <= t2), F.lit("t1_not_above_t2"))
              .when(F.col("max_iterations").isNull(), F.lit("bad_iterations"))
              .when(_missing_or_nan(F.col("epsilon")) | (F.col("epsilon") < 0), F.lit("bad_epsilon"))
              .when(F.col("n_shards").isNull() | (F.col("n_shards") < 1), F.lit("bad_shards"))
              .when(F.col("seed").isNull(), F.lit("bad_seed"))
              .when(k > F.coalesce(F.col("points"), F.lit(0)), F.lit("k_above_points"))
              .otherwise(F.lit("ok")))
    return (configs.join(F.broadcast(feed_points), "dataset", "left")
            .select("run_id", "dataset", status.alias("status"),
                    F.when(known, F.coalesce(F.col("points"), F.lit(0))).cast("bigint").alias("points")))


def _feed_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = all_points(spark, tables_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("points"))
    return counts.where(F.col("dataset").isin(*L.FEATURE_WIDTHS))


def validate_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every requested run: ``ok`` or the first failing check."""
    return run_status(read_table(spark, tables_dir, "run_configs"), _feed_point_counts(spark, tables_dir))


def run_requested_trainings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every requested run, train each valid one and write centres and statuses.

    Writes ``<output_dir>/status`` (one row per run, ``trained`` or ``failed`` for runs
    that passed validation) and ``<output_dir>/centers`` (one row per run and cluster),
    and returns the written centres. Runs train from a few driver threads at once; each
    training is a series of distributed jobs over the shared persisted points and
    canopies, and a run that fails is recorded without stopping the others.
    """
    out = (output_dir or scratch_path(spark, "requested-trainings")).rstrip("/")
    status = reliable(validate_run_configs(spark, tables_dir))
    configs = read_table(spark, tables_dir, "run_configs")
    ok = (configs.join(status.where(F.col("status") == "ok").select("run_id"), "run_id")
          .orderBy("run_id").collect())
    outcome, centres = {}, []

    def one(r):
        return train(spark, tables_dir, dataset=r["dataset"], k=int(r["k"]), t1=float(r["t1"]), t2=float(r["t2"]),
                     max_iterations=int(r["max_iterations"]), epsilon=float(r["epsilon"]), seed=int(r["seed"]),
                     n_shards=int(r["n_shards"]))

    models = in_parallel([lambda r=r: one(r) for r in ok])
    for r, model in zip(ok, models):
        if isinstance(model, Exception):  # recorded per run; the other runs go on
            err = str(model)
            outcome[r["run_id"]] = ("failed", err.splitlines()[0][:500] if err else type(model).__name__)
            continue
        outcome[r["run_id"]] = ("trained", None)
        centres += [(int(r["run_id"]), j, c, int(model.sizes[j]), int(model.iterations))
                    for j, c in enumerate(model.centers)]
    results = spark.createDataFrame([(int(k), s, e) for k, (s, e) in outcome.items()],
                                    "run_id bigint, outcome string, error string")
    (status.join(results, "run_id", "left")
     .withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("not_run")))
     .coalesce(1).write.parquet(f"{out}/status"))
    (spark.createDataFrame(centres, "run_id bigint, " + _CENTERS_SCHEMA)
     .coalesce(1).write.parquet(f"{out}/centers"))
    return spark.read.parquet(f"{out}/centers")


def _check_export_params(dataset, k, t1, t2, max_iterations, epsilon, seed, n_shards) -> None:
    if dataset not in L.FEATURE_WIDTHS:
        raise ValueError(f"unknown feed {dataset!r}")
    K.check_training(k, t1, t2)
    if max_iterations is None:
        raise ValueError("max_iterations must be given")
    if epsilon is None or math.isnan(epsilon) or epsilon < 0:
        raise ValueError(f"epsilon must be a non-negative number, got {epsilon}")
    if seed is None:
        raise ValueError("seed must be given")
    if n_shards is None or n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")


def export_training(spark: SparkSession, lines_path: str, output_dir: str, dataset: str = "profile_core",
                    k: int = 3, t1: float = 1500.0, t2: float = 700.0, max_iterations: int = 4,
                    epsilon: float = 1e-4, seed: int = 42, n_shards: int = 8) -> DataFrame:
    """Train canopy k-means on one feed of an export-line table and write every stage.

    Writes under ``output_dir``: ``quarantine`` (rejected lines with reasons),
    ``points`` (distinct training points), ``canopy_centers``, ``canopy_members`` and
    ``centers`` (the final model). Parameters are checked before any data is read.
    The feed filter and the column list reach the Parquet scan.
    """
    _check_export_params(dataset, k, t1, t2, max_iterations, epsilon, seed, n_shards)
    out = output_dir.rstrip("/")
    lines = spark.read.schema(L.LINE_SCHEMA).parquet(lines_path).where(F.col("dataset") == dataset)
    L.quarantine(lines).write.parquet(f"{out}/quarantine")
    pts = P.distinct_points(L.training_lines(lines)).select("point_id", "features", "weight")
    pts.repartition(default_partitions(spark), "point_id").write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    width = L.FEATURE_WIDTHS[dataset]
    start = K.centers_list(K.sample_centers(points, k, seed))
    cans = C.merge_canopies(points.withColumn("priority", C.priority(seed)), t1, t2, width, n_shards)
    cans.centers.write.parquet(f"{out}/canopy_centers")
    cans.members.write.parquet(f"{out}/canopy_members")
    model = K.fit(points, cans, start, width, max_iterations, epsilon)
    model.centers_frame(spark).coalesce(1).write.parquet(f"{out}/centers")
    return spark.read.parquet(f"{out}/centers")


def cluster_tsv_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """The export job with its defaults (profile_core, k 3, t1 1500, t2 700, 4 passes)."""
    args = {**EXPORT_DEFAULTS, **params}
    _check_export_params(**args)
    out = output_dir or scratch_path(spark, "tsv-export")
    return export_training(spark, f"{tables_dir.rstrip('/')}/vector_lines.parquet", out, **args)
