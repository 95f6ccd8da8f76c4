"""Jobs that check and apply stored k-means models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import cosine, distance_to, euclidean, squared_distance
from segmenta.operators import kmeans as K
from segmenta.operators import models as M
from segmenta.plans.training import DEFAULTS, all_points, feed, in_parallel, train, training_lines_table
from segmenta.session import read_table, scratch_path
from segmenta.sources import lines as L

# Stored model that scores each feed by default.
FEED_MODELS = {"profile_core": "core_k6_2025_12", "profile_keyed": "keyed_k4_2025_12",
               "usage_wide": "wide_k5_2025_12"}


TRAINED = "core_k6_trained"


def _centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_centers")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vector_lines")


def nearest_center(spark: SparkSession, tables_dir: str, model_id: str = "core_k6_2025_12") -> DataFrame:
    """Nearest centre of a stored model for each training point of its feed."""
    m = M.load_model(_centers(spark, tables_dir), model_id)
    f = feed(spark, tables_dir, m.dataset)
    return M.score(f.points, m.centers, ["point_id"], m.clusters)


def predict_clusters(spark: SparkSession, tables_dir: str, model_id: str = "core_k6_2025_12") -> DataFrame:
    """Label every valid line of the model's feed, re-deliveries included."""
    m = M.load_model(_centers(spark, tables_dir), model_id)
    lines = _lines(spark, tables_dir).where(F.col("dataset") == m.dataset)
    return M.score(L.valid_features(lines), m.centers, ["line_id"], m.clusters)


def _usable_models(spark: SparkSession, tables_dir: str) -> list[M.StoredModel]:
    return [m for m in M.load_models(_centers(spark, tables_dir)).values() if m.width_ok]


def _scored_training_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Once-delivered valid lines scored by every usable model of their feed.

    One row per (model, line), from a single scan of the persisted training lines.
    """
    lines = training_lines_table(spark, tables_dir)
    return M.score_all(lines, _usable_models(spark, tables_dir), ["line_id", "dataset", "features"])


def model_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared nearest-centre distances of each model over its feed's lines; 0 for a feed without lines."""
    s = _scored_training_lines(spark, tables_dir)
    every = spark.createDataFrame([(m.model_id, m.dataset) for m in _usable_models(spark, tables_dir)],
                                  "model_id string, dataset string")
    found = s.groupBy("model_id").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return (every.join(found, "model_id", "left")
            .select("model_id", "dataset", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost"))
            .withColumn("mean_squared", F.when(F.col("lines") > 0, F.col("cost") / F.col("lines"))))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per cluster of each model, empty clusters included, with their share."""
    models = _usable_models(spark, tables_dir)
    s = _scored_training_lines(spark, tables_dir)
    counts = s.groupBy("model_id", "cluster").agg(F.count(F.lit(1)).alias("lines"))
    every = spark.createDataFrame([(m.model_id, j) for m in models for j in m.clusters],
                                  "model_id string, cluster int")
    totals = training_lines_table(spark, tables_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("total"))
    feeds = spark.createDataFrame([(m.model_id, m.dataset) for m in models], "model_id string, dataset string")
    return (every.join(counts, ["model_id", "cluster"], "left").join(feeds, "model_id")
            .join(F.broadcast(totals), "dataset", "left")
            .select("model_id", "cluster", F.coalesce("lines", F.lit(0)).alias("lines"),
                    (F.coalesce("lines", F.lit(0)) / F.col("total")).alias("share")))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean features, size and distance spread of each non-empty cluster of each model."""
    s = _scored_training_lines(spark, tables_dir)
    parts = []
    for width in sorted(set(L.FEATURE_WIDTHS.values())):
        feeds = [d for d, w in L.FEATURE_WIDTHS.items() if w == width]
        part = s.where(F.col("dataset").isin(*feeds))
        sums = [F.avg(F.get("features", i)).alias(f"_m{i}") for i in range(width)]
        g = part.groupBy("model_id", "cluster").agg(
            *sums, F.count(F.lit(1)).alias("lines"), F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"))
        parts.append(g.select("model_id", "cluster", F.array(*[F.col(f"_m{i}") for i in range(width)])
                              .alias("mean_features"), "lines", "mean_distance", "max_distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(spark: SparkSession, tables_dir: str, model_a: str = "core_k6_2025_12",
                   model_b: str = "core_k3_2025_11") -> DataFrame:
    """Cross-tabulation of two models of one feed over its once-delivered lines."""
    centers = _centers(spark, tables_dir)
    a, b = M.load_model(centers, model_a), M.load_model(centers, model_b)
    if a.dataset != b.dataset or a.width != b.width:
        raise ValueError(f"{model_a} and {model_b} do not score the same feed")
    lines = training_lines_table(spark, tables_dir).where(F.col("dataset") == a.dataset)
    na, nb = M.nearest_cols(a), M.nearest_cols(b)
    pairs = lines.select(na.alias("cluster_a"), nb.alias("cluster_b"))
    counts = pairs.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("cluster_a")
    return counts.withColumn("share_of_a", F.col("lines") / F.sum("lines").over(w))


def _centre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _centers(spark, tables_dir)
    widths = c.groupBy("model_id").agg(F.min(F.size("center")).alias("lo"), F.max(F.size("center")).alias("hi"))
    bad = widths.where(F.col("lo") != F.col("hi")).select("model_id").collect()
    if bad:
        raise ValueError(f"models with centres of different widths: {[r[0] for r in bad]}")
    left = c.select("model_id", F.col("cluster").alias("cluster_i"), F.col("center").alias("ci"))
    right = c.select("model_id", F.col("cluster").alias("cluster_j"), F.col("center").alias("cj"))
    return left.join(right, "model_id").where(F.col("cluster_i") < F.col("cluster_j"))


def center_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between every pair of centres within each stored model."""
    return _centre_pairs(spark, tables_dir).select("model_id", "cluster_i", "cluster_j",
                                                    euclidean("ci", "cj").alias("distance"))


def center_pair_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity between every pair of centres within each stored model."""
    return _centre_pairs(spark, tables_dir).select("model_id", "cluster_i", "cluster_j",
                                                    cosine("ci", "cj").alias("cosine"))


def point_center_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and cosine of every training point to every centre of its feed's models.

    The output is k rows per point and model; each model is one projection that
    explodes an array of k literal-centre scores, so no join is planned.
    """
    models = M.load_models(_centers(spark, tables_dir))
    for m in models.values():
        if not m.width_ok and m.dataset in L.FEATURE_WIDTHS:
            raise ValueError(f"model {m.model_id} does not match the width of {m.dataset}")
    parts = []
    all_points(spark, tables_dir)
    for m in models.values():
        if m.dataset not in L.FEATURE_WIDTHS:
            continue
        f = feed(spark, tables_dir, m.dataset)
        scores = F.array(*[F.struct(F.lit(j).alias("cluster"), distance_to("features", c).alias("distance"),
                                    cosine("features", F.array(*[F.lit(float(v)) for v in c])).alias("cosine"))
                           for j, c in enumerate(m.centers)])
        parts.append(f.points.select(F.lit(m.model_id).alias("model_id"), "point_id",
                                     F.explode(scores).alias("s"))
                     .select("model_id", "point_id", F.col("s.cluster").cast("int").alias("cluster"),
                             F.col("s.distance").alias("distance"), F.col("s.cosine").alias("cosine")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbering, width, finiteness and duplicate-centre checks per stored model."""
    c = _centers(spark, tables_dir)
    widths = F.create_map(*[x for d, w in L.FEATURE_WIDTHS.items() for x in (F.lit(d), F.lit(w))])
    finite_row = ~F.exists("center", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    per_model = c.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.min("cluster").alias("_lo"), F.max("cluster").alias("_hi"),
        F.countDistinct("cluster").alias("_nd"),
        F.countDistinct("dataset").alias("_nds"), F.first("dataset").alias("_ds"),
        F.min(F.size("center")).alias("_wlo"), F.max(F.size("center")).alias("_whi"),
        F.min(finite_row.cast("int")).alias("_fin"))
    left = c.select("model_id", F.col("cluster").alias("i"), F.col("center").alias("ci"))
    right = c.select("model_id", F.col("cluster").alias("j"), F.col("center").alias("cj"))
    same = (left.join(right, "model_id").where((F.col("i") < F.col("j")) & (F.col("ci") == F.col("cj")))
            .groupBy("model_id").agg(F.count(F.lit(1)).cast("int").alias("identical_pairs")))
    width = F.when(F.col("_wlo") == F.col("_whi"), F.col("_wlo"))
    dataset = F.when(F.col("_nds") == 1, F.col("_ds"))
    return (per_model.join(same, "model_id", "left")
            .select("model_id", "k",
                    ((F.col("_lo") == 0) & (F.col("_hi") == F.col("k") - 1) & (F.col("_nd") == F.col("k")))
                    .alias("clusters_ok"),
                    dataset.alias("dataset"), width.cast("int").alias("width"),
                    F.coalesce(width == widths[dataset], F.lit(False)).alias("width_ok"),
                    (F.col("_fin") == 1).alias("finite_ok"),
                    F.coalesce("identical_pairs", F.lit(0)).alias("identical_pairs")))


def daily_cluster_share(spark: SparkSession, tables_dir: str, model_id: str = "core_k6_2025_12") -> DataFrame:
    """Daily share of each segment of a stored model among once-delivered lines."""
    m = M.load_model(_centers(spark, tables_dir), model_id)
    lines = training_lines_table(spark, tables_dir).where(F.col("dataset") == m.dataset)
    day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
    scored = lines.select(day.alias("day"), M.nearest_cols(m).alias("cluster"))
    counts = scored.groupBy("day", "cluster").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("day")))


def typical_profiles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` real profiles nearest to each centre of every stored model, to illustrate its segments."""
    scored = M.score_all(all_points(spark, tables_dir), _usable_models(spark, tables_dir),
                         ["point_id", "features", "weight"])
    near = Window.partitionBy("model_id", "cluster").orderBy("distance", "point_id")
    return (scored.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= n)
            .select("model_id", "cluster", "rank", "point_id", "features", F.col("weight").alias("lines"), "distance"))


def segment_moves(spark: SparkSession, tables_dir: str, model_id: str = "keyed_k4_2025_12") -> DataFrame:
    """How customers move between segments from each of their exported lines to the next."""
    m = M.load_model(_centers(spark, tables_dir), model_id)
    lines = L.parse_lines(L.kept_lines(_lines(spark, tables_dir)).where(F.col("dataset") == m.dataset))
    scored = M.score(lines.where(F.col("reason").isNull()), m.centers, ["customer_ref", "exported_at", "line_id"],
                     m.clusters)
    in_time = Window.partitionBy("customer_ref").orderBy("exported_at", "line_id")
    steps = (scored.withColumn("from_cluster", F.lag("cluster").over(in_time)).where("from_cluster is not null")
             .groupBy("from_cluster", F.col("cluster").alias("to_cluster"), "customer_ref").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("from_cluster", "to_cluster").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("customers")))
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_cluster")))


def export_model(spark: SparkSession, tables_dir: str, output_dir: str, model_id: str = TRAINED,
                 earlier: DataFrame | None = None, **params) -> DataFrame:
    """Train on a feed and write ``<output_dir>/model_centers.parquet``, which the stored-model jobs read.

    The table also takes over the models of ``earlier``, except one of the same ``model_id``. It is
    written to a new folder, so a failed training leaves the earlier table as it was.
    """
    args = {**DEFAULTS, **params}
    model = train(spark, tables_dir, **args)
    rows = (model.centers_frame(spark).select(F.lit(model_id).alias("model_id"), F.lit(args["dataset"]).alias("dataset"),
                                              "cluster", "center", F.current_timestamp().alias("trained_at")))
    if earlier is not None:
        rows = rows.unionByName(earlier.where(F.col("model_id") != model_id).select(rows.columns))
    rows.coalesce(1).write.parquet(f"{output_dir.rstrip('/')}/model_centers.parquet")
    return _centers(spark, output_dir)


def model_center_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default model, store it beside the models known so far in place of an earlier export, and return its rows."""
    stored = export_model(spark, tables_dir, scratch_path(spark, "models"), TRAINED, earlier=_centers(spark, tables_dir))
    return stored.where(F.col("model_id") == TRAINED)


def refresh_stored_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_iterations: int = 10, epsilon: float = 1e-4) -> DataFrame:
    """Continue every sound stored model on its feed's lines, so that segments keep their numbers.

    Writes the refreshed models to ``<output_dir>/model_centers.parquet``, which the stored-model jobs
    read; the stored models stay as they are.
    """
    sound = {r["model_id"] for r in validate_models(spark, tables_dir)
             .where("clusters_ok and width_ok and finite_ok").select("model_id").collect()}
    models = [m for m in M.load_models(_centers(spark, tables_dir)).values() if m.model_id in sound]
    all_points(spark, tables_dir)
    points = {d: feed(spark, tables_dir, d).points for d in {m.dataset for m in models}}
    fitted = in_parallel([lambda m=m: K.fit(points[m.dataset], None, m.centers, m.width, max_iterations, epsilon)
                          for m in models])
    rows = []
    for m, new in zip(models, fitted):
        if isinstance(new, Exception):
            raise new
        rows += [(m.model_id, m.dataset, j, m.centers[j], new.centers[j], new.sizes[j], new.iterations) for j in m.clusters]
    refreshed = spark.createDataFrame(rows, "model_id string, dataset string, cluster int, old_center array<double>, "
                                            "center array<double>, size long, iterations int")
    out = (output_dir or scratch_path(spark, "models")).rstrip("/")
    (refreshed.select("model_id", "dataset", "cluster", "center", F.current_timestamp().alias("trained_at"))
     .coalesce(1).write.parquet(f"{out}/model_centers.parquet"))
    return refreshed.select("model_id", "cluster", "old_center", "center", "size",
                            euclidean("old_center", "center").alias("moved"), "iterations")


def model_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stored model separates its feed's lines: mean silhouette per cluster and per model.

    The mean squared distance from a line to a cluster's lines is its squared distance to their mean plus
    their variance, so each line is compared with clusters, never with other lines.
    """
    scored = M.score_all(all_points(spark, tables_dir), _usable_models(spark, tables_dir), ["features", "weight"])
    w = F.col("weight")
    width = max(L.FEATURE_WIDTHS.values())
    centers = _centers(spark, tables_dir).dropDuplicates(["model_id", "cluster"]).select("model_id", "cluster", "center")
    clusters = (scored.groupBy("model_id", "cluster")
                .agg(F.sum(w).alias("n"), F.sum(w * F.col("distance") * F.col("distance")).alias("squares"),
                     *[F.sum(w * F.get("features", i)).alias(f"s{i}") for i in range(width)])
                .join(centers, ["model_id", "cluster"])
                .withColumn("mean", F.slice(F.array(*[F.col(f"s{i}") / F.col("n") for i in range(width)]), 1, F.size("center")))
                .withColumn("variance", F.greatest(F.col("squares") / F.col("n") - squared_distance("mean", "center"), F.lit(0.0)))
                .groupBy("model_id").agg(F.collect_list(F.struct("cluster", "n", "mean", "variance")).alias("clusters")))
    spread = F.transform("clusters", lambda c: F.struct(
        c["cluster"].alias("cluster"), c["n"].alias("n"),
        (squared_distance("features", c["mean"]) + c["variance"]).alias("d")))
    own = F.get(F.filter("spread", lambda c: c["cluster"] == F.col("cluster")), 0)
    others = F.filter("spread", lambda c: c["cluster"] != F.col("cluster"))
    a, b = F.col("own.d") * F.col("own.n") / (F.col("own.n") - 1), F.array_min(F.transform(others, lambda c: c["d"]))
    lines = (scored.join(F.broadcast(clusters), "model_id").withColumn("spread", spread)
             .select("model_id", "cluster", "weight", own.alias("own"), b.alias("b"))
             .withColumn("a", F.when(F.col("own.n") > 1, a)))
    silhouette = (F.when(F.col("b").isNull(), None).when(F.col("a").isNull() | (F.greatest("a", "b") == 0), 0.0)
                  .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    every = Window.partitionBy("model_id")
    return (lines.groupBy("model_id", "cluster").agg(F.sum(w).alias("lines"), F.sum(w * silhouette).alias("total"))
            .select("model_id", "cluster", "lines", (F.col("total") / F.col("lines")).alias("silhouette"),
                    (F.sum("total").over(every) / F.sum("lines").over(every)).alias("model_score")))
