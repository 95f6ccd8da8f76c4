"""Jobs over the typed customer attribute table and its catalogues."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import zero_normalised
from segmenta.operators import canopy as C
from segmenta.operators import features as FE
from segmenta.operators import kmeans as K
from segmenta.operators import models as M
from segmenta.operators.points import persist_points
from segmenta.session import read_table, reliable, scratch_path
from segmenta.sources import catalog as CAT

DEFAULT_CATALOG = "customer_attrs_v1"
# Count-like attributes that are bucketed, with their output columns.
BUCKETED = (("age", "age_bucket"), ("tenure_months", "tenure_bucket"), ("visits_30d", "visits_bucket"))
# Numeric attributes whose quantiles are reported.
QUANTILE_ATTRIBUTES = ("age", "income", "tenure_months", "visits_30d", "spend_90d", "returns_ratio")
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Numeric profile averaged per sales channel.
PROFILE_ATTRIBUTES = ("age", "income", "tenure_months", "visits_30d", "spend_90d")
# Segmentation training parameters.
SEGMENT_PARAMS = {"k": 5, "t1": 20000.0, "t2": 10000.0, "max_iterations": 10, "epsilon": 1e-4, "seed": 42,
                  "n_shards": 8}


def _attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_attrs")


def _catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "attribute_catalog")


def parse_attribute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed attribute rows of every catalogue's valid lines."""
    return CAT.parse_catalog(_catalog_lines(spark, tables_dir))


def catalog_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every catalogue line."""
    return CAT.catalog_errors(_catalog_lines(spark, tables_dir))


def check_catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each customer-attribute catalogue names the table's columns in order."""
    return CAT.check_columns(_catalog_lines(spark, tables_dir), _attrs(spark, tables_dir).columns)


def _catalog(spark: SparkSession, tables_dir: str, catalog: str) -> list:
    rows = CAT.require_matching(_catalog_lines(spark, tables_dir), _attrs(spark, tables_dir).columns, catalog)
    return rows.orderBy("position").collect()


def _numeric(cat_rows) -> list[str]:
    return [r["name"] for r in cat_rows if r["flag"] == 1 and r["flatten"] == 0]


def _categorical(cat_rows) -> list[str]:
    return [r["name"] for r in cat_rows if r["flag"] == 1 and r["flatten"] == 1]


def assemble_features(spark: SparkSession, tables_dir: str, catalog: str = DEFAULT_CATALOG) -> DataFrame:
    """Each customer row's vector of the catalogue's numeric clustering attributes."""
    cat_rows = _catalog(spark, tables_dir, catalog)
    return FE.assemble(_attrs(spark, tables_dir), _numeric(cat_rows))


def _levels(spark: SparkSession, tables_dir: str, catalog: str = DEFAULT_CATALOG) -> tuple[list, DataFrame]:
    cat_rows = _catalog(spark, tables_dir, catalog)
    return cat_rows, FE.categorical_levels(_attrs(spark, tables_dir), _categorical(cat_rows))


def categorical_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each flattened attribute with their indicator column names.

    The job fails when two values of one attribute would share a column.
    """
    levels = _levels(spark, tables_dir)[1]
    sharing = F.count(F.lit(1)).over(Window.partitionBy("attribute", "column_name"))
    name = F.when(sharing > 1, F.raise_error(F.concat(F.lit("several levels share the column "), "column_name"))).otherwise(F.col("column_name"))
    return levels.withColumn("column_name", name.cast("string"))


def flatten_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute table with each flattened attribute replaced by Boolean level columns."""
    _, levels = _levels(spark, tables_dir)
    return FE.flatten(_attrs(spark, tables_dir), FE.collect_levels(levels))


def integer_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer buckets (halves up) of the count-like attributes; fails on bad values."""
    a = _attrs(spark, tables_dir)
    return a.select("customer_id", *[FE.integer_bucket(F.col(c), c).alias(out) for c, out in BUCKETED])


def bucket_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per bucket of each bucketed attribute, NULL being its own bucket."""
    b = integer_bucket(spark, tables_dir)
    stacked = b.select(F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(out).alias("bucket"))
                                           for c, out in BUCKETED])).alias("s"))
    return stacked.groupBy(F.col("s.attribute").alias("attribute"), F.col("s.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))


def _vectors(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> FE.FeatureVectors:
    cat_rows, levels = _levels(spark, tables_dir)
    lv = FE.collect_levels(levels)
    return FE.feature_vectors(_attrs(spark, tables_dir), _numeric(cat_rows), lv, _categorical(cat_rows), keep)


def customer_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete customer vectors: numeric attributes, then level indicators.

    Written as the table ``vectors``, beside ``left_out``: the number of rows left out for missing or non-finite values.
    """
    out, found = scratch_path(spark, "customer-vectors"), _vectors(spark, tables_dir)
    found.left_out.coalesce(1).write.parquet(f"{out}/left_out")
    found.vectors.write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def approx_attribute_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles (rank error well under 1 %) of each numeric attribute.

    One aggregate pass computes a quantile sketch and an exact count per attribute.
    """
    a = _attrs(spark, tables_dir)
    aggs = []
    for c in QUANTILE_ATTRIBUTES:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.percentile_approx(v, list(QUANTILES), 10000).alias(f"{c}_q"), F.count(v).alias(f"{c}_n")]
    row = a.agg(*aggs)
    parts = [row.select(F.lit(c).alias("attribute"), F.posexplode(F.col(f"{c}_q")).alias("i", "value"),
                        F.col(f"{c}_n").alias("n")) for c in QUANTILE_ATTRIBUTES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    empty = [spark.createDataFrame([(c, q) for q in QUANTILES], "attribute string, q double")
             for c in QUANTILE_ATTRIBUTES]
    grid = empty[0]
    for e in empty[1:]:
        grid = grid.unionByName(e)
    found = out.select("attribute", qs.getItem(F.col("i")).alias("q"), "value", "n")
    counts = row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"{c}_n").alias("n"))
                                            for c in QUANTILE_ATTRIBUTES])).alias("s")).select("s.*")
    return (grid.join(found.drop("n"), ["attribute", "q"], "left").join(counts, "attribute")
            .select("attribute", "q", "value", "n"))


def channel_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric profile per sales channel over distinct complete rows."""
    a = _attrs(spark, tables_dir).distinct()
    complete = None
    for c in PROFILE_ATTRIBUTES:
        complete = FE.finite(F.col(c)) if complete is None else complete & FE.finite(F.col(c))
    g = a.where(complete).groupBy("channel").agg(*[F.avg(c).alias(c) for c in PROFILE_ATTRIBUTES],
                                                 F.count(F.lit(1)).alias("customers"))
    return g.select("channel", F.array(*PROFILE_ATTRIBUTES).alias("centroid"), "customers")


def segmentation(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()):
    """Train canopy k-means on the customer vectors; returns (feature vectors, vectors, model).

    Customers can repeat, so the smallest customer id of a vector may belong to other vectors too.
    It still orders and shards the points, with ties broken by the vector, but each distinct vector
    has a key of its own for memberships and joins.
    """
    fv = _vectors(spark, tables_dir, keep)
    p = SEGMENT_PARAMS
    K.check_training(p["k"], p["t1"], p["t2"])
    vectors = fv.vectors.withColumn("features", zero_normalised("features"))
    named = vectors.groupBy("features").agg(F.min("customer_id").alias("point_id"), F.count(F.lit(1)).alias("weight"))
    tie = F.row_number().over(Window.partitionBy("point_id").orderBy("features"))
    named = reliable(named.withColumn("priority", F.concat(C.priority(p["seed"]), F.format_string("-%010d", tie)))
                     .withColumn("point_key", F.monotonically_increasing_id()))
    points = persist_points(named.select(F.col("point_key").alias("point_id"), F.col("point_id").alias("customer_id"),
                                         "features", "weight", "priority"))
    width = len(fv.names)
    cans = C.merge_canopies(points, p["t1"], p["t2"], width, p["n_shards"], shard_by="customer_id")
    start = K.centers_list(K.sample_centers(named, p["k"], p["seed"]))
    model = K.fit(points, cans, start, width, p["max_iterations"], p["epsilon"])
    return fv, vectors, model


def segment_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Segment of every complete customer vector under the trained model.

    Writes ``<output_dir>/centers`` (the final model), ``<output_dir>/left_out`` (rows
    left out for missing or non-finite values) and ``<output_dir>/segments`` (the
    customer segment table), and returns the written segment table.
    """
    out = (output_dir or scratch_path(spark, "customer-segmentation")).rstrip("/")
    fv, vectors, model = segmentation(spark, tables_dir)
    fv.left_out.coalesce(1).write.parquet(f"{out}/left_out")
    model.centers_frame(spark).coalesce(1).write.parquet(f"{out}/centers")
    M.score(vectors, model.centers, ["customer_id"]).write.parquet(f"{out}/segments")
    return spark.read.parquet(f"{out}/segments")


def customer_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city and channel value within each trained segment."""
    _, vectors, model = segmentation(spark, tables_dir, keep=("city", "channel"))
    scored = M.score(vectors, model.centers, ["city", "channel"])
    stacked = scored.select("cluster", F.explode(F.array(
        F.struct(F.lit("city").alias("attribute"), F.col("city").alias("value")),
        F.struct(F.lit("channel").alias("attribute"), F.col("channel").alias("value")))).alias("s"))
    counts = stacked.groupBy("cluster", F.col("s.attribute").alias("attribute"), F.col("s.value").alias("value")).agg(
        F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("cluster", "attribute")
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(w))


def predict_customer_segments(spark: SparkSession, tables_dir: str, model_id: str = "customers_k5_2025_12",
                              output_dir: str | None = None) -> DataFrame:
    """Segment of every distinct customer row under a stored customer model.

    Values that the model does not know are ignored. Writes ``<output_dir>/segments``, the result, and
    ``<output_dir>/left_out``, the number of rows left out for missing or non-finite values.
    """
    stored = (read_table(spark, tables_dir, "customer_models").where(F.col("model_id") == model_id)
              .dropDuplicates(["cluster", "feature_names", "center"]).orderBy("cluster").collect())
    if not stored:
        raise ValueError(f"model {model_id} has no rows")
    names = stored[0]["feature_names"]
    if any(r["feature_names"] != names or len(r["center"]) != len(names) for r in stored):
        raise ValueError(f"the centres of model {model_id} do not have the same features")
    attrs = _attrs(spark, tables_dir)
    features, numeric, text = FE.named_features(attrs, names)
    complete = reduce(and_, (FE.finite(F.col(c)) for c in numeric), F.lit(True))
    rows = FE.distinct_rows(attrs, {*numeric, *text}).select("customer_id", complete.alias("complete"), features.alias("features"))
    out = (output_dir or scratch_path(spark, "customer-segments")).rstrip("/")
    scored = M.score(rows, [r["center"] for r in stored], ["customer_id", "complete"], [r["cluster"] for r in stored])
    left_out = Observation()
    (scored.observe(left_out, F.count(F.when(~F.col("complete"), 1)).alias("rows_left_out"))
     .where("complete").drop("complete").write.parquet(f"{out}/segments"))
    spark.createDataFrame([(left_out.get["rows_left_out"],)], "rows_left_out long").coalesce(1).write.parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/segments")
