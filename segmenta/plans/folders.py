"""Training on folders of tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.vectors import zero_normalised
from segmenta.operators import points as P
from segmenta.plans.training import train_points, train_vectors
from segmenta.session import scratch_path
from segmenta.sources import lines as L


def read_folder(spark: SparkSession, text_dir: str, out: str, with_id: bool, line_end: str | None = None) -> DataFrame:
    """Vectors ``id, features`` of the valid lines of a text folder, whose width is not known beforehand.

    The width is the number of fields that most valid lines have, ties to the smaller. The text is parsed once, into the table
    ``lines`` under ``out``. The table ``quarantine`` lists every other line with the reason. Without ``with_id`` all
    fields are features and ``id`` is null. ``line_end`` is the only line end; by default any usual one is.
    """
    text = spark.read.text(text_dir, lineSep=line_end).withColumnRenamed("value", "line")
    # Compared with its own number of fields, no line has a wrong width yet.
    (L.parse_lines(text, F.size("_t"), with_id).withColumn("accepted", (F.col("reason").isNull() & (F.size("features") > 0)).cast("int"))
     .withColumnRenamed("customer_ref", "id").write.partitionBy("accepted").parquet(f"{out}/lines"))
    parsed = spark.read.parquet(f"{out}/lines")
    widths = (parsed.where("accepted = 1").groupBy("field_count").count().orderBy(F.desc("count"), "field_count").first())
    if widths is None:
        raise ValueError(f"no valid lines in {text_dir}")
    fits = F.col("field_count") == widths["field_count"]
    used = (F.col("accepted") == 1) & fits
    # A wrong width comes before anything wrong inside the features.
    reason = F.when(~fits & F.coalesce(~F.col("reason").isin("empty", "bad_key"), F.lit(True)), F.lit("width")).otherwise(F.col("reason"))
    parsed.where(~used).select("line", "field_count", reason.alias("reason")).write.parquet(f"{out}/quarantine")
    return parsed.where(used).select("id", "features")


def cluster_folder(spark: SparkSession, text_dir: str, k: int, t1: float, t2: float, output_dir: str | None = None,
                   **params) -> DataFrame:
    """Train canopy k-means on headerless text lines of an integer id and features, then score them.

    Writes under ``output_dir`` what ``read_folder`` does, and the final ``centers``: ``cluster, center, iterations,
    lines, cost``, which is also the result.
    """
    out = (output_dir or scratch_path(spark, "text-folder")).rstrip("/")
    vectors = read_folder(spark, text_dir, out, with_id=True)
    model = train_vectors(vectors, k, t1, t2, **params)
    (model.centers_frame(spark).drop("size").join(model.cost(vectors), "cluster")
     .coalesce(1).write.parquet(f"{out}/centers"))
    return spark.read.parquet(f"{out}/centers")


def cluster_plain_folder(spark: SparkSession, text_dir: str, k: int, t1: float, t2: float, output_dir: str | None = None,
                         line_end: str | None = None, **params) -> DataFrame:
    """Train canopy k-means on text lines that hold features only, and label every distinct vector.

    Vectors are numbered from 0 in their own order, so neither file names nor the order of lines matter. Returns
    ``point_id, features, lines, cluster, distance``: how many lines carry the vector, its nearest final centre and the
    distance to it. Writes under ``output_dir`` what ``read_folder`` does, and the final ``centers``.
    """
    out = (output_dir or scratch_path(spark, "plain-folder")).rstrip("/")
    vectors = read_folder(spark, text_dir, out, with_id=False, line_end=line_end)
    distinct = vectors.groupBy(zero_normalised("features").alias("features")).agg(F.count(F.lit(1)).alias("weight"))
    ordered = P.dense_index(distinct.repartitionByRange("features").sortWithinPartitions("features"))
    points = P.persist_points(ordered.withColumnRenamed("idx", "point_id"))
    model = train_points(points, k, t1, t2, **params)
    model.centers_frame(spark).coalesce(1).write.parquet(f"{out}/centers")
    return model.predict(points).select("point_id", "features", F.col("weight").alias("lines"), "cluster", "distance")
