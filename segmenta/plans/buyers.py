"""Segments of buyers, from their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import canopy as C
from segmenta.operators import kmeans as K
from segmenta.operators.features import finite
from segmenta.operators.points import persist_points
from segmenta.session import read_table, scratch_path

MEASURES = ("orders", "spend", "idle_days")
BUYER_PARAMS = {"k": 4, "t1": 2.0, "t2": 1.0, "max_iterations": 10, "epsilon": 1e-4, "seed": 42, "n_shards": 8}


def purchase_measures(orders: DataFrame) -> DataFrame:
    """Per customer: number of ``orders``, ``spend`` and ``idle_days`` before the latest order of all customers.

    Orders without customer, date or finite price are left out.
    """
    dated = (orders.where(finite(F.col("o_totalprice")) & F.col("o_custkey").isNotNull())
             .withColumn("at", F.unix_micros(F.col("o_orderdate").cast("timestamp"))).where("at is not null"))
    customers = dated.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("spend"),
                                               F.max("at").alias("latest"))
    newest = dated.agg(F.max("at").alias("newest"))
    return (customers.crossJoin(F.broadcast(newest))
            .select("o_custkey", "orders", "spend", ((F.col("newest") - F.col("latest")) / 86_400_000_000).alias("idle_days")))


def segment_buyers(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Train canopy k-means on standardised purchase measures and label every customer.

    Each customer is one training point, even where measures are equal. Writes ``<output_dir>/centers``: the
    final centres with the means and deviations that standardise the measures of new customers.
    """
    p = {**BUYER_PARAMS, **params}
    K.check_training(p["k"], p["t1"], p["t2"])
    measures = purchase_measures(read_table(spark, tables_dir, "orders"))
    scale = measures.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    means = [scale[f"avg_{m}"] for m in MEASURES]
    deviations = [scale[f"stddev_pop_{m}"] for m in MEASURES]
    features = F.array(*[(F.col(m) - mean) / deviation if deviation else F.lit(0.0)
                         for m, mean, deviation in zip(MEASURES, means, deviations)])
    points = persist_points(measures.select(F.col("o_custkey").alias("point_id"), *MEASURES, features.alias("features"),
                                            F.lit(1).cast("long").alias("weight"))
                            .withColumn("priority", C.priority(p["seed"])))
    start = K.centers_list(K.sample_centers(points, p["k"], p["seed"]))
    canopies = C.merge_canopies(points, p["t1"], p["t2"], len(MEASURES), p["n_shards"])
    model = K.fit(points, canopies, start, len(MEASURES), p["max_iterations"], p["epsilon"])
    out = (output_dir or scratch_path(spark, "buyers")).rstrip("/")
    (model.centers_frame(spark).withColumns({"means": F.lit(means), "deviations": F.lit(deviations)})
     .coalesce(1).write.parquet(f"{out}/centers"))
    return model.predict(points).select(F.col("point_id").alias("o_custkey"), *MEASURES, "cluster", "distance")
