"""Training on a headerless feed whose fields are named by a column catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.plans.training import train_vectors
from segmenta.session import read_table, scratch_path
from segmenta.sources import catalog as CAT
from segmenta.sources import lines as L

CATALOG_PARAMS = {"k": 5, "t1": 450.0, "t2": 300.0}


def feed_attributes(catalog_lines: DataFrame, catalog: str, feed: str) -> list:
    """The catalogue's attributes in field order; raises unless it names every field of the feed once."""
    own = catalog_lines.where(F.col("catalog") == catalog)
    problems = CAT.catalog_errors(own).select("line_no", "problem").orderBy("line_no").collect()
    if problems:
        raise ValueError(f"catalogue {catalog!r} has errors: {[tuple(r) for r in problems]}")
    attributes = CAT.parse_catalog(own).orderBy("position").collect()
    if len(attributes) != L.FEED_WIDTHS.get(feed):
        raise ValueError(f"catalogue {catalog!r} names {len(attributes)} fields, {feed!r} has {L.FEED_WIDTHS.get(feed)}")
    return attributes


def feed_table(lines: DataFrame, feed: str, names: list[str]) -> DataFrame:
    """Valid, once-delivered lines of a feed as ``line_id`` and ``fields``, a struct of one double per name."""
    rows = L.training_lines(lines.where(F.col("dataset") == feed), ("customer_ref",))
    values = F.col("features")
    if feed in L.KEYED_FEEDS:
        values = F.concat(F.array(F.col("customer_ref").cast("double")), values)
    return (rows.select("line_id", values.alias("v"))
            .select("line_id", F.struct(*[F.get("v", i).alias(name) for i, name in enumerate(names)]).alias("fields")))


def cluster_by_catalog(spark: SparkSession, tables_dir: str, feed: str = "usage_wide", catalog: str = "usage_wide",
                       output_dir: str | None = None, **params) -> DataFrame:
    """Train on the attributes that the catalogue marks for clustering, and name each value of the centres.

    Writes ``<output_dir>/table`` (the feed with named columns) and ``<output_dir>/centers`` (the result).
    """
    attributes = feed_attributes(read_table(spark, tables_dir, "attribute_catalog"), catalog, feed)
    used = [a for a in attributes if a["flag"] == 1]
    if not used:
        raise ValueError(f"catalogue {catalog!r} marks no attribute for clustering")
    out = (output_dir or scratch_path(spark, "catalogued")).rstrip("/")
    feed_table(read_table(spark, tables_dir, "vector_lines"), feed, [a["name"] for a in attributes]).write.parquet(f"{out}/table")
    vectors = spark.read.parquet(f"{out}/table").select(
        F.col("line_id").alias("id"), F.array(*[F.col("fields")[a["name"]] for a in used]).alias("features"))
    model = train_vectors(vectors, **{**CATALOG_PARAMS, **params})
    rows = [(j, a["name"], a["position"], v) for j, c in enumerate(model.centers) for a, v in zip(used, c)]
    (spark.createDataFrame(rows, "cluster int, attribute string, position int, value double")
     .coalesce(1).write.parquet(f"{out}/centers"))
    return spark.read.parquet(f"{out}/centers")
