"""Jobs over the raw export lines: parsing, quarantine, de-duplication and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.vectors import euclidean, zero_normalised
from segmenta.operators import points as P
from segmenta.session import reliable, written
from segmenta.sources import lines as L
from segmenta.sources.lines import FEATURE_WIDTHS


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(L.LINE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/vector_lines.parquet")


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid keyless lines of ``profile_core`` and ``usage_wide``, re-deliveries included."""
    return L.read_points(vector_lines(spark, tables_dir))


def read_keyed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``profile_keyed`` lines with their customer reference."""
    return L.read_keyed_points(vector_lines(spark, tables_dir))


def quarantine_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of every rejected line with its first reason."""
    return written(L.quarantine(vector_lines(spark, tables_dir)), "quarantine")


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written table of physical lines, each kept from its first delivery."""
    return written(L.dedupe_deliveries(vector_lines(spark, tables_dir)), "delivered-once")


def distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training points of every feed: one row per distinct vector with its weight."""
    return P.distinct_points(L.training_lines(vector_lines(spark, tables_dir)))


def top_repeated_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest points of each feed."""
    return P.top_repeated(distinct_points(spark, tables_dir), 10)


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each feed's distinct vectors, with the exact line count.

    Relative standard deviation 0.4 %, so the two per cent bound is five deviations.
    """
    lines = L.training_lines(vector_lines(spark, tables_dir))
    return (lines.groupBy("dataset")
            .agg(F.approx_count_distinct(zero_normalised("features"), 0.004).cast("bigint").alias("approx_points"),
                 F.count(F.lit(1)).alias("lines")))


def feed_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vector of each feed over its valid, once-delivered lines."""
    return (P.weighted_centroid(distinct_points(spark, tables_dir).groupBy("dataset"), max(FEATURE_WIDTHS.values()), "weight")
            .select("dataset", "centroid", F.col("rows").alias("points"), F.col("weight").alias("lines")))


def export_day(file_name) -> F.Column:
    return F.to_date(F.regexp_extract(file_name, r"dt=(\d{4}-\d{2}-\d{2})", 1))


def file_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vector of each export file's valid, once-delivered lines."""
    lines = L.training_lines(vector_lines(spark, tables_dir), extra=("file_name",))
    return (P.weighted_centroid(lines.groupBy("dataset", "file_name"), max(FEATURE_WIDTHS.values()))
            .select("dataset", "file_name", export_day(F.col("file_name")).alias("export_day"), "centroid",
                    F.col("rows").alias("lines")))


def centroid_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each file's centroid from its feed's centroid, ranked within the feed.

    Both kinds of mean come from one aggregate, so the lines are read and parsed once.
    """
    lines = L.training_lines(vector_lines(spark, tables_dir), extra=("file_name",))
    levels = lines.groupingSets([["dataset", "file_name"], ["dataset"]], "dataset", "file_name")
    means = reliable(P.weighted_centroid(levels, max(FEATURE_WIDTHS.values()), None, F.grouping("file_name").alias("whole_feed")))
    feeds = means.where("whole_feed = 1").select("dataset", F.col("centroid").alias("feed_centroid"))
    files = means.where("whole_feed = 0").select("dataset", "file_name", export_day(F.col("file_name")).alias("export_day"),
                                                 F.col("rows").alias("lines"), "centroid")
    drift = files.join(F.broadcast(feeds), "dataset").withColumn("drift", euclidean("centroid", "feed_centroid"))
    w = Window.partitionBy("dataset").orderBy(F.col("drift").desc(), F.col("file_name"))
    return drift.select("dataset", "file_name", "export_day", "lines", "drift",
                        F.row_number().over(w).cast("int").alias("rank"))


def feed_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (feed, field count), with how many are valid and an example line id."""
    parsed = L.parse_lines(vector_lines(spark, tables_dir))
    return (parsed.groupBy("dataset", "field_count")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
                 F.min("line_id").alias("example_line_id")))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: deliveries, re-deliveries, valid lines and rejections by reason.

    Two aggregates: per physical line (count of deliveries and per-reason counts),
    then per file; the first shrinks the data before the second.
    """
    parsed = L.parse_lines(vector_lines(spark, tables_dir))
    reason_counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in L.REASONS]
    per_line = (parsed.groupBy("dataset", "file_name", "line_no")
                .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
                     *reason_counts, F.min("exported_at").alias("lo"), F.max("exported_at").alias("hi")))
    reason_cols = ["empty", "bad_key", "width", "bad_field", "non_finite", "unknown_feed"]
    return (per_line.groupBy("dataset", "file_name")
            .agg(F.sum("n").alias("lines"), F.sum(F.col("n") - 1).alias("redelivered"), F.sum("valid").alias("valid"),
                 *[F.sum(r).alias(r) for r in reason_cols],
                 F.min("lo").alias("first_exported_at"), F.max("hi").alias("last_exported_at")))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer references carried by two or more once-delivered keyed lines."""
    kept = L.kept_lines(vector_lines(spark, tables_dir))
    keyed = L.read_keyed_points(kept)
    return (keyed.groupBy("customer_ref")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(zero_normalised("features")).alias("distinct_vectors"),
                 F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"))
            .where(F.col("lines") >= 2))
