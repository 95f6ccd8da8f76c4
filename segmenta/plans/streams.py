"""Streaming jobs run over a table folder: each streams the export lines to completion
into a new folder under the checkpoint root and returns what its sink holds.

Call the functions of ``segmenta.streaming.jobs`` directly to keep a stream's folders
across runs, so that a later run resumes it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import models as M
from segmenta.plans.models import FEED_MODELS
from segmenta.session import read_table, scratch_path
from segmenta.streaming import jobs as S


def _lines_path(tables_dir: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), "vector_lines.parquet")


def default_models(spark: SparkSession, tables_dir: str) -> list[M.StoredModel]:
    """The stored model that scores each feed."""
    centers = read_table(spark, tables_dir, "model_centers")
    return [M.load_model(centers, model_id) for model_id in FEED_MODELS.values()]


def stream_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line scored by its feed's default model, as the stream's sink holds it."""
    base = scratch_path(spark, "stream-score")
    S.score_lines(spark, _lines_path(tables_dir), default_models(spark, tables_dir), base, f"{base}/_checkpoint")
    return S.read_sink(spark, f"{base}/scored", S.SCORED_SCHEMA, batched=True).drop("batch_id")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with its reason, as the quarantine sink holds it."""
    base = scratch_path(spark, "stream-quarantine")
    S.quarantine_lines(spark, _lines_path(tables_dir), f"{base}/quarantine", f"{base}/_checkpoint")
    return S.read_sink(spark, f"{base}/quarantine", S.QUARANTINE_SCHEMA)


def stream_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored first deliveries counted per model, export hour and cluster."""
    base = scratch_path(spark, "stream-counts")
    S.first_deliveries(spark, _lines_path(tables_dir), f"{base}/deliveries", f"{base}/_checkpoint_deliveries")
    S.cluster_counts(spark, f"{base}/deliveries", default_models(spark, tables_dir), f"{base}/counts",
                     f"{base}/_checkpoint_counts")
    snapshots = S.read_sink(spark, f"{base}/counts", S.COUNTS_SCHEMA, batched=True)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def stream_new_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's distinct vectors, emitted once by the first line carrying them."""
    base = scratch_path(spark, "stream-new-points")
    S.new_points(spark, _lines_path(tables_dir), f"{base}/points", f"{base}/_checkpoint")
    return S.read_new_points(spark, f"{base}/points")


def customer_segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyed customer, the segment of its most recently exported line."""
    base = scratch_path(spark, "customer-segments")
    model = M.load_model(read_table(spark, tables_dir, "model_centers"), FEED_MODELS["profile_keyed"])
    S.first_deliveries(spark, _lines_path(tables_dir), f"{base}/deliveries", f"{base}/_checkpoint_deliveries",
                       datasets=(model.dataset,))
    S.segment_changes(spark, f"{base}/deliveries", model, f"{base}/changes", f"{base}/_checkpoint_changes")
    changes = S.read_sink(spark, f"{base}/changes", "customer_ref bigint, line_id bigint, ts bigint, "
                          "features array<double>, cluster int, distance double", batched=True)
    return S.segment_table(changes)
