"""Streaming jobs give the batch answer however the stream is cut and restarted.

The export lines are split into files of ascending line ids; each job first streams
part of them one file per micro-batch, stops, then resumes from its checkpoint after
the remaining files land. The sinks must then hold exactly the batch result.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from segmenta.operators import models as M
from segmenta.operators import points as P
from segmenta.plans.streams import default_models
from segmenta.sources import lines as L
from segmenta.streaming import jobs as S
from tests.compare import assert_same

N_FILES = 6


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stream_case(request, data_root):
    tables = os.path.join(data_root, request.param)
    table = pq.read_table(os.path.join(tables, "vector_lines.parquet"))
    table = table.take(pc.sort_indices(table, [("line_id", "ascending")]))
    step = -(-table.num_rows // N_FILES)
    return tables, None, None, [table.slice(i * step, step) for i in range(N_FILES)]


@pytest.fixture
def case(stream_case):
    """A fresh landing folder per test, so each stream starts from nothing."""
    tables, _, _, chunks = stream_case
    base = tempfile.mkdtemp(prefix="segmenta-stream-")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    return tables, base, incoming, chunks


def _land(incoming: str, chunks, start: int, stop: int) -> None:
    for i in range(start, stop):
        path = os.path.join(incoming, f"part-{i:04d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _in_two_runs(run_once, incoming, chunks):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    _land(incoming, chunks, 0, N_FILES // 2)
    run_once()
    _land(incoming, chunks, N_FILES // 2, N_FILES)
    run_once()


def _all_lines(spark, incoming):
    return spark.read.parquet(incoming)


def test_score_and_quarantine(spark, case):
    tables, base, incoming, chunks = case
    models = default_models(spark, tables)
    out = os.path.join(base, "score")
    _in_two_runs(lambda: S.score_lines(spark, incoming, models, out, os.path.join(out, "_ck"),
                                       max_files_per_trigger=1), incoming, chunks)
    lines = _all_lines(spark, incoming)
    scored = S.read_sink(spark, f"{out}/scored", S.SCORED_SCHEMA, batched=True)
    assert scored.select("batch_id").distinct().count() >= 2
    expected = M.score_all(L.valid_features(lines), models, ["line_id"]).toPandas()
    assert_same(scored.drop("batch_id"), expected)
    quarantined = S.read_sink(spark, f"{out}/quarantine", S.QUARANTINE_SCHEMA, batched=True).drop("batch_id")
    assert_same(quarantined, L.quarantine(lines).toPandas())


def test_quarantine_sink(spark, case):
    _, base, incoming, chunks = case
    out = os.path.join(base, "quarantine")
    _in_two_runs(lambda: S.quarantine_lines(spark, incoming, f"{out}/sink", f"{out}/_ck", max_files_per_trigger=1),
                 incoming, chunks)
    got = S.read_sink(spark, f"{out}/sink", S.QUARANTINE_SCHEMA)
    assert_same(got, L.quarantine(_all_lines(spark, incoming)).toPandas())


def test_new_points(spark, case):
    _, base, incoming, chunks = case
    out = os.path.join(base, "new_points")
    _in_two_runs(lambda: S.new_points(spark, incoming, f"{out}/sink", f"{out}/_ck", max_files_per_trigger=1),
                 incoming, chunks)
    lines = _all_lines(spark, incoming)
    pts = P.distinct_points(L.training_lines(lines)).select("dataset", "point_id", "features")
    expected = (pts.join(lines.select(F.col("line_id").alias("point_id"),
                                      F.col("exported_at").alias("first_exported_at")), "point_id"))
    got = S.read_new_points(spark, f"{out}/sink")
    assert_same(got, expected.select("dataset", "point_id", "features", "first_exported_at").toPandas())


def test_cluster_counts(spark, case):
    tables, base, incoming, chunks = case
    models = default_models(spark, tables)
    out = os.path.join(base, "counts")

    def once():
        S.first_deliveries(spark, incoming, f"{out}/deliveries", f"{out}/_ck1", max_files_per_trigger=1)
        S.cluster_counts(spark, f"{out}/deliveries", models, f"{out}/counts", f"{out}/_ck2")

    _in_two_runs(once, incoming, chunks)
    snaps = S.read_sink(spark, f"{out}/counts", S.COUNTS_SCHEMA, batched=True)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    got = snaps.where(F.col("batch_id") == newest).drop("batch_id")
    kept = L.training_lines(_all_lines(spark, incoming), ("exported_at",))
    expected = (M.score_all(kept, models, ["exported_at"])
                .groupBy("model_id", F.date_trunc("hour", "exported_at").alias("window_start"), "cluster")
                .agg(F.count(F.lit(1)).alias("lines")))
    assert_same(got, expected.toPandas())


def test_customer_segment_table(spark, case):
    tables, base, incoming, chunks = case
    model = [m for m in default_models(spark, tables) if m.dataset == "profile_keyed"][0]
    out = os.path.join(base, "segments")

    def once():
        S.first_deliveries(spark, incoming, f"{out}/deliveries", f"{out}/_ck1", datasets=("profile_keyed",),
                           max_files_per_trigger=1)
        S.segment_changes(spark, f"{out}/deliveries", model, f"{out}/changes", f"{out}/_ck2")

    _in_two_runs(once, incoming, chunks)
    changes = S.read_sink(spark, f"{out}/changes", "customer_ref bigint, line_id bigint, ts bigint, "
                          "features array<double>, cluster int, distance double", batched=True)
    got = S.segment_table(changes)
    keyed = L.read_keyed_points(L.kept_lines(_all_lines(spark, incoming)).where(F.col("dataset") == "profile_keyed"))
    keyed = keyed.join(_all_lines(spark, incoming).select("line_id", "exported_at"), "line_id")
    w = Window.partitionBy("customer_ref").orderBy(F.col("exported_at").desc(), F.col("line_id").desc())
    current = keyed.withColumn("r", F.row_number().over(w)).where("r = 1")
    expected = M.score(current, model.centers, ["customer_ref", "line_id", "exported_at", "features"])
    assert_same(got, expected.toPandas())
