"""Inputs that once gave wrong results: odd line endings, repeated customers, gaps in stored models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.operators import features as FE
from segmenta.operators import kmeans as K
from segmenta.operators import models as M
from segmenta.plans import customers
from segmenta.sources import lines as L
from segmenta.streaming import jobs as S


def test_final_line_terminators_are_not_skipped(spark):
    good = "\t".join("12345678")
    cases = {good + "\t\r": "width", good + "\x85": "bad_field", good + " ": "bad_field", " ": "width",
             good + "\r": None, good + "\t\t": None, "\t": "empty"}
    rows = spark.createDataFrame([("profile_core", text) for text in cases], "dataset string, line string")
    found = {r.line: r.reason for r in L.parse_lines(rows).collect()}
    assert found == cases


def test_hours_are_utc_in_any_session(spark):
    moment = spark.createDataFrame([(1_767_229_200_000_000 + 1_799_000_000,)], "us long").select(F.timestamp_micros("us").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert moment.select(F.unix_micros(S.utc_hour(F.col("t")))).first()[0] == 1_767_229_200_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_levels_that_differ_in_case_get_their_own_columns(spark, tmp_path):
    rows = spark.createDataFrame([("app", 1), ("App", 2), ("a b", 3), ("a_b", 4), (None, 5)], "channel string, Channel_APP_1 int")
    levels = FE.collect_levels(FE.categorical_levels(rows, ["channel"]))
    FE.flatten(rows, levels).write.parquet(f"{tmp_path}/flat")
    flat = spark.read.parquet(f"{tmp_path}/flat")
    assert len(flat.columns) == 5
    assert all(sum(v is True for v in r) == (r["Channel_APP_1"] < 5) for r in flat.collect())


def test_many_levels(spark):
    rows = spark.range(10_001).select(F.col("id").alias("customer_id"), F.lit(1.0).alias("age"),
                                      F.format_string("v%05d", "id").alias("city"))
    levels = FE.collect_levels(FE.categorical_levels(rows, ["city"]))
    vectors = FE.feature_vectors(rows.where("customer_id in (7, 10000)"),
                                 ["age"], levels, ["city"]).vectors
    found = {r.customer_id: np.flatnonzero(r.features).tolist() for r in vectors.collect()}
    assert found == {7: [0, 8], 10000: [0, 10001]}


def test_every_customer_vector_counts_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    _, vectors, model = customers.segmentation(spark, tables)
    assert sum(model.sizes) == vectors.count()
    shared = vectors.groupBy("customer_id").agg(F.countDistinct("features").alias("n")).where("n > 1")
    assert shared.count() > 0


def test_stored_models_keep_their_cluster_numbers(spark):
    now = dt.datetime(2026, 1, 1)
    wide = [[float(i)] * 8 for i in (0, 10)]
    table = spark.createDataFrame([("gap", "profile_core", 2, wide[0], now), ("gap", "profile_core", 5, wide[1], now),
                                   ("ragged", "profile_core", 0, [1.0], now), ("ragged", "profile_core", 1, wide[0], now)],
                                  "model_id string, dataset string, cluster int, center array<double>, trained_at timestamp")
    models = M.load_models(table)
    assert not models["ragged"].width_ok
    rows = spark.createDataFrame([(1, "profile_core", [9.0] * 8)], "line_id long, dataset string, features array<double>")
    assert M.score(rows, models["gap"].centers, ["line_id"], models["gap"].clusters).first()["cluster"] == 5
    assert M.score_all(rows, [models["gap"]], ["line_id"]).first()["cluster"] == 5


def test_a_pass_without_anchored_centres_skips_the_lookup(spark, monkeypatch):
    points = spark.createDataFrame([(i, [float(i), 0.0], 1, [0]) for i in range(6)],
                                   "point_id long, features array<double>, weight long, canopies array<long>")
    calls = []
    lookup = K.canopy_lookup
    monkeypatch.setattr(K, "canopy_lookup", lambda *a: calls.append(a) or lookup(*a))
    K.lloyd_pass(points, [[0.5, 0.0], [4.5, 0.0]], 2, use_canopies=True)
    assert not calls
    assert K.lloyd_pass(points, [[0.5, 0.0], [4.0, 0.0]], 2, use_canopies=True).counts == [0, 6]
    assert len(calls) == 1


def test_batched_pass_totals_match_the_assignment_table(spark):
    rows = [(i, [float(i % 7), float(i % 3)], i % 4 + 1) for i in range(40)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>, weight long").repartition(5)
    centers = [[1.0, 1.0], [5.0, 0.5], [5.0, 0.5], [90.0, 90.0]]
    for lookup in (None, F.when(F.col("features")[0] == 6, F.lit(3)).otherwise(F.lit(K.NO_CANOPY))):
        batched = K.pass_totals(points, centers, 2, lookup).drop("least_distance")
        plain = K.cluster_totals(K.assign_points(points, centers, lookup), 2).select(batched.columns)
        found, expected = ({r.cluster: r for r in df.collect()} for df in (batched, plain))
        assert found.keys() == expected.keys()
        for j, r in found.items():
            assert r["cost"] == pytest.approx(expected[j]["cost"]) and r["sum"] == expected[j]["sum"]
            assert r[2:5] == expected[j][2:5]
    assert K.pass_totals(points.limit(0), centers, 2).count() == 0
