"""Training on the caller's own vectors and text, stored models, and reports on segments, against plain rebuilds."""

from __future__ import annotations

import os
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from segmenta.plans import models, training
from segmenta.plans.folders import cluster_folder
from segmenta.session import read_table, scratch_path
from segmenta.sources import lines as L


def _nearest(x, centers):
    d = [float(np.sqrt(((np.asarray(x) - np.asarray(c)) ** 2).sum())) for c in centers]
    return d.index(min(d)), min(d)


def test_text_folder_takes_its_width_from_the_lines(spark, tmp_path):
    # Made-up lines: two groups of points, one vector twice, and four lines that cannot be used.
    good = ["1\t0\t0", "2\t0\t1", "3\t10\t10", "4\t10\t11", "5\t0\t0", "5\t11\t10"]
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join([*good, "7\t1\t2\t3", "8\t\\N\t1", "x\t1\t1", "9"]) + "\n")
    out = str(tmp_path / "out")
    rows = cluster_folder(spark, str(folder), k=2, t1=5.0, t2=2.0, output_dir=out).orderBy("center").collect()
    assert [r["lines"] for r in rows] == [3, 3]
    assert rows[0]["center"] == pytest.approx([0, 1 / 3]) and rows[1]["center"] == pytest.approx([31 / 3, 31 / 3])
    assert [r["cost"] for r in rows] == pytest.approx([2 / 3, 4 / 3])
    reasons = Counter(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == {"width": 2, "bad_field": 1, "bad_key": 1}


def test_exported_model_is_scored_and_replaced(spark, sf0001):
    stored = read_table(spark, sf0001, "model_centers")
    first, second = scratch_path(spark, "models"), scratch_path(spark, "models")
    models.export_model(spark, sf0001, first, "mine", earlier=stored, k=3, max_iterations=2)
    table = models.export_model(spark, sf0001, second, "mine", earlier=read_table(spark, first, "model_centers"),
                                k=4, max_iterations=2)
    assert table.where("model_id = 'mine'").count() == 4
    assert table.where("model_id != 'mine'").count() == stored.count()
    os.symlink(os.path.join(sf0001, "vector_lines.parquet"), os.path.join(second.removeprefix("file:"), "vector_lines.parquet"))
    assert {r["cluster"] for r in models.predict_clusters(spark, second, "mine").collect()} <= set(range(4))
    check = models.validate_models(spark, second).where("model_id = 'mine'").first()
    assert check["clusters_ok"] and check["width_ok"] and check["finite_ok"]


def test_new_lines_change_the_next_result(spark, sf0001, tmp_path):
    folder = tmp_path / "vector_lines.parquet"
    folder.mkdir()
    shutil.copyfile(os.path.join(sf0001, "vector_lines.parquet"), folder / "a.parquet")
    before = training.training_lines_table(spark, str(tmp_path)).count()
    one = read_table(spark, sf0001, "vector_lines").limit(1).toPandas().assign(
        line_id=10**9, line_no=10**6, dataset="profile_core", line="\t".join("12345678"))
    spark.createDataFrame(one, read_table(spark, sf0001, "vector_lines").schema).write.mode("append").parquet(str(folder))
    assert training.training_lines_table(spark, str(tmp_path)).count() == before + 1


def test_canopy_quality(spark, sf0001):
    f = training.feed(spark, sf0001, "profile_core")
    centers = training.train(spark, sf0001, **training.DEFAULTS).centers
    points = {r["point_id"]: (_nearest(r["features"], centers)[0], r["weight"]) for r in f.points.collect()}
    lines = defaultdict(Counter)
    for r in training.merge_canopies(spark, sf0001).collect():
        cluster, weight = points[r["point_id"]]
        lines[r["canopy_id"]][cluster] += weight
    want = {}
    for canopy, c in lines.items():
        main = min(c, key=lambda j: (-c[j], j))
        want[canopy] = (sum(c.values()), len(c), main, c[main] / sum(c.values()))
    got = {r["canopy_id"]: (r["member_lines"], r["clusters"], r["main_cluster"], r["share"])
           for r in training.canopy_quality(spark, sf0001).collect()}
    assert got == want


def test_segment_moves(spark, sf0001):
    centers = models.M.load_model(read_table(spark, sf0001, "model_centers"), "keyed_k4_2025_12").centers
    by_customer = defaultdict(list)
    kept = L.kept_lines(read_table(spark, sf0001, "vector_lines")).select("line_id", "exported_at")
    for r in L.read_keyed_points(L.kept_lines(read_table(spark, sf0001, "vector_lines"))).join(kept, "line_id").collect():
        by_customer[r["customer_ref"]].append((r["exported_at"], r["line_id"], _nearest(r["features"], centers)[0]))
    steps, who = Counter(), defaultdict(set)
    for customer, rows in by_customer.items():
        rows.sort()
        for a, b in zip(rows, rows[1:]):
            steps[a[2], b[2]] += 1
            who[a[2], b[2]].add(customer)
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    got = {(r["from_cluster"], r["to_cluster"]): (r["steps"], r["customers"], r["share"])
           for r in models.segment_moves(spark, sf0001).collect()}
    assert got == {k: (n, len(who[k]), n / total[k[0]]) for k, n in steps.items()}


def test_typical_profiles(spark, sf0001):
    model = models.M.load_model(read_table(spark, sf0001, "model_centers"), "core_k6_2025_12")
    near = defaultdict(list)
    for r in training.feed(spark, sf0001, model.dataset).points.collect():
        cluster, distance = _nearest(r["features"], model.centers)
        near[model.clusters[cluster]].append((round(distance, 6), r["point_id"]))
    got = defaultdict(list)
    rows = models.typical_profiles(spark, sf0001).where(f"model_id = '{model.model_id}'").orderBy("cluster", "rank")
    for r in rows.collect():
        got[r["cluster"]].append((round(r["distance"], 6), r["point_id"]))
    assert got == {c: sorted(v)[:10] for c, v in near.items()}
