"""Refreshed and compared models, models on named columns, and buyers, against plain rebuilds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from segmenta.plans import buyers, catalogued, customers, models, training
from segmenta.session import read_table
from segmenta.sources import lines as L


def _distances(x, centers):
    return np.sqrt(((np.asarray(x)[:, None, :] - np.asarray(centers)[None]) ** 2).sum(2))


def test_refreshed_models_continue_from_the_stored_centres(spark, sf0001, tmp_path):
    got = defaultdict(list)
    for r in models.refresh_stored_models(spark, sf0001, str(tmp_path)).orderBy("model_id", "cluster").collect():
        got[r["model_id"]].append(r)
    stored = models.M.load_models(read_table(spark, sf0001, "model_centers"))
    assert set(got) == set(stored)
    for name, rows in got.items():
        p = training.feed(spark, sf0001, stored[name].dataset).points.toPandas()
        x, w = np.stack(p["features"]), p["weight"].to_numpy()
        c, passes, moved = np.array(stored[name].centers), 0, np.inf
        while passes < 10 and moved >= 1e-4:
            near = _distances(x, c).argmin(1)
            new = np.array([np.average(x[near == j], 0, w[near == j]) if (near == j).any() else c[j] for j in range(len(c))])
            moved, c, passes = np.sqrt(((new - c) ** 2).sum(1)).sum(), new, passes + 1
        assert [r["size"] for r in rows] == [w[near == j].sum() for j in range(len(c))]
        assert {r["iterations"] for r in rows} == {passes}
        np.testing.assert_allclose([r["center"] for r in rows], c, rtol=1e-9, atol=1e-9)
    assert models.validate_models(spark, str(tmp_path)).where("clusters_ok and width_ok").count() == len(stored)


def test_silhouette_matches_all_pairs(spark, sf0001):
    stored = models.M.load_model(read_table(spark, sf0001, "model_centers"), "keyed_k4_2025_12")
    p = training.feed(spark, sf0001, stored.dataset).points.toPandas()
    x = np.repeat(np.stack(p["features"]), p["weight"], axis=0)
    near = _distances(x, stored.centers).argmin(1)
    square = _distances(x, x) ** 2
    live = np.unique(near)
    total = np.stack([square[:, near == j].sum(1) for j in live], 1)
    size = np.array([(near == j).sum() for j in live])
    at = np.searchsorted(live, near)
    a = total[np.arange(len(x)), at] / np.maximum(size[at] - 1, 1)
    means = total / size
    means[np.arange(len(x)), at] = np.inf
    b = means.min(1)
    s = np.where(size[at] == 1, 0, (b - a) / np.maximum(a, b))
    rows = models.model_silhouette(spark, sf0001).where(f"model_id = '{stored.model_id}'").orderBy("cluster").collect()
    assert [r["lines"] for r in rows] == list(size)
    assert [r["silhouette"] for r in rows] == pytest.approx([s[near == j].mean() for j in live])
    assert {round(r["model_score"], 9) for r in rows} == {round(s.mean(), 9)}


def test_catalogue_names_the_centres(spark, sf0001, tmp_path):
    rows = catalogued.cluster_by_catalog(spark, sf0001, output_dir=str(tmp_path), max_iterations=2).collect()
    attributes = catalogued.feed_attributes(read_table(spark, sf0001, "attribute_catalog"), "usage_wide", "usage_wide")
    used = {(a["name"], a["position"]) for a in attributes if a["flag"] == 1}
    assert {(r["attribute"], r["position"]) for r in rows} == used and len(rows) == 5 * len(used)
    table = {r["line_id"]: list(r["fields"]) for r in spark.read.parquet(f"{tmp_path}/table").collect()}
    lines = L.training_lines(read_table(spark, sf0001, "vector_lines").where("dataset = 'usage_wide'"))
    assert table == {r["line_id"]: r["features"] for r in lines.collect()}
    with pytest.raises(ValueError, match="names 8 fields"):
        catalogued.cluster_by_catalog(spark, sf0001, catalog="profile_core")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_under_a_stored_model(spark, data_root, tmp_path, folder):
    tables = f"{data_root}/{folder}"
    model = read_table(spark, tables, "customer_models").where("model_id = 'customers_k3_2025_11'").orderBy("cluster").toPandas()
    names, want, left_out = list(model["feature_names"][0]), [], 0
    for r in {tuple(map(repr, r)): r for r in read_table(spark, tables, "customer_attrs").collect()}.values():
        row = r.asDict()
        values = {f"{c}_{row[c].replace(' ', '_')}" for c in ("city", "channel", "loyalty_tier") if row[c] is not None}
        x = [row[n] if n in row else float(n in values) for n in names]
        if any(v is None or not np.isfinite(v) for v in x):
            left_out += 1
            continue
        d = _distances([x], model["center"].tolist())[0]
        want.append((row["customer_id"], int(d.argmin()), round(float(d.min()), 5)))
    got = customers.predict_customer_segments(spark, tables, "customers_k3_2025_11", str(tmp_path)).collect()
    assert sorted((r[0], r[1], round(r[2], 5)) for r in got) == sorted(want)
    assert spark.read.parquet(f"{tmp_path}/left_out").first()[0] == left_out


def test_buyers_get_their_nearest_centre(spark, sf0001, tmp_path):
    got = buyers.segment_buyers(spark, sf0001, str(tmp_path)).orderBy("o_custkey").toPandas()
    orders = read_table(spark, sf0001, "orders").toPandas()
    by = orders.groupby("o_custkey")
    want = by["o_totalprice"].agg(["size", "sum"])
    idle = (orders["o_orderdate"].max() - by["o_orderdate"].max()).dt.total_seconds() / 86400
    x = np.stack([want["size"], want["sum"], idle], 1).astype(float)
    np.testing.assert_allclose(got[["orders", "spend", "idle_days"]], x)
    model = spark.read.parquet(f"{tmp_path}/centers").orderBy("cluster").toPandas()
    np.testing.assert_allclose(model["means"][0], x.mean(0))
    np.testing.assert_allclose(model["deviations"][0], x.std(0))
    d = _distances((x - x.mean(0)) / x.std(0), model["center"].tolist())
    np.testing.assert_array_equal(got["cluster"], d.argmin(1))
    np.testing.assert_allclose(got["distance"], d.min(1))
