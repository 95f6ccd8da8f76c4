"""Feed, canopy, training, model and customer reports against plain rebuilds in Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from segmenta.plans import customers, feeds, folders, models, training
from segmenta.sources import lines as L
from tests.test_canopy_kmeans import SEED, SHARDS, T1, T2, _dist, _md5, _merged, _ordered, _walk

K = 6


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_root):
    """Points of a feed, its canopies and the first assignment, all built one point at a time."""
    tables = os.path.join(data_root, request.param)
    rows = training.feed(spark, tables, "profile_core").points.collect()
    vector = {r["point_id"]: [float(x) for x in r["features"]] for r in rows}
    weight = {r["point_id"]: r["weight"] for r in rows}
    ranked, pairs = _merged(list(vector.items()), T1, T2, SEED, SHARDS)
    start = sorted(vector, key=lambda p: _md5(f"init:{SEED}:{p}"))[:K]
    members = defaultdict(set)
    for c, p in pairs:
        members[c].add(p)
    anchored = {c: min(j for j, p in enumerate(start) if p in own) for c, own in members.items() if own & set(start)}
    assigned = {}
    for p, v in vector.items():
        shared = [anchored[c] for c in anchored if p in members[c]]
        apart = [_dist(v, vector[s]) for s in start]
        j = min(shared) if shared else apart.index(min(apart))
        assigned[p] = (j, apart[j], bool(shared), apart.index(min(apart)), min(apart))
    return SimpleNamespace(tables=tables, vector=vector, weight=weight, ranked=ranked, members=members, start=start, assigned=assigned)


def close(got, want):
    """Equal rows but for rounding, in any order."""
    def key(row):
        return tuple(str(round(x, 5) if isinstance(x, float) else x) for x in row if not isinstance(x, list))

    def flat(rows):
        return [x for row in sorted(map(list, rows), key=key) for x in (y for v in row for y in (v if isinstance(v, list) else [v]))]

    got, want = flat(got), flat(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == (pytest.approx(b, rel=1e-9, abs=1e-7) if isinstance(b, float) else b)


def test_canopy_jobs(spark, case):
    points = list(case.vector.items())
    centres, members = _walk(_ordered(points, SEED), T1, T2)
    close(training.canopy_centers(spark, case.tables).collect(),
          [(p, _md5(f"{SEED}:{p}"), i + 1, v) for i, (p, v) in enumerate(centres)])
    close(training.canopy_members(spark, case.tables).collect(), [(*pair, d) for pair, d in members.items()])
    local = []
    for s in range(SHARDS):
        own = _walk(_ordered([(p, v) for p, v in points if p % SHARDS == s], SEED), T1, T2)[1]
        local += [(s, c, p, c == p, d) for (c, p), d in own.items()]
    close(training.local_canopies(spark, case.tables).collect(), local)
    close(training.merge_canopies(spark, case.tables).select("canopy_id", "point_id", "center_rank").collect(),
          [(c, p, i + 1) for i, c in enumerate(case.ranked) for p in case.members[c]])


def test_canopy_reports(spark, case):
    v, w = case.vector, case.weight
    close(training.canopy_sizes(spark, case.tables).collect(),
          [(c, i + 1, v[c], len(case.members[c]), sum(w[p] for p in case.members[c])) for i, c in enumerate(case.ranked)])
    number = Counter(p for own in case.members.values() for p in own)
    by_number = defaultdict(list)
    for p, n in number.items():
        by_number[n].append(p)
    close(training.canopy_overlap(spark, case.tables).collect(), [(n, len(ps), sum(w[p] for p in ps)) for n, ps in by_number.items()])
    reach = {c: [_dist(v[c], v[p]) for p in case.members[c]] for c in case.ranked}
    close(training.canopy_member_reach(spark, case.tables).collect(),
          [(c, max(d), sum(x > T1 for x in d), max(d) <= 2 * T1) for c, d in reach.items()])
    sweep = []
    for t2 in (100.0, 200.0, 400.0, 800.0, 1600.0):
        centres, members = _walk(_ordered(list(v.items()), SEED), 2 * t2, t2)
        sweep.append((t2, 2 * t2, len(centres), len(members), len(members) / len(v)))
    close(training.canopy_threshold_sweep(spark, case.tables).collect(), sweep)


def test_first_pass_jobs(spark, case):
    v, w, a = case.vector, case.weight, case.assigned
    close(training.canopy_lookup(spark, case.tables).collect(), [(p, j if via else -1) for p, (j, _, via, *_) in a.items()])
    close(training.assign_points(spark, case.tables).collect(), [(p, j, d, via, w[p]) for p, (j, d, via, *_) in a.items()])
    close(training.canopy_shortcut_audit(spark, case.tables).collect(),
          [(p, j, d, nj, nd, w[p]) for p, (j, d, via, nj, nd) in a.items() if via and d > nd])
    close(training.assignment_cost(spark, case.tables).collect(),
          [(sum(w[p] * x[1] for p, x in a.items()), sum(w.values()), sum(w[p] for p, x in a.items() if x[2]))])
    totals, steps = [], []
    for j, s in enumerate(case.start):
        own = [p for p, x in a.items() if x[0] == j]
        count, total = sum(w[p] for p in own), [float(sum(w[p] * v[p][i] for p in own)) for i in range(8)]
        new = [t / count for t in total] if own else v[s]
        steps.append((j, v[s], new, count, _dist(v[s], new)))
        if own:
            totals.append((j, total, count, sum(w[p] * a[p][1] for p in own)))
    close(training.cluster_totals(spark, case.tables).collect(), totals)
    close(training.lloyd_step(spark, case.tables).collect(), steps)
    history = training.training_history(spark, case.tables).orderBy("pass").collect()
    first = history[0]
    assert first["movement"] == pytest.approx(sum(s[4] for s in steps)) and first["empty_clusters"] == K - len(totals)
    assert first["via_canopy_lines"] == sum(w[p] for p, x in a.items() if x[2])
    assert first["not_nearest_lines"] == sum(w[p] for p, x in a.items() if x[1] > x[4])
    assert [r["pass"] for r in history] == list(range(1, len(history) + 1)) and all(r["movement"] >= 1e-4 for r in history[:-1])


def test_feed_reports(spark, case):
    lines = L.training_lines(feeds.vector_lines(spark, case.tables), ("file_name",)).toPandas()
    files, drift = [], []
    for ds, feed in lines.groupby("dataset"):
        mean = np.stack(feed["features"]).mean(0)
        own = [(ds, name, np.stack(f["features"]).mean(0), len(f)) for name, f in feed.groupby("file_name")]
        files += [(d, name, c.tolist(), n) for d, name, c, n in own]
        order = sorted(own, key=lambda r: (-_dist(r[2], mean), r[1]))
        drift += [(d, name, n, float(_dist(c, mean)), i + 1) for i, (d, name, c, n) in enumerate(order)]
    close(feeds.file_centroids(spark, case.tables).select("dataset", "file_name", "centroid", "lines").collect(), files)
    found = feeds.centroid_drift(spark, case.tables)
    close(found.select("dataset", "file_name", "lines", "drift", "rank").collect(), drift)
    assert all(f"dt={r['export_day']}" in r["file_name"] for r in found.collect())
    exact = lines.groupby("dataset")["features"].agg([lambda s: len({tuple(x + 0.0 for x in v) for v in s}), "size"])
    for r in feeds.approx_distinct_points(spark, case.tables).collect():
        points, n = exact.loc[r["dataset"]]
        assert r["lines"] == n and abs(r["approx_points"] - points) <= 0.02 * points


def test_model_reports(spark, case):
    stored = pd.read_parquet(os.path.join(case.tables, "model_centers.parquet"))
    lines = L.training_lines(feeds.vector_lines(spark, case.tables)).toPandas()
    nearest, profiles = {}, []
    for model, centres in stored.sort_values("cluster").groupby("model_id"):
        x = np.stack(lines[lines["dataset"] == centres["dataset"].iloc[0]]["features"])
        d = np.sqrt(((x[:, None] - np.stack(centres["center"])[None]) ** 2).sum(-1))
        nearest[model] = d.argmin(1)
        for j in np.unique(nearest[model]):
            own = nearest[model] == j
            profiles.append((model, int(j), x[own].mean(0).tolist(), int(own.sum()), float(d[own, j].mean()), float(d[own, j].max())))
    close(models.cluster_profiles(spark, case.tables).collect(), profiles)
    both = Counter(zip(nearest["core_k6_2025_12"].tolist(), nearest["core_k3_2025_11"].tolist()))
    of_a = Counter(nearest["core_k6_2025_12"].tolist())
    close(models.compare_models(spark, case.tables).collect(), [(a, b, n, n / of_a[a]) for (a, b), n in both.items()])
    scores = models.point_center_scores(spark, case.tables).where("model_id = 'core_k3_2025_11'").collect()
    expected = []
    for j, c in enumerate(stored[stored["model_id"] == "core_k3_2025_11"].sort_values("cluster")["center"]):
        for p, v in case.vector.items():
            norms = math.hypot(*v) * math.hypot(*c)
            expected.append(("core_k3_2025_11", p, j, _dist(v, c), float(np.dot(v, c) / norms) if norms else None))
    close(scores, expected)


def test_customer_reports(spark, case):
    attrs = pd.read_parquet(os.path.join(case.tables, "customer_attrs.parquet"))
    for r in customers.approx_attribute_quantiles(spark, case.tables).collect():
        values = np.sort(attrs[r["attribute"]].dropna().to_numpy())
        low, high = np.searchsorted(values, r["value"], "left") + 1, np.searchsorted(values, r["value"], "right")
        assert r["n"] == len(values) and low <= high
        assert max(low - r["q"] * r["n"], r["q"] * r["n"] - high, 0) <= 0.01 * r["n"]
    found = customers.check_catalog_columns(spark, case.tables).toPandas()
    for _, rows in found.groupby("catalog"):
        named = rows[rows["position"] < len(attrs.columns)].sort_values("position")
        assert named["column_name"].tolist() == attrs.columns.tolist() and rows["catalog_ok"].nunique() == 1
        assert (rows["matches"] == (rows["catalog_name"].notna() & (rows["catalog_name"] == rows["column_name"]))).all()
    assert found.groupby("catalog")["catalog_ok"].first().to_dict() == {
        "customer_attrs_v1": True, "customer_attrs_v2": True, "customer_attrs_draft": False}


def test_segment_mix_counts_every_customer(spark, sf0001):
    mix = customers.customer_segment_mix(spark, sf0001).toPandas()
    kept = customers.customer_feature_vectors(spark, sf0001).count()
    for attribute in ("city", "channel"):
        own = mix[mix["attribute"] == attribute]
        assert own["customers"].sum() == kept
        assert own.groupby("cluster")["share"].sum().to_numpy() == pytest.approx(1.0)


def test_levels_that_share_a_column_fail(spark, tmp_path):
    rows = [(1, *[1.0] * 6, city, "web", None, None, None) for city in ("a b", "a_b")]
    names = "customer_id long, age double, income double, tenure_months double, visits_30d double, spend_90d double, returns_ratio double"
    table = spark.createDataFrame(rows, f"{names}, city string, channel string, loyalty_tier string, signup_at timestamp, notes string")
    table.write.parquet(f"{tmp_path}/customer_attrs.parquet")
    lines = [(i, "customer_attrs_v1", i + 1, f"{c},{int(c in ('age', 'city'))},{int(c == 'city')}") for i, c in enumerate(table.columns)]
    (spark.createDataFrame(lines, "catalog_line_id long, catalog string, line_no int, line string")
     .write.parquet(f"{tmp_path}/attribute_catalog.parquet"))
    with pytest.raises(PySparkException, match="city_a_b"):
        customers.categorical_levels(spark, str(tmp_path)).collect()


def test_plain_text_without_ids(spark, tmp_path):
    # Made-up lines: two groups of points, equal vectors written differently, and lines that cannot be used.
    good = ["0\t0", "0\t1", "10\t10", "10\t11\r", " 0.0\t-0", "11\t10"]
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_bytes(("\n".join([*good, "1\t2\t3", "\\N\t1", "x", "", "NaN\t1"]) + "\n").encode())
    out = f"{tmp_path}/out"
    rows = folders.cluster_plain_folder(spark, f"{tmp_path}/text", k=2, t1=5.0, t2=2.0, output_dir=out, line_end="\n").orderBy("point_id").collect()
    assert [(r["point_id"], r["features"], r["lines"]) for r in rows] == [
        (0, [0.0, 0.0], 2), (1, [0.0, 1.0], 1), (2, [10.0, 10.0], 1), (3, [10.0, 11.0], 1), (4, [11.0, 10.0], 1)]
    assert len({r["cluster"] for r in rows[:2]}) == len({r["cluster"] for r in rows[2:]}) == 1 and rows[0]["cluster"] != rows[2]["cluster"]
    assert rows[0]["distance"] == pytest.approx(1 / 3)
    reasons = Counter(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == {"width": 2, "bad_field": 1, "empty": 1, "non_finite": 1}
    assert spark.read.parquet(f"{out}/centers").count() == 2
