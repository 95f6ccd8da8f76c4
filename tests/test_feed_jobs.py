"""Feed centroids, training resumption and stored-model checks against plain rebuilds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from segmenta.plans import feeds, models, training


def test_feed_centroid_is_weighted_point_mean(spark, sf0001):
    pts = feeds.distinct_points(spark, sf0001).toPandas()
    got = {r["dataset"]: r for r in feeds.feed_centroid(spark, sf0001).collect()}
    for ds, g in pts.groupby("dataset"):
        x = np.stack(g["features"].values)
        w = g["weight"].to_numpy(dtype=float)
        want = (x * w[:, None]).sum(0) / w.sum()
        assert np.allclose(got[ds]["centroid"], want, rtol=1e-12, atol=1e-9)
        assert got[ds]["points"] == len(g) and got[ds]["lines"] == int(w.sum())


def test_resumed_training_equals_uninterrupted(spark, sf0001):
    whole = {r["cluster"]: r for r in training.train_canopy_kmeans(spark, sf0001).collect()}
    resumed = {r["cluster"]: r for r in training.resume_training(spark, sf0001, stop_after=1).collect()}
    assert whole.keys() == resumed.keys()
    for j, r in whole.items():
        assert (resumed[j]["size"], resumed[j]["iterations"]) == (r["size"], r["iterations"])
        assert resumed[j]["center"] == pytest.approx(r["center"], rel=1e-12, abs=1e-9)


def test_elbow_costs_match_their_models(spark, sf0001):
    f = training.feed(spark, sf0001, "profile_core").points.toPandas()
    x = np.stack(f["features"].values)
    w = f["weight"].to_numpy(dtype=float)
    rows = {r["k"]: r for r in training.elbow_sweep(spark, sf0001).collect()}
    assert sorted(rows) == list(range(2, 11))
    for k in (2, 5):
        model = training.train(spark, sf0001, **{**training.DEFAULTS, "k": k})
        c = np.array(model.centers)
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).min(1)
        assert rows[k]["cost"] == pytest.approx(float((w * d2).sum()), rel=1e-9)
        assert rows[k]["iterations"] == model.iterations


def test_validate_models_against_pandas(spark, sf0001):
    raw = pd.read_parquet(os.path.join(sf0001, "model_centers.parquet"))
    widths = {"profile_core": 8, "profile_keyed": 6, "usage_wide": 32}
    got = {r["model_id"]: r for r in models.validate_models(spark, sf0001).collect()}
    assert set(got) == set(raw["model_id"])
    for model_id, g in raw.groupby("model_id"):
        r = got[model_id]
        centres = [list(c) for c in g["center"]]
        clusters = sorted(g["cluster"])
        assert r["k"] == len(g)
        assert r["clusters_ok"] == (clusters == list(range(len(g))))
        assert r["dataset"] == (g["dataset"].iloc[0] if g["dataset"].nunique() == 1 else None)
        common = len(centres[0]) if len({len(c) for c in centres}) == 1 else None
        assert r["width"] == common
        assert r["width_ok"] == (common is not None and widths.get(r["dataset"]) == common)
        assert r["finite_ok"] == all(v is not None and math.isfinite(v) for c in centres for v in c)
        pairs = sum(1 for i in range(len(centres)) for j in range(i + 1, len(centres)) if centres[i] == centres[j])
        assert r["identical_pairs"] == pairs
    assert got["core_k4_tied"]["identical_pairs"] >= 1
