"""Sampled distance quantiles against every pair, computed by brute force."""

from __future__ import annotations

import numpy as np

from segmenta.plans import training as T


def test_rank_error_within_bound(spark, sf0001):
    res = T.approx_distance_quantiles(spark, sf0001).toPandas()
    assert sorted(res["q"].unique()) == sorted(T.DISTANCE_QUANTILES)
    for ds, rows in res.groupby("dataset"):
        x = np.stack(T.feed(spark, sf0001, ds).points.toPandas()["features"].values)
        n = len(x)
        upper = np.triu_indices(n, 1)
        d = np.sort(np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))[upper])
        total = len(d)
        for _, r in rows.iterrows():
            assert r["pairs"] == total
            tol = 1e-9 * max(1.0, abs(r["value"]))
            first = np.searchsorted(d, r["value"] - tol, "left") + 1
            last = np.searchsorted(d, r["value"] + tol, "right")
            assert last >= first, f"{ds} q={r['q']}: {r['value']} is not a pair distance"
            target = r["q"] * total
            assert first - 0.005 * total <= target <= last + 0.005 * total, (ds, r["q"], first, last, target)
