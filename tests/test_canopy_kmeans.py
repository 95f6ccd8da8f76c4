"""Canopy passes, their merge and canopy-assisted k-means against a sequential walk.

The reference walk below follows the rules one point at a time in plain Python; the
distributed jobs must give the same centres, memberships and trained model.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from segmenta.operators import canopy as C
from segmenta.operators import kmeans as K
from segmenta.plans import training as T

T1, T2, SEED, SHARDS = 900.0, 400.0, 42, 8


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _dist(a, b) -> float:
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def _walk(points, t1, t2):
    """One canopy pass over ``(point_id, vector)`` already in priority order."""
    centres, members = [], {}
    for pid, v in points:
        ds = [_dist(v, c) for _, c in centres]
        retire = next((i for i, d in enumerate(ds) if d < t2), None)
        if retire is None:
            centres.append((pid, v))
            members[(pid, pid)] = 0.0
            continue
        for i in range(retire + 1):
            if ds[i] <= t1:
                members[(centres[i][0], pid)] = ds[i]
    return centres, members


def _ordered(points, seed):
    return [(pid, v) for _, pid, v in sorted((_md5(f"{seed}:{pid}"), pid, v) for pid, v in points)]


def _merged(points, t1, t2, seed, shards):
    local_centres, local_members = [], {}
    for s in range(shards):
        cs, ms = _walk(_ordered([(p, v) for p, v in points if p % shards == s], seed), t1, t2)
        local_centres += cs
        local_members.update(ms)
    g_centres, g_members = _walk(_ordered(local_centres, seed), t1, t2)
    by_local: dict[int, set[int]] = {}
    for (cid, pid) in local_members:
        by_local.setdefault(cid, set()).add(pid)
    pairs = set()
    for (gid, lid) in g_members:
        pairs |= {(gid, pid) for pid in by_local[lid]}
    return [pid for pid, _ in g_centres], pairs


def _train(points, weights, pairs, k, seed, max_iterations, epsilon):
    order = sorted(points, key=lambda pv: _md5(f"init:{seed}:{pv[0]}"))
    centres = [list(v) for _, v in order[:k]]
    canopies_of: dict[int, set[int]] = {}
    members_of: dict[int, set[int]] = {}
    for cid, pid in pairs:
        canopies_of.setdefault(pid, set()).add(cid)
        members_of.setdefault(cid, set()).add(pid)
    vec = dict(points)
    movement, done, sizes = math.inf, 0, [0] * k
    while done < max_iterations and movement >= epsilon:
        anchored = {}
        for cid, pids in members_of.items():
            hits = [j for j, c in enumerate(centres) for p in pids if list(vec[p]) == c]
            if hits:
                anchored[cid] = min(hits)
        sums = [np.zeros(len(centres[0])) for _ in range(k)]
        counts = [0] * k
        for pid, v in points:
            shared = [anchored[c] for c in canopies_of.get(pid, ()) if c in anchored]
            if shared:
                j = min(shared)
            else:
                ds = [_dist(v, c) for c in centres]
                j = ds.index(min(ds))
            sums[j] += weights[pid] * np.asarray(v)
            counts[j] += weights[pid]
        new = [list(sums[j] / counts[j]) if counts[j] else centres[j] for j in range(k)]
        movement = sum(_dist(a, b) for a, b in zip(centres, new))
        centres, sizes, done = new, counts, done + 1
    return centres, sizes, done


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def core(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    f = T.feed(spark, tables, "profile_core")
    rows = f.points.collect()
    points = [(r["point_id"], [float(x) for x in r["features"]]) for r in rows]
    weights = {r["point_id"]: r["weight"] for r in rows}
    return tables, f, points, weights


def test_one_pass(core):
    _, f, points, _ = core
    centres, members = _walk(_ordered(points, SEED), T1, T2)
    pts = T.points_with_priority(f, SEED)
    got_c, got_m = C.one_pass(pts, T1, T2, f.width)
    got_centres = sorted((r["rank"], r["canopy_id"]) for r in got_c.collect())
    assert got_centres == [(i + 1, pid) for i, (pid, _) in enumerate(centres)]
    got = {(r["canopy_id"], r["point_id"]): r["distance"] for r in got_m.collect()}
    assert set(got) == set(members)
    for key, d in members.items():
        assert got[key] == pytest.approx(d, abs=1e-9)


def test_merge(core):
    _, f, points, _ = core
    centres, pairs = _merged(points, T1, T2, SEED, SHARDS)
    cans = C.merge_canopies(T.points_with_priority(f, SEED), T1, T2, f.width, SHARDS)
    got_centres = sorted((r["center_rank"], r["canopy_id"]) for r in cans.centers.collect())
    assert got_centres == [(i + 1, pid) for i, pid in enumerate(centres)]
    assert {(r["canopy_id"], r["point_id"]) for r in cans.members.collect()} == pairs


def test_training(core):
    tables, f, points, weights = core
    _, pairs = _merged(points, T1, T2, SEED, SHARDS)
    centres, sizes, done = _train(points, weights, pairs, 6, SEED, 10, 1e-4)
    model = T.train(f.points.sparkSession, tables, dataset="profile_core", k=6, t1=T1, t2=T2, max_iterations=10,
                    epsilon=1e-4, seed=SEED, n_shards=SHARDS)
    assert (model.iterations, model.sizes) == (done, sizes)
    for got, want in zip(model.centers, centres):
        assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_plain_passes_without_canopies(core):
    _, f, points, weights = core
    start = K.centers_list(K.sample_centers(f.points, 4, SEED))
    model = K.fit(f.points, None, start, f.width, 3, 0.0)
    centres, sizes, done = _train(points, weights, set(), 4, SEED, 3, 0.0)
    assert (model.iterations, model.sizes) == (done, sizes)
    for got, want in zip(model.centers, centres):
        assert got == pytest.approx(want, rel=1e-9, abs=1e-9)
