"""Canopy passes that stay distributed, and training runs that go on in another process."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmenta.functions import kernels
from segmenta.operators import canopy as C
from segmenta.operators import kmeans as K
from segmenta.operators import ranges
from segmenta.plans import training as T
from tests.test_canopy_kmeans import _merged, _ordered, _walk

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def clustered(seed: int, n: int) -> list[tuple[int, list[float]]]:
    """Distinct points of which half lie close together."""
    rng = random.Random(seed)
    return [(i, [rng.gauss(0, 1 if i % 2 else 30), rng.gauss(0, 1 if i % 2 else 30), rng.random()]) for i in range(n)]


@pytest.fixture
def small_blocks(monkeypatch):
    """Prefixes and blocks so small that few points take every distributed path."""
    monkeypatch.setattr(C, "FIRST_PREFIX", 20)
    monkeypatch.setattr(C, "DRIVER_PREFIX", 20)
    monkeypatch.setattr(C, "FEW_CENTRES", 0)
    monkeypatch.setattr(ranges, "LEFT_BLOCK", 40)
    monkeypatch.setattr(ranges, "RIGHT_BLOCK", 25)


@pytest.mark.parametrize("t2", [0.0, 0.7, 12.0])
def test_distributed_rounds_match_the_walk(spark, small_blocks, t2):
    points = clustered(1, 500)
    table = spark.createDataFrame(points, "point_id long, features array<double>").withColumn("priority", C.priority(42))
    centres, members = _walk(_ordered(points, 42), 2 * t2 + 1, t2)
    found, joined = C.one_pass(table, 2 * t2 + 1, t2, 3)
    assert sorted((r["rank"], r["canopy_id"]) for r in found.collect()) == [(i + 1, p) for i, (p, _) in enumerate(centres)]
    got = {(r["canopy_id"], r["point_id"]): r["distance"] for r in joined.collect()}
    assert got == pytest.approx(members)


def test_crowded_cells_are_split(spark, small_blocks):
    table = spark.createDataFrame([(i, [0.5 + i / 1e6], 0) for i in range(400)], "point_id long, features array<double>, grp int")
    sizes, whole = ranges.in_range(table, table, "grp", 1.0, _block_sizes, "lefts int, rights int")
    rows = sizes.collect()
    assert not whole and sum(r["lefts"] * r["rights"] for r in rows) == 400 * 400
    assert max(r["lefts"] for r in rows) < 80 and max(r["rights"] for r in rows) < 50


def _block_sizes(left, right):
    return pa.table({"lefts": pa.array([len(left)], pa.int32()), "rights": pa.array([len(right)], pa.int32())})


def test_written_canopies_are_read_back(spark, tmp_path):
    points = clustered(2, 300)
    table = spark.createDataFrame([(*p, 1) for p in points], "point_id long, features array<double>, weight long")
    C.merge_canopies(table.withColumn("priority", C.priority(42)), 25.0, 12.0, 3, 4, folder=f"{tmp_path}/run")
    found = C.open_canopies(spark, f"{tmp_path}/run")
    centres, pairs = _merged(points, 25.0, 12.0, 42, 4)
    assert [r["canopy_id"] for r in found.centers.orderBy("center_rank").collect()] == centres
    assert {(r["canopy_id"], r["point_id"]) for r in found.members.collect()} == pairs
    assert found.points.count() == 300


RESUME = """
import json, sys
from pyspark.sql import SparkSession
from segmenta.operators import canopy
from segmenta.plans import training

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
canopy.merge_canopies = None
model = training.train(spark, sys.argv[1], **training.DEFAULTS, state_dir=sys.argv[2])
print("MODEL", json.dumps([model.iterations, model.sizes, model.centers]))
"""


def test_training_goes_on_in_another_process(spark, sf0001, tmp_path):
    state = f"{tmp_path}/state"
    part = T.train(spark, sf0001, **T.DEFAULTS, state_dir=state, stop_after=2)
    assert part.iterations == 2
    out = subprocess.run([sys.executable, "-c", RESUME, sf0001, state, f"{tmp_path}/checkpoints"], cwd=REPO, capture_output=True,
                         text=True, timeout=600, env={**os.environ, "PYTHONPATH": REPO})
    assert "MODEL" in out.stdout, out.stderr[-2000:]
    iterations, sizes, centers = json.loads(out.stdout.split("MODEL")[1])
    whole = T.train(spark, sf0001, **T.DEFAULTS)
    assert (iterations, sizes) == (whole.iterations, whole.sizes)
    assert [c for row in centers for c in row] == pytest.approx([c for row in whole.centers for c in row])
    with pytest.raises(ValueError, match="other parameters"):
        T.train(spark, sf0001, **{**T.DEFAULTS, "k": 5}, state_dir=state)


def test_a_lookup_joins_nothing(spark, sf0001):
    plan = T.canopy_lookup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert T.canopy_lookup(spark, sf0001).where(F.col("lookup") >= 0).count() > 0


def test_few_centres_are_met_without_a_shuffle(spark):
    table = spark.createDataFrame(clustered(3, 300), "point_id long, features array<double>").withColumn("priority", C.priority(42))
    centres, members = C.local_canopies(table, 25.0, 12.0, 3, 4)
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "CoGroup" not in plan
    assert {r["canopy_id"] for r in members.collect()} == {r["canopy_id"] for r in centres.collect()}


def test_many_centres_merge_to_the_same_canopies(spark, small_blocks, tmp_path):
    points = clustered(4, 300)
    table = spark.createDataFrame(points, "point_id long, features array<double>").withColumn("priority", C.priority(42))
    found = C.merge_canopies(table, 25.0, 12.0, 3, 4, folder=f"{tmp_path}/run")
    assert {(r["canopy_id"], r["point_id"]) for r in found.members.collect()} == _merged(points, 25.0, 12.0, 42, 4)[1]


@pytest.mark.parametrize("step", ["centres", "members"])
def test_canopy_kernels_stay_small(step):
    x = np.random.default_rng(5).normal(size=(6000, 4)) * 30
    tracemalloc.start()
    if step == "centres":
        kernels.greedy_centres(x, 25.0)
    else:
        batch = pa.table({"grp": pa.array(np.zeros(6000, np.int32)), "point_id": np.arange(6000), "features": list(x)}).to_batches()
        few = {0: (np.arange(2000), x[:2000])}
        assert sum(b.num_rows for b in C._members_of_few(few, 26.0, 25.0, 4)(batch)) >= 6000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_a_sweep_unpacks_its_points_once(spark, sf0001, monkeypatch):
    packed, pack = [], K.pack
    monkeypatch.setattr(K, "pack", lambda *a: packed.append(a) or pack(*a))
    rows = {r["k"]: r for r in T.elbow_sweep(spark, sf0001).collect()}
    assert len(packed) == 1
    alone = T.train(spark, sf0001, **{**T.DEFAULTS, "k": 4})
    assert rows[4]["iterations"] == alone.iterations
    assert rows[4]["cost"] == pytest.approx(K.squared_cost(T.feed(spark, sf0001, "profile_core").points, alone.centers).first()["cost"])
