"""Requested-run validation, batch training of requested runs and the export job."""

from __future__ import annotations

import math
import os

import pytest

from segmenta.plans import runs, training
from segmenta.session import scratch_path

CONFIG_SCHEMA = ("run_id bigint, dataset string, k int, t1 double, t2 double, max_iterations int, "
                 "epsilon double, seed int, n_shards int")
NAN = math.nan


def _same_model(rows, model, k):
    """Same clusters, sizes and passes; centres equal up to the order sums are taken in."""
    assert [(r[0], r[2], r[3]) for r in rows] == [(j, model.sizes[j], model.iterations) for j in range(k)]
    for r in rows:
        assert r[1] == pytest.approx(model.centers[r[0]], rel=1e-12, abs=1e-9)


def test_run_status_first_failing_check(spark):
    rows = [
        (1, "profile_core", 3, 900.0, 400.0, 10, 1e-4, 42, 8),    # ok
        (2, "Profile_core", 3, 900.0, 400.0, 10, 1e-4, 42, 8),    # feed names compare exactly
        (3, "profile_core", None, 900.0, 400.0, 10, 1e-4, 42, 8),
        (4, "profile_core", 0, NAN, NAN, None, None, None, None),  # k is checked first
        (5, "profile_core", 3, 900.0, NAN, 10, 1e-4, 42, 8),
        (6, "profile_core", 3, NAN, 400.0, 10, 1e-4, 42, 8),      # NaN t1 is not above t2
        (7, "profile_core", 3, 400.0, 400.0, 10, 1e-4, 42, 8),
        (8, "profile_core", 3, 900.0, 0.0, None, 1e-4, 42, 8),
        (9, "profile_core", 3, 900.0, 400.0, 0, -1.0, 42, 8),     # zero passes is allowed
        (10, "profile_core", 3, 900.0, 400.0, -2, NAN, 42, 8),
        (11, "profile_core", 3, 900.0, 400.0, 10, 0.0, 42, 0),
        (12, "profile_core", 3, 900.0, 400.0, 10, 0.0, None, 1),
        (13, "usage_wide", 5, 900.0, 400.0, 10, 0.0, 1, 1),       # more clusters than points
        (14, "profile_keyed", 1, 900.0, 400.0, 10, 0.0, 1, 1),    # feed with no points at all
    ]
    configs = spark.createDataFrame(rows, CONFIG_SCHEMA)
    counts = spark.createDataFrame([("profile_core", 100), ("usage_wide", 4)], "dataset string, points bigint")
    got = {r["run_id"]: (r["status"], r["points"]) for r in runs.run_status(configs, counts).collect()}
    assert got == {1: ("ok", 100), 2: ("unknown_feed", None), 3: ("bad_k", 100), 4: ("bad_k", 100),
                   5: ("bad_t2", 100), 6: ("t1_not_above_t2", 100), 7: ("t1_not_above_t2", 100),
                   8: ("bad_iterations", 100), 9: ("bad_epsilon", 100), 10: ("bad_epsilon", 100),
                   11: ("bad_shards", 100), 12: ("bad_seed", 100), 13: ("k_above_points", 4),
                   14: ("k_above_points", 0)}


@pytest.mark.parametrize("params", [{"t1": 700.0}, {"t2": -1.0}, {"k": 0}, {"dataset": "other"},
                                    {"epsilon": NAN}, {"n_shards": 0}])
def test_export_rejects_parameters_before_reading(spark, params):
    with pytest.raises(ValueError):
        runs.cluster_tsv_export(spark, "/nonexistent/tables", **params)


def test_requested_runs_match_single_trainings(spark, sf0001):
    out = scratch_path(spark, "test-requested")
    got = runs.run_requested_trainings(spark, sf0001, output_dir=out)
    status = spark.read.parquet(os.path.join(out, "status"))
    assert status.count() == spark.read.parquet(os.path.join(sf0001, "run_configs.parquet")).count()
    ok = {r["run_id"] for r in status.where("status = 'ok'").collect()}
    assert {r["run_id"] for r in status.where("outcome = 'trained'").collect()} == ok
    configs = {r["run_id"]: r for r in spark.read.parquet(os.path.join(sf0001, "run_configs.parquet")).collect()}
    rows = got.collect()
    assert {r["run_id"] for r in rows} == ok
    for run_id in ok:
        c = configs[run_id]
        model = training.train(spark, sf0001, dataset=c["dataset"], k=c["k"], t1=c["t1"], t2=c["t2"],
                               max_iterations=c["max_iterations"], epsilon=c["epsilon"], seed=c["seed"],
                               n_shards=c["n_shards"])
        mine = sorted((r["cluster"], r["center"], r["size"], r["iterations"]) for r in rows if r["run_id"] == run_id)
        _same_model(mine, model, c["k"])


def test_export_job_writes_every_stage(spark, sf0001):
    out = scratch_path(spark, "test-export")
    centres = runs.cluster_tsv_export(spark, sf0001, output_dir=out, max_iterations=3)
    for part in ("quarantine", "points", "canopy_centers", "canopy_members", "centers"):
        assert spark.read.parquet(os.path.join(out, part)).count() > 0, part
    model = training.train(spark, sf0001, **{**runs.EXPORT_DEFAULTS, "max_iterations": 3})
    got = sorted((r["cluster"], r["center"], r["size"], r["iterations"]) for r in centres.collect())
    _same_model(got, model, 3)
