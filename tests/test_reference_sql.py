"""Each job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from segmenta.plans import customers, feeds, models, runs, streams, training
from segmenta.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

JOBS = {}
for module in (feeds, training, models, customers, runs, streams):
    for name in reference_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf001, name):
    assert name in JOBS, f"no job named {name}"
    assert_same(JOBS[name](spark, sf001), duck(sf001, reference_sql()[name]))
