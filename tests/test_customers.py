"""Customer feature vectors and segmentation against a plain pandas rebuild."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest

from segmenta.plans import customers


def _catalog(tables: str, name: str) -> tuple[list[str], list[str]]:
    cat = pd.read_parquet(os.path.join(tables, "attribute_catalog.parquet"))
    cat = cat[cat["catalog"] == name].sort_values("line_no")
    numeric, categorical = [], []
    for line in cat["line"]:
        fields = [f.strip() for f in line.split(",")]
        if len(fields) != 3 or fields[1] != "1":
            continue
        (categorical if fields[2] == "1" else numeric).append(fields[0])
    return numeric, categorical


def _expected(tables: str) -> tuple[Counter, list[str]]:
    numeric, categorical = _catalog(tables, customers.DEFAULT_CATALOG)
    attrs = pd.read_parquet(os.path.join(tables, "customer_attrs.parquet"))
    levels = {a: sorted(v for v in attrs[a].dropna().unique()) for a in categorical}
    names = list(numeric) + [f"{a}_{v.replace(' ', '_')}" for a in categorical for v in levels[a]]
    rows = attrs.drop_duplicates()
    out = Counter()
    for rec in rows.to_dict("records"):
        nums = [rec[n] for n in numeric]
        if any(v is None or pd.isna(v) or math.isinf(v) for v in nums):
            continue
        vec = [float(v) for v in nums]
        for a in categorical:
            vec += [1.0 if rec[a] is not None and rec[a] == v else 0.0 for v in levels[a]]
        out[(int(rec["customer_id"]), tuple(vec))] += 1
    return out, names


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feature_vectors_match_pandas(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected, names = _expected(tables)
    got_df = customers.customer_feature_vectors(spark, tables)
    rows = got_df.collect()
    got = Counter((r["customer_id"], tuple(float(v) for v in r["features"])) for r in rows)
    assert got == expected
    assert all(list(r["feature_names"]) == names for r in rows)


def test_segment_customers_labels_every_vector(spark, sf0001):
    vectors = customers.customer_feature_vectors(spark, sf0001)
    segments = customers.segment_customers(spark, sf0001)
    assert segments.count() == vectors.count()
    assert segments.where("cluster < 0 OR cluster >= 5 OR distance < 0").count() == 0
