"""Exact clustering and ranked search against plain rebuilds on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from segmenta.llm.centroids import cluster_vectors
from segmenta.llm.ranked import rank_documents


def plain_clusters(rows, k, width, rounds, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None),
                   key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    return [(i, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for i, c, d in found]


def test_clusters_match_a_plain_rebuild(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for i in range(700)]
    rows += [(7, rows[7][1]), (8, [0.0] * 6), (9, [0.0] * 6), (None, [0.5] * 6), (-3, [-0.0] * 6), (900, [2000.0, *[0.0] * 5])]
    # Left out: other widths, missing vectors, and components that are null or not finite.
    rows += [(901, None), (902, []), (903, [1.0] * 5), (904, [1.0] * 7), (905, [None] * 6), (906, [math.nan] * 6),
             (907, [math.inf, *[0.0] * 5])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "id long, vector array<double>, cluster string").repartition(5)
    found = cluster_vectors(table, k=7, width=6, rounds=4).collect()
    assert sorted(((r["id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], tuple(r["centroid"])) for r in found),
                  key=str) == sorted(plain_clusters(rows, 7, 6, 4, 1024, 3), key=str)


def test_fewer_vectors_than_clusters_and_none(spark):
    schema = "id long, vector array<float>"
    two = cluster_vectors(spark.createDataFrame([(1, [0.0]), (2, [5.0])], schema), k=8, width=1).collect()
    assert sorted((r["id"], r["distance"]) for r in two) == [(1, 0), (2, 0)] and len({r["cluster"] for r in two}) == 2
    assert cluster_vectors(spark.createDataFrame([], schema), k=8, width=1).count() == 0
    huge = cluster_vectors(spark.createDataFrame([(1, [3e38]), (2, [-3e38]), (3, [0.0])], schema), k=1, width=1)
    assert all(r["distance"] >= 0 for r in huge.collect())


def plain_terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_ranking(items, documents, k):
    held = [(i, Counter(plain_terms(t))) for i, t in documents]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in held:
            length = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in plain_terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_ranked_search_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)] + ["Straße", "ÀB", "x-y", "Ab.C", "\x00"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for i in rng.sample(range(-500, 5000), 600)]
    documents += [documents[3], (documents[4][0], "w1 w2 w3"), (None, "w5 w7 w9"), (9001, None), (9002, ""), (9003, " .- "),
                  (9004, " ".join(rng.choices(words, k=40_000)))] + [(i, "w1 w2 same") for i in range(6000, 6030)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "nowhere"), (103, "same"), (3, "w1 W1 w1"), (None, "w5 w7")]
    docs = spark.createDataFrame([(*r, "clash") for r in documents], "doc_id long, text string, item_no string").repartition(3)
    table = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    # Small parts make a task carry what it found from part to part.
    for block_bytes, part_postings in ((1 << 20, 1 << 19), (300, 500)):
        found = rank_documents(table, docs, 10, block_bytes, part_postings)
        assert sorted(((r["item"]["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect()), key=str) \
            == sorted(plain_ranking(items, documents, 10), key=str)


def test_ranked_search_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert rank_documents(empty, some).count() == 0 and rank_documents(some, empty).count() == 0
