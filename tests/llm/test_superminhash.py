"""Near duplicates by SuperMinHash against all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from segmenta.llm.superminhash import near_duplicate_documents, signatures
from tests.llm.test_matching import folded, made_up_texts, plain_words


def plain_groups(rows, size=2):
    """``doc_id, n_shingles, component_id, kept`` by comparing every pair of rows with an id."""
    sets = []
    for i, text, *_ in rows:
        words = plain_words(folded(text))
        sets.append((i, {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()))
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if None not in (i, j) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted(((i, len(x), i if i is None else root(i), i is None or root(i) == i) for i, x in sets), key=str)


def copies(seed: int, n: int) -> list[tuple]:
    """A large group of near copies of one text, strangers that share most of it, and texts around one shared passage."""
    rng = random.Random(seed)
    base = [f"b{i}" for i in range(90)]
    rows = []
    for i in range(n):
        words, edits = list(base), rng.choice([2, 4, 5, 6, 9])
        for at in rng.sample(range(90), edits):
            words[at] = f"x{rng.randrange(10**6)}"
        rows.append((10_000 + i, " ".join(words), "clash", 1))
        rows.append((20_000 + i, " ".join([f"y{rng.randrange(10**6)}" for _ in range(rng.randint(2, 20))] + base[:50]), "clash", 1))
    return rows


def groups(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, n string, band int").repartition(6)
    return sorted((tuple(r) for r in near_duplicate_documents(table).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = made_up_texts(seed) + copies(seed, 120)
    # Rows without an id link with nothing; rows that repeat an id count as one document.
    rows += [(None, "b1 b2 b3", "clash", 1), (None, "b1 b2 b3", "clash", 1), rows[20], (rows[21][0], rows[30][1], "clash", 1)]
    assert groups(spark, rows) == plain_groups(rows)


def test_tables_without_text(spark):
    assert groups(spark, []) == []
    assert groups(spark, [(2, None, "", 1), (1, "", "", 1), (3, " \n", "", 1)]) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 3000), dtype=np.uint64)
    b[:2000] = a[:2000]
    row = np.repeat(np.arange(2), 3000)
    found = signatures(row, np.r_[np.sort(a), np.sort(b)], 2, 240)
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.12
    few = signatures(np.zeros(3, np.int64), a[:3], 1, 240)
    assert (few < np.iinfo(np.uint64).max).all() and len(np.unique(few)) == 240
