"""Repeated text, benchmark leaks and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from segmenta.llm.decontamination import find_items
from segmenta.llm.jaccard import near_duplicates
from segmenta.llm.substrings import remove_repeats, words_digest

SCHEMA = "doc_id long, text string, n_words string, document int"


def made_up_texts(seed: int, n: int = 160) -> list[tuple]:
    """Random texts with exact and edited copies, shared passages, odd spacing, nulls and empties."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "the", "é", "naïve", "x.y", "\x00", "a b"]

    def some(k):
        return [rng.choice(vocabulary) for _ in range(k)]

    passages = [some(rng.randint(13, 30)) for _ in range(4)]
    texts: list[str | None] = [None, None, "", " \n\t ", "one", "one", "one two three four", "One two three four"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.25 and len(texts) > 12:
            words = (texts[rng.randrange(8, len(texts))] or "").split()
            for _ in range(rng.randint(0, 3)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind < 0.5:
            words = some(rng.randint(0, 40)) + rng.choice(passages) + some(rng.randint(0, 40))
        elif kind < 0.6:
            words = [rng.choice(vocabulary)] * rng.randint(1, 60)
        else:
            words = some(rng.randint(1, 120))
        texts.append(rng.choice([" ", "\n", "  ", "\t\x0b"]).join(words))
    texts.append(" ".join(some(30000)))
    ids = rng.sample(range(-50, 5000), len(texts))
    return [(i, t, "clash", 1) for i, t in zip(ids, texts)]


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("seed", [1, 2])
def test_remove_repeats_matches_brute_force(spark, seed):
    rows = made_up_texts(seed)
    smallest: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = plain_words(text)
        for j in range(len(w) - 12):
            key = tuple(w[j:j + 13])
            smallest[key] = min(i, smallest.get(key, i))
    expected = {}
    for i, text, *_ in rows:
        w = plain_words(text)
        cut = {k for j in range(len(w) - 12) if smallest[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in cut)
        expected[i] = (len(w), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).select(
        "document.doc_id", "n_words", "n_removed", words_digest(F.col("kept_text").cast("binary")).alias("digest"))
    assert {r[0]: tuple(r[1:]) for r in result.collect()} == expected
    assert sum(v[1] for v in expected.values()) > 500


def test_kept_text_keeps_its_lines_and_columns(spark):
    shared = " ".join(f"s{i}" for i in range(13))
    rows = [(1, f"first\n{shared}", None, None), (2, f"a  b\n{shared}\nc\td", "x", 7), (None, shared, None, None)]
    out = {r.document.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[1].kept_text == rows[0][1]
    assert out[2].kept_text == "a  b\nc\td"
    assert (out[2].document.n_words, out[2].document.document, out[2].n_removed) == ("x", 7, 13)
    assert out[None].kept_text == shared


@pytest.mark.parametrize("top", [50, 2**63 - 1])
def test_rows_that_share_an_id_are_cut_on_their_own(spark, top):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(3, a), (9, f"x {a}"), (9, b), (9, f"{b} y"), (9, b), (top, f"{c} {b}"), (top, f"{a} z"), (-5, c), (None, a)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    kept = sorted(((r.document.doc_id, r.kept_text.strip()) for r in out), key=str)
    assert kept == sorted([(3, a), (9, "x"), (9, b), (9, f"{b} y"), (9, b), (top, ""), (top, "z"), (-5, c), (None, a)], key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_find_items_matches_brute_force(spark, block_bytes):
    rows = made_up_texts(3)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    rng = random.Random(5)
    items = [(k, " ".join(words(rng.choice(rows)[1])[5:5 + rng.choice([3, 10, 25, 40])])) for k in range(25)]
    items += [(90, None), (91, ""), (92, "W7"), (93, "é"), (94, items[0][1]), (94, items[0][1]), (None, "w1 w2")]
    windows: dict[tuple, set] = {}
    for k, text in items:
        w = words(text)
        for j in range(max(1, len(w) - 9) if w and k is not None else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(k))
    expected = {}
    for i, text, *_ in rows:
        w, hits, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if (held := windows.get(tuple(w[j:j + size]))):
                    hits |= set(range(j, j + size))
                    found |= held
        expected[i] = (len(w), sorted(hits), sorted(found))
    result = find_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                        block_bytes=block_bytes)
    assert {r.document.doc_id: (r.n_words, r.hits, r["items"]) for r in result.collect()} == expected


def jaccard_groups(rows):
    sets, parent = {}, {}
    for i, text, *_ in rows:
        w = plain_words(folded(text))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.mark.parametrize("seed", [4, 6])
def test_near_duplicates_match_brute_force(spark, seed):
    rows = made_up_texts(seed)
    base = [f"b{i}" for i in range(150)]
    rng = random.Random(seed)
    for k in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = f"e{rng.randrange(40)}"
        rows.append((6000 + k, " ".join(copy), "", 0))
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()}
    assert found == jaccard_groups(rows)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeats(nothing).count() == near_duplicates(nothing).count() == find_items(nothing, items).count() == 0
    assert find_items(spark.createDataFrame([(1, "a", "", 0)], SCHEMA), items).first().hits == []
