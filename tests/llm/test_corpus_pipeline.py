"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, run


@pytest.mark.parametrize("top", [40, 2**63 - 1])
def test_copies_with_repeated_or_missing_ids_are_dropped(spark, top):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(7, a), (7, a), (9, a), (None, a), (None, b), (None, b), (8, c), (8, d), (top, d), (3, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and {t for _, t in kept} == {a, b, c, d, "alone"}
    assert {(None, b), (8, c), (3, "alone")} <= set(kept)
    assert (7, a) in kept or top > 40


def test_only_ten_words_of_an_item_are_a_leak(spark, tmp_path):
    nine, ten = ("-".join(f"é{i}" for i in range(n)) for n in (9, 10))
    items = [(1, "Paris"), (2, f"{nine}?"), (3, f"{ten}, and more"), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "I like Paris"), (2, f"so {nine} x"), (3, f"so {ten} x"), (4, None)], "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 2, 4}


def test_whole_pipeline_with_repeated_ids_and_missing_texts(spark, tmp_path):
    # Made-up documents: insults for the toxic ones, which the labels mark.
    def text(i, word):
        return " ".join(f"{word}{(i * 7 + j * j) % 97}" for j in range(40))

    rows = [(i, text(i, "insult" if i % 4 == 0 else "calm"), "en", "ab"[i % 2], 1) for i in range(200)]
    passage = " ".join(f"p{i}" for i in range(30))
    rows += [(301, f"q1 {passage}", "en", "a", 1), (302, f"{text(1, 'r')} {passage}", "en", "b", 1), (302, "another text of id 302", "en", "b", 1),
             (303, None, None, None, None), (304, "", "", "", 0), (None, "no id here", "en", "a", 1)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars int"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, text(7, "calm"))], "item_id long, text string")}
    for name, (body, schema) in tables.items():
        spark.createDataFrame(body, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = run(spark, str(tmp_path)).collect()
    sizes = sorted((r.doc_id, r.size) for r in out if r.doc_id is not None and r.doc_id > 300)
    assert sizes == [(301, 31), (302, 5), (302, 40), (303, 0), (304, 0)]
    left = {r.doc_id for r in out}
    assert None in left and 7 not in left and not any(i % 4 == 0 for i in left if i is not None and i < 200)
