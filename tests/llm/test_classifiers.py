"""Held-out accuracy of the text classifiers on texts that the tests make up, odd ones included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from segmenta.llm.language import train_language
from segmenta.llm.quality import train_quality
from segmenta.llm.toxicity import found_grams, train_toxicity

SYLLABLES = {"north": "ka lo mi ren tas vu del por".split(), "south": "ße grü xo zhi wqa fjö nkt ylb".split()}
ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "12 34 !?"), (9005, "é"), (9006, "kalo ren " * 40_000)]


def prose(rng: random.Random, kind: str = "north", words: int | None = None) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(words or rng.randint(8, 300)))


def scored(spark, train, rows, labels):
    """Train on the even ids and return the score of every id."""
    texts = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    known = spark.createDataFrame([(i, y) for i, y in labels.items() if i % 2 == 0] + [(None, 1), (9001, None)], "doc_id long, label int")
    model = train(texts, known)
    return {r.doc_id: r.score for r in texts.select("doc_id", model.score(F.col("text")).alias("score")).collect()}


def right(scores, labels, least=0.5):
    held_out = [i for i in labels if i % 2]
    return sum((scores[i] >= least) == (labels[i] == 1) for i in held_out) / len(held_out)


def test_toxicity(spark):
    rng = random.Random(1)
    rows, labels = [], {}
    for i in range(600):
        words = prose(rng).split()
        labels[i] = int(rng.random() < 0.3)
        for _ in range(labels[i] * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(["Blargh", "snozz,", "grumpf"]))  # made-up insults
        rows.append((i, " ".join(words)))
    scores = scored(spark, train_toxicity, rows, labels)
    assert right(scores, labels, 0.7) >= 0.98
    assert all(0 <= s <= 1 for s in scores.values()) and max(scores[i] for i, _ in ODD) < 0.7


def test_quality(spark):
    rng = random.Random(2)
    rows, labels = [], {}
    for i in range(600):
        text = prose(rng, words=rng.randint(60, 400))
        labels[i] = int(rng.random() < 0.6)
        if not labels[i]:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), (text.split()[0] + " ") * 200])
        rows.append((i, text))
    scores = scored(spark, train_quality, rows, labels)
    assert right(scores, labels) >= 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_dictionaries_hold_some_of_every_text(spark):
    rows = [(i, f"{'я' if i % 4 == 0 else 'a'}{i} " * 400) for i in range(900)]
    labels = spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id long, label int")
    good = train_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).good
    held = [i for i, t in rows if f" {t.split()[0]} ".encode() in good]
    assert len(held) > 250 and sum(i % 4 == 0 for i in held) > 40 and len(good) <= 1 << 17


def test_language(spark):
    rng = random.Random(3)
    kinds = {i: rng.choice(["north", "south"]) for i in range(400)}
    texts = spark.createDataFrame([(i, prose(rng, k)) for i, k in kinds.items()] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, k in kinds.items() if i % 2 == 0], "doc_id long, label string")
    model = train_language(texts, labels, steps=200)
    found = {r.doc_id: r.found for r in texts.select("doc_id", model.predict(F.col("text")).alias("found")).collect()}
    assert sum(found[i].lang == k for i, k in kinds.items() if i % 2) >= 0.98 * 200
    assert [found[i].lang for i, _ in ODD[:4]] == ["und"] * 4 and found[9006].lang == "north" and found[9005].lang != "und"
    assert all(0 <= f.score <= 1 for f in found.values())


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    for train in (train_toxicity, train_quality):
        assert texts.select(train(texts, labels).score(F.col("text"))).distinct().count() == 1
    named = labels.withColumn("label", F.col("label").cast("string"))
    assert {r[0].lang for r in texts.select(train_language(texts, named).predict(F.col("text"))).collect()} == {"und"}


def test_grams_are_five_characters_of_one_text():
    texts = ["abcdé", "ABCDé", "abcdè", "語言模型的", "語言模型白", "語言模", None, "a!語1😀z", "a?語2😀z"]
    held = {i: set() for i in range(len(texts))}
    for row, slot in found_grams(pa.array([t if t is None else t.encode() for t in texts], pa.binary())):
        for r, s in zip(row.tolist(), slot.tolist()):
            held[r].add(s)
    assert [len(held[i]) for i in held] == [max(0, len(t or "") - 4) for t in texts]
    assert held[0] == held[1] != held[2] and held[3] != held[4] and held[7] == held[8]
    broken = pa.array([b"\xe8\xaa", b"\x80\x80abcde\xff", b"\xf0"], pa.binary())  # deliberately broken UTF-8, made up for the test
    assert all(np.all(row == 1) for row, _ in found_grams(broken))
