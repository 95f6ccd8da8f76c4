"""Archives, URL verdicts, source mixes and vector search on small tables that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.llm.mixing import mix_sources, word_count
from segmenta.llm.neighbours import nearest_neighbours
from segmenta.llm.urls import judge_urls
from segmenta.llm.warc import read_archives, record_id, record_key, write_archives


def test_record_ids_hold_their_keys():
    for key in (0, 1, -1, 2**63 - 1, -2**63, 123456789012345678):
        assert record_key(record_id(key, b"\x01\x02\x03\x04", 70000)) == key


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(1)
    bodies = [b"", b"same", b"caf\xc3\xa9", b"\r\n\r\n\x00", rng.randbytes(300_000)]
    rows = [(k, f"http://h/{k}", bodies[rng.randrange(5)]) for k in rng.sample(range(-500, 500), 120)]
    rows += [(900, None, None), (901, "http://h/a b\r\nX: y", b"once"), (902, "u", b"twice"), (902, "u", b"twice")]
    table = spark.createDataFrame(rows, "key long, url string, payload binary")
    folders = [f"{tmp_path}/{name}" for name in "ab"]
    manifests = [write_archives(t, f, shard_bytes=4_000_000, file_bytes=8_000, least_revisit=1)
                 for t, f in zip((table, table.repartition(7)), folders)]
    files = [sorted(map(tuple, m.collect())) for m in manifests]
    assert files[0] == files[1] and len(files[0]) > 3
    largest = {}
    for key, _, body in rows:
        largest[body or b""] = max(key, largest.get(body or b"", key))
    expected = []
    for key, _, body in rows[:-1]:
        body = body or b""
        first = not body or key == largest[body]
        expected.append((key, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                         "response" if first else "revisit", None if first else largest[body]))
    expected.append((902, 5, expected[-1][2], "revisit", 902))
    found = read_archives(spark, folders[0]).collect()
    order = lambda r: (r[0], r[3])
    assert sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=order) \
        == sorted(expected, key=order)
    by_key = {(r[0]): r[2] for r in rows}
    assert all(bytes(r.payload) == (by_key[r.key] or b"") for r in found if r.record_type == "response")
    assert {r.url for r in found if r.key == 901} == {"http://h/a%20b%0D%0AX:%20y"}


def test_an_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], "key long, url string, payload binary"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


URLS = ["http://example.org/es/a", "https://A.Example.ORG/en/12?x#y", "http://example.org/en/2", "http://notexample.org/es/",
        "x://com/de/", "http://a.b.com/fr", "http://a.b.com/fr/", "http://b.com/de/x", "http://org", "http://org/", "no scheme",
        "http://x.net?u=http://org/", "http://x.net#a/b", "", None, "http://é.com/fr/é", "a\nb://u.org/\n/z", "http://org./x",
        "://c.com/de/", "http://a..com/de/1"]


def test_url_verdicts_match_a_plain_walk_over_the_rules(spark):
    rules = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block"), ("b.com", "/de/", "allow"), ("b.com", "/de/", "block"), (None, "/", "block"), ("net", None, "block")]
    rules += [(f"h{i}.net", f"/{i}", "block") for i in range(300)]
    urls = URLS + [f"http://w.h{i}.net/{i + i % 2}/x" for i in range(300)]

    def plain(url):
        rest = (url or "").partition("://")[2]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), len(h), (h + p), v) for h, p, v in ((h.lower(), p, v) for h, p, v in rules if h and p)
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page.page_id: tuple(r)[1:] for r in found.collect()} == {i: plain(u) for i, u in enumerate(urls)}
    none = judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), "block")
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "block")}


def shared_out(sizes: list[int], weights: list[float]) -> list[float]:
    target, free = [0.0] * len(sizes), set(range(len(sizes)))
    while True:
        left = sum(sizes) - sum(3 * s for i, s in enumerate(sizes) if i not in free)
        over = {i for i in free if left * weights[i] / sum(weights[j] for j in free) > 3 * sizes[i]}
        if not over:
            return [left * weights[i] / sum(weights[j] for j in free) if i in free else 3.0 * s for i, s in enumerate(sizes)]
        free -= over


@pytest.mark.parametrize("shard_documents", [20_000, 25])
def test_mix_meets_its_targets(spark, shard_documents):
    rng = random.Random(3)
    rows = [(rng.randrange(10**6), rng.choice(["Z", "a", "é", None, "m", "m", "m", "m", "m"]), "w\t" * rng.randint(0, 300), 0)
            for _ in range(900)]
    rows += [(-1, "tiny", "a b  c", 0), (-2, "void", "", 0), (-3, "void", None, 0), (-4, "m", "x\n" * 30_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    out = mix_sources(table, (5, 2, 1), shard_documents=shard_documents).collect()
    again = mix_sources(table.repartition(5), (5, 2, 1), shard_documents=shard_documents).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again)) and len(out) == len(rows)
    size = defaultdict(int)
    for _, source, text, _ in rows:
        size[source] += len((text or "").split())
    names = sorted((s for s in size if s is not None)) + [None]
    target = dict(zip(names, shared_out([size[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))])))
    source_of, taken = {r[0]: r[1] for r in rows}, defaultdict(int)
    for r in out:
        s = source_of[r.doc_id]
        assert r.source_size == size[s] and r.target == pytest.approx(target[s]) and 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(2, 0.01 * target[s]) for s in names)


def test_many_shards_lose_no_words(spark):
    rng = random.Random(4)
    rows = [(i, source, " ".join(["w"] * rng.randint(150, 450))) for source, n in (("a", 600), ("b", 3000), ("c", 5000))
            for i in range(n)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)] + [(-1, "a", None)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), (5, 2, 1), shard_documents=10)
    total = out.groupBy("source_size").agg({"taken": "sum", "target": "max"}).collect()
    assert len(total) == 3 and all(abs(r["sum(taken)"] / r["max(target)"] - 1) < 0.01 for r in total)
    assert any(r["max(target)"] == 3 * r["source_size"] for r in total)


def test_missing_texts_have_no_words(spark):
    texts = spark.createDataFrame([(None,), ("",), (" a\tb ",)], "text string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert [r[0] for r in texts.select(word_count(texts.text)).collect()] == [0, 0, 2]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_neighbours_reach_most_true_ones(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[100:900] = points[7]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(9000, None, ""), (9100, [0.0] * 16, ""), (9200, [None] * 16, ""), (9300, [float("nan")] * 16, ""),
           (9400, [float("inf")] * 16, ""), (9500, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, query string")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0"), list_rows=50).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    x = points.astype(float)
    hits = 0
    assert set(found) == set(range(0, 3000, 100))
    for q, near in found.items():
        distance = np.sqrt(((x - x[q])**2).sum(1))
        distance[q] = np.inf
        true = np.lexsort((np.arange(len(x)), distance))[:10]
        assert [r for r, *_ in near] == list(range(1, 11))
        assert [s for *_, s in near] == pytest.approx(distance[[v for _, v, _ in near]].tolist(), abs=1e-12)
        hits += len({v for _, v, _ in near} & set(true.tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_of_evenly_spread_vectors_in_many_lists(spark):
    x = np.random.default_rng(6).normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), list_rows=8).collect()
    distance = ((x[::20, None] - x)**2).sum(2) + 9 * (np.arange(0, 6000, 20)[:, None] == np.arange(6000))
    true = np.argsort(distance, axis=1)[:, :10]
    assert sum(r.vec_id in true[r.query_id // 20] for r in found) >= 0.9 * true.size


def test_vectors_of_each_length_have_their_own_neighbours(spark):
    rows = [(10 * n + i, [1.0 + i] * n) for n in range(1, 5) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(10 * n, i, 10 * n + i) for n in range(1, 5) for i in (1, 2)]


def test_few_vectors_return_all_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [
        (0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_urls_without_a_possible_rule_are_not_shuffled(spark, capsys):
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.net/x", "id").alias("url"))
    found = judge_urls(pages, spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string"))
    found.explain()
    top = capsys.readouterr().out.splitlines()
    last = max(i for i, line in enumerate(top) if line.lstrip(" :").startswith("+- Project") and line.index("+-") <= 3)
    shuffles = [i for i, line in enumerate(top) if "hashpartitioning(host" in line]
    assert shuffles and max(shuffles) < last
    assert {tuple(r)[3:] for r in found.collect()} == {(None, "allow")}


def test_archive_bounds_come_from_a_bounded_sample(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("segmenta.llm.warc.SAMPLED_KEYS", 50)
    rows = spark.range(2000).select(F.col("id").alias("key"), F.lit(None).cast("string").alias("url"),
                                    F.encode(F.col("id").cast("string"), "utf-8").alias("payload"))
    manifest = write_archives(rows, f"{tmp_path}/many", shard_bytes=1 << 12, most_shards=12)
    assert 6 <= manifest.count() <= 12
    assert read_archives(spark, f"{tmp_path}/many").select("key").distinct().count() == 2000
