"""Exact Jaccard join of documents on word shingles, with the global shingle order cut into fragments.

Shingles are ordered by hash and the order is cut into ``FRAGMENTS`` equal fragments. Partial
overlaps are counted fragment by fragment and summed per pair. Four measures keep pairs few:

* Documents with equal shingle sets form one class; only its smallest document is compared.
* The first quarter of the order alone excludes most documents: one that shares too few shingles
  there with anybody cannot reach the threshold.
* Among the others, a document is compared only over its rarest shingles (the necessary prefix),
  and shingles that nobody shares use up that prefix.
* Each shingle's documents are first compared with one hub. Only documents that this leaves in
  different components are compared with each other, so groups of near copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.tables import components, stored
from segmenta.llm.words import WHITESPACE, Words, mix, sequence_codes, split_words, word_rule

FRAGMENTS = 8
QUARTER = np.uint64(1 << 62)
RULE = word_rule(WHITESPACE, lower=True)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, shingle)``, ordered by row and shingle; a text of fewer words is one shingle."""
    codes, whole = sequence_codes(words, size)
    row, code = words.row[:len(codes)][whole], codes[whole]
    count = np.bincount(words.row - words.first_row, minlength=words.end_row - words.first_row)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(words.row, short + words.first_row)
        total = np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            more = j < count[short]
            total[more] = mix(total[more] + words.code[begin[more] + j])
        row, code = np.r_[row, short + words.first_row], np.r_[code, total]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def _class_codes(row: np.ndarray, code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two order-free hashes of each row's shingle set."""
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        total = np.zeros(n, np.uint64)
        if len(row):
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            total[row[first]] = np.add.reduceat(mix(code ^ np.uint64(salt)), first)
        out.append(total.view(np.int64))
    return out[0], out[1]


def _sizes(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            total, low = np.zeros(n, np.int64), np.zeros(n, np.int64)
            a, b = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for words in split_words(batch.column("text"), RULE):
                row, code = shingle_sets(words, size)
                total += np.bincount(row, minlength=n)
                low += np.bincount(row[code < QUARTER], minlength=n)
                x, y = _class_codes(row, code, n)
                a, b = a + x, b + y
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (total, low, a, b))],
                                             ["doc_id", "n", "n_low", "class_a", "class_b"])
    return rows


def _low_shingles(size: int):
    """Rows ``code, class_a, known`` of a batch for the first quarter of the order.

    ``known`` is -1 where other batches decide whether the shingle is shared. Shingles shared inside
    the batch come as one row each with ``known`` 0, to tell other batches, and as a count per class.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for words in split_words(batch.column("text"), RULE):
                row, code = shingle_sets(words, size)
                owner = _class_codes(row, code, len(batch))[0]
                found.append((code[code < QUARTER], owner[row[code < QUARTER]]))
            code, owner = (np.concatenate(x) for x in zip(*found))
            if not len(code):
                continue
            order = np.lexsort((owner, code))
            code, owner = code[order], owner[order]
            new = np.r_[True, (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])]
            code, owner = code[new], owner[new]
            first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            size_ = np.diff(np.r_[first, len(code)])
            shared = np.repeat(size_ > 1, size_)
            classes, known = np.unique(owner[shared], return_counts=True)
            lead = first[size_ > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[code[~shared], code[lead], mix(classes.view(np.uint64))].view(np.int64)),
                 pa.array(np.r_[owner[~shared], owner[lead], classes]),
                 pa.array(np.r_[np.full((~shared).sum(), -1), np.zeros(len(lead), np.int64), known])],
                ["code", "class_a", "known"])
    return rows


def _fragments(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in split_words(batch.column("text"), RULE):
                row, code = shingle_sets(words, size)
                if not len(row):
                    continue
                part = (code // np.uint64(2**64 // FRAGMENTS)).astype(np.int32)
                first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[first]]), pa.array(part[first]),
                     pa.ListArray.from_arrays(pa.array(np.r_[first, len(row)].astype(np.int32)),
                                              pa.array(code.view(np.int64)))], ["doc_id", "part", "codes"])
    return rows


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Add to each pair ``a, n_a, b, n_b`` its partial overlaps per fragment (``parts``) and their sum (``both``)."""
    parts = [F.sum(F.when(F.col("part") == i, F.col("overlap")).otherwise(0)) for i in range(FRAGMENTS)]
    side = {x: fragments.select(F.col("doc_id").alias(x), "part", F.col("codes").alias(f"codes_{x}")) for x in "ab"}
    return (pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
            .join(side["a"], ["a", "part"]).join(side["b"], ["b", "part"])
            .select("a", "b", "n_a", "n_b", "part", F.size(F.array_intersect("codes_a", "codes_b")).alias("overlap"))
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("both"), F.array(*parts).alias("parts")))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent; ``component_id`` is the smallest id reachable over links. Words are
    runs of non-whitespace, A-Z folded. Null and empty texts have no shingles and link with nothing.
    Repeated ids are repeated in the result and count as one document; a null id forms no component.
    ``percent`` must be over 75, so that the first quarter of the shingle order can exclude documents.
    """
    if not 75 < percent <= 100:
        raise ValueError("percent must be over 75 and at most 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sizes = stored(texts.mapInArrow(_sizes(size), "doc_id long, n long, n_low long, class_a long, class_b long"), "sizes")
    classes = (sizes.where("n > 0 and doc_id is not null").groupBy("class_a", "class_b")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("n_low").alias("n_low")))

    by_code = Window.partitionBy("code")
    shared = (texts.where("doc_id is not null").select("text")
              .mapInArrow(_low_shingles(size), "code long, class_a long, known long")
              .withColumn("several", F.min("class_a").over(by_code) != F.max("class_a").over(by_code))
              .where("known > 0 or known = -1 and several")
              .groupBy("class_a").agg(F.sum(F.abs("known")).alias("shared")))
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    possible = stored(classes.join(shared, "class_a", "left")
                      .where(F.coalesce("shared", F.lit(0)) >= F.col("n_low") - spare).select("doc_id", "n"), "possible")
    fragments = stored(texts.join(possible.select("doc_id").hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id"])
                       .mapInArrow(_fragments(size), "doc_id long, part int, codes array<long>"), "fragments")

    tokens = fragments.select("doc_id", F.explode("codes").alias("code"))
    common = tokens.groupBy("code").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("doc_id")
    prefixes = stored(
        tokens.join(common, "code").withColumn("m", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("holders", "code")))
        .join(possible, "doc_id").where(F.col("place") <= spare + 1 - (F.col("n") - F.col("m")))
        .select("code", "doc_id", "n", "m"), "prefixes")

    def can_link(overlap: str | Column, n_a: str, n_b: str) -> Column:
        overlap = F.col(overlap) if isinstance(overlap, str) else overlap
        return overlap * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent

    hubs = prefixes.groupBy("code").agg(F.min(F.struct((F.col("n") - F.col("m")).alias("alone"), "doc_id", "n", "m"))
                                        .alias("hub"), F.min("n").alias("least_n"))
    by_hub = prefixes.join(hubs, "code")
    pairs = (by_hub.where("doc_id != hub.doc_id")
             .select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("hub.doc_id").alias("b"),
                     F.col("hub.n").alias("n_b"), F.least("m", "hub.m").alias("m")))
    tested = stored(_overlaps(pairs.where(can_link("m", "n_a", "n_b")).drop("m").distinct(), fragments), "overlaps")
    links = tested.where(can_link("both", "n_a", "n_b")).select("a", "b")

    # Of their hub, two documents share at most the smaller partial overlap in each fragment;
    # outside it, at most the fewer of the shared shingles that either has there.
    found = components(links)
    with_hub = tested.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), F.col("both").alias("in_hub"), "parts")
    member = (by_hub.where(can_link("m", "n", "least_n")).join(found, F.col("doc_id") == F.col("node"), "left")
              .select("code", "doc_id", "n", "m", F.coalesce("component", "doc_id").alias("component"),
                      F.col("hub.doc_id").alias("hub"))
              .join(with_hub, ["doc_id", "hub"], "left"))
    hub_component = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    apart = (member.join(hub_component, "hub", "left")
             .where(F.col("component") != F.coalesce("hub_component", "hub")).drop("hub", "hub_component"))
    other = member.select("code", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "m", "component", "in_hub", "parts")))
    most = sum(F.least(F.get("parts", F.lit(i)), F.get("parts_b", F.lit(i))) for i in range(FRAGMENTS)) + F.least(F.col("m") - F.col("in_hub"), F.col("m_b") - F.col("in_hub_b"))
    most = F.when(F.col("in_hub").isNotNull() & F.col("in_hub_b").isNotNull(), most).otherwise(F.least("m", "m_b"))
    rest = (apart.join(other, "code").where("component != component_b").where(can_link(most, "n", "n_b"))
            .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"),
                    F.when(F.col("doc_id") < F.col("doc_id_b"), F.col("n")).otherwise(F.col("n_b")).alias("n_a"),
                    F.when(F.col("doc_id") < F.col("doc_id_b"), F.col("n_b")).otherwise(F.col("n")).alias("n_b"))
            .distinct())
    links = links.unionByName(_overlaps(rest, fragments).where(can_link("both", "n_a", "n_b")).select("a", "b"))

    smallest = classes.select("class_a", "class_b", F.col("doc_id").alias("node")).join(components(links), "node", "left")
    return (sizes.join(smallest, ["class_a", "class_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
