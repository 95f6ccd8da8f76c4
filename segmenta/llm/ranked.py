"""Ranked lexical search: the best documents for each item of a query table, by exact integer scores.

Every task indexes its own documents in memory, part by part, for the terms of one block of items. A posting
list keeps its impacts in a range-maximum sparse table, so the largest impact of a term in any interval of documents
is two lookups. The sum of these maxima bounds every score in the interval. For each item, intervals are taken best
bound first and split at the document that holds their largest single impact: that document is scored, and both halves get
bounds of their own. The search ends when no bound reaches the worst score still listed. What a task has
found in one part stays listed for the next, so later parts are mostly ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.tables import stored
from segmenta.llm.words import NOT_ALPHANUMERIC, split_words, word_rule
from segmenta.session import scratch_path

RULE = word_rule(NOT_ALPHANUMERIC, lower=True)
# The most documents that a task indexes at once, and intervals it splits together.
PART_DOCUMENTS = 1 << 20
TOGETHER = 32


class Query(NamedTuple):
    """One item: its distinct terms as places in the block's vocabulary, and how often it repeats each."""

    item_no: int
    terms: np.ndarray
    repeats: np.ndarray


class Block(NamedTuple):
    """A bounded block of items, with the hashes of all their terms in ascending order."""

    queries: list[Query]
    vocabulary: np.ndarray


class Counts(NamedTuple):
    """Documents with terms, all their terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray


def query_block(rows: list) -> Block:
    """Items ``item_no, text`` as a block; items without terms are left out."""
    texts = pa.array([r["text"] for r in rows], pa.binary())
    parts = [(w.row, w.code) for w in split_words(texts, RULE)]
    row, code = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    vocabulary, place = np.unique(code, return_inverse=True)
    ends = np.searchsorted(row, np.arange(len(rows) + 1))
    found = [(r["item_no"], *np.unique(place[a:b], return_counts=True)) for r, a, b in zip(rows, ends, ends[1:]) if b > a]
    return Block([Query(*q) for q in found], vocabulary)


def _postings(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Piece by piece: the first row, each document's number of terms, and ``row, term, tf`` for the vocabulary."""
    for words in split_words(batch.column("text"), RULE):
        row = words.row - words.first_row
        place = np.minimum(np.searchsorted(vocabulary, words.code), len(vocabulary) - 1)
        known = vocabulary[place] == words.code
        key, tf = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
        yield (words.first_row, np.bincount(row, minlength=words.end_row - words.first_row),
               key // len(vocabulary), key % len(vocabulary), tf)


def _document_counts(vocabulary: np.ndarray):
    """One task's rows ``term, n``: documents that hold each term; -1 counts documents with terms, -2 their terms."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, size, _, term, _ in _postings(batch, vocabulary):
                holders += np.bincount(term, minlength=len(vocabulary))
                documents, terms = documents + int((size > 0).sum()), terms + int(size.sum())
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, -1, -2]), pa.array(np.r_[holders[used], documents, terms])],
                                         ["term", "n"])
    return rows


def _counts(texts: DataFrame, vocabulary: np.ndarray) -> Counts:
    """Statistics over all documents; what reaches the driver is one number for each term of the block."""
    found = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(_document_counts(vocabulary), "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(vocabulary))]
    return Counts(documents, found.get(-2, 0), np.array(weights, np.int64))


class Index:
    """Posting lists of one part's documents, with a range-maximum sparse table over each list."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((doc, term))
        self.documents = documents
        self.doc, self.impact = doc[order], impact[order]
        self.key = term[order] * (documents + 1) + self.doc
        # The largest impact and its place in one number; a level spans twice the postings of the one before.
        best = self.impact << 20 | self.doc
        longest = int(np.bincount(term).max(initial=1))
        self.levels = np.zeros((longest.bit_length(), len(best) + 1), np.int64)
        self.levels[0, :-1] = best
        for i in range(1, len(self.levels)):
            half = 1 << (i - 1)
            self.levels[i] = self.levels[i - 1]
            np.maximum(self.levels[i - 1, :-half], self.levels[i - 1, half:], out=self.levels[i, :-half])

    def place(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The first posting of each term at or after each document."""
        return np.searchsorted(self.key, term * (self.documents + 1) + doc)

    def largest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Largest ``impact << 20 | doc`` among the postings of each range; 0 for an empty one."""
        span = end - begin
        level = np.frexp(np.maximum(span, 1))[1] - 1
        return np.where(span > 0, np.maximum(self.levels[level, begin], self.levels[level, np.maximum(end - (1 << level), 0)]), 0)


def best_documents(index: Index, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of everything that can be among the item's ``k`` best and scores ``least`` or more."""
    terms, repeats = query.terms, query.repeats
    begin = index.place(terms, np.zeros(len(terms), np.int64))[None, :]
    end = index.place(terms, np.full(len(terms), index.documents))[None, :]
    docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    top = np.zeros(0, np.int64)

    def bounded(begin, end):
        most = index.largest(begin, end)
        return (most >> 20) @ repeats, most.max(axis=1) & ((1 << 20) - 1)

    bound, split = bounded(begin, end)
    while True:
        open_ = np.flatnonzero(bound >= least)
        if not len(open_):
            return np.concatenate(docs), np.concatenate(scores)
        if len(open_) < len(bound):
            begin, end, bound, split = begin[open_], end[open_], bound[open_], split[open_]
        now = np.argpartition(-bound, TOGETHER)[:TOGETHER] if len(bound) > TOGETHER else np.arange(len(bound))
        later = np.ones(len(bound), bool)
        later[now] = False
        doc, first, last = split[now], begin[now], end[now]
        middle = index.place(terms[None, :], doc[:, None])
        middle = np.clip(middle, first, last)
        holds = (middle < last) & (index.doc[np.minimum(middle, len(index.doc) - 1)] == doc[:, None])
        score = np.where(holds, index.impact[np.minimum(middle, len(index.doc) - 1)], 0) @ repeats
        docs.append(doc)
        scores.append(score)
        top = np.sort(np.concatenate([top, score]))[-k:]
        if len(top) == k:
            least = max(least, int(top[0]))
        halves = np.concatenate([first, middle + holds]), np.concatenate([middle, last])
        new_bound, new_split = bounded(*halves)
        begin, end = np.concatenate([begin[later], halves[0]]), np.concatenate([end[later], halves[1]])
        bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _impacts(counts: Counts, size: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
    """What one occurrence of each posting's term in an item adds to its document's score."""
    # Python's integers, as the product can exceed 64 bits in a very large corpus.
    length = np.array([25 + 75 * n * counts.documents // counts.terms for n in size.tolist()], np.int64)
    return counts.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))


def _ranked(scores: np.ndarray, ids: pa.Array, k: int) -> np.ndarray:
    """Places of the ``k`` best: highest scores, then smallest ids, nulls last."""
    return np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), -scores))[:k]


def _search(block: Block, counts: Counts, k: int, part_postings: int):
    """One task's rows ``item_no, doc_id, score``: the ``k`` best of all its documents for each item."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = [(np.zeros(0, np.int64), pa.array([], pa.int64()))] * len(block.queries)

        def search(part: list) -> None:
            if not part:
                return
            ids = pa.concat_arrays([p[0] for p in part])
            begin = np.cumsum([0, *(len(p[0]) for p in part)])
            row, term, impact = (np.concatenate(x) for x in zip(*((p[1] + at, p[2], p[3]) for p, at in zip(part, begin))))
            index = Index(row, term, impact, len(ids))
            for i, query in enumerate(block.queries):
                scores, names = listed[i]
                docs, new = best_documents(index, query, k, int(scores[-1]) if len(scores) == k else 1)
                good = new > 0
                scores, names = np.r_[scores, new[good]], pa.concat_arrays([names, ids.take(pa.array(docs[good]))])
                best = _ranked(scores, names, k)
                listed[i] = scores[best], names.take(pa.array(best))

        part, postings, documents = [], 0, 0
        for batch in batches:
            for first, size, row, term, tf in _postings(batch, block.vocabulary):
                if not len(row):
                    continue
                if postings + len(row) > part_postings or documents + len(size) > PART_DOCUMENTS:
                    search(part)
                    part, postings, documents = [], 0, 0
                part.append((batch.column("doc_id").slice(first, len(size)), row, term, _impacts(counts, size, row, term, tf)))
                postings, documents = postings + len(row), documents + len(size)
        search(part)
        found = np.repeat([q.item_no for q in block.queries], [len(s) for s, _ in listed])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.concat_arrays([n for _, n in listed]), pa.array(np.concatenate([s for s, _ in listed]))],
            ["item_no", "doc_id", "score"])
    return rows


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 10, block_bytes: int = 1 << 20,
                   part_postings: int = 1 << 19) -> DataFrame:
    """``item, rank, doc_id, score``: for each row of ``items`` (``text`` and any others) its ``k`` best ``documents``.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, A-Z folded. ``item`` is the input row as
    a struct. Only scores above 0 are listed; equal scores are ordered by ``doc_id``, nulls last. Null and empty texts have no
    terms: such items get no rows and such documents are never found. Each row of either table counts on its own, also
    where it repeats another. Items are worked through in blocks of about ``block_bytes`` of text, each
    against all documents, so neither the driver nor a task holds more than one block. A task indexes about ``part_postings`` postings at once.
    """
    spark = documents.sparkSession
    named = stored(items.select(F.monotonically_increasing_id().alias("item_no"), F.struct("*").alias("item")), "items")
    text = F.col("item.text").cast("binary")
    blocks = math.ceil((named.agg(F.sum(F.length(text))).first()[0] or 0) / block_bytes)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    folder, schema = scratch_path(spark, "ranked"), "item_no long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/block=-1")
    for i in range(blocks):
        own = named.where(text.isNotNull() & (F.pmod(F.xxhash64("item_no"), F.lit(blocks)) == i))
        block = query_block(own.select("item_no", text.alias("text")).collect())
        if block.queries:
            counts = _counts(texts, block.vocabulary)
            texts.mapInArrow(_search(block, counts, k, part_postings), schema).write.parquet(f"{folder}/block={i}")
    best = Window.partitionBy("item_no").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = (spark.read.schema(schema).parquet(folder).select("item_no", "doc_id", "score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return ranked.join(named, "item_no").select("item", "rank", "doc_id", "score")
