"""Removal of passages that an earlier document already holds.

Two documents share a passage when they share a window of its words. Windows are compared by hashes in two steps, so that
most of them never leave their task:

1. Of every window, the run of ``PREFIX`` words with the smallest hash is sampled. A run that occurs in one
   document only rules out every window around it. That settles most of the corpus from a fifth of its runs.
2. Only windows whose sampled run occurs elsewhere are compared whole, and each learns the smallest document that holds it.

Both steps are reduced inside each Arrow batch before they are shuffled, so a passage held by a
large share of all documents costs one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from segmenta.llm.tables import stored
from segmenta.llm.words import WHITESPACE, Words, mix, sequence_codes, split_words, text_of, word_rule

PREFIX = 6
ONE_WINDOW = 1 << 32
RULE = word_rule(WHITESPACE, lower=False)


def sliding(best: np.ufunc, a: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        a = best(a[:max(0, len(a) - step)], a[step:])
        span += step
    return a


def window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a whole window of one text starts at each word."""
    n = max(0, len(words.row) - window + 1)
    return words.row[:n] == words.row[window - 1:window - 1 + n]


def places(words: Words, at: np.ndarray) -> np.ndarray:
    """Position of the given words inside their own text."""
    return at - np.searchsorted(words.row, words.row[at])


def sampled_prefixes(words: Words, window: int, prefix: int) -> np.ndarray:
    """Words where a sampled prefix starts: each window holds at least one, chosen by content alone."""
    whole = window_starts(words, window)
    if not whole.any():
        return np.zeros(0, np.int64)
    codes, _ = sequence_codes(words, prefix)
    width = window - prefix + 1
    least = np.where(whole, sliding(np.minimum, codes, width), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == codes)


def _prefix_rows(window: int, prefix: int):
    """Rows ``code, place, doc_id`` of a batch; an odd place marks a prefix known to be in several documents.

    Of a known prefix, one row keeps the code to tell other batches; the rest get codes of their own.
    Rows stay in document order, which compresses best in the shuffle.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for words in split_words(batch.column("text"), RULE):
                at = sampled_prefixes(words, window, prefix)
                if len(at):
                    found.append((sequence_codes(words, prefix)[0][at], ids[words.row[at]], places(words, at)))
            code, doc, place = (np.concatenate(x) for x in zip(*found))
            if not len(code):
                continue
            order = np.lexsort((doc, code))
            first = np.flatnonzero(np.r_[True, code[order][1:] != code[order][:-1]])
            size = np.diff(np.r_[first, len(code)])
            shared = np.zeros(len(code), bool)
            shared[order] = np.repeat(doc[order[first]] != doc[order[first + size - 1]], size)
            own = shared.copy()
            own[order[first]] = False
            code = np.where(own, mix(code + np.arange(1, len(code) + 1, dtype=np.uint64)), code)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array(place * 2 + shared), pa.array(doc)],
                ["code", "place", "doc_id"])
    return rows


def _suffix_rows(window: int, prefix: int, bits: int):
    """Rows ``prefix, deep, span, doc_id`` of a batch; ids that differ only in their last ``bits`` are one document.

    ``span`` is ``run << 32 | first``; a text has fewer than 2**31 words. Windows that a smaller document
    of the batch holds are settled: ``run`` of them in a row start at word ``first``. For the others
    (``run`` 0) the node's smallest document decides.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            if not len(batch):
                continue
            ids = batch.column("doc_id").to_numpy()
            marks = batch.column("places")
            mark_row = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
            mark = marks.flatten().to_numpy()
            found = [tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))]
            for words in split_words(text_of(batch), RULE):
                whole = window_starts(words, window)
                here = slice(*np.searchsorted(mark_row, [words.first_row, words.end_row]))
                at = np.searchsorted(words.row, mark_row[here]) + mark[here]
                codes = sequence_codes(words, prefix)[0]
                branching = np.full(len(codes), np.iinfo(np.uint64).max)
                branching[at] = codes[at]
                width = window - prefix + 1
                start = np.flatnonzero(whole & (sliding(np.minimum, branching, width) == sliding(np.minimum, codes, width)))
                if len(start):
                    row = words.row[start]
                    found.append((codes[start], sequence_codes(words, window)[0][start],
                                  ids[row], places(words, start), row))
            top, deep, doc, place, row = (np.concatenate(x) for x in zip(*found))
            if not len(deep):
                continue
            order = np.lexsort((doc, deep))
            new = np.r_[True, deep[order][1:] != deep[order][:-1]]
            smallest = np.empty_like(doc)
            smallest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            earlier = smallest >> bits < doc >> bits
            settled, open_ = np.flatnonzero(earlier), np.flatnonzero(~earlier)
            starts = np.flatnonzero(np.r_[True, (np.diff(row[settled]) != 0) | (np.diff(place[settled]) != 1)]) \
                if len(settled) else settled
            run = np.diff(np.r_[starts, len(settled)])
            head = settled[starts]
            spread = mix(deep[head] + np.arange(1, len(head) + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[top[open_], spread].view(np.int64)), pa.array(np.r_[deep[open_], spread].view(np.int64)),
                 pa.array(np.r_[place[open_], run << 32 | place[head]]), pa.array(np.r_[doc[open_], doc[head]])],
                ["prefix", "deep", "span", "doc_id"])
    return rows


def tell_apart(documents: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, document`` and a number of bits: rows that share an id but not their text differ in that many last bits.

    Without such rows, which one look at the ids tells, ids stay as they are and no bits are used. Otherwise ids are numbered
    anew in their order. Null ids stay null.
    """
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("document"))
    ids = keyed.where("doc_id is not null").groupBy("doc_id").count()
    if ids.where("count > 1").isEmpty():
        return keyed, 0
    hashed = keyed.withColumn("hash", F.xxhash64(F.col("document.text").cast("binary")))
    texts = stored(hashed.select("doc_id", "hash").join(ids.where("count > 1"), "doc_id").select("doc_id", "hash").distinct()
                   .withColumn("turn", F.row_number().over(Window.partitionBy("doc_id").orderBy("hash")) - 1), "repeated_ids")
    bits = texts.agg(F.max("turn")).first()[0].bit_length()
    if not bits:
        return keyed, 0
    order = stored(ids.select("doc_id").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .withColumn("place", F.monotonically_increasing_id()), "id_order")
    return (hashed.join(order, "doc_id", "left").join(texts, ["doc_id", "hash"], "left")
            .select((F.shiftleft("place", bits) + F.coalesce("turn", F.lit(0))).alias("doc_id"), "document")), bits


def repeated_passages(keyed: DataFrame, window: int = 13, bits: int = 0) -> DataFrame:
    """``doc_id, repeats``: where windows start that also start in a document with a smaller id.

    ``keyed`` and ``bits`` are what ``tell_apart`` returns. ``repeats`` lists
    ``run << 32 | first``: how many windows in a row start at which word.
    """
    prefix = min(PREFIX, window)
    by_code = Window.partitionBy("code")
    branching = (keyed.where("doc_id is not null").select("doc_id", F.col("document.text").cast("binary").alias("text"))
                 .mapInArrow(_prefix_rows(window, prefix), "code long, place long, doc_id long")
                 .withColumn("several", F.min("doc_id").over(by_code) != F.max("doc_id").over(by_code))
                 .where("several or place % 2 = 1")
                 .groupBy("doc_id").agg(F.collect_list(F.expr("place div 2")).alias("places")))
    node = Window.partitionBy("prefix", "deep")
    return (keyed.join(branching.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(_suffix_rows(window, prefix, bits), "prefix long, deep long, span long, doc_id long")
            .withColumn("smallest", F.min("doc_id").over(node))
            .where((F.col("span") >= ONE_WINDOW) | (F.shiftright("smallest", bits) < F.shiftright("doc_id", bits)))
            .groupBy("doc_id").agg(F.collect_list(F.when(F.col("span") < ONE_WINDOW, F.col("span") + ONE_WINDOW)
                                                  .otherwise(F.col("span"))).alias("repeats")))


def _cut(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeats = text_of(batch), batch.column("repeats")
            n_words, n_removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            kept: dict[int, bytes] = {}
            for words in split_words(texts, RULE):
                bounds = np.searchsorted(words.row, np.arange(words.first_row, words.end_row + 1))
                n_words[words.first_row:words.end_row] = np.diff(bounds)
                for i in range(words.first_row, words.end_row):
                    if not repeats[i].is_valid:
                        continue
                    a, b = bounds[i - words.first_row:i - words.first_row + 2]
                    edge = np.zeros(b - a + 1, np.int64)
                    span = repeats[i].values.to_numpy()
                    first, run = span % ONE_WINDOW, span // ONE_WINDOW
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + run + window - 1, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    n_removed[i] = (~keep).sum()
                    turn = np.flatnonzero(np.diff(np.r_[False, keep, False].astype(np.int8)))
                    start = words.start[a:b]
                    stop = np.r_[start[1:], words.end[b - 1]]
                    kept[i] = b"".join(words.data[start[f]:stop[t - 1]].tobytes() for f, t in turn.reshape(-1, 2))
            out = texts if not kept else pa.array(
                [kept[i] if i in kept else t.as_py() for i, t in enumerate(texts)], texts.type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), out, pa.array(n_words), pa.array(n_removed)],
                ["document", "kept_text", "n_words", "n_removed"])
    return rows


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word that lies in a window which also starts in a document with a smaller ``doc_id``.

    Returns ``document`` (the input row as a struct, whatever its columns), ``kept_text`` (the text
    without the cut words, other spacing kept), ``n_words`` and ``n_removed``. Words are runs of
    non-whitespace. Windows are judged on the input. A null text stays null and has no words. Rows
    that repeat a ``doc_id`` are each cut by their own text, and never because of each other; a row without id is
    compared with nothing and keeps its text. Documents are shuffled by id once: both joins are left joins of the same
    rows, so Spark reuses the exchange.
    """
    keyed, bits = tell_apart(documents)
    kind = keyed.schema["document"].dataType.simpleString()
    return (keyed.join(repeated_passages(keyed, window, bits).hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(_cut(window), f"document {kind}, kept_text binary, n_words long, n_removed long")
            .withColumn("kept_text", F.col("kept_text").cast("string")))


@F.arrow_udf(StringType())
def words_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of the text's words joined by single spaces; null counts as empty."""
    return pa.array([hashlib.sha256(b" ".join((t.as_py() or b"").split())).hexdigest() for t in texts], pa.string())
