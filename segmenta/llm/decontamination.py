"""Search for benchmark items in a corpus, as a prefix-filtered containment join.

Each item is cut into windows of consecutive words. A document contains a window only if it
contains the window's rarest word, so that word alone is the prefix that must match. A match
fixes where the window would start; it is dropped when the window would leave the
document, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.words import NOT_ALPHANUMERIC, split_words, text_of, word_rule

RULE = word_rule(NOT_ALPHANUMERIC, lower=True)
SLOT_BITS = 20


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Windows:
    """The distinct windows of a block of items, padded to ``size`` words, and who holds them."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        held: dict[tuple[int, ...], set[str]] = {}
        texts = pa.array([t or b"" for _, t in items], pa.binary())
        for words in split_words(texts, RULE):
            bounds = np.searchsorted(words.row, np.arange(words.first_row, words.end_row + 1))
            for i, a, b in zip(range(words.first_row, words.end_row), bounds, bounds[1:]):
                codes = words.code[a:b].tolist()
                for j in range(max(1, len(codes) - size + 1) if codes else 0):
                    held.setdefault(tuple(codes[j:j + size]), set()).add(items[i][0])
        self.size = size
        self.items = [sorted(x) for x in held.values()]
        self.length = np.array([len(w) for w in held], np.int64)
        self.words = np.zeros((len(held), size), np.uint64)
        for i, w in enumerate(held):
            self.words[i, :len(w)] = w
        self.vocabulary = np.unique(np.concatenate([np.array(w, np.uint64) for w in held])) if held \
            else np.zeros(0, np.uint64)

    def rank(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest word by its count in the corpus; ties go to the smaller code."""
        count = np.array([counts.get(int(c), 0) for c in self.vocabulary.view(np.int64)], np.int64)
        rarity = np.empty(len(count), np.int64)
        rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
        rank = rarity[np.searchsorted(self.vocabulary, self.words).clip(0, max(0, len(count) - 1))] \
            if len(count) else np.zeros_like(self.words, np.int64)
        rank[np.arange(self.size) >= self.length[:, None]] = len(count)
        self.offset = rank.argmin(1) if len(rank) else np.zeros(0, np.int64)
        key = self.words[np.arange(len(self.words)), self.offset]
        self.order = np.argsort(key, kind="stable")
        self.keys, self.first, self.count = np.unique(key[self.order], return_index=True, return_counts=True)

    def occurrences(self, row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur among the words of some texts: first word, window."""
        hint = np.zeros(1 << SLOT_BITS, bool)
        hint[slots(self.keys)] = True
        at = np.flatnonzero(hint[slots(code)])
        key = np.searchsorted(self.keys, code[at]).clip(0, max(0, len(self.keys) - 1))
        same = self.keys[key] == code[at] if len(self.keys) else np.zeros(0, bool)
        at, key = at[same], key[same]
        n = self.count[key]
        window = self.order[np.repeat(self.first[key], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        at = np.repeat(at, n)
        start, end = at - self.offset[window], at - self.offset[window] + self.length[window] - 1
        fits = (start >= 0) & (end < len(row))
        fits[fits] = (row[start[fits]] == row[at[fits]]) & (row[end[fits]] == row[at[fits]])
        start, window = start[fits], window[fits]
        for j in range(self.size):
            inside = j < self.length[window]
            equal = ~inside
            equal[inside] = code[start[inside] + j] == self.words[window[inside], j]
            start, window = start[equal], window[equal]
        return start, window


def _word_counts(vocabulary: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hint = np.zeros(1 << SLOT_BITS, bool)
        hint[slots(vocabulary)] = True
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in split_words(batch.column("text"), RULE):
                code = words.code[hint[slots(words.code)]]
                at = np.searchsorted(vocabulary, code).clip(0, len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == code], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["code", "n"])
    return rows


def _search(windows: Windows):
    """Add a block's hits (word positions) and items to those found so far."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_of(batch)
            n_words = np.zeros(len(texts), np.int64)
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for words in split_words(texts, RULE):
                bounds = np.searchsorted(words.row, np.arange(words.first_row, words.end_row + 1))
                n_words[words.first_row:words.end_row] = np.diff(bounds)
                start, window = windows.occurrences(words.row, words.code)
                row = words.row[start]
                order = np.argsort(row, kind="stable")
                for i, part in zip(*_groups(row[order], order)):
                    a, b = bounds[i - words.first_row:i - words.first_row + 2]
                    edge = np.zeros(b - a + 1, np.int64)
                    np.add.at(edge, start[part] - a, 1)
                    np.add.at(edge, start[part] - a + windows.length[window[part]], -1)
                    hits[i] = sorted({*hits[i], *np.flatnonzero(np.cumsum(edge)[:-1] > 0).tolist()})
                    items[i] = sorted({*items[i], *(x for w in set(window[part].tolist()) for x in windows.items[w])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(n_words), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(items, pa.list_(pa.string()))], ["document", "n_words", "hits", "items"])
    return rows


def _groups(sorted_rows: np.ndarray, order: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    if not len(order):
        return [], []
    cut = np.flatnonzero(np.diff(sorted_rows)) + 1
    return sorted_rows[np.r_[0, cut]].tolist(), np.split(order, cut)


def find_items(documents: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = 1 << 24) -> DataFrame:
    """Find every occurrence of ``size`` consecutive item words in the documents.

    ``benchmark`` has ``item_id, text``; an item with fewer words is one window, one without words
    has none. Words are runs of letters, digits and non-ASCII characters, A-Z folded. Returns
    ``document`` (the input row as a struct), ``n_words``, ``hits`` (positions of words inside any
    occurrence) and ``items`` (ids, as sorted strings, of the items with occurring windows). Null
    texts have no words; items with a null id are ignored; repeated items count once.

    Items reach the tasks in blocks of ``block_bytes`` of text, one pass over the documents each, so
    what a task holds does not grow with the benchmark.
    """
    blocks, block, held = [], [], 0
    for item in (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna()
                 .distinct().orderBy("item_id", "text").toLocalIterator()):
        block.append((item[0], bytes(item[1])))
        held += len(item[1])
        if held >= block_bytes:
            blocks, block, held = [*blocks, Windows(block, size)], [], 0
    blocks.append(Windows(block, size))
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    for windows in blocks:
        counts = (texts.mapInArrow(_word_counts(windows.vocabulary), "code long, n long").groupBy("code")
                  .agg(F.sum("n").alias("n")).collect()) if len(windows.vocabulary) else []
        windows.rank({r.code: r.n for r in counts})
    kind = documents.select(F.struct("*").alias("document")).schema["document"].dataType.simpleString()
    found = documents.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for windows in blocks:
        found = found.mapInArrow(_search(windows), f"document {kind}, n_words long, hits array<long>, items array<string>")
    return found
