"""Toxicity scores from a linear model over character n-grams.

A text is the set of its five-character grams (A-Z folded to lower case, other ASCII characters than letters and
digits read as gaps, digits as one). Each gram weighs its naive Bayes log-count
ratio times a weight learned by logistic regression, so grams that say nothing about the
label start near zero and stay there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.labelled import fit_logistic, labelled_texts
from segmenta.llm.tables import stored
from segmenta.llm.words import pieces, text_bytes

GRAM = 5
TABLE_BITS = 20


def symbol_table() -> np.ndarray:
    """Symbols of the ASCII characters: 0 gap, 1-26 letters, 27 digit."""
    symbols = np.zeros(256, np.uint32)
    symbols[48:58] = 27
    symbols[65:91] = symbols[97:123] = np.arange(1, 27)
    return symbols


SYMBOLS = symbol_table()


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each UTF-8 character starts, and its symbol; other scripts keep all bytes of a character apart."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    symbol = SYMBOLS[data[start]]
    wide = np.flatnonzero(data[start] >= 0xC0)
    value, at = data[start[wide]].astype(np.uint32), start[wide]
    length = np.diff(np.append(start, len(data)))[wide]
    for j in range(1, 4):
        longer = length > j
        value[longer] = value[longer] << 8 | data[at[longer] + j]
    symbol[wide] = value
    return start, symbol


def gram_codes(symbol: np.ndarray) -> np.ndarray:
    """Table slot of the gram that starts at each character."""
    n = len(symbol) - GRAM + 1
    h = symbol[:n].copy()
    for j in range(1, GRAM):
        h *= np.uint32(0x9E3779B1)
        h += symbol[j:j + n]
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TABLE_BITS)


def found_grams(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct ``(row, slot)`` pairs of the texts, only for ``wanted`` slots where given."""
    offsets, everything = text_bytes(texts)
    for first, end in pieces(offsets):
        data = everything[offsets[first]:offsets[end]]
        start, symbol = characters(data)
        if len(symbol) < GRAM:
            continue
        codes = gram_codes(symbol)
        at = np.flatnonzero(wanted[codes]) if wanted is not None else np.arange(len(codes))
        ends = np.searchsorted(start, offsets[first + 1:end + 1] - offsets[first])
        row = np.searchsorted(ends, at, "right")
        whole = at + GRAM <= ends[row]
        pair = np.unique((row[whole].astype(np.int64) << TABLE_BITS) | codes[at[whole]])
        yield first + (pair >> TABLE_BITS), pair & ((1 << TABLE_BITS) - 1)


class ToxicityModel:
    """Slot weights and an intercept; ``constant`` is the score when there was nothing to learn from."""

    def __init__(self, weights: np.ndarray, intercept: float, constant: float | None = None):
        self.slots = np.flatnonzero(weights).astype(np.int32)
        self.weights = weights[self.slots].astype(np.float32)
        self.intercept = intercept
        self.constant = constant

    def score(self, text: Column) -> Column:
        """Chance of label 1 for every whole text; null and empty texts count as texts without grams."""
        slots, weights, intercept, constant = self.slots, self.weights, self.intercept, self.constant

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << TABLE_BITS, np.float32)
            table[slots] = weights
            wanted = table != 0
            for texts in batches:
                margin = np.full(len(texts), intercept)
                for row, slot in found_grams(texts, wanted):
                    margin += np.bincount(row, table[slot], len(texts))
                yield pa.array(1 / (1 + np.exp(-np.clip(margin, -40, 40))) if constant is None
                               else np.full(len(texts), constant))

        return toxicity(text.cast("binary"))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 4000,
                   least_z: float = 4.0, penalty: float = 1e-5) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each label (0 or 1) in ``labels: doc_id, label``.

    Grams whose share of documents differs between the labels by less than ``least_z``
    standard errors are left out; they are counted by the tasks, so only telling grams reach the
    driver. With one label only, every score is that label.
    """
    sample = stored(labelled_texts(documents, labels, per_label), "toxicity-sample")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if set(size) != {0, 1}:
        return ToxicityModel(np.zeros(1 << TABLE_BITS), 0.0, float(min(size)) if size else 0.0)

    def counts(batches):
        found = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for row, slot in found_grams(batch.column("text")):
                for y in (0, 1):
                    found[y] += np.bincount(slot[label[row] == y], minlength=1 << TABLE_BITS)
        slot = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), *(pa.array(n[slot]) for n in found)], ["slot", "with_0", "with_1"])

    share = (F.col("with_0") + F.col("with_1") + 1) / (size[0] + size[1] + 2)
    error = F.sqrt(share * (1 - share) * (1 / size[0] + 1 / size[1]))
    telling = (sample.mapInArrow(counts, "slot long, with_0 long, with_1 long")
               .groupBy("slot").agg(F.sum("with_0").alias("with_0"), F.sum("with_1").alias("with_1"))
               .where(F.abs(F.col("with_1") / size[1] - F.col("with_0") / size[0]) >= least_z * error)
               .toArrow().sort_by("slot"))
    slots, with_0, with_1 = (telling[c].to_numpy() for c in ("slot", "with_0", "with_1"))
    ratio = np.log((with_1 + 1) / (size[1] + 2)) - np.log((with_0 + 1) / (size[0] + 2))

    def held(batches):
        wanted = np.zeros(1 << TABLE_BITS, bool)
        wanted[slots] = True
        for batch in batches:
            own = [np.zeros(0, np.int64)] * len(batch)
            for row, slot in found_grams(batch.column("text"), wanted):
                for r in np.unique(row):
                    own[r] = np.searchsorted(slots, slot[row == r])
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(own, pa.list_(pa.int64()))],
                                             ["label", "grams"])

    texts = sample.mapInArrow(held, "label int, grams array<long>").toArrow()
    grams = texts["grams"].combine_chunks()
    rows, columns = np.repeat(np.arange(len(texts)), grams.value_lengths().to_numpy()), grams.flatten().to_numpy()
    learned, intercept = fit_logistic(rows, columns, ratio[columns], texts["label"].to_numpy(), len(slots), penalty)
    weights = np.zeros(1 << TABLE_BITS)
    weights[slots] = learned * ratio
    return ToxicityModel(weights, intercept)
