"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and components.

Every shingle draws a random permutation of the signature's slots, one step at a time: at step ``j`` it offers a value
between ``j`` and ``j + 1`` to the slot it draws. A slot keeps its smallest offer. The draws of one shingle never
share a slot, which gives estimates of lower variance than independent minima, and a document
stops as soon as its worst slot holds less than the next step could offer. Long documents stop after a few steps.

Slots are cut into bands. Documents that agree in a whole band are candidates, and links are confirmed on the full
shingle sets. A band's documents are first compared with one hub, which joins most copies at linear cost. Of the pairs still in
different components, only those are compared whose differences from the hub leave room for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.jaccard import shingle_sets
from segmenta.llm.tables import components, stored
from segmenta.llm.words import WHITESPACE, mix, split_words, word_rule

RULE = word_rule(WHITESPACE, lower=True)
# Two documents with a similarity of 0.8 agree in no band with a probability below 1e-8.
BANDS, BAND_SLOTS = 48, 5
STEP = 0x9E3779B97F4A7C15
# Cells in which two documents' differences from a hub are compared.
CELLS = 256
# Shingles that draw their permutations together.
TOGETHER = 1 << 17


def signatures(row: np.ndarray, code: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """SuperMinHash signature of each row's distinct shingles ``code``; ``slots`` is at most 256."""
    least = np.full((rows, slots), np.iinfo(np.uint64).max)
    permutation = np.tile(np.arange(slots, dtype=np.uint8), (len(row), 1))
    active = np.arange(len(row))
    for step in range(slots):
        unsettled = least.max(axis=1) >= np.uint64(step << 48)
        active = active[unsettled[row[active]]]
        if not len(active):
            break
        draw = mix(code[active] + np.uint64(STEP * (step + 1) % 2**64))
        other = step + ((draw >> np.uint64(48)) * np.uint64(slots - step) >> np.uint64(16)).astype(np.int64)
        slot = permutation[active, other]
        permutation[active, other] = permutation[active, step]
        np.minimum.at(least, (row[active], slot), np.uint64(step << 48) | (draw & np.uint64((1 << 48) - 1)))
    return least


def _band_codes(signature: np.ndarray) -> np.ndarray:
    """One hash for each row and band."""
    bands = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    code = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_SLOTS):
        code = mix(code * np.uint64(STEP) + bands[:, :, i])
    return code.view(np.int64)


def _signed(size: int):
    """Rows ``doc_id, n, set_a, set_b, bands``: the set's size, two hashes that tell sets apart, and the bands."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), RULE):
                row, code = shingle_sets(words, size)
                ends = np.searchsorted(row, np.arange(words.first_row, words.end_row + 1))
                begin = words.first_row
                while begin < words.end_row:
                    from_ = ends[begin - words.first_row]
                    end = max(begin + 1, words.first_row + int(np.searchsorted(ends, from_ + TOGETHER, "right")) - 1)
                    end = min(end, words.end_row, begin + TOGETHER // 64)
                    own = slice(from_, ends[end - words.first_row])
                    place, n = row[own] - begin, np.diff(ends[begin - words.first_row:end - words.first_row + 1])
                    bands = _band_codes(signatures(place, code[own], end - begin, BANDS * BAND_SLOTS))
                    sums = np.zeros((2, end - begin), np.uint64)
                    for i in range(2):
                        np.add.at(sums[i], place, mix(code[own] ^ np.uint64(0xD1B54A32D192ED03 + i)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(begin, end - begin), pa.array(n), *map(pa.array, sums.view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(end - begin + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                        ["doc_id", "n", "set_a", "set_b", "bands"])
                    begin = end
    return rows


def _shingles(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), RULE):
                row, code = shingle_sets(words, size)
                ends = np.searchsorted(row, np.arange(words.first_row, words.end_row + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first_row, words.end_row - words.first_row),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(code.view(np.int64)))],
                    ["doc_id", "shingles"])
    return rows


def _cells(codes: Column) -> Column:
    """``CELLS`` bits, 64 to a number: which cells hold one of the shingles ``codes``."""
    def bits(word: int) -> Column:
        def add(found: Column, code: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int"))
            return found.bitwiseOR(F.when(F.pmod(F.shiftright(code, 6), F.lit(CELLS // 64)) == word, bit).otherwise(F.lit(0).cast("long")))
        return F.aggregate(codes, F.lit(0).cast("long"), add)
    return F.array(*[bits(i) for i in range(CELLS // 64)])


def _paired(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``set_a, set_b`` and ``both``, the size of their intersection, to pairs ``a, b``."""
    side = {x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").withColumn("both", F.size(F.array_intersect("set_a", "set_b")))


def _can_link(both: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return both * (100 + percent) >= (n_a + n_b) * percent


def _bits(x: Column) -> Column:
    return sum((F.bit_count(F.get(x, F.lit(i))) for i in range(1, CELLS // 64)), F.bit_count(F.get(x, F.lit(0))))


def _most_shared(x: str, y: str) -> Column:
    """The most shingles that two documents can share, from what each lacks of one hub and holds beside it.

    Of a document's shingles in the hub, the other lacks one for every cell where only it lacks any. Beside the hub they
    share at most one for each cell that both use, and the fewer of what either holds beyond one to a cell.
    """
    x, y = ({c: F.col(f"{side}.{c}") for c in ("both", "lacks", "beside", "crowded")} for side in (x, y))

    def kept(own: dict, other: dict) -> Column:
        return own["both"] - _bits(F.zip_with(own["lacks"], other["lacks"], lambda a, b: b.bitwiseAND(F.bitwise_not(a))))

    return (F.least(kept(x, y), kept(y, x)) + F.least(x["crowded"], y["crowded"])
            + _bits(F.zip_with(x["beside"], y["beside"], lambda a, b: a.bitwiseAND(b))))


def near_duplicate_documents(documents: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` per
    cent. ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document that has it. Words are
    runs of non-whitespace, A-Z folded; a text of fewer words is one shingle. Null and empty texts have no shingles and link
    with nothing. Rows that repeat an id count as one document, which links wherever one of its texts does. A row
    without id links with nothing, has no component and is kept.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_signed(size), "doc_id long, n long, set_a long, set_b long, bands array<long>"), "signatures")
    classes = (signed.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    banded = classes.select("doc_id", "n", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(hubs, "band"), "bands")
    sets = stored(texts.join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id")
                  .mapInArrow(_shingles(size), "doc_id long, shingles array<long>"), "sets")

    beside = F.array_except("set_a", "set_b")
    to_hub = stored(
        _paired(members.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), sets)
        .select("a", "b", "both", F.size("set_a").alias("n"), F.size("set_b").alias("hub_n"),
                _cells(F.array_except("set_b", "set_a")).alias("lacks"), _cells(beside).alias("beside"))
        .withColumn("crowded", F.col("n") - F.col("both") - _bits(F.col("beside"))), "hub_overlaps")
    links = to_hub.where("a != b").where(_can_link(F.col("both"), F.col("n"), F.col("hub_n"), percent)).select("a", "b")

    found = components(links)
    of_hub = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = (members.where("members > 2").select("band", F.col("doc_id").alias("node"), "hub")
              .join(to_hub.withColumnsRenamed({"a": "node", "b": "hub"}), ["node", "hub"]).join(found, "node", "left").join(of_hub, "hub", "left")
              .withColumn("component", F.coalesce("component", "node")).withColumn("hub_component", F.coalesce("hub_component", "hub")))
    x, y = placed.where("component != hub_component").alias("x"), placed.where("node != hub").alias("y")
    possible = ((F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                & _can_link(_most_shared("x", "y"), F.col("x.n"), F.col("y.n"), percent))
    rest = x.join(y, possible).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = links.unionByName(_paired(rest, sets).where(_can_link(F.col("both"), F.size("set_a"), F.size("set_b"), percent)).select("a", "b"))

    # A repeated id ties its different texts together.
    named = signed.where("n > 0 and doc_id is not null").select("doc_id", "set_a", "set_b")
    several = named.groupBy("doc_id").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).where("low != high")
    classes = classes.select("set_a", "set_b", F.col("doc_id").alias("node"))
    links = links.unionByName(named.join(several, "doc_id").join(classes, ["set_a", "set_b"])
                              .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))

    component = classes.join(components(links), "node", "left")
    group = F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(component, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), group).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
