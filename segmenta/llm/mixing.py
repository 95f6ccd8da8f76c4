"""Mixing sources to target weights by Sainte-Laguë apportionment. Built-in functions only.

The mix is cut into equal blocks of words. Blocks go to the sources by highest quotients
(target divided by 1, 3, 5, ...), and each source's blocks go to its shards in the same way. A shard puts its
documents in a seeded order and takes its quota of blocks along that order, going round again when
a source is to be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.tables import stored


def apportion(cells: DataFrame, group: list[str], votes: str, seats: Column, order: list[str]) -> DataFrame:
    """Add ``blocks``: the Sainte-Laguë share of ``seats`` for each cell of a group.

    Rounding every cell's ideal share already is such an apportionment, only of slightly more or
    fewer seats. The difference is made up at the margin: the next highest quotients gain a
    block, or the lowest ones held lose theirs. Ties follow ``order``.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    rounded = (cells.withColumn("seats", seats).withColumn("votes", F.col(votes).cast("double"))
               .withColumn("all_votes", F.sum("votes").over(whole)).withColumn("cells", F.count("*").over(whole))
               .withColumn("start", F.when(F.col("all_votes") > 0, F.floor(
                   F.col("seats") * F.col("votes") / F.col("all_votes") + 0.5)).otherwise(0))
               .withColumn("missing", F.when(F.col("all_votes") > 0, F.col("seats") - F.sum("start").over(whole)).otherwise(0)))
    reach = F.ceil((F.abs("missing") + F.col("cells")) * F.col("votes") / F.col("all_votes")) + 1
    step = F.when(F.col("missing") > 0, F.col("start") + F.col("turn")).otherwise(F.col("start") - F.col("turn") + 1)
    margin = (rounded.where("missing != 0 and votes > 0").withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), reach)))
              .withColumn("quotient", F.col("votes") / (2 * step - 1)).where(step > 0)
              .withColumn("place", F.row_number().over(whole.orderBy(
                  F.when(F.col("missing") > 0, -F.col("quotient")).otherwise(F.col("quotient")), *order, "turn")))
              .where(F.col("place") <= F.abs("missing")).groupBy(*group, *[c for c in order if c not in group])
              .agg(F.sum(F.signum("missing")).cast("long").alias("change")))
    keys = list(dict.fromkeys([*group, *order]))
    return (rounded.join(margin, keys, "left").withColumn("blocks", F.col("start") + F.coalesce("change", F.lit(0)))
            .drop("seats", "votes", "all_votes", "cells", "start", "missing", "change"))


def capped_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, no source above ``cap`` times its size.

    What a capped source cannot take goes to the others by weight. Taken in the order of size over
    weight, a source is capped exactly when its fair share of what the sources before it left is
    above its cap. One row per source, so one task orders them.
    """
    before = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    most = F.col("source_size") * F.lit(cap)
    return (sources.withColumn("words", F.sum("source_size").over(every)).withColumn("weights", F.sum("weight").over(every))
            .withColumn("rate", (F.col("words") - F.coalesce(F.sum(most).over(before), F.lit(0)))
                        / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("capped", most <= F.col("rate") * F.col("weight"))
            .withColumn("left", F.col("words") - F.coalesce(F.sum(F.when(F.col("capped"), most)).over(every), F.lit(0)))
            .withColumn("free", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(every))
            .withColumn("target", F.when(F.col("capped"), most).otherwise(F.col("left") * F.col("weight") / F.col("free")))
            .drop("words", "weights", "rate", "capped", "left", "free"))


def word_count(text: Column) -> Column:
    """Runs of non-whitespace; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def mix_sources(documents: DataFrame, cycle: tuple[float, ...], cap: float = 3.0, seed: int = 17,
                shard_documents: int = 20_000, precision: int = 256) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``documents``.

    Sources in code point order, null last, weigh the values of ``cycle`` in turn. ``target`` is the source's
    share of all words, at most ``cap`` times what it holds; ``taken`` is how many words of the document the
    mix takes, repeats counted, at most ``cap`` times its size. A block has as many words as fit
    ``precision`` times into the smallest target of a shard, so rounding moves a source by half a per cent at most,
    however many shards it has.
    Reruns agree. Null and empty texts have size 0 and give nothing.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    numbered = by_source.withColumn("source_no", F.row_number().over(order))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    targets = capped_targets(numbered.withColumn("weight", F.get(weights, (F.col("source_no") - 1) % len(cycle))), cap)
    every = Window.partitionBy(F.lit(0))
    share = F.when(F.col("target") > 0, F.col("target") / F.col("shards"))
    block = F.greatest(F.lit(1), F.floor(F.min(share).over(every) / precision))
    sources = stored(apportion(targets.withColumn("shards", F.ceil(F.col("documents") / shard_documents)).withColumn("block", block),
                               [], "target", F.round(F.sum("target").over(every) / F.col("block")).cast("long"), ["source_no"]),
                     "sources")

    s, d = sources.alias("s"), sized.alias("d")
    placed = (d.join(s, F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("doc_id", "size", "source_no", "source_size", "target", "block", "blocks",
                      F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "shards")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards"))))
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("source_blocks"),
                                                      F.first("block").alias("block"))
    quotas = (apportion(shards, ["source_no"], "words", F.col("source_blocks"), ["shard"])
              .select("source_no", "shard", "words",
                      F.least(F.col("blocks") * F.col("block"), F.col("words") * F.lit(cap)).cast("long").alias("quota")))
    along = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    rounds = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)
    last = F.col("quota") - rounds * F.col("words")
    return (placed.withColumn("end", F.sum("size").over(along)).join(quotas, ["source_no", "shard"])
            .select("doc_id", "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least("end", last) - (F.col("end") - F.col("size"))))
                    .cast("long").alias("taken")))
