"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before kept; its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.decontamination import find_items
from segmenta.llm.jaccard import near_duplicates
from segmenta.llm.mixing import mix_sources
from segmenta.llm.substrings import remove_repeats
from segmenta.llm.tables import stored
from segmenta.llm.toxicity import train_toxicity
from segmenta.session import read_table

ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.7 or more for toxicity."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(train_toxicity(docs, labels).score(F.col("text")) < 0.7)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add a unique ``row_id``: the ``doc_id``, or an unused number if that is null or another row has it already."""
    own = docs.withColumn("row_id", F.col("doc_id").cast("long"))
    unclear = own.groupBy("row_id").count().where("row_id is null or count > 1").select("row_id")
    if unclear.isEmpty():
        return own
    repeated = unclear.where("row_id is not null")
    odd = stored(own.where("row_id is null").unionByName(own.join(repeated, "row_id", "left_semi").select(own.columns))
                 .withColumn("place", F.monotonically_increasing_id()), "odd_ids")
    task, line = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    tasks, lines = odd.agg(F.max(task) + 1, F.max(line) + 1).first()
    low, top = own.agg(F.coalesce(F.min("row_id"), F.lit(0)), F.coalesce(F.max("row_id"), F.lit(0))).first()
    start = top + 1 if top + tasks * lines < 1 << 63 else low - tasks * lines
    first = odd.where("row_id is not null").groupBy("row_id").agg(F.min("place").alias("place"))
    named = (odd.drop("row_id").join(first, "place", "left")
             .withColumn("row_id", F.coalesce("row_id", F.lit(start).cast("long") + line * tasks + task)))
    return own.where("row_id is not null").join(repeated, "row_id", "left_anti").select(own.columns).unionByName(
        named.select(own.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, also where ids are missing or repeated."""
    rows = with_row_ids(docs)
    copies = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where("doc_id != component_id")
    return rows.join(copies.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; drop documents left without words."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.select(*[F.col("kept_text").alias("text") if c == "text"
                        else F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars"))
                        .cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars"
                        else F.col(f"document.`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item; shorter items prove no leak."""
    items = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(ITEM_WORD)) >= 10)
    found = find_items(docs, items, size=10)
    return found.where(F.size("hits") == 0).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mix_sources(docs, (5, 2, 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
