"""The training-data jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.centroids import cluster_vectors
from segmenta.llm.decontamination import find_items
from segmenta.llm.jaccard import near_duplicates
from segmenta.llm.language import train_language
from segmenta.llm.mixing import mix_sources
from segmenta.llm.neighbours import nearest_neighbours
from segmenta.llm.quality import train_quality
from segmenta.llm.ranked import rank_documents
from segmenta.llm.substrings import remove_repeats, words_digest
from segmenta.llm.superminhash import near_duplicate_documents
from segmenta.llm.toxicity import train_toxicity
from segmenta.llm.urls import judge_urls
from segmenta.llm.warc import read_archives, write_archives
from segmenta.session import read_table, scratch_path


def _fold(folds: int) -> Column:
    """Fold of a document, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled folds other than 1; flagged from 0.7."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    model = train_toxicity(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return (documents.select("doc_id", (_fold(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled folds other than 1; good from 0.5."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    model = train_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return (documents.select("doc_id", (_fold(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 that name theirs."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_language(documents, documents.where(_fold(4) != 2).select("doc_id", F.col("lang").alias("label")))
    return (documents.select("doc_id", (_fold(4) == 2).alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of its text an earlier document already holds, and a digest of what stays."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("document.doc_id", "n_words", "n_removed",
                                            words_digest(F.col("kept_text").cast("binary")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("document.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, equal pages once, and list what the archives hold."""
    folder = scratch_path(spark, "archives")
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("key"), "url", F.col("html").cast("binary").alias("payload"))
    write_archives(pages, folder, least_revisit=0)
    return read_archives(spark, folder, with_payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"), (5, 2, 1))


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be crawled by their URL, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page.page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings into eight groups with exact integer arithmetic."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return cluster_vectors(vectors, k=8, width=64).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256"))


def near_duplicate_pair_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates on word pairs, and which document of each group stays."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    found = rank_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
    return found.select("item.item_id", "rank", "doc_id", "score")
