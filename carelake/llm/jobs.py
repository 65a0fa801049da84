"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

The folder holds documents (doc_id, text, lang, source, n_chars), benchmark (item_id, text),
labels (doc_id, toxic, quality) and embeddings (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    clusters,
    decontamination,
    infill,
    licenses,
    lines,
    mixing,
    private,
    quality,
    secrets,
    simhash,
    vectors,
)
from carelake.llm.spans import counted, listed
from carelake.llm.toxicity import toxicity_scores

TOXIC_FROM = 0.7
GOOD_FROM = 0.7
DIMENSIONS = 64
CLUSTER_SCALE = 64
QUERY_EVERY = 50
NEIGHBOURS = 5


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _joined_hash(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items), 256)


def remove_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the text blocks that an earlier document has."""
    return lines.remove_shared_blocks(_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicate_components(_table(spark, sf_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document stands in a mix that repeats small sources up to twice."""
    return mixing.mixing_schedule(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    whole = _table(spark, sf_dir, "embeddings").select("vec_id", vectors.whole_numbers(F.col("embedding")).alias("vector"))
    return vectors.top_k(whole, whole.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private.find_personal_data(_table(spark, sf_dir, "documents"))
    counts = [counted(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(private.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known"), private.KINDS), 256).alias("base_sha256"),
                        listed(F.col("spans"), private.KINDS).alias("spans"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items."""
    found = decontamination.find_benchmark_text(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _joined_hash(F.array_sort("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    counts = [counted(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known"), secrets.KINDS), 256).alias("base_sha256"),
                        listed(F.col("spans"), secrets.KINDS).alias("spans"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of every document."""
    found = licenses.license_statements(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"),
                        "score")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it is rejected."""
    found = toxicity_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "clauses")


def infill_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example cut between lines: its form, lengths and hashes."""
    texts = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    made = infill.infilled(texts)
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    whole = _table(spark, sf_dir, "embeddings").select(
        "vec_id", vectors.whole_numbers(F.col("embedding"), CLUSTER_SCALE).alias("vector"))
    found = clusters.cluster_vectors(whole, DIMENSIONS)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        _joined_hash(F.col("centroid").cast("array<string>")).alias("centroid_sha256"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; the labels of a fixed quarter are held out to measure the scores."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = quality.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
