"""The text and embedding operators applied to whole tables of a folder.

Each function takes ``(spark, folder)``, reads Parquet tables below the
folder, runs one operator with its production parameters over all rows, and
returns ids, counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, mixing, personal_data, repeats
from tessera.llm.centroids import cluster_vectors
from tessera.llm.contamination import find_benchmark_passages
from tessera.llm.learning import held_out
from tessera.llm.licenses import scan_licenses, url_path
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.near_vectors import near_vectors
from tessera.llm.permutation_index import nearest_vectors
from tessera.llm.term_search import search_terms
from tessera.session import cut_lineage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a repeated 20-word passage covers, and a digest of the rest."""
    kept = repeats.remove_repeated_passages(_table(spark, folder, "documents"), 20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of its sources with weights 1, 2, 3 takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n"))
    return mixing.mix_sources(docs, F.col("n")).select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded bytes.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = bpe.decode(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 of 100 five-word shingles; one of each group is kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = _table(spark, folder, "documents")
    guessed = language.predict_languages(docs, language.fit_languages(docs))
    return guessed.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of spans of personal data in every document, with a digest of those found by pattern."""
    candidates = cut_lineage(personal_data.candidate_spans(_table(spark, folder, "documents")))
    found = personal_data.personal_data(candidates)
    count = lambda k: F.size(F.filter("sure", lambda s: s["kind"] == k)).cast("bigint")
    kinds = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:4])]
    return found.withColumn("sure", F.filter("spans", lambda s: s["sure"])).select(
        "doc_id", *kinds, F.sha2(personal_data.span_text(F.col("sure")), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"))


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every web page, from a notice in it or from the folders above its address."""
    return scan_licenses(_table(spark, folder, "pages"), url_path(F.col("url")), F.col("html"), id_col="page_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.93 or more; one of each group is kept."""
    return near_vectors(_table(spark, folder, "embeddings"), 0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the terms of each benchmark item."""
    return search_terms(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 50)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-part embedding after five rounds of k-means, with a digest of its centroid."""
    found = cluster_vectors(_table(spark, folder, "embeddings"), 40, 5, dims=64, scale=256, seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside a ten-word passage of a benchmark item, with a digest of these items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
