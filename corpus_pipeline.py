"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` with the rows that the stage before
it kept, and returns rows with the columns of ``documents``; the last returns
tokens.  ``folder`` holds the other tables a stage may need.  :func:`run`
writes every stage's result as Parquet and reads it back, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, personal_data, toxicity
from tessera.llm.near_duplicates import near_duplicates
from tessera.session import cut_lineage, scratch_path, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that the toxicity network rejects; it learns from the ``labels`` table."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    codes = personal_data.accepted_codes(cut_lineage(personal_data.candidate_spans(docs)))
    return personal_data.redact(docs, codes).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut the documents of each source until it has its share of the words."""
    apart = docs.toDF(*[f"doc_{c}" for c in docs.columns])  # the mix adds columns of its own
    mixed = mixing.mix_sources(apart, mixing.word_count(F.col("doc_text")), id_col="doc_doc_id", source_col="doc_source")
    rows = mixing.mixed_rows(mixed, "doc_text").toDF(*docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` with the rank file in the folder that TOKENIZER_DIR names."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Tables that a stage writes on its way are deleted once its result is written.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_tables(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
