"""The stages of the corpus pipeline, one after another, on the smallest and on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.session import checkpoint_root

# Names that the operators use for columns of their own.
CLASHING = ["size", "source_size", "target", "taken", "id", "n", "label", "score", "kept", "component_id", "words", "spans",
            "codes", "kind", "start", "end", "ids", "n_tokens", "part", "pos", "toxic", "v", "row", "vid", "key"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    source = spark.read.parquet(os.path.join(root, "documents.parquet"))
    if folder == "odd":
        source = source.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    kept = {"start": source}
    docs = source
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        if name != "tokens":
            assert [(f.name, f.dataType) for f in result.schema] == [(f.name, f.dataType) for f in source.schema]
        result.write.parquet(str(tmp_path / name))
        docs = kept[name] = spark.read.parquet(str(tmp_path / name))
    n = {name: df.count() for name, df in kept.items()}
    assert n["start"] >= n["toxicity"] > n["near_duplicates"] == n["personal_data"] and n["tokens"] == n["mixing"] > 0
    assert kept["personal_data"].where(F.col("text").rlike(r"[a-z]\.[0-9]+@mail")).count() == 0
    words = lambda name: kept[name].agg(F.sum(corpus_pipeline.mixing.word_count(F.col("text")))).collect()[0][0]
    if folder == "odd":
        own = kept["mixing"].select(CLASHING).distinct().collect()
        assert [tuple(r) for r in own] == [tuple(f"own {c}" for c in CLASHING)]
    assert abs(words("mixing") - words("personal_data")) <= 20  # one word per source at most


def test_a_run_leaves_only_the_results_of_its_stages(spark, tiny):
    folders = lambda: set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    before = folders()
    tokens = corpus_pipeline.run(spark, tiny)
    left = sorted(name.split("-")[1] for name in folders() - before if name.startswith("tessera-"))
    assert left == sorted(name for name, _ in corpus_pipeline.STAGES)
    assert tokens.count() > 0 and tokens.where("n_tokens is null").count() == 0
