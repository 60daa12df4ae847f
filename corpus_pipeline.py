"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents that the stage before it kept and the folder
of stored tables, and returns documents with the same columns; the last returns the packing plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chunk_dedup import remove_repeated_passages
from marketlens.llm.decontamination import find_benchmark_passages
from marketlens.llm.ngram_join import jaccard_components
from marketlens.llm.packing import pack_documents
from marketlens.llm.scratch import Scratch
from marketlens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return score_toxicity(docs, labels, score_col=name).where(F.col(name) < 0.5).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each component of near duplicates."""
    first = jaccard_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those of which nothing remains go."""
    # Numbers stand in for the other columns' names, which may equal those of the result.
    others = {c: f"column {k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    cut = remove_repeated_passages(docs.withColumnsRenamed(others), keep=tuple(others.values()))
    cut = cut.where("n_removed = 0 or trim(text) != ''").withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select("doc_id", "text", "n_chars", *others.values()).withColumnsRenamed({k: c for c, k in others.items()}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared folder and read again."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
