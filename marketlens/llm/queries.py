"""Each operator over the stored tables of a folder: ``(spark, tables_dir) -> DataFrame``.

Tables are ``<tables_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text), ``pages`` (page_id, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.chat import rotate_perspectives
from marketlens.llm.chunk_dedup import remove_repeated_passages
from marketlens.llm.decontamination import find_benchmark_passages
from marketlens.llm.embedding_dedup import near_duplicate_vectors
from marketlens.llm.html_text import extract_text
from marketlens.llm.ngram_join import jaccard_components
from marketlens.llm.packing import pack_documents
from marketlens.llm.suffix_dedup import remove_repeated_strings
from marketlens.llm.toxicity import in_held_out_fold, score_toxicity
from marketlens.llm.whitening import whiten


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that start earlier in the corpus."""
    cut = remove_repeated_strings(_read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text, once for each speaker."""
    return rotate_perspectives(_read(spark, tables_dir, "conversations"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, and whether it belongs to the fold kept from training."""
    scored = score_toxicity(_read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones."""
    return remove_repeated_passages(_read(spark, tables_dir, "documents")).drop("text")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return jaccard_components(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def rendered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(_read(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with some words changed."""
    return find_benchmark_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other embeddings each one nearly equals, and the group that they form."""
    return near_duplicate_vectors(_read(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's coordinates on its 32 strongest decorrelated components, one row for each."""
    white = whiten(_read(spark, tables_dir, "embeddings"), components=32)
    one = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")
    rows = white.select("vec_id", "n", "deviation", "identity_error", one)
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        F.col("at.whitened").alias("whitened"),
        F.col("at.explained").alias("explained"),
        "identity_error",
    )
