"""The operators applied to the corpus tables: each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import curve_search, decontaminate, divergence, packing, quality, simhash, substring_dedup
from rentscope.llm import token_files, toxicity, vector_graph
from rentscope.llm.folds import fold
from rentscope.llm.tokens import tokenizer_file


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _scored(docs: DataFrame, held_out: F.Column, score: str, least: float) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= least).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; labels with crc32(doc_id) mod 5 = 0 are held out."""
    docs, labels = _table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs, labels.select("doc_id", "quality").filter(~held_out))
    return _scored(quality.score(docs, model), held_out, "quality_score", 0.3)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; labels with crc32(doc_id) mod 3 = 1 are held out."""
    docs, labels = _table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs.filter(~held_out), labels.select("doc_id", "toxic").filter(~held_out))
    return _scored(toxicity.score(docs, model), held_out, "toxicity", 0.7)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document cut and packed into sequences of 4096 ids, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, tables, "documents"), tokenizer_file(tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document written to token files and read back, with a checksum of its ids."""
    files = token_files.write(_table(spark, tables, "documents"), tokenizer_file(tokenizer))
    return token_files.read(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of four-word shingles at most 4 bits apart."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps once passages of 50 words from earlier documents are removed."""
    cleaned = substring_dedup.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words edited, and which item."""
    return decontaminate.matches(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, as links and components."""
    return vector_graph.near_duplicates(_table(spark, tables, "embeddings"), least=0.93)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    return curve_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return divergence.divergence(_table(spark, tables, "documents"), least_docs=10, k=10)
