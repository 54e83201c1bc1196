"""A corpus cleaned and packed in stages: each takes what the one before kept.

Stages are functions of (spark, docs, folder of tables).  All but the last return the
columns of ``docs``; the last returns the packed pieces.  Each result is written as a
table in the session's shared folder and read again, so a lost executor costs no
earlier stage, and every stage reads its input at full speed.

Near copies and benchmark leaks are decided by doc_id: documents of one id go or stay
together, and rows without an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontaminate, packing, simhash, store, substring_dedup, toxicity
from rentscope.llm.tokens import tokenizer_file

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7; the model learns from the labelled ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labels), "_toxicity")
    return scored.filter(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; rows without an id stay."""
    found = simhash.near_duplicates(docs, shingle=4, distance=4)
    copies = found.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 words that earlier ones hold; a document that loses every word goes."""
    # The other columns travel as one, so none of them gives way to the operator's own.
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    cleaned = substring_dedup.remove_repeats(docs.select("doc_id", "text", rest), window=50)
    kept = cleaned.filter("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("rest").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"])
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; items of a few words may stand in any text and do not count."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet").filter(F.size(F.split(F.trim("text"), r"\s+")) >= 8)
    leaks = decontaminate.matches(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that are left, as pieces of sequences of 4096 ids."""
    return packing.pack(docs, tokenizer_file(None))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = store.kept(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
