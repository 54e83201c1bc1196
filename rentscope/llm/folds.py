"""Held-out folds of documents and bounded, repeatable samples of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, of: int) -> Column:
    """crc32 of the id as text, modulo ``of``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % of


def sample_ids(rows: DataFrame, size: int, *keep: str) -> DataFrame:
    """At most ``size`` rows in the order of a hash of doc_id: the same ones on every run."""
    return (
        rows.select("doc_id", *keep)
        .filter(F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", *keep)
        .limit(size)
    )
