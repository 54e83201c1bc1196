"""Upsert without row-level table operations.

Parquet has no MERGE; an upsert is expressed as "existing rows whose key is not
incoming, plus every incoming row" and written as a new table version.  Both
sides are read once and meet in one shuffle by key; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` with keys absent from ``incoming``, plus all of ``incoming``.

    ``incoming`` must hold one row per key (see ``latest_per_key``).  A null in a key
    equals nothing, so such rows of ``existing`` stay.
    """
    both = existing.withColumn("_new", F.lit(False)).unionByName(
        incoming.select(*existing.columns).withColumn("_new", F.lit(True))
    )
    # A key has its stored rows and at most one more, so the window stays small.
    replaced = F.max("_new").over(Window.partitionBy(*keys))
    for key in keys:
        replaced &= F.col(key).isNotNull()
    return both.withColumn("_replaced", replaced).filter("_new or not _replaced").select(*existing.columns)
