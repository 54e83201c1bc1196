"""Groups of rows that tasks work on: whole runs of a key, hot keys split, linked rows joined up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm import store

PARTS = 10_000


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches regrouped so that no run of equal ``key`` is cut, with the place where each run begins (and the end).

    The rows come sorted by ``key``.  Memory is bounded by one batch and the longest run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        same = held and held[-1].column(key)[-1].as_py() == keys[0]
        if same and not len(changes):
            held.append(batch)
            continue
        cut = int(changes[-1]) if len(changes) else 0
        if held or cut:
            yield _run_starts([*held, batch.slice(0, cut)], key)
        held = [batch.slice(cut)]
    if held:
        yield _run_starts(held, key)


def _run_starts(parts: list[pa.RecordBatch], key: str) -> tuple[pa.RecordBatch, np.ndarray]:
    whole = pa.concat_batches([p for p in parts if p.num_rows])
    keys = whole.column(key).to_numpy(zero_copy_only=False)
    return whole, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def split_hot(rows: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """Rows with a bigint ``cell``, so that any two rows of a key share a cell and no cell outgrows a task.

    A key with more than ``most`` rows is dealt into blocks by a hash of ``by``; its rows
    go to every pair of blocks that holds theirs.  Other keys are a cell of their own.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > most)
    hot = sizes.select(key, F.ceil(F.col("_n") / most).cast("int").alias("_blocks"))
    known = rows.join(hot, key, "left")
    block = F.pmod(F.xxhash64(by, F.lit(1)), F.col("_blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.xxhash64(key, F.least(block, other), F.greatest(block, other)),
    )
    cells = F.when(F.col("_blocks").isNull(), F.array(F.xxhash64(key))).otherwise(others)
    return known.withColumn("cell", F.explode(cells)).drop("_blocks")


def join_hot(rows: DataFrame, known: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """``rows`` joined to ``known``, which has one row per key, where one key may hold a third of the rows.

    ``counts`` (the key and ``n``, its number of rows) is a written table.  Keys with more than
    a ``PARTS``th of all rows are dealt into as many parts as they have such shares, and their
    row of ``known`` goes to each part.  Neither the list of these keys nor the rows repeated
    for them can outgrow ``PARTS``, whatever the size of the table.
    """
    share = (counts.agg(F.sum("n")).first()[0] or 0) / PARTS
    hot = counts.filter(F.col("n") > share).select(key, F.ceil(F.col("n") / F.lit(max(share, 1.0))).cast("int").alias("_parts"))
    hot = F.broadcast(hot.filter("_parts > 1"))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0)).cast("int")
    dealt = rows.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    repeated = known.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.join(repeated.drop("_parts"), [key, "_part"]).drop("_part")


def by_cell(rows: DataFrame, cell: str = "cell") -> DataFrame:
    """Rows of a cell together, in one partition."""
    return rows.repartition(cell).sortWithinPartitions(cell)


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Connected components of ``links`` (a, b: bigint): node, root (the smallest node reachable).

    Every round points each node's neighbours to the smallest node it knows, first the
    larger neighbours, then all smaller ones, until each node points to its root.  The
    number of rounds grows with the logarithm of the longest chain.  Rounds are written
    to the shared folder, and nothing but two totals reaches the driver.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = store.kept(links.filter("a != b").select(larger, smaller).distinct(), name)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = store.kept(downward.union(least).distinct(), name)
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == before or not total[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = total
