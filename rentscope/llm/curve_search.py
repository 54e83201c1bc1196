"""Nearest vectors found along space-filling curves.

1. Vectors are projected to a few dimensions and ordered along a Hilbert curve, which keeps
   most neighbours close.  Where it parts some, other curves, turned and shifted, do not.
2. Spark partitions the rows of every curve by ranges of their place on it, and numbers them.
3. A sample of the queries is compared with all rows.  How far their true neighbours lie off
   on the nearest curve tells how wide the window has to be for the wanted recall.
4. Every query travels to the blocks of rows that its window touches on each curve.  What is
   nearest there, by exact distance, is merged over blocks and curves.

Vectors without structure have their neighbours anywhere on a curve.  The windows then grow
with the table, up to the comparison of all queries with all rows in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm import grouping, store

DIMENSIONS = 8
BITS = 16
FOUND = "query_id bigint, vec_id bigint, score double"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in double precision, one per row; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer cells (one row each), as rows of bytes in order.

    From the highest bit down, every sub-cube says how the curve turns and mirrors within
    it (Skilling, "Programming the Hilbert curve"); a Gray code then numbers the sub-cubes.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(upper, lower, swapped)
            if axis.ctypes.data != x[0].ctypes.data:
                axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    ordered = x.T[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None] & 1
    return np.packbits(ordered.astype(np.uint8).reshape(len(cells), -1), axis=1)


class Curves:
    """Several curves, each through its own projection, fitted on sampled vectors."""

    def __init__(self, sample: np.ndarray, count: int):
        self.width = sample.shape[1]
        centred = sample - sample.mean(0)
        _, axes = np.linalg.eigh(centred.T @ centred)
        main = axes[:, ::-1][:, : 2 * DIMENSIONS]  # the directions in which vectors differ most
        self.maps = []
        for number in range(count):
            draw = np.random.default_rng(number)
            turn, _ = np.linalg.qr(draw.normal(size=(main.shape[1],) * 2))
            axes = main @ turn[:, :DIMENSIONS]
            seen = sample @ axes
            low, size = seen.min(0), np.maximum(np.ptp(seen, axis=0), 1e-300)
            # The cube is twice as wide as what was seen, so every shift keeps it inside.
            self.maps.append((axes, low - size * draw.random(len(low)), 2 * size))

    def keys(self, vectors: np.ndarray, number: int) -> np.ndarray:
        axes, low, size = self.maps[number]
        cells = np.clip((vectors @ axes - low) / size, 0, 1) * ((1 << BITS) - 1)
        return hilbert_keys(cells.astype(np.int64), BITS)


def closest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, others: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query's number, id, distance) of the ``k`` nearest vectors with another id than the query's."""
    norms = (vectors**2).sum(1)
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        rough = norms - 2 * some @ vectors.T
        rough[ids[at : at + 256, None] == others] = np.inf
        # Rounding may reorder near ties, so all close to the k-th are measured exactly.
        last = np.partition(rough, k - 1, axis=1)[:, k - 1] if rough.shape[1] > k else np.full(len(some), np.inf)
        slack = 1e-9 * ((some**2).sum(1) + norms.max(initial=0))
        for i, row in enumerate(rough):
            near = np.flatnonzero((row <= last[i] + slack[i]) & (row < np.inf))
            exact = np.sqrt(((some[i] - vectors[near]) ** 2).sum(1))
            for j in np.lexsort((others[near], exact))[:k]:
                yield at + i, int(others[near[j]]), float(exact[j])


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, ties to the smaller id, with their rank."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.filter("vec_id is not null and embedding is not null").filter(~bad & F.exists("embedding", lambda x: x != 0))


def _sampled(rows: DataFrame, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``size`` rows, the same ones on every run."""
    some = rows.orderBy(F.xxhash64("vec_id", "embedding"), "vec_id").limit(size).collect()
    out = np.zeros((len(some), width or 0))
    for row, held in zip(out, some, strict=True):
        row[: len(held.embedding)] = held.embedding
    return np.array([r.vec_id for r in some], np.int64), out


def _found(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], FOUND.split()[::2])


def _compared(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest of all rows for each of some queries."""
    shared, width = rows.sparkSession.sparkContext.broadcast((ids, vectors)), vectors.shape[1]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = shared.value
        for batch in batches:
            if batch.num_rows:
                near = closest(asked, ids, matrix(batch.column("embedding"), width), batch.column("vec_id").to_numpy(), k)
                yield _found([(int(ids[i]), other, score) for i, other, score in near])

    return best(rows.mapInArrow(compared, FOUND), k)


def _placed(rows: DataFrame, curves: Curves, count: int) -> DataFrame:
    """Every row once per curve, numbered by ``place`` along all curves, one behind the other."""
    shared = rows.sparkSession.sparkContext.broadcast(curves)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("embedding"), shared.value.width)
            for curve in range(count):
                keys = [key.tobytes() for key in shared.value.keys(vectors, curve)]
                yield batch.append_column("curve", pa.array([curve] * len(keys), pa.int32())).append_column("key", pa.array(keys, pa.binary()))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            numbers = pa.array(range(done, done + batch.num_rows), pa.int64())
            done += batch.num_rows
            yield batch.drop_columns("key").append_column("part", pa.array([part] * batch.num_rows, pa.int32())).append_column("number", numbers)

    fields = "vec_id bigint, embedding array<double>, asks boolean, curve int"
    order = ["curve", "key", "vec_id"]
    ranged = rows.mapInArrow(keyed, f"{fields}, key binary").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = store.kept(ranged.mapInArrow(numbered, f"{fields}, part int, number bigint"), "curve-rows")
    # One row per partition.
    sizes = parts.groupBy("part").agg(F.count("*").alias("size")).orderBy("part").collect()
    before = np.cumsum([0, *[r["size"] for r in sizes]]).tolist()
    starts = [(r.part, start) for r, start in zip(sizes, before, strict=False)]
    starts = rows.sparkSession.createDataFrame(starts, "part int, start bigint")
    return parts.join(F.broadcast(starts), "part").select("vec_id", "embedding", "asks", "curve", (F.col("start") + F.col("number")).alias("place"))


def _window(placed: DataFrame, true: DataFrame, recall: float, k: int) -> tuple[int, float]:
    """How far from a query its window has to reach, and the share of true neighbours within."""
    asked = placed.filter("asks").select(F.col("vec_id").alias("query_id"), "curve", F.col("place").alias("own"))
    held = placed.filter("not asks").select("vec_id", "curve", "place")
    near = true.join(asked, "query_id").join(held, ["vec_id", "curve"])
    # At most k rows for each sampled query.
    gaps = near.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("own"))).alias("gap")).collect()
    gaps = np.sort([r.gap for r in gaps])
    if not len(gaps):
        return k, 1.0
    width = max(k, int(gaps[min(len(gaps) - 1, int(np.ceil(recall * len(gaps))))]))
    return width, float((gaps <= width).mean())


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    curves: int = 4,
    block: int = 4096,
    fitted: int = 5000,
    audited: int = 200,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` (both vec_id, embedding).

    Columns: query_id, rank (from 1), vec_id, score (Euclidean distance), audited_recall.
    Vectors with the query's own id are no candidates.  Null, zero and non-finite vectors
    and those without an id take no part; a shorter vector counts as ending in zeros.  An
    id with several vectors is as near as the nearest of them.  Fewer candidates than ``k``
    are all returned.

    The curves are fitted on ``fitted`` rows and the window on ``audited`` queries, compared
    with all rows; ``audited_recall`` is the share of their true neighbours in the window.
    """
    # Of equal vectors only the first k + 1 by id can be among the k nearest.
    equal = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    offered = usable(vectors).distinct().withColumn("_n", F.row_number().over(equal)).filter(F.col("_n") <= k + 1).drop("_n")
    rows = offered.withColumn("asks", F.lit(False)).union(usable(queries).distinct().withColumn("asks", F.lit(True)))
    rows = store.kept(rows, "search-rows")
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    offers, asking = rows.filter("not asks").drop("asks"), rows.filter("asks").drop("asks")
    _, fit = _sampled(offers, fitted, width)
    if not len(fit):
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double, audited_recall double")
    placed = _placed(rows, Curves(fit, curves), curves)
    reach, share = _window(placed, _compared(offers, *_sampled(asking, audited, width), k), recall, k)

    spot = F.col("place")
    first, last = F.greatest(F.floor((spot - reach) / block), F.lit(0)), F.floor((spot + reach) / block)
    cells = F.when(F.col("asks"), F.sequence(first, last)).otherwise(F.array(F.floor(spot / block)))
    # A block where one curve ends and the next begins is a cell for each.
    cells = F.transform(cells, lambda number: number * curves + F.col("curve"))
    cells = grouping.by_cell(placed.select("vec_id", "embedding", "asks", F.explode(cells).alias("cell")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, starts in grouping.runs(batches, "cell"):
            ids, asks = part.column("vec_id").to_numpy(), part.column("asks").to_numpy(zero_copy_only=False)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                mine, x = ids[a:b], matrix(part.column("embedding").slice(a, b - a), width)
                who = asks[a:b]
                if who.any() and not who.all():
                    near = closest(x[who], mine[who], x[~who], mine[~who], k)
                    yield _found([(int(mine[who][i]), other, score) for i, other, score in near])

    found = best(cells.mapInArrow(searched, FOUND), k)
    return found.select("query_id", "rank", "vec_id", "score", F.lit(share).alias("audited_recall"))
