"""Toxicity scores by non-negative positive-unlabelled learning.

Known toxic documents are the positives; a sample of all other text stands for the
corpus as it is, toxic share included.  The classifier minimises the risk

    prior x E_pos[loss(+)] + max(0, E_unlabelled[loss(-)] - prior x E_pos[loss(-)])

whose second part estimates the error on clean text alone; when a step drives it
below zero, that step goes back up instead of overfitting the positives.

A text becomes the set of its words and word beginnings, hashed to a fixed number of
buckets, so whole texts of any length are scored in one vectorised pass.  Case and
punctuation do not count.  A null or empty text has no words and gets the score of
the bias alone, which is low.  Without any positive, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rentscope.llm import text as T
from rentscope.llm.folds import sample_ids

BUCKETS = 1 << 18
PREFIX_BYTES = 4


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words and word beginnings, and where each text's begin."""
    raw, bounds = T.utf8(column)
    raw = T.lower(raw)
    w = T.words(raw, bounds, T.NOT_LETTERS)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(w.rows))
    hashed = T.Hasher(raw)
    long = w.ends - w.starts > PREFIX_BYTES
    begins = w.starts[long]
    start = hashed(begins, begins + PREFIX_BYTES) ^ np.uint64(1)
    codes = np.concatenate([hashed(w.starts, w.ends), start]) & np.uint64(BUCKETS - 1)
    keys = np.concatenate([row, row[long]]) * np.uint64(BUCKETS) + codes
    keys = np.unique(keys)
    edges = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) * np.uint64(BUCKETS))
    return (keys % np.uint64(BUCKETS)).astype(np.int32), edges


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        buckets, edges = word_sets(column)
        logits = _sums(self.weights[buckets], edges) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def telling(sets: list[np.ndarray], positive: np.ndarray, least: int, lift: float) -> np.ndarray:
    """Buckets found in ``least`` positives or more, ``lift`` times as often as in other text, and not by chance."""
    seen = [
        np.bincount(np.concatenate([s for s, p in zip(sets, positive, strict=True) if p == kind]), minlength=BUCKETS)
        for kind in (True, False)
    ]
    rates = seen[0] / positive.sum(), seen[1] / (~positive).sum()
    expected = positive.sum() * rates[1]
    by_chance = seen[0] < expected + 3 * np.sqrt(expected)
    return np.flatnonzero((seen[0] >= least) & (rates[0] >= lift * rates[1]) & ~by_chance)


def fit(
    sets: list[np.ndarray],
    positive: np.ndarray,
    prior: float,
    least: int = 3,
    lift: float = 4.0,
    steps: int = 300,
    rate: float = 0.05,
    decay: float = 1e-5,
) -> ToxicityModel:
    """Minimise the non-negative risk over the telling words by full-batch Adam steps."""
    used = telling(sets, positive, least, lift)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    sets = [place[s][place[s] >= 0] for s in sets]
    index, lengths = np.concatenate(sets), np.array([len(s) for s in sets])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    n_pos, n_all = positive.sum(), (~positive).sum()
    theta = np.zeros(len(used) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(_sums(theta[:-1][index], edges) + theta[-1], -60, 60)))
        loss_clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        clean_risk = loss_clean[~positive].sum() / n_all - prior * loss_clean[positive].sum() / n_pos
        of_clean = np.where(positive, -prior * p / n_pos, p / n_all)
        slope = -of_clean if clean_risk < 0 else of_clean + np.where(positive, prior * (p - 1) / n_pos, 0)
        grad = np.append(np.bincount(index, np.repeat(slope, lengths), len(used)), slope.sum())
        grad[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def train(
    docs: DataFrame, labels: DataFrame, max_positives: int = 3000, max_unlabelled: int = 9000
) -> ToxicityModel:
    """Fit on at most ``max_positives`` toxic documents and ``max_unlabelled`` others.

    ``docs`` and ``labels`` (doc_id, toxic) are what may be learnt from.  The share of
    toxic rows among the labelled ones is the class prior.  Only hashed word sets of
    the sample reach the driver.
    """
    known = labels.filter(F.col("toxic").isNotNull())
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positives = sample_ids(known.filter("toxic = 1").distinct(), max_positives)
    others = sample_ids(docs, max_unlabelled)
    chosen = positives.select("doc_id", F.lit(True).alias("positive")).union(
        others.select("doc_id", F.lit(False).alias("positive"))
    )
    # The sample's size is bounded by the two parameters, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                buckets, edges = word_sets(part.column("text"))
                found = [buckets[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("positive"), pa.array(found, pa.binary())], ["positive", "buckets"]
                )

    sample = rows.mapInArrow(sets, "positive boolean, buckets binary").collect()
    positive = np.array([r.positive for r in sample], bool)
    if not positive.any() or positive.all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -60.0)
    prior = min(max(share, 1e-3), 0.9)
    return fit([np.frombuffer(r.buckets, np.int32) for r in sample], positive, prior)


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score of 0 to 1 for every whole text, added as ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                yield part.append_column(column, pa.array(shared.value.scores(part.column("text"))))

    rest = docs.drop(column)
    schema = StructType([*rest.schema.fields, StructField(column, DoubleType())])
    return rest.mapInArrow(scored, schema)
