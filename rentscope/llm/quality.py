"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Each passage is encoded by the share of
its byte pairs, hashed to a fixed number of slots, which shows spelling, symbols and
markup whatever the language.  Gated attention weighs the passages,

    weight ~ exp(w . (tanh(V h) * sigmoid(U h))),

and a logistic layer scores the weighted mean, so a document can be judged by the few
passages that give it away although only documents are labelled.

Whole texts are scored.  A null or empty text is one passage without any byte pair
and gets the score of the biases.  Without labels of both kinds, every score is the
share of good documents, or 0.5 when there are no labels at all.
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

PASSAGE_WORDS = 64
SLOTS = 512
_SLOT_OF_PAIR = (T.mixed(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encoded passages of all texts, and the number of each text's first passage (one more for the end)."""
    raw, bounds = T.utf8(column)
    w = T.words(raw, bounds)
    counts = np.diff(w.rows)
    place = np.arange(len(w.starts)) - np.repeat(w.rows[:-1], counts)
    opens = w.starts[(place % PASSAGE_WORDS == 0) & (place > 0)]
    edges = np.sort(np.concatenate([bounds[:-1], opens]))  # every text has one passage at least
    firsts = np.concatenate([np.searchsorted(opens, bounds[:-1]) + np.arange(len(bounds) - 1), [len(edges)]])
    owner = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(raw))))
    pair = raw[:-1].astype(np.int64) << 8 | raw[1:] if len(raw) else np.zeros(0, np.int64)
    within = owner[:-1] == owner[1:]
    keys = owner[:-1][within] * SLOTS + _SLOT_OF_PAIR[pair[within]]
    found = np.bincount(keys, minlength=len(edges) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
    return np.sqrt(found / np.maximum(found.sum(1, keepdims=True), 1)), firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class QualityModel:
    """Layers: encoder E, e; attention V, U, w; output c, b."""

    layers: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.layers
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        raw = (t * g) @ p["w"]
        lengths = np.diff(firsts)
        a = np.exp(raw - np.repeat(np.maximum.reduceat(raw, firsts[:-1]), lengths))
        a /= np.repeat(np.add.reduceat(a, firsts[:-1]), lengths)
        z = np.add.reduceat(a[:, None] * h, firsts[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ p["c"] + p["b"])}

    def scores(self, column: pa.Array) -> np.ndarray:
        if not len(column):
            return np.zeros(0)
        return self.forward(*passages(column))["score"].astype(np.float64)


def gradients(model: QualityModel, x: np.ndarray, firsts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean logistic loss over a batch of bags."""
    p, f = model.layers, model.forward(x, firsts)
    lengths = np.diff(firsts)
    out = (f["score"] - y) / len(y)
    dz = np.repeat(out[:, None] * p["c"], lengths, axis=0)
    pull = (dz * f["h"]).sum(1)
    draw = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, firsts[:-1]), lengths))
    gated = draw[:, None] * p["w"]
    dt, dg = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
    dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
    return {
        "E": x.T @ dh, "e": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
        "w": (f["t"] * f["g"]).T @ draw, "c": f["z"].T @ out, "b": out.sum(keepdims=True),
    }


def fit(bags: list[np.ndarray], good: np.ndarray, width: int = 16, steps: int = 800, rate: float = 0.01) -> QualityModel:
    """Adam over shuffled batches of 64 bags, each bag seen ``steps`` * 64 / bags times but 12 at least; seeded."""
    rng = np.random.default_rng(7)
    shape = {"E": (SLOTS, width), "e": (width,), "V": (width, width), "U": (width, width), "w": (width,), "c": (width,), "b": (1,)}
    scale = {"E": 1.0, "e": 0.0, "b": 0.0}
    layers = {k: (rng.normal(size=s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shape.items()}
    model = QualityModel(layers)
    mean, square = ({k: np.zeros_like(v) for k, v in layers.items()} for _ in range(2))
    step, batches = 0, -(-len(bags) // 64)
    epochs = max(12, -(-steps // batches)) if batches else 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            firsts = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
            slopes = gradients(model, np.concatenate([bags[i] for i in some]).astype(np.float32), firsts, good[some])
            step += 1
            for k, v in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v**2
                scaled = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                layers[k] = (layers[k] - rate * 0.1 ** (step / (epochs * batches)) * scaled).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents; ``labels`` has doc_id and quality (1: good)."""
    chosen = sample_ids(labels.filter(F.col("quality").isNotNull()).distinct(), max_documents, "quality")
    # The sample's size is bounded by the parameter, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                x, firsts = passages(part.column("text"))
                bags = [x[a:b].astype(np.float16).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("quality").cast("int32"), pa.array(bags, pa.binary())], ["quality", "bag"])

    sample = rows.mapInArrow(encoded, "quality int, bag binary").collect()
    good = np.array([r.quality == 1 for r in sample], np.float32)
    if not len(good) or good.min() == good.max():
        share = good.mean() if len(good) else 0.5
        flat = fit([], good)
        flat.layers["c"][:] = 0
        flat.layers["b"][:] = np.log(np.clip(share, 1e-6, 1 - 1e-6) / (1 - np.clip(share, 1e-6, 1 - 1e-6)))
        return flat
    return fit([np.frombuffer(r.bag, np.float16).reshape(-1, SLOTS) for r in sample], good)


def score(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with a quality score of 0 to 1 for every whole text, added as ``column``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                yield part.append_column(column, pa.array(shared.value.scores(part.column("text"))))

    rest = docs.drop(column)
    return rest.mapInArrow(scored, StructType([*rest.schema.fields, StructField(column, DoubleType())]))
