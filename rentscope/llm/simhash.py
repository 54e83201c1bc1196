"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is the majority of that bit over the 64-bit hashes of a text's word
shingles.  Fingerprints that differ in at most ``distance`` bits are linked, all of
them, by a generalised pigeonhole search:

- The 64 bits are dealt into groups, bits that go together in one group.
- Each group g gets a threshold t(g), the sum being distance - groups + 1.  Two linked
  fingerprints then differ in at most t(g) bits in some group g.  A threshold of -1
  leaves a group out.
- Dynamic programming picks the thresholds, and the number of groups, with the fewest
  expected probes and candidates, from bit counts over all fingerprints.
- Fingerprints meet where they agree on a group up to its threshold, and whoever meets
  is compared in full.

Texts with one fingerprint are a single node.  Buckets of near copies give off the edges
of a spanning forest instead of all pairs, and large ones are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope.llm import grouping, store
from rentscope.llm import text as T

SEED = 42
BITS = 64
BLOCK = 1 << 14  # hashes whose bits are laid out at a time


def _shingle_hashes(text: str | None, size: int) -> list[bytes]:
    """Digests of all runs of ``size`` words, lower-cased in ASCII; of the whole text if it has fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    gaps = [-1, *np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    return [digest(joined[a + 1 : b], SEED) for a, b in zip(gaps, gaps[min(size, len(words)) :], strict=False)]


def fingerprints_of(texts: list[str | None], size: int) -> np.ndarray:
    """The fingerprint of each text.  Bits take far more room than the hashes that hold them, so
    they are counted block by block; a text of any length needs no more than its hashes."""
    hashes = [b"".join(_shingle_hashes(t, size)) for t in texts]
    counts = np.array([len(h) // 8 for h in hashes])
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        flat = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)
        starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
        ones = np.zeros((len(some), BITS), np.int32)
        for at in range(0, len(flat), BLOCK):
            block = np.unpackbits(flat[at : at + BLOCK], axis=1)
            first, last = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + len(block))
            edges = np.maximum(starts[first:last] - at, 0)
            ones[first:last] += np.add.reduceat(block, edges, axis=0, dtype=np.int32)
        out[some] = np.packbits(ones > counts[some, None] // 2, axis=1).view(">u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int, column: str = "fingerprint") -> DataFrame:
    """``docs`` without its text but with the 64-bit fingerprint of the whole text, as bigint; 0 without words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                found = fingerprints_of(part.column("text").to_pylist(), shingle).view(np.int64)
                yield part.drop_columns("text").append_column(column, pa.array(found))

    rest = docs.drop(column)
    fields = [f for f in rest.schema.fields if f.name != "text"]
    return rest.mapInArrow(hashed, StructType([*fields, StructField(column, LongType())]))


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are 1; summed by Spark over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells)], ["cell", "n"])

    found = prints.mapInArrow(sums, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for row in found:
        flat[row.cell] = row.n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def groups_of_bits(rows: int, both: np.ndarray, count: int) -> list[list[int]]:
    """The 64 bits in ``count`` groups of even size, each grown by the bit that correlates most with it."""
    p = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(count, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) // k:
            group.append(left.pop(int(np.argmax(tie[np.ix_(group, left)].sum(0)))))
        out.append(group)
    return out


def _within(disagree: np.ndarray, most: int) -> np.ndarray:
    """Chance that a pair differs in at most 0, 1, ... ``most`` of the bits, each by its own chance."""
    exact = np.zeros(most + 1)
    exact[0] = 1
    for q in disagree:
        exact[1:] = exact[1:] * (1 - q) + exact[:-1] * q
        exact[0] *= 1 - q
    return np.cumsum(exact)


def plan(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and their thresholds with the least expected work."""
    rows = max(rows, 1)  # without rows every plan would look free
    p = np.diag(both) / rows
    disagree = 2 * p * (1 - p)
    best = (np.inf, [])
    for count in range(min(2, distance + 1), distance + 2):
        groups = groups_of_bits(rows, both, count)
        budget = distance - count + 1
        # state: sum of thresholds so far -> (cost, thresholds); thresholds run from -1 to the budget that is left
        states = {0: (0.0, [])}
        for group in groups:
            chance = _within(disagree[group], distance)
            probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            cost = [0.0, *(rows * probes * 20 + rows * rows / 2 * chance)]  # a probe costs as much as 20 comparisons
            states = _best(
                (used + t, (so_far + cost[t + 1], [*chosen, t]))
                for used, (so_far, chosen) in states.items()
                for t in range(-1, distance + 1)
            )
        if budget in states and states[budget][0] < best[0]:
            best = (states[budget][0], list(zip(groups, states[budget][1], strict=True)))
    return [(group, t) for group, t in best[1] if t >= 0]


def _best(options: Iterator[tuple[int, tuple[float, list[int]]]]) -> dict[int, tuple[float, list[int]]]:
    out: dict[int, tuple[float, list[int]]] = {}
    for key, value in options:
        if key not in out or value[0] < out[key][0]:
            out[key] = value
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def forest(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect whatever is linked among ``prints``: one less than the members of each component."""
    near = np.zeros(len(prints), bool)
    for at in range(0, len(prints), 256):
        apart = np.bitwise_count(prints[at : at + 256, None] ^ prints[None, :])
        near[at : at + 256] = (apart <= distance).sum(1) > 1
    todo, edges = prints[near], []
    while len(todo):
        reached, todo = todo[:1], todo[1:]
        while len(reached) and len(todo):
            some, reached = reached[:64], reached[64:]
            close = np.bitwise_count(some[:, None] ^ todo[None, :]) <= distance
            hit = close.any(0)
            if hit.any():
                edges.append((some[close.argmax(0)[hit]], todo[hit]))
                reached, todo = np.concatenate([reached, todo[hit]]), todo[~hit]
    return edges


def links(prints: DataFrame, distance: int, most_in_bucket: int = 4096) -> DataFrame:
    """Edges (a, b) between distinct fingerprints (bigint column ``fingerprint``) that connect all linked ones."""
    probes = []
    for number, (group, threshold) in enumerate(plan(*bit_agreement(prints), distance)):
        mask = sum(1 << b for b in group)
        flips = [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(group, t)]
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        probes += [F.xxhash64(F.lit(number), value.bitwiseXOR(F.lit(_signed(flip)))) for flip in flips]
    keyed = prints.select("fingerprint", F.explode(F.array(*probes)).alias("bucket"))
    cells = grouping.by_cell(grouping.split_hot(keyed, "bucket", "fingerprint", most_in_bucket).drop("bucket"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in grouping.runs(batches, "cell"):
            values = rows.column("fingerprint").to_numpy().view(np.uint64)
            several = np.flatnonzero(np.diff(starts) > 1)
            edges = [e for i in several for e in forest(np.unique(values[starts[i] : starts[i + 1]]), distance)]
            if edges:
                ends = [np.concatenate(side).view(np.int64) for side in zip(*edges, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return cells.mapInArrow(joined, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (bigint), component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own included;
    null only where no reachable row has an id.  Texts without words share fingerprint 0.
    """
    hashed = store.kept(fingerprints(docs.select("doc_id", "text"), shingle), "fingerprints")
    distinct = store.kept(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    found = grouping.components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = rooted.join(least, "root").select("fingerprint", "component_id")
    counts = distinct.select("fingerprint", "n")
    return grouping.join_hot(hashed, placed, "fingerprint", counts).select("doc_id", "fingerprint", "component_id")
