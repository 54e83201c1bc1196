"""What sets each source of documents apart from the others of its language.

Every source of a language gives each common term a smoothed share of its words, in whole
billionths.  Two shares p and q of a term differ by floor((p - q)^2 / (p + q)).

- For each two sources of a language these differences are summed over all common terms.
- For each source the terms are ranked that it uses more than its language does.

The ranking keeps a dominance skyband: a term that k others beat in count within the
source, in rarity within the language and in order of text cannot be among the first k.
Every partition drops such terms of its own, the rest are merged by source, and only what
is left there is ranked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm import store
from rentscope.llm import text as T

CHUNK_BYTES = 6_000_000
BUFFERED = 50_000
UNIT = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term of every (lang, source); nulls count as empty text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text", CHUNK_BYTES):
                yield from _counted(part)

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = named.mapInArrow(counted, "lang string, source string, term string, count bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _counted(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    raw, bounds = T.utf8(part.column("text"))
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    words = T.words(raw, bounds, T.NOT_ALPHABETIC)
    if not len(words.starts):
        return
    groups: dict[tuple[str, str], int] = {}
    pairs = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
    group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs])
    doc = np.repeat(np.arange(part.num_rows), np.diff(words.rows))
    _, first, term = np.unique(T.Hasher(raw)(words.starts, words.ends), return_index=True, return_inverse=True)
    cells, counts = np.unique(term * len(groups) + group[doc], return_counts=True)
    held = np.unique(term * part.num_rows + doc)
    of_cell = np.searchsorted(cells, held // part.num_rows * len(groups) + group[held % part.num_rows])
    spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
    whole = raw.tobytes()
    texts = pa.array([whole[a:b] for a, b in spans], pa.binary()).cast(pa.string())
    langs, sources = (pa.array(side, pa.string()) for side in zip(*groups, strict=True))
    which = pa.array(cells % len(groups))
    yield pa.RecordBatch.from_arrays(
        [
            langs.take(which),
            sources.take(which),
            texts.take(pa.array(cells // len(groups))),
            pa.array(counts),
            pa.array(np.bincount(of_cell, minlength=len(cells))),
        ],
        ["lang", "source", "term", "count", "docs"],
    )


def shares(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), by long division, as the product may not fit 64 bits."""
    whole, rest = np.divmod(count + 2, total + 2 * terms)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digit
    return whole + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def skyband(count: np.ndarray, common: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate: count no less, ``common`` no more, ``place`` earlier.

    Rows are read so that all who dominate one come before it.  Whoever has k rivals has k
    within the band, so each block is compared with the band so far and with itself.
    """
    order = np.lexsort((place, common, -count))
    band = np.zeros(0, np.int64)
    for at in range(0, len(order), 512):
        mine = order[at : at + 512]
        rivals = np.concatenate([band, mine])
        beaten = (common[rivals] <= common[mine, None]) & (place[rivals] < place[mine, None])
        beaten[:, len(band) :] &= np.tri(len(mine), k=-1, dtype=bool)
        band = np.concatenate([band, mine[beaten.sum(1) < k]])
    return band


class Totals:
    """Sources of each language with their words, and the language's own words and terms."""

    def __init__(self, rows: list):
        self.sources: dict[str, list[str]] = defaultdict(list)
        words = defaultdict(list)
        for row in sorted(rows, key=lambda r: (r.lang, r.source)):
            self.sources[row.lang].append(row.source)
            words[row.lang].append(row.words)
        self.words = {lang: np.array(some, np.int64) for lang, some in words.items()}
        self.terms = {row.lang: row.terms for row in rows}


def _blocks(batches: Iterator[pa.RecordBatch], totals: Totals) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Per language and some of its terms: the terms, and their counts by source as a matrix."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [batch] if batch is not None and batch.num_rows else []
        if not held or (batch is not None and sum(b.num_rows for b in held) < BUFFERED):
            continue
        rows, held = pa.Table.from_batches(held).combine_chunks(), []
        for lang in pc.unique(rows.column("lang")).to_pylist():
            mine = rows.filter(pc.equal(rows.column("lang"), lang)).combine_chunks()
            lists = mine.column("sources").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            cells = lists.flatten()
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            column = pc.index_in(cells.field("source"), pa.array(totals.sources[lang], pa.string())).to_numpy()
            for at in range(0, len(lists), step := max(1, 20_000_000 // len(totals.sources[lang]))):
                some = (row >= at) & (row < at + step)
                counts = np.zeros((min(step, len(lists) - at), len(totals.sources[lang])), np.int64)
                counts[row[some] - at, column[some]] = cells.field("count").to_numpy()[some]
                yield lang, mine.column("term").slice(at, step).combine_chunks(), counts


def _pair_sums(terms: DataFrame, shared) -> DataFrame:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sums = shared.value, {}
        for lang, _, counts in _blocks(batches, totals):
            p = shares(counts, totals.words[lang], totals.terms[lang])
            mine = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for i in range(p.shape[1] - 1):
                for at in range(0, len(p), 4096):
                    mine[i, i + 1 :] += apart(p[at : at + 4096, i, None], p[at : at + 4096, i + 1 :]).sum(0)
        for lang, mine in sums.items():
            names = pa.array(totals.sources[lang], pa.string())
            for i in range(len(mine)):
                other = np.delete(np.arange(len(mine)), i)
                value = np.maximum(mine[i], mine[:, i])[other]
                columns = [pa.array([name] * len(other), pa.string()) for name in (lang, totals.sources[lang][i])]
                columns += [names.take(pa.array(other)), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    sums = terms.mapInArrow(summed, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


_BAND = "lang string, source string, item string, value bigint, count bigint, common bigint"


def _band(rows: pa.Table, k: int) -> pa.Table:
    """The skyband of the rows of one source."""
    order = pc.sort_indices(rows.column("item").cast(pa.binary())).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return rows.take(pa.array(skyband(rows.column("count").to_numpy(), rows.column("common").to_numpy(), place, k)))


def _candidates(terms: DataFrame, shared, k: int) -> DataFrame:
    """Terms used more by a source than by its language, without those that k others of the partition dominate."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, bands = shared.value, {}
        for lang, items, counts in _blocks(batches, totals):
            common = counts.sum(1)
            q = shares(common, int(totals.words[lang].sum()), totals.terms[lang])
            for i, source in enumerate(totals.sources[lang]):
                p = shares(counts[:, i], totals.words[lang][i], totals.terms[lang])
                more = np.flatnonzero((counts[:, i] > 0) & (p > q))
                columns = [pa.array([name] * len(more), pa.string()) for name in (lang, source)]
                columns += [items.take(pa.array(more)), pa.array(apart(p, q)[more]), pa.array(counts[more, i]), pa.array(common[more])]
                found = pa.Table.from_arrays(columns, ["lang", "source", "item", "value", "count", "common"])
                held = bands.get((lang, source))
                bands[lang, source] = _band(pa.concat_tables([held, found]) if held else found, k)
        for band in bands.values():
            yield from band.to_batches()

    return terms.mapInArrow(banded, _BAND)


def divergence(docs: DataFrame, least_docs: int = 10, k: int = 10) -> DataFrame:
    """Ranked differences of every (lang, source) of ``docs``: lang, source, part, item, value, rank.

    Part ``pair`` has a row for each other source of the language, part ``term`` the first
    ``k`` terms that the source uses more than its language.  Terms are runs of letters and
    of any characters beyond ASCII; they count from ``least_docs``
    documents of the language on; only A-Z are lower-cased.  Null texts, languages and
    sources count as empty; repeated rows count each time.  Without common terms all pairs
    are 0 apart.  The totals of each source reach the driver and the tasks: one row each,
    far fewer than the rows for their pairs that the result holds.
    """
    found = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources")
    )
    terms = store.kept(found.filter(F.col("docs") >= least_docs).select("lang", "term", "sources"), "common-terms")
    cells = terms.select("lang", F.explode("sources").alias("s"))
    words = cells.groupBy("lang", "s.source").agg(F.sum("s.count").alias("words"))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    every = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    every = every.join(words, ["lang", "source"], "left").join(vocabulary, "lang", "left").na.fill(0, ["words", "terms"])
    groups = store.kept(every, "source-totals")
    shared = docs.sparkSession.sparkContext.broadcast(Totals(groups.collect()))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source != item")
    pairs = pairs.join(_pair_sums(terms, shared), ["lang", "source", "item"], "left").na.fill(0, ["value"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple[str, str], pa.Table] = {}
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys = rows.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
            for key in keys.to_pylist():
                mine = rows.filter(pc.and_(pc.equal(rows["lang"], key["lang"]), pc.equal(rows["source"], key["source"])))
                held = bands.get((key["lang"], key["source"]))
                bands[key["lang"], key["source"]] = _band(pa.concat_tables([held, mine]) if held else mine, k)
        for band in bands.values():
            yield from band.to_batches()

    best = _candidates(terms, shared, k).repartition("lang", "source").mapInArrow(merged, _BAND)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns, rank).unionByName(
        best.withColumn("part", F.lit("term")).select(*columns, rank).filter(F.col("rank") <= k)
    )
