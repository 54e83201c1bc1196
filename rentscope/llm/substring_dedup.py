"""Removal of passages that an earlier document already holds, word for word.

A window is ``window`` consecutive words of a document.  A word goes if some window over
it also begins in a document with a smaller doc_id.  Windows are judged on the input.

Indexing every text against every other would grow with the square of the corpus, so
windows are first brought together by an anchor: the 8 words in the window with the
smallest hash.  Equal windows have equal anchors.  Runs of windows with one anchor are a
stretch of text, and stretches of equal words are a single one with its first document.

1. Anchors that only one document has are dropped.
2. The words of the remaining stretches, each once, are fetched from the documents and
   dealt to shards by anchor.
3. Every shard builds an FM-index of its stretches, streams them through it, and reports
   the windows that begin in an earlier document.
4. Documents drop the words under reported windows.

An anchor with very many different stretches is split into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import grouping, store
from rentscope.llm import text as T
from rentscope.llm.fm_index import FMIndex

ANCHOR_WORDS = 8
SHARD_WORDS = 300_000
NO_ID = (1 << 63) - 1


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, T.Words]:
    raw, bounds = T.utf8(column)
    words = T.words(raw, bounds)
    return T.Hasher(raw)(words.starts, words.ends), words


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: anchor, content (hash of the words), row, owner, start, windows."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = window - ANCHOR_WORDS + 1
        for batch in batches:
            for part in T.chunks(batch, "text"):
                hashes, words = _word_hashes(part.column("text"))
                if len(hashes) < window:
                    continue
                ranges = T.Hasher(hashes)
                place = np.arange(len(hashes) - ANCHOR_WORDS + 1)
                anchors = ranges(place, place + ANCHOR_WORDS)
                chosen = np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(1)
                chosen += np.arange(len(chosen))
                row = np.repeat(np.arange(part.num_rows), np.diff(words.rows))[: len(chosen)]
                whole = np.flatnonzero(np.arange(len(chosen)) + window <= words.rows[row + 1])
                if not len(whole):
                    continue
                key = chosen[whole]
                new = np.concatenate([[True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1] + 1)])
                start = whole[new]
                count = np.diff(np.append(np.flatnonzero(new), len(whole)))
                row = row[start]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[chosen[start]].view(np.int64)),
                        pa.array(ranges(start, start + count + window - 1).view(np.int64)),
                        part.column("row").take(pa.array(row)),
                        part.column("owner").take(pa.array(row)),
                        pa.array((start - words.rows[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["anchor", "content", "row", "owner", "start", "windows"],
                )

    return docs.select("row", "owner", "text").mapInArrow(
        found, "anchor bigint, content bigint, row bigint, owner bigint, start int, windows int"
    )


def repeated_windows(words: DataFrame, window: int) -> DataFrame:
    """Per stretch, the windows that begin in an earlier document: content, hits (places in the stretch).

    ``words`` has cell, content, owner and words (64-bit hashes).  Whole cells are joined
    to shards of about ``SHARD_WORDS`` words.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in grouping.runs(batches, "cell"):
            sizes = np.cumsum(pc.binary_length(rows.column("words")).to_numpy() // 8)
            first = 0
            while first < rows.num_rows:
                done = sizes[first - 1] if first else 0
                last = starts[np.searchsorted(sizes[starts[1:] - 1], done + SHARD_WORDS) : -1]
                last = int(last[0]) if len(last) else rows.num_rows
                if last <= first:
                    last = int(starts[np.searchsorted(starts, first, side="right")])
                yield from shard(rows.slice(first, last - first))
                first = last

    def shard(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint64)
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(rows.column("words")).to_numpy() // 8)])
        owners = rows.column("owner").to_numpy()
        first = FMIndex(texts, bounds, owners, window).first_owners(texts, bounds)
        lengths = np.diff(bounds)
        hit = np.flatnonzero((first >= 0) & (first < np.repeat(owners, lengths)))
        if len(hit):
            text = np.searchsorted(bounds, hit, side="right") - 1
            some, begins = np.unique(text, return_index=True)
            places = pa.ListArray.from_arrays(
                pa.array(np.append(begins, len(hit)).astype(np.int32)), pa.array((hit - bounds[text]).astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays([rows.column("content").take(pa.array(some)), places], ["content", "hits"])

    cells = grouping.by_cell(words.select("cell", "content", "owner", "words"))
    return cells.mapInArrow(searched, "content bigint, hits array<int>")


def _fetched(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Words of the wanted stretches (row, parts: cell, content, start, windows), taken from the documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                hashes, words = _word_hashes(part.column("text"))
                out = [
                    (p["cell"], p["content"], owner, hashes[at + p["start"] : at + p["start"] + p["windows"] + window - 1].tobytes())
                    for at, owner, parts in zip(
                        words.rows.tolist(), part.column("owner").to_pylist(), part.column("parts").to_pylist(), strict=False
                    )
                    for p in parts
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["cell", "content", "owner", "words"]
                )

    rows = docs.join(wanted, "row").select("owner", "text", "parts")
    return rows.mapInArrow(cut, "cell bigint, content bigint, owner bigint, words binary")


def repeated_spans(docs: DataFrame, window: int, most_in_anchor: int = 4096) -> DataFrame:
    """Windows to remove, per document: row, spans (array of first window and number of windows)."""
    found = stretches(docs, window)
    shared = found.groupBy("anchor").agg(F.min("owner").alias("a"), F.max("owner").alias("b"), F.count("*").alias("n"))
    shared = store.kept(shared.filter("a < b").select("anchor", "n"), "shared-anchors")
    found = store.kept(grouping.join_hot(found, shared.select("anchor"), "anchor", shared), "shared-stretches")
    where = F.struct("owner", "row", "start", "windows")
    once = found.groupBy("anchor", "content").agg(F.min(where).alias("first"), F.count("*").alias("n"))
    once = store.kept(once, "distinct-stretches")
    cells = grouping.split_hot(once.drop("n"), "anchor", "content", most_in_anchor)
    part = F.struct("cell", "content", "first.start", "first.windows")
    wanted = cells.groupBy(F.col("first.row").alias("row")).agg(F.collect_list(part).alias("parts"))
    hits = repeated_windows(_fetched(docs, wanted, window), window)
    hits = hits.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"))
    known = once.select("content", F.col("first.owner").alias("first")).join(hits, "content", "left")
    # Later documents lose every window of a stretch, its first document those that others had before.
    later = F.array(F.struct("start", "windows"))
    own = F.transform("hits", lambda hit: F.struct((F.col("start") + hit).alias("start"), F.lit(1).alias("windows")))
    placed = grouping.join_hot(found, known, "content", once.select("content", "n"))
    spans = placed.select("row", F.when(F.col("owner") > F.col("first"), later).otherwise(own).alias("spans"))
    return spans.filter("spans is not null").groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _row() -> Column:
    """Rows of one id and one text are the same document."""
    return F.xxhash64("doc_id", "text")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated passages, plus n_words and n_removed.

    A text that loses words becomes its other words, joined by one space; all other texts
    stay as they are, null ones too.  Texts of fewer than ``window`` words lose nothing,
    nor do rows that share a doc_id lose anything to each other.  Rows without a doc_id
    come last: they lose what any document has, and take nothing from others.
    """
    rest = docs.drop("n_words", "n_removed")
    keyed = rest.select("text", _row().alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"))
    spans = store.kept(repeated_spans(keyed, window), "repeated-spans")
    names = rest.columns
    joined = rest.select(F.struct(*[n for n in names if n != "text"]).alias("rest"), "text", _row().alias("row")).join(spans, "row", "left")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.chunks(batch, "text"):
                raw, bounds = T.utf8(part.column("text"))
                words = T.words(raw, bounds)
                counts, removed = np.diff(words.rows), np.zeros(part.num_rows, np.int64)
                texts = part.column("text").to_pylist()
                for i in np.flatnonzero(pc.is_valid(part.column("spans")).to_numpy(zero_copy_only=False)):
                    spans = part.column("spans")[int(i)].values
                    first = spans.field("start").to_numpy()
                    depth = np.zeros(counts[i] + 1, np.int64)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + spans.field("windows").to_numpy() + window - 1, -1)
                    keep = np.cumsum(depth[:-1]) == 0
                    removed[i] = counts[i] - keep.sum()
                    split = raw[bounds[i] : bounds[i + 1]].tobytes().split()
                    texts[i] = b" ".join([split[k] for k in np.flatnonzero(keep).tolist()]).decode()
                columns = [part.column("rest"), pa.array(texts, pa.string()), pa.array(counts), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, ["rest", "text", "n_words", "n_removed"])

    schema = joined.select("rest", "text", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed")).schema
    out = joined.select("rest", "text", "spans").mapInArrow(cleaned, schema)
    columns = [F.col("text") if n == "text" else F.col("rest").getField(n).alias(n) for n in names]
    return out.select(*columns, "n_words", "n_removed")
