"""Documents that hold a benchmark item, also with a few words changed.

An item is found where at most a fifth of its words must be inserted, deleted or replaced.
Case and punctuation do not count.  Edit distance is searched through Hamming distance:

- A random walk reads a word sequence and at every step, by a random bit of the word,
  moves on or stays.  Two sequences a few edits apart fall back into step soon, so their
  walks show mostly the same words (the embedding of Chakraborty, Goldenberg and Koucky).
- A few places of the walk, drawn at random, make a key.  An edited copy goes out of step for
  good sooner or later, so walks begin at several places all over an item.  Windows of the
  documents, as long as the items, that share a key with an item there are candidates.
- Keys are drawn again with new walks, for each item until several hundred edited copies
  of it are found with the wanted recall, whether edits are spread out or in one block.
- Every candidate is verified by its exact edit distance.

An edit breaks two pairs of neighbouring words at most, so windows with too few word pairs
of the items cannot be that close and are passed over.  Items of few words are looked up
as they are, without edits.

Tasks prepare the items in blocks of bounded size and write them to the shared folder, where
the tasks that search the documents read them.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm import grouping, store
from rentscope.llm import text as T

BLOCK_BYTES = 8_000_000
SAMPLED = 3
STEPS = 64
PLACES = 8
PAIRS = 1 << 20
COPIES = 500
MOST_KEYS = 1000

MATCHES = "doc_id bigint, item_id bigint, distance int, first_word bigint"
_ARROW = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "distance": pa.int32(), "first_word": pa.int64()})


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the number of each text's first word."""
    raw, bounds = T.utf8(column)
    raw = T.lower(raw)
    words = T.words(raw, bounds, T.NOT_LETTERS)
    return T.Hasher(raw)(words.starts, words.ends), words.rows


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A slot for each word and the one behind it, along the last axis."""
    mixed = words[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + words[..., 1:]
    return (mixed >> np.uint64(44)).astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, steps: int, repetition: int) -> np.ndarray:
    """Keys of the walks that begin at ``starts``: the words at a few sampled steps."""
    draw = np.random.default_rng([repetition, steps])
    sampled = set(draw.choice(steps, SAMPLED, replace=False).tolist())
    odd = draw.integers(1 << 63, size=steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        here = words[at]
        if step in sampled:
            key = (key + here) * np.uint64(0x9E3779B97F4A7C15)
        at += (here * odd[step] >> np.uint64(63)).astype(np.int64)  # the top bit of a product is a fair coin
    return key


def distances(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Least edit distance of each item to any stretch of its window; rows are padded, items with 0."""
    place = np.arange(windows.shape[1] + 1)
    row = np.zeros((len(items), len(place)), np.int32)
    out = np.where(lengths == 0, 0, len(place) + items.shape[1])
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (items[:, i, None] != windows))
        row = np.minimum.accumulate(new - place, axis=1) + place
        out = np.where(lengths == i + 1, row.min(1), out)
    return out


class ItemClass:
    """Items of like length and the keys of their walks."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, edits: float, recall: float):
        """``words`` has one row per item, padded with 0."""
        self.ids, self.lengths, self.words, self.edits, self.recall = ids, lengths, words, edits, recall
        self.least, self.most = int(lengths.min()), int(lengths.max())
        self.known = np.zeros(PAIRS, bool)
        within = np.arange(1, words.shape[1]) < lengths[:, None]
        self.known[word_pairs(words)[within]] = True
        self.steps = min(STEPS, max(SAMPLED, int(1.6 * self.least)))
        span = self.steps * 5 // 8  # words that a walk mostly stays within
        places = min(PLACES, max(1, self.least // span))
        # Where walks begin, one row per item: evenly from its first word to the last that leaves room for a walk.
        self.places = np.maximum(lengths[:, None] - span, 0) * np.arange(places) // max(1, places - 1)
        padded = np.pad(words, ((0, 0), (0, STEPS + 1)))
        begins = np.arange(len(padded))[:, None] * padded.shape[1] + self.places
        rng = np.random.default_rng(5)
        needed = np.array([self._keys_needed(padded.ravel(), begins[i], i, rng) for i in range(len(ids))])
        self.keys = []
        for repetition in range(needed.max()):
            some = np.flatnonzero(needed > repetition)
            keys = walk_keys(padded.ravel(), begins[some].ravel(), self.steps, repetition)
            order = np.argsort(keys, kind="stable")
            # Entries number the places of all items, one item behind the other.
            entries = (some[:, None] * places + np.arange(places)).ravel()
            self.keys.append((keys[order], entries[order]))

    def _keys_needed(self, words: np.ndarray, begins: np.ndarray, item: int, rng: np.random.Generator) -> int:
        """How many keys an item takes until its edited copies are found with the wanted recall."""
        copies = self._edited(item, rng)
        starts = np.arange(COPIES * len(begins)).reshape(COPIES, -1) * copies.shape[-1]
        missing = np.arange(COPIES)
        for repetition in range(MOST_KEYS):
            if len(missing) <= (1 - self.recall) * COPIES:
                return repetition
            wanted = walk_keys(words, begins, self.steps, repetition)
            mine = walk_keys(copies.ravel(), starts[missing].ravel(), self.steps, repetition)
            missing = missing[~(mine.reshape(len(missing), -1) == wanted).any(1)]
        raise RuntimeError(f"{MOST_KEYS} keys do not find {self.recall:.0%} of the edited copies of item {self.ids[item]}")

    def _edited(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """The words behind each place of an item in copies with as many random edits as are allowed.

        In every second copy the edits are spread out, in the others they follow each other.
        """
        length, places = int(self.lengths[item]), self.places[item]
        edits, width = int(self.edits * length), STEPS + 2
        behind = places[:, None] + np.arange(width)
        inside = behind < length
        changed = np.zeros((COPIES, *behind.shape), bool)
        for copy in range(0, COPIES, 2):
            spread = np.zeros(length, bool)
            spread[rng.choice(length, edits, replace=False)] = True
            changed[copy] = spread[np.minimum(behind, length - 1)]
        first = rng.integers(length - edits + 1, size=COPIES // 2)[:, None, None]
        changed[1::2] = (behind >= first) & (behind < first + edits)
        out = rng.integers(1 << 63, size=changed.shape, dtype=np.uint64)
        # A word stays (3), stays behind a new one (0), goes (1) or is replaced (2).
        kind = np.where(changed, rng.integers(3, size=changed.shape), 3)
        ends = np.cumsum(np.array([2, 0, 1, 1])[kind], axis=2)
        copy, place, word = np.nonzero(((kind == 0) | (kind == 3)) & inside & (ends <= width))
        out[copy, place, ends[copy, place, word] - 1] = self.words[item, behind[place, word]]
        return out

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places that share a key with an item, how far behind its start that is, and the item."""
        places, entries = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for repetition, (keys, order) in enumerate(self.keys):
            mine = walk_keys(words, starts, self.steps, repetition)
            low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, side="right")
            hits = np.flatnonzero(high > low)
            each = (high - low)[hits]
            offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            places.append(np.repeat(starts[hits], each))
            entries.append(order[np.repeat(low[hits], each) + offset])
        entries = np.concatenate(entries)
        return np.concatenate(places), self.places.ravel()[entries], entries // self.places.shape[1]


class ShortItems:
    """Items of one length, too short for edits."""

    def __init__(self, ids: np.ndarray, words: np.ndarray):
        self.length = words.shape[1]
        keys = self._keys(words.ravel(), np.arange(len(words)) * self.length)
        order = np.argsort(keys, kind="stable")
        self.ids, self.keys = ids[order], keys[order]

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        key = np.zeros(len(starts), np.uint64)
        for i in range(self.length):
            key = T.mixed(key + words[starts + i])
        return key

    def find(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        starts = np.flatnonzero(np.arange(len(words)) + self.length <= rows[text + 1])
        mine = self._keys(words, starts)
        low, high = np.searchsorted(self.keys, mine), np.searchsorted(self.keys, mine, side="right")
        each = high - low
        item = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)
        place = np.repeat(starts, each)
        return text[place], self.ids[item], np.zeros(len(item), np.int32), place - rows[text[place]]


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, edits: float, recall: float, least_words: int):
        words, rows = word_hashes(texts)
        self.edits = edits
        lengths = np.diff(rows)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        self.classes: list[ItemClass] = []
        self.short: list[ShortItems] = []
        while len(order):
            short = lengths[order[0]] < least_words
            alike = order[lengths[order] <= (1 if short else 1.3) * lengths[order[0]]]
            order = order[len(alike) :]
            padded = np.zeros((len(alike), lengths[alike].max()), np.uint64)
            for k, i in enumerate(alike):
                padded[k, : lengths[i]] = words[rows[i] : rows[i + 1]]
            if short:
                self.short.append(ShortItems(ids[alike], padded))
            else:
                self.classes.append(ItemClass(ids[alike], lengths[alike], padded, edits, recall))

    def find(self, column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Text numbers, item ids, distances and first words of all verified matches."""
        words, rows = word_hashes(column)
        count = len(words)
        for some in self.short:
            yield some.find(words, rows)
        padded = np.concatenate([words, np.zeros(STEPS + 1, np.uint64)])
        pairs_here = word_pairs(padded[: count + 1])
        for some in self.classes:
            seen = np.concatenate([[0], np.cumsum(some.known[pairs_here], dtype=np.int32)])
            spare = int(self.edits * some.most)
            ends = np.minimum(np.arange(count) + some.least + spare, count)
            likely = np.concatenate([[0], np.cumsum(seen[ends] - seen[:-1] >= some.least - 1 - 2 * spare)])
            # A walk may begin anywhere in a window that is likely as a whole.
            first = np.maximum(np.arange(count) - some.most - spare, 0)
            places, ahead, items = some.candidates(padded, np.flatnonzero(likely[1:] > likely[first]))
            # Starts close to each other are verified together, in a window that holds them all.
            step = spare + 1
            text = np.searchsorted(rows, places, side="right") - 1
            pairs = np.unique(np.stack([text, np.maximum(places - ahead, rows[text]) // step, items]), axis=1)
            width = step + some.words.shape[1] + 2 * spare
            at_once = max(1, 4_000_000 // width)
            for at in range(0, pairs.shape[1], at_once):
                text, place, item = pairs[:, at : at + at_once]
                first = np.maximum(place * step - spare, rows[text])
                window = first[:, None] + np.arange(width)
                inside = window < rows[text + 1][:, None]
                held = np.where(inside, words[np.minimum(window, count - 1)], np.uint64(1))
                apart = distances(some.words[item], some.lengths[item], held)
                good = apart <= self.edits * some.lengths[item]
                if good.any():
                    yield text[good], some.ids[item[good]], apart[good], (first - rows[text])[good]


def matches(
    docs: DataFrame, items: DataFrame, edits: float = 0.2, recall: float = 0.98, least_words: int = 8
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, distance, first_word.

    ``docs`` has doc_id and text, ``items`` item_id and text.  ``distance`` is the least
    number of word edits, ``first_word`` about where the item begins.  Items of fewer than
    ``least_words`` words are found only without edits.  Null and empty texts match nothing.
    Rows that share a doc_id are searched each for itself.
    """
    items = items.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    folder = store.new_folder(docs.sparkSession, "benchmark-items")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, starts in grouping.runs(batches, "block"):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                mine = part.slice(a, b - a)
                known = Items(mine.column("item_id").to_numpy(), mine.column("text"), edits, recall, least_words)
                name = f"{folder}/{uuid.uuid4().hex}"
                fs, inner = store.locate(name)
                fs.create_dir(inner.rpartition("/")[0], recursive=True)
                with fs.open_output_stream(inner) as out:
                    # Tasks may hold this module by value, where plain pickle does not find its classes.
                    cloudpickle.dump(known, out)
                yield pa.RecordBatch.from_arrays([pa.array([name])], ["name"])

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block")
    rows = items.select(block, F.col("item_id").cast("bigint").alias("item_id"), "text")
    names = grouping.by_cell(rows, "block").mapInArrow(prepared, "name string").collect()
    if not names:
        return docs.sparkSession.createDataFrame([], MATCHES)
    every = reduce(DataFrame.union, [_search(docs, row.name) for row in names])
    return every.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "first_word")).alias("m")).select(
        "doc_id", "item_id", "m.distance", "m.first_word"
    )


def _search(docs: DataFrame, name: str) -> DataFrame:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = store.locate(name)
        with fs.open_input_stream(inner) as held:
            items = pickle.load(held)
        for batch in batches:
            for part in T.chunks(batch, "text"):
                ids = part.column("doc_id")
                for text, item, apart, first in items.find(part.column("text")):
                    columns = [ids.take(pa.array(text)), pa.array(item), pa.array(apart.astype(np.int32)), pa.array(first)]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ARROW)

    return docs.select("doc_id", "text").mapInArrow(searched, MATCHES)
