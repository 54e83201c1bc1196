"""Conversations as a trie of their turns: which beginnings are shared, by whom, and what that saves.

Tasks gather their conversations in z-fast tries.  Such a trie keeps one node for each
stretch of turns without a branch, and finds it by a hash of the conversation up to one
depth of the stretch, the one that most powers of two divide.  A fat binary search over the
depths then locates in a few look-ups where a conversation leaves the trie.  Conversations
are inserted in batches; a trie that has grown large is handed on and a new one begun.

Handing on expands the stretches: one row for every depth, with what its conversations add
up to.  Spark joins the rows of all tries by their hash, so a beginning that a third of all
conversations share costs one row for each trie.

It takes two passes.  The first finds the smallest conversation of every node.  It stands
for the node, and as it does so for everything deeper on its way, one depth per
conversation says where that begins.  The second sums up what subtrees hold: leaves, and
the turns of conversations for which others stand.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm import store

ROOT = b""
MOST_TURNS = 200_000


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A stretch of turns without a branch: depths above ``top``, down to the length of ``path``."""

    __slots__ = ("top", "depth", "path", "ends")

    def __init__(self, top: int, depth: int, path: list[bytes]):
        self.top, self.depth, self.path = top, depth, path
        self.ends: list[int] = []


class ZFastTrie:
    """Paths are lists of prefix hashes, one for each depth, that of the root first."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT])
        self.handles = {ROOT: self.root}
        self.first: dict[bytes, Node] = {}  # by the hash at the first depth of a stretch

    def locate(self, path: list[bytes], node: Node) -> Node:
        """The deepest node whose whole path begins ``path``, from ``node`` on, which is one of them."""
        low, high = node.depth, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                high = middle - 1  # it leaves the trie within this stretch
        return node

    def insert(self, batch: list[tuple[int, list[bytes]]]) -> None:
        """Add (number, path) pairs: all are located first, then hung where they leave the trie."""
        for (number, path), above in [(one, self.locate(one[1], self.root)) for one in batch]:
            self._hang(path, self.locate(path, above)).ends.append(number)

    def _hang(self, path: list[bytes], above: Node) -> Node:
        last = len(path) - 1
        if above.depth == last:
            return above
        below = self.first.get(path[above.depth + 1])
        if below is not None:
            low, high = above.depth + 1, min(below.depth, last)
            while low < high:  # how far both agree
                middle = (low + high + 1) // 2
                low, high = (middle, high) if below.path[middle] == path[middle] else (low, middle - 1)
            del self.handles[below.path[fattest(below.top, below.depth)]]
            above = self._node(above.depth, low, below.path)
            below.top = low
            self.handles[below.path[fattest(low, below.depth)]] = self.first[below.path[low + 1]] = below
        return above if above.depth == last else self._node(above.depth, last, path)

    def _node(self, top: int, depth: int, path: list[bytes]) -> Node:
        node = Node(top, depth, path)
        self.handles[path[fattest(top, depth)]] = self.first[path[top + 1]] = node
        return node

    def upward(self) -> Iterator[tuple[Node, Node | None]]:
        """Every node with the node above it, the deeper ones first."""
        for node in sorted(self.handles.values(), key=lambda n: -n.depth):
            yield node, self._above(node)

    def _above(self, node: Node) -> Node | None:
        return None if node.top < 0 else self.locate(node.path[: node.top + 1], self.root)


def conversations(turns: DataFrame) -> DataFrame:
    """Rows of turns (conv_id, turn, role, text) as one row per conversation: conv_id, turns.

    Turns without a number come first; equal numbers are ordered by role and text.  Null
    roles and texts become empty.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *texts))).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(rows: DataFrame) -> DataFrame:
    """Per conversation the hash of each of its beginnings, the root's left out, and the length of each text."""
    size = F.transform("turns", lambda t: F.length(t["text"])).alias("sizes")
    # The length of the role keeps ("a", "bc") apart from ("ab", "c").
    each = F.transform("turns", lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"]))))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("path").to_pylist():
                held, path = ROOT, []
                for turn in turns:
                    held = hashlib.blake2b(held + turn, digest_size=16).digest()
                    path.append(held)
                paths.append(path)
            columns = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("sizes")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "sizes"])

    return rows.select("conv_id", each.alias("path"), size).mapInArrow(
        chained, "conv_id bigint, path array<binary>, sizes array<int>"
    )


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ZFastTrie, list[dict]]]:
    """Tries over the rows of a task, none with many more than MOST_TURNS turns, and the rows of each."""
    trie, rows, turns = ZFastTrie(), [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            new = batch.slice(at, 1000).to_pylist()
            trie.insert([(len(rows) + i, [ROOT, *row["path"]]) for i, row in enumerate(new)])
            rows += new
            turns += sum(len(row["path"]) for row in new)
            if turns > MOST_TURNS:
                yield trie, rows
                trie, rows, turns = ZFastTrie(), [], 0
    if rows:
        yield trie, rows


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node of each trie: the node above, depth, smallest conversation, greatest depth below."""
    for trie, rows in _tries(batches):
        least: dict[Node, int] = {}
        deepest: dict[Node, int] = {}
        out = []
        for node, above in trie.upward():
            smallest = min(*[rows[i]["conv_id"] for i in node.ends], least.get(node, math.inf), math.inf)
            depths = deepest.get(node, node.depth)
            if above:
                least[above] = min(least.get(above, smallest), smallest)
                deepest[above] = max(deepest.get(above, 0), depths)
            for depth in range(node.top + 1, node.depth + 1):
                out.append((node.path[depth], node.path[depth - 1] if depth else None, depth, smallest, depths))
        yield _batch(out, _OWNERS)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node of each trie, what its conversations add: members, children, leaves, saved characters.

    A conversation adds a child wherever it stands for the node below, and saves its text
    wherever another stands for the node.
    """
    for trie, rows in _tries(batches):
        saved: dict[bytes, int] = defaultdict(int)
        children: dict[bytes, int] = defaultdict(int)
        for row in rows:
            path, own = [ROOT, *row["path"]], row["own_from"]
            for depth in range(1, min(own, len(path))):
                saved[path[depth]] += row["sizes"][depth - 1]
            for depth in range(max(own, 1), len(path)):
                children[path[depth - 1]] += 1
        below: dict[Node, tuple[int, ...]] = defaultdict(lambda: (0, 0, 0))
        out = []
        for node, above in trie.upward():
            members, leaves, characters = below[node]
            members += len(node.ends)
            leaves += sum(rows[i]["leaf"] for i in node.ends)
            for depth in range(node.depth, node.top, -1):
                characters += saved[node.path[depth]]
                out.append((node.path[depth], members, children[node.path[depth]], leaves, characters))
            if above:
                below[above] = tuple(map(sum, zip(below[above], (members, leaves, characters), strict=True)))
        yield _batch(out, _SUMS)


_OWNERS = "node binary, above binary, depth bigint, conv_id bigint, deepest bigint"
_SUMS = "node binary, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_HASHES = "node binary, ends_sha256 string"
_TYPES = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    names, types = zip(*(f.split() for f in fields.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types, strict=True)], names)


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of each node; rows come sorted by node and id, and pass through one by one."""
    node, digest = None, None
    for batch in batches:
        done = []
        keys, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [0, *[i for i, (a, b) in enumerate(pairwise(keys), 1) if a != b], len(keys)]
        for a, b in pairwise(starts):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if digest is not None and keys[a] == node:
                digest.update(b"," + text)
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = keys[a], hashlib.sha256(text)
        yield _batch(done, _HASHES)
    if digest is not None:
        yield _batch([(node, digest.hexdigest())], _HASHES)


def nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``rows`` (conv_id, turns).

    ``turns`` is an array of (role, text), as ``conversations`` makes it; null counts as
    empty.  Columns: conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id (that of the beginning one turn shorter), n_convs, n_children, n_leaves
    (beginnings below that nothing continues), saved_tokens (characters that need not be
    kept twice, here and below), ends_sha256 (over the ids, in order, of the conversations
    that end here).  Conversations without a turn end at the root, depth 0.  Rows without
    a conv_id are left out; without rows there is no root either.

    A conversation is one row and has to fit a task.  The ids that end at one node pass
    through one task as a stream, for a SHA-256 cannot be put together from parts.
    """
    turns = F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)).alias("turns")
    paths = store.kept(_paths(rows.filter("conv_id is not null").select("conv_id", turns)), "conversation-paths")
    owners = paths.select("conv_id", "path", "sizes").mapInArrow(_owners, _OWNERS).groupBy("node", "above", "depth")
    owners = store.kept(owners.agg(F.min("conv_id").alias("conv_id"), F.max("deepest").alias("deepest")), "trie-nodes")
    owned = owners.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"),
        F.max((F.col("depth") == F.col("deepest")).cast("int")).alias("leaf"),
        F.min_by(F.struct("node", "above"), "depth").alias("first"),
    )
    owned = store.kept(owned, "trie-owners")
    own_from = F.coalesce("own_from", F.size("path") + 1).alias("own_from")
    known = paths.join(owned.drop("first"), "conv_id", "left")
    sums = known.select("conv_id", "path", "sizes", own_from, F.coalesce("leaf", F.lit(0)).alias("leaf"))
    parents = owned.select("first.*").join(owners.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    end = F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.lit(ROOT)).alias("node")
    ends = paths.select(end, "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    parts = [
        owners.select("node", "depth", "conv_id"),
        sums.mapInArrow(_sums, _SUMS),
        parents.select("node", "parent_conv_id"),
        ends.mapInArrow(_end_hashes, _HASHES),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    whole = every.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "ends_sha256")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id")
    ids = F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    return whole.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", ids)
