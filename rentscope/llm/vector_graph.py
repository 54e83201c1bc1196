"""Near-duplicate vectors found by walking a pruned neighbour graph.

1. Equal vectors of one label are a single node with a count.
2. Sampled vectors serve as centres; each node belongs to the shards of its nearest few
   centres of the same label, so shards overlap.
3. Every shard links its nodes to near ones, and to some at random, and prunes each list
   robustly: a neighbour goes if a nearer one leads to it.  The lists that a node has in
   its shards are united.
4. Over the united lists, each node is looked up from its shard's medoid by a greedy beam
   search, which then expands through everything within range.
5. A node is the same in all its shards, so what the searches link grows together across
   shards into groups.  Two members of a large group often have no shard in common.
   Therefore all members of a group are compared, large groups in pairs of blocks, by
   their cosine in double precision.
6. Near copies of some nodes are planted before the search, and leave the table after it.
   They show how many links are found even where the table itself hardly has any.  A sample
   of nodes is compared with all nodes besides.  While too few links of either kind were
   found, the search runs again with a wider beam and more overlap.

Shards and blocks hand on counts and the edges of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rentscope.llm import grouping, store

DEGREE = 24
NEAR, RANDOM = 48, 16
BLOCK = 8192


def _vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row; all of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def nodes(vectors: DataFrame) -> DataFrame:
    """Usable vectors, each once per label: node, space (label and length), embedding, copies."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter("label is not null and embedding is not null").filter(~bad)
    usable = usable.filter(F.exists("embedding", lambda x: x != 0))
    space = F.xxhash64("label", F.size("embedding"))
    keyed = usable.select(node_of().alias("node"), space.alias("space"), "embedding")
    return keyed.groupBy("node", "space").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))


def node_of() -> F.Column:
    return F.xxhash64("label", "embedding")


def _assigned(points: DataFrame, overlap: int, shard_size: int, most_centres: int) -> DataFrame:
    """``points`` with ``shards``: their nearest centres of the same space, at most ``overlap``."""
    count = min(most_centres, -(-points.count() // shard_size))
    chosen = points.orderBy(F.xxhash64("node")).limit(count).select("space", "embedding").toArrow().combine_chunks()
    # At most ``most_centres`` vectors reach the driver and the tasks.
    centres: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    spaces = chosen.column("space").to_numpy()
    for space in np.unique(spaces):
        mine = np.flatnonzero(spaces == space)
        centres[int(space)] = mine, _vectors(chosen.column("embedding").take(pa.array(mine)).combine_chunks())
    shared = points.sparkSession.sparkContext.broadcast(centres)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space, shards = batch.column("space").to_numpy(), [[-1]] * batch.num_rows
            for one in np.unique(space):
                if int(one) in shared.value:
                    numbers, vectors = shared.value[int(one)]
                    if len(numbers) <= overlap:  # every shard would hold the whole space, so one is enough
                        numbers, vectors = numbers[:1], vectors[:1]
                    rows = np.flatnonzero(space == one)
                    close = _vectors(batch.column("embedding").take(pa.array(rows))) @ vectors.T
                    best = np.argsort(-close, axis=1, kind="stable")[:, :overlap]
                    for row, some in zip(rows, np.sort(numbers[best], axis=1).tolist(), strict=True):
                        shards[row] = some
            yield batch.append_column("shards", pa.array(shards, pa.list_(pa.int32())))

    return points.mapInArrow(near, StructType([*points.schema.fields, StructField("shards", ArrayType(IntegerType()))]))


def pruned_lists(x: np.ndarray, alpha: float = 1.2) -> np.ndarray:
    """Up to DEGREE neighbours of each row of unit vectors, -1 behind the last: near ones that others do not lead to."""
    count, rng = len(x), np.random.default_rng(3)
    out = np.full((count, DEGREE), -1)
    for at in range(0, count, 256):
        mine = np.arange(at, min(count, at + 256))
        close = x[mine] @ x.T
        close[np.arange(len(mine)), mine] = -np.inf
        top = np.argpartition(-close, min(NEAR, count - 1), axis=1)[:, :NEAR] if count > 1 else np.zeros((1, 0), int)
        options = np.concatenate([top, rng.integers(count, size=(len(mine), RANDOM))], axis=1)
        apart = 1 - np.take_along_axis(close, options, 1)
        order = np.argsort(apart, axis=1)
        options, apart = np.take_along_axis(options, order, 1), np.take_along_axis(apart, order, 1)
        alive = np.isfinite(apart)
        for slot in range(DEGREE):
            some = alive.any(1)
            if not some.any():
                break
            pick = alive.argmax(1)
            chosen = options[np.arange(len(mine)), pick]
            out[mine[some], slot] = chosen[some]
            between = 1 - np.einsum("nd,nkd->nk", x[chosen], x[options])
            alive &= alpha * between > apart
            alive[np.arange(len(mine)), pick] = False
    return out


def _local(lists: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Lists of node ids as rows of places in ``ids`` (sorted), -1 where the shard does not hold the node."""
    flat = lists.flatten().to_numpy()
    lengths = np.diff(lists.offsets.to_numpy())
    place = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    out = np.full((len(lists), max(1, lengths.max())), -1)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.where(ids[place] == flat, place, -1)
    return out


def in_range(x: np.ndarray, lists: np.ndarray, asked: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``asked``, row) with a cosine of ``least`` or more that the search from the medoid reaches."""
    medoid = int(np.argmax(x @ x.mean(0)))
    seen = np.zeros((len(asked), len(x) + 1), bool)
    seen[:, -1] = True  # stands for -1
    everyone = np.arange(len(asked))
    held = np.full((len(asked), beam), -1)
    close = np.full((len(asked), beam), -np.inf)
    held[:, 0], close[:, 0] = medoid, x[asked] @ x[medoid]
    done = close == -np.inf
    seen[:, medoid] = True
    while not done.all():
        best = np.where(done, -np.inf, close).argmax(1)
        active = ~done[everyone, best]
        done[everyone, best] = True
        new = np.where(active[:, None], lists[held[everyone, best]], -1)
        new = np.where(seen[everyone[:, None], new], -1, new)
        seen[everyone[:, None], new] = True
        found = np.where(new >= 0, np.einsum("qd,qkd->qk", x[asked], x[new]), -np.inf)
        held, close = np.concatenate([held, new], 1), np.concatenate([close, found], 1)
        done = np.concatenate([done, new < 0], 1)
        order = np.argsort(-close, axis=1, kind="stable")[:, :beam]
        held, close, done = (np.take_along_axis(v, order, 1) for v in (held, close, done))
    # Range expansion: everything a little beyond the range leads on.
    seen[:, :-1] = False
    who, where = np.nonzero(close >= least - 0.1)
    what = held[who, where]
    # A vector is in its own range, so the walk also goes on from itself.
    who, what = np.concatenate([who, everyone]), np.concatenate([what, asked])
    pairs = []
    while len(who):
        who, what = np.unique(np.stack([who, what]), axis=1)
        fresh = ~seen[who, what]
        who, what = who[fresh], what[fresh]
        seen[who, what] = True
        close = np.concatenate([np.einsum("nd,nd->n", x[asked[who[i : i + 50000]]], x[what[i : i + 50000]]) for i in range(0, len(who), 50000)] or [np.zeros(0)])
        pairs.append((who[close >= least], what[close >= least]))
        leads = close >= least - 0.1
        ahead = lists[what[leads]]
        who, what = np.repeat(who[leads], ahead.shape[1]), ahead.ravel()
        unseen = ~seen[who, what]
        who, what = who[unseen], what[unseen]
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each a member of its set) after the sets of every ``a`` and ``b`` are united."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _search(points: DataFrame, least: float, beam: int) -> DataFrame:
    """Per node and shard: root, a node of the shard that links lead to."""
    members = points.select("*", F.explode("shards").alias("shard")).withColumn("cell", F.xxhash64("space", "shard"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in grouping.runs(batches, "cell"):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                ids, lists = rows.column("node")[a:b].to_numpy(), pruned_lists(_vectors(rows.column("embedding")[a:b]))
                source, slot = np.nonzero(lists >= 0)
                target = lists[source, slot]
                # Nodes that few lists name get edges back from those they name themselves.
                rare = np.bincount(target, minlength=len(ids))[source] < DEGREE // 3
                ends = (source, target[rare]), (target, source[rare])
                both = [pa.array(ids[np.concatenate(some)]) for some in ends]
                yield pa.RecordBatch.from_arrays(both, ["node", "next"])

    lists = grouping.by_cell(members.select("cell", "node", "embedding")).mapInArrow(build, "node bigint, next bigint")
    # Edges back may pile up on a few nodes, so lists are cut to a fixed length.
    lists = lists.distinct().groupBy("node").agg(F.collect_list("next").alias("lists"))
    lists = lists.withColumn("lists", F.slice(F.array_sort("lists", lambda p, q: F.when(F.xxhash64(p) < F.xxhash64(q), -1).otherwise(1)), 1, 4 * DEGREE))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in grouping.runs(batches, "cell"):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                part = rows.slice(a, b - a)
                part = part.take(pc.sort_indices(part.column("node")))
                ids, x = part.column("node").to_numpy(), _vectors(part.column("embedding"))
                near, labels = _local(part.column("lists"), ids), np.arange(len(ids))
                for at in range(0, len(ids), 256):
                    asked = np.arange(at, min(len(ids), at + 256))
                    who, what = in_range(x, near, asked, least, min(beam, len(ids)))
                    labels = _joined(labels, asked[who], what)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[labels])], ["node", "root"])

    held = members.join(lists, "node", "left").withColumn("lists", F.coalesce("lists", F.array().cast("array<bigint>")))
    cells = grouping.by_cell(held.select("cell", "node", "embedding", "lists"))
    return cells.mapInArrow(search, "node bigint, root bigint")


def _compared(members: DataFrame, least: float, block: int) -> DataFrame:
    """Links within groups, from all pairs of ``members`` (node, group, embedding, copies) of a group.

    Per node and pair of blocks: links (other vectors, copies counted) and root, a node that links lead to.
    """
    large = members.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    # Where two blocks meet, their sides are -1 and 1; a block that meets itself has side 0.
    side = F.signum(F.col("block") - F.col("other")).cast("int")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in grouping.runs(batches, "cell"):
            ids, sides = rows.column("node").to_numpy(), rows.column("side").to_numpy()
            copies = rows.column("copies").to_numpy().astype(np.float64)
            links, roots = np.zeros(len(ids), np.int64), ids.copy()
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                x, labels = _vectors(rows.column("embedding")[a:b]), np.arange(b - a)
                for at in range(0, b - a, 256):
                    mine = np.arange(at, min(b - a, at + 256))
                    near = (x[mine] @ x.T >= least) & (sides[a:b][mine, None] == -sides[a:b])
                    near[np.arange(len(mine)), mine] = False
                    links[a + mine] = near @ copies[a:b]
                    who, what = np.nonzero(near & (labels[mine, None] != labels))
                    labels = _joined(labels, mine[who], what)
                roots[a:b] = ids[a:b][labels]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)], ["node", "links", "root"])

    cells = grouping.by_cell(dealt.select(cell.alias("cell"), side.alias("side"), "node", "embedding", "copies"))
    return cells.mapInArrow(compare, "node bigint, links bigint, root bigint")


def planted(points: DataFrame, least: float, size: int) -> tuple[DataFrame, DataFrame]:
    """Rows like ``points``, each a copy of a node at a random cosine of ``least`` or more, and (node, origin)."""
    sample, rng = points.orderBy(F.xxhash64("node", F.lit(2))).limit(size).collect(), np.random.default_rng(7)
    rows, origins = [], []
    for row in sample:
        x = np.array(row.embedding, np.float64)
        x /= np.linalg.norm(x)
        away = rng.normal(size=len(x))
        away -= away @ x * x
        close = rng.uniform(least + 1e-6, 1)
        if len(x) > 1:
            x = close * x + np.sqrt(1 - close**2) * away / np.linalg.norm(away)
        number = int(rng.integers(-(1 << 63), 1 << 63, dtype=np.int64))
        rows.append((number, row.space, x.tolist(), 0))
        origins.append((number, row.node))
    spark = points.sparkSession
    schema = StructType([points.schema[c] for c in ("node", "space", "embedding", "copies")])
    return spark.createDataFrame(rows, schema), spark.createDataFrame(origins, "node bigint, origin bigint")


def planted_recall(groups: DataFrame, origins: DataFrame) -> float:
    """Share of planted nodes that share a group with their origin; members of a group are all compared."""
    theirs = groups.select(F.col("node").alias("origin"), F.col("group").alias("theirs"))
    share = origins.join(groups, "node", "left").join(theirs, "origin", "left").agg(F.avg(F.coalesce((F.col("group") == F.col("theirs")).cast("int"), F.lit(0))))
    found = share.first()[0]
    return 1.0 if found is None else found


def audited_recall(points: DataFrame, found: DataFrame, least: float, size: int) -> float | None:
    """Share of the links of ``size`` sampled nodes that ``found`` holds, by comparison with all nodes.

    Taken over all links and as the mean over nodes, whichever is less: a large group does not hide lost pairs.
    None if no sampled node has a link: that tells nothing.
    """
    sample = points.orderBy(F.xxhash64("node", F.lit(1))).limit(size).select("node", "space", "embedding").toArrow().combine_chunks()
    if not sample.num_rows:
        return None
    nodes_, spaces = sample.column("node").to_numpy(), sample.column("space").to_numpy()
    vectors = [_vectors(sample.column("embedding").slice(i, 1).combine_chunks())[0] for i in range(len(nodes_))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(nodes_), np.int64)
        for batch in batches:
            space = batch.column("space").to_numpy()
            for one in np.intersect1d(space, spaces):
                rows, asked = np.flatnonzero(space == one), np.flatnonzero(spaces == one)
                close = np.array([vectors[i] for i in asked]) @ _vectors(batch.column("embedding").take(pa.array(rows))).T
                other = nodes_[asked][:, None] != batch.column("node").to_numpy()[rows]
                total[asked] += ((close >= least) & other) @ batch.column("copies").to_numpy()[rows]
        yield pa.RecordBatch.from_arrays([pa.array(nodes_), pa.array(total)], ["node", "wanted"])

    true = points.select("node", "space", "embedding", "copies").mapInArrow(count, "node bigint, wanted bigint")
    true = true.groupBy("node").agg(F.sum("wanted").alias("wanted")).filter("wanted > 0")
    held = F.least("wanted", F.coalesce("links", F.lit(0)))
    shares = true.join(found, "node", "left").agg(F.sum(held) / F.sum("wanted"), F.avg(held / F.col("wanted"))).first()
    return None if shares[0] is None else min(shares)


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.93,
    recall: float = 0.9,
    beam: int = 24,
    overlap: int = 3,
    shard_size: int = 2000,
    most_centres: int = 4096,
    audit: int = 400,
    block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept, audited_recall.

    Vectors of one label are linked at a cosine of ``least`` or more.  Null, zero and
    non-finite vectors and those without a label link with nothing; so do null ids to
    components: ``component_id`` is the smallest vec_id reachable, the own one included.
    Raises an error if not even shards that hold everything give the wanted ``recall``.
    """
    points = store.kept(nodes(vectors), "vector-nodes")
    copies, origins = planted(points, least, audit)
    while True:
        assigned = store.kept(_assigned(points.unionByName(copies), overlap, shard_size, most_centres), "vector-shards")
        groups = grouping.components(_search(assigned, least, beam).toDF("a", "b"), "vector-groups")
        # Roots belong to their groups, nodes without links to none.
        groups = groups.union(groups.select("root", "root").distinct()).toDF("node", "group")
        members = points.join(groups, "node")
        parts = store.kept(_compared(members, least, block), "vector-links")
        found = parts.groupBy("node").agg(F.sum("links").alias("links"))
        shares = planted_recall(groups, origins), audited_recall(points, found, least, audit)
        share = min(s for s in shares if s is not None)
        if share >= recall:
            break
        if overlap >= most_centres:
            raise RuntimeError(f"only {share:.3f} of the sampled links were found, {recall} are wanted")
        beam, overlap = 2 * beam, 2 * overlap
    roots = grouping.components(parts.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-components")
    keyed = vectors.select("vec_id", node_of().alias("node"))
    known = points.select("node", "copies").join(found, "node", "left").join(roots, "node", "left")
    links = F.coalesce("links", F.lit(0)).alias("links")
    known = store.kept(known.select("node", "copies", links, F.coalesce("root", "node").alias("root")), "vector-roots")
    placed = keyed.join(known, "node", "left")
    least_id = placed.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("first"))
    component = F.coalesce("first", "vec_id")
    return placed.join(least_id, "root", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        F.lit(share).alias("audited_recall"),
    )
