"""Near copies, repeated passages and benchmark items against brute force over small made-up rows."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rentscope.llm import decontaminate, simhash, substring_dedup, vector_graph
from rentscope.llm.fm_index import FMIndex


def test_simhash_components_equal_all_pairs(spark, odd):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(300)]
    rows = [(100 + k, " ".join(w if rng.random() > 0.01 else "changed" for w in base)) for k in range(40)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = simhash.near_duplicates(docs).collect()
    prints = [r.fingerprint & (1 << 64) - 1 for r in found]
    reach = {i: {j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4} for i, p in enumerate(prints)}
    for i, row in enumerate(found):
        seen, todo = set(), {i}
        while todo:
            seen |= todo
            todo = set().union(*(reach[j] for j in todo)) - seen
        assert row.component_id == min((found[j].doc_id for j in seen if found[j].doc_id is not None), default=None)
    assert simhash.fingerprints_of(["a B"], 4)[0] == xxhash.xxh64_intdigest(b"a b", 42)


def test_repeated_passages_equal_brute_force(spark, odd, none):
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(20, f"one {passage} end"), (21, f"two  {passage}"), (22, passage[:200]), (23, f"{passage} {passage}")]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    first = {}
    for doc, words in texts:
        for k in range(len(words) - 49):
            key = tuple(words[k : k + 50])
            first[key] = min(first.get(key, 1 << 62), doc or 1 << 62)
    want = []
    for doc, words in texts:
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] < (doc or 1 << 62):
                gone.update(range(k, k + 50))
        want.append((doc or 0, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = substring_dedup.remove_repeats(docs).collect()
    got = [(r.doc_id or 0, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found]
    assert sorted(got) == sorted(want)
    assert substring_dedup.remove_repeats(none).count() == 0


def test_index_streams_texts_it_does_not_hold():
    rng = np.random.default_rng(0)
    held, asked = (rng.integers(1, 4, 400).astype(np.uint64) for _ in range(2))
    index = FMIndex(held, np.array([0, 150, 400]), np.array([7, 3]), window=5)
    owner = {}
    for a, b, who in ((0, 150, 7), (150, 400, 3)):
        for k in range(a, b - 4):
            key = held[k : k + 5].tobytes()
            owner[key] = min(owner.get(key, 99), who)
    want = [owner.get(asked[k : k + 5].tobytes(), -1) if k <= 395 else -1 for k in range(400)]
    assert index.first_owners(asked, np.array([0, 400])).tolist() == want


def test_edited_benchmark_items_are_found(spark, odd):
    item = " ".join(f"term{i}" for i in range(30))
    edited = re.sub("term(7|15|22)( |$)", r"other\2", item).upper()
    rows = [(50, f"before {item} after"), (51, f"before. {edited}! after"), (52, " ".join(item.split()[:12]))]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.matches(docs, items).collect()}
    assert found == {(50, 1, 0), (51, 1, 3)}
    assert decontaminate.matches(docs, items.limit(0)).count() == 0


def test_edited_copies_of_a_lone_item_are_found():
    rng, shares = np.random.default_rng(6), []
    for k in range(12):
        words, copies = [f"lone{k}x{i}" for i in range(50)], []
        for n in range(200):
            copy = list(words)
            for at in rng.choice(50, 10, replace=False):
                copy[at] = ["", f"new{n}x{at}", f"new{n}x{at} {copy[at]}"][rng.integers(3)]
            copies.append(" ".join(copy))
        alone = decontaminate.Items(np.array([k]), pa.array([" ".join(words)]), 0.2, 0.98, 8)
        shares.append(len({int(t) for text, *_ in alone.find(pa.array(copies)) for t in text}) / 200)
    assert np.mean(shares) >= 0.975 and min(shares) >= 0.94


def test_long_items_are_found_wherever_their_edits_lie():
    rng = np.random.default_rng(8)
    for length in (60, 160, 400, 2000):
        words = [f"w{rng.integers(5000)}" for _ in range(length)]
        items = decontaminate.Items(np.array([5]), pa.array([" ".join(words)]), 0.2, 0.98, 8)
        texts = []
        for first in np.linspace(0, length - length * 18 // 100, 25).astype(int):
            copy = list(words)
            copy[first : first + length * 18 // 100] = [f"new{i}" for i in range(length * 18 // 100)]
            texts.append(f"some words {' '.join(copy)} more words")
        assert {int(t) for text, *_ in items.find(pa.array(texts)) for t in text} == set(range(25))


def test_short_items_match_without_edits(spark):
    items = spark.createDataFrame([(1, "Two words"), (2, "one"), (3, "a b c d e f g"), (4, "two words")], "item_id int, text string")
    docs = [(7, "these TWO, words; two"), (8, "words one"), (8, "two"), (9, "a b c d e f x g"), (None, "a b c d e f g h")]
    found = decontaminate.matches(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert {tuple(r) for r in found} == {(7, 1, 0, 1), (7, 4, 0, 1), (8, 2, 0, 1), (None, 3, 0, 0)}


def test_no_documents_have_no_groups(none):
    assert simhash.near_duplicates(none).count() == 0


def test_edit_distance_ends_anywhere():
    item, window = np.array([[1, 2, 3, 4]], np.uint64), np.array([[9, 1, 2, 4, 9, 9]], np.uint64)
    assert decontaminate.distances(item, np.array([4]), window).tolist() == [1]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:3]])
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 20 % 2) for i, v in enumerate(x)]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, x[0].tolist(), None)]
    found = vector_graph.near_duplicates(
        spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>, label int"), shard_size=40
    )
    found = {r.vec_id: r for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert len(found) == len(rows) + len(bad)
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in bad)


def test_links_of_a_group_over_many_shards_are_complete(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=16) + rng.normal(size=(600, 16)) * 0.15
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
    found = vector_graph.near_duplicates(rows, shard_size=15, block=250).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == want


def test_vector_search_goes_on_until_the_recall_is_reached(spark, monkeypatch):
    shares = iter([0.1, 0.2, 0.3, 0.95])
    monkeypatch.setattr(vector_graph, "audited_recall", lambda *_: next(shares))
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1)], "vec_id bigint, embedding array<double>, label int")
    found = vector_graph.near_duplicates(rows).collect()
    assert [(r.n_links, r.component_id, r.audited_recall) for r in found] == [(1, 1, 0.95)] * 2


def test_vector_search_that_finds_nothing_is_noticed(spark, monkeypatch):
    """Among unlike vectors hardly any sampled one has a link; only planted copies tell."""
    monkeypatch.setattr(vector_graph, "_search", lambda points, *_: points.select("node", "node"))
    x = np.random.default_rng(5).normal(size=(500, 32))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="only 0.000"):
        vector_graph.near_duplicates(rows, audit=50, overlap=3, most_centres=4)


def test_word_hashes_ignore_case_and_symbols():
    words, rows = decontaminate.word_hashes(pa.array(["One, TWO!", None, "two one"]))
    assert rows.tolist() == [0, 2, 2, 4] and words[:2].tolist() == words[:1:-1].tolist()
