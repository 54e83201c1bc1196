"""Token ids in files and sequences against the tokenizer library itself."""

import numpy as np

from rentscope.llm import packing, store, token_counts, token_files
from rentscope.llm.tokens import Encoder


def expected(rows, tokenizer):
    encode = Encoder.of(tokenizer).whole.encode
    return [(r.doc_id, [*encode(r.text or "", add_special_tokens=False).ids, 2]) for r in rows]


def test_files_give_back_every_id_in_order(spark, odd, none, tokenizer):
    rows = sorted(expected(odd.collect(), tokenizer), key=lambda r: (r[0] is not None, r[0] or 0, len(r[1])))
    files = token_files.write(odd, tokenizer, length=64)
    found = sorted(token_files.read(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == sorted(r[1] for r in rows)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    first = files.filter("tokens > 64").orderBy("part").first()
    ids, real = token_files.TokenFile(first.path)[0]
    assert len(ids) == 64 and real.to_pylist() == [True] * 64
    assert token_files.read(token_files.write(none, tokenizer)).count() == 0


def test_sequences_hold_each_id_once(odd, none, tokenizer):
    pieces = packing.pack(odd, tokenizer, capacity=256).collect()
    total = sum(len(ids) for _, ids in expected(odd.collect(), tokenizer))
    assert sum(p.length for p in pieces) == total
    sequences = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(none, tokenizer).count() == 0


def test_cuts_leave_little_room():
    for n in range(1, 9000, 7):
        lengths = packing.cuts(n, 4096, 1 / 64)
        assert sum(lengths) == n
        assert all(4096 - 4096 // c * c <= 64 + 4096 // c for c in lengths)


def test_separators_are_found_across_blocks(spark, tmp_path):
    """Blocks of four ids; documents that end at a block's edge, reach over blocks, or never end."""
    contents = {"a": [5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9], "b": [1, 2, 3, 9, 4], "c": []}
    for name, ids in contents.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = token_counts.scan(spark, str(tmp_path), separator=9, block_bytes=8).collect()
    got = sorted((r.path[-1], r.number, r.start, r.n_tokens, r.closed) for r in found)
    assert got == [("a", 0, 0, 2, True), ("a", 1, 2, 1, True), ("a", 2, 3, 9, True), ("b", 0, 0, 4, True), ("b", 1, 4, 1, False)]


def test_a_new_folder_is_shared(spark):
    assert store.new_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
