"""What workers hold of long texts, and what they keep after a task."""

import tracemalloc

import pyarrow as pa
import xxhash

from rentscope.llm import simhash
from rentscope.llm.tokens import Encoder, encoded, tokenizer_file


def test_fingerprint_of_a_long_text_needs_little_room():
    words = [str(i * i % 9973) for i in range(3 * simhash.BLOCK + 5)]
    texts = ["a b", " ".join(words), None, "c d e f g"]
    tracemalloc.start()
    try:
        found = simhash.fingerprints_of(texts, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert int(found[1]) == wanted and found[2] == 0
    assert int(found[0]) == xxhash.xxh64_intdigest("a b", 42)
    assert peak < 20_000_000


def test_no_words_stay_in_a_worker_after_its_task():
    path = tokenizer_file(None)
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text", None]})
    ids = [row for _, rows in encoded(iter([batch]), path) for row in rows]
    assert len(ids) == 2 and len(ids[0]) > len(ids[1]) == 4
    assert not Encoder.of(path).known and not Encoder.of(path).words
