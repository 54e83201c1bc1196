"""Harmonic packing of documents into training sequences of equal capacity.

A piece of length l belongs to class k = capacity // l: k such pieces fill one
sequence.  Every class fills its own sequences with exactly k pieces each, so a
worker needs no look at other lengths or other workers, and holds one open sequence
per class at most.

Documents may be cut.  A remainder that would leave more than ``spare`` of its class's
sequences empty gives off a piece that fits the next class exactly.  When a worker's
rows end, the sequences still open are poured together, so only its last one is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rentscope.llm import tokens as K

SCHEMA = (
    "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)


def cuts(n: int, capacity: int, spare: float) -> list[int]:
    """Lengths of the pieces of a document of ``n`` ids."""
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        per = capacity // rest
        piece = rest if capacity - per * rest <= spare * capacity else capacity // (per + 1)
        out.append(piece)
        rest -= piece
    return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, spare: float = 1 / 64) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text), with its place in a sequence.

    ``ids`` are little-endian unsigned 32-bit ids; ``start`` counts the document's ids
    before the piece, ``offset`` those of the sequence.  A null or empty text is its end
    id alone.  Rows that repeat are packed each for itself.  Sequence ids are unique;
    their upper half is the number of the task.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, full = TaskContext.get().partitionId() << 32, 0
        bins: dict[int, list[tuple]] = {}
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal full
            offset = 0
            for piece in pieces:
                rows.append((base + full, offset, *piece))
                offset += piece[2]
            full += 1

        for part, texts in K.encoded(batches, tokenizer):
            for doc, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                start, n = 0, len(ids) // 4
                for length in cuts(n, capacity, spare):
                    per = capacity // length
                    held = bins.setdefault(per, [])
                    held.append((doc, start, length, n, ids[4 * start : 4 * (start + length)]))
                    start += length
                    if len(held) == per:
                        close(bins.pop(per))
            if rows:
                yield _batch(rows)
                rows.clear()
        room, held = capacity, []
        for doc, start, length, n, ids in (piece for per in sorted(bins) for piece in bins[per]):
            while length:
                fits = min(length, room)
                held.append((doc, start, fits, n, ids[: 4 * fits]))
                start, length, room, ids = start + fits, length - fits, room - fits, ids[4 * fits :]
                if not room:
                    close(held)
                    room, held = capacity, []
        if held:
            close(held)
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
