"""Token ids on disk: Arrow files of equal-length sequences, readable at random.

A file holds record batches of three kinds of columns:

- ``tokens``: fixed-size lists of ids, ``length`` to a sequence,
- ``real`` and ``last``: bit masks of the same shape; ``real`` is false for the padding
  behind a file's last id, ``last`` is true at the end id of a document,
- ``documents``: the ids of the documents that end in the sequence.

Nothing is compressed, so a mapped file gives any sequence as a view, without copying.
Documents run on from one sequence to the next, in ascending doc_id over all files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm import store
from rentscope.llm import tokens as K

FILES = "part int, path string, documents bigint, tokens bigint"
BATCH = 256


def _schema(length: int, wide: bool) -> pa.Schema:
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema(
        {
            "tokens": pa.list_(ids, length),
            "real": pa.list_(pa.bool_(), length),
            "last": pa.list_(pa.bool_(), length),
            "documents": pa.list_(pa.int64()),
        }
    )


def _sequences(ids: np.ndarray, ends: np.ndarray, docs: list[int | None], schema: pa.Schema) -> pa.RecordBatch:
    """Ids as sequences, the last one padded; ``ends`` are the places of end ids, ``docs`` their documents."""
    length = schema.field("tokens").type.list_size
    count = -(-len(ids) // length)
    padded = np.zeros(count * length, schema.field("tokens").type.value_type.to_pandas_dtype())
    padded[: len(ids)] = ids
    last = np.zeros(count * length, bool)
    last[ends] = True
    columns = [padded, np.arange(count * length) < len(ids), last]
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), length) for c in columns]
    offsets = np.searchsorted(ends, np.arange(count + 1) * length).astype(np.int32)
    lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(docs, pa.int64())))
    return pa.RecordBatch.from_arrays(lists, schema=schema)


def write(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files; returns the list of files, one row each.

    A null or empty text is its end id alone; rows with equal ids stand side by side,
    null ids first.  A task that is tried again writes a file of a new name, and the
    list names only the files of tasks that ended well.
    """
    folder = folder or store.new_folder(docs.sparkSession, "token-files")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        schema = _schema(length, K.Encoder.of(tokenizer).size > 1 << 16)
        fs, inner = store.locate(path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        buffer, ends, names, held, total, count = [], [], [], 0, 0, 0
        with fs.open_output_stream(inner) as out, pa.ipc.new_file(out, schema) as file:

            def flush(everything: bool) -> None:
                nonlocal buffer, ends, names, held
                ids = np.frombuffer(b"".join(buffer), "<u4")
                take = len(ids) if everything else len(ids) // length * length
                closed = int(np.searchsorted(ends, take))
                for at in range(0, take, BATCH * length):
                    upto = min(take, at + BATCH * length)
                    a, b = np.searchsorted(ends, [at, upto])
                    file.write_batch(_sequences(ids[at:upto], np.array(ends[a:b], int) - at, names[a:b], schema))
                buffer, held = [ids[take:].tobytes()], len(ids) - take
                ends, names = [e - take for e in ends[closed:]], names[closed:]

            for chunk, texts in K.encoded(batches, tokenizer):
                for doc, ids in zip(chunk.column("doc_id").to_pylist(), texts, strict=True):
                    buffer.append(ids)
                    held += len(ids) // 4
                    total += len(ids) // 4
                    count += 1
                    ends.append(held - 1)
                    names.append(doc)
                if held >= BATCH * length:
                    flush(False)
            if held:
                flush(True)
        row = {"part": [part], "path": [path], "documents": [count], "tokens": [total]}
        types = pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
        yield pa.RecordBatch.from_pydict(row, schema=types)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store.kept(ordered.mapInArrow(written, FILES), "token-file-list")


class TokenFile:
    """One file, mapped into memory where it is local: ``file[i]`` gives views of sequence i and its mask."""

    def __init__(self, path: str):
        fs, inner = store.locate(path)
        self.source = pa.memory_map(inner) if fs.type_name == "local" else fs.open_input_file(inner)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("tokens").type.list_size

    def batches(self) -> Iterator[pa.RecordBatch]:
        return (self.reader.get_batch(i) for i in range(self.reader.num_record_batches))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """All batches but those at the end of a flush are full, so the place is looked up by batch sizes."""
        for batch in self.batches():
            if i < batch.num_rows:
                return batch.column("tokens")[i].values.to_numpy(), batch.column("real")[i].values
            i -= batch.num_rows
        raise IndexError(i)


def read(files: DataFrame) -> DataFrame:
    """Documents read back from token files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.filter("documents > 0").withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    spread = placed.repartitionByRange(max(1, files.count()), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.select(["path", "before"]).to_pylist()):
            start, begun = row["before"], []
            for batch in TokenFile(row["path"]).batches():
                flat = batch.column("tokens").flatten().to_numpy().astype("<u4")
                ends = np.flatnonzero(batch.column("last").flatten().to_numpy(zero_copy_only=False)) + 1
                texts = [flat[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=False)]
                if texts:
                    texts[0] = b"".join([*begun, texts[0]])
                    sizes = np.array([len(t) // 4 for t in texts])
                    starts = start + np.concatenate([[0], np.cumsum(sizes)])
                    start, begun = int(starts[-1]), []
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("documents").flatten(), pa.array(starts[:-1]), pa.array(sizes), pa.array(texts, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                begun.append(flat[ends[-1] if len(ends) else 0 :].tobytes())

    return spread.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
