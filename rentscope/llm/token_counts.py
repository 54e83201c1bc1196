"""Documents and their lengths in flat token files that have no index.

A flat file is nothing but ids of equal width, one document after another, each closed
by an end-of-document id.  Tasks search blocks of such files for that id, all places at
once.  A document may begin blocks before it ends: a running maximum over the blocks of
its file carries the last end forward, so blocks are stitched without being read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm import store, tokens

BLOCK_BYTES = 16 << 20


def scan(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the files in ``folder``: path, number, start, n_tokens, closed.

    ``width`` is the size of an id in bytes (little-endian).  ``number`` and ``start``
    count documents and ids before it in its file; ``n_tokens`` includes the separator.
    Ids behind a file's last separator are a document that is not ``closed``.  An empty
    file holds no document.
    """
    step = max(width, block_bytes // width * width)
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("at"))
    count = blocks.count()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            fs, inner = store.locate(row["path"])
            with fs.open_input_file(inner) as file:
                ids = np.frombuffer(file.read_at(min(step, row["length"] - row["at"]), row["at"]), f"<u{width}")
            found = np.flatnonzero(ids == separator) + (row["at"] // width + 1)
            tail = row["length"] // width if row["at"] + step >= row["length"] else None
            yield pa.RecordBatch.from_pylist(
                [{"path": row["path"], "at": row["at"], "ends": found, "tail": tail}],
                pa.schema([("path", pa.string()), ("at", pa.int64()), ("ends", pa.list_(pa.int64())), ("tail", pa.int64())]),
            )

    found = blocks.repartitionByRange(max(1, count), "path", "at").mapInArrow(
        ends, "path string, at bigint, ends array<bigint>, tail bigint"
    )
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(0)).alias("begun"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        "ends",
        "tail",
    )
    # The tail of a file counts as one more end unless the file ends with a separator.
    open_end = F.col("tail") > F.coalesce(F.try_element_at("ends", F.lit(-1)), "begun")
    every = F.when(open_end, F.concat("ends", F.array("tail"))).otherwise(F.col("ends"))
    rows = stitched.select("path", "begun", "earlier", F.size("ends").alias("full"), every.alias("ends"))
    starts = F.concat(F.array("begun"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    spans = F.when(F.size("ends") > 0, spans)
    return rows.select("path", "earlier", "full", F.posexplode(spans).alias("place", "span")).select(
        "path",
        (F.col("earlier") + F.col("place")).alias("number"),
        F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("place") < F.col("full")).alias("closed"),
    )


def write(docs: DataFrame, folder: str, tokenizer: str, separator: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) as flat files of 16-bit ids into ``folder``; a null text is empty.

    Returns where each document went: doc_id, file (its name) and number (documents before it
    there).  Every attempt of a task writes a file of its own, and only rows of the attempt that
    succeeds are returned, so a file left by a lost executor belongs to no document.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        fs, inner = store.locate(f"{folder}/{name}")
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        number = 0
        with fs.open_output_stream(inner) as out:
            for part, ids in tokens.encoded(batches, tokenizer, separator, literal=True):
                for some in ids:
                    out.write(np.frombuffer(some, "<u4").astype("<u2").tobytes())
                count = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([name] * count), pa.array(range(number, number + count), pa.int64())],
                    ["doc_id", "file", "number"],
                )
                number += count

    rows = docs.select("doc_id", "text").mapInArrow(written, "doc_id bigint, file string, number bigint")
    return store.kept(rows, "flat-token-names")


def per_document(names: DataFrame, folder: str, separator: int) -> DataFrame:
    """The scan of ``folder`` with the documents that ``write`` put there: doc_id, n_tokens, start, file.

    Both sides have one row per document, so neither is sent to every task.
    """
    found = scan(names.sparkSession, folder, separator)
    found = found.withColumn("file", F.element_at(F.split("path", "/"), -1))
    return names.hint("merge").join(found, ["file", "number"]).select("doc_id", "n_tokens", "start", "file")
