"""Files that tasks write and read themselves, in the storage that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rentscope.session import state_root


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it; a bare path is local."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the session's shared checkpoint folder."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table in the shared folder and read again.

    Cuts the lineage: what follows reads the table, also after executors are lost.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
