"""Readers for the crawl store tables and the run selections built on them.

Every reader takes the folder that holds the tables; nothing here names a
location of its own.  Filters are written so that Catalyst pushes them into the
parquet scan (handler, run, url) and column pruning keeps ``content`` out of
scans that do not need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import json_object

PAGE_LOG = "page_log"
FETCH_LOG = "fetch_log"
COUNT_RESULTS = "count_results"
URL_REGISTRY = "url_registry"
SELLER_STORE = "seller_store"
SELLER_VERSIONS = "seller_versions"
CRAWL_RUNS = "crawl_runs"
START_URLS = "start_urls"
COLUMN_SPECS = "column_specs"

PAGE_COLUMNS = ("event_id", "handler", "run_id", "url", "content", "fetched_at")

# Path fragment of sale pages; rental jobs skip them.
SALE_MARKER = "elado"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def pages(
    spark: SparkSession,
    base: str,
    handler: str | None = None,
    *,
    with_content: bool = True,
    content_required: bool = False,
    rentals_only: bool = False,
) -> DataFrame:
    """Rows of the page log, optionally for one handler.

    Repeated deliveries are exact copies of one event; callers drop them on the
    small rows they derive (keyed by ``event_id``) so the page source is never
    shuffled.
    """
    df = read_table(spark, base, PAGE_LOG)
    if handler is not None:
        df = df.filter(F.col("handler") == handler)
    if content_required:
        df = df.filter(F.col("content").isNotNull())
    if rentals_only:
        df = df.filter(~F.col("url").contains(SALE_MARKER))
    cols = [c for c in PAGE_COLUMNS if with_content or c != "content"]
    return df.select(*cols)


def has_content(page_log: DataFrame) -> Column:
    """Whether a page was saved.  A page log written by ``write_unique_events`` says so in
    a column of its own; only for others must the page source be read."""
    return F.col("has_content") if "has_content" in page_log.columns else F.col("content").isNotNull()


def crawl_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CRAWL_RUNS)


def finished_runs(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """The ``n`` largest run ids whose status is not 'running' (aborted ones count).

    At most ``n`` rows: safe to broadcast.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return (
        crawl_runs(spark, base)
        .filter(F.col("status") != "running")
        .select("run_id")
        .orderBy(F.col("run_id").desc())
        .limit(n)
    )


def in_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows whose run_id is one of ``runs``.

    ``runs`` is a bounded run list (the last n runs, the current run), so its ids
    are read first and applied as an ``IN`` filter: Catalyst pushes it into the
    parquet scan, where a log partitioned or sorted by run_id is pruned at the
    source, and the plan above the scan holds no join.
    """
    ids = sorted({r.run_id for r in runs.select("run_id").collect()})
    return df.filter(F.col("run_id").isin(ids))


def in_current_run(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    """Keep rows of the current run (the largest run id), pushed into the scan."""
    return in_runs(df, crawl_runs(spark, base).agg(F.max("run_id").alias("run_id")))


def search_source(content: Column) -> Column:
    """HTML of a search page: the ``source`` key of its JSON envelope."""
    return F.get_json_object(json_object(content), "$.source")
