"""Fetch attempts, crawl runs, the URL registry and the page log itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.elements import register_page_elements
from rentscope.operators.dedup import first_per_key, latest_per_key
from rentscope.sources.tables import (
    FETCH_LOG,
    PAGE_LOG,
    URL_REGISTRY,
    crawl_runs,
    finished_runs,
    has_content,
    in_current_run,
    in_runs,
    pages,
    read_table,
    search_source,
)

# HTTP statuses that mean the page is gone for good, not that the session broke.
GONE_STATUSES = (404, 410)
# Assumed length of a run that has not finished yet.
OPEN_RUN_HOURS = 3


def outcome(status: Column) -> Column:
    return (
        F.when(status == 200, "ok")
        .when(status.isin(*GONE_STATUSES), "gone")
        .otherwise("broken")
    )


def fetch_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Fetch attempts, repeated identical rows once."""
    return read_table(spark, base, FETCH_LOG).dropDuplicates()


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each attempt as ok, gone (404/410) or broken (anything else)."""
    f = fetch_attempts(spark, base)
    return f.select("attempt_id", "run_id", "url", outcome(F.col("status")).alias("outcome"))


def failing_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose attempts in a run all failed, how often, and the last error."""
    f = fetch_attempts(spark, base)
    return (
        f.groupBy("run_id", "url")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.coalesce(F.col("status") == 200, F.lit(False))).alias("any_ok"),
            F.bool_or(F.coalesce(F.col("status").isin(*GONE_STATUSES), F.lit(False))).alias("gone"),
            F.max_by("error", F.struct("attempted_at", "attempt_id")).alias("last_error"),
        )
        .filter(~F.col("any_ok"))
        .drop("any_ok")
    )


def run_page_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pages per run and handler: distinct rows, empty ones, repeats, time span."""
    p = read_table(spark, base, PAGE_LOG)
    p = p.select(
        "event_id", "run_id", "handler", "fetched_at", (~has_content(p)).alias("no_content")
    )
    per_event = p.groupBy("run_id", "handler", "event_id").agg(
        F.count("*").alias("copies"),
        F.first("no_content").alias("no_content"),
        F.min("fetched_at").alias("fetched_at"),
    )
    per_run = per_event.groupBy("run_id", "handler").agg(
        F.count("*").alias("pages"),
        F.count_if("no_content").alias("empty"),
        (F.sum("copies") - F.count("*")).alias("repeats"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    runs = crawl_runs(spark, base).select("run_id", "status")
    return per_run.join(runs, "run_id", "left").select(
        "run_id", "handler", "status", "pages", "empty", "repeats", "first_at", "last_at"
    )


def out_of_window_events(spark: SparkSession, base: str) -> DataFrame:
    """Page events stamped outside their run's time window, or of an unknown run."""
    p = pages(spark, base, with_content=False).select("event_id", "run_id", "fetched_at").distinct()
    runs = crawl_runs(spark, base).select("run_id", "started_at", "finished_at")
    j = p.join(runs, "run_id", "left")
    problem = (
        F.when(F.col("started_at").isNull(), "unknown_run")
        .when(F.col("fetched_at") < F.col("started_at"), "early")
        .when(F.col("finished_at").isNotNull() & (F.col("fetched_at") > F.col("finished_at")), "late")
    )
    return j.select("event_id", "run_id", "fetched_at", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def dedup_page_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct page event with the number of its deliveries.

    Copies share ``event_id``, so grouping on the event's scalar columns equals
    grouping on whole rows without shuffling the page source.
    """
    p = pages(spark, base, with_content=False)
    return p.groupBy("event_id", "handler", "run_id", "url", "fetched_at").agg(
        F.count("*").alias("copies")
    )


def _pages_with_content(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, PAGE_LOG)
    return p.filter(has_content(p)).select("handler", "url", "event_id", "run_id", "fetched_at")


def latest_page_per_url(spark: SparkSession, base: str) -> DataFrame:
    """Newest saved version of each page per handler and url."""
    return latest_per_key(
        _pages_with_content(spark, base), ["handler", "url"], ("fetched_at", "event_id"),
        values=["event_id", "run_id", "fetched_at"],
    )


def first_page_per_url(spark: SparkSession, base: str) -> DataFrame:
    """Earliest saved version of each page per handler and url."""
    return first_per_key(
        _pages_with_content(spark, base), ["handler", "url"], ("fetched_at", "event_id"),
        values=["event_id", "run_id", "fetched_at"],
    )


def last_n_runs(spark: SparkSession, base: str, handler: str = "search", n: int = 1) -> DataFrame:
    """All page versions of one handler in the last ``n`` finished runs."""
    p = pages(spark, base, handler, with_content=False)
    return (
        in_runs(p, finished_runs(spark, base, n))
        .select("event_id", "run_id", "url", "fetched_at")
        .distinct()
    )


def current_run_pages(spark: SparkSession, base: str, handler: str = "search") -> DataFrame:
    """Page events of one handler in the current (largest) run, whatever its status."""
    p = pages(spark, base, handler, with_content=False)
    return in_current_run(spark, base, p).select("event_id", "url", "fetched_at").distinct()


def registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, URL_REGISTRY)


def stale_registry_urls(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Registered urls not visited in the last ``k`` runs, or never.

    Run ids may have gaps: the k-th largest existing one is the oldest run that counts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    last = crawl_runs(spark, base).select("run_id").distinct().orderBy(F.desc("run_id")).limit(k)
    oldest = last.agg(F.when(F.count("*") == k, F.min("run_id"))).scalar()
    per_url = registry(spark, base).groupBy("url").agg(F.max("last_run_id").alias("last_run_id"))
    return per_url.filter(
        F.col("last_run_id").isNull() | (F.col("last_run_id") < oldest)
    ).select("url", "last_run_id", F.col("last_run_id").isNull().alias("never"))


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per run: registered detail urls by its end, and the share fetched with 200.

    A run's cutoff is its finish time (start plus three hours while it runs).  Each
    url is counted once, at the position of the first cutoff at or after its
    registration: the sorted cutoffs of all runs form one small array, a scalar
    subquery.  A running sum over the cutoff positions (one row per run at most)
    then gives the registered counts, with no pairing of urls and runs.
    """
    runs = crawl_runs(spark, base).select(
        "run_id",
        "status",
        F.coalesce(
            F.col("finished_at"), F.col("started_at") + F.expr(f"INTERVAL {OPEN_RUN_HOURS} HOURS")
        ).alias("cutoff"),
    )
    cutoffs = runs.agg(F.array_sort(F.collect_set("cutoff"))).scalar()
    first_reg = registry(spark, base).groupBy("url").agg(F.min("registered_at").alias("reg"))
    placed = first_reg.withColumn("cutoffs", cutoffs)
    pos = F.size(F.filter("cutoffs", lambda c: c < F.col("reg"))) + 1
    hist = placed.groupBy(pos.alias("pos")).agg(F.count("*").alias("n"))
    runs_pos = runs.withColumn("pos", F.array_position(cutoffs, F.col("cutoff")).cast("int"))
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = runs_pos.select("pos").distinct().join(hist, "pos", "full").fillna(0, ["n"])
    # One row per cutoff position: the window is as small as the run table.
    running = positions.select("pos", F.sum("n").over(w).alias("registered"))
    registered = runs_pos.join(running, "pos", "left")
    ok = fetch_attempts(spark, base).filter(F.col("status") == 200).select("run_id", "url").distinct()
    fetched = (
        ok.join(first_reg, "url")
        .join(runs.select("run_id", "cutoff"), "run_id")
        .filter(F.col("reg") <= F.col("cutoff"))
        .groupBy("run_id")
        .agg(F.count("*").alias("fetched"))
    )
    out = registered.join(fetched, "run_id", "left").select(
        "run_id",
        "status",
        F.coalesce(F.col("registered"), F.lit(0)).cast("bigint").alias("registered"),
        F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint").alias("fetched"),
    )
    return out.withColumn(
        "share", F.when(F.col("registered") > 0, F.col("fetched") / F.col("registered"))
    )


def page_elements(spark: SparkSession, base: str, tag: str = "span", token: str = "text-onyx") -> DataFrame:
    """Every element with this tag and class token on every saved page, read by an SQL query."""
    source = F.when(F.col("handler") == "search", search_source(F.col("content"))).otherwise(F.col("content"))
    found = spark.sql(
        f"SELECT p.event_id, e.* FROM {{saved}} p, LATERAL {register_page_elements(spark)}(p.source, :tag, :token) e",
        args={"tag": tag, "token": token},
        saved=pages(spark, base).select("event_id", source.alias("source")).filter("source is not null"),
    )
    return found.dropDuplicates(["event_id", "element_no"])
