"""Count answers → result pages to fetch, and the history of hit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import SITE_ROOT, json_object, url_last_segment
from rentscope.operators.dedup import latest_per_key
from rentscope.sources.tables import COUNT_RESULTS, read_table

# Cards shown on one result page.
CARDS_PER_PAGE = 20


def count_answers(spark: SparkSession, base: str) -> DataFrame:
    """Count answers with ``found`` parsed; null when the body is unusable."""
    c = read_table(spark, base, COUNT_RESULTS)
    return c.select(
        "event_id",
        "run_id",
        "url",
        "fetched_at",
        "body",
        url_last_segment(F.col("url")).alias("query"),
        F.from_json(json_object(F.col("body")), "found bigint").getField("found").alias("found"),
    )


def count_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return count_answers(spark, base).filter(F.col("found").isNull()).select(
        "event_id", "url", "body"
    )


def planned_pages(spark: SparkSession, base: str) -> DataFrame:
    """Result pages 1 .. ceil(found / 20) per query with the time of the answer
    that decided them (the latest usable one per query)."""
    a = count_answers(spark, base).filter(F.col("found").isNotNull())
    latest = latest_per_key(a, ["query"], ("fetched_at", "event_id"), values=["found", "fetched_at"])
    last = F.ceil(F.col("found") / CARDS_PER_PAGE).cast("int")
    seq = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return latest.select("query", "fetched_at", F.explode(seq).alias("page")).select(
        "query",
        "page",
        F.concat(
            F.lit(SITE_ROOT + "/lista/"), F.col("query"), F.lit("?page="), F.col("page").cast("string")
        ).alias("url"),
        F.col("fetched_at").alias("answered_at"),
    )


def page_plan(spark: SparkSession, base: str) -> DataFrame:
    """Result pages 1 .. ceil(found / 20) per query, from the latest usable answer."""
    return planned_pages(spark, base).drop("answered_at")


def count_query_history(spark: SparkSession, base: str) -> DataFrame:
    """Hit count per query and run, next to the count of the query's previous run.

    The window runs over one row per (query, run): its size is the run count.
    """
    a = count_answers(spark, base).filter(F.col("found").isNotNull())
    per_run = latest_per_key(a, ["query", "run_id"], ("fetched_at", "event_id"), values=["found"])
    w = Window.partitionBy("query").orderBy("run_id")
    return per_run.select(
        "query", "run_id", "found", F.lag("found").over(w).alias("previous_found")
    )
