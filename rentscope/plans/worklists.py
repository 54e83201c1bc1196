"""What to visit next: the detail worklist, the registry update, the run report,
and the run-after-run re-collection loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import card_link, detail_url
from rentscope.plans.detail_log import detail_log_states, retry_worklist
from rentscope.plans.fetch_runs import registry
from rentscope.plans.search import cards, current_run_links, search_pages
from rentscope.sources.tables import crawl_runs

# A run that collected no more card links than this is treated as failed.
MIN_LINKS = 9000
DETAIL_HANDLER = "detail_log"


class VolumeError(RuntimeError):
    """Raised when a run collected too few card links."""


def _retry_urls(spark: SparkSession, base: str, n: int) -> DataFrame:
    return retry_worklist(spark, base, n).select("url")


def next_worklist(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """Detail urls for the next visit: forced retries plus new card links."""
    return worklist_from(current_run_links(spark, base), _retry_urls(spark, base, n), registry(spark, base))


def worklist_from(links: DataFrame, retries: DataFrame, known: DataFrame) -> DataFrame:
    """(url, reason): every retry url, and card links neither retried nor known."""
    links = links.filter(F.col("url").isNotNull()).select("url").distinct()
    retries = retries.select("url").distinct().withColumn("reason", F.lit("retry"))
    new = (
        links.join(retries.select("url"), "url", "left_anti")
        .join(known.select("url"), "url", "left_anti")
        .withColumn("reason", F.lit("new"))
    )
    return retries.unionByName(new)


def url_registry_update(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """The registry after registering new card links and resetting retries."""
    current = crawl_runs(spark, base).agg(F.max_by("started_at", "run_id")).scalar()
    return registry_after(
        registry(spark, base), current_run_links(spark, base), _retry_urls(spark, base, n), current
    )


def registry_after(reg: DataFrame, links: DataFrame, retries: DataFrame, registered_at: Column) -> DataFrame:
    """Registry rows kept, retries with their last visit cleared, and card links or
    retries not yet registered added as detail-log urls at ``registered_at``."""
    retries = retries.select("url").distinct()
    links = links.filter(F.col("url").isNotNull()).select("url").distinct()
    kept = reg.join(retries, "url", "left_anti")
    reset = reg.join(retries, "url", "left_semi").withColumn("last_run_id", F.lit(None).cast("bigint"))
    fresh = (
        links.unionByName(retries)
        .distinct()
        .join(reg.select("url"), "url", "left_anti")
        .select(
            "url",
            F.lit(DETAIL_HANDLER).alias("handler"),
            registered_at.alias("registered_at"),
            F.lit(None).cast("bigint").alias("last_run_id"),
        )
    )
    cols = ["url", "handler", "registered_at", "last_run_id"]
    return kept.select(*cols).unionByName(reset.select(*cols)).unionByName(fresh)


def run_report(spark: SparkSession, base: str, min_links: int = MIN_LINKS) -> DataFrame:
    """One row for the current run: card links, retries tried, volume check."""
    run_id = crawl_runs(spark, base).agg(F.max("run_id")).scalar()
    return report_row(spark, run_id, current_run_links(spark, base), retry_worklist(spark, base, 1), min_links)


def report_row(
    spark: SparkSession, run_id: Column, links: DataFrame, retries: DataFrame, min_links: int = MIN_LINKS
) -> DataFrame:
    """The run metrics row: counts of card links (repeats kept) and retries.
    The counts are scalar subqueries of the same plan; nothing is collected."""
    return metrics_row(spark, run_id, links.agg(F.count("*")).scalar(), retries.agg(F.count("*")).scalar(), min_links)


def metrics_row(
    spark: SparkSession, run_id: Column, n_links: Column, retried: Column, min_links: int = MIN_LINKS
) -> DataFrame:
    """The run metrics row from counts that are already known."""
    return spark.range(1).select(
        run_id.alias("run_id"),
        F.current_date().alias("report_date"),
        n_links.alias("links"),
        retried.alias("retried"),
        (n_links > min_links).alias("volume_ok"),
    )


def run_metrics_history(spark: SparkSession, base: str, min_links: int = MIN_LINKS) -> DataFrame:
    """The run metrics table rebuilt from the logs: one row per run, as that run's
    report read it.

    links: card links of the run's rental search pages, repeats counted.  retried:
    the retry worklist of the latest finished run before it, over that run's
    detail-log pages.  report_date: the run's start date.  Card counts and retry
    flags are aggregated per run (and per listing) before any join, so a listing
    that fills a tenth of the detail-log pages is combined map-side.
    """
    links = (
        cards(search_pages(spark, base))
        .groupBy("run_id")
        .agg(F.count("*").alias("links"))
    )
    states = detail_log_states(spark, base, None).filter(F.col("id").isNotNull())
    retried = (
        states.groupBy("run_id", "id")
        .agg(
            F.bool_or("number_present").alias("present"),
            F.bool_or("number_revealed").alias("revealed"),
            F.bool_or("listing_gone").alias("gone"),
        )
        .filter(F.col("present") & ~F.col("revealed") & ~F.col("gone"))
        .groupBy(F.col("run_id").alias("previous_run"))
        .agg(F.count("*").alias("retried"))
    )
    # One row per crawl run (one run a day): the window over all runs stays small.
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = crawl_runs(spark, base).select(
        "run_id",
        F.to_date("started_at").alias("report_date"),
        F.max(F.when(F.col("status") != "running", F.col("run_id"))).over(before).alias("previous_run"),
    )
    n_links = F.coalesce(F.col("links"), F.lit(0)).cast("bigint")
    return (
        runs.join(links, "run_id", "left")
        .join(retried, "previous_run", "left")
        .select(
            "run_id",
            "report_date",
            n_links.alias("links"),
            F.coalesce(F.col("retried"), F.lit(0)).cast("bigint").alias("retried"),
            (n_links > min_links).alias("volume_ok"),
        )
    )


def append_run_metrics(report: DataFrame, path: str, by_run: bool = False) -> None:
    """Append the report row to the run metrics table, then fail a short run.

    With ``by_run`` the table is partitioned by run and the row replaces the
    run's earlier row, so writing the report again does not add a second one.
    """
    if by_run:
        replace_run_partitions(report, path)
    else:
        report.write.mode("append").parquet(path)
    bad = report.filter(~F.col("volume_ok")).select("run_id", "links").collect()
    if bad:
        raise VolumeError(f"run {bad[0].run_id} collected only {bad[0].links} links")


def replace_run_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` partitioned by ``partitions`` and then ``run_id``, replacing only
    the partitions it holds (dynamic overwrite): rows of the same run written
    again replace the earlier ones, rows of other runs stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partitions, "run_id"
    ).parquet(path)


def recollection_loop(spark: SparkSession, base: str) -> DataFrame:
    """Carry every waiting listing from run to run until a visit settles it.

    A listing starts to wait when a visit finds its number still hidden, or when its
    card link first shows up, unless it was visited or registered before that run
    began.  It waits through runs that do not visit it, until a visit finds the number
    revealed, the listing gone or no number to reveal.

    One row per run: ``worklist`` (waiting when it began), how many of those it
    ``fetched`` and ``resolved``, the ``retries`` and ``new_links`` that joined, and
    ``waiting`` after it.  Visits are combined per listing and run before the window,
    which then holds one row per run of a listing at most.
    """
    visits = (
        detail_log_states(spark, base, None)
        .filter(F.col("id").isNotNull())
        .groupBy("run_id", "id")
        .agg(
            F.bool_or("number_present").alias("present"),
            F.bool_or(F.col("number_revealed") | F.col("listing_gone")).alias("settled"),
        )
        .select(
            "run_id",
            detail_url(F.col("id")).alias("url"),
            F.coalesce(F.col("present") & ~F.col("settled"), F.lit(False)).alias("waits"),
            F.lit(True).alias("visited"),
        )
    )
    runs = crawl_runs(spark, base).select("run_id", "started_at")
    known = registry(spark, base).groupBy("url").agg(F.min("registered_at").alias("registered_at"))
    links = (
        cards(search_pages(spark, base))
        .filter(F.col("href").isNotNull())
        .groupBy(card_link(F.col("href")).alias("url"))
        .agg(F.min("run_id").alias("run_id"))
        .join(runs, "run_id")
        .join(known, "url", "left")
        .filter(F.col("registered_at").isNull() | (F.col("registered_at") >= F.col("started_at")))
        .select("run_id", "url", F.lit(True).alias("waits"), F.lit(False).alias("visited"))
    )
    listing = Window.partitionBy("url")
    first_visit = F.min(F.when(F.col("visited"), F.col("run_id"))).over(listing)
    events = (
        visits.unionByName(links)
        .withColumn("first_visit", first_visit)
        .filter(F.col("visited") | F.col("first_visit").isNull() | (F.col("first_visit") > F.col("run_id")))
        .withColumn("waited", F.coalesce(F.lag("waits").over(listing.orderBy("run_id")), F.lit(False)))
    )
    waited, waits, visited = F.col("waited"), F.col("waits"), F.col("visited")
    steps = events.groupBy("run_id").agg(
        F.count_if(waited & visited).alias("fetched"),
        F.count_if(waited & ~waits).alias("resolved"),
        F.count_if(~waited & waits & visited).alias("retries"),
        F.count_if(~visited).alias("new_links"),
    )
    # One row per run from here on.
    counted = runs.select("run_id").join(steps, "run_id", "full").na.fill(0)
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = F.col("retries") + F.col("new_links") - F.col("resolved")
    return counted.withColumn("waiting", F.sum(joined).over(so_far)).select(
        "run_id", (F.col("waiting") - joined).alias("worklist"), "fetched", "resolved", "retries", "new_links", "waiting"
    )
