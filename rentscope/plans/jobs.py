"""Jobs that write results: upserts, partitioned appends, quarantines, metrics.

Query functions return DataFrames; these jobs put them where a data team keeps
them.  Keyed tables are written as new versions (see ``rentscope.sources.store``)
so a failed run leaves the previous version readable and a rerun rewrites its
own version.
"""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.operators import normalise as N
from rentscope.operators.dedup import distinct_events
from rentscope.plans import counts, detail_log, detail_tables, result_lists, search, worklists
from rentscope.plans.result_lists import record_result_lists, write_observations
from rentscope.session import checkpointed, state_root
from rentscope.sources import store
from rentscope.sources.tables import URL_REGISTRY, crawl_runs, finished_runs, pages, read_table


def normalise_to_store(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Upsert the ten normalised tables of all detail pages into ``out_root``.

    The pages are parsed once (checkpointed) and fan out into ten plans.  Pages
    that cannot be normalised go, with their source, to ``quarantine/detail``.
    Returns the version folder written per table.
    """
    written = {}
    for name, df in detail_tables.all_tables(spark, base).items():
        written[name] = store.upsert_version(spark, f"{out_root}/{name}", df, S.TABLES[name].keys)
    bad = N.with_listing(detail_tables.detail_pages(spark, base, content_required=False))
    reasons = bad.select("event_id", N.quarantine_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    ).dropDuplicates(["event_id"])
    raw = pages(spark, base, "detail").dropDuplicates(["event_id"])
    raw.join(reasons, "event_id").write.mode("overwrite").parquet(f"{out_root}/quarantine/detail")
    return written


def write_result_records(spark: SparkSession, base: str, out_path: str) -> bool:
    """Write card observations to the record table by run; nothing is written without
    cards, and a repeated call replaces each run's rows instead of adding them again."""
    return write_observations(record_result_lists(spark, base, keep=("run_id",)), out_path)


def append_search_results(spark: SparkSession, base: str, out_root: str, n: int = 1) -> None:
    """Append the search table partitioned by week; odd cards go to quarantine."""
    rows, bad = search.search_results(spark, base, n)
    search.write_search_results(rows, f"{out_root}/search_results")
    bad.write.mode("append").parquet(f"{out_root}/quarantine/search_cards")


def write_detail_states(spark: SparkSession, base: str, out_root: str, n: int = 1) -> None:
    """Write detail-log states by the id's last digit and run; events of the same runs whose
    url has no integer id go to quarantine.  A repeated call replaces each run's rows."""
    states = detail_log.states_by_digit(detail_log.detail_log_states(spark, base, n), keep=("run_id",))
    worklists.replace_run_partitions(states, f"{out_root}/detail_states", "id_last_digit")
    bad = detail_log.bad_detail_url_pages(spark, base, finished_runs(spark, base, n))
    worklists.replace_run_partitions(bad, f"{out_root}/quarantine/detail_urls")


def update_registry(spark: SparkSession, base: str, registry_root: str, version: int) -> str:
    """Write the registry after this run's new links and retries as a new version."""
    return store.write_version(worklists.url_registry_update(spark, base), registry_root, version)


def report_run(spark: SparkSession, base: str, metrics_path: str, min_links: int = worklists.MIN_LINKS) -> None:
    """Append the run report to the metrics table; fail when the volume is short."""
    worklists.append_run_metrics(worklists.run_report(spark, base, min_links), metrics_path)


# ------------------------------------------------------------ registrations


def register_urls(known: DataFrame, found: DataFrame, handler: str) -> DataFrame:
    """The registry with every url of ``found`` (url, seen_at) not yet known for
    ``handler`` added, registered at its earliest sighting; known rows stay as they
    are.  Registration times come from the data, so a rerun gives the same table."""
    first_seen = found.groupBy("url").agg(F.min("seen_at").alias("registered_at"))
    mine = known.filter(F.col("handler") == handler).select("url")
    new = first_seen.join(mine, "url", "left_anti").select(
        "url",
        F.lit(handler).alias("handler"),
        "registered_at",
        F.lit(None).cast("bigint").alias("last_run_id"),
    )
    cols = ["url", "handler", "registered_at", "last_run_id"]
    return known.select(*cols).unionByName(new)


def _registry_base(spark: SparkSession, base: str, registry_root: str, version: int) -> DataFrame:
    """The newest registry version below ``version``, else the crawler's own
    registry table; rewriting a version therefore gives the same registry."""
    current = store.read_version(spark, registry_root, below=version)
    return current if current is not None else read_table(spark, base, URL_REGISTRY)


def register_result_pages(spark: SparkSession, base: str, out_root: str, version: int) -> str:
    """Register the planned result pages for the result-list handler, as a new
    registry version; unusable count bodies go to ``quarantine/count_bodies``."""
    planned = counts.planned_pages(spark, base).select("url", F.col("answered_at").alias("seen_at"))
    registry_root = f"{out_root}/url_registry"
    merged = register_urls(_registry_base(spark, base, registry_root, version), planned, "result_list")
    path = store.write_version(merged, registry_root, version)
    counts.count_quarantine(spark, base).write.mode("overwrite").parquet(
        f"{out_root}/quarantine/count_bodies"
    )
    return path


def register_detail_links(spark: SparkSession, base: str, out_root: str, version: int) -> str:
    """Register the detail links of result-list pages for the detail handler, as a
    new registry version; a link counts as seen when its page was fetched."""
    links = result_lists.page_links(spark, base).select("event_id", "url")
    events = pages(spark, base, "result_list", with_content=False).select("event_id", "fetched_at")
    seen = links.join(distinct_events(events), "event_id").select(
        "url", F.col("fetched_at").alias("seen_at")
    )
    registry_root = f"{out_root}/url_registry"
    merged = register_urls(_registry_base(spark, base, registry_root, version), seen, "detail")
    return store.write_version(merged, registry_root, version)


# -------------------------------------------------------------- quarantines


def quarantine_search_pages(spark: SparkSession, base: str, out_root: str) -> None:
    """Write search pages without listing cards, with their source, to
    ``quarantine/search_pages``, and start pages without a readable total to
    ``quarantine/start_pages``.  Only rejected pages reach the dedup shuffle."""
    rejected = search.rejected_search_pages(spark, base)
    rejected.write.mode("overwrite").parquet(f"{out_root}/quarantine/search_pages")
    search.start_page_quarantine(spark, base).write.mode("overwrite").parquet(
        f"{out_root}/quarantine/start_pages"
    )


def quarantine_detail_urls(spark: SparkSession, base: str, out_root: str) -> None:
    """Write detail-log events whose url has no integer id, with their content."""
    detail_log.bad_detail_url_pages(spark, base).write.mode("overwrite").parquet(
        f"{out_root}/quarantine/detail_urls"
    )


def write_unique_events(spark: SparkSession, base: str, out_path: str) -> None:
    """Write one copy of each page event, partitioned by handler so readers of one
    page kind scan only its folder.  Copies are combined map-side before the
    shuffle, so a page delivered many times crosses the network once per task.
    ``has_content`` spares readers the page source where they only ask whether there is one."""
    raw = pages(spark, base)
    unique = distinct_events(raw).withColumn("has_content", F.col("content").isNotNull())
    unique.write.mode("overwrite").partitionBy("handler").parquet(out_path)


# ------------------------------------------------------------------ sellers


def write_seller_store(spark: SparkSession, base: str, store_root: str, version: int) -> str:
    """Write the seller table merged with the incoming sellers as a table version.
    The merge is a function of its inputs, so writing it again gives the same table."""
    from rentscope.plans.listings import upsert_sellers

    return store.write_version(upsert_sellers(spark, base), store_root, version)


def check_drift(spark: SparkSession, base: str, strict: bool = True) -> list[str]:
    """Names of undeclared document fields; in strict mode fail when there is any."""
    from rentscope.plans.drift import check_schema_drift, drift_fields

    return check_schema_drift(drift_fields(spark, base), strict)


# ------------------------------------------------------------- the daily run


def run_collection(
    spark: SparkSession,
    base: str,
    out_root: str,
    version: int,
    n: int = 1,
    min_links: int = worklists.MIN_LINKS,
) -> dict[str, str]:
    """Everything a crawl run leaves for the next one, with each page read once.

    The rental search pages of the last ``n`` finished runs and of the current run
    are read into cards once, and the detail-log pages of the last ``n`` finished
    runs into contact states once.  Both are small typed rows (no page source);
    they are checkpointed to the session's checkpoint folder, and every output is
    derived from them:

    * ``search_results`` (by collection week, then run) and ``quarantine/search_cards``;
    * ``detail_states`` (by the id's last digit, then run) and ``quarantine/detail_urls``;
    * ``worklist/version=V``: retries and new card links;
    * ``url_registry/version=V``: the registry after this run;
    * ``run_metrics``: the run's report row (by run).

    Rows are written into run partitions that a rerun replaces (other runs' rows
    stay), and the registry builds on the newest version below ``version`` (else
    the crawler's own table), so rerunning the job gives the same tables.  A run
    short of ``min_links`` card links fails after everything is written, so the
    metrics still record it.  Card links and retries are counted while the cards and
    the worklist are written, so the report reads nothing again.
    """
    state_root(spark)
    runs = crawl_runs(spark, base)
    current_id = runs.agg(F.max("run_id")).first()[0]
    current_start = runs.agg(F.max_by("started_at", "run_id")).scalar()
    finished = finished_runs(spark, base, n)
    # At most n + 1 run ids: the finished runs and the current one.
    wanted = finished.unionByName(runs.agg(F.max("run_id").alias("run_id"))).distinct()

    cards_seen, retries_seen = Observation("card links"), Observation("retries")
    run_cards = search.cards(search.search_pages(spark, base, runs=wanted))
    run_cards = checkpointed(
        run_cards.observe(cards_seen, F.count_if(F.col("run_id") == current_id).alias("links"))
    )
    states = checkpointed(detail_log.detail_log_states(spark, base, n))

    rows, bad = search.search_rows(
        run_cards.join(F.broadcast(finished), "run_id", "left_semi"), keep=("run_id",)
    )
    worklists.replace_run_partitions(rows, f"{out_root}/search_results", "collection_week")
    worklists.replace_run_partitions(bad, f"{out_root}/quarantine/search_cards")

    worklists.replace_run_partitions(
        detail_log.states_by_digit(states, keep=("run_id",)), f"{out_root}/detail_states", "id_last_digit"
    )
    bad_urls = detail_log.bad_detail_url_pages(spark, base, finished)
    worklists.replace_run_partitions(bad_urls, f"{out_root}/quarantine/detail_urls")

    links = search.card_links(run_cards.filter(F.col("run_id") == current_id))
    retries = detail_log.retry_list(states)
    registry_root = f"{out_root}/url_registry"
    known = _registry_base(spark, base, registry_root, version)
    worklist = worklists.worklist_from(links, retries, known).observe(
        retries_seen, F.count_if(F.col("reason") == "retry").alias("retried")
    )
    written = {
        "worklist": store.write_version(worklist, f"{out_root}/worklist", version),
        "url_registry": store.write_version(
            worklists.registry_after(known, links, retries, current_start), registry_root, version
        ),
    }
    counted = [F.lit(n).cast("bigint") for n in (current_id, cards_seen.get["links"], retries_seen.get["retried"])]
    report = worklists.metrics_row(spark, *counted, min_links)
    worklists.append_run_metrics(report, f"{out_root}/run_metrics", by_run=True)
    return written
