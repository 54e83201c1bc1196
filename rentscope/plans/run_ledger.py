"""Every finished crawl run processed once: its tables, new links and waiting listings.

``process_finished_runs`` takes all runs that have finished since its last call.  It adds
their search rows, contact states and card observations, registers links not seen before
and carries the listings whose phone number is still hidden on to the next worklist.  All
tables and the ledger of processed runs become visible in one commit, so a call that fails
leaves nothing behind that readers see, and calling again processes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import card_link, detail_url
from rentscope.plans import search
from rentscope.plans.detail_log import read_detail_log, states_by_digit
from rentscope.plans.result_lists import record_result_lists
from rentscope.session import checkpointed, state_root
from rentscope.sources.table_set import TableSet
from rentscope.sources.tables import crawl_runs, in_runs, pages

LEDGER = "run_id bigint, cards bigint, details bigint, observations bigint, new_urls bigint, waiting bigint"
LISTINGS = "id bigint, present boolean, settled boolean"
REGISTRY = "url string, run_id bigint"
# Stands for all runs of earlier calls where runs are compared.
EARLIER = -(2**63)


def process_finished_runs(spark: SparkSession, base: str, out_root: str) -> list[int]:
    """Process the finished runs of ``base`` that ``out_root`` does not hold yet; returns their ids.

    Tables: ``search_results`` (by week), ``search_cards_set_aside``, ``detail_states`` (by the
    id's last digit), ``observations``, ``url_registry`` (each url with the run that found it),
    ``listings`` (whether a visit saw a phone number, and whether it was revealed or the listing
    gone) and the ledger ``runs``.  Runs count in the order of their ids; one that finishes later
    than a run with a larger id is taken by a later call and does not change that run's row.
    """
    tables = TableSet(spark, out_root)
    change = tables.begin()
    finished = crawl_runs(spark, base).filter(F.col("status") != "running").select("run_id")
    new = finished.join(tables.read("runs", LEDGER).select("run_id"), "run_id", "left_anti")
    run_ids = sorted({r.run_id for r in new.collect()})  # one row per crawl run
    if not run_ids:
        return []
    runs = spark.createDataFrame([(r,) for r in run_ids], "run_id bigint")

    cards = checkpointed(search.cards(search.search_pages(spark, base, runs=runs)))
    rows, odd = search.search_rows(cards, keep=("run_id",))
    change.add("search_results", rows, "collection_week")
    change.add("search_cards_set_aside", odd)
    visits = read_detail_log(in_runs(pages(spark, base, "detail_log"), runs))
    states = change.add("detail_states", states_by_digit(visits, keep=("event_id", "run_id")), "id_last_digit")
    observations = change.add("observations", record_result_lists(spark, base, keep=("run_id",), runs=runs))

    found = cards.filter(F.col("href").isNotNull()).groupBy(card_link(F.col("href")).alias("url"))
    known = tables.read("url_registry", REGISTRY).select("url")
    links = change.add("url_registry", found.agg(F.min("run_id").alias("run_id")).join(known, "url", "left_anti"))

    seen = checkpointed(_first_runs(tables.read("listings", LISTINGS), states))
    change.replace(
        "listings",
        seen.select("id", F.col("present_at").isNotNull().alias("present"), F.col("settled_at").isNotNull().alias("settled")),
    )

    counted = runs
    for name, table in {"cards": cards, "details": states, "observations": observations, "new_urls": links}.items():
        counted = counted.join(table.groupBy("run_id").agg(F.count("*").alias(name)), "run_id", "left")
    change.add("runs", counted.join(_waiting_after(seen, runs), "run_id", "left").na.fill(0))
    change.commit(alone=True)
    return run_ids


def _first_runs(before: DataFrame, states: DataFrame) -> DataFrame:
    """Per listing, the first run with a phone number present and the first that settled it."""
    known = before.select(
        "id",
        F.when(F.col("present"), F.lit(EARLIER)).alias("present_at"),
        F.when(F.col("settled"), F.lit(EARLIER)).alias("settled_at"),
    )
    now = states.select(
        "id",
        F.when(F.col("number_present"), F.col("run_id")).alias("present_at"),
        F.when(F.col("number_revealed") | F.col("listing_gone"), F.col("run_id")).alias("settled_at"),
    )
    return known.unionByName(now).groupBy("id").agg(
        F.min("present_at").alias("present_at"), F.min("settled_at").alias("settled_at")
    )


def _waiting_after(seen: DataFrame, runs: DataFrame) -> DataFrame:
    """Listings waiting after each run: those that began to wait less those settled since."""
    waited = seen.filter("present_at is not null and (settled_at is null or settled_at > present_at)")
    steps = waited.select(
        F.explode(
            F.array(
                F.struct(F.col("present_at").alias("run_id"), F.lit(1).alias("step")),
                F.struct(F.col("settled_at").alias("run_id"), F.lit(-1).alias("step")),
            )
        ).alias("s")
    ).select("s.*")
    per_run = steps.filter("run_id is not null").groupBy("run_id").agg(F.sum("step").alias("step"))
    # One row per run from here on.
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    every = per_run.unionByName(runs.select("run_id", F.lit(0).cast("bigint").alias("step")))
    summed = every.groupBy("run_id").agg(F.sum("step").alias("step"))
    return summed.select("run_id", F.sum("step").over(so_far).alias("waiting"))


def waiting_listings(spark: SparkSession, out_root: str) -> DataFrame:
    """The next run's worklist: listings whose number was seen hidden and never revealed, not gone."""
    listings = TableSet(spark, out_root).read("listings", LISTINGS)
    return listings.filter("present and not settled").select("id", detail_url(F.col("id")).alias("url"))


def processed_runs(spark: SparkSession, base: str) -> DataFrame:
    """All finished runs processed into fresh tables under the session's checkpoint folder:
    per run its cards, detail visits, card observations, new urls and listings still waiting."""
    out_root = f"{state_root(spark)}/finished_runs/{uuid.uuid4().hex}"
    process_finished_runs(spark, base, out_root)
    return TableSet(spark, out_root).read("runs", LEDGER)
