"""Where and how long a listing was seen, over every kind of page that shows it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import detail_url, remove_spaces
from rentscope.operators import normalise as N
from rentscope.plans import result_lists, search
from rentscope.plans.detail_log import detail_log_states
from rentscope.plans.detail_tables import listing_documents
from rentscope.plans.listings import HUF, RENT, area_size, first_price
from rentscope.sources.tables import FETCH_LOG, URL_REGISTRY, pages, read_table

# Steps of the collection of a listing, in the order in which they should happen.
STEPS = ("registered", "fetched", "normalised", "revealed")


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def listing_of(url: Column) -> Column:
    """The listing whose detail page a url is, whatever follows its first '?'."""
    page = F.split_part(url, F.lit("?"), F.lit(1))
    listing = whole_number(F.element_at(F.split(page, "/"), -1))
    return F.when(detail_url(listing) == page, listing)


def collection_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per listing seen in search, which steps of its collection happened and the first that did not.

    The sources are put below one another, each with the step it proves, and combined in one
    aggregation by listing.
    """
    visits = detail_log_states(spark, base, None).filter("number_revealed")
    proofs = {
        "seen": search.card_ids(spark, base).select("id"),
        "registered": read_table(spark, base, URL_REGISTRY).select(listing_of(F.col("url")).alias("id")),
        "fetched": read_table(spark, base, FETCH_LOG).filter("status = 200").select(listing_of(F.col("url")).alias("id")),
        "normalised": listing_documents(spark, base).select(F.col("doc_id").alias("id")),
        "revealed": visits.select(listing_of(F.col("url")).alias("id")),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("step", F.lit(step)) for step, df in proofs.items()])
    found = rows.filter("id is not null").groupBy("id").agg(
        *[F.bool_or(F.col("step") == step).alias(step) for step in proofs]
    )
    missing = F.coalesce(*[F.when(~F.col(step), step) for step in STEPS])
    return found.filter("seen").select("id", *STEPS, missing.alias("stopped_at"))


def _rent(text: Column) -> Column:
    return F.regexp_extract(remove_spaces(text), r"^([0-9]+)Ft/hó$", 1).try_cast("bigint")


def _area(text: Column) -> Column:
    return F.regexp_extract(remove_spaces(text), r"^([0-9]+)m²$", 1).try_cast("double")


def listing_panel(spark: SparkSession, base: str) -> DataFrame:
    """Per listing and run, how often it was seen and the lowest and highest rent and area shown.

    Sightings are cards of result lists, cards of search pages and rental documents; a text
    that is not just a rent or an area counts as none.
    """
    listed = result_lists.result_list_cards(spark, base, keep=("run_id",), rentals_only=True).select(
        whole_number(F.split_part("property_id__id", F.lit("?"), F.lit(1))).alias("id"),
        "run_id",
        _rent(F.col("price")).alias("rent"),
        _area(F.col("area_size")).alias("area"),
    )
    cards = search.merged_card_fields(search.cards(search.search_pages(spark, base)))
    # A card whose JSON cannot be read has no merged fields; its own text is still there.
    price = F.when(F.col("fields").isNull(), F.col("price_text")).otherwise(search.card_field("price"))
    searched = cards.select(
        whole_number(F.col("listing_id_attr")).alias("id"),
        "run_id",
        _rent(price).alias("rent"),
        _area(F.col("area_text")).alias("area"),
    )
    p = first_price()
    documents = N.valid_documents(
        N.read_detail_pages(pages(spark, base, "detail", content_required=True, rentals_only=True))
    ).filter(F.col("doc.type") == RENT)
    documents = documents.select(
        "event_id",
        F.col("doc_id").alias("id"),
        "run_id",
        F.when(p["currency"] == HUF, p["amount"]).alias("rent"),
        area_size().alias("area"),
    ).dropDuplicates(["event_id"])
    seen = listed.unionByName(searched).unionByName(documents.drop("event_id"))
    return seen.filter("id is not null").groupBy("id", "run_id").agg(
        F.count("*").alias("sightings"),
        F.min("rent").alias("min_rent"),
        F.max("rent").alias("max_rent"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
    )


def time_on_offer(spark: SparkSession, base: str) -> DataFrame:
    """The share of rentals still on offer after each number of days on which some ended.

    A rental is on offer from its first sighting in search until a visit finds it gone.  Those
    not gone yet count as being on offer until last seen and leave the comparison then, so a
    recent listing does not pass for a lasting one.
    """
    seen = search.card_ids(spark, base).groupBy("id").agg(
        F.min("fetched_at").alias("start"), F.max("fetched_at").alias("last_seen")
    )
    gone = (
        detail_log_states(spark, base, None)
        .filter("listing_gone")
        .select(listing_of(F.col("url")).alias("id"), F.col("fetched_at").alias("gone_at"))
        .distinct()
    )
    ended = gone.join(seen, "id").filter("gone_at >= start").groupBy("id").agg(F.min("gone_at").alias("ended_at"))
    length = F.unix_micros(F.coalesce("ended_at", "last_seen")) - F.unix_micros("start")
    per_day = (
        seen.join(ended, "id", "left")
        .groupBy(F.floor(length / (24 * 3600 * 1_000_000)).cast("bigint").alias("days"))
        .agg(F.count("*").alias("n"), F.count("ended_at").alias("ended"))
    )
    # One row per number of days from here on.
    from_here = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(from_here)).filter("ended > 0")
    return at_risk.select(
        "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("share_left")
    )
