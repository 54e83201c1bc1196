"""Search pages: the fourteen-column search table, card statistics, totals.

Search pages are saved inside a JSON envelope whose ``source`` key holds the
HTML.  Cards are read once per page by the page reader; merging card fields,
typing, week partitioning and all counting happen in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import card_link, detail_url, page_no, remove_spaces, utc_week_label, utc_week_start, utrim
from rentscope.functions.extract import SEARCH_PAGE_TYPE, search_cards, search_page, spread, struct_fields
from rentscope.functions.pages import TOTAL_WORD
from rentscope.operators.dedup import distinct_events, latest_per_key
from rentscope.session import session_time_zone
from rentscope.sources.tables import (
    START_URLS,
    finished_runs,
    in_current_run,
    in_runs,
    pages,
    read_table,
    search_source,
)

SEARCH_COLUMNS = (
    ("id", "bigint"),
    ("page_no", "int"),
    ("collected", "timestamp"),
    ("collection_week", "string"),
    ("price", "string"),
    ("loc", "string"),
    ("alapterulet", "string"),
    ("szobak", "string"),
    ("rank", "bigint"),
    ("clusterid", "bigint"),
    ("city", "string"),
    ("erkely", "string"),
    ("telekterulet", "string"),
    ("vendor_url", "string"),
)

# Accented letters of the site's language and neighbours, folded to ASCII for
# column names (same letters, same order in both strings).
_ACCENTED = "áàâäãåéèêëíìîïóòôöõőúùûüűýÿçñ"
_PLAIN = "aaaaaaeeeeiiiiooooooouuuuuyycn"


def fold_name(c: Column) -> Column:
    """Lower-case and strip accents: how card field names become column names."""
    return F.translate(F.lower(c), _ACCENTED, _PLAIN)


def search_pages(
    spark: SparkSession, base: str, *, rentals_only: bool = True, runs: DataFrame | None = None,
    current_run: bool = False,
) -> DataFrame:
    raw = pages(spark, base, "search", rentals_only=rentals_only)
    if runs is not None:
        raw = in_runs(raw, runs)
    if current_run:
        raw = in_current_run(spark, base, raw)
    return raw.select("event_id", "run_id", "url", "fetched_at", search_source(F.col("content")).alias("html"))


def cards(pages_df: DataFrame) -> DataFrame:
    """One row per listing card, repeated deliveries of a page counted once."""
    out = search_cards(pages_df, keep=("event_id", "run_id", "url", "fetched_at"))
    return out.dropDuplicates(["event_id", "card_no"])


def _bad_pair(c: Column) -> Column:
    return F.exists(c, lambda n: n != 2)


def merged_card_fields(c: DataFrame) -> DataFrame:
    """Add ``fields``: names and values of a card, where the last one of a name counts, nulls
    included: page_no/price/loc ← attribute pairs ← seller object ← other card JSON fields.
    It is null for a card whose JSON attribute is not an object."""

    def pair(name, value):
        return F.struct(name.alias("name"), value.cast("string").alias("value"))

    base = {"page_no": page_no(F.col("url")), "price": F.col("price_text"), "loc": F.col("loc_text")}
    listing = F.from_json(F.coalesce(F.col("card_json"), F.lit("{}")), "map<string,string>")
    seller = F.coalesce(
        F.from_json(listing.getItem("seller"), "map<string,string>"),
        F.create_map().cast("map<string,string>"),
    )
    merged = F.concat(
        F.array(*[pair(F.lit(name), value) for name, value in base.items()]),
        F.zip_with("attr_labels", "attr_values", pair),
        F.transform(F.map_entries(seller), lambda e: pair(e["key"], e["value"])),
        F.transform(
            F.map_entries(F.map_filter(listing, lambda k, v: k != "seller")), lambda e: pair(e["key"], e["value"])
        ),
    )
    renamed = {"websiteurl": "vendor_url"}

    def named(e):
        name = fold_name(e["name"])
        for old, new in renamed.items():
            name = F.when(name == old, new).otherwise(name)
        return pair(name, e["value"])

    return c.withColumn("fields", F.transform(merged, named))


def card_field(name: str) -> Column:
    """The value of a merged card field, null where the card has none of that name."""
    return F.try_element_at(F.filter("fields", lambda e: e["name"] == name), F.lit(-1))["value"]


def search_results(spark: SparkSession, base: str, n: int = 1) -> tuple[DataFrame, DataFrame]:
    """(search rows, quarantined cards) of rental search pages of the last ``n`` runs."""
    c = cards(search_pages(spark, base, runs=finished_runs(spark, base, n)))
    return search_rows(c)


def search_rows(c: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(search rows, quarantined cards) from cards as ``cards`` returns them; the
    card columns named in ``keep`` are carried after the table's columns."""
    tz = session_time_zone(c.sparkSession)
    # A card's JSON attribute that does not parse as an object would null every
    # merged field; such cards are set apart like cards with odd attribute pairs.
    bad_json = F.col("card_json").isNotNull() & F.from_json("card_json", "map<string,string>").isNull()
    reason = F.when(_bad_pair(F.col("attr_spans")), "attribute_pair_arity").when(bad_json, "card_json")
    c = c.withColumn("reason", reason)
    quarantine = c.filter(F.col("reason").isNotNull())
    good = merged_card_fields(c.filter(F.col("reason").isNull()).drop("reason"))
    cols = []
    for name, type_ in SEARCH_COLUMNS:
        if name == "collected":
            cols.append(F.col("fetched_at").alias(name))
        elif name == "collection_week":
            cols.append(utc_week_label(F.col("fetched_at"), tz).alias(name))
        elif type_ == "string":
            cols.append(card_field(name).alias(name))
        else:
            cols.append(utrim(card_field(name)).try_cast(type_).alias(name))
    return good.select(*cols, *keep), quarantine


def search_results_weekly(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """Rental search cards of the last ``n`` runs as the fourteen-column search table.

    ``write_search_results`` appends it partitioned by ``collection_week``.
    """
    return search_results(spark, base, n)[0]


def write_search_results(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("collection_week").parquet(path)


def card_attribute_census(spark: SparkSession, base: str) -> DataFrame:
    """Per attribute label: cards carrying it and its pairs with other than two spans."""
    c = cards(search_pages(spark, base))
    pairs = c.select(
        "event_id",
        "card_no",
        F.posexplode(F.arrays_zip("attr_labels", "attr_spans")).alias("pos", "p"),
    ).select(
        "event_id",
        "card_no",
        utrim(F.col("p.attr_labels")).alias("label"),
        F.col("p.attr_spans").alias("spans"),
    ).filter(F.col("label").isNotNull())
    per_card = pairs.groupBy("label", "event_id", "card_no").agg(
        F.count_if(F.col("spans") != 2).alias("bad")
    )
    return per_card.groupBy("label").agg(
        F.count("*").alias("cards"), F.sum("bad").cast("bigint").alias("bad_pairs")
    )


def search_rank_stats(spark: SparkSession, base: str) -> DataFrame:
    """Best and worst rank and sightings per listing and run."""
    c = search_cards(search_pages(spark, base), keep=("event_id", "run_id"))
    # The two numbers are read before repeated deliveries are dropped, so the shuffle holds no card text.
    j = F.from_json(F.col("card_json"), "id bigint, rank bigint")
    return (
        c.select("event_id", "card_no", "run_id", j.alias("j"))
        .filter(F.col("j.id").isNotNull() & F.col("j.rank").isNotNull())
        .dropDuplicates(["event_id", "card_no"])
        .groupBy(F.col("j.id").alias("id"), "run_id")
        .agg(
            F.min("j.rank").alias("best_rank"),
            F.max("j.rank").alias("worst_rank"),
            F.count("*").alias("sightings"),
        )
    )


def _start_pages(spark: SparkSession, base: str) -> DataFrame:
    starts = read_table(spark, base, START_URLS).filter(F.col("handler") == "search").select("url")
    # start_urls is a fixed list of crawl entry points (a handful of rows): read it
    # first and push it into the page-log scan as an IN filter.
    urls = sorted({r.url for r in starts.distinct().collect()})
    p = search_pages(spark, base, rentals_only=False).filter(F.col("url").isin(urls))
    info = search_page(F.col("html"))
    p = spread(p).select("event_id", "run_id", "url", "fetched_at", info.alias("_i"))
    p = p.select("*", *struct_fields(F.col("_i"), SEARCH_PAGE_TYPE)).drop("_i")
    total = remove_spaces(F.replace(F.col("total_text"), F.lit(TOTAL_WORD), F.lit("")))
    return distinct_events(p).withColumn("total", total.try_cast("bigint"))


def search_total_counts(spark: SparkSession, base: str) -> DataFrame:
    """The total hit count shown on each search start page."""
    return _start_pages(spark, base).select("event_id", "url", "run_id", "total")


def page_plan_follow_on(spark: SparkSession, base: str) -> DataFrame:
    """Follow-on result pages 2 .. total div 20 + 1 of each search start page.

    The latest event per url decides: where it shows no cards or no readable total
    (see ``start_page_quarantine``) the url has no follow-on pages.
    """
    latest = latest_per_key(
        _start_pages(spark, base), ["url"], ("fetched_at", "event_id"), values=["cards", "total"]
    ).filter((F.col("cards") > 0) & F.col("total").isNotNull())
    last_page = F.floor(F.col("total") / 20) + 1
    pages_ = F.when(last_page >= 2, F.sequence(F.lit(2), last_page.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )
    return latest.select("url", F.explode(pages_).alias("page")).select(
        "url", "page", F.concat(F.col("url"), F.lit("?page="), F.col("page").cast("string")).alias("page_url")
    )


def start_page_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Start pages without a readable total (kept apart with their reason)."""
    p = _start_pages(spark, base)
    return p.filter(F.col("total").isNull() | (F.col("cards") == 0)).select(
        "event_id",
        "url",
        F.when(F.col("cards") == 0, "no_cards").otherwise("no_total").alias("reason"),
    )


def rejected_search_pages(spark: SparkSession, base: str) -> DataFrame:
    """Search pages without listing cards, with their saved content.

    The card count is read in the same pass that keeps the content, and pages are
    filtered before repeated deliveries are dropped, so only rejected pages reach
    the shuffle.
    """
    p = pages(spark, base, "search")
    n = search_page(search_source(F.col("content"))).getField("cards")
    counted = spread(p).select("event_id", "run_id", "url", "fetched_at", "content", n.alias("cards"))
    return distinct_events(counted.filter(F.col("cards") == 0))


def search_page_validity(spark: SparkSession, base: str) -> DataFrame:
    """Search pages with their card count; pages without cards are not valid."""
    p = search_pages(spark, base, rentals_only=False)
    n = search_page(F.col("html")).getField("cards")
    out = distinct_events(spread(p).select("event_id", "run_id", "url", n.alias("cards")))
    return out.withColumn("valid", F.col("cards") > 0)


def card_ids(spark: SparkSession, base: str) -> DataFrame:
    """Cards of rental search pages with an integer listing id attribute."""
    c = cards(search_pages(spark, base))
    lid = F.col("listing_id_attr")
    return c.select(
        "event_id", "run_id", "fetched_at", F.when(lid.rlike(r"^[0-9]+$"), lid.try_cast("bigint")).alias("id")
    ).filter(F.col("id").isNotNull())


def listing_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """First and last sighting in search results and when the listing was gone."""
    from rentscope.plans.detail_log import detail_log_states

    seen = card_ids(spark, base).groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    gone = (
        detail_log_states(spark, base, None)
        .filter(F.col("listing_gone"))
        .groupBy("url")
        .agg(F.min("fetched_at").alias("gone_at"))
    )
    return seen.withColumn("url", detail_url(F.col("id"))).join(gone, "url", "left").select(
        "id", "first_seen", "last_seen", "sightings", "gone_at"
    )


def approx_weekly_listings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listings per UTC week, estimated with a HyperLogLog++ sketch
    (1% relative standard deviation, fixed memory per week)."""
    tz = session_time_zone(spark)
    c = card_ids(spark, base)
    return c.groupBy(utc_week_start(F.col("fetched_at"), tz).alias("week_start")).agg(
        F.approx_count_distinct("id", rsd=0.01).alias("approx_listings")
    )


def current_run_links(spark: SparkSession, base: str) -> DataFrame:
    """Card links of rental search pages of the current run (with repeats)."""
    return card_links(cards(search_pages(spark, base, current_run=True)))


def card_links(c: DataFrame) -> DataFrame:
    """Detail url of every card (site root + href before '?'), repeats kept."""
    return c.select("event_id", "card_no", card_link(F.col("href")).alias("url"))
