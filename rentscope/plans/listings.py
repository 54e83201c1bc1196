"""Analyses over the current listing documents and the location hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.functions.columns import flag_to_double, utc_week_start
from rentscope.operators import normalise as N
from rentscope.operators.dedup import latest_per_key
from rentscope.plans.detail_tables import detail_pages, latest_documents, listing_documents
from rentscope.session import checkpointed, session_time_zone, state_root
from rentscope.sources.tables import SELLER_STORE, SELLER_VERSIONS, read_table

RENT = "RENT"
HUF = "HUF"
# Location levels counted by listings_per_area.
AREA_LEVELS = ("COUNTY", "CITY")


def area_size() -> Column:
    return flag_to_double(F.col("doc.property.areaSize"))


def first_price() -> Column:
    """First non-null element of the document's prices."""
    return F.get(F.filter(F.col("doc.prices"), lambda x: x.isNotNull()), 0)


def first_huf_amount() -> Column:
    """Amount of the first non-null prices element with currency HUF."""
    huf = F.filter(F.col("doc.prices"), lambda x: x.isNotNull() & (x["currency"] == HUF))
    return F.get(huf, 0)["amount"]


def rent_per_area(spark: SparkSession, base: str) -> DataFrame:
    """Rent per square metre per district over current rental documents."""
    d = latest_documents(spark, base, ("type", "locationId", "prices", "property.areaSize"))
    p = first_price()
    d = d.filter(
        (F.col("doc.type") == RENT) & (area_size() > 0) & (p["currency"] == HUF)
    ).select(
        F.col("doc.locationId").alias("location_id"), (p["amount"] / area_size()).alias("r")
    )
    return d.groupBy("location_id").agg(
        F.count("*").alias("listings"),
        F.avg("r").alias("mean_rent_per_m2"),
        F.min("r").alias("min_rent_per_m2"),
        F.max("r").alias("max_rent_per_m2"),
    )


def seller_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Current listings per seller: count, rent offers, mean area."""
    d = latest_documents(spark, base, ("type", "sellerId", "property.areaSize")).filter(F.col("doc.sellerId").isNotNull())
    return d.groupBy(F.col("doc.sellerId").alias("seller_id")).agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("doc.type") == RENT).alias("rent_listings"),
        F.avg(area_size()).alias("mean_area"),
    )


def cluster_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Clusters (the site's same-property marker) holding at least two listings."""
    d = latest_documents(spark, base, ("clusterId", "sellerId")).filter(F.col("doc.clusterId").isNotNull())
    return (
        d.groupBy(F.col("doc.clusterId").alias("cluster_id"))
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("doc.sellerId").alias("sellers"),
            F.min("doc_id").alias("min_id"),
        )
        .filter(F.col("listings") >= 2)
    )


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """HUF asking price per listing and run, with the previous run's price.

    The window sees one row per (listing, run): its size is the run count.
    """
    d = listing_documents(spark, base)
    per_run = latest_per_key(
        d.select("doc_id", "run_id", "fetched_at", "event_id", first_huf_amount().alias("amount")),
        ["doc_id", "run_id"],
        ("fetched_at", "event_id"),
        values=["amount"],
    ).filter(F.col("amount").isNotNull())
    w = Window.partitionBy("doc_id").orderBy("run_id")
    prev = F.lag("amount").over(w)
    return per_run.select(
        F.col("doc_id").alias("id"),
        "run_id",
        "amount",
        prev.alias("previous_amount"),
        (prev.isNotNull() & (prev != F.col("amount"))).alias("changed"),
    )


def rent_index(spark: SparkSession, base: str) -> DataFrame:
    """The rent level week by week, 100 in the first week, from listings seen in two weeks on end.

    A week's change is the geometric mean of new over old rent, so a changing mix of
    flats does not move it; weeks without such a pair keep the level.  The last two
    steps see one row per week.
    """
    p = first_price()
    d = listing_documents(spark, base).filter(
        (F.col("doc.type") == RENT) & (p["currency"] == HUF) & (p["amount"] > 0)
    )
    weekly = latest_per_key(
        d.select("doc_id", utc_week_start(F.col("fetched_at"), session_time_zone(spark)).alias("week_start"), "fetched_at", "event_id", p["amount"].alias("amount")),
        ["doc_id", "week_start"],
        values=["amount"],
    )
    w = Window.partitionBy("doc_id").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    change = F.when(follows, F.log(F.col("amount") / F.lag("amount").over(w)))
    changes = (
        weekly.select("week_start", change.alias("change"))
        .groupBy("week_start")
        .agg(F.count("change").alias("pairs"), F.avg("change").alias("change"))
    )
    weeks = changes.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).filter("a is not null")
    calendar = weeks.select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week_start"))
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "week_start", "left").select(
        "week_start",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        (100 * F.exp(F.coalesce(F.sum("change").over(so_far), F.lit(0.0)))).alias("rent_index"),
    )


def property_as_of_run(spark: SparkSession, base: str, r: int | None = None) -> DataFrame:
    """The property table as it stood after run ``r`` (default: the latest run)."""
    latest = latest_documents(spark, base, ("type", "sellerId", "property.areaSize"), until=r)
    return latest.select(
        F.col("doc_id").alias("id"),
        "event_id",
        F.col("doc.type").alias("offer_type"),
        F.col("doc.sellerId").alias("seller_id__id"),
        area_size().alias("area_size"),
    )


def seller_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Current listings whose seller is missing from the stored seller table."""
    d = latest_documents(spark, base, ("sellerId",)).select(
        F.col("doc_id").alias("id"), F.col("doc.sellerId").alias("seller_id__id")
    )
    store = read_table(spark, base, SELLER_STORE).select(F.col("id").alias("seller_id__id"))
    # A null seller id matches nothing, so the anti-join keeps it as an orphan.
    return d.join(store, "seller_id__id", "left_anti").select("id", "seller_id__id")


# ---------------------------------------------------------------- location tree


def current_locations(spark: SparkSession, base: str) -> DataFrame:
    return N.current(N.location_rows(detail_pages(spark, base)), S.LOCATION)


def location_ancestors(spark: SparkSession, base: str) -> DataFrame:
    """Every location with itself (depth 0) and each ancestor up its parent chain."""
    return ancestors_of(checkpointed_locations(spark, base))


def checkpointed_locations(spark: SparkSession, base: str) -> DataFrame:
    """The current location table, written once to the checkpoint folder so the
    ancestor walk and its callers read it instead of parsing the pages again."""
    state_root(spark)
    return current_locations(spark, base).select(
        "id", F.col("parent_id").cast("bigint").alias("parent_id"), "type", "name"
    ).checkpoint()


def ancestors_of(locs: DataFrame) -> DataFrame:
    """Walk the parent pointers of a location table (id, parent_id, type).

    The walk is an iterative self-join on the parent pointer, one level per step,
    ending when no chain can grow.  A chain stops at a null parent, a parent with
    no location row, or a location it already passed (a cycle).  The table should
    be materialised (checkpointed) by the caller: every level joins it again.
    """
    parents = locs.select(
        F.col("id").alias("ancestor_id"),
        F.col("parent_id").alias("next_parent"),
        F.col("type").alias("ancestor_type"),
    )
    frontier = locs.select(
        "id",
        F.col("id").alias("ancestor_id"),
        F.lit(0).alias("depth"),
        F.col("type").alias("ancestor_type"),
        F.col("parent_id").alias("next_parent"),
        F.array("id").alias("path"),
    )
    result = frontier.drop("next_parent", "path")
    while True:
        nxt = (
            frontier.filter(F.col("next_parent").isNotNull())
            .select("id", "depth", "path", F.col("next_parent").alias("ancestor_id"))
            .join(parents, "ancestor_id")
            .filter(~F.array_contains(F.col("path"), F.col("ancestor_id")))
            .select(
                "id",
                "ancestor_id",
                (F.col("depth") + 1).alias("depth"),
                "ancestor_type",
                "next_parent",
                F.array_append(F.col("path"), F.col("ancestor_id")).alias("path"),
            )
        )
        # Each level is written once to the checkpoint folder, so the next level
        # and the final union read it instead of recomputing the chain so far.
        nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        result = result.unionByName(nxt.drop("next_parent", "path"))
        frontier = nxt
    return result.select("id", "ancestor_id", F.col("depth").cast("int").alias("depth"), "ancestor_type")


def exact_lower_median(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n`` rows and the exact lower ``median`` of their known values.

    ``counts`` holds the number ``n`` of rows per (group, value), so a group is as large
    as its number of distinct values; a running count over these finds the middle one.
    """
    known = F.when(F.col(value).isNotNull(), F.col("n"))
    whole = Window.partitionBy(group)
    so_far = F.sum(known).over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(group, value, "n", so_far.alias("so_far"), F.sum(known).over(whole).alias("known"))
    # Lower median: the value at 1-based position ceil(known / 2).
    reached = F.col("so_far") >= F.floor((F.col("known") + 1) / 2)
    return placed.groupBy(group).agg(F.sum("n").alias("n"), F.min(F.when(reached, F.col(value))).alias("median"))


def listings_per_area(spark: SparkSession, base: str) -> DataFrame:
    """Current rental listings per county and city, with the lower median HUF rent.

    Listings are counted per location and rent before their areas are looked up, so a
    county that holds most listings meets the join as its distinct rents.
    """
    d = latest_documents(spark, base, ("type", "locationId", "prices")).filter(F.col("doc.type") == RENT)
    rents = d.groupBy(F.col("doc.locationId").alias("loc"), first_huf_amount().alias("amount")).agg(F.count("*").alias("n"))
    locs = checkpointed_locations(spark, base)
    anc = ancestors_of(locs).filter(F.col("ancestor_type").isin(*AREA_LEVELS))
    names = locs.select(F.col("id").alias("location_id"), F.col("type"), F.col("name"))
    areas = rents.join(anc.select(F.col("id").alias("loc"), F.col("ancestor_id").alias("location_id")), "loc")
    areas = areas.groupBy("location_id", "amount").agg(F.sum("n").alias("n"))
    return exact_lower_median(areas, "location_id", "amount").join(names, "location_id", "left").select(
        "location_id", "type", "name", F.col("n").alias("listings"), F.col("median").cast("bigint").alias("median_rent")
    )


def approx_rent_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Rent quartiles per district from a fixed-size quantile sketch per group."""
    d = latest_documents(spark, base, ("type", "locationId", "prices"))
    p = first_price()
    d = d.filter((F.col("doc.type") == RENT) & (p["currency"] == HUF)).select(
        F.col("doc.locationId").alias("location_id"), p["amount"].alias("amount")
    )
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return d.groupBy("location_id").agg(F.count("*").alias("listings"), q.alias("q")).select(
        "location_id",
        "listings",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


# ---------------------------------------------------------------------- sellers


SELLER_FIELDS = ("name", "website_url", "agency", "hide_contact_form", "realtors_prohibited")


def incoming_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Seller rows of all listing documents, latest event per seller id."""
    return N.current(N.seller_rows(listing_documents(spark, base)), S.SELLER)


def upsert_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Stored sellers with every incoming seller replacing the row of equal id."""
    from rentscope.operators.upsert import upsert

    store = S.conform(read_table(spark, base, SELLER_STORE), S.SELLER)
    return upsert(store, incoming_sellers(spark, base), ["id"])


def seller_updates(spark: SparkSession, base: str) -> DataFrame:
    """Field-by-field differences between stored sellers and the latest documents."""
    store = read_table(spark, base, SELLER_STORE)
    inc = incoming_sellers(spark, base)
    s = store.select("id", *[F.col(f).cast("string").alias(f"s_{f}") for f in SELLER_FIELDS])
    i = inc.select("id", *[F.col(f).cast("string").alias(f"i_{f}") for f in SELLER_FIELDS])
    j = s.join(i, "id")
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"s_{f}").alias("stored_value"),
                    F.col(f"i_{f}").alias("incoming_value"),
                )
                for f in SELLER_FIELDS
            ]
        )
    )
    return (
        j.select("id", pairs.alias("p"))
        .select("id", "p.*")
        .filter(~F.col("stored_value").eqNullSafe(F.col("incoming_value")))
    )


def seller_store_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every stored version of each seller, numbered, with the fields that differ from the one before.

    Rows are ordered by (id, stored_at) over all partitions, so a seller with very many
    versions is spread over several.  Each part numbers its own rows; what the earlier
    parts of the same seller hold is then carried in: a count and their last version.
    """
    stored = read_table(spark, base, SELLER_VERSIONS).select(
        "id", "stored_at", F.struct(*SELLER_FIELDS).alias("now")
    )
    # Written once: part numbers must not change when a lost task is run again.
    placed = checkpointed(
        stored.repartitionByRange("id", "stored_at").withColumn("part", F.spark_partition_id())
    )
    inside = Window.partitionBy("part", "id").orderBy("stored_at")
    numbered = placed.withColumns({"n": F.row_number().over(inside), "before": F.lag("now").over(inside)})
    parts = Window.partitionBy("id").orderBy("part")
    carried = (
        placed.groupBy("part", "id")
        .agg(F.count("*").alias("size"), F.max_by("now", "stored_at").alias("last"))
        .select(
            "part",
            "id",
            F.sum("size").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
            F.lag("last").over(parts).alias("carried"),
        )
        .filter("earlier > 0")
    )
    before = F.coalesce("before", "carried")
    changed = [F.when(~F.col("now")[f].eqNullSafe(before[f]), f) for f in SELLER_FIELDS]
    return numbered.join(carried, ["part", "id"], "left").select(
        "id",
        "stored_at",
        (F.col("n") + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("version_no"),
        F.when(before.isNull(), F.array().cast("array<string>"))
        .otherwise(F.array_compact(F.array(*changed)))
        .alias("changed_fields"),
    )


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Document fields the property table neither declares nor ignores."""
    from rentscope.plans.drift import drift_fields

    return drift_fields(spark, base)
